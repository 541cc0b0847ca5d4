"""Benchmark passages in training texts, found by rare shared n-grams and alignment.

A copy with changed or missing words that still scores enough keeps about a third of
the item's word pairs.  So the commonest pairs of each item can be left out: the
seeds are the rarer ones, and a copy holds a known number of them close together,
whichever pairs an edit has broken.  Where a text does, the words around are aligned
with the item (Smith-Waterman on words), which gives the score.  Case and punctuation
do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.shingles import NO_LETTER_OR_DIGIT, window_hashes, word_hashes

WIDTH = 2
#: Items with fewer words match nothing.
LEAST_WORDS = 3
#: Alignment: a match counts 1, a changed, missing or added word costs this much.
PENALTY = 0.5
#: Least alignment score as a share of the item's words.
LEAST = 0.5
#: Items are handled in blocks of at most about so many characters.
BLOCK_CHARS = 20_000_000


def _words(text: str) -> np.ndarray:
    """Word hashes that case and punctuation do not change."""
    return word_hashes(text.lower(), NO_LETTER_OR_DIGIT)


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences, and where it ends in ``words``."""
    slope = PENALTY * np.arange(len(words) + 1)
    row, best, end = np.zeros(len(words) + 1), 0.0, 0
    for word in item:
        step = np.maximum(row - PENALTY, 0)
        np.maximum(step[1:], row[:-1] + np.where(words == word, 1.0, -PENALTY), out=step[1:])
        row = np.maximum.accumulate(step + slope) - slope
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end


def kept_pairs(size: int) -> int:
    """Word pairs that any copy of an item of ``size`` words keeps, if no words were added inside it.

    With m words left and b breaks between them the score is at most m - b / 2, and each
    break takes a word of the item; at the least score that leaves a third of the pairs.
    """
    return max(1, -(-size // 3) - 1)


class _Index:
    """The seeds of the items, sorted, and all words of the items."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        self.sizes = np.array([len(words) for words in items], dtype=np.int64)
        self.words = np.concatenate([np.empty(0, dtype=np.uint64), *items])
        self.word_item = np.repeat(np.arange(len(items)), self.sizes)
        grams = [window_hashes(words, WIDTH) if len(words) >= LEAST_WORDS else np.empty(0, dtype=np.uint64) for words in items]
        known, count = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *grams]), return_counts=True)
        self.seeds: list[tuple[np.ndarray, np.ndarray]] = []
        self.needed = np.ones(len(items), dtype=np.int64)
        for item, own in enumerate(grams):
            common = (kept_pairs(len(items[item])) - 1) // 2
            rare = np.argsort(-count[np.searchsorted(known, own)], kind="stable")[common:]
            # Sorted by n-gram, each with its place in the item.
            rare = rare[np.argsort(own[rare], kind="stable")]
            self.seeds.append((own[rare], rare))
            repeats = len(own) - len(np.unique(own))
            self.needed[item] = max(1, kept_pairs(len(items[item])) - common - repeats)
        distinct = [np.unique(own) for own, _ in self.seeds]
        self.gram = np.concatenate([np.empty(0, dtype=np.uint64), *distinct])
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in distinct])
        order = np.argsort(self.gram, kind="stable")
        self.gram, self.item = self.gram[order], self.item[order]
        # A small table tells most other n-grams apart without a search.
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.gram & np.uint64(0xFFFFF)] = True

    def candidates(self, grams: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Items of which a text with these n-grams and words holds enough seeds and words anywhere.

        Each n-gram is looked up once, however often the text repeats it.
        """
        grams = np.unique(grams)
        first, last = np.searchsorted(self.gram, grams), np.searchsorted(self.gram, grams, side="right")
        lengths = last - first
        entries = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        likely = np.bincount(self.item[entries], minlength=len(self.items)) >= self.needed
        if not likely.any():
            return np.empty(0, dtype=np.int64)
        own = np.flatnonzero(likely[self.word_item])
        shared = np.bincount(self.word_item[own][np.isin(self.words[own], words)], minlength=len(self.items))
        return np.flatnonzero(likely & (shared >= LEAST * self.sizes))


def _zones(item: int, index: _Index, at: np.ndarray, grams: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of a text in which enough seeds of an item stand as close as in a copy."""
    size, needed = len(index.items[item]), int(index.needed[item])
    own, places = index.seeds[item]
    first, last = np.searchsorted(own, grams), np.searchsorted(own, grams, side="right")
    lengths = last - first
    entries = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    # Where the item would start if nothing were added or missing before the seed.
    starts = np.sort(np.repeat(at, lengths) - places[entries])
    close = np.flatnonzero(starts[needed - 1 :] - starts[: len(starts) - needed + 1] <= size)
    zones: list[tuple[int, int]] = []
    for a, b in zip((starts[close] - size).tolist(), (starts[close + needed - 1] + 2 * size).tolist()):
        if zones and a <= zones[-1][1]:
            zones[-1] = (zones[-1][0], max(b, zones[-1][1]))
        else:
            zones.append((max(0, a), b))
    return zones


def _matches(words: np.ndarray, index: _Index) -> dict[int, tuple[float, int, int]]:
    """By item: score, first and last word (exclusive) of its best copy in a text."""
    grams = window_hashes(words, WIDTH)
    at = np.flatnonzero(index.maybe[grams & np.uint64(0xFFFFF)])
    grams = grams[at]
    found = {}
    for item in index.candidates(grams, words).tolist():
        size = len(index.items[item])
        for start, end in _zones(item, index, at, grams):
            # No alignment scores more than the words that both sides hold.
            if np.isin(index.items[item], words[start:end]).sum() < LEAST * size:
                continue
            score, last = align(index.items[item], words[start:end])
            if score >= LEAST * size and score / size > found.get(item, (0.0,))[0]:
                found[item] = (score / size, max(0, start + last - size), start + last)
    return found


def _find_block(texts: DataFrame, ids: list[int], index: _Index) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc, ids[item], *match)
                for doc, text in zip(batch["id"], batch["text"])
                for item, match in _matches(_words(text), index).items()
            ]
            yield pd.DataFrame(rows, columns=["id", "item_id", "score", "first_word", "last_word"])

    return texts.mapInPandas(search, "id long, item_id long, score double, first_word long, last_word long")


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) for each text that holds a copy of an item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Score is 1 for an exact copy.  Null texts and items of fewer
    than three words match nothing; equal items are reported each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").alias("id"), "text").filter(F.col("text").isNotNull())
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        index = _Index([_words(r["text"]) for r in rows])
        if len(index.gram):
            found.append(_find_block(texts, [r["item_id"] for r in rows], index))
    if not found:
        return spark.createDataFrame([], "doc_id long, item_id long, score double, first_word long, last_word long")
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", "doc_id")


def benchmark_copies_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of ``benchmark`` items in ``documents``, edited ones included."""
    return find_benchmark_copies(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )

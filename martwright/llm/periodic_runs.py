"""Passages that repeat with a fixed period, and texts without the repetitions.

A run is a stretch of consecutive words with smallest period q that repeats at
least four times, is at least six words long and cannot be extended without
breaking the period.  Runs start from Lyndon roots: of the suffixes after a word,
the first that is smaller, and the first that is greater, give the only periods
that can begin there.  Each such root is extended in both directions by longest
common extensions, which a suffix tree of the words and one of the reversed words
answer in constant time.

Every three words of a run occur at least three times in the text, so the trees are
built only for the stretches covered by such triples; most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.shingles import window_hashes

#: A run has at least this many words and repeats its period at least so often.
LEAST_WORDS, LEAST_PERIODS = 6, 4
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of ``symbols``, whose last value occurs nowhere else.

    Returns the edges, as child by (parent * (largest symbol + 1) + first symbol),
    and where each node's edge label starts and ends in ``symbols``.
    """
    base, size = max(symbols) + 1, len(symbols)
    edges: dict[int, int] = {}
    starts, ends, links = [0], [0], [0]
    node = edge = length = waiting = 0
    for at, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            key = node * base + symbols[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(starts)
                starts.append(at)
                ends.append(size)
                links.append(0)
                links[unlinked] = node
                unlinked = 0
            else:
                start = starts[child]
                label = ends[child] - start
                if length >= label:
                    edge += label
                    length -= label
                    node = child
                    continue
                if symbols[start + length] == symbol:
                    length += 1
                    links[unlinked] = node
                    break
                inner = len(starts)
                edges[key] = inner
                edges[inner * base + symbols[start + length]] = child
                edges[inner * base + symbol] = inner + 1
                starts += (start, at)
                ends += (start + length, size)
                links += (0, 0)
                starts[child] = start + length
                links[unlinked] = inner
                unlinked = inner
            links[0] = 0
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
        links[0] = 0
    return edges, starts, ends


class CommonExtensions:
    """Ranks of all suffixes and the length of the longest common prefix of any two.

    The tree is toured once.  The lowest node between two neighbouring leaves is where
    they part, so a table of minima over these depths gives the lowest common ancestor
    of any two leaves in constant time.
    """

    def __init__(self, symbols: list[int]):
        edges, starts, ends = suffix_tree(symbols)
        size, base = len(symbols), max(symbols) + 1
        keys = np.fromiter(edges, dtype=np.int64, count=len(edges))
        order = np.argsort(keys)
        parents = keys[order] // base
        children = np.fromiter(edges.values(), dtype=np.int64, count=len(edges))[order].tolist()
        first = np.searchsorted(parents, np.arange(len(starts) + 1)).tolist()
        labels = (np.array(ends) - np.array(starts)).tolist()
        leaves, parted, later = [], [], [(0, 0)]
        while later:
            # The next branch parts from the leaf before it at depth ``low``.
            node, low = later.pop()
            depth = low + labels[node]
            begin, end = first[node], first[node + 1]
            while begin < end:
                later += [(child, depth) for child in children[end - 1 : begin : -1]]
                node = children[begin]
                depth += labels[node]
                begin, end = first[node], first[node + 1]
            leaves.append(size - depth)
            parted.append(low)
        self.rank = np.empty(size, dtype=np.int64)
        self.rank[leaves] = np.arange(size)
        self.minima = [np.array(parted, dtype=np.int64)]
        while 2 << len(self.minima) - 1 <= size:
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Lengths of the longest common prefixes of the suffixes at ``one`` and ``other`` (never equal)."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level).tolist():
            own = np.flatnonzero(level == k)
            table = self.minima[k]
            found[own] = np.minimum(table[low[own]], table[high[own] - (1 << k)])
        return found


def _next_below(rank: list[int]) -> list[int]:
    """For each place the first later one with a smaller rank; the last place counts as smaller than all."""
    last = len(rank) - 1
    found = [last] * len(rank)
    for at in range(last - 1, -1, -1):
        other, own = at + 1, rank[at]
        while other < last and rank[other] > own:
            other = found[other]
        found[at] = other
    return found


def runs_of(symbols: list[int]) -> np.ndarray:
    """All runs of a sequence of positive numbers as rows (start, length, period), by start and period."""
    size = len(symbols)
    ahead, back = CommonExtensions([*symbols, 0]), CommonExtensions([*symbols[::-1], 0])
    rank = ahead.rank.tolist()
    begins = np.arange(size)
    found = []
    for ranks in (rank, [-r for r in rank]):
        nexts = np.array(_next_below(ranks)[:-1], dtype=np.int64)
        inside = np.flatnonzero(nexts < size)
        one, other = begins[inside], nexts[inside]
        # In the reversed sequence, what ends before place i is the suffix at size - i.
        left = back.common(size - one, size - other)
        length = other + ahead.common(one, other) - one + left
        found.append(np.stack([one - left, length, other - one], axis=1))
    rows = np.concatenate(found)
    rows = rows[rows[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * rows[:, 2])]
    rows = np.unique(rows, axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _repeating_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (first, end) of the numbered words that every run lies within."""
    triples = window_hashes(words, 3)
    if len(triples) < LEAST_WORDS - 2:
        return []
    ordered = np.sort(triples)
    thrice = ordered[2:][ordered[2:] == ordered[:-2]]
    if not len(thrice):
        return []
    often = np.zeros(len(words), dtype=bool)
    often[:-2] = np.isin(triples, thrice)
    often[1:] |= often[:-1]
    often[1:] |= often[:-1]
    bounds = np.flatnonzero(np.diff(often, prepend=False, append=False)).tolist()
    return [(a, b) for a, b in zip(bounds[::2], bounds[1::2]) if b - a >= LEAST_WORDS]


def find_runs(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text and the text without them, its words joined by one blank.

    Of each run the first period stays.  Null and blank texts have no runs and
    give an empty text.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    numbers = {word: k for k, word in enumerate(dict.fromkeys(words), 1)}
    symbols = list(map(numbers.__getitem__, words))
    runs: list[tuple[int, int, int]] = []
    kept = np.ones(len(words), dtype=bool)
    for first, end in _repeating_stretches(np.array(symbols, dtype=np.uint64)):
        for start, length, period in runs_of(symbols[first:end]).tolist():
            runs.append((first + start, length, period))
            kept[first + start + period : first + start + length] = False
    if runs:
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


@F.pandas_udf(FOUND)
def _runs_and_rest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        found = [find_runs(text) for text in texts]
        runs = [[{"start": s, "length": n, "period": q} for s, n, q in own] for own, _ in found]
        yield pd.DataFrame({"runs": runs, "collapsed": [rest for _, rest in found]})


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus ``runs`` (start, length and period in words, in order) and ``collapsed``.

    Existing columns of these names are replaced.  Every row is kept; see
    ``find_runs`` for null and blank texts.
    """
    kept = [F.col(c) for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    found = docs.select(*kept, _runs_and_rest(text).alias("__found"))
    return found.select(*kept, F.col("__found.runs").alias("runs"), F.col("__found.collapsed").alias("collapsed"))


def longest_run(runs: Column) -> Column:
    """The run with most words; of equal ones the first, then the one with the smallest period; null if none."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("n"), -r["start"], -r["period"], r.alias("run"))))
    return best["run"]


def listed(runs: Column) -> Column:
    """One line ``start,length,period`` for each run, in order; empty without runs."""
    return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")

"""Language identification with rank-order n-gram profiles.

Every language has a profile: its ``PROFILE`` most frequent letter n-grams (one
to three characters, words padded with blanks) in order of frequency.  A
document's own most frequent n-grams are ranked the same way, and the distance
to a language is the sum of how far each n-gram is out of place; n-grams that
the profile lacks count ``PROFILE``.  The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = 400
#: Documents used to learn the profiles; above that a random share of about this many is taken.
FIT_ROWS = 20_000
UNKNOWN = "und"

_LETTER: np.ndarray | None = None


def _grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of a whole text as numbers, and their counts."""
    global _LETTER
    if _LETTER is None:
        _LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    # Whatever is not a letter is a blank (1), and blanks run together.
    codes = np.where(_LETTER[codes], codes, 1)
    codes = np.concatenate(([1], codes, [1]))
    codes = codes[np.append(True, (codes[1:] != 1) | (codes[:-1] != 1))]
    if len(codes) < 3:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    return np.unique(np.concatenate((codes[codes != 1], pairs, pairs[:-1] << 21 | codes[2:])), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, first the most frequent; equal counts by number."""
    if len(grams) > 4 * PROFILE:
        often = counts >= np.partition(counts, -PROFILE)[-PROFILE]
        grams, counts = grams[often], counts[often]
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """Profiles by language from rows (text, lang); rows without a language are left out.

    N-grams are counted in the tasks and added up by Spark; only ``PROFILE``
    n-grams of each language reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A few hundred texts at a time bound the n-grams held at once.
            for (lang, _), rows in batch.groupby(["lang", np.arange(len(batch)) // 500]):
                found = [_grams(text) for text in rows["text"]]
                grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([c for _, c in found]), len(grams))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts.astype(np.int64)})

    rows = labelled.select("text", "lang").filter(F.col("lang").isNotNull())
    total = rows.count()
    if total > FIT_ROWS:
        rows = rows.sample(FIT_ROWS / total, seed=1)
    counts = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    first = F.slice(F.sort_array(F.collect_list(F.struct(-F.col("n"), "gram"))), 1, PROFILE)
    return {r["lang"]: [g["gram"] for g in r["top"]] for r in counts.groupBy("lang").agg(first.alias("top")).collect()}


def predictor(profiles: dict[str, list[int]]) -> Callable[[str | None], tuple[str, float]]:
    """A function from a text to (language, score from 0 to 1)."""
    known = []
    for lang, grams in sorted(profiles.items()):
        order = np.argsort(grams)
        known.append((lang, np.array(grams, dtype=np.int64)[order], order))

    def predict(text: str | None) -> tuple[str, float]:
        own = _ranked(*_grams(text))
        if not len(own) or not known:
            return UNKNOWN, 0.0
        best = (UNKNOWN, -1.0)
        for lang, grams, ranks in known:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            place = np.where(grams[at] == own, np.abs(ranks[at] - np.arange(len(own))), PROFILE)
            near = 1 - float(place.mean()) / PROFILE
            if near > best[1]:
                best = (lang, near)
        return best

    return predict


def identify_languages(docs: DataFrame, learnable: Column) -> DataFrame:
    """``docs`` (with text and lang) plus lang_pred and score.

    Profiles are learned from rows for which ``learnable`` is true and lang is
    known.  A text that is null or has no letter gets ``und`` and score 0, as
    has every text when there is nothing to learn from.  Existing columns named
    lang_pred or score are replaced.
    """
    profiles = learn_profiles(docs.filter(learnable))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        answer = predictor(profiles)
        return pd.DataFrame([answer(text) for text in texts], columns=["lang", "score"])

    # Spark would otherwise predict once more for every filter on the result.
    predict = predict.asNondeterministic()
    return (
        docs.withColumn("lang_pred", predict("text"))
        .withColumn("score", F.col("lang_pred.score"))
        .withColumn("lang_pred", F.col("lang_pred.lang"))
    )


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

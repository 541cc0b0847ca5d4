"""Quality scores from a regularised quadratic discriminant.

Each text is described by a few statistics, transformed so that they spread
evenly.  Good and bad texts each get a mean and a covariance, shrunk towards
the pooled covariance and towards its diagonal.  A text's score is the
probability of the good class from the two log-densities, whose Mahalanobis
distances use Cholesky factors that are computed once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.shingles import window_hashes, word_hashes

#: Labelled rows used to fit; above that a random share of about this many is taken.
FIT_ROWS = 20_000
#: Shares of the pooled covariance and of a plain diagonal in a class covariance.
POOLED, DIAGONAL = 0.3, 0.05
THRESHOLD = 0.3

_KIND = np.zeros(256, dtype=np.int64)
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[ord(c) for c in "#*$%&|<>~^=_@{}[]\\+/"]] = 3
_KIND[[ord(c) for c in "!?"]] = 4
_KIND[[ord(c) for c in ".,;:"]] = 5
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 6


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; all are defined for empty texts."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    words = word_hashes(text)
    n, size = max(1, len(words)), max(1, len(data))
    kinds = np.bincount(_KIND[data], minlength=7)
    lines = [line for line in (text or "").split("\n") if line.strip()]
    pairs = window_hashes(words, 2)
    same = np.count_nonzero(words[1:] == words[:-1])
    shares = [
        kinds[1] / size,
        kinds[2] / size,
        kinds[3] / n,
        kinds[4] / n,
        kinds[5] / n,
        1 - len(np.unique(pairs)) / max(1, len(pairs)),
        same / n,
        1 - len(set(lines)) / max(1, len(lines)),
    ]
    return [np.log1p(len(words)), np.log(size / n), np.log(n / max(1, len(lines))), *(np.sqrt(s) for s in shares)]


class Discriminant:
    """Class means and Cholesky factors; ``score`` gives the probability of class 1."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        """``rows``: statistics of labelled texts.  A class without rows makes all scores 0.5."""
        self.classes = []
        if min(np.count_nonzero(labels == 0), np.count_nonzero(labels == 1)) == 0:
            return
        spread = rows.std(axis=0) + 1e-3
        parts = [rows[labels == k] for k in (0, 1)]
        centred = [p - p.mean(axis=0) for p in parts]
        pooled = sum(c.T @ c for c in centred) / len(rows)
        for part, c in zip(parts, centred):
            own = (1 - POOLED) * (c.T @ c) / len(part) + POOLED * pooled
            shrunk = (1 - DIAGONAL) * own + DIAGONAL * np.diag(spread**2)
            factor = np.linalg.cholesky(shrunk)
            constant = np.log(len(part) / len(rows)) - np.log(np.diag(factor)).sum()
            self.classes.append((part.mean(axis=0), np.linalg.inv(factor), constant))

    def score(self, rows: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(rows), 0.5)
        bad, good = (
            constant - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, constant in self.classes
        )
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    Labels are sampled before they meet the texts.  At most about ``FIT_ROWS``
    are then broadcast, so no text is shuffled.  Without a labelled text every score is 0.5.
    """
    known = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1))
    total = known.count()
    if total > FIT_ROWS:
        known = known.sample(FIT_ROWS / total, seed=1)
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    found = labelled.select(_measure("text").alias("x"), F.col("quality").cast("int").alias("y")).toPandas()
    rows = np.array(found["x"].tolist(), dtype=float).reshape(len(found), len(statistics("")))
    return Discriminant(rows, found["y"].to_numpy())


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _measure(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(text) for text in texts])


def score_texts(docs: DataFrame, model: Discriminant, text: str = "text") -> Column:
    """A column with the quality score (0 to 1) of each text of ``docs``; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(text) for text in texts]))) if len(texts) else pd.Series(dtype=float)

    return score(docs[text])


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from fitting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, labels.filter(~held_out))
    return (
        docs.withColumn("score", score_texts(docs, model))
        .select("doc_id", held_out.alias("held_out"), "score")
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )

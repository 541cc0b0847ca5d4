"""Deterministic one-row-per-key selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """One row per distinct key with all attributes from a single source row.

    ``mapping`` lists (output name, source column), key first.  Among the rows
    of a key the survivor is the one with the smallest attribute tuple (NULLs
    first): a real source row, the same on every run and partitioning.  It is
    ``min(struct)``, so Spark aggregates partially before the shuffle and a
    key carried by a large share of the rows costs no more than any other.
    NULL keys collapse to one row.
    """
    (key_out, key_src), attrs = mapping[0], mapping[1:]
    picked = df.groupBy(F.col(key_src).alias(key_out)).agg(
        F.min(F.struct(*[F.col(src).alias(out) for out, src in attrs])).alias("__row")
    )
    return picked.select(key_out, *[F.col("__row")[out].alias(out) for out, _ in attrs])

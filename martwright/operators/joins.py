"""Joins whose broadcast side is bounded by its measured rows and bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.runtime import broadcast_max_bytes, broadcast_max_rows, materialize_measured

# Types whose values may be of any length.
_OPEN_ENDED = (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType, T.VariantType)
_FIXED_WIDTH = 16


def _total_bytes(df: DataFrame) -> Column:
    """Aggregate: bytes of all values, with nested ones measured by their text form."""
    size = F.lit(_FIXED_WIDTH * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, _OPEN_ENDED):
            size = size + F.coalesce(F.octet_length(df[field.name].cast("string")), F.lit(0))
    return F.coalesce(F.sum(size), F.lit(0))


def sized_side(df: DataFrame, rows: int | None = None, materialize_first: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured rows and bytes are within the bounds.

    ``rows`` is a row count already known to the caller; if it is within the
    bound and ``df`` holds texts or nested values, their bytes are summed up
    first, so ``df`` should be a written table then.  With
    ``materialize_first`` the frame is written out and measured during that
    write.  Without a measured count no hint is added: Spark then broadcasts
    the side only if its own size estimate is under
    ``spark.sql.autoBroadcastJoinThreshold``, and AQE switches a shuffle join
    to a broadcast only once the shuffled side proves small at runtime.  Above
    a bound the frame is returned unchanged: Spark plans a shuffle join,
    whose skewed partitions AQE splits.
    """
    spark = df.sparkSession
    size = None
    if materialize_first:
        df, seen = materialize_measured(df, rows=F.count(F.lit(1)), size=_total_bytes(df))
        rows, size = seen["rows"], seen["size"]
    if rows is None or rows > broadcast_max_rows(spark):
        return df
    if size is None:
        open_ended = any(isinstance(field.dataType, _OPEN_ENDED) for field in df.schema)
        size = df.agg(_total_bytes(df)).first()[0] if open_ended else rows * _FIXED_WIDTH * len(df.columns)
    return F.broadcast(df) if size <= broadcast_max_bytes(spark) else df


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition where NULL equals NULL on every (left, right) column pair."""
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond


def attach_group_total(
    df: DataFrame, keys: list[str], measure: str, out: str, source: DataFrame | None = None
) -> DataFrame:
    """Add ``out`` = sum of ``measure`` over the rows sharing ``keys``.

    Same result as ``sum(measure) over (partition by keys)`` but computed as a
    partial aggregation plus a join back, so a key that holds a large share of
    the rows never lands in one window task.  NULL keys form one group.
    ``source`` (default ``df``) holds the same rows as ``df`` with fewer
    columns; totals read it, so they do not recompute what ``df`` adds.
    It should be materialised (its two uses then read one copy); the join
    strategy is left to Spark's size estimate of the totals and to AQE, which
    turns it into a broadcast once the totals prove small.
    """
    renamed = {k: f"__grp_{i}" for i, k in enumerate(keys)}
    totals = (df if source is None else source).groupBy(*keys).agg(F.sum(measure).alias(out))
    totals = totals.select(*[F.col(k).alias(renamed[k]) for k in keys], out)
    joined = df.join(totals, null_safe_on(df, totals, list(renamed.items())), "left")
    return joined.drop(*renamed.values())

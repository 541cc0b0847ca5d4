"""Global ranks and dense sequence numbers that scale past one task.

A window without ``partitionBy`` moves every row into one task.  That is
used only when the rows have been counted and are within
``spark.martwright.singleTaskMaxRows``.  Beyond it the rows are
range-partitioned on the ordering and written out, each partition orders its
own rows, and a table of per-partition offsets (one row per partition, hence
bounded) is broadcast back.  Equal ordering values always fall into the same
range partition, so ties never straddle two partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side
from martwright.runtime import materialize_counted, shuffle_partitions, single_task_max_rows

_PART = "__part"
_BEFORE = "__before"


def sort_key(col: str, descending: bool = False, nulls_last: bool | None = None) -> Column:
    """Sort expression; default NULL placement is Spark's (first asc, last desc)."""
    c = F.col(col)
    if nulls_last is None:
        nulls_last = descending
    if descending:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def _ahead(frame: Window, weight: str) -> Column:
    return F.coalesce(F.sum(weight).over(frame.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def weight_before(
    df: DataFrame, order: list[Column], weight: Column, rows: int | None = None
) -> tuple[DataFrame, int | None]:
    """Add ``__before`` = total ``weight`` of the rows strictly ahead in ``order``.

    Rows must be distinct on the ordering (a histogram or a set of keys).
    ``rows`` is an upper bound on the row count when the caller knows one.
    Returns the frame and its row count (or the bound).
    """
    spark = df.sparkSession
    weighted = df.withColumn("__w", weight)
    if rows is not None and rows <= single_task_max_rows(spark):
        # Counted and small: one task orders them.
        out = weighted.withColumn(_BEFORE, _ahead(Window.orderBy(*order), "__w")).drop("__w")
        return out, rows

    staged, rows = materialize_counted(
        weighted.repartitionByRange(shuffle_partitions(spark), *order).withColumn(
            _PART, F.spark_partition_id()
        )
    )
    local = staged.withColumn("__local", _ahead(Window.partitionBy(_PART).orderBy(*order), "__w"))
    # One row per range partition: the broadcast side is bounded by the
    # partition count, and the running sum over it is tiny.
    offsets = (
        staged.groupBy(_PART)
        .agg(F.sum("__w").alias("__total"))
        .withColumn("__offset", _ahead(Window.orderBy(_PART), "__total"))
        .select(_PART, "__offset")
    )
    out = (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(_BEFORE, F.col("__local") + F.col("__offset"))
        .drop("__local", "__offset", "__w", _PART)
    )
    return out, rows


def with_sequence(
    df: DataFrame, order: list[Column], out: str = "id", start: int = 1, rows: int | None = None
) -> DataFrame:
    """Dense numbers start, start+1, ... in ``order`` over rows distinct on it."""
    numbered, _ = weight_before(df, order, F.lit(1), rows)
    return numbered.withColumn(out, (F.col(_BEFORE) + F.lit(start)).cast("int")).drop(_BEFORE)


def with_row_numbers(df: DataFrame, out: str) -> DataFrame:
    """Dense bigint numbers from 0 over the rows of a written table, in no set order.

    Each partition numbers its own rows and adds the row counts of the
    partitions before it, so no row is moved.
    """
    place = F.monotonically_increasing_id()
    placed = df.withColumn("__place", place).withColumn(_PART, F.shiftright("__place", 33))
    sizes = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("__total"))
    offsets = sizes.select(_PART, _ahead(Window.orderBy(_PART), "__total").alias("__offset"))
    local = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = placed.join(F.broadcast(offsets), _PART)
    return numbered.withColumn(out, local + F.col("__offset")).drop("__place", "__offset", _PART)


def with_rank(
    df: DataFrame,
    col: str,
    out: str,
    descending: bool = True,
    nulls_last: bool | None = None,
    rows: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Competition rank (1 + rows strictly ahead) of every row by ``col``.

    Same result as ``rank() over (order by col ...)``: the rows are reduced
    to a histogram of distinct values (partially aggregated, so a value held
    by many rows costs one histogram row), the histogram gets the number of
    rows ahead of each value, and the rank is joined back on the value with
    NULL equal to NULL.  ``rows`` is the row count of ``df`` when known; it
    bounds the histogram.  ``source`` (default ``df``) holds the same rows
    with fewer columns; the histogram reads it.
    """
    hist = (df if source is None else source).groupBy(F.col(col).alias("__value")).agg(F.count(F.lit(1)).alias("__n"))
    ranked, hist_rows = weight_before(
        hist, [sort_key("__value", descending, nulls_last)], F.col("__n"), rows
    )
    ranks = ranked.select("__value", (F.col(_BEFORE) + 1).cast("int").alias(out))
    ranks = sized_side(ranks, rows=hist_rows)
    joined = df.join(ranks, df[col].eqNullSafe(ranks["__value"]), "left")
    return joined.drop("__value")


def top_flag(rank_col: str, n: int) -> Column:
    """1 when the rank is within the first ``n``, else 0 (ties may flag more)."""
    return (F.col(rank_col) <= F.lit(n)).cast("int")

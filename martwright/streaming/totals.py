"""Running per-key totals kept current while fact rows stream in.

The totals are Spark's stateful streaming aggregation (state in the query's
checkpoint, so a restart resumes without counting a row twice).  In update
mode each micro-batch emits only the keys it changed; ``foreachBatch`` first
writes them, then new versions of the buckets they fall into: the previous rows
without those keys plus the updated rows.  Late rows of old keys
(an old month, say) simply update that key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import null_safe_on, sized_side
from martwright.streaming.epochs import EpochLog, KeyedTable


def _upsert(log: EpochLog, keys: list[str]) -> Callable[[DataFrame, int], None]:
    table = KeyedTable(log, keys)

    def apply(batch: DataFrame, epoch: int) -> None:
        updates = log.write("updates", epoch, batch)
        previous = table.read(before=epoch, only=table.buckets_of(updates))
        if previous is None:
            merged = updates
        else:
            renamed = updates.select(*[F.col(k).alias(f"__u_{k}") for k in keys])
            kept = previous.join(
                renamed, null_safe_on(previous, renamed, [(k, f"__u_{k}") for k in keys]), "left_anti"
            )
            merged = kept.unionByName(updates)
        table.replace(epoch, merged)
        log.commit(epoch)

    return apply


def run_totals_stream(
    stream: DataFrame,
    keys: list[str],
    measures: list[Column],
    target: str,
    checkpoint: str,
) -> None:
    """Aggregate ``stream`` by ``keys`` and keep the table at ``target`` current.

    Runs until the source is drained (``availableNow``); start it again to
    pick up new input.
    """
    log = EpochLog(stream.sparkSession, target)
    query = (
        stream.groupBy(*keys)
        .agg(*measures)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert(log, keys))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """The latest committed version of a totals table."""
    log = EpochLog(spark, target)
    # Without any bucket, all committed updates are empty.
    table = KeyedTable(log, []).read()
    table = log.latest("updates") if table is None else table
    if table is None:
        raise FileNotFoundError(f"no committed totals in {target}")
    return table


def customer_spend() -> list[Column]:
    return [
        F.sum("total_price").cast("decimal(20,2)").alias("total_spent"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.count("total_price").alias("priced_count"),
    ]

def product_totals() -> list[Column]:
    return [
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_price").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("rows"),
    ]

def monthly_revenue() -> list[Column]:
    return [
        F.sum("total_price").cast("decimal(20,2)").alias("monthly_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    ]


def customer_spend_stream(fact_stream: DataFrame, target: str, checkpoint: str) -> None:
    run_totals_stream(fact_stream, ["customer_id"], customer_spend(), target, checkpoint)


def product_totals_stream(fact_stream: DataFrame, target: str, checkpoint: str) -> None:
    run_totals_stream(fact_stream, ["product_id"], product_totals(), target, checkpoint)


def monthly_revenue_stream(
    fact_stream: DataFrame, dim_date: DataFrame, target: str, checkpoint: str
) -> None:
    """Monthly revenue; fact rows join the static date dimension (broadcast when small)."""
    dates = sized_side(dim_date.select(F.col("id").alias("__did"), "year", "month"))
    joined = fact_stream.join(dates, fact_stream["date_id"] == dates["__did"])
    run_totals_stream(joined, ["year", "month"], monthly_revenue(), target, checkpoint)

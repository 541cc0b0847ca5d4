"""Stream staging sales into the fact table against stored dimensions.

Each micro-batch resolves store, supplier and date by exact match against
the static dimensions (broadcast when their measured size allows); rows that
resolve are appended to the fact with ids unique across epochs, the others
go to a quarantine with the first failing reason.  Outputs are per-epoch
folders committed after both are written, so a restart neither drops nor
repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import parse_sale_date
from martwright.operators.joins import sized_side
from martwright.operators.ranking import with_row_numbers
from martwright.plans.star import fact_columns
from martwright.schemas import FACT_COLUMNS
from martwright.streaming.epochs import EpochLog

# Fact ids are epoch * 2**40 + position in the epoch: unique across epochs
# for batches of up to 2**40 rows.
EPOCH_ID_SHIFT = 1 << 40


def resolve_or_quarantine(
    rows: DataFrame,
    dim_store: DataFrame,
    dim_supplier: DataFrame,
    dim_date: DataFrame,
    dim_rows: dict[str, int] | None = None,
) -> DataFrame:
    """Staging rows with store_id, supplier_id, date_id (NULL when unknown) and a reason.

    ``dim_rows`` holds measured row counts by table name; a dimension within
    the broadcast bound is broadcast to every micro-batch.
    """
    counts = dim_rows or {}
    stores = sized_side(
        dim_store.select(F.col("store_name").alias("__store"), F.col("id").alias("store_id")),
        rows=counts.get("dim_store"),
    )
    suppliers = sized_side(
        dim_supplier.select(F.col("supplier_name").alias("__supplier"), F.col("id").alias("supplier_id")),
        rows=counts.get("dim_supplier"),
    )
    dates = sized_side(
        dim_date.select(F.col("date").alias("__day"), F.col("id").alias("date_id")),
        rows=counts.get("dim_date"),
    )
    parsed = rows.withColumn("sale_day", parse_sale_date("sale_date"))
    joined = (
        parsed.join(stores, parsed["store_name"] == stores["__store"], "left")
        .join(suppliers, F.col("supplier_name") == suppliers["__supplier"], "left")
        .join(dates, F.col("sale_day") == dates["__day"], "left")
    )
    reason = (
        F.when(F.col("store_id").isNull(), F.lit("unknown_store"))
        .when(F.col("supplier_id").isNull(), F.lit("unknown_supplier"))
        .when(F.col("date_id").isNull(), F.lit("unknown_date"))
    )
    return joined.withColumn("reason", reason).drop("__store", "__supplier", "__day")


def _load_batch(
    log: EpochLog,
    dim_store: DataFrame,
    dim_supplier: DataFrame,
    dim_date: DataFrame,
    dim_rows: dict[str, int],
) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, epoch: int) -> None:
        tagged = log.write(
            "_tagged", epoch, resolve_or_quarantine(batch, dim_store, dim_supplier, dim_date, dim_rows)
        )
        numbered = with_row_numbers(tagged.filter(F.col("reason").isNull()), "__seq")
        fact = fact_columns(numbered, F.lit(epoch).cast("bigint") * F.lit(EPOCH_ID_SHIFT) + F.col("__seq"))
        log.write("fact", epoch, fact.select(*FACT_COLUMNS))
        log.write("quarantine", epoch, tagged.filter(F.col("reason").isNotNull()).drop("sale_day", "store_id", "supplier_id", "date_id"))
        log.commit(epoch)

    return apply


def run_fact_load_stream(
    staging_stream: DataFrame,
    dim_store: DataFrame,
    dim_supplier: DataFrame,
    dim_date: DataFrame,
    target: str,
    checkpoint: str,
) -> None:
    """Drain ``staging_stream`` into the fact and quarantine folders under ``target``.

    The static dimensions are counted once, before the stream starts, to
    decide which of them every micro-batch may broadcast.
    """
    log = EpochLog(staging_stream.sparkSession, target)
    dim_rows = {"dim_store": dim_store.count(), "dim_supplier": dim_supplier.count(), "dim_date": dim_date.count()}
    query = (
        staging_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_load_batch(log, dim_store, dim_supplier, dim_date, dim_rows))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_loaded_fact(spark: SparkSession, target: str) -> DataFrame:
    fact = EpochLog(spark, target).read_all("fact")
    if fact is None:
        raise FileNotFoundError(f"no committed fact rows in {target}")
    return fact


def read_quarantine(spark: SparkSession, target: str) -> DataFrame | None:
    return EpochLog(spark, target).read_all("quarantine")

"""Customers who stop buying, and when they return, while sales stream in.

What is kept of a customer is their spells: stretches of purchase days none of
which is more than ``LAPSE_DAYS`` after the one before.  Every spell ends in a
lapse once enough days have passed.  Sales may arrive in any order: a late one
extends, joins or adds spells, and so corrects or withdraws a lapse.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side
from martwright.streaming.epochs import EpochLog, KeyedTable

#: A customer lapses after so many days without a purchase.
LAPSE_DAYS = 365
KEYS = ["customer_id"]


def _spells(parts: DataFrame) -> DataFrame:
    """Spells from days and earlier spells (customer_id, first_day, last_purchase), with the next one's first day."""
    in_time = Window.partitionBy(*KEYS).orderBy("first_day", "last_purchase")
    before = F.max("last_purchase").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.datediff("first_day", before) > LAPSE_DAYS)
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    spells = numbered.groupBy(*KEYS, "spell").agg(F.min("first_day").alias("first_day"), F.max("last_purchase").alias("last_purchase"))
    following = F.lead("first_day").over(Window.partitionBy(*KEYS).orderBy("first_day"))
    return spells.select(*KEYS, "first_day", "last_purchase", following.alias("returned_on"))


def _lapses(spells: DataFrame, last_day: date | None) -> DataFrame:
    """The spells that have ended in a lapse by ``last_day``."""
    lapsed_on = F.date_add("last_purchase", LAPSE_DAYS)
    ended = spells.select(*KEYS, "last_purchase", lapsed_on.alias("lapsed_on"), "returned_on")
    return ended.filter(F.col("lapsed_on") <= F.lit(last_day).cast("date"))


def _changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Lapses that are new, have a new day of return, or are withdrawn; ``change`` says which."""
    names = [*KEYS, "last_purchase"]
    old = before.select(*names, F.col("lapsed_on").alias("old_lapsed_on"), F.col("returned_on").alias("old_returned_on"))
    change = (
        F.when(F.col("lapsed_on").isNull(), "withdrawn")
        .when(F.col("old_lapsed_on").isNull(), "lapsed")
        .when(~F.col("returned_on").eqNullSafe(F.col("old_returned_on")), "returned")
    )
    both = now.join(old, names, "full_outer").withColumn("change", change).filter("change is not null")
    return both.select(*names, F.coalesce("lapsed_on", "old_lapsed_on").alias("lapsed_on"), "returned_on", "change")


def _last_day(log: EpochLog, before: int | None = None) -> date | None:
    stored = log.latest("last_day", before=before)
    return None if stored is None else stored.first()[0]


def _update(log: EpochLog) -> Callable[[DataFrame, int], None]:
    table = KeyedTable(log, KEYS)

    def apply(batch: DataFrame, epoch: int) -> None:
        # A customer with very many sales has no more rows from here on than there are days.
        days = log.write("days", epoch, batch.select("customer_id", "day").distinct())
        known = _last_day(log, before=epoch)
        newest = F.greatest(F.max("day"), F.lit(known).cast("date"))
        last_day = log.write("last_day", epoch, days.agg(newest.alias("last_day"))).first()[0]

        bought = days.filter("customer_id is not null").select(*KEYS, F.col("day").alias("first_day"), F.col("day").alias("last_purchase"))
        buckets = table.buckets_of(bought)
        stored = table.read(before=epoch, only=buckets)
        spells = table.replace(epoch, _spells(bought if stored is None else bought.unionByName(stored.drop("returned_on"))))
        now = _lapses(spells, last_day)
        reports = _changes(now, now.limit(0) if stored is None else _lapses(stored, known))
        others = table.read(before=epoch, but=buckets)
        if others is not None:
            # Nobody in these buckets bought anything, but time has passed.
            due = _lapses(others, last_day).filter(F.col("lapsed_on") > F.lit(known))
            reports = reports.unionByName(due.withColumn("change", F.lit("lapsed")))
        log.write("reports", epoch, reports)
        log.commit(epoch)

    return apply


def run_lapse_stream(fact_stream: DataFrame, dim_date: DataFrame, target: str, checkpoint: str) -> None:
    """Drain a stream of sales into the spells and reports at ``target``; start it again for new sales.

    Sales without a day are left out; those without a customer only move the last day.
    """
    log = EpochLog(fact_stream.sparkSession, target)
    dates = sized_side(dim_date.select(F.col("id").alias("date_id"), F.col("date").alias("day")).dropna(), materialize_first=True)
    query = (
        fact_stream.select("customer_id", "date_id")
        .join(dates, "date_id")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_update(log))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_lapses(spark: SparkSession, target: str) -> DataFrame:
    """Every lapse that holds now: customer_id, last_purchase, lapsed_on and returned_on (null if not back yet)."""
    log = EpochLog(spark, target)
    if not log.committed():
        raise FileNotFoundError(f"no committed sales in {target}")
    spells = KeyedTable(log, KEYS).read()
    if spells is None:
        spells = spark.createDataFrame([], "customer_id long, last_purchase date, returned_on date")
    return _lapses(spells, _last_day(log))


def read_reports(spark: SparkSession, target: str) -> DataFrame:
    """What each micro-batch had to report, once each: lapses, returns and withdrawn lapses, in ``change``."""
    reports = EpochLog(spark, target).read_all("reports")
    if reports is None:
        raise FileNotFoundError(f"no committed reports in {target}")
    return reports

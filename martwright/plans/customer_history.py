"""The customer dimension with history, and sales by what was true on their day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import parse_sale_date
from martwright.operators.joins import sized_side
from martwright.runtime import materialize, shuffle_partitions
from martwright.schemas import CUSTOMER_MAP
from martwright.sources.tables import TableStore

ATTRIBUTES = [out for out, _ in CUSTOMER_MAP[1:]]


def _by_day(day: str) -> Column:
    """``day`` as the last grouping key of rows that a window then follows through time; rows without a day drop out.

    A session of one hour from midnight holds the rows of one day.  Spark combines sessions
    within each task before it shuffles them, and shuffles them by the other keys alone, so
    a window partitioned by those keys needs no second shuffle.
    """
    return F.session_window(F.col(day).cast("timestamp_ntz"), "1 hour")


def _combine_frequent(sales: DataFrame, by: str, **combined: Column) -> DataFrame:
    """``sales`` with those of frequent customers combined to one row per customer and ``by``.

    Frequent is who has more sales than an average shuffle partition holds.  Afterwards all
    rows of a customer can meet in one task, however large a share of the sales a single
    customer has.  A sketch of fixed size finds these customers; its estimates decide only
    how sales are combined, not the result.
    """
    customer = F.col("customer_id")
    seen = sales.agg(F.count(F.lit(1)).alias("sales"), F.expr("approx_top_k(customer_id, 1000)").alias("top")).first()
    share = seen["sales"] / shuffle_partitions(sales.sparkSession)
    frequent = [entry["item"] for entry in seen["top"] if entry["count"] > share]
    if not frequent:
        return sales
    ids = [value for value in frequent if value is not None]
    is_frequent = F.when(customer.isNull(), F.lit(None in frequent)).otherwise(customer.isin(ids))
    per_day = sales.filter(is_frequent).groupBy(customer, by).agg(*[column.alias(name) for name, column in combined.items()])
    return sales.filter(~is_frequent).unionByName(materialize(per_day))


def customer_history(staging: DataFrame) -> DataFrame:
    """One row per version of a customer: its attributes and the days from and to which they held.

    A day's state is the smallest attribute tuple among the customer's sales of that day.
    Successive sale days with equal states are one version, and a state that returns
    later is a new one.  The days of a customer are first reduced to one row each, so the
    windows below are bounded by the calendar, however many sales a customer has.
    """
    state = F.struct(*[F.col(source).alias(out) for out, source in CUSTOMER_MAP[1:]])
    sales = staging.select(F.col("sale_customer_id").alias("customer_id"), parse_sale_date("sale_date").alias("day"), state.alias("state"))
    sales = _combine_frequent(sales, "day", state=F.min("state")).dropna(subset=["customer_id"])
    days = sales.groupBy("customer_id", _by_day("day").alias("sale_day")).agg(F.min("state").alias("state"))
    by_day = Window.partitionBy("customer_id").orderBy("sale_day")
    day = F.col("sale_day.start").cast("date")
    changed = ~F.col("state").eqNullSafe(F.col("before"))
    versions = days.withColumn("before", F.lag("state").over(by_day)).filter(changed)
    return versions.select(
        "customer_id",
        F.row_number().over(by_day).alias("version"),
        *[F.col("state")[name].alias(name) for name in ATTRIBUTES],
        day.alias("valid_from"),
        F.date_sub(F.lead(day).over(by_day), 1).alias("valid_to"),
    )


def customer_history_job(staging: DataFrame, store: TableStore) -> DataFrame:
    """Write the history in place of an earlier one and return it."""
    run = store.new_run()
    store.write(run, "dim_customer_history", customer_history(staging))
    store.commit(run)
    return store.spark.read.parquet(store.run_path(run, "dim_customer_history"))


def revenue_by_country_at_sale(fact: DataFrame, dim_date: DataFrame, history: DataFrame) -> DataFrame:
    """Sales, buyers and revenue per country in which the customer lived on the day of sale.

    Every sale counts once.  ``has_version`` is false, with a NULL country, for sales
    without a customer or day, and before or without a first version.  Sales are summed
    per customer and day, then sorted together with the versions, and each takes the last
    version before it; no join compares days.
    """
    totals = fact.groupBy("customer_id", "date_id").agg(F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("sale_count"))
    dates = sized_side(dim_date.select(F.col("id").alias("date_id"), F.col("date").alias("day")))
    no_version = F.lit(None).cast("struct<country: string>")
    sales = totals.join(dates, "date_id", "left").select("customer_id", "day", no_version.alias("version"), "revenue", "sale_count")
    versions = history.select("customer_id", F.col("valid_from").alias("day"), F.struct("country").alias("version"))
    # On equal days the version comes first, so it holds for the sales of its first day.
    in_time = Window.partitionBy("customer_id").orderBy(F.col("day").asc_nulls_first(), F.col("version").isNull())
    current = F.last("version", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    dated = versions.unionByName(sales, allowMissingColumns=True).withColumn("version", current).filter("sale_count is not null")
    return (
        dated.groupBy(F.col("version").isNotNull().alias("has_version"), F.col("version.country").alias("country"), "customer_id")
        .agg(F.sum("sale_count").alias("sale_count"), F.sum("revenue").alias("revenue"))
        .groupBy("has_version", "country")
        .agg(
            F.sum("sale_count").cast("bigint").alias("sale_count"),
            F.count("customer_id").alias("customers"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )

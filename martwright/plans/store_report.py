"""Store sales at every level of place, and days that are unusual for a store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side
from martwright.plans.marts import sale_totals

#: A day is compared with so many earlier days on its weekday, at least and at most.
LEAST_DAYS, MOST_DAYS = 8, 26


def store_revenue_levels(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue and sales of all stores, each country, city and store, with the share of the level above.

    One pass over the store totals gives all four levels as grouping sets; ``level`` tells
    a subtotal from a country or city that is NULL in the data.
    """
    stores = sized_side(dim_store.select(F.col("id").alias("store_id"), "store_name", "city", "country"))
    rows = sale_totals(fact, "store_id").join(stores, "store_id")
    place = [F.col("country"), F.col("city"), F.col("store_id")]
    grouped = rows.groupingSets([place[:k] for k in range(4)], *place).agg(
        F.grouping_id().alias("id"),
        F.max("store_name").alias("store_name"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("sales").cast("bigint").alias("sale_count"),
    )
    # One bit for each column that is summed over.
    level = F.element_at(F.create_map(*[F.lit(v) for v in (7, "total", 3, "country", 1, "city", 0, "store")]), F.col("id").cast("int"))
    in_country = F.when(F.col("id") <= 1, F.struct("country"))
    in_city = F.when(F.col("id") == 0, F.struct("city"))
    above = F.when(F.col("id") < 7, F.sum("revenue").over(Window.partitionBy("id", in_country, in_city)))
    return grouped.select(
        level.alias("level"),
        "country",
        "city",
        F.col("store_id").cast("int").alias("store_id"),
        F.when(F.col("id") == 0, F.col("store_name")).alias("store_name"),
        "revenue",
        "sale_count",
        F.try_divide(F.col("revenue").cast("double"), above.cast("double")).alias("parent_share"),
    )


def _median(values: Column) -> Column:
    """Median of a sorted array of doubles; an even number of values has the mean of the middle two."""
    size = F.size(values)
    return (F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))) / 2


def unusual_store_days(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Days on which a store sold far more or less than on its latest days of the same weekday.

    Both the usual revenue and the usual deviation from it, a factor, are medians, so a
    few odd days do not hide others.  A store's first eight days of a weekday are not
    judged, nor are days without positive revenue.  Sales are summed per day first; a
    window holds one row for each of these.
    """
    dates = sized_side(dim_date.select(F.col("id").alias("date_id"), "date").dropna())
    days = sale_totals(fact.filter(F.col("store_id").isNotNull()), "store_id", "date_id").join(dates, "date_id")
    days = days.groupBy("store_id", "date").agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue")).filter("revenue > 0")
    earlier = Window.partitionBy("store_id", F.weekday("date")).orderBy("date").rowsBetween(-MOST_DAYS, -1)
    revenue = F.col("revenue").cast("double")

    def factor(value: Column) -> Column:
        return F.greatest(value / F.col("usual_revenue"), F.col("usual_revenue") / value)

    return (
        days.withColumn("before", F.collect_list(revenue).over(earlier))
        .filter(F.size("before") >= LEAST_DAYS)
        .withColumn("usual_revenue", _median(F.sort_array("before")))
        .withColumn("factors", F.sort_array(F.transform("before", factor)))
        .select(
            F.col("store_id").cast("int").alias("store_id"), "date", "revenue", "usual_revenue",
            factor(revenue).alias("factor"), _median(F.col("factors")).alias("usual_factor"),
        )
        .filter(F.col("factor") > F.pow("usual_factor", F.lit(4)))
    )

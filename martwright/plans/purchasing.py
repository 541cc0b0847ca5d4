"""Reports for purchasing: how long stock lasts, and what will sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import parse_sale_date
from martwright.operators.joins import sized_side
from martwright.runtime import materialize, materialize_measured

#: Days, up to the latest sale, whose sales give a product's rate.
RATE_DAYS = 90
#: Months that a forecast covers.
HORIZON = 12
#: The latest months that trend and season are learned from.
LEARNED_MONTHS = 48


def stock_cover(staging: DataFrame) -> DataFrame:
    """Per product: units in stock, units sold on the last ``RATE_DAYS`` days and the days that the stock lasts.

    Stock is that of the product's latest day that tells it (the smallest, if that day
    tells several).  ``days_left`` is null without stock or sales.
    """
    sales = staging.select(
        F.col("sale_product_id").alias("product_id"),
        parse_sale_date("sale_date").alias("day"),
        "product_quantity",
        "sale_quantity",
    ).dropna(subset=["product_id", "day"])
    per_day = sales.groupBy("product_id", "day").agg(F.min("product_quantity").alias("stock"), F.sum("sale_quantity").alias("units"))
    per_day, seen = materialize_measured(per_day, last_day=F.max("day"))
    recent = F.col("day") > F.date_sub(F.lit(seen["last_day"]).cast("date"), RATE_DAYS)
    cover = per_day.groupBy("product_id").agg(
        F.max_by("stock", F.when(F.col("stock").isNotNull(), F.col("day"))).alias("stock"),
        F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0)).alias("units_sold"),
    )
    days_left = F.when(F.col("units_sold") > 0, F.col("stock").cast("double") * RATE_DAYS / F.col("units_sold"))
    return cover.withColumn("days_left", days_left)


def monthly_category_revenue(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per category and month (its first day), without a last month that has not ended yet."""
    dates = sized_side(dim_date.select(F.col("id").alias("date_id"), F.col("date").alias("day")).dropna(), materialize_first=True)
    dated = fact.select("product_id", "date_id", "total_price").join(dates, "date_id")
    per_product = dated.groupBy("product_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("total_price").alias("revenue"), F.max("day").alias("last_day")
    )
    per_product, seen = materialize_measured(per_product, last_day=F.max("last_day"))
    products = dim_product.select(F.col("id").alias("product_id"), "category")
    ended = F.last_day("month") <= F.lit(seen["last_day"]).cast("date")
    return per_product.filter(ended).join(products, "product_id").groupBy("category", "month").agg(F.sum("revenue").cast("double").alias("revenue"))


def revenue_forecast(monthly: DataFrame) -> DataFrame:
    """Revenue of the next ``HORIZON`` months per category, from ``monthly`` (category, month, revenue).

    A month's season is its revenue against the mean of the year around it, averaged
    over the years.  A line through the revenue without season is carried on and
    multiplied by the season of each month to come.  ``trend`` and ``season`` show both
    parts.  With less than two years of months there is no season (1.0); the forecast
    is never below 0.  All categories are forecast from the latest month of any.  Months
    without sales are taken as unknown, not as 0.
    """
    monthly, seen = materialize_measured(monthly.filter("revenue is not null"), last_month=F.max("month"))
    last = F.lit(seen["last_month"]).cast("date")
    # Months before the latest one, as whole numbers up to 0.
    place = F.round(F.months_between("month", last)).cast("int")
    past = monthly.withColumn("place", place).filter(F.col("place") > -LEARNED_MONTHS).withColumn("calendar", F.month("month"))
    # Categories have one row a month, so the window is bounded by LEARNED_MONTHS.
    year = Window.partitionBy("category").orderBy("place").rangeBetween(-6, 5)
    around = past.withColumn("level", F.avg("revenue").over(year)).withColumn("months", F.count("revenue").over(Window.partitionBy("category")))
    full = F.col("place").between(F.min("place").over(Window.partitionBy("category")) + 6, -5)
    seasons = (
        around.withColumn("full", full)
        .filter(F.col("full") & (F.col("months") >= 24) & (F.col("level") > 0))
        .groupBy("category", "calendar")
        .agg(F.avg(F.col("revenue") / F.col("level")).alias("season"))
    )
    seasons = materialize(seasons).withColumnRenamed("category", "season_category").withColumnRenamed("calendar", "season_month")

    def with_season(rows: DataFrame) -> DataFrame:
        same = rows["category"].eqNullSafe(seasons["season_category"]) & (rows["calendar"] == seasons["season_month"])
        return rows.join(seasons, same, "left").drop("season_category", "season_month").withColumn("season", F.coalesce("season", F.lit(1.0)))

    level = F.when(F.col("season") > 0, F.col("revenue") / F.col("season"))
    lines = with_season(past).withColumn("level", level).groupBy("category").agg(
        F.coalesce(F.regr_slope("level", "place"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("level", "place"), F.avg("level")).alias("start"),
    )
    ahead = lines.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON)))).withColumn("month", F.add_months(last, F.col("ahead")))
    ahead = with_season(ahead.withColumn("calendar", F.month("month")))
    trend = F.greatest(F.col("start") + F.col("slope") * F.col("ahead"), F.lit(0.0))
    return ahead.select("category", "month", (trend * F.col("season")).alias("revenue"), trend.alias("trend"), "season").orderBy("category", "month")

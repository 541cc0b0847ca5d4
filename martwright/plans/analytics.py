"""Analytics over the marts and the star: statistics, period comparison,
sketches, calendar gaps and customer entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.text import normalise_email
from martwright.operators.components import components
from martwright.operators.joins import attach_group_total, sized_side
from martwright.operators.ranking import with_rank
from martwright.runtime import materialize, materialize_measured


def rating_sales_correlation(product_quality: DataFrame) -> DataFrame:
    """Pearson correlation of rating and units sold over products having both."""
    pairs = product_quality.filter(F.col("rating").isNotNull() & F.col("total_sold").isNotNull())
    x, y = F.col("rating").cast("double"), F.col("total_sold").cast("double")
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr(x, y).alias("__corr"),
        F.var_samp(x).alias("__vx"),
        F.var_samp(y).alias("__vy"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    return stats.select("pairs", F.when(ok, F.col("__corr")).alias("correlation"))


def rating_sales_regression(product_quality: DataFrame) -> DataFrame:
    """Least-squares line total_sold = intercept + slope * rating, with R squared."""
    pairs = product_quality.filter(F.col("rating").isNotNull() & F.col("total_sold").isNotNull())
    x, y = F.col("rating").cast("double"), F.col("total_sold").cast("double")
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp(x, y).alias("__cxy"),
        F.var_samp(x).alias("__vx"),
        F.var_samp(y).alias("__vy"),
        F.avg(x).alias("__mx"),
        F.avg(y).alias("__my"),
    )
    fit = (F.col("pairs") >= 2) & (F.col("__vx") > 0)
    slope = F.col("__cxy") / F.col("__vx")
    r2 = F.when(
        F.col("__vy") > 0, (F.col("__cxy") * F.col("__cxy")) / (F.col("__vx") * F.col("__vy"))
    )
    return stats.select(
        "pairs",
        F.when(fit, slope).alias("slope"),
        F.when(fit, F.col("__my") - slope * F.col("__mx")).alias("intercept"),
        F.when(fit, r2).alias("r2"),
    )


def month_over_month_revenue(time_sales: DataFrame) -> DataFrame:
    """Each month against the previous month present in the data."""
    cur = F.col("monthly_revenue").cast("double")
    prev = F.col("prev_month_revenue")
    change = cur - prev
    return time_sales.select(
        "year", "month",
        cur.alias("monthly_revenue"),
        prev.alias("prev_month_revenue"),
        change.alias("change"),
        F.when(prev != 0, change / prev).alias("change_ratio"),
    ).orderBy("year", "month")


def store_weekday_sales(fact: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, sale count and share of the store's revenue per store and day of week.

    Monday is 1; sales without a date have a NULL weekday of their own.  The
    fact is reduced to (store, day) before it meets the dimensions.
    """
    per_day = fact.groupBy("store_id", "date_id").agg(
        F.sum("total_price").alias("__sum"), F.count(F.lit(1)).alias("__rows")
    )
    stores = dim_store.select(F.col("id").alias("store_id"), "store_name")
    days = dim_date.select(F.col("id").alias("date_id"), (F.weekday("date") + 1).alias("weekday"))
    sales = per_day.join(stores, "store_id").join(days, "date_id").groupBy("store_id", "store_name", "weekday")
    # At most eight rows per store meet in the window.
    total = F.sum("revenue").over(Window.partitionBy("store_id")).cast("double")
    return sales.agg(
        F.sum("__sum").cast("decimal(20,2)").alias("revenue"), F.sum("__rows").alias("sale_count")
    ).withColumn("revenue_share", F.when(total != 0, F.col("revenue").cast("double") / total))


def monthly_seasonality(months: DataFrame) -> DataFrame:
    """How each calendar month sells against its year's average month, over all years.

    ``months`` has year, month and monthly_revenue.  Months without revenue are
    absent, not zero; each year weighs the same.
    """
    sales = months.filter("year is not null and month is not null").groupBy("year", "month").agg(
        F.sum("monthly_revenue").cast("double").alias("revenue")
    )
    average = F.avg("revenue").over(Window.partitionBy("year"))
    ratios = sales.filter("revenue is not null").withColumn("average", average).filter("average != 0")
    ratio = F.col("revenue") / F.col("average")
    return (
        ratios.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("year_count"),
            F.avg(ratio).alias("seasonal_index"),
            F.min(ratio).alias("lowest_ratio"),
            F.max(ratio).alias("highest_ratio"),
        )
        .orderBy("month")
    )


def year_over_year_revenue(time_sales: DataFrame) -> DataFrame:
    """Each month against the same month one year earlier (NULL when absent).

    Months are first summed to one row per (year, month); the prior year is
    found by equality on (year - 1, month), so a NULL month has no prior.
    The month table is bounded by the calendar, so the self-join is small.
    """
    months = time_sales.groupBy("year", "month").agg(
        F.sum("monthly_revenue").cast("decimal(20,2)").alias("monthly_revenue")
    )
    prior = months.select(
        (F.col("year") + 1).alias("__year"),
        F.col("month").alias("__month"),
        F.col("monthly_revenue").alias("prior_year_revenue"),
    )
    joined = months.join(
        prior, (months["year"] == prior["__year"]) & (months["month"] == prior["__month"]), "left"
    )
    change = (F.col("monthly_revenue") - F.col("prior_year_revenue")).cast("decimal(21,2)")
    return joined.select(
        "year", "month", "monthly_revenue", "prior_year_revenue",
        change.alias("change"),
        F.when(
            F.col("prior_year_revenue") != 0,
            change.cast("double") / F.col("prior_year_revenue").cast("double"),
        ).alias("change_ratio"),
    ).orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def pet_type_category_sales(staging: DataFrame) -> DataFrame:
    """Sales per (customer pet type, product pet category) and each pair's revenue share.

    Shows whether the owners of a pet type buy the products meant for it.
    Staging is read because the star keeps neither pet column; every staging
    sale counts, and a NULL pet type or category is a group of its own.
    ``revenue_share`` is the pair's part of its pet type's revenue (NULL when
    that revenue is zero or unknown).  One aggregation combined map-side,
    written once (staging is scanned once), then the pet-type totals as a
    partial aggregate of that small table joined back.
    """
    pairs = materialize(
        staging.groupBy(F.col("customer_pet_type").alias("pet_type"), "pet_category").agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("sale_quantity").cast("bigint").alias("units"),
            F.sum("sale_total_price").cast("decimal(20,2)").alias("revenue"),
        )
    )
    with_total = attach_group_total(pairs, ["pet_type"], "revenue", "pet_type_revenue")
    share = F.when(
        F.col("pet_type_revenue") != 0,
        F.col("revenue").cast("double") / F.col("pet_type_revenue").cast("double"),
    )
    return with_total.select(
        "pet_type", "pet_category", "sales", "units", "revenue",
        F.col("pet_type_revenue").cast("decimal(20,2)").alias("pet_type_revenue"),
        share.alias("revenue_share"),
    ).orderBy(F.col("pet_type").asc_nulls_first(), F.col("revenue").desc_nulls_last(), F.col("pet_category").asc_nulls_first())


def customer_purchase_cohorts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Buying customers by the month of their first purchase, followed month by month.

    One row per (cohort month, months since the first purchase) in which any
    customer of the cohort bought: active customers, their revenue and sale
    count, the cohort's size and the active share of it (retention).  Sales
    without a customer, or whose date has no year or month, are left out.

    The fact is first reduced to one row per (customer, month), aggregated
    map-side so a customer holding many sales costs one row per month; that
    table is written once and both the first months and the cohort cells
    read it.
    """
    dates = sized_side(dim_date.select(F.col("id").alias("__did"), "year", "month"))
    by_date = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "date_id")
        .agg(F.sum("total_price").alias("__rev"), F.count(F.lit(1)).alias("__n"))
    )
    month_index = F.col("year") * 12 + F.col("month") - 1
    customer_months = materialize(
        by_date.join(dates, by_date["date_id"] == dates["__did"])
        .filter(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("customer_id", month_index.alias("__m"))
        .agg(F.sum("__rev").alias("__rev"), F.sum("__n").alias("__n"))
    )
    firsts = customer_months.groupBy(F.col("customer_id").alias("__cid")).agg(F.min("__m").alias("__first"))
    cells = (
        customer_months.join(firsts, customer_months["customer_id"] == firsts["__cid"])
        .groupBy("__first", (F.col("__m") - F.col("__first")).alias("__k"))
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("__rev").cast("decimal(20,2)").alias("revenue"),
            F.sum("__n").cast("bigint").alias("sales"),
        )
    )
    sizes = firsts.groupBy(F.col("__first").alias("__c")).agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = cells.join(sizes, cells["__first"] == sizes["__c"])
    return joined.select(
        F.floor(F.col("__first") / 12).cast("int").alias("cohort_year"),
        (F.pmod(F.col("__first"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("__k").cast("int").alias("months_since_first"),
        "active_customers",
        "revenue",
        "sales",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    ).orderBy("cohort_year", "cohort_month", "months_since_first")


def customer_segments(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Buying customers scored from 1 to 5 by recency, frequency and money spent.

    A score is five times the share of customers that do equally well or
    worse, rounded up; equal values share a score and NULL is worst.
    ``recency_days`` counts from the customer's latest sale day to the latest
    of all, NULL if none of its sales has a known day.  Only sales of
    customers in ``dim_customer`` count.
    """
    days = sized_side(dim_date.groupBy(F.col("id").alias("__did")).agg(F.max("date").alias("__day")))
    per_day = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "date_id")
        .agg(F.sum("total_price").alias("__sum"), F.count(F.lit(1)).alias("__n"))
    )
    per_customer = (
        per_day.join(days, per_day["date_id"] == days["__did"], "left")
        .groupBy("customer_id")
        .agg(
            F.max("__day").alias("__last"),
            F.sum("__n").cast("bigint").alias("purchase_count"),
            F.sum("__sum").cast("decimal(20,2)").alias("total_spent"),
        )
    )
    known = dim_customer.select(F.col("id").alias("customer_id"))
    base, seen = materialize_measured(
        per_customer.join(known, "customer_id", "left_semi"), rows=F.count(F.lit(1)), latest=F.max("__last")
    )
    rows = seen["rows"]
    scored = base.withColumn("recency_days", F.date_diff(F.lit(seen["latest"]).cast("date"), "__last"))
    source = scored
    for measure, score, descending in (
        ("recency_days", "recency_score", False),
        ("purchase_count", "frequency_score", True),
        ("total_spent", "monetary_score", True),
    ):
        scored = with_rank(scored, measure, "__rank", descending, nulls_last=True, rows=rows, source=source)
        share = F.expr(f"cast((5 * ({rows}L - __rank + 1) + {rows}L - 1) div {max(rows, 1)}L as int)")
        scored = scored.withColumn(score, share).drop("__rank")
    return scored.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "recency_days", "purchase_count", "total_spent",
        "recency_score", "frequency_score", "monetary_score",
        F.concat("recency_score", "frequency_score", "monetary_score").alias("segment"),
    )


def seller_customer_country_revenue(
    fact: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Revenue, sales and buyers per (seller country, customer country).

    Every sale counts: a seller or customer that is NULL or missing from its
    dimension gives a NULL country, so the revenue adds up to the fact's.
    ``buyers`` counts distinct non-NULL customers; ``cross_border`` is true
    when both countries are known and differ.  The fact is reduced step by
    step, (seller, customer) then (seller country, customer), each step
    aggregated map-side before its shuffle, so every join meets fewer rows
    and a seller holding a large share of the sales is combined early.
    """
    sellers = sized_side(dim_seller.select(F.col("id").alias("__sid"), F.col("country").alias("seller_country")))
    customers = sized_side(
        dim_customer.select(F.col("id").alias("__cid"), F.col("country").alias("customer_country"))
    )
    pairs = fact.groupBy("seller_id", "customer_id").agg(
        F.sum("total_price").alias("__rev"), F.count(F.lit(1)).alias("__n")
    )
    by_seller_country = (
        pairs.join(sellers, pairs["seller_id"] == sellers["__sid"], "left")
        .groupBy("seller_country", "customer_id")
        .agg(F.sum("__rev").alias("__rev"), F.sum("__n").alias("__n"))
    )
    flows = (
        by_seller_country.join(customers, by_seller_country["customer_id"] == customers["__cid"], "left")
        .groupBy("seller_country", "customer_country")
        .agg(
            F.sum("__n").cast("bigint").alias("sales"),
            F.sum("__rev").cast("decimal(20,2)").alias("revenue"),
            F.count("customer_id").alias("buyers"),
        )
    )
    return flows.select(
        "seller_country", "customer_country", "sales", "revenue", "buyers",
        (F.col("seller_country") != F.col("customer_country")).alias("cross_border"),
    ).orderBy(
        F.col("revenue").desc_nulls_last(),
        F.col("seller_country").asc_nulls_first(),
        F.col("customer_country").asc_nulls_first(),
    )


def missing_sale_months(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Calendar months between the first and last sale month with no sale."""
    used = fact.select("date_id").distinct()
    dates = sized_side(dim_date.select(F.col("id").alias("__did"), "year", "month"))
    months = (
        used.join(dates, used["date_id"] == dates["__did"])
        .select("year", "month")
        .filter(F.col("year").isNotNull())
        .distinct()
    )
    first_of = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    span = months.agg(F.min(first_of).alias("__lo"), F.max(first_of).alias("__hi"))
    calendar = span.select(
        F.explode(F.sequence("__lo", "__hi", F.expr("interval 1 month"))).alias("__m")
    ).select(F.year("__m").alias("year"), F.month("__m").alias("month"))
    return calendar.join(months, ["year", "month"], "left_anti").orderBy("year", "month")


def approx_buyers_by_country(fact: DataFrame, dim_customer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per country.

    The fact is first reduced to its distinct customers, so a customer with a
    large share of the sales is one row in the join.
    """
    buyers = fact.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    customers = sized_side(dim_customer.select(F.col("id").alias("__cid"), "country"))
    joined = buyers.join(customers, buyers["customer_id"] == customers["__cid"])
    return joined.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd=rsd).cast("bigint").alias("buyers")
    )


def approx_check_quantiles_by_store(
    fact: DataFrame, dim_store: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of sale totals per store.

    ``percentile_approx`` keeps mergeable quantile summaries (rank error at
    most n / accuracy) and returns values present in the data.
    """
    stores = sized_side(dim_store.select(F.col("id").alias("__sid"), "store_name").distinct())
    # Summaries are made before the join, which then meets one row per store.
    per_store = (
        fact.filter(F.col("total_price").isNotNull())
        .groupBy("store_id")
        .agg(F.percentile_approx("total_price", [0.5, 0.9], accuracy).alias("__q"))
    )
    return per_store.join(stores, per_store["store_id"] == stores["__sid"]).select(
        F.col("__sid").cast("int").alias("store_id"), "store_name",
        F.col("__q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(10,2)").alias("p90"),
    )


def customer_email_entities(staging: DataFrame) -> DataFrame:
    """Customer ids linked, directly or through others, by a shared email."""
    pairs = staging.select(
        F.col("sale_customer_id").alias("customer_id"),
        normalise_email("customer_email").alias("email"),
    ).filter(F.col("customer_id").isNotNull())
    labelled = components(pairs, "customer_id", "email")
    sizes = labelled.groupBy(F.col("component").alias("__c")).agg(F.count(F.lit(1)).alias("entity_size"))
    return labelled.join(sizes, labelled["component"] == sizes["__c"]).select(
        F.col("node").alias("customer_id"),
        F.col("component").alias("entity_id"),
        "entity_size",
    )

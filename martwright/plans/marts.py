"""The six reporting marts over a star (fact + dimensions).

Every mart aggregates the fact by its foreign key first (map-side partial
aggregation, so a hot product or customer is combined before the shuffle),
then joins the dimension, so the join sees one row per key instead of one
row per sale.  Entity-level results are materialised once; ranks and group
totals read that copy.  Global ranks use the range-partitioned rank of
``martwright.operators.ranking``; group totals are partial aggregates joined
back, never single-task windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import attach_group_total, sized_side
from martwright.operators.ranking import top_flag, with_rank
from martwright.runtime import materialize_counted

MONEY = "decimal(20,2)"


def sale_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Per key: revenue, priced (sales with a total), units, counted (sales with units) and sales.

    ``sales`` is a fact, or totals that this function made for finer keys or for parts of
    a fact; so a mart can be built from stored totals without reading the fact again.
    """
    if "priced" in sales.columns:
        return sales.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("revenue", "priced", "units", "counted", "sales")])
    return sales.groupBy(*keys).agg(
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("priced"),
        F.sum("quantity").alias("units"),
        F.count("quantity").alias("counted"),
        F.count(F.lit(1)).alias("sales"),
    )


def average_check(totals: DataFrame) -> Column:
    """Mean total of the priced sales, rounded half up; a wide dividend gives a quotient of scale 6."""
    return F.try_divide(totals["revenue"].cast("decimal(38,2)"), totals["priced"]).cast("decimal(14,6)")


# ---------------------------------------------------------------- products
def product_sales_base(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every catalogue product with units and revenue (NULL when never sold)."""
    sales = sale_totals(fact.filter(F.col("product_id").isNotNull()), "product_id").select(
        F.col("product_id").alias("__pid"), F.col("units").alias("total_quantity"), F.col("revenue").alias("total_revenue")
    )
    products = dim_product.select(
        F.col("id").alias("product_id"), "name", "category", "rating", "reviews"
    )
    joined = products.join(sales, products["product_id"] == sales["__pid"], "left")
    return joined.select(
        "product_id", "name", "category", "rating", "reviews",
        F.col("total_quantity").cast("bigint"),
        F.col("total_revenue").cast(MONEY),
    )


def dm_product_sales(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    base, rows = materialize_counted(product_sales_base(fact, dim_product))
    ranked = with_rank(base, "total_quantity", "sales_rank", descending=True, nulls_last=True, rows=rows, source=base)
    flagged = ranked.withColumn("is_top10", top_flag("sales_rank", 10))
    out = attach_group_total(flagged, ["category"], "total_revenue", "category_revenue", source=base)
    return out.select(
        "product_id", "name", "category", "rating", "reviews", "total_quantity",
        "total_revenue", "sales_rank", "is_top10",
        F.col("category_revenue").cast("decimal(30,2)"),
    ).orderBy(F.col("total_quantity").desc_nulls_last(), F.col("product_id").asc_nulls_last())


# --------------------------------------------------------------- customers
def customer_sales_base(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Buying customers with total, average check and purchase count."""
    totals = sale_totals(fact.filter(F.col("customer_id").isNotNull()), "customer_id")
    per_key = totals.select("customer_id", "revenue", average_check(totals).alias("__avg"), "sales")
    customers = dim_customer.select("id", "first_name", "last_name", "country")
    joined = customers.join(per_key, customers["id"] == per_key["customer_id"])
    # Grouping by the joined attributes keeps the join's multiplicity: a
    # dimension row repeated k times counts its sales k times.
    return joined.groupBy(
        F.col("id").alias("customer_id"), "first_name", "last_name", "country"
    ).agg(
        F.sum("revenue").cast(MONEY).alias("total_spent"),
        F.max("__avg").cast("decimal(14,6)").alias("avg_check"),
        F.sum("sales").cast("bigint").alias("purchase_count"),
    )


def dm_customer_sales(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    base, rows = materialize_counted(customer_sales_base(fact, dim_customer))
    ranked = with_rank(base, "total_spent", "spending_rank", descending=True, nulls_last=True, rows=rows, source=base)
    flagged = ranked.withColumn("is_top10", top_flag("spending_rank", 10)).withColumn("__one", F.lit(1))
    out = attach_group_total(
        flagged, ["country"], "__one", "customers_in_country", source=base.withColumn("__one", F.lit(1))
    )
    return out.select(
        "customer_id", "first_name", "last_name", "country", "total_spent", "avg_check",
        "purchase_count", "spending_rank", "is_top10",
        F.col("customers_in_country").cast("bigint"),
    ).orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc_nulls_last())


# -------------------------------------------------------------------- time
def time_sales_base(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per (year, month, quarter) with revenue, mean units and sale count."""
    per_day = sale_totals(fact, "date_id")
    dates = sized_side(dim_date.select(F.col("id").alias("__did"), "year", "month", "quarter"))
    joined = per_day.join(dates, per_day["date_id"] == dates["__did"])
    return joined.groupBy("year", "month", "quarter").agg(
        F.sum("revenue").cast(MONEY).alias("monthly_revenue"),
        F.try_divide(F.sum("units").cast("double"), F.sum("counted")).alias("avg_order_size"),
        F.sum("sales").cast("bigint").alias("order_count"),
    )


def dm_time_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    months = time_sales_base(fact, dim_date)
    # At most twelve rows per calendar year: the whole-table window below is
    # bounded by the calendar, not by the data volume.
    in_year = Window.partitionBy("year")
    # Quarter breaks ties left when the date dimension lacks a month.
    in_time = Window.orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), F.col("quarter").asc_nulls_first()
    )
    return months.select(
        "year", "month", "quarter", "monthly_revenue", "avg_order_size", "order_count",
        F.sum("monthly_revenue").over(in_year).cast("decimal(30,2)").alias("yearly_revenue"),
        F.coalesce(
            F.lag("monthly_revenue", 1).over(in_time).cast("double"), F.lit(0.0)
        ).alias("prev_month_revenue"),
    ).orderBy("year", "month", "quarter")


# ------------------------------------------------------------------ stores
def store_sales_base(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    totals = sale_totals(fact, "store_id")
    per_key = totals.select("store_id", "revenue", average_check(totals).alias("__avg"), "sales")
    stores = sized_side(dim_store.select(F.col("id").alias("__sid"), "store_name", "city", "country"))
    joined = per_key.join(stores, per_key["store_id"] == stores["__sid"])
    return joined.groupBy(
        F.col("__sid").cast("int").alias("store_id"), "store_name", "city", "country"
    ).agg(
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.max("__avg").cast("decimal(14,6)").alias("avg_check"),
        F.sum("sales").cast("bigint").alias("order_count"),
    )


def dm_store_sales(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    base, rows = materialize_counted(store_sales_base(fact, dim_store))
    ranked = with_rank(base, "total_revenue", "revenue_rank", descending=True, nulls_last=True, rows=rows, source=base)
    flagged = ranked.withColumn("is_top5", top_flag("revenue_rank", 5))
    out = attach_group_total(flagged, ["city"], "total_revenue", "city_revenue", source=base)
    out = attach_group_total(out, ["country"], "total_revenue", "country_revenue", source=base)
    return out.select(
        "store_id", "store_name", "city", "country", "total_revenue", "avg_check",
        "order_count", "revenue_rank", "is_top5",
        F.col("city_revenue").cast("decimal(30,2)"),
        F.col("country_revenue").cast("decimal(30,2)"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last())


# --------------------------------------------------------------- suppliers
def supplier_sales_base(fact: DataFrame, dim_supplier: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Suppliers with revenue, sale-weighted mean list price and sale count.

    The fact is first reduced to (supplier, product) pairs, so the product
    join sees a hot product once per supplier rather than once per sale.
    """
    pairs = sale_totals(fact.filter(F.col("product_id").isNotNull()), "supplier_id", "product_id")
    prices = dim_product.select(F.col("id").alias("__pid"), F.col("price").alias("__price"))
    priced = pairs.join(prices, pairs["product_id"] == prices["__pid"])
    per_supplier = priced.groupBy("supplier_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("__price") * F.col("sales")).alias("__price_sum"),
        F.sum(F.when(F.col("__price").isNotNull(), F.col("sales"))).alias("__price_n"),
        F.sum("sales").alias("sales"),
    )
    suppliers = sized_side(
        dim_supplier.select(
            F.col("id").alias("__sid"), "supplier_name", F.col("country").alias("supplier_country")
        )
    )
    joined = per_supplier.join(suppliers, per_supplier["supplier_id"] == suppliers["__sid"])
    grouped = joined.groupBy(
        F.col("__sid").cast("int").alias("supplier_id"), "supplier_name", "supplier_country"
    ).agg(
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.sum("__price_sum").alias("__price_sum"),
        F.sum("__price_n").alias("__price_n"),
        F.sum("sales").cast("bigint").alias("order_count"),
    )
    # decimal(38,2) / bigint is computed at scale 6 with HALF_UP rounding.
    avg_price = F.try_divide(F.col("__price_sum"), F.col("__price_n")).cast("decimal(14,6)")
    return grouped.select(
        "supplier_id", "supplier_name", "supplier_country", "total_revenue",
        avg_price.alias("avg_product_price"), "order_count",
    )


def dm_supplier_sales(fact: DataFrame, dim_supplier: DataFrame, dim_product: DataFrame) -> DataFrame:
    base, rows = materialize_counted(supplier_sales_base(fact, dim_supplier, dim_product))
    ranked = with_rank(base, "total_revenue", "revenue_rank", descending=True, nulls_last=True, rows=rows, source=base)
    flagged = ranked.withColumn("is_top5", top_flag("revenue_rank", 5))
    out = attach_group_total(flagged, ["supplier_country"], "total_revenue", "country_revenue", source=base)
    return out.select(
        "supplier_id", "supplier_name", "supplier_country", "total_revenue",
        "avg_product_price", "order_count", "revenue_rank", "is_top5",
        F.col("country_revenue").cast("decimal(30,2)"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("supplier_id").asc_nulls_last())


# ----------------------------------------------------------------- sellers
def seller_sales_base(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Sellers with a sale: revenue, average check and sale count."""
    totals = sale_totals(fact.filter(F.col("seller_id").isNotNull()), "seller_id")
    per_key = totals.select("seller_id", "revenue", average_check(totals).alias("__avg"), "sales")
    sellers = sized_side(dim_seller.select(F.col("id").alias("__sid"), "first_name", "last_name", "country"))
    joined = per_key.join(sellers, per_key["seller_id"] == sellers["__sid"])
    return joined.groupBy(
        F.col("__sid").alias("seller_id"), "first_name", "last_name", "country"
    ).agg(
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.max("__avg").cast("decimal(14,6)").alias("avg_check"),
        F.sum("sales").cast("bigint").alias("order_count"),
    )


def dm_seller_sales(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per-seller mart: revenue, average check, sale count, rank, top-10 flag, country revenue."""
    base, rows = materialize_counted(seller_sales_base(fact, dim_seller))
    ranked = with_rank(base, "total_revenue", "revenue_rank", descending=True, nulls_last=True, rows=rows, source=base)
    flagged = ranked.withColumn("is_top10", top_flag("revenue_rank", 10))
    out = attach_group_total(flagged, ["country"], "total_revenue", "country_revenue", source=base)
    return out.select(
        "seller_id", "first_name", "last_name", "country", "total_revenue", "avg_check",
        "order_count", "revenue_rank", "is_top10",
        F.col("country_revenue").cast("decimal(30,2)"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_last())


# ----------------------------------------------------------------- quality
def product_quality_base(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    sold = sale_totals(fact.filter(F.col("product_id").isNotNull()), "product_id").select(
        F.col("product_id").alias("__pid"), F.col("units").alias("total_sold")
    )
    products = dim_product.select(F.col("id").alias("product_id"), "name", "category", "rating", "reviews")
    joined = products.join(sold, products["product_id"] == sold["__pid"], "left")
    return joined.select(
        "product_id", "name", "category", "rating", "reviews", F.col("total_sold").cast("bigint")
    )


def dm_product_quality(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    base, rows = materialize_counted(product_quality_base(fact, dim_product))
    out = with_rank(base, "rating", "rating_desc_rank", descending=True, nulls_last=True, rows=rows, source=base)
    out = with_rank(out, "rating", "rating_asc_rank", descending=False, nulls_last=False, rows=rows, source=base)
    out = with_rank(out, "reviews", "reviews_rank", descending=True, nulls_last=True, rows=rows, source=base)
    return out.select(
        "product_id", "name", "category", "rating", "reviews", "total_sold",
        "rating_desc_rank", "rating_asc_rank", "reviews_rank",
    ).orderBy(F.col("rating").desc_nulls_last(), F.col("product_id").asc_nulls_last())


# The six reporting marts, each a function of a star {table name: DataFrame}.
MART_BUILDERS = {
    "dm_product_sales": lambda star: dm_product_sales(star["fact_sales"], star["dim_product"]),
    "dm_customer_sales": lambda star: dm_customer_sales(star["fact_sales"], star["dim_customer"]),
    "dm_time_sales": lambda star: dm_time_sales(star["fact_sales"], star["dim_date"]),
    "dm_store_sales": lambda star: dm_store_sales(star["fact_sales"], star["dim_store"]),
    "dm_supplier_sales": lambda star: dm_supplier_sales(star["fact_sales"], star["dim_supplier"], star["dim_product"]),
    "dm_product_quality": lambda star: dm_product_quality(star["fact_sales"], star["dim_product"]),
}


def build_marts(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six marts over a star given as {table name: DataFrame}."""
    return {name: build(star) for name, build in MART_BUILDERS.items()}

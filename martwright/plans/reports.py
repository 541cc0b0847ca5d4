"""Report queries over the marts: top-N lists, roll-ups and trends.

Top-N lists are ``orderBy(...).limit(n)``, which Spark runs as a per-partition
top-N followed by a merge (``TakeOrderedAndProject``), never a full sort.
The mart key is the last sort key so that ties across the cut are resolved
the same way on every run.  Roll-ups re-aggregate the marts with partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOTAL = "decimal(30,2)"


def _top(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    return df.orderBy(*order).limit(n).select(*columns)


def best_selling_products(product_sales: DataFrame) -> DataFrame:
    return _top(
        product_sales,
        [F.col("total_quantity").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
        10,
        ["product_id", "name", "category", "total_quantity", "total_revenue"],
    )


def revenue_by_category(product_sales: DataFrame) -> DataFrame:
    return (
        product_sales.groupBy("category")
        .agg(F.sum("total_revenue").cast(TOTAL).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


def top_rated_catalogue(product_sales: DataFrame) -> DataFrame:
    return _top(
        product_sales,
        [F.col("rating").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
        10,
        ["name", "category", "rating", "reviews"],
    )


def top_customers(customer_sales: DataFrame) -> DataFrame:
    return _top(
        customer_sales,
        [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc_nulls_last()],
        10,
        ["customer_id", "first_name", "last_name", "country", "total_spent"],
    )


def customers_by_country(customer_sales: DataFrame) -> DataFrame:
    return (
        customer_sales.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("total_spent").cast(TOTAL).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_last())
    )


def top_average_check(customer_sales: DataFrame) -> DataFrame:
    return _top(
        customer_sales,
        [F.col("avg_check").desc_nulls_last(), F.col("customer_id").asc_nulls_last()],
        10,
        ["customer_id", "first_name", "last_name", "avg_check"],
    )


def monthly_trend(time_sales: DataFrame) -> DataFrame:
    return time_sales.select(
        "year", "month", "monthly_revenue", "avg_order_size", "order_count"
    ).orderBy("year", "month")


def yearly_trend(time_sales: DataFrame) -> DataFrame:
    return (
        time_sales.groupBy("year")
        .agg(F.sum("monthly_revenue").cast(TOTAL).alias("yearly_revenue"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def top_stores(store_sales: DataFrame) -> DataFrame:
    return _top(
        store_sales,
        [F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last()],
        5,
        ["store_name", "city", "country", "total_revenue", "avg_check"],
    )


def sales_by_city(store_sales: DataFrame) -> DataFrame:
    rolled = store_sales.groupBy("city", "country").agg(
        F.sum("total_revenue").cast(TOTAL).alias("total_revenue")
    )
    return _top(
        rolled,
        [
            F.col("total_revenue").desc_nulls_last(),
            F.col("city").asc_nulls_last(),
            F.col("country").asc_nulls_last(),
        ],
        10,
        ["city", "country", "total_revenue"],
    )


def top_suppliers(supplier_sales: DataFrame) -> DataFrame:
    return _top(
        supplier_sales,
        [F.col("total_revenue").desc_nulls_last(), F.col("supplier_id").asc_nulls_last()],
        5,
        ["supplier_name", "supplier_country", "total_revenue", "avg_product_price"],
    )


def sales_by_supplier_country(supplier_sales: DataFrame) -> DataFrame:
    return (
        supplier_sales.groupBy("supplier_country")
        .agg(F.sum("total_revenue").cast(TOTAL).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("supplier_country").asc_nulls_last())
    )


def highest_rated_products(product_quality: DataFrame) -> DataFrame:
    return _top(
        product_quality,
        [F.col("rating").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
        10,
        ["name", "category", "rating", "reviews", "total_sold"],
    )


def lowest_rated_products(product_quality: DataFrame) -> DataFrame:
    """Lowest ratings first; products without a rating come last."""
    return _top(
        product_quality,
        [F.col("rating").asc_nulls_last(), F.col("product_id").asc_nulls_last()],
        10,
        ["name", "category", "rating", "reviews", "total_sold"],
    )


def rating_vs_sales_list(product_quality: DataFrame) -> DataFrame:
    return _top(
        product_quality,
        [F.col("total_sold").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
        10,
        ["name", "rating", "total_sold"],
    )


def most_reviewed_products(product_quality: DataFrame) -> DataFrame:
    return _top(
        product_quality,
        [F.col("reviews").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
        10,
        ["name", "category", "reviews", "rating"],
    )


def top_products_report(product_sales_mart: DataFrame) -> DataFrame:
    """All product-mart columns of the ten best-ranked products."""
    return _top(
        product_sales_mart,
        [F.col("sales_rank").asc_nulls_last(), F.col("product_id").asc_nulls_last()],
        10,
        [
            "product_id", "name", "category", "rating", "reviews", "total_quantity",
            "total_revenue", "sales_rank", "is_top10", "category_revenue",
        ],
    )


def top_products_per_category(product_sales: DataFrame, per_category: int = 3) -> DataFrame:
    """Best sellers within each category, ties kept.

    ``rank() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so a category holding most products ships only its top rows.
    """
    in_category = Window.partitionBy("category").orderBy(F.col("total_quantity").desc())
    return (
        product_sales.filter(F.col("total_quantity").isNotNull())
        .withColumn("rank_in_category", F.rank().over(in_category))
        .filter(F.col("rank_in_category") <= per_category)
        .select("category", "product_id", "name", "total_quantity", "rank_in_category")
        .orderBy(
            F.col("category").asc_nulls_first(),
            "rank_in_category",
            F.col("product_id").asc_nulls_last(),
        )
    )

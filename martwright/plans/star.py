"""Flat staging sales into a star: six dimensions and the sales fact.

Natural-key dimensions (customer, seller, product) keep one source row per
id; name-keyed dimensions (store, supplier) and the date dimension get dense
surrogate ids in code-point / date order with the NULL member first.  The
fact keeps every staging row whose store, supplier and parsed date resolve;
the three lookups are broadcast when the dimension's measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import parse_sale_date
from martwright.operators.dedup import one_row_per_key
from martwright.operators.joins import sized_side
from martwright.operators.ranking import sort_key, with_sequence
from martwright.runtime import materialize_counted
from martwright.schemas import (
    CUSTOMER_MAP,
    PRODUCT_MAP,
    SELLER_MAP,
    STORE_MAP,
    SUPPLIER_MAP,
)


def dim_customer(staging: DataFrame) -> DataFrame:
    """One row per sale_customer_id (NULL is one row), attributes as stored."""
    return one_row_per_key(staging, CUSTOMER_MAP)


def dim_seller(staging: DataFrame) -> DataFrame:
    """One row per sale_seller_id (NULL is one row), attributes as stored."""
    return one_row_per_key(staging, SELLER_MAP)


def dim_product(staging: DataFrame) -> DataFrame:
    """One row per sale_product_id (NULL is one row), attributes as stored."""
    return one_row_per_key(staging, PRODUCT_MAP)


def _members(df: DataFrame, rows: int | None) -> tuple[DataFrame, int]:
    """Counted members: ``rows`` bounds them (distinct keys never outnumber
    staging rows); without a bound they are written out and counted."""
    return (df, rows) if rows is not None else materialize_counted(df)


def _named_dim(staging: DataFrame, mapping: list[tuple[str, str]], rows: int | None) -> DataFrame:
    key = mapping[0][0]
    members, bound = _members(one_row_per_key(staging, mapping), rows)
    numbered = with_sequence(members, [sort_key(key)], "id", start=1, rows=bound)
    return numbered.select(*[out for out, _ in mapping], "id")


def dim_store(staging: DataFrame, staging_rows: int | None = None) -> DataFrame:
    """One row per exact store_name, id 1.. in code-point order, NULL name first.

    ``staging_rows``, when known, bounds the member count.
    """
    return _named_dim(staging, STORE_MAP, staging_rows)


def dim_supplier(staging: DataFrame, staging_rows: int | None = None) -> DataFrame:
    """One row per exact supplier_name, id 1.. in code-point order, NULL name first."""
    return _named_dim(staging, SUPPLIER_MAP, staging_rows)


def date_parts(date_col: str = "date") -> list:
    d = F.col(date_col)
    return [
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
    ]


def dim_date(staging: DataFrame, staging_rows: int | None = None) -> DataFrame:
    """One row per distinct parsed sale date (NULL when unparsable), dense ids by date."""
    dates, bound = _members(
        staging.select(parse_sale_date("sale_date").alias("date")).distinct(), staging_rows
    )
    numbered = with_sequence(dates, [sort_key("date")], "id", start=1, rows=bound)
    return numbered.select("date", "id", *date_parts("date"))


def resolvable_sales(staging: DataFrame) -> DataFrame:
    """Staging rows that can reach the fact, with the parsed date."""
    return (
        staging.select(
            "sale_customer_id", "sale_seller_id", "sale_product_id",
            "store_name", "supplier_name",
            parse_sale_date("sale_date").alias("sale_day"),
            "sale_quantity", "sale_total_price",
        )
        .filter(
            F.col("store_name").isNotNull()
            & F.col("supplier_name").isNotNull()
            & F.col("sale_day").isNotNull()
        )
    )


def resolve_keys(
    sales: DataFrame,
    dim_store_: DataFrame,
    dim_supplier_: DataFrame,
    dim_date_: DataFrame,
    dim_rows: dict[str, int] | None = None,
) -> DataFrame:
    """Attach store_id, supplier_id and date_id by exact name / date equality.

    ``dim_rows`` holds measured row counts by table name (``dim_store`` ...);
    a dimension within the broadcast bound is broadcast, so the sales are
    never shuffled for the lookup.
    """
    rows = dim_rows or {}
    stores = sized_side(
        dim_store_.select(F.col("store_name").alias("__store"), F.col("id").alias("store_id")),
        rows=rows.get("dim_store"),
    )
    suppliers = sized_side(
        dim_supplier_.select(F.col("supplier_name").alias("__supplier"), F.col("id").alias("supplier_id")),
        rows=rows.get("dim_supplier"),
    )
    dates = sized_side(
        dim_date_.select(F.col("date").alias("__day"), F.col("id").alias("date_id")),
        rows=rows.get("dim_date"),
    )
    return (
        sales.join(stores, sales["store_name"] == stores["__store"])
        .join(suppliers, F.col("supplier_name") == suppliers["__supplier"])
        .join(dates, F.col("sale_day") == dates["__day"])
    )


def fact_columns(resolved: DataFrame, id_col) -> DataFrame:
    return resolved.select(
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        F.col("store_id").cast("int"),
        F.col("supplier_id").cast("int"),
        F.col("date_id").cast("int"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
        id_col.alias("id"),
    )


def fact_sales(
    staging: DataFrame,
    dim_store_: DataFrame,
    dim_supplier_: DataFrame,
    dim_date_: DataFrame,
    dim_rows: dict[str, int] | None = None,
) -> DataFrame:
    """One row per resolvable staging row; ``id`` is unique (not dense)."""
    resolved = resolve_keys(resolvable_sales(staging), dim_store_, dim_supplier_, dim_date_, dim_rows)
    return fact_columns(resolved, F.monotonically_increasing_id())


def build_star(staging: DataFrame) -> dict[str, DataFrame]:
    """The seven star tables as lazy DataFrames (dimension ids are materialised)."""
    stores, suppliers, dates = dim_store(staging), dim_supplier(staging), dim_date(staging)
    return {
        "dim_customer": dim_customer(staging),
        "dim_seller": dim_seller(staging),
        "dim_product": dim_product(staging),
        "dim_store": stores,
        "dim_supplier": suppliers,
        "dim_date": dates,
        "fact_sales": fact_sales(staging, stores, suppliers, dates),
    }

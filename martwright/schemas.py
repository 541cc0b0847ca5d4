"""Explicit schemas of the staging table, the star and the marts."""

from __future__ import annotations

from pyspark.sql import types as T

# Staging: the 50 columns of the flat sales table in load order, with the
# declared maximum text lengths (None = unbounded text).
STAGING_COLUMNS: list[tuple[str, T.DataType, int | None]] = [
    ("id", T.IntegerType(), None),
    ("customer_first_name", T.StringType(), 100),
    ("customer_last_name", T.StringType(), 100),
    ("customer_age", T.IntegerType(), None),
    ("customer_email", T.StringType(), 200),
    ("customer_country", T.StringType(), 100),
    ("customer_postal_code", T.StringType(), 50),
    ("customer_pet_type", T.StringType(), 50),
    ("customer_pet_name", T.StringType(), 100),
    ("customer_pet_breed", T.StringType(), 100),
    ("seller_first_name", T.StringType(), 100),
    ("seller_last_name", T.StringType(), 100),
    ("seller_email", T.StringType(), 200),
    ("seller_country", T.StringType(), 100),
    ("seller_postal_code", T.StringType(), 50),
    ("product_name", T.StringType(), 200),
    ("product_category", T.StringType(), 100),
    ("product_price", T.DecimalType(10, 2), None),
    ("product_quantity", T.IntegerType(), None),
    ("sale_date", T.StringType(), 20),
    ("sale_customer_id", T.LongType(), None),
    ("sale_seller_id", T.LongType(), None),
    ("sale_product_id", T.LongType(), None),
    ("sale_quantity", T.IntegerType(), None),
    ("sale_total_price", T.DecimalType(10, 2), None),
    ("store_name", T.StringType(), 200),
    ("store_location", T.StringType(), 200),
    ("store_city", T.StringType(), 100),
    ("store_state", T.StringType(), 50),
    ("store_country", T.StringType(), 100),
    ("store_phone", T.StringType(), 50),
    ("store_email", T.StringType(), 200),
    ("pet_category", T.StringType(), 100),
    ("product_weight", T.DecimalType(10, 2), None),
    ("product_color", T.StringType(), 50),
    ("product_size", T.StringType(), 50),
    ("product_brand", T.StringType(), 100),
    ("product_material", T.StringType(), 100),
    ("product_description", T.StringType(), None),
    ("product_rating", T.DecimalType(3, 1), None),
    ("product_reviews", T.IntegerType(), None),
    ("product_release_date", T.StringType(), 20),
    ("product_expiry_date", T.StringType(), 20),
    ("supplier_name", T.StringType(), 200),
    ("supplier_contact", T.StringType(), 200),
    ("supplier_email", T.StringType(), 200),
    ("supplier_phone", T.StringType(), 50),
    ("supplier_address", T.StringType(), 200),
    ("supplier_city", T.StringType(), 100),
    ("supplier_country", T.StringType(), 100),
]

STAGING = T.StructType([T.StructField(n, t, True) for n, t, _ in STAGING_COLUMNS])
STAGING_NAMES = [n for n, _, _ in STAGING_COLUMNS]
DECLARED_LENGTHS = {n: length for n, _, length in STAGING_COLUMNS if length is not None}
TEXT_COLUMNS = [n for n, t, _ in STAGING_COLUMNS if isinstance(t, T.StringType)]

# Dimension mappings: (dimension column, staging column), key first.
CUSTOMER_MAP = [
    ("id", "sale_customer_id"),
    ("first_name", "customer_first_name"),
    ("last_name", "customer_last_name"),
    ("age", "customer_age"),
    ("email", "customer_email"),
    ("country", "customer_country"),
    ("postal_code", "customer_postal_code"),
]
SELLER_MAP = [
    ("id", "sale_seller_id"),
    ("first_name", "seller_first_name"),
    ("last_name", "seller_last_name"),
    ("email", "seller_email"),
    ("country", "seller_country"),
    ("postal_code", "seller_postal_code"),
]
PRODUCT_MAP = [
    ("id", "sale_product_id"),
    ("name", "product_name"),
    ("category", "product_category"),
    ("price", "product_price"),
    ("weight", "product_weight"),
    ("color", "product_color"),
    ("size", "product_size"),
    ("brand", "product_brand"),
    ("material", "product_material"),
    ("description", "product_description"),
    ("rating", "product_rating"),
    ("reviews", "product_reviews"),
    ("release_date", "product_release_date"),
    ("expiry_date", "product_expiry_date"),
]
STORE_MAP = [
    ("store_name", "store_name"),
    ("location", "store_location"),
    ("city", "store_city"),
    ("state", "store_state"),
    ("country", "store_country"),
    ("phone", "store_phone"),
    ("email", "store_email"),
]
SUPPLIER_MAP = [
    ("supplier_name", "supplier_name"),
    ("contact", "supplier_contact"),
    ("email", "supplier_email"),
    ("phone", "supplier_phone"),
    ("address", "supplier_address"),
    ("city", "supplier_city"),
    ("country", "supplier_country"),
]

FACT_COLUMNS = [
    "customer_id", "seller_id", "product_id", "store_id", "supplier_id",
    "date_id", "quantity", "total_price", "id",
]

STAR_TABLES = [
    "dim_customer", "dim_seller", "dim_product", "dim_store",
    "dim_supplier", "dim_date", "fact_sales",
]
MART_TABLES = [
    "dm_product_sales", "dm_customer_sales", "dm_time_sales",
    "dm_store_sales", "dm_supplier_sales", "dm_product_quality",
]

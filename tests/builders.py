"""Small hand-made inputs for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martwright.schemas import STAGING, STAGING_NAMES


def staging_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Staging frame: given columns per row, every other column NULL."""
    unknown = {k for r in rows for k in r} - set(STAGING_NAMES)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in STAGING_NAMES) for r in rows], STAGING)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


FACT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("supplier_id", T.IntegerType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_price", T.DecimalType(10, 2)),
        T.StructField("id", T.LongType()),
    ]
)

PRODUCT_SCHEMA = (
    "id bigint, name string, category string, price decimal(10,2), weight decimal(10,2), "
    "color string, size string, brand string, material string, description string, "
    "rating decimal(3,1), reviews int, release_date string, expiry_date string"
)


def fact(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = FACT_SCHEMA.fieldNames()
    data = []
    for i, r in enumerate(rows):
        r = dict(r)
        if "total_price" in r and r["total_price"] is not None:
            r["total_price"] = money(r["total_price"])
        r.setdefault("id", i + 1)
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, FACT_SCHEMA)


def products(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in PRODUCT_SCHEMA.split(", ")]
    data = []
    for r in rows:
        r = dict(r)
        if r.get("price") is not None:
            r["price"] = money(r["price"])
        if r.get("rating") is not None:
            r["rating"] = Decimal(str(r["rating"]))
        data.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(data, PRODUCT_SCHEMA)


CSV_HEADER = ",".join(STAGING_NAMES)


def csv_line(**values) -> str:
    """One CSV line: given raw fields by staging column, all others empty."""
    return ",".join(values.get(name, "") for name in STAGING_NAMES)


def landed_files(spark: SparkSession, files: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(
        [(name, text, dt.datetime(2025, 1, 1, 0, i)) for i, (name, text) in enumerate(files)],
        "file_name string, content string, landed_at timestamp",
    )

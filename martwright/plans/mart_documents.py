"""The marts as keyed JSON documents, for document and key-value stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.sources.tables import TableStore

#: The columns that tell a mart's rows apart.
MART_KEYS = {
    "dm_product_sales": ["product_id"],
    "dm_customer_sales": ["customer_id"],
    "dm_time_sales": ["year", "month", "quarter"],
    "dm_store_sales": ["store_id"],
    "dm_supplier_sales": ["supplier_id"],
    "dm_product_quality": ["product_id"],
}


def documents_of(mart: DataFrame, keys: list[str]) -> DataFrame:
    """``record_key`` (key values joined by colons, a null as ``null``) and ``document`` (all columns as JSON) per row."""
    record_key = F.concat_ws(":", *[F.coalesce(F.col(key).cast("string"), F.lit("null")) for key in keys])
    document = F.to_json(F.struct(*mart.columns), {"ignoreNullFields": "false"})
    return mart.select(record_key.alias("record_key"), document.alias("document"))


def export_mart_documents(marts: TableStore, target: TableStore) -> DataFrame:
    """Write each mart of ``marts`` to a table of documents in ``target``, in place of the earlier export.

    The new export counts from one moment on, when all its tables are written.
    Returns the documents of all marts, with the mart's name.
    """
    run = target.new_run()
    for name, keys in MART_KEYS.items():
        target.write(run, name, documents_of(marts.read(name), keys))
    target.commit(run)
    exported = [target.read(name).select(F.lit(name).alias("mart"), "record_key", "document") for name in MART_KEYS]
    return reduce(DataFrame.unionByName, exported)

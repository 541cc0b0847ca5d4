"""Incremental changes to a stored star: batch append and customer upsert.

Existing dimension rows and ids never change.  New members get ids after the
current maximum, numbered in key order by the range-partitioned sequence.
A batch is identified by an order-independent fingerprint of its rows, which is
part of the name of the run that holds the merged dimensions and the batch's
fact rows.  The run is committed last, so a rerun of an applied batch appends
nothing and a rerun after a stop redoes the unfinished batch.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import parse_sale_date
from martwright.operators.dedup import one_row_per_key
from martwright.operators.joins import sized_side
from martwright.operators.ranking import sort_key, with_sequence
from martwright.plans import star as S
from martwright.plans.pipeline import write_tables
from martwright.runtime import materialize, materialize_counted
from martwright.schemas import (
    CUSTOMER_MAP,
    FACT_COLUMNS,
    PRODUCT_MAP,
    SELLER_MAP,
    STAR_TABLES,
    STORE_MAP,
    SUPPLIER_MAP,
)
from martwright.sources.tables import FACT_BATCH, TableStore, read_star

#: Table of a run that holds the highest fact id after it.
HIGHEST_ID = "highest_fact_id"


def batch_fingerprint(batch: DataFrame) -> str:
    """Row count plus the sum of 64-bit row hashes: equal for equal multisets of rows.

    The hash skips NULLs, so each column's NULL flag is hashed beside it.
    """
    flags = [F.col(name).isNull() for name in batch.columns]
    row = batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*batch.columns, *flags).cast("decimal(38,0)")).alias("h"),
    ).first()
    digest = row["h"] if row["h"] is not None else 0
    return f"{row['n']}_{digest}".replace("-", "n")


def _max_id(df: DataFrame) -> int:
    value = df.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def merge_natural_dim(stored: DataFrame, batch: DataFrame, mapping) -> DataFrame:
    """Stored rows plus one row for every non-null batch id the dimension lacks."""
    candidates = one_row_per_key(batch.filter(F.col(mapping[0][1]).isNotNull()), mapping)
    known = stored.select(F.col("id").alias("__id")).filter(F.col("__id").isNotNull()).distinct()
    new = candidates.join(known, candidates["id"] == known["__id"], "left_anti")
    return stored.unionByName(new.select(*stored.columns))


def merge_named_dim(stored: DataFrame, batch: DataFrame, mapping) -> DataFrame:
    """Stored rows plus new non-null names with ids max+1, max+2, ... in code-point order."""
    key = mapping[0][0]
    candidates = one_row_per_key(batch.filter(F.col(mapping[0][1]).isNotNull()), mapping)
    known = stored.select(F.col(key).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    new, rows = materialize_counted(candidates.join(known, candidates[key] == known["__k"], "left_anti"))
    numbered = with_sequence(new, [sort_key(key)], "id", start=_max_id(stored) + 1, rows=rows)
    return stored.unionByName(numbered.select(*stored.columns))


def merge_date_dim(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored dates plus new parsed batch dates with ids after the maximum, ascending."""
    dates = (
        batch.select(parse_sale_date("sale_date").alias("date"))
        .filter(F.col("date").isNotNull())
        .distinct()
    )
    known = stored.select(F.col("date").alias("__d")).filter(F.col("__d").isNotNull())
    new, rows = materialize_counted(dates.join(known, dates["date"] == known["__d"], "left_anti"))
    numbered = with_sequence(new, [sort_key("date")], "id", start=_max_id(stored) + 1, rows=rows)
    return stored.unionByName(numbered.select("date", "id", *S.date_parts("date")).select(*stored.columns))


def write_merged_dimensions(store: TableStore, run: str, star: dict[str, DataFrame], batch: DataFrame) -> dict[str, int]:
    """Write the six dimensions of ``star`` with the members that only ``batch`` has; row counts by name."""
    merges = {
        "dim_customer": (merge_natural_dim, CUSTOMER_MAP),
        "dim_seller": (merge_natural_dim, SELLER_MAP),
        "dim_product": (merge_natural_dim, PRODUCT_MAP),
        "dim_store": (merge_named_dim, STORE_MAP),
        "dim_supplier": (merge_named_dim, SUPPLIER_MAP),
        "dim_date": (merge_date_dim,),
    }
    return write_tables(
        store, run, {name: (lambda n=name, f=merge, m=mapping: f(star[n], batch, *m)) for name, (merge, *mapping) in merges.items()}
    )


def batch_facts(batch: DataFrame, dims: dict[str, DataFrame], counts: dict[str, int], first_id: int) -> DataFrame:
    """The fact rows of ``batch`` with ids from ``first_id``; of members with one name or date the smallest id is used."""

    def first(name: str, key: str) -> DataFrame:
        return dims[name].groupBy(key).agg(F.min("id").alias("id"))

    resolved = S.resolve_keys(
        S.resolvable_sales(batch), first("dim_store", "store_name"), first("dim_supplier", "supplier_name"), first("dim_date", "date"), counts
    )
    return S.fact_columns(resolved, F.monotonically_increasing_id() + F.lit(first_id)).select(*FACT_COLUMNS)


def highest_fact_id(store: TableStore, fact: DataFrame) -> int:
    """The highest id of the fact, as the newest run of ``store`` that notes it says; otherwise read from ``fact``."""
    for run in reversed(store.committed_runs()):
        if HIGHEST_ID in store.run_tables(run):
            return int(store.spark.read.parquet(store.run_path(run, HIGHEST_ID)).first()[0])
    return _max_id(fact)


def write_facts(store: TableStore, run: str, facts: DataFrame, highest: int) -> dict[str, Any]:
    """Write a batch's fact rows and the highest id after them; returns their rows and revenue."""
    seen = store.write_measured(run, FACT_BATCH, facts, highest=F.max("id"), revenue=F.sum("total_price"))
    store.write(run, HIGHEST_ID, store.spark.range(1).select(F.lit(seen["highest"] or highest).cast("bigint").alias("id")))
    return seen


def append_star_batch(
    spark: SparkSession, batch: DataFrame, star: dict[str, DataFrame], store: TableStore
) -> DataFrame:
    """Merge ``batch`` into the star of ``store``; returns the appended fact rows.

    An empty ``store`` starts from the tables of ``star``, whose fact stays where it
    is: ``read_star(store, star)`` gives the whole star.  A batch applied before
    appends nothing and returns no rows.
    """
    fingerprint = batch_fingerprint(batch)
    applied = [run for run in store.committed_runs() if run.endswith(f"-{fingerprint}")]
    if applied:
        return spark.read.parquet(store.run_path(applied[0], FACT_BATCH)).limit(0)
    run = f"{store.new_run()}-{fingerprint}"
    star = read_star(store, star)
    counts = write_merged_dimensions(store, run, star, batch)
    written = {n: spark.read.parquet(store.run_path(run, n)) for n in STAR_TABLES[:-1]}
    highest = highest_fact_id(store, star["fact_sales"])
    write_facts(store, run, batch_facts(batch, written, counts, highest + 1), highest)
    store.commit(run)
    return spark.read.parquet(store.run_path(run, FACT_BATCH))


def upsert_customers(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored customers with every batch customer replaced or added.

    Batch rows with a NULL id are ignored; ids only in the stored dimension
    (and its NULL-id row) stay unchanged.
    """
    incoming = materialize(
        one_row_per_key(batch.filter(F.col("sale_customer_id").isNotNull()), CUSTOMER_MAP)
    )
    incoming_ids = sized_side(incoming.select(F.col("id").alias("__id")))
    kept = stored.join(incoming_ids, stored["id"] == incoming_ids["__id"], "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def upsert_dim_customer_job(
    spark: SparkSession, stored: DataFrame, batch: DataFrame, store: TableStore
) -> DataFrame:
    """Write the upserted customer dimension in place of the old one and return it."""
    run = store.new_run()
    store.write(run, "dim_customer", upsert_customers(stored, batch))
    store.commit(run)
    return spark.read.parquet(store.run_path(run, "dim_customer"))

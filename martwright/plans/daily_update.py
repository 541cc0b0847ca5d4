"""The daily run: newly landed files into staging, star and marts, committed together.

A store holds what its runs added to the stored tables: each run has the new staging
rows and facts, the merged dimensions, and sale totals per customer, day, store and
(supplier, product).  New sales are added to these totals, and the marts are built
from them, so after the first run no stored sale is read again.  A sale whose customer
or product was unknown waits in the totals and counts once the dimension has it.

All tables of a run become visible with its one commit marker.  A run that stops
before leaves nothing behind that a reader or a later run would use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side
from martwright.plans import incremental as I
from martwright.plans import marts as M
from martwright.plans.pipeline import in_parallel, mart_order
from martwright.schemas import MART_TABLES, STAR_TABLES
from martwright.sources.landed_csv import load_landed_files
from martwright.sources.tables import LOADED_FILES, TableStore, not_loaded, read_star

#: Stored totals by table name, with their keys.
TOTALS = {
    "totals_by_customer": ["customer_id"],
    "totals_by_day": ["date_id"],
    "totals_by_store": ["store_id"],
    "totals_by_supplier_and_product": ["supplier_id", "product_id"],
}
#: The totals that each mart is built from, in place of the fact.
MART_TOTALS = {
    "dm_product_sales": "totals_by_supplier_and_product",
    "dm_customer_sales": "totals_by_customer",
    "dm_time_sales": "totals_by_day",
    "dm_store_sales": "totals_by_store",
    "dm_supplier_sales": "totals_by_supplier_and_product",
    "dm_product_quality": "totals_by_supplier_and_product",
}
MART_REVENUE = {
    "dm_product_sales": "total_revenue",
    "dm_customer_sales": "total_spent",
    "dm_time_sales": "monthly_revenue",
    "dm_store_sales": "total_revenue",
    "dm_supplier_sales": "total_revenue",
}
REPORT = "report"
_REPORT_SCHEMA = "table_name string, row_count bigint, revenue decimal(30,2)"


def _sized(table: DataFrame, money: str) -> dict:
    return table.agg(F.count(F.lit(1)).alias("rows"), F.sum(money).alias("revenue")).first().asDict()


def _sum(one: dict, other: dict) -> dict:
    """Rows and revenue of two parts of a table; revenue is None only where both parts have none."""
    known = [part["revenue"] for part in (one, other) if part["revenue"] is not None]
    return {"rows": one["rows"] + other["rows"], "revenue": sum(known) if known else None}


def update_warehouse(spark: SparkSession, files: DataFrame, base: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Apply the files that no earlier run of ``store`` applied; rows and revenue of every table after it.

    ``files`` has file_name and content.  ``base`` holds the stored ``staging`` and star
    tables that the first run starts from; they are never changed.  Files are told apart by
    name; a rejected one is noted with its reason and not tried again.  Without new files
    nothing is written and the last report is returned.
    """
    last = store.current_run()
    new = not_loaded(files, store)
    if last and new.select("file_name").isEmpty():
        return store.read(REPORT)

    run = store.new_run()
    accepted, rejected = load_landed_files(new)
    store.write(run, LOADED_FILES, new.select("file_name"))
    store.write(run, "rejected_files", rejected)
    added = {"staging": store.write_measured(run, "staging", accepted, revenue=F.sum("sale_total_price"))}
    batch = spark.read.parquet(store.run_path(run, "staging"))

    def written(name: str) -> DataFrame:
        return spark.read.parquet(store.run_path(run, name))

    star = read_star(store, base)
    dim_rows = I.write_merged_dimensions(store, run, star, batch)
    dims = {name: written(name) for name in STAR_TABLES[:-1]}
    highest = I.highest_fact_id(store, star["fact_sales"])
    facts = I.batch_facts(batch, dims, dim_rows, highest + 1)
    added["fact_sales"] = I.write_facts(store, run, facts, highest)
    facts = written(I.FACT_BATCH)

    if last:
        before = {r.table_name: {"rows": r.row_count, "revenue": r.revenue} for r in store.read(REPORT).collect()}
    else:
        before = {"staging": _sized(base["staging"], "sale_total_price"), "fact_sales": _sized(base["fact_sales"], "total_price")}

    def write_totals(name: str, keys: list[str]) -> None:
        old = store.read(name) if last else M.sale_totals(base["fact_sales"], *keys)
        store.write(run, name, M.sale_totals(old.unionByName(M.sale_totals(facts, *keys)), *keys))

    in_parallel({name: (lambda n=name, k=keys: write_totals(n, k)) for name, keys in TOTALS.items()})

    def write_mart(name: str) -> dict:
        mart = M.MART_BUILDERS[name](dims | {"fact_sales": written(MART_TOTALS[name])}).orderBy(*mart_order(name))
        money = F.sum(MART_REVENUE[name]) if name in MART_REVENUE else F.max(F.lit(None).cast("decimal(30,2)"))
        return store.write_measured(run, name, mart, revenue=money)

    sizes = {name: {"rows": rows} for name, rows in dim_rows.items()}
    sizes |= in_parallel({name: (lambda n=name: write_mart(n)) for name in MART_TABLES})
    sizes |= {name: _sum(before[name], part) for name, part in added.items()}
    rows = [(name, sizes[name]["rows"], sizes[name].get("revenue")) for name in ["staging", *STAR_TABLES, *MART_TABLES]]
    store.write(run, REPORT, spark.createDataFrame(rows, _REPORT_SCHEMA))
    store.commit(run)
    return written(REPORT)

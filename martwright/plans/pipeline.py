"""Jobs that write: staging load, star, marts, and the runs that chain them.

Every job writes its tables into a ``TableStore`` run and commits the run
only when all tables are written, so a rerun replaces the previous output as
a whole and readers never see two runs mixed.  Row counts are taken from the
written tables (Parquet footers), not by recomputing the plans.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans import marts as M
from martwright.plans import quality as Q
from martwright.plans import star as S
from martwright.schemas import STAR_TABLES
from martwright.sources.landed_csv import landed_files_from_folder, load_landed_files
from martwright.sources.tables import LOADED_FILES, TableStore, not_loaded, read_star

STAGES = ("star", "marts", "all")


def mart_order(name: str) -> list:
    """Sort order in which each mart is written."""
    return {
        "dm_product_sales": [F.col("total_quantity").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
        "dm_customer_sales": [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc_nulls_last()],
        "dm_time_sales": [F.col("year").asc(), F.col("month").asc(), F.col("quarter").asc()],
        "dm_store_sales": [F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last()],
        "dm_supplier_sales": [F.col("total_revenue").desc_nulls_last(), F.col("supplier_id").asc_nulls_last()],
        "dm_product_quality": [F.col("rating").desc_nulls_last(), F.col("product_id").asc_nulls_last()],
    }[name]


def in_parallel(tasks: dict[str, Callable[[], Any]], parallel: int = 6) -> dict[str, Any]:
    """Results of independent jobs run from concurrent threads, by name.

    Spark runs the jobs of different threads at the same time, so small
    tables share the cluster instead of queueing behind each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def write_tables(store: TableStore, run: str, builders: dict[str, Callable[[], DataFrame]]) -> dict[str, int]:
    """Build and write independent tables at the same time; row counts by name."""
    return in_parallel({name: (lambda n=name, b=build: store.write(run, n, b())) for name, build in builders.items()})


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def star_job(spark: SparkSession, staging: DataFrame, store: TableStore) -> DataFrame:
    """Build and write the seven star tables; returns their row counts.

    Dimensions are written first and the fact resolves its keys against the
    written copies.  The staging rows the fact drops are written as the
    ``_lost_sales`` report of the run.
    """
    run = store.new_run()
    rows = staging.count()
    counts = write_tables(
        store,
        run,
        {
            "dim_customer": lambda: S.dim_customer(staging),
            "dim_seller": lambda: S.dim_seller(staging),
            "dim_product": lambda: S.dim_product(staging),
            "dim_store": lambda: S.dim_store(staging, rows),
            "dim_supplier": lambda: S.dim_supplier(staging, rows),
            "dim_date": lambda: S.dim_date(staging, rows),
        },
    )
    written = {n: spark.read.parquet(store.run_path(run, n)) for n in STAR_TABLES[:-1]}
    fact = S.fact_sales(staging, written["dim_store"], written["dim_supplier"], written["dim_date"], dict(counts))
    counts.update(
        write_tables(store, run, {"fact_sales": lambda: fact, "_lost_sales": lambda: Q.lost_sales_report(staging)})
    )
    counts.pop("_lost_sales")
    store.commit(run)
    return _counts(spark, counts)


def write_mart(store: TableStore, name: str, mart: DataFrame) -> DataFrame:
    """Write one mart table as a run of its own and return it, read back in its order."""
    run = store.new_run()
    store.write(run, name, mart.orderBy(*mart_order(name)))
    store.commit(run)
    return store.spark.read.parquet(store.run_path(run, name)).orderBy(*mart_order(name))


def marts_job(spark: SparkSession, star: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Build and write the six marts (each in its report order); returns row counts."""
    run = store.new_run()
    counts = write_tables(
        store,
        run,
        {name: (lambda n=name, b=build: b(star).orderBy(*mart_order(n))) for name, build in M.MART_BUILDERS.items()},
    )
    store.commit(run)
    return _counts(spark, counts)


def refresh_warehouse(
    spark: SparkSession,
    staging: DataFrame,
    star_store: TableStore,
    mart_store: TableStore,
    stage: str = "all",
) -> DataFrame:
    """Run the star job, the mart job, or the star job then (only on success) the marts.

    ``marts`` alone builds from the star currently committed in
    ``star_store``.  Any other stage raises ``ValueError`` before work starts.
    """
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
    parts = []
    if stage in ("star", "all"):
        parts.append(_counts(spark, {"staging": staging.count()}))
        parts.append(star_job(spark, staging, star_store))
    if stage in ("marts", "all"):
        parts.append(marts_job(spark, read_star(star_store), mart_store))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_staging_job(
    spark: SparkSession, files: DataFrame, store: TableStore, existing: DataFrame | None = None, repeat: bool = True
) -> DataFrame:
    """Append landed CSV files to the staging table of ``store``; returns its row count.

    The run holds the new rows (``staging``, with source_file), the
    ``rejected_files`` (file_name, bad_lines, reason), the names of the
    ``loaded_files`` and the ``row_counts`` before and after.
    ``store.read_appended("staging")`` reads the whole table.  ``existing`` are
    staging rows kept elsewhere that count as part of the table.  A file that is
    loaded again adds its lines again, unless ``repeat`` is off.
    """
    before = existing.count() if existing is not None else 0
    if store.committed_runs():
        before += store.read_appended("staging").count()
    if not repeat:
        files = not_loaded(files, store)
        if store.committed_runs() and files.select("file_name").isEmpty():
            return _counts(spark, {"staging": before})
    accepted, rejected = load_landed_files(files)
    run = store.new_run()
    store.write(run, LOADED_FILES, files.select("file_name"))
    store.write(run, "rejected_files", rejected)
    rows = store.write(run, "staging", accepted)
    store.write(run, "row_counts", _counts(spark, {"staging_before": before, "staging": before + rows}))
    store.commit(run)
    return _counts(spark, {"staging": before + rows})


def load_and_refresh(
    spark: SparkSession,
    files: DataFrame,
    staging_store: TableStore,
    star_store: TableStore,
    mart_store: TableStore,
) -> DataFrame:
    """Landed files to staging, star and marts; row counts of every table.

    Files that an earlier run loaded are skipped, so a run repeated after a stop
    loads none twice.  Star and marts are rebuilt from the whole staging table and
    replaced as a whole.
    """
    staging_counts = load_staging_job(spark, files, staging_store, repeat=False)
    staging = staging_store.read_appended("staging").drop("source_file")
    star_counts = star_job(spark, staging, star_store)
    mart_counts = marts_job(spark, read_star(star_store), mart_store)
    return staging_counts.unionByName(star_counts).unionByName(mart_counts)


def dedup_staging_job(spark: SparkSession, staging: DataFrame, store: TableStore) -> DataFrame:
    """Write staging with repeated rows reduced to one; returns rows read and written."""
    # Rows read are counted on their own: an observation below the shuffle
    # could count a re-run map stage twice; the written count is observed in
    # the final stage, where each task counts once.
    read = staging.count()
    run = store.new_run()
    written = store.write(run, "staging", Q.dedup_staging(staging))
    report = spark.createDataFrame([(read, written)], "rows_read bigint, rows_written bigint")
    store.write(run, "row_counts", report)
    store.commit(run)
    return report


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m martwright.plans.pipeline STAGE SOURCE STORE...``.

    ``star``, ``marts`` and ``all`` take a Parquet staging table and the folders of the
    star and the marts.  ``load`` takes a folder of landed CSV files and the folders of
    staging, star and marts; files loaded before are skipped.  Exits 1 with a usage
    message on a bad stage.
    """
    args = list(sys.argv[1:] if argv is None else argv)
    if not args or len(args) != {"load": 5}.get(args[0], 4) or args[0] not in (*STAGES, "load"):
        print(
            f"usage: pipeline {{{'|'.join(STAGES)}}} STAGING_PARQUET STAR_DIR MARTS_DIR\n"
            "       pipeline load LANDING_DIR STAGING_DIR STAR_DIR MARTS_DIR",
            file=sys.stderr,
        )
        return 1
    stage, source, *folders = args
    spark = SparkSession.builder.appName(f"martwright-{stage}").getOrCreate()
    stores = [TableStore(spark, folder) for folder in folders]
    if stage == "load":
        counts = load_and_refresh(spark, landed_files_from_folder(spark, source), *stores)
    else:
        counts = refresh_warehouse(spark, spark.read.parquet(source), *stores, stage)
    counts.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

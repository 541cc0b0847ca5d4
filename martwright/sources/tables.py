"""Parquet tables and a versioned table store with atomic switch-over.

A store is a folder.  Each run writes its tables under ``_runs/<run_id>/``
and then creates an empty marker ``_commits/<millis>-<run_id>``.  Readers
resolve the newest marker, so they see either all tables of one run or all
tables of the previous run, never a mix, and a run that stops before its
marker leaves the current tables untouched.
"""

from __future__ import annotations

import time
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side
from martwright.schemas import STAR_TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def filesystem(spark: SparkSession, path: str):
    """The Hadoop path object and file system for ``path`` (HDFS, object stores, local)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = filesystem(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    p, fs = filesystem(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (atomic on HDFS-like and object stores)."""
    p, fs = filesystem(spark, path)
    fs.create(p, False).close()


class TableStore:
    """A folder of tables replaced together, one run at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_run(self) -> str:
        return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"

    def run_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/_runs/{run_id}/{table}"

    def write(self, run_id: str, table: str, df: DataFrame) -> int:
        """Write ``table`` into the run; returns its row count, observed during the write."""
        return self.write_measured(run_id, table, df)["rows"]

    def write_measured(self, run_id: str, table: str, df: DataFrame, **measures: Column) -> dict[str, Any]:
        """``write`` that returns ``rows`` and further aggregates observed during the write."""
        seen = Observation(f"rows_{table}")
        observed = [F.count(F.lit(1)).alias("rows"), *[column.alias(name) for name, column in measures.items()]]
        df.observe(seen, *observed).write.mode("overwrite").parquet(self.run_path(run_id, table))
        return dict(seen.get)

    def commit(self, run_id: str) -> None:
        touch(self.spark, f"{self.root}/_commits/{run_id}")

    def committed_runs(self) -> list[str]:
        """All committed runs, oldest first."""
        return [n for n in list_names(self.spark, f"{self.root}/_commits") if not n.startswith(".")]

    def current_run(self) -> str | None:
        commits = self.committed_runs()
        return commits[-1] if commits else None

    def run_tables(self, run_id: str) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.root}/_runs/{run_id}") if not n.startswith(("_", "."))]

    def tables(self) -> list[str]:
        run = self.current_run()
        if run is None:
            return []
        return self.run_tables(run)

    def read_appended(self, table: str) -> DataFrame:
        """``table`` as the rows of all committed runs together."""
        paths = [self.run_path(run, table) for run in self.committed_runs() if table in self.run_tables(run)]
        if not paths:
            raise FileNotFoundError(f"no committed {table} in {self.root}")
        return self.spark.read.parquet(*paths)

    def read(self, table: str) -> DataFrame:
        run = self.current_run()
        if run is None:
            raise FileNotFoundError(f"no committed run in {self.root}")
        return self.spark.read.parquet(self.run_path(run, table))

    def has(self, table: str) -> bool:
        return table in self.tables()


# Names of the landed files that a run took in, rejected ones included.
LOADED_FILES = "loaded_files"


def not_loaded(files: DataFrame, store: TableStore, listed: str = LOADED_FILES) -> DataFrame:
    """The landed ``files`` whose names no committed run of ``store`` has in ``listed``; contents are not shuffled."""
    runs = [run for run in store.committed_runs() if listed in store.run_tables(run)]
    if not runs:
        return files
    names = store.spark.read.parquet(*[store.run_path(run, listed) for run in runs])
    return files.join(sized_side(names, rows=names.count()), "file_name", "left_anti")


# Fact rows that a run adds to those of the runs before it.
FACT_BATCH = "fact_batch"


def read_star(store: TableStore, base: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The star's tables as of one moment, also while runs are being committed.

    The committed runs are listed once.  Each table comes from the newest run
    that holds it, or from ``base`` if none does, and the fact also has the
    batches appended since.
    """
    held = {run: set(store.run_tables(run)) for run in store.committed_runs()}
    newest = {table: run for run, tables in held.items() for table in tables}
    base = base or {}
    missing = [name for name in STAR_TABLES if name not in newest and name not in base]
    if missing:
        raise FileNotFoundError(f"no committed {', '.join(missing)} in {store.root}")
    star = {
        name: store.spark.read.parquet(store.run_path(newest[name], name)) if name in newest else base[name]
        for name in STAR_TABLES
    }
    later = [run for run, tables in held.items() if run >= newest.get("fact_sales", "") and FACT_BATCH in tables]
    for run in later:
        star["fact_sales"] = star["fact_sales"].unionByName(store.spark.read.parquet(store.run_path(run, FACT_BATCH)))
    return star

"""Session-level helpers: shared checkpoint folder, work folders, knobs.

Intermediate tables are written under the folder the cluster names in
``spark.checkpoint.dir`` so that they survive the loss of an executor; the
library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Largest row count of a side that may be broadcast in a join.
BROADCAST_MAX_ROWS_KEY = "spark.martwright.broadcastMaxRows"
BROADCAST_MAX_ROWS_DEFAULT = 2_000_000
# Largest measured size in bytes of such a side, uncompressed.
BROADCAST_MAX_BYTES_KEY = "spark.martwright.broadcastMaxBytes"
BROADCAST_MAX_BYTES_DEFAULT = 256 * 1024 * 1024
# Largest measured row count that one task may order on its own (a window
# without partitioning); above it ranks and sequences are range-partitioned.
SINGLE_TASK_MAX_ROWS_KEY = "spark.martwright.singleTaskMaxRows"
SINGLE_TASK_MAX_ROWS_DEFAULT = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example an HDFS or object-store path)"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/martwright-work/{purpose}-{uuid.uuid4().hex}"


def materialize_measured(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict[str, Any]]:
    """``materialize`` that also returns aggregates observed during the write."""
    spark = df.sparkSession
    path = work_path(spark, "stage")
    seen = Observation("measures")
    df.observe(seen, *[column.alias(name) for name, column in measures.items()]).write.parquet(path)
    return spark.read.parquet(path), seen.get


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the row count, observed during the write."""
    written, measured = materialize_measured(df, rows=F.count(F.lit(1)))
    return written, int(measured["rows"])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    One computation of ``df`` (an RDD checkpoint computes it twice), lineage
    cut, a copy that survives lost executors, and a scan whose file sizes and
    row counts the planner can use.
    """
    spark = df.sparkSession
    path = work_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def returning_memory(results: Iterator[T]) -> Iterator[T]:
    """``results`` of a Python task, after which the memory it has freed goes back to the system.

    Spark keeps Python workers for later tasks.  What a task has freed would
    otherwise stay with them and count against their executor from then on.
    """
    yield from results
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value else default


def broadcast_max_rows(spark: SparkSession) -> int:
    return _conf_int(spark, BROADCAST_MAX_ROWS_KEY, BROADCAST_MAX_ROWS_DEFAULT)


def broadcast_max_bytes(spark: SparkSession) -> int:
    return _conf_int(spark, BROADCAST_MAX_BYTES_KEY, BROADCAST_MAX_BYTES_DEFAULT)


def single_task_max_rows(spark: SparkSession) -> int:
    return _conf_int(spark, SINGLE_TASK_MAX_ROWS_KEY, SINGLE_TASK_MAX_ROWS_DEFAULT)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))

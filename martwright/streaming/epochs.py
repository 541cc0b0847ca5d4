"""Exactly-once table updates from ``foreachBatch``.

A micro-batch's output is written under a folder named by its epoch id and
an empty marker ``_commits/<epoch>`` is created afterwards.  Spark re-runs an
epoch after a failure with the same input offsets, so the re-run overwrites
the same folder with the same rows; readers only trust committed epochs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.tables import list_names, path_exists, touch

EPOCH_WIDTH = 12
#: Parts of a keyed table; an epoch rewrites those that its keys fall into.
BUCKETS = 32


def epoch_name(epoch: int) -> str:
    return f"{epoch:0{EPOCH_WIDTH}d}"


class EpochLog:
    """Folders of per-epoch outputs under ``root`` plus their commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, part: str, epoch: int) -> str:
        return f"{self.root}/{part}/epoch={epoch_name(epoch)}"

    def committed(self) -> list[int]:
        names = list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n) for n in names if n.isdigit())

    def commit(self, epoch: int) -> None:
        marker = f"{self.root}/_commits/{epoch_name(epoch)}"
        if not path_exists(self.spark, marker):
            touch(self.spark, marker)

    def write(self, part: str, epoch: int, df: DataFrame) -> DataFrame:
        path = self.path(part, epoch)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read_all(self, part: str, before: int | None = None, schema=None) -> DataFrame | None:
        """Union of a part over committed epochs (those below ``before`` if given)."""
        epochs = [e for e in self.committed() if before is None or e < before]
        paths = [self.path(part, e) for e in epochs if path_exists(self.spark, self.path(part, e))]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def latest(self, part: str, before: int | None = None) -> DataFrame | None:
        epochs = [e for e in self.committed() if before is None or e < before]
        for e in reversed(epochs):
            if path_exists(self.spark, self.path(part, e)):
                return self.spark.read.parquet(self.path(part, e))
        return None


class KeyedTable:
    """A table of an ``EpochLog`` that is kept current by key.

    Rows are spread over ``BUCKETS`` by a hash of their keys.  An epoch writes new
    versions of the buckets it changes, and a list of the epoch that holds each
    bucket's latest version.
    """

    def __init__(self, log: EpochLog, keys: list[str]):
        self.log = log
        self.keys = keys

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(BUCKETS)).cast("int")

    def _versions(self, before: int | None) -> dict[int, int]:
        listed = self.log.latest("buckets", before=before)
        return {} if listed is None else {row.bucket: row.epoch for row in listed.collect()}

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that ``rows`` fall into."""
        return {row.bucket for row in rows.select(self._bucket().alias("bucket")).distinct().collect()}

    def read(self, before: int | None = None, only: set[int] | None = None, but: set[int] = frozenset()) -> DataFrame | None:
        """Committed rows, of some buckets or of all but some; None if these hold none."""
        chosen = {b: e for b, e in self._versions(before).items() if (only is None or b in only) and b not in but}
        paths = [f"{self.log.path('table', epoch)}/bucket={bucket}" for bucket, epoch in sorted(chosen.items())]
        return self.log.spark.read.parquet(*paths) if paths else None

    def replace(self, epoch: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` in place of all earlier ones in their buckets; returns them read back."""
        path = self.log.path("table", epoch)
        # Rebalancing gives each bucket few files and splits buckets that are too large for a task.
        placed = rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        placed.write.mode("overwrite").partitionBy("bucket").parquet(path)
        written = [int(name.removeprefix("bucket=")) for name in list_names(self.log.spark, path) if name.startswith("bucket=")]
        versions = self._versions(epoch) | dict.fromkeys(written, epoch)
        self.log.write("buckets", epoch, self.log.spark.createDataFrame(list(versions.items()), "bucket int, epoch long").coalesce(1))
        return self.log.spark.read.schema(rows.schema).parquet(path)

"""Stream landed CSV files into staging, each file name loaded once.

Micro-batches arrive in landing order.  Within a batch the earliest landing
of each file name counts; names recorded by earlier committed epochs are
skipped.  Accepted rows, rejected files and the names handled are written
per epoch and committed together, so a restart after a stop at any point
neither skips nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side
from martwright.sources.landed_csv import load_landed_files
from martwright.streaming.epochs import EpochLog


def first_arrivals(files: DataFrame) -> DataFrame:
    """One row per file_name: its earliest landing (ties: smallest content)."""
    picked = files.groupBy("file_name").agg(F.min(F.struct("landed_at", "content")).alias("__f"))
    return picked.select("file_name", F.col("__f.landed_at").alias("landed_at"), F.col("__f.content").alias("content"))


def _ingest_batch(log: EpochLog) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, epoch: int) -> None:
        fresh = first_arrivals(batch)
        seen = log.read_all("ledger", before=epoch)
        if seen is not None:
            names = sized_side(seen.select(F.col("file_name").alias("__seen")).distinct(), materialize_first=True)
            fresh = fresh.join(names, fresh["file_name"] == names["__seen"], "left_anti")
        fresh = log.write("_files", epoch, fresh)
        accepted, rejected = load_landed_files(fresh)
        log.write("staging", epoch, accepted)
        log.write("quarantine", epoch, rejected)
        log.write("ledger", epoch, fresh.select("file_name", "landed_at"))
        log.commit(epoch)

    return apply


def run_file_ingest_stream(files_stream: DataFrame, target: str, checkpoint: str) -> None:
    """Drain a stream of landed files (file_name, content, landed_at) into ``target``."""
    log = EpochLog(files_stream.sparkSession, target)
    query = (
        files_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_ingest_batch(log))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    staging = EpochLog(spark, target).read_all("staging")
    if staging is None:
        raise FileNotFoundError(f"no committed staging rows in {target}")
    return staging

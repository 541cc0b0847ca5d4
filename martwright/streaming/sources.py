"""Streaming reads of Parquet tables and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.tables import filesystem


def read_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a folder, or one Parquet file, in arrival order.

    The schema is taken from the files present now (file streams need a
    fixed schema).  A single file is read as its folder filtered to its name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    p, fs = filesystem(spark, path)
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", str(p.getName())).parquet(str(p.getParent()))
    return reader.parquet(path)

"""Landed CSV files (one row per file: name and whole text) into staging rows.

Splitting a file into records must respect quoted line breaks, so each file
is split by Python's C ``csv`` reader inside ``mapInPandas`` (one file is one
unit of work, files are spread over tasks).  Everything after that is JVM
side: typed conversion with ``try_cast``, per-line validity, and the
whole-file rejection as an anti-join against the set of bad files, whose
size is measured before it is broadcast.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators.joins import sized_side
from martwright.runtime import materialize, shuffle_partitions
from martwright.schemas import STAGING_COLUMNS

_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("parse_error", T.StringType()),
    ]
)


def _split_file(name: str, content: str) -> list[tuple]:
    """Data records of one file (header skipped); an unquoted empty field is None.

    Fields may be of any length.  A carriage return before a line feed ends a
    line together with it and is part of no value, quoted or not.
    """
    csv.field_size_limit(sys.maxsize)
    content = content.removeprefix("﻿").replace("\r\n", "\n")
    reader = csv.reader(io.StringIO(content, newline=""), quoting=csv.QUOTE_NOTNULL, strict=True)
    rows: list[tuple] = []
    try:
        for i, record in enumerate(reader):
            if i == 0:
                continue
            rows.append((name, i, len(record), record, None))
    except csv.Error as exc:
        rows.append((name, reader.line_num, 0, None, f"malformed CSV near line {reader.line_num}: {exc}"))
    return rows


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out: list[tuple] = []
        for name, content in zip(pdf["file_name"], pdf["content"]):
            out.extend(_split_file(name, content if content is not None else ""))
        yield pd.DataFrame(out, columns=list(_LINES_SCHEMA.fieldNames()))


def split_records(files: DataFrame) -> DataFrame:
    """One row per data record: file_name, line_no, n_fields, fields, parse_error.

    When the landed table arrives in fewer partitions than the shuffle
    setting (a few large row groups holding many files), files are first
    spread by name so that parsing runs on all cores.
    """
    files = files.select("file_name", "content")
    parts = shuffle_partitions(files.sparkSession)
    if files.rdd.getNumPartitions() < parts:
        files = files.repartition(parts, "file_name")
    return files.mapInPandas(_split_batches, _LINES_SCHEMA)


def _typed(raw: Column, dtype: T.DataType) -> Column:
    return raw if isinstance(dtype, T.StringType) else raw.try_cast(dtype)


def typed_records(lines: DataFrame, *more: str) -> DataFrame:
    """Typed staging columns, source_file, line_no and ``problem`` for every record, and the columns named in ``more``."""
    values, problems = [], []
    for i, (name, dtype, _) in enumerate(STAGING_COLUMNS):
        raw = F.get(F.col("fields"), i)
        value = _typed(raw, dtype)
        values.append(value.alias(name))
        if not isinstance(dtype, T.StringType):
            problems.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"bad {name}")))
    n = len(STAGING_COLUMNS)
    problem = F.coalesce(
        F.col("parse_error"),
        F.when(F.col("n_fields") != n, F.format_string(f"%d fields, expected {n}", F.col("n_fields"))),
        *problems,
    )
    return lines.select(
        *values,
        F.col("file_name").alias("source_file"),
        F.col("line_no"),
        problem.alias("problem"),
        *more,
    )


def load_landed_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse landed files into (accepted staging rows, rejected files).

    A file with any record that has the wrong field count or a value its
    column type cannot take is rejected whole.  Accepted rows carry the 50
    staging columns and ``source_file``; rejected files carry file_name,
    bad_lines and the first problem (by line).
    """
    # Parsed once and materialised: the rejection set and the accepted rows
    # both read it, so the Python split never runs twice.
    records = materialize(typed_records(split_records(files)))
    rejected = (
        records.filter(F.col("problem").isNotNull())
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(
            F.count(F.lit(1)).alias("bad_lines"),
            F.min(F.struct("line_no", "problem")).alias("__first"),
        )
        .select(
            "file_name",
            "bad_lines",
            F.format_string("line %d: %s", F.col("__first.line_no"), F.col("__first.problem")).alias("reason"),
        )
    )
    rejected = sized_side(rejected, materialize_first=True)
    accepted = records.join(
        rejected.select(F.col("file_name").alias("source_file")), "source_file", "left_anti"
    )
    columns = [name for name, _, _ in STAGING_COLUMNS] + ["source_file"]
    return accepted.select(*columns), rejected


def load_history(files: DataFrame) -> DataFrame:
    """One row per landed file: when it landed and what the load makes of it.

    ``status`` is ``accepted`` or ``rejected`` by the same whole-file rule as
    ``load_landed_files``; ``records`` counts the file's data records,
    ``bad_records`` those with a problem, ``rows_loaded`` the staging rows the
    file adds (0 when rejected) and ``first_problem`` the earliest problem by
    line.  The per-file tally is joined to the file list, so a file holding
    only a header still appears, accepted with no records.
    """
    tally = (
        typed_records(split_records(files))
        .groupBy(F.col("source_file").alias("__file"))
        .agg(
            F.count(F.lit(1)).alias("__records"),
            F.count("problem").alias("__bad"),
            F.min(F.when(F.col("problem").isNotNull(), F.struct("line_no", "problem"))).alias("__first"),
        )
    )
    landed = files.select("file_name", "landed_at")
    joined = landed.join(tally, landed["file_name"] == tally["__file"], "left")
    records = F.coalesce(F.col("__records"), F.lit(0))
    bad = F.coalesce(F.col("__bad"), F.lit(0))
    return joined.select(
        "file_name",
        "landed_at",
        F.when(bad > 0, F.lit("rejected")).otherwise(F.lit("accepted")).alias("status"),
        records.alias("records"),
        bad.alias("bad_records"),
        F.when(bad > 0, F.lit(0)).otherwise(records).cast("bigint").alias("rows_loaded"),
        F.when(
            F.col("__first").isNotNull(),
            F.format_string("line %d: %s", F.col("__first.line_no"), F.col("__first.problem")),
        ).alias("first_problem"),
    )


def landed_files_from_folder(spark, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Files of a landing folder as (file_name, content, landed_at) rows.

    Reads with Spark's ``binaryFile`` source (one row per file), decodes UTF-8
    and takes the modification time as the landing time.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return raw.select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
        F.col("modificationTime").alias("landed_at"),
    )


# Ship this module's functions to Python workers by value, so tasks do not
# depend on the package being installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

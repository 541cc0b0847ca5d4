"""Sound lines of landed CSV files that were rejected whole for a broken one."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.schemas import STAGING_NAMES
from martwright.sources.landed_csv import load_landed_files, typed_records
from martwright.sources.tables import TableStore, not_loaded

# Names of the rejected files whose sound lines a run took in.
RECOVERED_FILES = "recovered_files"
_LINES = "file_name string, line_no int, n_fields int, fields array<string>, parse_error string, text string"


def _lines_of(name: str, content: str) -> Iterator[tuple]:
    """Every data record of a file with its own text, also after a broken one.

    A quotation mark that is never closed takes in the rest of the file.
    """
    csv.field_size_limit(sys.maxsize)
    taken: list[str] = []

    def physical_lines() -> Iterator[str]:
        for line in io.StringIO(content.removeprefix("﻿").replace("\r\n", "\n"), newline=""):
            taken.append(line)
            yield line

    for number, fields in enumerate(csv.reader(physical_lines(), quoting=csv.QUOTE_NOTNULL)):
        text, problem = "".join(taken), None
        if '"' in text:
            try:
                fields = next(csv.reader(list(taken), quoting=csv.QUOTE_NOTNULL, strict=True))
            except csv.Error as error:
                problem = f"malformed CSV: {error}"
        taken.clear()
        if number:
            yield name, number, len(fields), fields, problem, text.removesuffix("\n")


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            yield pd.DataFrame(_lines_of(name, content or ""), columns=["file_name", "line_no", "n_fields", "fields", "parse_error", "text"])


def recover_rejected_files(files: DataFrame, store: TableStore) -> DataFrame:
    """Append the sound lines of rejected ``files`` to the staging table of ``store``; returns all recovered so far.

    The run also lists the ``broken_lines`` (file_name, line_no, text, reason) to mend,
    and the files it took lines from, which later runs skip.
    """
    rejected = load_landed_files(not_loaded(files, store, RECOVERED_FILES))[1].select("file_name")
    lines = files.join(rejected, "file_name", "left_semi").select("file_name", "content").mapInPandas(_split, _LINES)
    run = store.new_run()
    # Only rejected files, a small share, are read here, so their lines are split once for each of the two tables.
    typed = typed_records(lines, "text")
    store.write(run, "staging", typed.filter("problem is null").select(*STAGING_NAMES, "source_file"))
    broken = typed.filter("problem is not null").select(F.col("source_file").alias("file_name"), "line_no", "text", F.col("problem").alias("reason"))
    store.write(run, "broken_lines", broken)
    store.write(run, RECOVERED_FILES, rejected)
    store.commit(run)
    return store.read_appended("staging").join(store.read_appended(RECOVERED_FILES).withColumnRenamed("file_name", "source_file"), "source_file", "left_semi").select(*STAGING_NAMES, "source_file")


# Python workers get these functions by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

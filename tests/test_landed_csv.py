"""Landed CSV files: quoting, NULL versus empty text, whole-file rejection."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

from martwright.schemas import STAGING_NAMES
from martwright.sources.landed_csv import load_landed_files
from tests.builders import CSV_HEADER as HEADER
from tests.builders import csv_line as _line
from tests.builders import landed_files as _files


def test_quotes_nulls_bom_and_crlf(spark):
    # Made-up rows for the test.
    good = "﻿" + "\r\n".join(
        [
            HEADER,
            _line(id="1", customer_first_name='""', customer_last_name="", product_description='"multi\nline, ""quoted"""',
                  product_price="1.205", sale_customer_id="7", sale_date="1/2/2021"),
            _line(id="2", customer_first_name="Zoë", product_price="-1.205", sale_quantity=" 3 "),
        ]
    ) + "\r\n"
    other = "\n".join([HEADER, _line(id="3")])
    accepted, rejected = load_landed_files(_files(spark, [("MOCK_DATA (1).csv", good), ("MOCK DATA.csv", other)]))
    rows = {r.id: r for r in accepted.collect()}
    assert rejected.count() == 0
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].customer_first_name == "" and rows[1].customer_last_name is None
    assert rows[1].product_description == 'multi\nline, "quoted"'
    assert rows[1].product_price == Decimal("1.21") and rows[2].product_price == Decimal("-1.21")
    assert rows[2].sale_quantity == 3 and rows[2].customer_first_name == "Zoë"
    assert rows[1].sale_date == "1/2/2021" and rows[1].supplier_country is None
    assert rows[3].source_file == "MOCK DATA.csv"


def test_bad_value_or_field_count_rejects_whole_file(spark):
    bad_number = "\n".join([HEADER, _line(id="1"), _line(id="2", product_price="abc")])
    bad_int = "\n".join([HEADER, _line(id="1", sale_quantity="12.5")])
    short = "\n".join([HEADER, _line(id="1"), ",".join([""] * 49)])
    good = "\n".join([HEADER, _line(id="9", product_price="19.99")])
    accepted, rejected = load_landed_files(
        _files(spark, [("a.csv", bad_number), ("b.csv", bad_int), ("c.csv", short), ("d.csv", good)])
    )
    assert {r.source_file for r in accepted.collect()} == {"d.csv"}
    reasons = {r.file_name: r.reason for r in rejected.collect()}
    assert reasons == {
        "a.csv": "line 2: bad product_price",
        "b.csv": "line 1: bad sale_quantity",
        "c.csv": "line 2: 49 fields, expected 50",
    }


def test_loader_keeps_every_line_of_the_landed_files(spark, sf001):
    files = spark.read.parquet(f"{sf001}/mock_files.parquet")
    accepted, rejected = load_landed_files(files)
    bad = {r.file_name for r in rejected.collect()}
    expected = 0
    for r in files.collect():
        if r.file_name not in bad:
            text = r.content[1:] if r.content.startswith("﻿") else r.content
            expected += sum(1 for _ in csv.reader(io.StringIO(text, newline=""))) - 1
    assert accepted.count() == expected


def test_landing_folder_reads_every_file(spark, scratch):
    from martwright.sources.landed_csv import landed_files_from_folder

    for name, ids in [("MOCK_DATA.csv", ["1", "2"]), ("MOCK_DATA (2).csv", ["3"])]:
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join([HEADER] + [_line(id=i) for i in ids]) + "\n")
    files = landed_files_from_folder(spark, scratch)
    accepted, rejected = load_landed_files(files)
    assert sorted((r.source_file, r.id) for r in accepted.collect()) == [
        ("MOCK_DATA (2).csv", 3), ("MOCK_DATA.csv", 1), ("MOCK_DATA.csv", 2)
    ]


def test_load_history_one_row_per_file(spark):
    from martwright.sources.landed_csv import load_history

    # Made-up files for the test, one of each kind.
    files = [
        ("good.csv", "\n".join([HEADER, _line(id="1"), _line(id="2")])),
        ("header_only.csv", HEADER + "\n"),
        ("bad_value.csv", "\n".join([HEADER, _line(id="1"), _line(id="2", sale_quantity="x"), _line(id="3", product_price="y")])),
        ("short.csv", "\n".join([HEADER, ",".join([""] * 49)])),
        ("open_quote.csv", "\n".join([HEADER, _line(id="1"), _line(id="2", product_name='"never closed')])),
    ]
    got = {r.file_name: r for r in load_history(_files(spark, files)).collect()}
    assert sorted(got) == sorted(name for name, _ in files)
    summary = {n: (r.status, r.records, r.bad_records, r.rows_loaded) for n, r in got.items()}
    assert summary["good.csv"] == ("accepted", 2, 0, 2)
    assert summary["header_only.csv"] == ("accepted", 0, 0, 0)
    assert summary["bad_value.csv"] == ("rejected", 3, 2, 0)
    assert summary["short.csv"] == ("rejected", 1, 1, 0)
    assert summary["open_quote.csv"][0] == "rejected" and summary["open_quote.csv"][3] == 0
    assert got["good.csv"].first_problem is None
    assert got["bad_value.csv"].first_problem == "line 2: bad sale_quantity"
    assert got["short.csv"].first_problem == "line 1: 49 fields, expected 50"
    assert got["open_quote.csv"].first_problem.startswith("line ")
    assert got["header_only.csv"].landed_at == dt.datetime(2025, 1, 1, 0, 1)


def test_load_history_agrees_with_the_loader(spark, sf001):
    from martwright.sources.landed_csv import load_history

    files = spark.read.parquet(f"{sf001}/mock_files.parquet")
    accepted, rejected = load_landed_files(files)
    history = load_history(files).collect()
    assert sorted(r.file_name for r in history) == sorted(r.file_name for r in files.select("file_name").collect())
    assert {r.file_name for r in history if r.status == "rejected"} == {r.file_name for r in rejected.collect()}
    assert sum(r.rows_loaded for r in history) == accepted.count()


def test_long_fields_line_ends_and_a_second_load(spark, scratch):
    from martwright.plans.pipeline import load_staging_job
    from martwright.schemas import STAGING_NAMES
    from martwright.sources.tables import TableStore

    at = STAGING_NAMES.index("product_description")

    def file(description: str) -> str:
        fields = ["1", *[""] * (len(STAGING_NAMES) - 1)]
        fields[at] = f'"{description}"'
        return ",".join(STAGING_NAMES) + "\r\n" + ",".join(fields) + "\r\n"

    store = TableStore(spark, scratch)
    load_staging_job(spark, _files(spark, [("a.csv", file("x" * 140_000))]), store)
    counts = load_staging_job(spark, _files(spark, [("b.csv", file("one\r\ntwo"))]), store)
    assert counts.collect() == [("staging", 2)]
    got = {r.source_file: r.product_description for r in store.read_appended("staging").collect()}
    assert got == {"a.csv": "x" * 140_000, "b.csv": "one\ntwo"}
    assert {r.table_name: r.row_count for r in store.read("row_counts").collect()} == {"staging_before": 1, "staging": 2}

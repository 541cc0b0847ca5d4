"""Sound lines of rejected files are recovered once; broken ones are listed."""

from __future__ import annotations

from martwright.sources.recovery import recover_rejected_files
from martwright.sources.tables import TableStore
from tests.builders import CSV_HEADER, csv_line, landed_files


def test_sound_lines_are_recovered_once(spark, scratch):
    # File contents, some of them broken, are made up for this test.
    good = csv_line(id="1", product_description='"two\nlines, ""quoted"""', store_name='""')
    files = landed_files(
        spark,
        [
            ("fine.csv", f"{CSV_HEADER}\n{good}\n"),
            ("price.csv", f"﻿{CSV_HEADER}\r\n{good}\r\n{csv_line(id='2', product_price='N/A')}\r\n{good}\r\n"),
            ("short.csv", f"{CSV_HEADER}\n1,2\n{csv_line(id='3')}"),
            ("quotes.csv", f"{CSV_HEADER}\n{csv_line(id='4', store_name=chr(34) + 'a' + chr(34) + 'b')}\n{csv_line(id='5')}\n\"open\n{csv_line(id='6')}\n"),
        ],
    )
    store = TableStore(spark, scratch)
    for _ in range(2):
        rows = recover_rejected_files(files, store).collect()
        assert sorted((row.source_file, row.id) for row in rows) == [("price.csv", 1), ("price.csv", 1), ("quotes.csv", 5), ("short.csv", 3)]
        broken = store.read_appended("broken_lines").orderBy("file_name", "line_no").collect()
        assert [(row.file_name, row.line_no) for row in broken] == [("price.csv", 2), ("quotes.csv", 1), ("quotes.csv", 3), ("short.csv", 1)]
    whole = next(row for row in rows if row.source_file == "price.csv")
    assert whole.product_description == 'two\nlines, "quoted"' and whole.store_name == "" and whole.store_city is None
    assert broken[2].text == f"\"open\n{csv_line(id='6')}" and "product_price" in broken[0].reason and broken[3].text == "1,2"

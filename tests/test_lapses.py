"""Customers who stop buying, from sales that arrive in any order."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.streaming.lapses import read_lapses, read_reports, run_lapse_stream
from martwright.streaming.sources import read_stream
from tests.builders import FACT_SCHEMA

FIRST = dt.date(2020, 1, 1)


def _day(number):
    return FIRST + dt.timedelta(days=number)


def _land(folder, name, sales):
    os.makedirs(folder, exist_ok=True)
    rows = [{"customer_id": customer, "date_id": day} for customer, day in sales]
    pq.write_table(pa.Table.from_pylist(rows, schema=to_arrow_schema(FACT_SCHEMA)), os.path.join(folder, name))


def _expected(sales):
    last = max(day for _, day in sales if day is not None)
    found = []
    for customer in {c for c, _ in sales if c is not None}:
        days = sorted({day for c, day in sales if c == customer and day is not None})
        for day, following in zip(days, [*days[1:], None]):
            if day + 365 <= last and (following is None or following > day + 365):
                found.append((customer, _day(day), _day(day + 365), None if following is None else _day(following)))
    return sorted(found, key=str)


def _run(spark, scratch, dates):
    target, checkpoint = os.path.join(scratch, "lapses"), os.path.join(scratch, "checkpoint")
    run_lapse_stream(read_stream(spark, os.path.join(scratch, "sales")), dates, target, checkpoint)
    return sorted((tuple(row) for row in read_lapses(spark, target).collect()), key=str)


def test_late_sales_correct_lapses_and_each_is_reported_once(spark, scratch):
    dates = spark.createDataFrame([(n, _day(n)) for n in range(2000)], "id int, date date")
    arrivals = [
        [(1, 0), (1, 0), (2, 10), (3, 0), (None, 400)],
        [(1, 300), (2, 500), (None, None), (4, None)],
        [(None, 1000)],
        [(3, 365), (5, 634), (5, 635)],
    ]
    reported = []
    for number, sales in enumerate(arrivals):
        _land(os.path.join(scratch, "sales"), f"{number}.parquet", sales)
        # The stream is started anew for each arrival.
        assert _run(spark, scratch, dates) == _expected([sale for batch in arrivals[: number + 1] for sale in batch])
    for row in read_reports(spark, os.path.join(scratch, "lapses")).collect():
        reported.append((row.customer_id, (row.last_purchase - FIRST).days, row.change))
    assert sorted(reported) == sorted(
        [(1, 0, "lapsed"), (2, 10, "lapsed"), (3, 0, "lapsed"), (1, 0, "withdrawn"), (2, 10, "returned")]
        + [(1, 300, "lapsed"), (2, 500, "lapsed"), (3, 0, "withdrawn"), (3, 365, "lapsed"), (5, 635, "lapsed")]
    )


def test_random_arrivals_equal_the_sorted_days(spark, scratch):
    dates = spark.createDataFrame([(n, _day(n)) for n in range(3000)], "id int, date date")
    draw = random.Random(4)
    sales = [(draw.choice([None, *range(40)]), draw.randrange(3000)) for _ in range(300)]
    for part in range(3):
        _land(os.path.join(scratch, "sales"), f"{part}.parquet", sales[part::3])
        got = _run(spark, scratch, dates)
    assert got == _expected(sales) and len(got) > 40

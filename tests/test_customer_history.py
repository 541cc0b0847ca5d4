"""Customer versions over time: edge cases, very large customers and the number of shuffles."""

from __future__ import annotations

import datetime as dt

import pytest

from martwright import queries
from martwright.plans.customer_history import customer_history, revenue_by_country_at_sale
from tests.builders import fact, money, staging_rows
from tests.test_plans import _plan


@pytest.fixture(params=["1", "1000"], ids=["no customer is frequent", "every customer is frequent"])
def partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _sale(customer, day, country, **more):
    return {"sale_customer_id": customer, "sale_date": day, "customer_country": country, **more}


def test_history_edges(spark, partitions):
    rows = [
        _sale(1, "1/1/2022", "B"), _sale(1, "1/1/2022", "A"), _sale(1, "1/1/2022", "A"),  # the smaller state holds
        _sale(1, "1/3/2022", "A"), _sale(1, "1/4/2022", None), _sale(1, "1/9/2022", "A"),  # a state returns
        _sale(2, "12/31/9999", "C"), _sale(2, "1/1/0001", "C", customer_age=3),
        _sale(3, "2/30/2022", "D"), _sale(3, None, "D"), _sale(None, "1/1/2022", "E"),  # no version
    ]
    got = {(r.customer_id, r.version, r.age, r.country, r.valid_from, r.valid_to) for r in customer_history(staging_rows(spark, rows)).collect()}
    assert got == {
        (1, 1, None, "A", dt.date(2022, 1, 1), dt.date(2022, 1, 3)),
        (1, 2, None, None, dt.date(2022, 1, 4), dt.date(2022, 1, 8)),
        (1, 3, None, "A", dt.date(2022, 1, 9), None),
        (2, 1, 3, "C", dt.date(1, 1, 1), dt.date(9999, 12, 30)),
        (2, 2, None, "C", dt.date(9999, 12, 31), None),
    }
    assert customer_history(staging_rows(spark, [])).count() == 0


def test_history_shuffles_the_sales_once(spark, sf001):
    """Days and versions share one shuffle by customer, and rows of a day are combined before it."""
    lines = _plan(customer_history(queries.staging(spark, sf001)))
    shuffles = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(shuffles) == 1 and "hashpartitioning(customer_id" in lines[shuffles[0]]
    assert "partial_min" in lines[shuffles[0] + 1]


def test_country_at_sale_edges(spark, partitions):
    rows = [_sale(1, "1/2/2022", "A"), _sale(1, "1/5/2022", None), _sale(2, "1/2/2022", "A"), _sale(2, "1/2/2022", "A")]
    dates = spark.createDataFrame([(i, dt.date(2022, 1, i)) for i in range(1, 8)], "id int, date date")
    sales = [
        {"customer_id": 1, "date_id": 1, "total_price": 1},  # before the first version
        {"customer_id": 1, "date_id": 4, "total_price": 2}, {"customer_id": 1, "date_id": 5, "total_price": None},
        {"customer_id": 2, "date_id": 7, "total_price": 8}, {"customer_id": 2, "date_id": 7, "total_price": 8},
        {"customer_id": 2, "date_id": None, "total_price": 16}, {"customer_id": None, "date_id": 5, "total_price": 32},
    ]
    got = revenue_by_country_at_sale(fact(spark, sales), dates, customer_history(staging_rows(spark, rows))).collect()
    assert {tuple(r) for r in got} == {(False, None, 3, 2, money(49)), (True, "A", 3, 2, money(18)), (True, None, 1, 1, None)}

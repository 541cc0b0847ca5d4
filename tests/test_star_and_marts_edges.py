"""Star and mart behaviour on hand-made rows with NULLs, ties and gaps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martwright.functions.dates import parse_sale_date
from martwright.plans import marts as M
from martwright.plans import star as S
from tests.builders import fact, money, products, staging_rows


def test_sale_date_parsing(spark):
    cases = {
        "1/2/2021": dt.date(2021, 1, 2),
        "01/02/2021": dt.date(2021, 1, 2),
        "12/31/2021": dt.date(2021, 12, 31),
        "2/29/2020": dt.date(2020, 2, 29),
        "13/1/2021": None,
        "2/30/2021": None,
        "": None,
        "1/2/2021 xx": None,
        " 1/2/2021": None,
        "1/2/2021\n": None,
        "1/2/21": None,
        "2021-01-02": None,
        "31.12.2022": None,
        "n/a": None,
        "unknown": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_sale_date("s").alias("d")).collect()}
    assert got == cases


def test_null_names_get_id_one_and_leave_the_fact(spark):
    st = staging_rows(
        spark,
        [
            {"store_name": None, "supplier_name": "s", "sale_date": "1/2/2021", "sale_total_price": money(1)},
            {"store_name": "a", "supplier_name": "s", "sale_date": "1/2/2021", "sale_total_price": money(2)},
            {"store_name": "b", "supplier_name": None, "sale_date": "1/2/2021", "sale_total_price": money(3)},
            {"store_name": "b", "supplier_name": "s", "sale_date": "2/30/2021", "sale_total_price": money(4)},
            {"store_name": "b", "supplier_name": "s", "sale_date": "12/31/2021", "sale_total_price": money(5)},
        ],
    )
    stores = {r.store_name: r.id for r in S.dim_store(st).collect()}
    assert stores == {None: 1, "a": 2, "b": 3}
    dates = {r.date: (r.id, r.quarter) for r in S.dim_date(st).collect()}
    assert dates == {None: (1, None), dt.date(2021, 1, 2): (2, 1), dt.date(2021, 12, 31): (3, 4)}
    star = S.build_star(st)
    got = sorted((r.store_id, r.supplier_id, r.date_id, r.total_price) for r in star["fact_sales"].collect())
    assert got == [(2, 2, 2, money(2)), (3, 2, 3, money(5))]
    assert star["fact_sales"].select("id").distinct().count() == 2


def test_null_customer_stays_in_fact_and_leaves_customer_mart(spark):
    st = staging_rows(
        spark,
        [
            {"sale_customer_id": None, "store_name": "a", "supplier_name": "s", "sale_date": "1/2/2021", "sale_total_price": money(7)},
            {"sale_customer_id": 5, "customer_email": "x@y", "store_name": "a", "supplier_name": "s", "sale_date": "1/2/2021", "sale_total_price": money(3)},
        ],
    )
    star = S.build_star(st)
    assert star["fact_sales"].filter(F.col("customer_id").isNull()).count() == 1
    mart = M.dm_customer_sales(star["fact_sales"], star["dim_customer"]).collect()
    assert [(r.customer_id, r.total_spent, r.purchase_count) for r in mart] == [(5, money(3), 1)]


def _product_fixture(spark, quantities, ratings=None):
    ratings = ratings or [None] * len(quantities)
    dim = products(
        spark,
        [{"id": i + 1, "name": f"p{i + 1}", "category": "c", "rating": r, "reviews": i} for i, r in enumerate(ratings)],
    )
    rows = [{"product_id": i + 1, "quantity": q, "total_price": 1} for i, q in enumerate(quantities) if q is not None]
    return dim, fact(spark, rows)


def test_few_products_ties_and_unsold(spark):
    dim, f = _product_fixture(spark, [5, 5, None, None])
    got = {r.product_id: (r.sales_rank, r.is_top10) for r in M.dm_product_sales(f, dim).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (3, 1), 4: (3, 1)}


def test_tie_at_rank_ten_flags_eleven(spark):
    dim, f = _product_fixture(spark, [20, 19, 18, 17, 16, 15, 14, 13, 12, 11, 11])
    flags = [r.is_top10 for r in M.dm_product_sales(f, dim).collect()]
    assert sum(flags) == 11


def test_rating_ranks_with_null(spark):
    dim, f = _product_fixture(spark, [1, 1, 1, 1], ratings=[4.5, None, 1.0, 4.5])
    got = {r.product_id: (r.rating_desc_rank, r.rating_asc_rank) for r in M.dm_product_quality(f, dim).collect()}
    assert got == {1: (1, 3), 2: (4, 1), 3: (3, 2), 4: (1, 3)}


def test_month_gap_previous_month_and_year_total(spark):
    dates = spark.createDataFrame(
        [(dt.date(2021, 1, 5), 1, 5, 1, 2021, 1), (dt.date(2021, 3, 5), 2, 5, 3, 2021, 1), (dt.date(2022, 1, 5), 3, 5, 1, 2022, 1)],
        "date date, id int, day int, month int, year int, quarter int",
    )
    f = fact(spark, [{"date_id": 1, "total_price": 5, "quantity": 1}, {"date_id": 2, "total_price": 7, "quantity": 3},
                     {"date_id": 3, "total_price": 9, "quantity": None}])
    got = [(r.year, r.month, r.prev_month_revenue, r.yearly_revenue, r.avg_order_size) for r in M.dm_time_sales(f, dates).collect()]
    assert got == [
        (2021, 1, 0.0, Decimal("12.00"), 1.0),
        (2021, 3, 5.0, Decimal("12.00"), 3.0),
        (2022, 1, 7.0, Decimal("9.00"), None),
    ]


def test_supplier_average_price_weights_sales_and_drops_unknown_products(spark):
    suppliers = spark.createDataFrame(
        [("sup", "c", "e", "p", "a", "city", "X", 1)],
        "supplier_name string, contact string, email string, phone string, address string, city string, country string, id int",
    )
    dim = products(spark, [{"id": 10, "price": 3}, {"id": 11, "price": 5}])
    f = fact(spark, [{"supplier_id": 1, "product_id": 10, "total_price": 3}, {"supplier_id": 1, "product_id": 10, "total_price": 3},
                     {"supplier_id": 1, "product_id": 11, "total_price": 5}, {"supplier_id": 1, "product_id": 99, "total_price": 100}])
    row = M.dm_supplier_sales(f, suppliers, dim).collect()[0]
    assert (row.total_revenue, row.avg_product_price, row.order_count) == (money(11), Decimal("3.666667"), 3)


def test_average_check_rounds_half_up(spark):
    customers = spark.createDataFrame([(1, "a", "b", 30, "e", "X", "p")], "id bigint, first_name string, last_name string, age int, email string, country string, postal_code string")
    # 0.01 + 0.01 + 0.02 = 0.04 / 3 = 0.013333..., 0.05 / 8 = 0.00625 -> 0.006250
    f = fact(spark, [{"customer_id": 1, "total_price": p} for p in ["0.01", "0.01", "0.02"]])
    assert M.dm_customer_sales(f, customers).collect()[0].avg_check == Decimal("0.013333")
    f2 = fact(spark, [{"customer_id": 1, "total_price": "0.05"}] + [{"customer_id": 1, "total_price": "0.00"}] * 7)
    assert M.dm_customer_sales(f2, customers).collect()[0].avg_check == Decimal("0.006250")

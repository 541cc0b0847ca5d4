"""Quality reports on hand-made staging rows with NULLs, zeros and negatives."""

from __future__ import annotations

from martwright.plans import quality as Q
from tests.builders import money, staging_rows


def test_returned_quantity_report_classifies_each_line(spark):
    rows = [
        # product 1: one line of each kind, plus an ordinary sale
        {"sale_product_id": 1, "sale_quantity": 0, "sale_total_price": money(9.5)},
        {"sale_product_id": 1, "sale_quantity": 0, "sale_total_price": money(0)},
        {"sale_product_id": 1, "sale_quantity": 0, "sale_total_price": None},
        {"sale_product_id": 1, "sale_quantity": 2, "sale_total_price": money(0)},
        {"sale_product_id": 1, "sale_quantity": 3, "sale_total_price": None},
        {"sale_product_id": 1, "sale_quantity": -1, "sale_total_price": money(-4)},
        {"sale_product_id": 1, "sale_quantity": 1, "sale_total_price": money(4)},
        # product 2: only ordinary sales and a NULL quantity, so it is not reported
        {"sale_product_id": 2, "sale_quantity": 1, "sale_total_price": money(5)},
        {"sale_product_id": 2, "sale_quantity": None, "sale_total_price": money(0)},
        # the NULL product is one group
        {"sale_product_id": None, "sale_quantity": 0, "sale_total_price": money(1)},
        {"sale_product_id": None, "sale_quantity": 0, "sale_total_price": money(2)},
    ]
    got = {
        r.product_id: (
            r.sales, r.zero_quantity_priced, r.zero_quantity_unpriced,
            r.unpriced_with_quantity, r.negative_quantity, r.zero_quantity_revenue,
        )
        for r in Q.returned_quantity_report(staging_rows(spark, rows)).collect()
    }
    assert got == {
        1: (7, 1, 2, 2, 1, money(9.5)),
        None: (2, 2, 0, 0, 0, money(3)),
    }


def test_returned_quantity_report_one_hot_product(spark):
    """A product holding most lines gives the same counts as a plain tally."""
    rows = [{"sale_product_id": 7, "sale_quantity": i % 3, "sale_total_price": money(i % 2)} for i in range(300)]
    rows += [{"sale_product_id": 8, "sale_quantity": 1, "sale_total_price": money(1)}]
    (row,) = Q.returned_quantity_report(staging_rows(spark, rows)).collect()
    lines = [(i % 3, i % 2) for i in range(300)]
    assert row.product_id == 7 and row.sales == 300
    assert row.zero_quantity_priced == sum(q == 0 and p != 0 for q, p in lines)
    assert row.zero_quantity_unpriced == sum(q == 0 and p == 0 for q, p in lines)
    assert row.unpriced_with_quantity == sum(q > 0 and p == 0 for q, p in lines)
    assert row.zero_quantity_revenue == money(sum(p for q, p in lines if q == 0))


def test_product_lifecycle_violations_edges(spark):
    def sale(product, day, release, expiry, price):
        return {
            "sale_product_id": product, "sale_date": day, "product_release_date": release,
            "product_expiry_date": expiry, "sale_total_price": money(price),
        }

    rows = [
        sale(1, "1/5/2022", "1/6/2022", "1/1/2030", 3),   # a day before release
        sale(1, "1/6/2022", "1/6/2022", "1/6/2022", 4),   # on both boundaries: fine
        sale(1, "2/1/2030", "1/1/2020", "01/31/2030", 5),  # a day after expiry (leading zero)
        sale(2, "3/3/2021", "2021-04-01", None, 6),       # ISO release does not parse; no expiry
        sale(2, "2/30/2021", "1/1/2025", "1/1/2000", 7),  # impossible sale day: no violation
        sale(3, "6/1/2021", "7/1/2021", "5/1/2021", 8),   # both at once
        sale(None, "6/1/2021", "7/1/2021", None, 9),      # the NULL product is a group
    ]
    got = {
        r.product_id: (r.sales_before_release, r.revenue_before_release, r.sales_after_expiry, r.revenue_after_expiry)
        for r in Q.product_lifecycle_violations(staging_rows(spark, rows)).collect()
    }
    assert got == {
        1: (1, money(3), 1, money(5)),
        3: (1, money(8), 1, money(8)),
        None: (1, money(9), 0, money(0)),
    }


def test_relation_check_sample_when_few_rows_resolve(spark):
    import datetime as dt

    from tests.builders import fact

    # 300 fact rows; only customer 1 exists, so rows with customer 1 alone resolve.
    f = fact(spark, [
        {"customer_id": 1 if i % 100 == 0 else 2, "product_id": 5, "store_id": 7, "date_id": 9,
         "supplier_id": 1, "quantity": 1, "total_price": "1.00"}
        for i in range(300)
    ])
    customers = spark.createDataFrame([(1, "Ann", "Lee")], "id bigint, first_name string, last_name string")
    products = spark.createDataFrame([(5, "bowl")], "id bigint, name string")
    stores = spark.createDataFrame([(7, "Paws")], "id int, store_name string")
    dates = spark.createDataFrame([(9, dt.date(2021, 1, 2))], "id int, date date")
    expected = [1, 101, 201]
    for bound in ("50", None):
        if bound:
            spark.conf.set("spark.martwright.broadcastMaxRows", bound)
        try:
            rows = Q.relation_check_sample(f, customers, products, stores, dates).collect()
        finally:
            spark.conf.unset("spark.martwright.broadcastMaxRows")
        assert sorted(r.id for r in rows) == expected
        assert {(r.first_name, r.name, r.store_name, r.date) for r in rows} == {("Ann", "bowl", "Paws", dt.date(2021, 1, 2))}


def test_exact_duplicates_edges(spark):
    """Empty rows, NULLs in different columns and near copies; the same within and beyond the broadcast bound."""
    rows = [{}] * 2 + [{"customer_first_name": "Ann"}] * 3 + [{"customer_last_name": "Ann"}]
    rows += [{"id": 1, "store_name": "A"}, {"id": 1, "store_name": "A "}, {"id": 1, "store_name": "a"}]
    expected = {(None, None, 2), (None, "Ann", 3)}
    for bound in ("100", "1"):
        spark.conf.set("spark.martwright.broadcastMaxRows", bound)
        try:
            got = Q.staging_exact_duplicates(staging_rows(spark, rows)).collect()
        finally:
            spark.conf.unset("spark.martwright.broadcastMaxRows")
        assert len(got) == 2 and {(r.id, r.customer_first_name, r.copies) for r in got} == expected
    assert Q.staging_exact_duplicates(staging_rows(spark, [])).count() == 0

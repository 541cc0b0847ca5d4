"""Customer segments on hand-made rows with ties, NULLs and unknown customers."""

from __future__ import annotations

from martwright.plans import analytics as A
from tests.builders import fact, money


def test_segments_of_few_customers(spark):
    dates = spark.sql("select * from values (1, date'2021-01-01'), (2, date'2021-01-11'), (3, null) t(id, date)")
    customers = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "id long")
    sales = [(1, 2, 10), (1, 1, 5), (2, 2, 15), (3, 1, None), (4, 3, 1), (9, 2, 100), (None, 2, 100)]
    rows = fact(spark, [{"customer_id": c, "date_id": d, "total_price": p} for c, d, p in sales])
    found = A.customer_segments(rows, customers, dates)
    got = {r.customer_id: (r.recency_days, r.purchase_count, r.total_spent, r.segment) for r in found.collect()}
    assert got == {
        1: (0, 2, money(15), "555"),
        2: (0, 1, money(15), "545"),
        3: (10, 1, None, "342"),
        4: (None, 1, money(1), "243"),
    }
    assert A.customer_segments(rows.limit(0), customers, dates).collect() == []

"""Seller-country by customer-country revenue against a plain-Python tally."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from martwright.plans import analytics as A
from tests.builders import fact, money


def test_country_flows_match_brute_force_and_reconcile(spark):
    rnd = random.Random(11)
    seller_country = {1: "DE", 2: "FR", 3: None}
    customer_country = {10: "DE", 11: "FR", 12: "PL", 13: None}
    sellers = spark.createDataFrame(list(seller_country.items()), "id bigint, country string")
    customers = spark.createDataFrame(list(customer_country.items()), "id bigint, country string")
    sales = []
    for _ in range(300):
        sales.append({
            "seller_id": rnd.choice([1, 1, 1, 1, 2, 3, 7, None]),  # seller 1 holds half; 7 is unknown
            "customer_id": rnd.choice([10, 11, 12, 13, 99, None]),  # 99 is unknown
            "total_price": f"{rnd.randint(0, 9000) / 100:.2f}",
            "store_id": 1, "supplier_id": 1, "date_id": 1, "quantity": 1,
        })
    expected = defaultdict(lambda: [0, Decimal(0), set()])
    for s in sales:
        key = (seller_country.get(s["seller_id"]), customer_country.get(s["customer_id"]))
        cell = expected[key]
        cell[0] += 1
        cell[1] += money(s["total_price"])
        if s["customer_id"] is not None:
            cell[2].add(s["customer_id"])
    rows = A.seller_customer_country_revenue(fact(spark, sales), sellers, customers).collect()
    got = {(r.seller_country, r.customer_country): (r.sales, r.revenue, r.buyers, r.cross_border) for r in rows}
    assert got == {
        k: (n, rev, len(buyers), None if None in k else k[0] != k[1])
        for k, (n, rev, buyers) in expected.items()
    }
    assert sum(r.revenue for r in rows) == sum(money(s["total_price"]) for s in sales)

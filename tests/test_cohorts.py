"""Purchase cohorts against a plain-Python tally on hand-made rows."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from martwright.plans import analytics as A
from tests.builders import fact, money


def _brute(sales, months):
    per = defaultdict(lambda: [Decimal(0), 0])
    for s in sales:
        ym = months.get(s["date_id"])
        if s["customer_id"] is None or ym is None or None in ym:
            continue
        cell = per[(s["customer_id"], ym[0] * 12 + ym[1] - 1)]
        cell[0] += money(s["total_price"])
        cell[1] += 1
    first = {}
    for c, m in per:
        first[c] = min(first.get(c, m), m)
    size = defaultdict(int)
    for m in first.values():
        size[m] += 1
    out = defaultdict(lambda: [0, Decimal(0), 0])
    for (c, m), (rev, n) in per.items():
        o = out[(first[c], m - first[c])]
        o[0] += 1
        o[1] += rev
        o[2] += n
    return {
        (f // 12, f % 12 + 1, k): (a, r, n, size[f], a / size[f]) for (f, k), (a, r, n) in out.items()
    }


def test_cohorts_match_brute_force(spark):
    rnd = random.Random(7)
    # date ids 1..30 over 2021-11 .. 2023-04; id 31 has no month, id 99 is missing
    months = {i: (2021 + (10 + i // 2) // 12, (10 + i // 2) % 12 + 1) for i in range(1, 31)}
    months[31] = (2022, None)
    dim_date = spark.createDataFrame(
        [(i, y, m) for i, (y, m) in months.items()], "id int, year int, month int"
    )
    sales = []
    for _ in range(400):
        customer = rnd.choice([1, 1, 1, 2, 3, 4, 5, None])  # customer 1 holds a large share
        sales.append({
            "customer_id": customer,
            "date_id": rnd.choice(list(range(1, 32)) + [99]),
            "total_price": f"{rnd.randint(0, 5000) / 100:.2f}",
            "store_id": 1, "supplier_id": 1, "quantity": 1,
        })
    got = {
        (r.cohort_year, r.cohort_month, r.months_since_first): (
            r.active_customers, r.revenue, r.sales, r.cohort_size, r.retention,
        )
        for r in A.customer_purchase_cohorts(fact(spark, sales), dim_date).collect()
    }
    assert got == _brute(sales, months)

"""Similar names, pairs of products and monthly summaries on hand-made rows."""

from __future__ import annotations

import itertools

from martwright.plans import buyer_sketches as B
from martwright.plans.affinity import product_affinity
from martwright.plans.misspelt_names import misspelt_names
from martwright.sources.tables import TableStore
from tests.builders import fact, staging_rows


def _errors(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_short_long_and_accented_names(spark):
    long = "a very long store name " * 20
    names = ["", "a", "ab", "abc", "abcd", "bcda", "zoé", "zoe", "zo", "ozé", "🙂x", "x🙂", long + "end", "x" + long + "end", long[3:] + "end", long + "emds"]
    rows = [{"store_name": name} for name in names] + [{"store_name": "ABC "}, {"supplier_name": "abd"}, {"store_name": None}]
    found = misspelt_names(staging_rows(spark, rows)).collect()
    folded = {" ".join(name.split()) for name in names}
    expected = {(a, b): _errors(a, b) for a, b in itertools.combinations(sorted(folded), 2) if _errors(a, b) <= 2}
    assert {(r.name_a, r.name_b): r.distance for r in found} == expected and {r.kind for r in found} == {"store"}
    assert len(found) == len(expected) and {r.rows_b for r in found if r.name_b == "abc"} == {2}


def test_pairs_of_products_with_one_huge_basket(spark):
    sales = [(customer, product) for customer in range(250) for product in (1, 2 + customer % 2)] + [(0, product) for product in range(2000)]
    sales += [(None, 1), (None, 2), (7, None), (1, 1)]
    found = product_affinity(fact(spark, [{"customer_id": c, "product_id": p} for c, p in sales])).collect()
    got = {(r.product_a, r.product_b): (r.customers, r.customers_a, r.customers_b) for r in found}
    assert got == {(1, 2): (125, 250, 125), (1, 3): (126, 250, 126)}
    assert {r.lift for r in found} == {1.0}
    assert product_affinity(fact(spark, [])).collect() == []


def test_sales_added_later_count_each_buyer_once(spark, scratch):
    dates = spark.sql("select * from values (1, 2021, 1), (2, 2021, 2), (3, 2022, 1), (4, null, 1) t(id, year, month)")
    customers = spark.createDataFrame([(k, "a" if k < 30 else None) for k in range(40)], "id long, country string")
    store = TableStore(spark, scratch)
    for days in ((1, 4), (2,), (1, 3)):
        B.add_sales(fact(spark, [{"customer_id": c, "date_id": d} for c in range(45) for d in days if c % 4 >= d % 3]), customers, dates, store)
    got = {(r.country, r.first_month, r.last_month): r.buyers for r in B.buyers_by_month_span(store).collect()}
    some = {d: {c for c in range(40) if c % 4 >= d % 3} for d in (1, 2, 3)}
    months = {1: 202101, 2: 202102, 3: 202201}
    expected = {}
    for a, b in [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 3)]:
        buyers = set().union(*[some[d] for d in range(a, b + 1)])
        for country in ("a", None):
            expected[country, months[a], months[b]] = sum((c < 30) == (country == "a") for c in buyers)
    assert got == expected

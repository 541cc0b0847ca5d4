"""Pet type by pet category sales on hand-made staging rows."""

from __future__ import annotations

from martwright.plans import analytics as A
from tests.builders import money, staging_rows


def test_pet_type_category_sales_groups_nulls_and_zero_revenue(spark):
    rows = [
        {"customer_pet_type": "dog", "pet_category": "Dogs", "sale_quantity": 2, "sale_total_price": money(30)},
        {"customer_pet_type": "dog", "pet_category": "Dogs", "sale_quantity": 1, "sale_total_price": money(10)},
        {"customer_pet_type": "dog", "pet_category": "Fish", "sale_quantity": 1, "sale_total_price": money(10)},
        {"customer_pet_type": "dog", "pet_category": None, "sale_quantity": None, "sale_total_price": None},
        {"customer_pet_type": None, "pet_category": "Fish", "sale_quantity": 4, "sale_total_price": money(8)},
        {"customer_pet_type": "cat", "pet_category": "Cats", "sale_quantity": 0, "sale_total_price": money(0)},
    ]
    got = {
        (r.pet_type, r.pet_category): (r.sales, r.units, r.revenue, r.pet_type_revenue, r.revenue_share)
        for r in A.pet_type_category_sales(staging_rows(spark, rows)).collect()
    }
    assert got == {
        ("dog", "Dogs"): (2, 3, money(40), money(50), 0.8),
        ("dog", "Fish"): (1, 1, money(10), money(50), 0.2),
        ("dog", None): (1, None, None, money(50), None),
        (None, "Fish"): (1, 4, money(8), money(8), 1.0),
        ("cat", "Cats"): (1, 0, money(0), money(0), None),
    }

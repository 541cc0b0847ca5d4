"""Sample queries: right size, real rows, distinct rows."""

from __future__ import annotations

import pytest

from martwright import queries
from tests.compare import _norm, duckdb_rows
from tests.conftest import data_root

JOINED = """SELECT f.id, c.first_name, c.last_name, p.name, s.store_name, d.date, f.total_price
FROM wh_fact_sales f JOIN wh_dim_customer c ON f.customer_id = c.id JOIN wh_dim_product p ON f.product_id = p.id
JOIN wh_dim_store s ON f.store_id = s.id JOIN wh_dim_date d ON f.date_id = d.id"""


def _key(row):
    return tuple(_norm(v) if v is not None else None for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_relation_check_sample_rows_are_joined_rows(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    _, joined = duckdb_rows(data_dir, JOINED)
    universe = {_key(r) for r in joined}
    got = [_key(r) for r in queries.relation_check_sample(spark, data_dir).collect()]
    assert len(got) == min(10, len(joined))
    assert len(set(got)) == len(got)
    assert set(got) <= universe


@pytest.mark.parametrize(
    "name,table,n",
    [("sample_fact_rows", "wh_fact_sales", 5), ("sample_product_rows", "wh_dim_product", 5), ("sample_customer_rows", "wh_dim_customer", 5)],
)
def test_samples_are_distinct_table_rows(spark, sf001, name, table, n):
    _, rows = duckdb_rows(sf001, f"SELECT * FROM {table}")
    universe = {_key(r) for r in rows}
    got = [_key(r) for r in getattr(queries, name)(spark, sf001).collect()]
    assert len(got) == min(n, len(rows)) and len(set(got)) == len(got) and set(got) <= universe

"""Queries whose result is approximate or partly open, against brute force."""

from __future__ import annotations

import math

from martwright import queries
from martwright.functions.text import fold_name
from tests.compare import _norm, duckdb_rows

PARSED = "CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END"


def _rows(rows):
    return sorted((tuple(_norm(v) if v is not None else None for v in r) for r in rows), key=str)


def test_approx_buyers_within_bounds(spark, sf001):
    _, exact = duckdb_rows(
        sf001,
        "SELECT c.country, count(DISTINCT f.customer_id) FROM wh_fact_sales f JOIN wh_dim_customer c ON f.customer_id = c.id GROUP BY c.country",
    )
    exact = {r[0]: r[1] for r in exact}
    got = {r.country: r.buyers for r in queries.approx_buyers_by_country(spark, sf001).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= (2 if n < 40 else 0.05 * n), (country, got[country], n)


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    _, values = duckdb_rows(
        sf001,
        "SELECT s.id, f.total_price FROM wh_fact_sales f JOIN wh_dim_store s ON f.store_id = s.id WHERE f.total_price IS NOT NULL",
    )
    by_store: dict[int, list] = {}
    for sid, v in values:
        by_store.setdefault(sid, []).append(v)
    got = {r.store_id: (r.p50, r.p90) for r in queries.approx_check_quantiles_by_store(spark, sf001).collect()}
    assert set(got) == set(by_store)
    for sid, vals in by_store.items():
        vals.sort()
        n = len(vals)
        for p, est in zip((0.5, 0.9), got[sid]):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n), (sid, p)


FACT_SQL = f"""WITH st AS (SELECT store_name, CAST(row_number() OVER (ORDER BY store_name NULLS FIRST) AS INTEGER) AS id FROM (SELECT DISTINCT store_name FROM mock_data)),
su AS (SELECT supplier_name, CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST) AS INTEGER) AS id FROM (SELECT DISTINCT supplier_name FROM mock_data)),
dd AS (SELECT date, CAST(row_number() OVER (ORDER BY date NULLS FIRST) AS INTEGER) AS id FROM (SELECT DISTINCT {PARSED} AS date FROM mock_data))
SELECT m.sale_customer_id, m.sale_seller_id, m.sale_product_id, st.id, su.id, dd.id, m.sale_quantity, m.sale_total_price
FROM mock_data m JOIN st ON m.store_name = st.store_name JOIN su ON m.supplier_name = su.supplier_name
JOIN dd ON {PARSED.replace('sale_date', 'm.sale_date')} = dd.date"""


def test_fact_matches_sql_apart_from_ids(spark, sf001):
    fact = queries.fact_sales(spark, sf001)
    assert fact.select("id").distinct().count() == fact.count()
    _, want = duckdb_rows(sf001, FACT_SQL)
    assert _rows(fact.drop("id").collect()) == _rows(want)


def test_stream_fact_load_matches_sql_apart_from_ids(spark, sf001):
    fact = queries.streaming_fact_load(spark, sf001)
    assert fact.select("id").distinct().count() == fact.count()
    _, want = duckdb_rows(
        sf001,
        f"""SELECT m.sale_customer_id, m.sale_seller_id, m.sale_product_id, s.id, u.id, d.id, m.sale_quantity, m.sale_total_price
        FROM mock_data m JOIN wh_dim_store s ON m.store_name = s.store_name JOIN wh_dim_supplier u ON m.supplier_name = u.supplier_name
        JOIN wh_dim_date d ON {PARSED.replace('sale_date', 'm.sale_date')} = d.date""",
    )
    assert _rows(fact.drop("id").collect()) == _rows(want)


def test_file_stream_equals_batch_load(spark, sf001):
    streamed = queries.incremental_file_ingest(spark, sf001)
    batch = queries.load_staging_csv(spark, sf001)
    assert _rows(streamed.collect()) == _rows(batch.collect())


def test_appended_batch_ids_are_new(spark, sf001):
    appended = queries.append_star_batch(spark, sf001)
    _, top = duckdb_rows(sf001, "SELECT max(id) FROM wh_fact_sales")
    _, resolvable = duckdb_rows(
        sf001,
        f"SELECT count(*) FROM mock_data WHERE store_name IS NOT NULL AND supplier_name IS NOT NULL AND ({PARSED}) IS NOT NULL",
    )
    ids = [r.id for r in appended.select("id").collect()]
    assert len(ids) == resolvable[0][0] and len(set(ids)) == len(ids) and min(ids) > top[0][0]


def test_buyers_of_month_spans_within_bounds(spark, sf001):
    _, exact = duckdb_rows(
        sf001,
        """WITH s AS (SELECT DISTINCT c.country, d.year * 100 + d.month AS m, f.customer_id AS c FROM wh_fact_sales f
          JOIN wh_dim_customer c ON f.customer_id = c.id JOIN wh_dim_date d ON f.date_id = d.id WHERE d.year + d.month IS NOT NULL),
        k AS (SELECT DISTINCT country, m FROM s)
        SELECT a.country, a.m, b.m, count(DISTINCT s.c) FROM k a JOIN k b ON a.country IS NOT DISTINCT FROM b.country AND a.m <= b.m
        JOIN s ON s.country IS NOT DISTINCT FROM a.country AND s.m BETWEEN a.m AND b.m GROUP BY ALL""",
    )
    exact = {row[:3]: row[3] for row in exact}
    got = {tuple(r)[:3]: r.buyers for r in queries.buyers_by_month_span(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[key] - n) <= (2 if n < 40 else 0.05 * n) for key, n in exact.items())


def test_misspelt_names_equal_all_pairs(spark, sf001):
    expected = []
    for kind in ("store", "supplier"):
        names = queries.staging(spark, sf001).select(fold_name(f"{kind}_name").alias("name")).dropna().groupBy("name").count()
        pairs = names.toDF("a", "rows_a").crossJoin(names.toDF("b", "rows_b")).filter("a < b and levenshtein(a, b) <= 2")
        expected += [(kind, r.a, r.b, r.d, r.rows_a, r.rows_b) for r in pairs.selectExpr("*", "levenshtein(a, b) d").collect()]
    assert sorted(tuple(r) for r in queries.misspelt_names(spark, sf001).collect()) == sorted(expected) and expected

"""Jobs: stage selection, all-or-nothing replacement, batch merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martwright.plans import incremental as I
from martwright.plans import pipeline as P
from martwright.plans import quality as Q
from martwright.schemas import STAGING_NAMES, STAR_TABLES
from martwright.sources.tables import TableStore, read_star
from tests.builders import money, staging_rows


def _staging(spark):
    return staging_rows(
        spark,
        [
            {"sale_customer_id": 1, "customer_email": "a@x", "sale_product_id": 10, "product_price": money(2),
             "store_name": "s1", "supplier_name": "p1", "sale_date": "1/2/2021", "sale_quantity": 1, "sale_total_price": money(2)},
            {"sale_customer_id": 2, "customer_email": "b@x", "sale_product_id": 11, "product_price": money(3),
             "store_name": "s2", "supplier_name": "p1", "sale_date": "1/3/2021", "sale_quantity": 2, "sale_total_price": money(6)},
            {"sale_customer_id": 2, "store_name": None, "supplier_name": "p1", "sale_date": "1/3/2021", "sale_total_price": money(9)},
        ],
    )


def test_unknown_stage_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        P.refresh_warehouse(spark, _staging(spark), TableStore(spark, scratch + "/a"), TableStore(spark, scratch + "/b"), "mart")
    assert P.main(["everything", "x", "y", "z"]) == 1


def test_all_builds_star_then_marts(spark, scratch):
    counts = {
        r.table_name: r.row_count
        for r in P.refresh_warehouse(
            spark, _staging(spark), TableStore(spark, scratch + "/star"), TableStore(spark, scratch + "/marts"), "all"
        ).collect()
    }
    assert counts["staging"] == 3 and counts["fact_sales"] == 2 and counts["dim_store"] == 3
    assert counts["dm_customer_sales"] == 2 and counts["dm_time_sales"] == 1


def test_stopped_star_run_leaves_previous_tables(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch + "/star")
    P.star_job(spark, _staging(spark), store)
    before = store.current_run()
    original = TableStore.write

    def failing(self, run, table, df):
        if table == "fact_sales":
            raise RuntimeError("stopped")
        return original(self, run, table, df)

    monkeypatch.setattr(TableStore, "write", failing)
    with pytest.raises(RuntimeError):
        P.star_job(spark, _staging(spark), store)
    assert store.current_run() == before
    assert store.read("fact_sales").count() == 2


def test_append_batch_keeps_ids_and_skips_a_replay(spark, scratch):
    store = TableStore(spark, scratch + "/star")
    P.star_job(spark, _staging(spark), store)
    star = read_star(store)
    batch = staging_rows(
        spark,
        [
            {"sale_customer_id": 3, "store_name": "s0", "supplier_name": "p1", "sale_date": "2/1/2021", "sale_total_price": money(4)},
            {"sale_customer_id": 1, "store_name": "s1", "supplier_name": "p9", "sale_date": "1/2/2021", "sale_total_price": money(5)},
        ],
    )
    target = TableStore(spark, scratch + "/merged")
    appended = I.append_star_batch(spark, batch, star, target)
    stores = {r.store_name: r.id for r in target.read("dim_store").collect()}
    old = {r.store_name: r.id for r in star["dim_store"].collect()}
    assert all(stores[k] == v for k, v in old.items()) and stores["s0"] == max(old.values()) + 1
    suppliers = {r.supplier_name: r.id for r in target.read("dim_supplier").collect()}
    assert suppliers["p9"] == max(r.id for r in star["dim_supplier"].collect()) + 1
    assert sorted(r.id for r in target.read("dim_customer").collect() if r.id is not None) == [1, 2, 3]
    rows = appended.collect()
    assert len(rows) == 2
    max_old = star["fact_sales"].agg(F.max("id")).first()[0]
    assert all(r.id > max_old for r in rows) and len({r.id for r in rows}) == 2
    assert I.append_star_batch(spark, batch, star, target).count() == 0


def test_two_batches_and_a_replay_leave_a_sound_star(spark, scratch):
    store = TableStore(spark, scratch + "/star")
    P.star_job(spark, _staging(spark), store)
    sale = {"store_name": "s1", "supplier_name": "p1", "sale_date": "1/2/2021", "sale_total_price": money(4)}
    # Equal but for the column that holds the 7.
    first = staging_rows(spark, [sale | {"sale_customer_id": 7}])
    second = staging_rows(spark, [sale | {"sale_seller_id": 7}])
    assert I.append_star_batch(spark, first, {}, store).count() == 1
    assert I.append_star_batch(spark, second, {}, store).count() == 1
    assert I.append_star_batch(spark, first, {}, store).count() == 0
    star = read_star(store)
    fact = star["fact_sales"].collect()
    assert len(fact) == 4 and len({r.id for r in fact}) == 4
    assert Q.primary_key_violations(star).filter("id is not null").count() == 0


def test_a_star_is_read_from_one_moment(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch + "/star")
    P.star_job(spark, _staging(spark), store)
    listed = TableStore.run_tables

    def committing(self, run):
        monkeypatch.setattr(TableStore, "run_tables", listed)
        P.star_job(spark, _staging(spark).limit(1), store)
        return listed(self, run)

    monkeypatch.setattr(TableStore, "run_tables", committing)
    star = read_star(store)
    assert set(star) == set(STAR_TABLES) and star["fact_sales"].count() == 2 and star["dim_customer"].count() == 2


def test_deduplicated_staging_keeps_its_report(spark, scratch):
    store = TableStore(spark, scratch)
    rows = _staging(spark).select(*STAGING_NAMES)
    P.dedup_staging_job(spark, rows.unionByName(rows), store)
    assert store.read("row_counts").collect() == [(6, 3)]


def test_upsert_replaces_batch_customers_only(spark):
    stored = spark.createDataFrame(
        [(1, "Old", "One", 30, "o@x", "X", "1"), (2, "Keep", "Two", 40, "k@x", "Y", "2"), (None, "Null", "Id", None, None, None, None)],
        "id bigint, first_name string, last_name string, age int, email string, country string, postal_code string",
    )
    batch = staging_rows(
        spark,
        [
            {"sale_customer_id": 1, "customer_first_name": "New", "customer_email": "n@x"},
            {"sale_customer_id": 3, "customer_first_name": "Third"},
            {"sale_customer_id": None, "customer_first_name": "Ignored"},
        ],
    )
    got = {r.id: r.first_name for r in I.upsert_customers(stored, batch).collect()}
    assert got == {1: "New", 2: "Keep", 3: "Third", None: "Null"}

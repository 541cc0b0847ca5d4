"""The daily run over landed files, and repeated loads, on hand-made tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.plans import daily_update as D
from martwright.plans import marts as M
from martwright.plans import pipeline as P
from martwright.plans import star as S
from martwright.schemas import MART_TABLES, STAR_TABLES
from martwright.sources.tables import TableStore, read_star
from tests.builders import CSV_HEADER, csv_line, landed_files, money, staging_rows


def _sale(customer, product, day, total, store="s1", supplier="p1", **more) -> dict:
    return {
        "sale_customer_id": customer, "sale_product_id": product, "sale_date": day, "sale_total_price": total,
        "store_name": store, "supplier_name": supplier, "sale_quantity": 2, **more,
    }


def _file(*sales: dict) -> str:
    return "\n".join([CSV_HEADER, *[csv_line(**{k: str(v) for k, v in sale.items() if v is not None}) for sale in sales]])


@pytest.fixture()
def base(spark):
    """A stored star whose fact also holds sales of a customer and a product that no dimension knows."""
    rows = [_sale(1, 10, "1/2/2021", 5), _sale(2, 10, "2/2/2021", 7, product_price=3), _sale(8, 80, "2/3/2021", 100), _sale(1, 11, "n/a", 9)]
    staging = staging_rows(spark, [{k: money(v) if k.endswith("price") else v for k, v in row.items()} for row in rows])
    star = S.build_star(staging)
    star["dim_customer"] = star["dim_customer"].filter("id != 8")
    star["dim_product"] = star["dim_product"].filter("id != 80")
    twice = star["dim_store"].filter("store_name = 's1'").withColumn("id", F.lit(99))
    star["dim_store"] = star["dim_store"].unionByName(twice)
    return star | {"staging": staging}


FIRST = ("a.csv", _file(_sale(8, 10, "1/2/2021", 1), _sale(3, 12, "3/3/2022", 2, store="s0"), _sale(3, 12, "bad", 2)))
BROKEN = ("b.csv", _file(_sale(4, 10, "1/2/2021", "abc")))
SECOND = ("c.csv", _file(_sale(2, 80, "2/2/2021", 4, supplier="p2", product_price=6), _sale(None, None, "2/2/2021", None)))


def _contents(store: TableStore, base) -> dict:
    """Every table as a sorted list of rows, with the marts rebuilt from the whole merged fact beside them."""
    star = read_star(store, base)
    tables = {name: star[name] for name in STAR_TABLES} | {name: store.read(name) for name in MART_TABLES}
    built = {f"built {name}": mart for name, mart in M.build_marts(star).items()}
    return {name: sorted(map(str, table.collect())) for name, table in (tables | built).items()}


def test_two_days_equal_marts_built_from_the_whole_fact(spark, scratch, base):
    store = TableStore(spark, scratch + "/warehouse")
    D.update_warehouse(spark, landed_files(spark, [FIRST, BROKEN]), base, store)
    report = {r.table_name: (r.row_count, r.revenue) for r in D.update_warehouse(spark, landed_files(spark, [FIRST, BROKEN, SECOND]), base, store).collect()}
    found = _contents(store, base)
    for name in MART_TABLES:
        assert found[name] == found[f"built {name}"], name
    assert {name: len(found[name]) for name in (*STAR_TABLES, *MART_TABLES)} == {n: c for n, (c, _) in report.items() if n != "staging"}
    assert report["staging"] == (9, money(130)) and report["fact_sales"] == (7, money(119))
    # The sales of customer 8 and product 80 count since their dimensions have them.
    assert report["dm_customer_sales"] == (4, money(119)) and report["dm_product_sales"] == (4, money(119))
    assert report["dm_product_quality"][1] is None
    assert len({row.id for row in read_star(store, base)["fact_sales"].select("id").collect()}) == 7
    rejected = [r.file_name for run in store.committed_runs() for r in spark.read.parquet(store.run_path(run, "rejected_files")).collect()]
    assert rejected == ["b.csv"]
    runs = store.committed_runs()
    again = D.update_warehouse(spark, landed_files(spark, [SECOND, FIRST]), base, store)
    assert store.committed_runs() == runs and {r.table_name: (r.row_count, r.revenue) for r in again.collect()} == report


def test_a_run_stopped_after_any_write_is_repeated_whole(spark, scratch, base, monkeypatch):
    files = landed_files(spark, [FIRST, BROKEN, SECOND])
    straight = TableStore(spark, scratch + "/straight")
    D.update_warehouse(spark, files, base, straight)
    store = TableStore(spark, scratch + "/stopped")
    write = TableStore.write_measured
    for stop in ("staging", "fact_batch", "report"):

        def stopping(self, run, table, df, stop=stop, **measures):
            seen = write(self, run, table, df, **measures)
            if table == stop:
                raise RuntimeError("stopped")
            return seen

        monkeypatch.setattr(TableStore, "write_measured", stopping)
        with pytest.raises(RuntimeError):
            D.update_warehouse(spark, files, base, store)
        assert store.committed_runs() == []
    monkeypatch.setattr(TableStore, "write_measured", write)
    D.update_warehouse(spark, files, base, store)
    assert _contents(store, base) == _contents(straight, base)


def test_a_repeated_whole_run_loads_no_file_twice(spark, scratch):
    stores = [TableStore(spark, f"{scratch}/{name}") for name in ("staging", "star", "marts")]
    first = P.load_and_refresh(spark, landed_files(spark, [FIRST, BROKEN]), *stores).collect()
    again = P.load_and_refresh(spark, landed_files(spark, [BROKEN, FIRST]), *stores).collect()
    assert sorted(again) == sorted(first) and {r.table_name: r.row_count for r in first}["staging"] == 3
    more = {r.table_name: r.row_count for r in P.load_and_refresh(spark, landed_files(spark, [FIRST, SECOND]), *stores).collect()}
    assert more["staging"] == 5 and more["fact_sales"] == 4


def test_loading_into_existing_staging_counts_its_rows(spark, scratch, base):
    store = TableStore(spark, scratch)
    files = landed_files(spark, [FIRST, BROKEN])
    assert P.load_staging_job(spark, files, store, existing=base["staging"]).first().row_count == 7
    assert P.load_staging_job(spark, files, store, existing=base["staging"]).first().row_count == 10


def test_the_load_command_takes_a_landing_folder(spark, scratch):
    landed = Path(scratch, "landed")
    landed.mkdir()
    (landed / "first day.csv").write_text(FIRST[1], encoding="utf-8")
    folders = [f"{scratch}/{name}" for name in ("staging", "star", "marts")]
    assert P.main(["load", str(landed), *folders]) == 0
    assert TableStore(spark, folders[0]).read("staging").count() == 3
    assert P.main(["load", str(landed)]) == 1

"""Streams: results after several micro-batches and a restart equal the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.plans import marts as M
from martwright.schemas import STAGING_NAMES
from martwright.streaming import fact_load, file_ingest, totals
from martwright.streaming.sources import read_stream
from tests.builders import money, staging_rows
from tests.compare import _norm


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files into ``folder`` (one arrival each)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    n = table.num_rows
    step = max(1, -(-n // parts))
    names = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        name = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(chunk.cast(_arrow_schema(df)), name)
        names.append(name)
    return names


def _arrow_schema(df):
    return to_arrow_schema(df.schema)


def _rows(df):
    return sorted((tuple(_norm(v) if v is not None else None for v in r) for r in df.collect()), key=str)


def test_product_totals_survive_restart(spark, sf001, scratch):
    fact = spark.read.parquet(f"{sf001}/wh_fact_sales.parquet")
    landing = os.path.join(scratch, "landing")
    parts = _land(fact, landing + "_all", 4)
    os.makedirs(landing)
    target, checkpoint = os.path.join(scratch, "totals"), os.path.join(scratch, "cp")
    # First run sees two files, one per micro-batch.
    for p in parts[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    totals.product_totals_stream(read_stream(spark, landing, max_files_per_trigger=1), target, checkpoint)
    # Restart with the rest landed, then once more with nothing new.
    for p in parts[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    totals.product_totals_stream(read_stream(spark, landing, max_files_per_trigger=1), target, checkpoint)
    totals.product_totals_stream(read_stream(spark, landing, max_files_per_trigger=1), target, checkpoint)
    expected = fact.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_price").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("rows"),
    )
    assert _rows(totals.read_totals(spark, target)) == _rows(expected)


def test_monthly_revenue_stream_equals_time_mart(spark, sf001, scratch):
    fact = spark.read.parquet(f"{sf001}/wh_fact_sales.parquet")
    dates = spark.read.parquet(f"{sf001}/wh_dim_date.parquet")
    landing = os.path.join(scratch, "landing")
    _land(fact.orderBy(F.rand(5)), landing, 3)
    target, checkpoint = os.path.join(scratch, "monthly"), os.path.join(scratch, "cp")
    totals.monthly_revenue_stream(read_stream(spark, landing, max_files_per_trigger=1), dates, target, checkpoint)
    expected = M.dm_time_sales(fact, dates).select("year", "month", "monthly_revenue", "order_count")
    assert _rows(totals.read_totals(spark, target).select("year", "month", "monthly_revenue", "order_count")) == _rows(expected)


def test_file_ingest_loads_each_name_once(spark, scratch):
    header = ",".join(STAGING_NAMES)
    blank = "," * (len(STAGING_NAMES) - 1)

    def file_text(ids):
        return "\n".join([header] + [str(i) + blank for i in ids]) + "\n"

    arrivals = [
        [("a.csv", file_text([1, 2]), 1), ("b.csv", file_text([3]), 2)],
        [("a.csv", file_text([99]), 3), ("c.csv", file_text([4, 4]), 4)],
        [("d.csv", header + "\n1,2\n", 5)],
    ]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    target, checkpoint = os.path.join(scratch, "staging"), os.path.join(scratch, "cp")
    for i, batch in enumerate(arrivals):
        table = pa.table(
            {
                "file_name": [b[0] for b in batch],
                "content": [b[1] for b in batch],
                "landed_at": [dt.datetime(2025, 1, 1, 0, b[2]) for b in batch],
            }
        )
        pq.write_table(table, os.path.join(landing, f"arrival-{i}.parquet"))
        # A restart after every arrival.
        file_ingest.run_file_ingest_stream(read_stream(spark, landing), target, checkpoint)
    got = sorted((r.source_file, r.id) for r in file_ingest.read_ingested(spark, target).collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("b.csv", 3), ("c.csv", 4), ("c.csv", 4)]


def test_fact_load_resolves_or_quarantines_every_row(spark, scratch):
    st = staging_rows(
        spark,
        [{"store_name": s, "supplier_name": "s1", "sale_date": d, "sale_total_price": money(i), "sale_customer_id": i}
         for i, (s, d) in enumerate([("a", "1/2/2021"), ("x", "1/2/2021"), ("a", "bad"), (None, "1/2/2021")] * 5)],
    )
    stores = spark.createDataFrame([("a", 1)], "store_name string, id int")
    suppliers = spark.createDataFrame([("s1", 1)], "supplier_name string, id int")
    dates = spark.createDataFrame([(dt.date(2021, 1, 2), 1)], "date date, id int")
    landing = os.path.join(scratch, "landing")
    _land(st, landing, 4)
    target, checkpoint = os.path.join(scratch, "fact"), os.path.join(scratch, "cp")
    fact_load.run_fact_load_stream(read_stream(spark, landing, max_files_per_trigger=1), stores, suppliers, dates, target, checkpoint)
    fact_load.run_fact_load_stream(read_stream(spark, landing, max_files_per_trigger=1), stores, suppliers, dates, target, checkpoint)
    loaded = fact_load.read_loaded_fact(spark, target)
    quarantined = fact_load.read_quarantine(spark, target)
    assert loaded.count() == 5 and loaded.select("id").distinct().count() == 5
    reasons = sorted((r.reason, r["count"]) for r in quarantined.groupBy("reason").count().collect())
    assert reasons == [("unknown_date", 5), ("unknown_store", 10)]

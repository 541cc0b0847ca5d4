"""Forecasts against known series and held-out months; documents read back as the marts."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from pyspark.sql import functions as F

from martwright import queries
from martwright.plans.mart_documents import documents_of
from martwright.plans.purchasing import monthly_category_revenue, revenue_forecast


def _month(number):
    return dt.date(2020 + number // 12, number % 12 + 1, 1)


def test_forecast_carries_trend_and_season_on(spark):
    def revenue(n):
        return (1000 + 10 * n) * (1 + 0.3 * math.sin(n % 12))

    rows = [("toys", _month(n), revenue(n)) for n in range(48)] + [(None, _month(47), 5.0), ("few", _month(46), 8.0), ("few", _month(47), 2.0)]
    got = revenue_forecast(spark.createDataFrame(rows, "category string, month date, revenue double")).collect()
    assert len(got) == 36 and {row.month for row in got} == {_month(n) for n in range(48, 60)}
    by_key = {(row.category, row.month): row.revenue for row in got}
    for n in range(48, 60):
        assert math.isclose(by_key["toys", _month(n)], revenue(n), rel_tol=0.03)
        assert by_key[None, _month(n)] == 5.0 and by_key["few", _month(n)] == 0.0


def test_forecast_of_held_out_year_beats_repeating_the_last(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    tables = [spark.read.parquet(f"{folder}/wh_{name}.parquet") for name in ("fact_sales", "dim_product", "dim_date")]
    monthly = monthly_category_revenue(*tables).persist()
    split = monthly.agg(F.add_months(F.max("month"), -12)).first()[0]
    learned = monthly.filter(F.col("month") <= F.lit(split))
    forecast = revenue_forecast(learned).withColumnRenamed("revenue", "expected")
    repeated = learned.select("category", F.add_months("month", 12).alias("month"), F.col("revenue").alias("repeated"))
    real = monthly.join(forecast, ["category", "month"]).join(repeated, ["category", "month"])
    off = [F.sum(F.abs(F.col(name) - F.col("revenue"))) / F.sum("revenue") for name in ("expected", "repeated")]
    ours, naive = real.agg(*off).first()
    assert ours < naive, (ours, naive)


def test_documents_give_the_mart_back(spark, odd_dir):
    exported = queries.export_mart_documents(spark, odd_dir)
    for name in ("dm_store_sales", "dm_time_sales", "dm_product_quality"):
        mart = getattr(queries, name)(spark, odd_dir)
        documents = exported.filter(F.col("mart") == name)
        back = documents.select(F.from_json("document", mart.schema).alias("row")).select("row.*")
        assert back.exceptAll(mart).isEmpty() and mart.exceptAll(back).isEmpty()


def test_documents_keep_nulls_and_every_character(spark):
    text = 'a "quoted"\n\\ line   \U0001f600'
    mart = spark.createDataFrame([(1, None, text), (None, 2, None)], "a int, b int, text string")
    got = sorted((row.record_key, json.loads(row.document)["text"], len(json.loads(row.document))) for row in documents_of(mart, ["a", "b"]).collect())
    assert got == [("1:null", text, 3), ("null:2", None, 3)]

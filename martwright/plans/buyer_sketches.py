"""Distinct buyers of any span of months, from one small summary per country and month.

A summary is a HyperLogLog sketch.  Sketches of several months, or of sales that arrived
at different times, can be merged without counting a customer twice, so new sales are
summarised alone and earlier ones never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side
from martwright.sources.tables import TableStore

#: Two to this power registers: a standard error of 0.8 %, 16 KB for a full sketch.
PRECISION = 14
SUMMARIES = "month_buyers"


def month_buyers(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """(country, month, buyers): a sketch of the customers with a sale; month is year * 100 + month."""
    month = (F.col("year") * 100 + F.col("month")).cast("int").alias("month")
    months = sized_side(dim_date.select(F.col("id").alias("date_id"), month).dropna())
    customers = dim_customer.select(F.col("id").alias("customer_id"), "country")
    pairs = fact.select("customer_id", "date_id").distinct().join(months, "date_id").select("customer_id", "month").distinct()
    return pairs.join(customers, "customer_id").groupBy("country", "month").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("buyers"))


def add_sales(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, store: TableStore) -> None:
    """Store the summaries of new sales beside those of earlier ones."""
    run = store.new_run()
    store.write(run, SUMMARIES, month_buyers(fact, dim_customer, dim_date))
    store.commit(run)


def buyers_by_month_span(store: TableStore) -> DataFrame:
    """Estimated buyers per country for each span between two months in which it has sales.

    A country's months are few, whatever the number of sales, so they are put in order in
    one row; from each first month the sketches are merged on towards the last.
    """
    months = store.read_appended(SUMMARIES).groupBy("country", "month").agg(F.hll_union_agg("buyers").alias("buyers"))
    rows = months.groupBy("country").agg(F.sort_array(F.collect_list(F.struct("month", "buyers"))).alias("months"))
    rows = rows.select("country", "months", F.posexplode("months").alias("place", "first"))

    def merge(span: Column, month: Column) -> Column:
        merged = F.hll_union(span["buyers"], month["buyers"])
        found = F.struct(month["month"].alias("last_month"), F.hll_sketch_estimate(merged).alias("buyers"))
        return F.struct(merged.alias("buyers"), F.concat(span["found"], F.array(found)).alias("found"))

    none = F.expr("cast(array() as array<struct<last_month: int, buyers: bigint>>)")
    start = F.struct(F.col("first.buyers").alias("buyers"), none.alias("found"))
    later = F.slice("months", F.col("place") + 1, F.size("months"))
    spans = rows.select("country", F.col("first.month").alias("first_month"), F.inline(F.aggregate(later, start, merge, lambda s: s["found"])))
    return spans.select("country", "first_month", "last_month", "buyers")

"""Merging duplicate customers: hand-made rows, and totals kept on the generated tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martwright import queries
from martwright.plans.customer_merge import ID_MAP, merge_duplicate_customers
from martwright.sources.tables import TableStore
from tests.builders import fact, money


def test_sales_follow_the_person(spark, scratch):
    # Ids 1, 2, 3 are one person without a row for 1; 7 and 8 are one without any row; 5 is unknown to the entities.
    entities = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)], "customer_id long, entity_id long")
    people = [(3, "Cy"), (2, "Bo"), (5, "Ed"), (None, "No")]
    customers = spark.createDataFrame(people, "id long, first_name string")
    sold = [(1, 1), (2, 2), (3, 4), (8, 8), (None, 16), (3, None)]
    sales = fact(spark, [{"customer_id": c, "total_price": p} for c, p in sold])
    store = TableStore(spark, scratch)
    found = merge_duplicate_customers(customers, sales, entities, store).collect()
    assert {tuple(r) for r in found} == {
        (2, "Bo", 2, 4, money(7)), (5, "Ed", 1, 0, None), (None, "No", 1, 0, None),
    } and len(found) == 3
    carried = sorted((r.id, r.customer_id) for r in store.read("fact_sales").collect())
    assert carried == [(1, 2), (2, 2), (3, 2), (4, 8), (5, None), (6, 2)]
    assert {tuple(r) for r in store.read(ID_MAP).collect()} == {(1, 2), (2, 2), (3, 2), (5, 5)}
    assert store.read("dim_customer").count() == 3


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_no_row_or_sale_is_lost(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    merged = queries.merge_duplicate_customers(spark, data_dir)
    got = merged.agg(F.sum("merged_ids"), F.sum("purchase_count"), F.count("id"), F.count_distinct("id")).first()
    customers = spark.read.parquet(f"{data_dir}/wh_dim_customer.parquet")
    persons = queries.customer_email_entities(spark, data_dir).select("customer_id", "entity_id")
    person = F.coalesce("entity_id", "customer_id")
    with_row = customers.select(F.col("id").alias("customer_id")).join(persons, "customer_id", "left").select(
        person.alias("person")
    )
    sales = spark.read.parquet(f"{data_dir}/wh_fact_sales.parquet").join(persons, "customer_id", "left")
    owned = sales.withColumn("person", person).join(with_row.distinct(), "person", "left_semi").count()
    assert tuple(got) == (customers.count(), owned, got[3], with_row.filter("person is not null").distinct().count())

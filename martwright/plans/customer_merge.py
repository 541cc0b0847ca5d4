"""One customer row per person: duplicate customers of a stored star merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side
from martwright.runtime import materialize
from martwright.schemas import FACT_COLUMNS
from martwright.sources.tables import TableStore

# Table of the run that maps each known customer id to the id that stands for it.
ID_MAP = "customer_id_map"


def merge_duplicate_customers(
    customers: DataFrame, fact: DataFrame, entities: DataFrame, store: TableStore
) -> DataFrame:
    """Write the merged dimension, the fact with replaced ids and the id map; return the merged customers.

    ``entities`` (customer_id, entity_id) says which ids are one person; an id
    it lacks is a person of its own.  The row with the person's smallest id in
    ``customers`` stays as it is and takes over all sales of the person's ids.
    A row with a NULL id stays without sales, and sales of a person without
    any row keep their id.  ``merged_ids`` counts the rows that became one.
    """
    spark = customers.sparkSession
    persons = materialize(entities.select(F.col("customer_id").alias("old_id"), F.col("entity_id").alias("person")))
    known = customers.filter(F.col("id").isNotNull())
    labelled = known.join(persons, known["id"] == persons["old_id"], "left").select(
        known["*"], F.coalesce("person", "id").alias("person")
    )
    kept = materialize(
        labelled.groupBy("person").agg(
            F.min(F.struct(*customers.columns)).alias("kept"), F.count(F.lit(1)).alias("merged_ids")
        )
    )
    nameless = customers.filter(F.col("id").isNull()).withColumn("merged_ids", F.lit(1).cast("bigint"))
    merged = kept.select("kept.*", "merged_ids").unionByName(nameless)
    ids = persons.unionByName(labelled.select(F.col("id").alias("old_id"), "person")).distinct()
    id_map = ids.join(kept.select("person", F.col("kept.id").alias("new_id")), "person").select("old_id", "new_id")

    run = store.new_run()
    store.write(run, "dim_customer", merged.drop("merged_ids"))
    mapped = store.write(run, ID_MAP, id_map)
    changed = spark.read.parquet(store.run_path(run, ID_MAP)).filter("old_id != new_id")
    replaced = fact.join(sized_side(changed, rows=mapped), fact["customer_id"] == F.col("old_id"), "left")
    replaced = replaced.withColumn("customer_id", F.coalesce("new_id", "customer_id"))
    store.write(run, "fact_sales", replaced.select(*FACT_COLUMNS))
    store.commit(run)

    sales = spark.read.parquet(store.run_path(run, "fact_sales")).groupBy("customer_id")
    totals = sales.agg(F.count(F.lit(1)).alias("__n"), F.sum("total_price").alias("__sum"))
    return merged.join(totals, merged["id"] == totals["customer_id"], "left").select(
        *customers.columns,
        "merged_ids",
        F.coalesce("__n", F.lit(0)).cast("bigint").alias("purchase_count"),
        F.col("__sum").cast("decimal(20,2)").alias("total_spent"),
    )

"""Shards by weighted rendezvous hashing.

Every record key gets a score for each shard from a hash of the key and the
shard's number, scaled by the shard's weight, and goes to the shard with the
highest score.  A new shard can only win records, never move them between the
old ones, so a change from n to n + 1 shards moves about 1 / (n + 1) of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.runtime import materialize, shuffle_partitions

SHARDS = 8


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key; shards of weight 0 get nothing, null is a key too."""
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 53 random bits give a number strictly between 0 and 1.
            bits = F.shiftrightunsigned(F.xxhash64(F.coalesce(key.cast("string"), F.lit("")), key.isNull(), F.lit(shard)), 11)
            chance = (bits.cast("double") + 0.5) / float(1 << 53)
            scores.append(F.struct((-F.lit(float(weight)) / F.ln(chance)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``slot``: the row's place (from 0, without gaps) in its group, by ``order``.

    Groups are cut into ranges of ``order``; each range numbers its own rows and
    adds the sizes of the ranges before it, so a large group is spread over tasks.
    """
    spark = rows.sparkSession
    ranged = materialize(
        rows.repartitionByRange(shuffle_partitions(spark), group, order).withColumn("__range", F.spark_partition_id())
    )
    sizes = ranged.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "__range", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(group, "__range").orderBy(order)) - 1
    return (
        ranged.withColumn("slot", place)
        .join(offsets, [group, "__range"])
        .withColumn("slot", (F.col("slot") + F.col("__before")).cast("long"))
        .drop("__range", "__before")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    key = F.col("doc_id")
    placed = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(key, [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return with_slots(materialize(placed), "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )

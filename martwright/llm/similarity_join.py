"""Similarity join of whole texts on word n-grams, as groups of near copies.

A text's set holds its distinct five-word shingles.  Two texts are linked when
their sets share 80 % or more of their union; a group is what links connect.
The join never makes the pairs of a group:

1. Texts with equal sets are reduced to one.
2. Each set is cut to its 64 n-grams with the smallest hashes.  Of those, two
   linked texts share at least 26, except with a probability below 1e-12 (as
   with hash collisions).  Texts that share fewer with all others together are
   alone and leave; this repeats with the texts that stay.
3. N-grams are ordered by how many texts hold them, rarest first.  Linked texts
   then meet in the first 64 - 26 + 1 n-grams, so only those are used to form
   candidate classes.  Passages that many texts share come last in this order
   and join nothing by themselves.
4. In a large table, n-grams that two unrelated texts share by chance chain many
   small classes into one.  Each class is therefore divided again: its texts stay
   together where the smallest of their n-grams agree under three hash functions
   at once.  Of 39 such triples linked texts have one in common, again except
   with a probability below 1e-12.
5. In each class the full sets are put into a prefix tree, which finds the exact
   links (``prefix_tree``).  A class above ``TASK_SHINGLES`` first loses the texts
   whose own n-grams rule out every link.  It is then split over tasks that share
   a few texts; what these leave apart is compared with every task.

Nulls and texts without words have an empty set and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.prefix_tree import similar_groups
from martwright.llm.shingles import mix, shingle_set
from martwright.operators.components import components
from martwright.operators.joins import sized_side
from martwright.runtime import materialize, materialize_measured, returning_memory

WIDTH = 5
PERCENT = 80
SKETCH = 64
SHARED = 26
TASK_SHINGLES = 2_000_000
BRIDGES = 4
TRIPLES = 39
# One odd factor per hash function; n-grams are well mixed already.
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 3 * TRIPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["id"], batch["text"]):
            grams = shingle_set(text, WIDTH)
            # Two sums over the set identify it.
            sums = [grams.sum(dtype=np.uint64), mix(grams ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)]
            rows.append((key, len(grams), *[int(s.astype(np.int64)) for s in sums], grams[:SKETCH].astype(np.int64)))
        yield pd.DataFrame(rows, columns=["id", "size", "sum", "mixed", "grams"])


def _needed() -> F.Column:
    """N-grams of its sketch that a text shares with each text it is linked to."""
    return F.least(F.lit(SHARED), F.ceil(F.col("size") * PERCENT / 100))


def _candidates(sketches: DataFrame) -> DataFrame:
    """(node, component): texts that may be linked, and the class that holds all their links."""
    grams = sketches.select("id", "size", F.explode("grams").alias("gram"))
    previous = None
    while True:
        shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
        counted = grams.join(shared, "gram")
        kept = counted.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.first("size").alias("size"))
        kept = kept.filter(F.col("n") >= _needed()).select("id")
        counted, seen = materialize_measured(
            counted.join(kept, "id", "left_semi"), rows=F.count(F.lit(1))
        )
        # Later rounds remove little; stop when one removes under 1 %.
        if previous is not None and seen["rows"] >= 0.99 * previous:
            break
        previous, grams = seen["rows"], counted.drop("held")
    rarest = Window.partitionBy("id").orderBy("held", "gram")
    first = counted.withColumn("place", F.row_number().over(rarest)).filter(
        F.col("place") <= F.least(F.lit(SKETCH), F.col("size")) - _needed() + 1
    )
    return components(first, "id", "gram")


def _triples(grams: np.ndarray) -> np.ndarray:
    """One number per triple of hash functions, made of the smallest n-gram under each."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for k in range(0, len(grams), 4096):
        least = np.minimum(least, np.multiply.outer(_FACTORS, grams[k : k + 4096]).min(axis=1))
    return mix(least.reshape(TRIPLES, 3)).sum(axis=1, dtype=np.uint64)


def _values(batches: Iterator[pd.DataFrame], values: Callable[[np.ndarray], np.ndarray]) -> Iterator[pd.DataFrame]:
    """One row per value that ``values`` makes of a text's n-grams."""
    for batch in batches:
        for k in range(0, len(batch), 200):
            part = batch[k : k + 200]
            found = [values(shingle_set(text, WIDTH)).astype(np.int64) for text in part["text"]]
            counts = [len(f) for f in found]
            yield pd.DataFrame(
                {"id": part["id"].repeat(counts), "class": part["class"].repeat(counts), "value": np.concatenate(found)}
            )


def _values_of(members: DataFrame, texts: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(id, class, value) of the texts of ``members``, a written table."""
    chosen = texts.join(sized_side(members.select("id", "class"), materialize_first=True), "id")
    return chosen.mapInPandas(
        lambda batches: returning_memory(_values(batches, values)), "id long, class long, value long"
    )


def _divided(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """``candidates`` with smaller classes that still hold all links."""
    triples = _values_of(candidates, texts, _triples)
    # A triple that one text alone has joins nothing.
    shared = triples.groupBy("class", "value").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
    shared = shared.filter("hub < last").drop("last")
    parts = components(materialize(triples.join(shared, ["class", "value"]).select("id", "hub").distinct()), "id", "hub")
    return candidates.drop("class").join(parts.select(F.col("node").alias("id"), F.col("component").alias("class")), "id")


def _without_lone(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Drop texts of large classes whose own n-grams rule out every link."""
    total = candidates.groupBy("class").agg(F.sum("size").alias("total")).filter(F.col("total") > TASK_SHINGLES)
    large = materialize(candidates.join(total.select("class"), "class"))
    if large.isEmpty():
        return candidates
    held = _values_of(large, texts, lambda grams: grams).groupBy("class", "value")
    own = held.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).filter("n = 1")
    own = own.groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    # The smallest partner that is not too small for a link.
    sizes = large.select("class", "size").distinct()
    partner = sizes.join(sizes.withColumnRenamed("size", "partner"), "class").filter(
        F.col("partner") * 100 >= F.col("size") * PERCENT
    )
    lone = large.join(own, "id").join(partner.groupBy("class", "size").agg(F.min("partner").alias("partner")), ["class", "size"])
    lone = lone.filter((F.col("size") - F.col("own")) * (100 + PERCENT) < (F.col("size") + F.col("partner")) * PERCENT)
    return materialize(candidates.join(lone.select("id"), "id", "left_anti"))


def _grouped(tasks: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, link): texts of a task with equal ``link`` are connected by links inside the task."""

    def group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        groups = similar_groups([shingle_set(text, WIDTH) for text in rows["text"]], PERCENT)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "task": key[0], "link": ids[groups]})

    # Few texts have near copies; while their number allows, only those are shuffled.
    found = texts.join(sized_side(tasks, materialize_first=True), "id").groupBy("task").applyInPandas(group, "id long, task string, link long")
    return found.select("id", F.concat_ws("/", "task", "link").alias("link"))


def _links(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, component) of all exact links inside the candidate classes."""
    sizes = candidates.groupBy("class").agg(
        F.ceil(F.sum("size") / TASK_SHINGLES).cast("int").alias("parts"), F.count(F.lit(1)).alias("members")
    )
    members = materialize(
        candidates.join(sizes.filter("members > 1"), "class").withColumn(
            "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
        )
    )
    name = F.concat_ws("-", "class", "part")
    split = members.filter("parts > 1")
    # A few texts of the first part go to all parts, so that near copies connect.
    place = F.row_number().over(Window.partitionBy("class", "part").orderBy("id"))
    first = split.filter("part = 0").withColumn("place", place).filter(F.col("place") <= BRIDGES)
    bridges = first.select("id", "class", F.explode(F.sequence(F.lit(1), F.col("parts") - 1)).alias("part"))
    tasks = members.select("id", name.alias("task")).unionByName(bridges.select("id", name.alias("task")))
    links = materialize(_grouped(tasks, texts))
    groups = components(links, "id", "link")
    if split.isEmpty():
        return groups

    # Of split classes, compare what is outside the largest group with every part.
    placed = split.join(groups.withColumnRenamed("node", "id"), "id")
    counts = placed.groupBy("class", "component").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("class").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    outside = materialize(placed.join(main, "class").filter(F.col("component") != F.col("main")))
    chunks = outside.groupBy("class").agg(F.ceil(F.sum("size") / TASK_SHINGLES).cast("int").alias("chunks"))
    pair = F.concat_ws("-", "class", "part", "chunk")
    everyone = split.join(chunks, "class").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    asked = (
        outside.join(chunks, "class")
        .withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks")).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    again = everyone.select("id", pair.alias("task")).unionByName(asked.select("id", pair.alias("task"))).distinct()
    return components(links.unionByName(_grouped(again, texts)), "id", "link")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_shingles and component_id (smallest linked key).

    ``key`` is a unique integer.  An empty table gives an empty result; other
    columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = materialize(
        texts.mapInPandas(
            lambda batches: returning_memory(_sketches(batches)),
            "id long, size long, sum long, mixed long, grams array<long>",
        )
    )
    one = sketches.filter("size > 0").groupBy("size", "sum", "mixed").agg(F.min("id").alias("first"))
    same = sketches.join(one, ["size", "sum", "mixed"], "left").select("id", "size", F.coalesce("first", "id").alias("first"))
    distinct = sketches.join(one.select(F.col("first").alias("id")), "id", "left_semi")
    classes = _candidates(distinct)
    candidates = classes.join(same, classes["node"] == same["id"]).select("id", "size", F.col("component").alias("class"))
    candidates = materialize(_divided(materialize(candidates), texts))
    groups = _links(_without_lone(candidates, texts), texts)
    return same.join(groups, same["first"] == groups["node"], "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "first").alias("component_id"),
    )


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of the ``documents`` table."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))

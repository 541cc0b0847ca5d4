"""A Merkle manifest of a dataset: one digest per row, one root, and a proof for each row.

The rows of a group (a language, say) are the leaves of a tree in which up to eight
consecutive nodes have a common parent; the roots of the groups are the leaves of the
tree above.  A node is labelled with the interval of leaf ranks that it covers.
Labels nest, so a node's parent is the node of the next level whose interval contains
its own, found by a join on the part of the ranks that both lie in, and its siblings
are what is left of the parent's interval without its own.

A proof lists these siblings from the leaf to the root.  Whoever holds the root can
check one row with its proof alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.sharding import with_slots
from martwright.runtime import materialize, materialize_measured

#: Consecutive nodes under one parent.
FAN_OUT = 8


def record_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values in order, each with its length; null differs from every text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _join_digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _no_parent(first: Column, children: Column) -> Column:
    """Whether the only child is the whole tree: then it is the root and is not hashed again."""
    return (F.size(children) == 1) & (first == 0)


def _levels(leaves: DataFrame) -> list[tuple[int, DataFrame]]:
    """All levels above ``leaves`` (tree, first, digest, row), with the leaves that a full node covers.

    Each level is written once.  The last has one node for each tree.
    """
    nodes = leaves.withColumn("last", F.col("first") + 1)
    levels, span, leaf_count = [], 1, 0
    while not levels or span < leaf_count:
        span *= FAN_OUT
        child = F.struct("first", "last", "digest", *([] if levels else ["row"]))
        in_order = F.array_sort(F.collect_list(child), lambda a, b: F.when(a["first"] < b["first"], -1).otherwise(1))
        first = (F.col("part") * span).alias("first")
        parents = nodes.groupBy("tree", F.floor(F.col("first") / span).alias("part")).agg(
            F.max("last").alias("last"), in_order.alias("children")
        )
        digest = F.when(_no_parent(F.col("part"), F.col("children")), F.col("children")[0]["digest"]).otherwise(
            F.sha2(_join_digests(F.col("children")), 256)
        )
        nodes, seen = materialize_measured(
            parents.select("tree", first, "last", digest.alias("digest"), "children"), leaves=F.max("last")
        )
        leaf_count = seen["leaves"] or 0
        levels.append((span, nodes))
    return levels


def _step(parent_first: Column, children: Column, first: Column, last: Column) -> Column:
    """The siblings of the node [first, last) within its parent, as an array of at most one step."""
    before = _join_digests(F.filter(children, lambda node: node["last"] <= first))
    after = _join_digests(F.filter(children, lambda node: node["first"] >= last))
    step = F.array(F.struct(before.alias("before"), after.alias("after")))
    return F.when(_no_parent(parent_first, children), F.slice(step, 1, 0)).otherwise(step)


def _leaves_with_paths(levels: list[tuple[int, DataFrame]], above: DataFrame) -> DataFrame:
    """The leaves' ``row`` with ``roots`` and ``path``; ``above`` has tree, roots and path of each tree."""
    _, top = levels[-1]
    nodes = top.join(above, "tree")
    for (_, lower), (span, _) in zip(levels[-2::-1], levels[:0:-1]):
        parents = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in nodes.columns])
        part = F.floor(F.col("first") / span) == F.floor(F.col("parent_first") / span)
        inside = (F.col("parent_first") <= F.col("first")) & (F.col("last") <= F.col("parent_last"))
        step = _step(F.col("parent_first"), F.col("parent_children"), F.col("first"), F.col("last"))
        nodes = lower.join(parents, (F.col("tree") == F.col("parent_tree")) & part & inside).select(
            *lower.columns, F.col("parent_roots").alias("roots"), F.concat(step, "parent_path").alias("path")
        )
    leaves = nodes.select("first", "children", "roots", "path", F.explode("children").alias("leaf"))
    step = _step(F.col("first"), F.col("children"), F.col("leaf.first"), F.col("leaf.last"))
    return leaves.select("leaf.row", "roots", F.concat(step, "path").alias("path"))


def with_proofs(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``rows`` plus ``subroot`` (of the row's group), ``root`` and ``path`` (the siblings of each level).

    Leaves stand by ``order`` in their group, groups by their text, null first in both.
    Rows with equal ``order`` stand by ``digest``, so repeated rows are leaves of their
    own and the root does not depend on how the table is stored.  Existing columns of the
    three names are replaced; an empty table gives no rows.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = rows.select(
        tree.alias("tree"), F.struct(order, digest).alias("place"), F.col(digest).alias("digest"), F.struct(*kept).alias("row")
    )
    slots = with_slots(materialize(leaves), "tree", "place")
    levels = _levels(slots.select("tree", F.col("slot").alias("first"), "digest", "row"))
    subroots = levels[-1][1].select(
        F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree", "digest").alias("row")
    )
    slots = with_slots(subroots, "tree", "place")
    top = _levels(slots.select("tree", F.col("slot").alias("first"), "digest", "row"))
    no_path = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    above = top[-1][1].select("tree", F.struct(F.col("digest").alias("root")).alias("roots"), no_path.alias("path"))
    groups = _leaves_with_paths(top, above).select(
        "row.tree", F.struct(F.col("row.digest").alias("subroot"), "roots.root").alias("roots"), "path"
    )
    return _leaves_with_paths(levels, groups).select("row.*", "roots.*", "path")


def proof_digest(path: Column) -> Column:
    """SHA-256 (hex) of all siblings of a path, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(digest: Column, path: Column) -> Column:
    """The root that a row's digest and its path lead to; it is the dataset's root if the row is unchanged."""
    return F.aggregate(path, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))

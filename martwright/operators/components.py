"""Connected components of a bipartite node-attribute graph, on DataFrames.

Nodes (for example customer ids) are linked when they share an attribute
value (for example an email).  No pair of nodes is ever generated: each
attribute value links its nodes to the smallest node carrying it (a star).
Every round offers each node the smallest label of its neighbours, hands an
improved label on to the node that the old label names (the parent), and then
follows labels one hop (pointer jumping).  The hand-over merges whole labelled
groups at once, so the rounds grow with the logarithm of a chain's length
rather than with the length.  Every round is one job of a few aggregations and
joins whose result is written to the shared checkpoint folder, so lineage stays
short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.runtime import materialize, materialize_measured


def components(pairs: DataFrame, node: str, attribute: str) -> DataFrame:
    """Map every node of ``pairs`` (node, attribute) to the smallest node of its component.

    Rows with a NULL attribute keep their node as a singleton.  Returns
    (node, component).  Labels only ever decrease and are bounded below by
    the component's smallest node, so the loop ends once a round changes
    nothing; there is no round limit.
    """
    nodes = pairs.select(F.col(node).alias("node")).filter(F.col("node").isNotNull()).distinct()
    links = pairs.select(F.col(node).alias("node"), F.col(attribute).alias("attr")).filter(
        F.col("node").isNotNull() & F.col("attr").isNotNull()
    ).distinct()
    hubs = links.groupBy("attr").agg(F.min("node").alias("hub"))
    star = links.join(hubs, "attr").select("node", "hub").filter(F.col("node") != F.col("hub"))
    edges = materialize(
        star.select(F.col("node").alias("src"), F.col("hub").alias("dst"))
        .unionByName(star.select(F.col("hub").alias("src"), F.col("node").alias("dst")))
        .distinct()
    )
    labels = materialize(nodes.select("node", F.col("node").alias("label")))

    while True:
        offers = edges.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("offer")), "dst").select(
            F.col("src").alias("node"), "offer"
        )
        best = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        met = labels.join(best, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("offer", "label")).alias("offer")
        )
        # The parent (the node named by the old label) gets the improved label too.
        handed = met.filter(F.col("offer") < F.col("label")).select(
            F.col("label").alias("node"), F.lit(None).cast(met.schema["label"].dataType).alias("label"), "offer"
        )
        stepped = (
            met.unionByName(handed).groupBy("node").agg(F.max("label").alias("old"), F.min("offer").alias("label"))
        )
        # Pointer jumping: follow the label one hop.
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = stepped.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("hop", "label")).alias("label"), "old"
        )
        moved, measured = materialize_measured(jumped, changed=F.count_if(F.col("label") != F.col("old")))
        labels = moved.select("node", "label")
        if not measured["changed"]:
            return labels.select("node", F.col("label").alias("component"))

"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side
from martwright.runtime import materialize, materialize_counted

#: A pair must be in at least one of so many baskets.
BASKETS_PER_PAIR = 100


def product_affinity(fact: DataFrame) -> DataFrame:
    """Pairs of products that at least 1 % of the customers bought both of, with their lift.

    A customer's basket is all they ever bought.  Only products that are themselves in
    1 % of the baskets can be in such a pair.  There are at most a hundred times as many
    of these as an average basket holds, so even a customer who bought the whole catalogue
    adds few pairs.  Pairs are counted in the task that reads the basket before they move.
    """
    bought = materialize(fact.select("customer_id", "product_id").dropna().distinct())
    baskets = bought.select("customer_id").distinct().count()
    often = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers")).filter(F.col("customers") * BASKETS_PER_PAIR >= baskets)
    often, rows = materialize_counted(often)
    kept = bought.join(sized_side(often.select("product_id"), rows=rows), "product_id", "left_semi")
    sorted_baskets = kept.groupBy("customer_id").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    first = sorted_baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))
    for side in ("a", "b"):
        own = often.select(F.col("product_id").alias(f"product_{side}"), F.col("customers").alias(f"customers_{side}"))
        counted = counted.join(sized_side(own, rows=rows), f"product_{side}")
    lift = F.col("customers").cast("double") * baskets / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return counted.filter(F.col("customers") * BASKETS_PER_PAIR >= baskets).select(
        "product_a", "product_b", "customers", "customers_a", "customers_b", lift.alias("lift")
    )

"""Names at most two typing errors apart, found without comparing all pairs.

Cut a name into three parts: two errors leave one of them whole, at most two places from
where it was.  So every name is listed under its three parts, looks up the parts that a
similar name could have, and only names that meet there are compared in full.  The number
of look-ups does not depend on a name's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import fold_name
from martwright.runtime import materialize

#: Most single-character insertions, deletions and replacements between two names.
MOST_ERRORS = 2


def _place(length: Column, part: Column) -> Column:
    """Where part 0, 1 or 2 of a name of ``length`` characters starts; part 3 starts at its end."""
    return F.floor(length * part / (MOST_ERRORS + 1)).cast("int")


def misspelt_names(staging: DataFrame) -> DataFrame:
    """Pairs of different store names, or supplier names, that are one or two errors apart.

    Names are folded first (case, blanks, '&').  ``rows_a`` and ``rows_b`` count the staging
    rows with each name.
    """
    kinds = [staging.select(F.lit(kind).alias("kind"), fold_name(f"{kind}_name").alias("name")) for kind in ("store", "supplier")]
    named = kinds[0].unionByName(kinds[1]).dropna()
    names = materialize(named.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("rows")))

    parts = F.explode(F.sequence(F.lit(0), F.lit(MOST_ERRORS))).alias("part")
    shifts = F.sequence(F.lit(-MOST_ERRORS), F.lit(MOST_ERRORS))
    start, end = _place(F.col("length"), F.col("part")), _place(F.col("length"), F.col("part") + 1)
    listed = names.select("kind", "name", F.length("name").alias("length"), parts)
    listed = listed.withColumn("text", F.substring(F.col("name"), start + 1, end - start))
    sought = names.select("kind", F.col("name").alias("other"), F.explode(shifts).alias("longer"))
    sought = sought.select("kind", "other", (F.length("other") + F.col("longer")).alias("length"), F.explode(shifts).alias("shift"))
    sought = sought.select("*", parts).filter((start + F.col("shift") >= 0) & (end + F.col("shift") <= F.length("other")))
    sought = sought.withColumn("text", F.substring(F.col("other"), start + F.col("shift") + 1, end - start)).drop("shift")

    met = listed.join(sought, ["kind", "length", "part", "text"]).filter(F.col("name") < F.col("other"))
    near = met.select("kind", "name", "other").distinct().withColumn("distance", F.levenshtein("name", "other", MOST_ERRORS))
    found = near.filter(F.col("distance") > 0).withColumnsRenamed({"name": "name_a", "other": "name_b"})
    for side in ("a", "b"):
        found = found.join(names.select("kind", F.col("name").alias(f"name_{side}"), F.col("rows").alias(f"rows_{side}")), ["kind", f"name_{side}"])
    return found.select("kind", "name_a", "name_b", "distance", "rows_a", "rows_b")

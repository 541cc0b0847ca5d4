"""Data-quality checks over staging and a stored star.

Key and reference constraints become violation tables (group-and-filter,
anti-join); staging profiles are single-pass global aggregations unpivoted
into one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import parse_sale_date
from martwright.functions.text import fold_name, is_blank
from martwright.runtime import broadcast_max_rows, materialize, materialize_counted
from martwright.schemas import (
    CUSTOMER_MAP,
    DECLARED_LENGTHS,
    PRODUCT_MAP,
    SELLER_MAP,
    STAGING_NAMES,
    STORE_MAP,
    SUPPLIER_MAP,
    TEXT_COLUMNS,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count for every table, in the given order."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def primary_key_violations(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """(table_name, id, problem, occurrences) for NULL or repeated keys."""
    frames = []
    for name, df in tables.items():
        counted = df.groupBy(F.col(key).cast("bigint").alias("id")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        frames.append(
            counted.filter(F.col("id").isNull() | (F.col("occurrences") > 1)).select(
                F.lit(name).alias("table_name"),
                "id",
                F.when(F.col("id").isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
                "occurrences",
            )
        )
    return _union(frames)


def foreign_key_orphans(fact: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """(fk_column, value, rows) for non-null references that match no dimension id.

    The fact is first reduced to its distinct values with row counts, so the
    anti-join sees each value once however many sales carry it.
    """
    frames = []
    for fk, dim in references.items():
        values = (
            fact.filter(F.col(fk).isNotNull())
            .groupBy(F.col(fk).cast("bigint").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        ids = dim.select(F.col("id").cast("bigint").alias("__id")).filter(F.col("__id").isNotNull()).distinct()
        orphans = values.join(ids, values["value"] == ids["__id"], "left_anti")
        frames.append(orphans.select(F.lit(fk).alias("fk_column"), "value", "rows"))
    return _union(frames)


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` arbitrary rows, unchanged."""
    return df.limit(n)


def relation_check_sample(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    dim_date: DataFrame,
    n: int = 10,
) -> DataFrame:
    """Up to ``n`` fact rows resolved through customer, product, store and date.

    A bounded slice of fact rows with all four references set is broadcast
    against the dimensions, so the fact is never shuffled for a sample; the
    slice grows tenfold while fewer than ``n`` rows resolve and while it stays
    within the broadcast bound (``spark.martwright.broadcastMaxRows``).  The
    last attempt joins the whole fact without a hint, leaving the strategy to
    Spark's size checks, so a short answer means there are fewer than ``n``
    joined rows.  The result is written out, so it is stable.
    """
    c = dim_customer.select(F.col("id").alias("__cid"), "first_name", "last_name")
    p = dim_product.select(F.col("id").alias("__pid"), "name")
    s = dim_store.select(F.col("id").alias("__sid"), "store_name")
    d = dim_date.select(F.col("id").alias("__did"), "date")
    linked = fact.filter(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("store_id").isNotNull() & F.col("date_id").isNotNull()
    ).select("id", "customer_id", "product_id", "store_id", "date_id", "total_price")

    def resolve(rows: DataFrame) -> DataFrame:
        joined = (
            rows.join(c, rows["customer_id"] == c["__cid"])
            .join(p, F.col("product_id") == p["__pid"])
            .join(s, F.col("store_id") == s["__sid"])
            .join(d, F.col("date_id") == d["__did"])
        )
        return joined.select(
            "id", "first_name", "last_name", "name", "store_name", "date", "total_price"
        ).limit(n)

    total = linked.count()
    bound = broadcast_max_rows(fact.sparkSession)
    take = n * 10
    while take < total and take <= bound:
        sample, got = materialize_counted(resolve(F.broadcast(materialize(linked.limit(take)))))
        if got >= n:
            return sample
        take *= 10
    return materialize(resolve(linked))


def staging_length_violations(staging: DataFrame) -> DataFrame:
    """Per text column with a declared length: rows longer than it and the longest."""
    aggs = []
    for name, limit in DECLARED_LENGTHS.items():
        too_long = F.length(F.col(name)) > F.lit(limit)
        aggs.append(F.count(F.when(too_long, F.lit(1))).alias(f"{name}__rows"))
        aggs.append(F.max(F.when(too_long, F.length(F.col(name)))).alias(f"{name}__max"))
    wide = staging.agg(*aggs)
    long = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(f"{name}__rows").alias("rows"),
                        F.col(f"{name}__max").alias("max_length"),
                    )
                    for name in DECLARED_LENGTHS
                ]
            )
        ).alias("v")
    ).select("v.*")
    return long.filter(F.col("rows") > 0)


def staging_null_profile(staging: DataFrame) -> DataFrame:
    """Per staging column: NULL rows, blank-only text rows and all rows."""
    aggs = [F.count(F.lit(1)).alias("__all")]
    for name in STAGING_NAMES:
        aggs.append(F.count(F.when(F.col(name).isNull(), F.lit(1))).alias(f"{name}__null"))
        if name in TEXT_COLUMNS:
            aggs.append(F.count(F.when(is_blank(name), F.lit(1))).alias(f"{name}__blank"))
    wide = staging.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__null").alias("null_count"),
            (F.col(f"{name}__blank") if name in TEXT_COLUMNS else F.lit(0).cast("bigint")).alias("blank_count"),
            F.col("__all").alias("row_count"),
        )
        for name in STAGING_NAMES
    ]
    return wide.select(F.explode(F.array(*entries)).alias("v")).select("v.*")


def staging_exact_duplicates(staging: DataFrame) -> DataFrame:
    """Distinct staging rows that occur two or more times, with their copy count.

    Copies have equal hashes, so rows whose hash occurs once are dropped before the
    50 columns are shuffled; rows that only share a hash are told apart by the grouping.
    The repeated hashes are broadcast within ``spark.martwright.broadcastMaxRows``.
    If there are more, all rows are grouped.
    """
    row_hash = F.xxhash64(*STAGING_NAMES)
    hashes = staging.groupBy(row_hash.alias("row_hash")).agg(F.count(F.lit(1)).alias("rows"))
    repeated, count = materialize_counted(hashes.filter(F.col("rows") >= 2).select("row_hash"))
    if count <= broadcast_max_rows(staging.sparkSession):
        staging = staging.join(F.broadcast(repeated), row_hash == F.col("row_hash"), "left_semi")
    return (
        staging.groupBy(*STAGING_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def dedup_staging(staging: DataFrame) -> DataFrame:
    """Each distinct staging row once (all 50 columns compared, NULL equal to NULL)."""
    return staging.select(*STAGING_NAMES).distinct()


def price_total_mismatches(staging: DataFrame) -> DataFrame:
    """Rows whose sale total differs from list price times quantity."""
    priced = staging.filter(
        F.col("product_price").isNotNull()
        & F.col("sale_quantity").isNotNull()
        & F.col("sale_total_price").isNotNull()
    ).select(
        "sale_customer_id", "sale_product_id", "sale_date", "product_price",
        "sale_quantity", "sale_total_price",
        (F.col("product_price") * F.col("sale_quantity")).cast("decimal(21,2)").alias("expected_total"),
    )
    return priced.filter(F.col("sale_total_price") != F.col("expected_total")).withColumn(
        "difference", (F.col("sale_total_price") - F.col("expected_total")).cast("decimal(22,2)")
    )


def returned_quantity_report(staging: DataFrame) -> DataFrame:
    """Per product, the sales that carry no units or no money, beside all its sales.

    A line with quantity 0 but a non-zero total is money without goods (a
    data error); quantity 0 with no total is an emptied line (a cancellation
    or return); units with no total are goods without money; a negative
    quantity is an explicit return.  A NULL or zero total counts as no total.
    Only products with at least one such line are kept; the NULL product is
    one group.  One aggregation over two columns and the key, combined
    map-side, so a product holding a large share of the sales stays cheap.
    """
    qty, total = F.col("sale_quantity"), F.coalesce(F.col("sale_total_price"), F.lit(0))

    def lines(cond):
        return F.count(F.when(cond, F.lit(1)))

    report = staging.groupBy(F.col("sale_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("sales"),
        lines((qty == 0) & (total != 0)).alias("zero_quantity_priced"),
        lines((qty == 0) & (total == 0)).alias("zero_quantity_unpriced"),
        lines((qty > 0) & (total == 0)).alias("unpriced_with_quantity"),
        lines(qty < 0).alias("negative_quantity"),
        F.coalesce(F.sum(F.when(qty == 0, F.col("sale_total_price"))), F.lit(0))
        .cast("decimal(20,2)")
        .alias("zero_quantity_revenue"),
    )
    return report.filter(
        F.col("zero_quantity_priced") + F.col("zero_quantity_unpriced")
        + F.col("unpriced_with_quantity") + F.col("negative_quantity") > 0
    )


def product_lifecycle_violations(staging: DataFrame) -> DataFrame:
    """Per product, sales dated before the product's release or after its expiry.

    The release and expiry dates are read from the sale's own staging row
    and parsed by the same strict ``M/d/yyyy`` rule as the sale date (they
    share the format); a date that does not parse, or is missing, raises no
    violation.  Only products with a violation are kept; the NULL product is
    one group.  Rows are filtered before a map-side-combined aggregation.
    """
    sale = parse_sale_date("sale_date")
    release = parse_sale_date("product_release_date")
    expiry = parse_sale_date("product_expiry_date")
    flagged = staging.select(
        F.col("sale_product_id").alias("product_id"),
        (sale < release).alias("__early"),
        (sale > expiry).alias("__late"),
        "sale_total_price",
    ).filter(F.col("__early") | F.col("__late"))
    return flagged.groupBy("product_id").agg(
        F.count(F.when(F.col("__early"), F.lit(1))).alias("sales_before_release"),
        F.coalesce(F.sum(F.when(F.col("__early"), F.col("sale_total_price"))), F.lit(0))
        .cast("decimal(20,2)")
        .alias("revenue_before_release"),
        F.count(F.when(F.col("__late"), F.lit(1))).alias("sales_after_expiry"),
        F.coalesce(F.sum(F.when(F.col("__late"), F.col("sale_total_price"))), F.lit(0))
        .cast("decimal(20,2)")
        .alias("revenue_after_expiry"),
    )


_VERSIONED_DIMENSIONS = [
    ("customer", CUSTOMER_MAP),
    ("seller", SELLER_MAP),
    ("product", PRODUCT_MAP),
    ("store", STORE_MAP),
    ("supplier", SUPPLIER_MAP),
]


def attribute_version_conflicts(staging: DataFrame) -> DataFrame:
    """Dimension keys whose staging rows carry two or more attribute versions.

    Two aggregations: (key, version) -> rows, then key -> versions and rows.
    Both combine map-side, so a key with a large share of rows is cheap.
    """
    frames = []
    for dimension, mapping in _VERSIONED_DIMENSIONS:
        key = mapping[0][1]
        attrs = [src for _, src in mapping[1:]]
        per_version = staging.groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("__rows"))
        per_key = per_version.groupBy(key).agg(
            F.count(F.lit(1)).alias("versions"), F.sum("__rows").alias("rows")
        )
        frames.append(
            per_key.filter(F.col("versions") >= 2).select(
                F.lit(dimension).alias("dimension"),
                F.col(key).cast("string").alias("key"),
                "versions",
                F.col("rows").cast("bigint"),
            )
        )
    return _union(frames)


def date_parse_rejects(staging: DataFrame) -> DataFrame:
    """Distinct sale_date values that are no date (and NULL), with row counts."""
    return (
        staging.select("sale_date")
        .filter(parse_sale_date("sale_date").isNull())
        .groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def lost_sale_reason():
    return (
        F.when(F.col("store_name").isNull(), F.lit("null_store_name"))
        .when(F.col("supplier_name").isNull(), F.lit("null_supplier_name"))
        .when(parse_sale_date("sale_date").isNull(), F.lit("bad_sale_date"))
    )


def lost_sales_report(staging: DataFrame) -> DataFrame:
    """Staging rows that never reach the fact, by first reason, with their revenue."""
    return (
        staging.select(lost_sale_reason().alias("reason"), "sale_total_price")
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("sale_total_price").cast("decimal(20,2)").alias("total_price"),
        )
    )


def store_name_variants(staging: DataFrame) -> DataFrame:
    """Folded store / supplier names shared by two or more exact names."""
    frames = []
    for kind, column in [("store", "store_name"), ("supplier", "supplier_name")]:
        names = (
            staging.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("__name"))
            .agg(F.count(F.lit(1)).alias("__rows"))
        )
        folded = names.groupBy(fold_name("__name").alias("folded")).agg(
            F.count(F.lit(1)).alias("variants"), F.sum("__rows").alias("rows")
        )
        frames.append(
            folded.filter(F.col("variants") >= 2).select(
                F.lit(kind).alias("kind"), "folded", "variants", F.col("rows").cast("bigint")
            )
        )
    return _union(frames)


def mart_revenue_reconciliation(fact: DataFrame, mart_sums: dict[str, DataFrame]) -> DataFrame:
    """Fact revenue against each mart's revenue column; ``missing`` is the gap.

    ``mart_sums`` maps a mart name to a one-column frame of its revenue values.
    """
    fact_total = fact.agg(F.sum("total_price").cast("decimal(38,2)").alias("fact_revenue"))
    frames = []
    for mart, values in mart_sums.items():
        total = values.agg(F.sum(values.columns[0]).cast("decimal(38,2)").alias("mart_revenue"))
        frames.append(total.select(F.lit(mart).alias("mart"), "mart_revenue"))
    marts = _union(frames).withColumn("__k", F.lit(1))
    # A global aggregate is exactly one row: broadcasting it is bounded.
    fact_row = F.broadcast(fact_total.withColumn("__k", F.lit(1)))
    return marts.join(fact_row, "__k").select(
        "mart",
        "fact_revenue",
        "mart_revenue",
        (F.col("fact_revenue") - F.col("mart_revenue")).cast("decimal(38,2)").alias("missing"),
    )

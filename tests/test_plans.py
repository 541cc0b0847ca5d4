"""Plan shapes: once ranks must scale, no mart funnels its rows into one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from martwright import queries
from martwright.plans import marts as M

# The month mart's window runs over calendar months, a bound set by the calendar.
SCALABLE_MARTS = [name for name in M.MART_BUILDERS if name != "dm_time_sales"]


def _plan(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


@pytest.mark.parametrize("name", SCALABLE_MARTS)
def test_single_partition_exchanges_only_carry_partition_totals(spark, sf001, name):
    spark.conf.set("spark.martwright.singleTaskMaxRows", "0")
    try:
        lines = _plan(M.MART_BUILDERS[name](queries.stored_star(spark, sf001)))
    finally:
        spark.conf.unset("spark.martwright.singleTaskMaxRows")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-range-partition totals (one row per partition) may meet in one task.
            assert "HashAggregate(keys=[__part" in lines[i + 1], "\n".join(lines[i - 2 : i + 4])


@pytest.mark.parametrize(
    "name, columns",
    [
        ("returned_quantity_report", {"sale_product_id", "sale_quantity", "sale_total_price"}),
        (
            "product_lifecycle_violations",
            {"sale_product_id", "sale_date", "product_release_date", "product_expiry_date", "sale_total_price"},
        ),
    ],
)
def test_staging_reports_read_only_their_columns(spark, sf001, name, columns):
    # The report reads only staging: one scan, of exactly the columns it uses
    # (the scan's column list; ReadSchema text is shortened by explain).
    scans = [m for line in _plan(getattr(queries, name)(spark, sf001)) for m in re.findall(r"FileScan parquet \[([^\]]*)\]", line)]
    assert len(scans) == 1
    assert set(re.findall(r"(\w+)#", scans[0])) == columns


def test_pet_sales_result_does_not_rescan_staging(spark, sf001):
    """The pair aggregate is written once; totals and shares read that small table."""
    lines = _plan(queries.pet_type_category_sales(spark, sf001))
    scanned = {c for line in lines for m in re.findall(r"FileScan parquet \[([^\]]*)\]", line) for c in re.findall(r"(\w+)#", m)}
    assert scanned and not scanned & {"customer_pet_type", "sale_quantity", "sale_total_price"}


def test_exact_duplicates_shuffle_only_rows_with_a_repeated_hash(spark, sf001):
    """Rows that occur once are dropped before the shuffle of all columns."""
    lines = _plan(queries.staging_exact_duplicates(spark, sf001))
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(id" in line)
    assert any("LeftSemi" in line for line in lines[shuffle:])

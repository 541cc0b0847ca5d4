"""Operators against brute force: ranks, sequences, dedup, components, totals."""

from __future__ import annotations

import contextlib
import io
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators.components import components
from martwright.operators.dedup import one_row_per_key
from martwright.operators.joins import attach_group_total, sized_side
from martwright.operators.ranking import sort_key, with_rank, with_sequence


@pytest.fixture()
def range_path(spark):
    """Force the range-partitioned path (no single-task ordering)."""
    spark.conf.set("spark.martwright.singleTaskMaxRows", "0")
    yield
    spark.conf.unset("spark.martwright.singleTaskMaxRows")


def _values(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice([None] + list(range(40)))) for i in range(n)]
    return spark.createDataFrame(rows, "k int, v int").repartition(13)


@pytest.mark.parametrize("descending,nulls_last", [(True, True), (True, False), (False, True), (False, False)])
@pytest.mark.parametrize("path", ["small", "range"])
def test_rank_equals_window_rank(spark, request, path, descending, nulls_last):
    if path == "range":
        request.getfixturevalue("range_path")
    df = _values(spark)
    key = sort_key("v", descending, nulls_last)
    want = {r.k: r.r for r in df.select("k", F.rank().over(Window.orderBy(key)).alias("r")).collect()}
    rows = None if path == "range" else df.count()
    got = {r.k: r.r for r in with_rank(df, "v", "r", descending, nulls_last, rows=rows).collect()}
    assert got == want


@pytest.mark.parametrize("path", ["small", "range"])
def test_sequence_is_dense_in_code_point_order(spark, request, path):
    if path == "range":
        request.getfixturevalue("range_path")
    # Made-up names covering case, accents, blanks and a NULL.
    names = [None, "b", "B", "a", "é", "e", "a ", " a", "Z", "&", "and"] + [f"s{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    rows = None if path == "range" else len(names)
    got = [(r.name, r.id) for r in with_sequence(df, [sort_key("name")], "id", rows=rows).orderBy("id").collect()]
    expected = [None] + sorted((n for n in names if n is not None), key=lambda s: s.encode("utf-8"))
    assert [n for n, _ in got] == expected
    assert [i for _, i in got] == list(range(1, len(names) + 1))


def test_survivor_is_smallest_tuple_and_stable(spark):
    rows = [(1, "b@x", "Ann"), (1, "a@x", "Zed"), (1, None, "Bob"), (None, "n@x", "N1"), (None, "m@x", "N2"), (2, "c@x", None)]
    df = spark.createDataFrame(rows, "k bigint, email string, name string")
    mapping = [("id", "k"), ("email", "email"), ("name", "name")]
    first = sorted(one_row_per_key(df, mapping).collect(), key=lambda r: (r.id is None, r.id or 0))
    again = sorted(one_row_per_key(df.repartition(5, "name"), mapping).collect(), key=lambda r: (r.id is None, r.id or 0))
    assert [tuple(r) for r in first] == [(1, None, "Bob"), (2, "c@x", None), (None, "m@x", "N2")]
    assert first == again


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for node, attr in pairs:
        find(node)
        if attr is not None:
            by_attr.setdefault(attr, []).append(node)
    for nodes in by_attr.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    # A long chain (diameter 60) plus random links and unlinked nodes.
    pairs = [(i, f"chain{i // 2 if i % 2 == 0 else (i + 1) // 2}") for i in range(1, 120)]
    pairs += [(rnd.randint(200, 400), f"e{rnd.randint(0, 60)}") for _ in range(300)]
    pairs += [(500 + i, None) for i in range(5)]
    df = spark.createDataFrame(pairs, "node bigint, attr string")
    got = {r.node: r.component for r in components(df, "node", "attr").collect()}
    assert got == _union_find(pairs)


def test_components_with_one_hot_attribute(spark):
    """One email shared by a third of the rows, repeated, bridging two chains."""
    rnd = random.Random(5)
    hot = [(n, "shared") for n in range(1000, 2500)] * 2
    pairs = hot + [(i, f"a{i // 3}") for i in range(1, 300)] + [(3000 + i, f"b{i // 2}") for i in range(200)]
    pairs += [(299, "shared"), (3199, "shared")] + [(rnd.randint(5000, 5100), None) for _ in range(50)]
    rnd.shuffle(pairs)
    df = spark.createDataFrame(pairs, "node bigint, attr string")
    got = {r.node: r.component for r in components(df, "node", "attr").collect()}
    assert got == _union_find(pairs)


def test_group_total_keeps_null_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 5), (None, None), ("b", None)], "g string, v int")
    got = sorted(((r.g, r.v, r.t) for r in attach_group_total(df, ["g"], "v", "t").collect()), key=str)
    assert got == sorted(
        [("a", 1, 3), ("a", 2, 3), (None, 5, 5), (None, None, 5), ("b", None, None)], key=str
    )


def _join_plan(side) -> str:
    big = side.sparkSession.range(100).withColumnRenamed("id", "k")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        big.join(side, big.k == side.id).explain()
    return out.getvalue()


def test_sized_side_bounds(spark):
    small = spark.range(10)
    spark.conf.set("spark.martwright.broadcastMaxRows", "5")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _join_plan(sized_side(small, rows=10))
        assert "BroadcastHashJoin" not in _join_plan(sized_side(small))
        assert "BroadcastHashJoin" in _join_plan(sized_side(small, rows=3))
    finally:
        spark.conf.unset("spark.martwright.broadcastMaxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sized_side_bounds_bytes(spark):
    """Few rows with long texts are not broadcast, whether written first or counted before."""
    wide = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"), F.array("id").alias("ids"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for bound, fits in (("5000", False), ("20000", True)):
            spark.conf.set("spark.martwright.broadcastMaxBytes", bound)
            for side in (sized_side(wide, rows=10), sized_side(wide, materialize_first=True)):
                assert ("BroadcastHashJoin" in _join_plan(side)) == fits
            assert "BroadcastHashJoin" in _join_plan(sized_side(wide.select("id"), rows=10))
    finally:
        spark.conf.unset("spark.martwright.broadcastMaxBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")



def test_long_chain_in_any_order_needs_few_rounds(spark, monkeypatch):
    import random

    from martwright.operators import components as C

    rounds = []
    written = C.materialize_measured
    monkeypatch.setattr(C, "materialize_measured", lambda *a, **b: rounds.append(1) or written(*a, **b))
    ids = list(range(400))
    random.Random(3).shuffle(ids)
    pairs = [(ids[k + side], k) for k in range(399) for side in (0, 1)]
    got = C.components(spark.createDataFrame(pairs, "n long, a long"), "n", "a").collect()
    assert {r.component for r in got} == {0} and len(got) == 400
    assert len(rounds) <= 12

"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from martwright.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for each leaf, the digests before and after it on every level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    nodes = [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            own = [node for node, _ in run]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(own[:k]), "".join(own[k + 1 :])))
            parents.append((digest("".join(own)), [leaf for _, below in run for leaf in below]))
        nodes = parents
    return nodes[0][0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, "b": 9}, {None: 2, "a": 65, "": 7, "é": 513}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(k * 3 % 1000, group, digest(f"{group}{k}")) for group, size in sizes.items() for k in range(size)]
    found = manifest.with_proofs(spark.createDataFrame(rows, "place int, group string, leaf string"), "group", "place", "leaf")
    got = {(r.group, r.place): r for r in found.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("path"))).collect()}
    groups = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    trees = {g: plain_tree([leaf for _, own, leaf in sorted(rows, key=lambda r: r[0]) if own == g]) for g in groups}
    root, above = plain_tree([trees[g][0] for g in groups])
    assert len(got) == len(rows)
    for group in groups:
        for k, (place, _, leaf) in enumerate(sorted((r for r in rows if r[1] == group), key=lambda r: r[0])):
            row = got[group, place]
            path = trees[group][1][k] + above[groups.index(group)]
            assert (row.leaf, row.subroot, row.root, row.folded) == (leaf, trees[group][0], root, root)
            assert [tuple(step) for step in row.path] == path


def test_repeated_rows_nulls_and_clashing_names(spark):
    rows = [(1, "a", "x", {"k": 1}), (1, "a", "x", {"k": 1}), (None, "a", "y", None), (None, None, "z", None)]
    table = spark.createDataFrame(rows, "id int, lang string, root string, more map<string, int>")
    table = table.withColumn("leaf", manifest.record_digest(F.col("id"), F.col("root")))
    found = manifest.with_proofs(table, "lang", "id", "leaf")
    assert found.columns == ["id", "lang", "more", "leaf", "subroot", "root", "path"]
    results = found.select("id", "root", manifest.folded_root(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(results) == 4 and {r.folded for r in results} == {results[0].root}
    shuffled = manifest.with_proofs(table.repartition(3), "lang", "id", "leaf")
    assert shuffled.first().root == results[0].root
    assert manifest.with_proofs(table.limit(0), "lang", "id", "leaf").collect() == []


def test_a_changed_row_leads_to_another_root(spark):
    table = spark.range(100).withColumn("leaf", manifest.record_digest(F.col("id"))).withColumn("one", F.lit(1))
    changed = F.when(F.col("id") == 7, manifest.record_digest(F.lit(8))).otherwise(F.col("leaf"))
    found = manifest.with_proofs(table, "one", "id", "leaf")
    wrong = found.filter(manifest.folded_root(changed, F.col("path")) != F.col("root"))
    assert [r.id for r in wrong.collect()] == [7]
    proof = found.filter("id = 7").select("path", manifest.proof_digest(F.col("path")).alias("p")).first()
    assert proof.p == digest("".join(before + after for before, after in proof.path))


def test_record_digests_tell_null_from_text(spark):
    rows = [(None, "a"), ("-", "a"), ("", "a"), ("1", "a"), ("é", None)]
    table = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in table.select(manifest.record_digest(F.col("a"), F.col("b"))).collect()]
    expected = ["-1:a", "1:-1:a", "0:1:a", "1:11:a", "2:é-"]
    assert got == [digest(text) for text in expected]

"""Near-copy groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import similarity_join as S
from martwright.llm.prefix_tree import PrefixTree, similar_groups

SCHEMA = "doc_id long, text string, id string, task string, size int"


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    width = min(5, len(words))
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()


def _groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {key: _shingles(text) for key, text in texts.items()}
    group = {key: key for key in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {key: new if value == old else value for key, value in group.items()}
    return group


def _corpus(seed: int) -> dict[int, str | None]:
    """Texts made up for the test: copies with edits, a shared passage, and odd ones."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(500)]
    passage = draw.choices(words, k=60)
    texts: list[str | None] = [None, "", " \n ", "one", "One", "two words", "x" * 200_000]
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([8, 40, 150, 400]))
        for _ in range(draw.randint(1, 8)):
            copy = list(base)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy + (passage if draw.random() < 0.4 else [])))
    texts += texts[10:14]
    draw.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("task_shingles", [S.TASK_SHINGLES, 300])
def test_groups_equal_brute_force(spark, monkeypatch, task_shingles):
    """With the small limit, classes are split over tasks."""
    monkeypatch.setattr(S, "TASK_SHINGLES", task_shingles)
    texts = _corpus(4)
    docs = spark.createDataFrame([(key, text, "a", "b", 1) for key, text in texts.items()], SCHEMA)
    rows = S.near_copies(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == _groups(texts)
    assert {r.doc_id: r.n_shingles for r in rows} == {key: len(_shingles(text)) for key, text in texts.items()}


def test_an_empty_table_gives_no_rows(spark):
    assert S.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_prefix_tree_finds_what_all_pairs_find():
    draw = random.Random(8)
    for _ in range(200):
        bases = [draw.sample(range(60), draw.randint(1, 25)) for _ in range(3)]
        sets = [set(draw.choice(bases)) ^ {draw.randrange(60) for _ in range(draw.randint(0, 4))} for _ in range(20)]
        sets = [s for s in sets if s]
        group = list(range(len(sets)))
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if 100 * len(one & other) >= 80 * len(one | other):
                    group = [group[b] if g == group[a] else g for g in group]
        got = similar_groups([np.array(sorted(s), dtype=np.uint64) for s in sets]).tolist()
        assert [got.index(g) for g in got] == [group.index(g) for g in group]


def test_sets_with_many_n_grams_of_their_own_are_not_compared(monkeypatch):
    """Half of the sets are copies with 2 % changed, the others have 30 % of their own."""
    base, compared = np.arange(200, dtype=np.uint64), []
    sets = []
    for k in range(200):
        own = 4 if k % 2 else 60
        sets.append(np.append(base[own:], np.arange(own, dtype=np.uint64) + np.uint64(1000 * (k + 1))))
    similar = PrefixTree.similar
    monkeypatch.setattr(PrefixTree, "similar", lambda *args: compared.append(args[1]) or similar(*args))
    groups = similar_groups(sets)
    assert len(set(groups[1::2])) == 1
    assert len(set(groups[::2]) - set(groups[1::2])) == 100
    assert len(compared) < 10


def test_families_chained_by_chance_n_grams_are_separate_classes(spark):
    """Families of made-up near copies; one passage ties each to the next."""
    draw, texts = random.Random(3), {}
    passages = [" ".join(f"p{k}x{n}" for n in range(12)) for k in range(13)]
    for family in range(12):
        words = [f"f{family}x{n}" for n in range(300)]
        for member in range(4):
            words[draw.randrange(300)] = f"e{family}x{member}"
            texts[10 * family + member] = " ".join([passages[family], *words, passages[family + 1]])
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    chained = docs.select("id", F.lit(300).cast("long").alias("size"), F.lit(0).cast("long").alias("class"))
    found = {r["id"]: r["class"] for r in S._divided(chained, docs).collect()}
    assert found == {key: key // 10 * 10 for key in texts}

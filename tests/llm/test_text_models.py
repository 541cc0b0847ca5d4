"""Language profiles, the quality discriminant and outliers on held-out or made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm import language_profiles, outliers, quality_discriminant
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_languages_of_held_out_documents(spark, tables):
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language_profiles.languages_of_documents(spark, tables).join(truth, "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found) > 0
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark):
    rows = [("the cat and the dog", "en", 1.0), ("le chat et le chien", "fr", 1.0), (None, "en", 1.0), ("12 !", None, 1.0), ("", "fr", 1.0)]
    docs = spark.createDataFrame(rows, "text string, lang string, score double")
    found = language_profiles.identify_languages(docs, F.lit(True)).collect()
    assert [r.lang_pred for r in found] == ["en", "fr", "und", "und", "und"] and found[2].score == 0
    nothing = language_profiles.identify_languages(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(True))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    assert language_profiles.identify_languages(docs.limit(0), F.lit(True)).collect() == []


def test_quality_of_held_out_labels(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    scored = quality_discriminant.quality_of_documents(spark, tables)
    held_out = scored.filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in held_out) >= 0.95 * len(held_out) > 0
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0


def test_quality_without_labels_of_both_kinds_is_even(spark):
    docs = spark.createDataFrame([(1, "good text", 1), (2, None, 1), (3, "", None)], "doc_id long, text string, quality int")
    model = quality_discriminant.fit(docs, docs)
    assert [r[0] for r in docs.select(quality_discriminant.score_texts(docs, model)).collect()] == [0.5] * 3


def _statistics(text: str | None) -> tuple[int, ...]:
    words, lines = (text or "").split(), [line for line in (text or "").split("\n") if line.strip()]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_equal_a_plain_count(spark):
    draw = random.Random(2)
    texts = [None, "", "  ", "a", "é ß | <b>\n\né ß", "x " * 5_000, "y" * 50_000]
    for _ in range(40):
        line = " ".join(draw.choices("abcdef", k=draw.randint(1, 12)))
        texts.append("\n".join(draw.choice([line, " ".join(draw.choices("abcdefgh#*", k=9))]) for _ in range(draw.randint(1, 9))))
    docs = spark.createDataFrame([(k, text, 9) for k, text in enumerate(texts)], "doc_id long, text string, words int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[name] for name in names) for r in outliers.with_statistics(docs).collect()}
    assert got == {k: _statistics(text) for k, text in enumerate(texts)}


def test_outliers_are_dropped_and_their_like_kept(spark):
    draw = random.Random(5)
    rows = []
    for k in range(300):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(draw.randint(30, 200))]
        if k % 10 == 0:
            words = [word + "###" for word in words]
        rows.append((k, " ".join(words), "en" if k % 3 else None, "s", 0.0))
    rows += [(900, None, None, None, 0.0), (901, "too short", "en", "s", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance double")
    kept = {r.doc_id: r.kept for r in outliers.judge_texts(docs).collect()}
    assert kept == {k: k % 10 != 0 if k < 300 else False for k, *_ in rows}
    assert outliers.judge_texts(docs.limit(0)).collect() == []


def _spread_rows(draw, group, count, **centre):
    return [(group, *[centre.get(name, 0.0) + draw.gauss(0, 0.1) for name in outliers.NAMES]) for _ in range(count)]


def test_the_smaller_determinant_wins_over_the_median(spark):
    draw = random.Random(7)
    # 55 rows lie close together; the others are spread widely and move all medians.
    rows = _spread_rows(draw, "g", 55) + [("g", *[draw.uniform(1, 9) for _ in outliers.NAMES]) for _ in range(45)]
    table = spark.createDataFrame(rows, ["group", *outliers.NAMES]).coalesce(1)
    found = outliers.outlier_distances(table).collect()
    inside = [row.distance <= outliers.LIMIT for row in found]
    assert sum(inside) == 55 and all(row.length < 1 for row, near in zip(found, inside) if near)


def test_groups_of_any_size_keep_the_usual_and_reject_the_odd(spark):
    draw = random.Random(8)
    rows = _spread_rows(draw, "large", 400)
    for size in (1, 2, 10, 49, 50, 51):
        rows += _spread_rows(draw, f"{size}", size)
    rows += _spread_rows(draw, "10", 1, symbols=5.0) + _spread_rows(draw, "50", 1, lines=5.0)
    found = outliers.outlier_distances(spark.createDataFrame(rows, ["group", *outliers.NAMES])).collect()
    assert {(row.group, row.distance > outliers.LIMIT) for row in found if max(row.symbols, row.lines) > 3} == {("10", True), ("50", True)}
    assert all(row.distance <= outliers.LIMIT for row in found if max(row.symbols, row.lines) < 3) and len(found) == len(rows)


def test_menu_lines_and_repeated_words_are_dropped(spark):
    draw = random.Random(6)
    texts = [["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(100)] for _ in range(300)]
    for words in texts[::30]:
        words[1::3] = "|" * 33
    for words in texts[1::30]:
        words[50:64] = words[:14]
    docs = spark.createDataFrame([(k, " ".join(words), "en", "s") for k, words in enumerate(texts)], "doc_id long, text string, lang string, source string")
    judged = outliers.judge_texts(docs).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == {k for k in range(300) if k % 30 < 2}


def test_quality_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(9, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality_discriminant.fit(docs, known)
        assert [r[0] for r in docs.select(quality_discriminant.score_texts(docs, model)).collect()] == [0.5, 0.5]
    assert quality_discriminant.fit(docs.limit(0), labels).classes == []

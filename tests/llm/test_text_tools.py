"""Encoding, main text, benchmark copies, secrets, shards and quotations on small rows."""

from __future__ import annotations

import gc
import os
import random
import re
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm import chunked_bpe, decontamination, main_text, quoted_replies, secret_ledger, sharding
from tests.conftest import data_root


def test_chunks_encode_as_whole_texts():
    folder = os.environ["TOKENIZER_DIR"]
    draw = random.Random(1)
    words = ["The", "étude,", "don't", "x" * 40, "3.14", "日本語", "\n", "\t", "  ", "<|endoftext|>", "é", "́", "ΣΑΣ", "🙂"]
    texts = [None, "", " ", "a"] + [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(300)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain = Tokenizer.from_file(os.path.join(folder, name))
        found = chunked_bpe.ChunkEncoder(os.path.join(folder, name)).encode(texts)
        for text, ids in zip(texts, found):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, (name, text)


def test_encoding_keeps_rows_and_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "a b", "old"), (1, "a b", "old"), (2, None, None)], "k int, text string, ids string")
    rows = chunked_bpe.encode_texts(docs, path).orderBy("k").collect()
    assert [len(r.ids) for r in rows] == [8, 8, 0] and rows[0].decoded == rows[1].decoded and rows[2].decoded == ""
    assert chunked_bpe.encode_texts(docs.limit(0), path).collect() == []


def test_no_encoder_outlives_its_task(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(0, 80, 1, 8).select("id", F.concat(F.lit("word "), "id").alias("text"))
    assert len(chunked_bpe.encode_texts(docs, path).collect()) == 80

    def held(batches):
        for _ in batches:
            yield pd.DataFrame({"n": [sum(type(o).__name__ == "ChunkEncoder" for o in gc.get_objects())]})

    # Spark runs these tasks in the worker processes that have just encoded.
    found = spark.range(0, 80, 1, 8).mapInPandas(held, "n long").collect()
    assert len(found) == 8 and not any(row.n for row in found)


def test_main_text_leaves_out_the_rest(spark):
    # Pages made up for the test.
    story = "<h1>A &amp; B</h1><p>First <b>bold</b>\n text.<p>Second<br>line, " + "and more words " * 12 + "</p>"
    rest = '<nav><a href="/x">Menu</a></nav><div class="ad">Buy this now</div>'
    end = '<div id="comments"><p>A reader says that this is a very long and good article indeed.</p></div><footer>&copy; us</footer>'
    want = "A & B First bold text. Second line, " + "and more words " * 11 + "and more words"
    pages = [
        f"<html><head><title>T</title><script>var a='</p>';</script></head><body>{rest}<article>{story}</article>{end}</body>",
        f"{rest}<main>{story}<form><p>Your mail</p><input></form></main><!-- open",
        None,
        "",
        "<nav><a>only a menu</a></nav>",
    ]
    rows = main_text.extract_main_text(spark.createDataFrame([(p, "old") for p in pages], "html string, text string")).collect()
    assert [r.text for r in rows] == [want, want, "", "", ""]


def test_main_text_of_pages_without_telling_names(spark):
    pages = spark.read.parquet(os.path.join(data_root(), "sf0.01", "pages.parquet")).select("page_id", "html")
    plain = F.regexp_replace("html", r"<(/?)(?:article|main|nav|header|footer|aside)\b", "<$1div")
    plain = F.regexp_replace(plain, r"\s(?:class|id|role)=(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", "")
    marked = {row.page_id: row.text for row in main_text.extract_main_text(pages).collect()}
    found = main_text.extract_main_text(pages.withColumn("html", plain)).collect()
    assert not any("<article" in row.html or "class=" in row.html for row in found)
    assert sum(row.text == marked[row.page_id] for row in found) >= 0.95 * len(found) > 0


def test_short_last_sentence_of_an_article_stays(spark):
    page = "<ul><li><a>Menu</a></ul><article><p>" + "many words " * 20 + "</p><p>And this is how it ended.</p></article>"
    text = main_text.extract_main_text(spark.createDataFrame([(page,)], "html string")).first().text
    assert text == "many words " * 20 + "And this is how it ended."


def test_edited_benchmark_copies_are_found(spark):
    draw = random.Random(3)
    vocabulary = [f"word{k}" for k in range(3000)]
    item = draw.choices(vocabulary, k=40)
    edited = [w for k, w in enumerate(item) if k % 11 != 5]
    edited[7] = "changed"
    noise = draw.choices(vocabulary, k=300)
    texts = [noise + item + noise, noise + [w.upper() + "," for w in edited], noise, item[:8] + noise]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)] + [(9, None), (10, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "two words"), (4, "")], "item_id long, text string")
    rows = decontamination.find_benchmark_copies(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 1), (1, 1)}
    exact = next(r for r in rows if r.doc_id == 0)
    assert (exact.score, exact.first_word, exact.last_word) == (1.0, 300, 340)
    assert decontamination.find_benchmark_copies(docs, benchmark.limit(0)).collect() == []


def test_copies_with_every_fifth_or_fourth_word_changed_are_found(spark):
    items = {step: [f"word{step}x{k}" for k in range(40)] for step in (5, 4)}
    edited = {step: ["changed" if k % step == step - 1 else word for k, word in enumerate(item)] for step, item in items.items()}
    # The exact copies make the n-grams that an edit breaks rarer than those that it leaves.
    rows = [(step, " ".join(item)) for step, item in items.items()] + [(10 * step, " ".join(text)) for step, text in edited.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(rows[:2], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_copies(docs, benchmark).collect()}
    assert found == {(5, 5), (4, 4), (50, 5), (40, 4)}


def test_ledger_scans_each_text_once(spark, scratch):
    # Credentials made up for the test.
    key, token = "AKIA" + "ABCDEFGH12345678", "secret: token: abcdefghijklmn é password = 'hunter2hunter2'"
    rows = [("a", 1, f"é {key} end"), ("a", 2, token), ("b", 1, f"é {key} end"), ("c", 1, None), ("c", 1, "clean")]
    versions = spark.createDataFrame(rows, "path string, version int, text string")
    found = secret_ledger.scan_versions(versions, scratch + "/ledger")
    listed = {(r.path, r.version): r.s for r in found.select("path", "version", secret_ledger.listed(F.col("spans")).alias("s")).collect()}
    assert listed == {("a", 1): "access:2:22", ("b", 1): "access:2:22", ("a", 2): "assign:32:58", ("c", 1): ""}
    assert spark.read.parquet(scratch + "/ledger").count() == 4
    secret_ledger.scan_versions(versions.unionByName(versions.withColumn("path", F.lit("d"))), scratch + "/ledger")
    assert spark.read.parquet(scratch + "/ledger").count() == 4
    clean = versions.select(secret_ledger.redacted(F.col("text"), secret_ledger.secret_spans(F.col("text"))))
    assert [r[0] for r in clean.collect()][:2] == ["é [access] end", "secret: token: abcdefghijklmn é [assign]'"]


def test_shards_keep_their_rows_when_one_is_added(spark):
    rows = spark.range(3000).select("id", F.lit(1).alias("slot_"))
    key = F.col("id")
    placed = rows.select("id", sharding.rendezvous_shard(key, [1.0, 1.0, 2.0, 0.0]).alias("old"), sharding.rendezvous_shard(key, [1.0, 1.0, 2.0, 0.0, 1.0]).alias("new"))
    got = placed.collect()
    assert all(r.new in (r.old, 4) for r in got) and {r.old for r in got} == {0, 1, 2}
    assert 0.45 < sum(r.old == 2 for r in got) / 3000 < 0.55
    slots: dict[int, list[tuple[int, int]]] = {}
    for r in sharding.with_slots(placed, "old", "id").collect():
        slots.setdefault(r.old, []).append((r.id, r.slot))
    assert all([slot for _, slot in sorted(own)] == list(range(len(own))) for own in slots.values())


def test_quotations_give_conversations(spark):
    # Messages made up for the test.
    rows = [
        (1, "Shall we meet on Monday?\nI have time at noon."),
        (2, "> Shall we meet on Monday?\n> I have time  at noon.\nNoon is fine with me."),
        (3, ">> Shall we meet on Monday?\n>> I have time at noon.\n> Noon is fine with me.\nSee you then."),
        (4, "On Friday:\n> I have time at noon.\nSo have I."),
        (5, "> words that nobody wrote\nHello"),
        (6, None),
        (7, ""),
    ]
    found = quoted_replies.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth) for r in found}
    assert got == {1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (1, 1, 1), 5: (None, 5, 0), 6: (None, 6, 0), 7: (None, 7, 0)}
    assert {r.message_id: r.text for r in found}[3] == "See you then."


def test_a_long_exchange_is_one_conversation(spark):
    # Messages made up for the test: each answers the one before it, except the first of each exchange.
    rows = [(1, "word 1")] + [(i, f"> word {i - 1}\nword {i}") for i in range(2, 38)]
    rows += [(100, "other 100"), (101, "> other 100\nother 101"), (102, "> other 101\nother 102")]
    messages = spark.createDataFrame(rows, "message_id long, text string")
    found = quoted_replies.link_quotations(messages).collect()
    want = {i: (1, i - 1) for i in range(1, 38)} | {100 + i: (100, i) for i in range(3)}
    assert {r.message_id: (r.conversation_id, r.depth) for r in found} == want and len(found) == len(want)
    assert quoted_replies.link_quotations(messages.limit(0)).collect() == []


def test_deeper_quotations_replace_missing_messages_and_tell_writers_apart(spark):
    # Messages made up for the test.
    rows = [
        (1, "Is the bridge open?"),
        (2, "> Is the bridge open?\nYes."),
        (3, "Did the parcel arrive?"),
        (4, "> Did the parcel arrive?\nYes."),
        (5, ">> Did the parcel arrive?\n> Yes.\nGood to hear."),
        (6, ">> Is the bridge open?\n> a message that is missing\nThen I will drive."),
        (7, ">>> Did the parcel arrive?\n>> Yes.\n> a message that is missing\nThanks."),
    ]
    found = quoted_replies.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    got = {r.message_id: (r.parent_id, r.conversation_id) for r in found}
    assert got == {1: (None, 1), 2: (1, 1), 3: (None, 3), 4: (3, 3), 5: (4, 3), 6: (1, 1), 7: (4, 3)}


def test_caches_that_overflow_change_no_ids(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["Word", "étude,", "x" * 30, "don't", "42"], k=400)) + f" n{k}" for k in range(30)]
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    monkeypatch.setattr(chunked_bpe, "KEPT_CHUNKS", 20)
    monkeypatch.setattr(chunked_bpe, "KEPT_WORDS", 3)
    encoder = chunked_bpe.ChunkEncoder(path)
    for _ in range(2):
        found = [encoder.encode([text])[0] for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
    assert [encoder.decode(ids) for ids in found] == [plain.decode(ids, skip_special_tokens=False) for ids in expected]


def _plain_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    """Spans of the rules, one match after the other with Python's own patterns."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(secret_ledger.RULES):
        for match in re.finditer(pattern, text or "", re.ASCII):
            if len(match[group]) >= least:
                found.append((match.start(), rank, kind, match.end()))
    return sorted(found)


def _plain_redaction(text: str | None) -> str | None:
    out, at = "", 0
    for start, _, kind, end in _plain_spans(text):
        if start >= at:
            out += text[at:start] + f"[{kind}]"
        at = max(at, end)
    return out + text[at:] if text else text


def test_spans_equal_python_patterns_also_in_texts_full_of_secrets(spark):
    # Credentials made up for the test.
    draw = random.Random(7)
    parts = ["password='0123456789abcdef0'", "token: é", "API_KEY=abcdefghijkl", "AKIA" + "Z9" * 8, "f" * 15, "0a" * 9, "ghp_" + "a1" * 20, "🙂 word", "secret=" + "ab12" * 8]
    texts = [None, "", "plain"] + [" ".join(draw.choices(parts, k=draw.choice([3, 30, 255, 256, 257, 600]))) for _ in range(60)]
    texts.append("é " + " ".join(f"{k:032x}" for k in range(40_000)))
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").withColumn("spans", secret_ledger.secret_spans(F.col("text")))
    started = time.monotonic()
    found = rows.select("k", "spans", secret_ledger.redacted(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert time.monotonic() - started < 60
    for row in found:
        assert [tuple(span) for span in row.spans] == _plain_spans(texts[row.k])
        assert row.clean == _plain_redaction(texts[row.k])


def test_copies_equal_alignment_of_all_pairs(spark):
    draw = random.Random(8)
    vocabulary = [f"word{k}" for k in range(400)]
    items = [["what", "is", "the"] + draw.choices(vocabulary, k=draw.choice([1, 4, 9, 20, 45])) for _ in range(40)]
    texts = [["what", "is", "the"] * 50]
    for k, item in enumerate(items * 3):
        step = 3 + k % 3
        edited = [f"other{j}" if j % step == step - 1 else word for j, word in enumerate(item)]
        if k % 4 == 1:
            edited = [word for j, word in enumerate(item) if j % step]
        texts.append(draw.choices(vocabulary, k=60) + edited + draw.choices(vocabulary, k=30))
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    hashed = [[decontamination._words(" ".join(words)) for words in part] for part in (texts, items)]
    expected = {}
    for k, text in enumerate(hashed[0]):
        for i, item in enumerate(hashed[1]):
            score, _ = decontamination.align(item, text)
            if score >= decontamination.LEAST * len(item):
                expected[k, i] = score / len(item)
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.find_benchmark_copies(docs, benchmark).collect()}
    assert got == expected and len(got) > 100

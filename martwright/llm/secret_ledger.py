"""Secret scans with a ledger of texts already scanned.

Every version of a file is named by the SHA-256 of its text.  The ledger keeps
the findings of each (text, rule version) pair, so a later scan reads only texts
that it has not seen under the current rules, and findings are joined back to
every path that ever held the text.  All work is done by Spark's own functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side
from martwright.runtime import checkpoint_root, materialize
from martwright.sources.tables import path_exists

#: Kind, pattern, group whose length counts, its least length.  The first three
#: kinds keep this order where spans start together.
RULES = [
    (
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?", 0, 1),
    ("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
]
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
SPAN = "struct<start:int,rank:int,kind:string,end:int>"
#: Matches of a text are handled in blocks of so many, as adding to an array or a text copies it.
BLOCK = 256
#: Setting that names the folder of the ledger; by default it is kept in the shared checkpoint folder.
LEDGER_KEY = "spark.martwright.secretLedger"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _blocks(array: Column) -> Column:
    return F.sequence(F.lit(0), F.floor((F.size(array) - 1) / BLOCK).cast("int"))


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one rule in code points.

    The text between the matches and the matches themselves, by turns, give all
    positions.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(between.alias("gap"), matches.alias("match"), counted.alias("value"))
    no_spans = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        hit = F.coalesce(F.length(part["value"]), F.lit(0)) >= least
        return F.struct(end.alias("at"), F.when(hit, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    def all_spans(steps: Column) -> Column:
        def block(state: Column, number: Column) -> Column:
            def add(own: Column) -> Column:
                return F.struct(own["at"].alias("at"), F.array_append(state["found"], own["found"]).alias("found"))

            start = F.struct(state["at"].alias("at"), no_spans.alias("found"))
            return F.aggregate(F.slice(steps, number * BLOCK + 1, F.lit(BLOCK)), start, step, add)

        nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("found"))
        return F.aggregate(_blocks(steps), nothing, block, lambda state: F.flatten(state["found"]))

    return F.when(text.rlike(pattern), _let(steps, all_spans)).otherwise(no_spans)


def secret_spans(text: Column) -> Column:
    """Spans of all rules in a text, by start and then in the order of the rules; null has none."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*[_spans(text, rank, *rule) for rank, rule in enumerate(RULES)]))


def ledger_path(spark: SparkSession) -> str:
    """Where this cluster keeps its ledger, from one run to the next."""
    return spark.conf.get(LEDGER_KEY, None) or f"{checkpoint_root(spark)}/martwright-secret-ledger"


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """(path, version, blob, spans) for every row of ``versions`` (path, version, text).

    ``ledger`` is a folder that grows by the texts that are new to it.  A row
    without secrets, or with a null text, has an empty list; repeated rows are each returned.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    named = versions.select("path", "version", "text", F.sha2(text.cast("binary"), 256).alias("blob"))
    history = materialize(named.drop("text"))
    # One version stands for all that hold the same text.
    chosen = history.groupBy("blob").agg(F.min(F.struct("path", "version")).alias("one")).select("blob", "one.*")
    if path_exists(spark, ledger):
        known = spark.read.parquet(ledger).filter(F.col("rules") == RULE_VERSION).select("blob")
        chosen = chosen.join(known, "blob", "left_anti")
    # Path and version are join keys too, so that a text held by many paths is spread over tasks.
    keys = [chosen[name].eqNullSafe(named[name]) for name in ("path", "version")]
    texts = named.join(chosen.hint("shuffle_hash"), [chosen["blob"] == named["blob"], *keys])
    fresh = texts.select(chosen["blob"], secret_spans(F.col("text")).alias("spans"))
    fresh.select("blob", F.lit(RULE_VERSION).alias("rules"), "spans").write.mode("append").parquet(ledger)
    findings = spark.read.parquet(ledger).filter((F.col("rules") == RULE_VERSION) & (F.size("spans") > 0))
    # A run that was repeated after a failure may have left a text twice.
    findings = sized_side(findings.groupBy("blob").agg(F.first("spans").alias("spans")), materialize_first=True)
    return history.join(findings, "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))
    )


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span (as ``secret_spans`` orders them) replaced by its kind in square brackets."""

    def block(state: Column, number: Column) -> Column:
        own = F.slice(spans, number * BLOCK + 1, F.lit(BLOCK))
        end = F.greatest(state["at"], F.array_max(F.transform(own, lambda span: span["end"])))

        def step(part: Column) -> Callable[[Column, Column], Column]:
            def add(done: Column, span: Column) -> Column:
                before = F.substring(part, done["at"] - state["at"] + 1, span["start"] - done["at"])
                out = F.concat(done["out"], before, F.lit("["), span["kind"], F.lit("]"))
                # A span that begins inside the one before only widens it.
                return F.struct(
                    F.greatest(done["at"], span["end"]).alias("at"),
                    F.when(span["start"] >= done["at"], out).otherwise(done["out"]).alias("out"),
                )

            return add

        def add_block(own_end: Column) -> Column:
            return F.struct(own_end["at"].alias("at"), F.array_append(state["out"], own_end["out"]).alias("out"))

        start = F.struct(state["at"].alias("at"), F.lit("").alias("out"))
        return _let(F.substring(text, state["at"] + 1, end - state["at"]), lambda part: F.aggregate(own, start, step(part), add_block))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(_blocks(spans), nothing, block, finish)).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with counts and a digest of the three basic kinds.

    Only texts that no earlier run has scanned under the same rules are scanned.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    versions = docs.select(F.col("doc_id").alias("path"), F.lit(0).alias("version"), "text")
    found = scan_versions(versions, ledger_path(spark))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["rank"] < 3)
    return found.select(
        F.col("path").alias("doc_id"),
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )

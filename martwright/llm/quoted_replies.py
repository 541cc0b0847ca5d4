"""Conversations rebuilt from quotations in messages.

A line quotes as deep as it has leading ``>`` signs.  Lines of one depth in a row
are a passage; a message's own passages have depth 0.  Passages and their single
lines are normalised and hashed, and what a message quotes is joined to the
earlier messages that wrote it.  The shallowest depth with a known passage, and
there the longest passage, decides which message is answered; if several wrote
it, so does what they quoted themselves.  Following the answers gives each
message its conversation and its depth in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.runtime import materialize, materialize_measured

_MARK = r"^(\s*>)+ ?"


def _hash(text: Column) -> Column:
    return F.sha2(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))).cast("binary"), 256)


def _passages(messages: DataFrame) -> DataFrame:
    """(id, depth, hash, size) of each passage and each of its lines."""
    lines = messages.select("id", F.posexplode(F.split("text", "\r?\n")).alias("at", "line"))
    mark = F.regexp_extract("line", _MARK, 0)
    lines = lines.select(
        "id",
        "at",
        (F.length(mark) - F.length(F.replace(mark, F.lit(">"), F.lit("")))).alias("depth"),
        F.regexp_replace("line", _MARK, "").alias("body"),
    ).filter(F.trim("body") != "")
    order = Window.partitionBy("id").orderBy("at")
    turned = F.coalesce((F.col("depth") != F.lag("depth").over(order)).cast("int"), F.lit(0))
    runs = lines.withColumn("turned", turned).withColumn("run", F.sum("turned").over(order))
    bodies = F.transform(F.sort_array(F.collect_list(F.struct("at", "body"))), lambda part: part["body"])
    passages = runs.groupBy("id", "run", "depth").agg(bodies.alias("bodies"))
    whole = F.array_join("bodies", " ")
    texts = F.explode(F.array_distinct(F.concat(F.array(whole), F.col("bodies"))))
    return passages.select("id", "depth", texts.alias("text")).select(
        "id", "depth", _hash(F.col("text")).alias("hash"), F.length("text").alias("size")
    )


def own_text(text: Column) -> Column:
    """A message without its quoted lines; null stays null."""
    kept = F.filter(F.split(text, "\r?\n"), lambda line: ~line.rlike(_MARK))
    return F.trim(F.array_join(kept, "\n"))


def _answers(passages: DataFrame) -> DataFrame:
    """(id, parent) of each message that quotes an earlier one."""
    own = passages.filter("depth = 0").select("id", "hash")
    quoted = passages.filter("depth > 0").distinct()
    # One row for each passage, however many messages hold it.
    written = own.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    best = F.max(F.struct(-F.col("depth"), "size", "first", "last", "depth", "hash"))
    chosen = quoted.join(written, "hash").filter(F.col("first") < F.col("id")).groupBy("id").agg(best.alias("best"))
    chosen = materialize(chosen.select("id", "best.first", "best.last", "best.depth", "best.hash"))
    # Of several writers, the one that quoted what the message quotes beneath the passage.
    shared = chosen.filter("first < last").select("id", "hash", F.col("depth").alias("level"))
    beneath = quoted.withColumnRenamed("hash", "context")
    asked = shared.join(beneath, "id").filter("depth > level").withColumn("depth", F.col("depth") - F.col("level"))
    writers = own.join(shared.select("hash").distinct(), "hash").distinct().join(beneath, "id")
    writers = writers.groupBy("hash", "depth", "context").agg(F.min("id").alias("writer"))
    nearest = F.min(F.struct("depth", -F.col("size"), "writer"))["writer"]
    told = asked.join(writers, ["hash", "depth", "context"]).filter(F.col("writer") < F.col("id"))
    told = told.groupBy("id").agg(nearest.alias("writer"))
    return chosen.join(told, "id", "left").select("id", F.coalesce("writer", "first").alias("parent"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id, conversation_id, depth, text) for each row of ``messages`` (message_id, text).

    Ids are integers that rise with time.  A message that quotes nothing known
    starts a conversation, with depth 0 and its own id; so does one whose text is
    null.  If the message answered is missing, the nearest one that is quoted
    beneath it takes its place.  If several messages wrote a quoted passage, the
    first whose own quotations agree is taken, or else the first.  Order by
    conversation_id, depth and message_id to read the replies in turn.
    """
    source = messages.select(F.col("message_id").cast("long").alias("id"), "text")
    answers = _answers(materialize(_passages(source)))
    # Each round doubles the way that a reply has followed towards its first message.
    # Replies that have reached it take no part in later rounds, except to be looked up.
    columns = ["id", "parent", "top", "depth", "ended"]
    start = answers.withColumns({"top": F.col("parent"), "depth": F.lit(1), "ended": F.lit(False)})
    moving = materialize(start.select(columns))
    links = moving.limit(0)
    while True:
        above = links.union(moving).select(
            F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), "ended"
        )
        joined = moving.drop("ended").join(above, "top", "left").select(
            "id",
            "parent",
            F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ended", F.lit(True)).alias("ended"),  # what answers nothing is a first message
        )
        followed, seen = materialize_measured(joined, left=F.count_if(~F.col("ended")))
        links = links.union(followed.filter("ended"))
        if not seen["left"]:
            break
        moving = followed.filter("not ended")
    return source.join(links, "id", "left").select(
        F.col("id").alias("message_id"),
        F.col("parent").alias("parent_id"),
        F.coalesce("top", "id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        own_text(F.col("text")).alias("text"),
    )

"""Quality rules with robust multivariate outliers.

Fixed rules drop very short and very repetitive texts.  All texts are then
described by a few transformed statistics, and each language and source gets a
robust centre and covariance: the minimum covariance determinant.  From several
starts, concentration steps refit on the nearer half of the rows, and the start
that ends with the smallest determinant wins.  Estimates of small groups lean on
that of all rows together.  Texts whose squared Mahalanobis distance is above ``LIMIT`` are dropped.  Everything is a
Spark aggregation or column expression.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side
from martwright.runtime import materialize

WINDOW = 8
#: The estimate of all rows counts as much in a group's own as so many rows of the group.
SHARED_ROWS = 25
#: Name under which all rows are fitted together.
OVERALL = "all"
STEPS = 3
#: For four normal variables: the covariance of all rows over that of the half nearest to the centre.
SPREAD = 2.11
#: The squared distance that 1 in 10 000 of four normal variables exceeds.
LIMIT = 23.5
#: Standard deviation added to each statistic, so that one which hardly varies in a group rejects nothing by itself.
FLOOR = {"length": 0.08, "symbols": 0.12, "lines": 0.12, "repeats": 0.1}
NAMES = list(FLOOR)


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words covered by windows that occur twice or more."""
    places = F.sequence(F.lit(1), F.size(windows))
    order = F.sort_array(F.zip_with(windows, places, lambda h, p: F.struct(h.alias("h"), p.alias("p"))))
    equal = F.zip_with(
        order,
        F.slice(order, 2, F.size(windows)),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["p"], b["p"])).otherwise(F.array().cast("array<int>")),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(equal)))
    steps = F.zip_with(starts, F.slice(starts, 2, F.size(windows)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(0), lambda total, step: total + step)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("__words", F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), ""))
    out = out.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        # Hashes of 2, 4 and 8 words from two neighbours of half the width.
        later = F.slice("__hashes", step + 1, F.greatest(F.size("__hashes"), F.lit(1)))
        out = out.withColumn("__hashes", F.zip_with("__hashes", later, lambda a, b: F.xxhash64(a, b)))
    full = F.greatest(F.size("__words") - (WINDOW - 1), F.lit(0))
    out = out.withColumn("__windows", F.slice("__hashes", 1, full))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = out.withColumn("__lines", lines)
    return out.select(
        *docs.columns,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("__words"), F.col("__windows")).cast("long").alias("n_repeat_words"),
    )


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution with the Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(NAMES):
        rest = F.col(name) - F.col("mean")[i]
        for j, known in enumerate(solved):
            rest = rest - F.col("root")[i * len(NAMES) + j] * known
        solved.append(rest / F.col("root")[i * len(NAMES) + i])
    return reduce(lambda a, b: a + b, [value * value for value in solved])


PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
MOMENTS = [*[f"m{i}" for i in range(len(NAMES))], *[f"c{i}{j}" for i, j in PAIRS]]


def _factored(moments: DataFrame) -> DataFrame:
    """``moments`` plus mean, root (the Cholesky factor of the covariance times ``SPREAD`` plus the floors) and its determinant."""
    size, out = len(NAMES), moments
    for i, j in PAIRS:
        left = F.col(f"c{i}{j}") * SPREAD + (FLOOR[NAMES[i]] ** 2 if i == j else 0.0)
        for k in range(j):
            left = left - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        out = out.withColumn(f"l{i}{j}", F.sqrt(left) if i == j else left / F.col(f"l{j}{j}"))
    root = [F.col(f"l{i}{j}") if j <= i else F.lit(0.0) for i in range(size) for j in range(size)]
    return out.select(
        *moments.columns,
        F.array(*[f"m{i}" for i in range(size)]).alias("mean"),
        F.array(*root).alias("root"),
        reduce(mul, [F.col(f"l{i}{i}") for i in range(size)]).alias("determinant"),
    )


def _starts(rows: DataFrame) -> DataFrame:
    """Three first guesses for each group: around the medians with the floors or the quartile ranges, and around the lower quartiles."""
    points = rows.groupBy("group").agg(*[F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in NAMES])
    floors = [F.lit(FLOOR[name]) for name in NAMES]
    ranges = [(F.col(name)[2] - F.col(name)[0]) / 1.35 + FLOOR[name] for name in NAMES]
    guesses = []
    for start, (point, spread) in enumerate([(1, floors), (1, ranges), (0, ranges)]):
        root = [spread[i] if i == j else F.lit(0.0) for i in range(len(NAMES)) for j in range(len(NAMES))]
        mean = [F.col(name)[point] for name in NAMES]
        guesses.append(F.struct(F.lit(start).alias("start"), F.array(*mean).alias("mean"), F.array(*root).alias("root")))
    return points.select("group", F.inline(F.array(*guesses)))


def _leaning(best: DataFrame, overall: Row) -> DataFrame:
    """Moments of each group as if ``SHARED_ROWS`` rows spread like all rows were among its own."""
    share = F.lit(float(SHARED_ROWS)) / (F.col("n") + SHARED_ROWS)
    apart = [F.lit(overall[f"m{i}"]) - F.col(f"m{i}") for i in range(len(NAMES))]
    means = [(F.col(f"m{i}") + share * apart[i]).alias(f"m{i}") for i in range(len(NAMES))]
    covariances = [
        ((1 - share) * (F.col(f"c{i}{j}") + share * apart[i] * apart[j]) + share * overall[f"c{i}{j}"]).alias(f"c{i}{j}") for i, j in PAIRS
    ]
    return best.select("group", *means, *covariances)


def outlier_distances(rows: DataFrame) -> DataFrame:
    """``rows`` (group and the statistics in ``NAMES``) plus ``distance`` to the robust centre of the group.

    No group may be named ``OVERALL``.  Groups of any size, also of one row, have a centre.
    """
    values = rows.select("group", *NAMES)
    values = values.unionByName(values.withColumn("group", F.lit(OVERALL)))
    fitted = sized_side(_starts(values), materialize_first=True)
    for _ in range(STEPS):
        placed = values.join(fitted.select("group", "start", "mean", "root"), "group").withColumn("distance", _distance())
        half = placed.groupBy("group", "start").agg(F.percentile_approx("distance", 0.5).alias("half"))
        near = placed.join(sized_side(half, materialize_first=True), ["group", "start"]).filter(F.col("distance") <= F.col("half"))
        sums = [F.avg(name).alias(f"m{i}") for i, name in enumerate(NAMES)]
        sums += [F.covar_pop(NAMES[i], NAMES[j]).alias(f"c{i}{j}") for i, j in PAIRS]
        moments = near.groupBy("group", "start").agg(F.count(F.lit(1)).alias("n"), *sums)
        fitted = sized_side(_factored(moments), materialize_first=True)
    smallest = F.min_by(F.struct("n", *MOMENTS), F.struct("determinant", "start")).alias("best")
    best = materialize(fitted.groupBy("group").agg(smallest).select("group", "best.*"))
    overall = best.filter(F.col("group") == OVERALL).first()
    if overall is None:
        return rows.withColumn("distance", F.lit(None).cast("double"))
    centres = sized_side(_factored(_leaning(best, overall)).select("group", "mean", "root"), materialize_first=True)
    return rows.join(centres, "group").withColumn("distance", _distance()).drop("mean", "root")


def judge_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the statistics, base_failed and kept for each row of ``docs`` (doc_id, text, lang, source).

    Null languages and sources are groups of their own.  Texts that fail the
    fixed rules take no part in the estimates and are not kept.
    """
    measured = with_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
    words = F.greatest(F.col("n_words"), F.lit(1))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = materialize(
        measured.withColumn("base_failed", failed)
        .withColumn("length", F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words))
        .withColumn("symbols", F.sqrt(F.col("n_symbols") / words))
        .withColumn("lines", F.sqrt(F.col("n_dup_lines") / words))
        .withColumn("repeats", F.sqrt(F.col("n_repeat_words") / words))
    )
    sound = stats.filter(~F.col("base_failed"))
    grouped = sound.withColumn("group", F.to_json(F.struct("lang", "source")))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = outlier_distances(grouped).select(*columns, (F.col("distance") <= LIMIT).alias("kept"))
    return judged.unionByName(stats.filter("base_failed").select(*columns, F.lit(False).alias("kept")))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))

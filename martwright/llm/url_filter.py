"""Which web pages to take, judged by their addresses alone.

A rule allows or blocks a host with all its subdomains, below a path; the longest rule
that fits an address decides.  Where none fits, gradient-boosted trees decide from
lexical features: length, depth, share of digits, entropy and hyphens of the host,
number of parameters, and how often addresses with the same last host label are blocked.
The trees are trained on labelled addresses.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import sized_side

#: Verdict, then host and path.
RULES = """
allow com/
block example.com/en/
allow www.example.com/en/
block net/es/
block net/fr/
"""

#: Addresses made up for training, on reserved names, with their verdicts.
LABELLED_URLS = """
allow https://www.example.com/
allow https://news.example.com/2023/05/17/council-votes-on-new-bridge
allow https://news.example.org/world/4821
allow https://docs.example.org/guide/install.html
allow https://docs.example.net/reference/functions/strings
allow http://library.example.org/catalogue/item/99213
allow https://city-library.example.org/opening-hours
allow https://en.wiki.example.org/wiki/Suspension_bridge
allow https://fr.wiki.example.org/wiki/Pont
allow https://blog.gardener.example.net/2021/03/pruning-roses/
allow https://blog.gardener.example.net/about
allow http://kitchen.example.com/recipes/312/
allow http://kitchen.example.com/recipes?page=4
allow https://museum.example.org/en/visit
allow https://museum.example.org/de/besuch#preise
allow https://www.university.example.net/physics/lectures/week3.html
allow https://archive.university.example.net/papers/1998/0417
allow https://forum.cyclists.example.org/thread/20931?page=2
allow https://forum.cyclists.example.org/thread/118
allow https://m.weather.example.com/region/north?units=metric
allow http://weather.example.net/27
allow https://shop.bookstore.example.com/novels/winter-garden
allow https://www.bookstore.example.com/authors?letter=m&page=3
allow https://parliament.example.org/bills/2022/114/text
allow http://www.orchestra.example.net/season
allow https://magazine.example.com/es/721?utm_source=feed
allow https://m.magazine.example.net/de/88
allow https://travellers.example.org/fr/415.html
allow https://www.travellers.example.com/en/63/
allow http://chessclub.example.net/games/5521#move12
allow https://blog.astronomer.example.org/en/204
allow https://blog.astronomer.example.com/en/911?page=2&ref=home
allow http://teachers.example.org/es/150?page=3&ref=list
allow https://www.railways.example.net/fr/timetable/12
allow https://health.example.org/topics/sleep
allow http://m.harbour.example.com/de/310#top
allow https://mountains.example.net/en/77.html
allow https://www.theatre.example.org/en/580?utm_source=letter
allow https://old-town.example.net/history/1620
allow https://poems.example.com/en/12/
block http://win-big-slots.example.com/
block https://www.lucky-slots.example.net/en/551
block https://lucky-slots.example.org/de/18?page=2&ref=home
block http://poker-bonus.example.org/fr/904.html
block https://m.poker-bonus.example.com/play?id=83722&aff=1192&src=mail
block https://cheap-meds-24.example.net/buy?item=2231&coupon=9981
block http://www.cheap-meds-24.example.org/en/40/
block https://no-rx-tablets.example.com/es/377#top
block https://no-rx-tablets.example.net/order/1/2/3?id=10293847
block http://fast-loans.example.org/en/215?utm_source=feed
block https://www.fast-loans.example.com/apply?a=1&b=2&c=3&d=4
block https://m.easy-credit.example.net/de/66
block http://easy-credit.example.org/en/712.html
block https://ad-server-7.example.com/click?u=8812736&c=551&z=93
block https://ad-server-7.example.org/en/101
block http://pixel-count.example.net/t.gif?id=774120983&r=1920
block https://www.pixel-count.example.org/fr/55/
block https://hot-deals-4u.example.com/en/930?page=3&ref=list
block http://m.hot-deals-4u.example.net/x/9/8/7/6/5
block https://free-gifts.example.org/en/29#top
block https://www.free-gifts.example.net/claim?code=5512987712
block http://replica-watches.example.com/es/640
block https://replica-watches.example.org/de/7?utm_source=feed
block https://link-exchange.example.net/en/348/
block http://www.link-exchange.example.org/out?to=99182&from=1023
block https://diet-miracle.example.com/en/502
block http://m.diet-miracle.example.org/fr/87?page=2&ref=home
block https://stream-movies.example.net/watch?v=123123&q=720&s=99
block https://stream-movies.example.org/en/264.html
block http://xn7-44182-a9.example.com/q8/77123/0091?k=1a2b3c4d5e6f
block https://a1b2c3d4e5.example.net/990/11/2?x=8817263544
block http://k9-x7-q2.example.org/en/19
"""

FEATURES = ["length", "depth", "digits", "entropy", "hyphens", "parameters", "suffix_blocked"]
#: Weight of the overall share of blocked addresses in that of a host label.
PRIOR_ROWS = 10


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://`` and for null."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def verdict_table(spark: SparkSession, lines: str, name: str) -> DataFrame:
    """(verdict, ``name``) rows from lines that hold both, parted by a blank."""
    line = F.explode(F.split(F.trim(F.lit(lines), F.lit("\n")), "\n"))
    parts = F.split(F.col("line"), " ", 2)
    return spark.range(1).select(line.alias("line")).select(parts[0].alias("verdict"), parts[1].alias(name))


def _entropy(text: Column) -> Column:
    """Bits per character of a text, by how often each character occurs in it; 0 if it is empty."""
    distinct = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")

    def part(total: Column, character: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, character, F.lit("")))) / F.length(text)
        return total - share * F.log2(share)

    return F.aggregate(distinct, F.lit(0.0), part)


def _lexical(url: Column, host: Column, path: Column) -> list[Column]:
    text = F.coalesce(url, F.lit(""))
    columns = [
        F.length(text),
        F.regexp_count(path, F.lit("/[^/]+")),
        F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1)),
        _entropy(host),
        F.regexp_count(host, F.lit("-")),
        F.regexp_count(text, F.lit("[?&][^?&#]")),
    ]
    return [column.cast("double").alias(f"__{name}") for column, name in zip(columns, FEATURES)]


class UrlModel:
    """Boosted trees and the suffix table, both fitted on ``labelled`` (verdict, url)."""

    def __init__(self, labelled: DataFrame):
        host, path = host_and_path(F.col("url"))
        rows = labelled.withColumn("__host", host).withColumn("__path", path)
        rows = rows.withColumn("__blocked", (F.col("verdict") == "block").cast("double"))
        share = rows.agg(F.avg("__blocked")).first()[0]
        blocked = (F.sum("__blocked") + share * PRIOR_ROWS) / (F.count(F.lit(1)) + PRIOR_ROWS)
        suffixes = rows.groupBy(F.substring_index("__host", ".", -1).alias("__suffix")).agg(blocked.alias("__suffix_blocked"))
        self.share, self.suffixes = share, sized_side(suffixes, materialize_first=True)
        assembler = VectorAssembler(inputCols=[f"__{name}" for name in FEATURES], outputCol="__features")
        trees = GBTClassifier(
            labelCol="__blocked", featuresCol="__features", predictionCol="__prediction", maxDepth=3, checkpointInterval=-1, seed=1
        )
        trees.setRawPredictionCol("__raw").setProbabilityCol("__probability")
        self.model = PipelineModel([assembler, trees.fit(assembler.transform(self._measured(rows).coalesce(1)))])

    def _measured(self, rows: DataFrame) -> DataFrame:
        rows = rows.select("*", F.substring_index("__host", ".", -1).alias("__suffix"), *_lexical(F.col("url"), F.col("__host"), F.col("__path")))
        return rows.join(self.suffixes, "__suffix", "left").fillna(self.share, ["__suffix_blocked"])

    def judged(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with url, __host and __path) plus ``__prediction``, 1.0 for an address to block."""
        return self.model.transform(self._measured(rows))


def _fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host the rules for it or a domain above it, the longest first; hosts without any are left out."""
    host = F.substring_index("rule", "/", 1)
    known = rules.select(
        host.alias("__suffix"),
        F.struct(
            F.length("rule").alias("size"), F.length(host).alias("host_size"), "rule",
            F.substring("rule", F.length(host) + 1, F.length("rule")).alias("path"), "verdict",
        ).alias("rule"),
    )
    labels = known.agg(F.max(F.size(F.split("__suffix", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(F.array(*[F.substring_index("__host", ".", -k) for k in range(1, labels + 1)]))
    found = hosts.select("__host", F.explode(suffixes).alias("__suffix")).join(sized_side(known, materialize_first=True), "__suffix")
    return found.groupBy("__host").agg(F.sort_array(F.collect_list("rule"), asc=False).alias("__rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """``pages`` (with ``url``) plus ``host``, ``path``, the ``rule`` that decided (or null) and ``verdict``.

    ``rules`` has verdict and rule (``host/path``).  Existing columns of the four names
    are replaced.  An address without a host, null included, is allowed, as nothing
    speaks against it.  Equal addresses get equal verdicts; every row is kept.
    """
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col("url"))
    rows = pages.select(*kept, host.alias("__host"), path.alias("__path"))
    fitting = sized_side(_fitting_rules(rows.select("__host").distinct(), rules), materialize_first=True)
    rule = F.get(F.filter("__rules", lambda r: F.startswith(F.col("__path"), r["path"])), F.lit(0))
    judged = model.judged(rows.join(fitting, "__host", "left").withColumn("__rule", rule))
    own = F.when((F.col("__prediction") == 1) & (F.col("__host") != ""), "block").otherwise("allow")
    return judged.select(
        *kept,
        F.col("__host").alias("host"),
        F.col("__path").alias("path"),
        F.col("__rule.rule").alias("rule"),
        F.coalesce("__rule.verdict", own).alias("verdict"),
    )


def verdicts_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    model = UrlModel(verdict_table(spark, LABELLED_URLS, "url"))
    return judge_urls(pages, verdict_table(spark, RULES, "rule"), model).drop("url")

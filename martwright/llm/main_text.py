"""Main text of web pages, from flat text blocks and a decision tree.

A page is cut into the text blocks between its block-level tags.  Each block is
described by its word count and link density, by those of its two neighbours,
and by the kind of the nearest enclosing element that says what it holds (an
article, or a menu, footer, advert and so on).  A decision tree trained on the
small table below tells main text from the rest.  Where no element says what it
holds, links tell menus, a short block between a menu and a title is taken for an
advert, and a short last block for a footer.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ["words", "links", "before_words", "before_links", "after_words", "after_links", "place"]

#: Labelled blocks: the features in their order (links are shares of a block's
#: words; place is 1 in an article, -1 in a menu, footer, advert or the like,
#: 0 elsewhere), then 1 for main text.
LABELLED_BLOCKS = """
8 0.0 1 1.0 60 0.0 1 1
2 0.0 6 0.0 40 0.0 1 1
1 0.0 30 0.0 1 0.0 1 1
60 0.0 8 0.0 45 0.1 1 1
45 0.1 60 0.0 12 0.0 1 1
12 0.0 45 0.1 9 0.2 1 1
3 1.0 50 0.0 70 0.0 1 1
150 0.0 3 1.0 0 0.0 1 1
25 0.5 80 0.1 30 0.0 1 1
4 0.0 0 0.0 0 0.0 1 1
9 0.0 60 0.0 0 0.0 1 1
14 0.0 9 0.0 0 0.0 1 1
8 0.0 1 1.0 10 0.0 1 1
12 0.0 2 1.0 8 0.0 1 1
6 0.0 1 1.0 3 0.0 1 1
10 0.0 1 1.0 15 0.0 1 1
7 0.0 50 0.0 2 1.0 1 1
11 0.0 1 1.0 1 1.0 1 1
3 0.0 9 0.0 4 1.0 1 1
2 1.0 9 0.0 5 0.0 1 1
4 1.0 3 1.0 2 1.0 1 1
1 1.0 12 0.0 0 0.0 1 1
1 1.0 0 0.0 1 1.0 -1 0
1 1.0 1 1.0 1 1.0 -1 0
2 1.0 1 1.0 12 0.0 -1 0
12 0.0 2 1.0 8 0.0 -1 0
25 0.0 2 1.0 8 0.0 -1 0
9 0.0 80 0.0 0 0.0 -1 0
60 0.0 70 0.0 9 0.0 -1 0
120 0.0 60 0.0 40 0.0 -1 0
40 0.1 120 0.0 60 0.0 -1 0
15 0.6 9 0.0 3 1.0 -1 0
1 1.0 1 1.0 80 0.0 -1 0
2 1.0 1 1.0 130 0.0 -1 0
8 0.0 1 1.0 90 0.0 -1 0
1 1.0 0 0.0 1 1.0 0 0
1 1.0 1 1.0 1 1.0 0 0
1 1.0 1 1.0 9 0.0 0 0
3 1.0 2 1.0 40 0.0 0 0
1 1.0 1 1.0 75 0.0 0 0
2 1.0 1 1.0 120 0.0 0 0
2 1.0 60 0.0 1 1.0 0 0
12 0.9 5 0.8 20 0.9 0 0
20 0.9 12 0.9 2 1.0 0 0
30 0.8 45 0.0 50 0.0 0 0
4 0.0 2 1.0 3 1.0 0 0
3 0.0 1 1.0 1 1.0 0 0
6 0.0 1 1.0 9 0.0 0 0
9 0.0 2 1.0 12 0.0 0 0
14 0.0 1 1.0 8 0.0 0 0
5 0.0 1 1.0 14 0.0 0 0
7 0.0 1 1.0 16 0.0 0 0
11 0.0 1 1.0 15 0.0 0 0
15 0.0 2 1.0 16 0.0 0 0
5 0.0 90 0.0 0 0.0 0 0
8 0.0 30 0.0 0 0.0 0 0
12 0.0 60 0.0 0 0.0 0 0
16 0.0 9 0.0 0 0.0 0 0
7 0.0 3 1.0 50 0.0 0 1
12 0.0 1 1.0 35 0.0 0 1
45 0.0 1 1.0 10 0.0 0 1
60 0.0 2 1.0 50 0.0 0 1
10 0.0 8 0.0 45 0.0 0 1
9 0.0 12 0.0 11 0.0 0 1
4 0.0 45 0.0 70 0.0 0 1
2 0.0 20 0.0 80 0.0 0 1
6 0.0 50 0.0 9 0.0 0 1
10 0.0 40 0.0 3 0.0 0 1
12 0.0 15 0.0 2 0.0 0 1
8 0.0 1 0.0 6 0.0 0 1
5 0.0 2 0.0 1 0.0 0 1
15 0.0 9 0.0 5 0.0 0 1
2 0.0 3 0.0 8 0.0 0 1
17 0.0 1 0.0 1 0.0 0 1
3 0.0 8 0.0 12 0.0 0 1
9 0.0 50 0.0 60 0.0 0 1
50 0.0 7 0.0 35 0.1 0 1
35 0.1 50 0.0 60 0.0 0 1
60 0.0 35 0.1 5 0.0 0 1
30 0.2 9 0.0 40 0.0 0 1
90 0.0 60 0.0 3 1.0 0 1
70 0.0 40 0.0 0 0.0 0 1
200 0.0 0 0.0 0 0.0 0 1
"""

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|button|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)/?>"
    r"|<[!?/a-z][^>]*>?",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_HOLDS = frozenset("article main section div nav header footer aside form ul ol dl table figure details dialog".split())
_REST_TAGS = frozenset("nav footer aside form dialog".split())
_REST_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def _place(tag: str, attributes: str, outer: int) -> int:
    """What an element says of the text in it; what is inside a menu or the like stays so."""
    if outer < 0 or tag in _REST_TAGS or (tag == "header" and outer == 0):
        return -1
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if attributes else ""
    if names and _REST_NAMES.search(names):
        return -1
    return 1 if tag in ("article", "main") else outer


def text_blocks(html: str | None) -> list[tuple[str, int, float, int]]:
    """Blocks of a whole page in order: text, words, share of them in links, place."""
    blocks, parts, linked = [], [], []
    around: list[tuple[str, int]] = []
    place, in_link, at = 0, False, 0
    html = html or ""

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            blocks.append((text, words, min(1.0, len("".join(linked).split()) / words), place))
        parts.clear()
        linked.clear()

    for found in _TAG.finditer(html):
        if found.start() > at:
            piece = html[at : found.start()]
            parts.append(piece)
            if in_link:
                linked.append(piece)
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
            linked.append(" ")
        elif tag == "br":
            parts.append(" ")
        elif tag and tag not in _INLINE:
            close()
            if tag in _HOLDS and not found[2]:
                around.append((tag, place))
                place = _place(tag, found[4], place)
            elif tag in _HOLDS and any(tag == name for name, _ in around):
                while around:
                    name, place = around.pop()
                    if name == tag:
                        break
    parts.append(html[at:])
    close()
    return blocks


def train_tree(spark: SparkSession, labelled: str = LABELLED_BLOCKS) -> tuple:
    """A decision tree as nested tuples (feature, threshold, left, right), with 0.0 or 1.0 as leaves."""
    rows = [[float(value) for value in line.split()] for line in labelled.split("\n") if line]
    table = spark.createDataFrame(rows, [*FEATURES, "label"])
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=10, seed=1).fit(assembled)

    def branch(node):
        if node.numDescendants() == 0:
            return node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), branch(node.leftChild()), branch(node.rightChild())

    return branch(model._call_java("rootNode"))


def main_text(html: str | None, tree: tuple) -> str:
    """The main text of a page, its blocks joined by one blank; empty if there is none."""
    blocks = text_blocks(html)
    kept = []
    for k, (text, words, links, place) in enumerate(blocks):
        before = blocks[k - 1][1:3] if k else (0, 0.0)
        after = blocks[k + 1][1:3] if k + 1 < len(blocks) else (0, 0.0)
        values, node = (words, links, *before, *after, place), tree
        while isinstance(node, tuple):
            node = node[2] if values[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` plus ``text``, replacing a column of that name; null pages give an empty text."""
    tree = train_tree(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return batch.map(lambda page: main_text(page, tree))

    return pages.withColumn("text", extract(html))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

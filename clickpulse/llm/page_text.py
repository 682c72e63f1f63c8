"""Main text of web pages by comparison with the nearest page of the same site.

Pages of a host are put in order of their URL paths. A page's text lines are
aligned with those of the page before it (the first with the one after) by their
longest common subsequence, and shared lines are deleted: they belong to the site
and not to the page. Pages of a host with the same lines count as one, at the
first of their paths, since a copy says nothing about the site.

Markup decides where the comparison can't: text inside an article element stays
even if a neighbour repeats it, and elements for menus, adverts, comments and the
like go even if their text is new on each page. Forms and elements with a telling
class can also be wrappers of the whole page; what they hold decides on them.

A null or empty page has an empty text. Pages without a host are compared with
each other; rows with the same id are pages of their own.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import materialize, run_folder

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^"'>])*+)>|<[!?][^>]*+>""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "select", "option", "button"}
RAW = {"script", "style", "title", "textarea"}  # their content holds no markup
FURNITURE = {"nav", "footer", "aside", "dialog", "head"}
MAIN = {"article", "main"}
CONTAINERS = {"div", "section", "header", "ul", "ol", "dl", "table", "figure", "span", "p", "body", "html", "form"} | FURNITURE | MAIN | HIDDEN
BLOCKS = {"p", "div", "section", "header", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "h1", "h2", "h3", "h4", "h5", "h6", "br", "hr",
          "blockquote", "pre", "figure", "figcaption", "address", "body", "html", "form"} | FURNITURE | MAIN
CELLS = {"td", "th"}
# Words in a class, id or role that mark page furniture.
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
                   "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
                   "share", "sidebar", "social", "sponsored", "subscribe"}

ARTICLE, OPEN, SITE = 2, 1, 0
# An element in doubt is the page's wrapper if it holds more than this part of the text; long comments can be most of a page.
FORM_PART, NAMED_PART = 0.5, 0.9
HOST_AND_PATH = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)"


def _in_article(role: int, doubts: list[tuple[str, int]]) -> bool:
    while role > ARTICLE and role % 3 != ARTICLE:
        role = doubts[role // 3][1]
    return role % 3 == ARTICLE


def _role(tag: str, attributes: str, outer: int, doubts: list[tuple[str, int]]) -> int:
    """What the text in an element belongs to, given what it stands in.

    A form, or an element with a telling name, is added to ``doubts`` with what it
    stands in. Text in the k-th of them has the role 3k + OPEN or 3k + ARTICLE.
    """
    if outer == SITE or tag in FURNITURE or tag in HIDDEN or tag == "header" and not _in_article(outer, doubts):
        return SITE
    doubt = tag == "form"
    if attributes and not doubt and tag not in ("body", "html"):
        names = " ".join(m[1] for m in NAMES.finditer(attributes)).lower()
        doubt = not FURNITURE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))
    if doubt:
        doubts.append((tag, outer))
        return 3 * (len(doubts) - 1) + OPEN
    return outer - outer % 3 + ARTICLE if tag in MAIN else outer


def _settle(lines: list[tuple[int, str]], doubts: list[tuple[str, int]]) -> list[tuple[int, str]]:
    """Decide whether the elements in doubt are furniture, and give their lines a plain role.

    Articles in furniture count if the page has none in fewer such elements, so
    teasers beside an article go and an article in a wrapper stays.
    """
    if len(doubts) == 1:
        return lines
    depth, size = [0], [0] * len(doubts)
    for _, outer in doubts[1:]:
        depth.append(depth[outer // 3] + 1)
    for role, line in lines:
        if role != SITE:
            size[role // 3] += len(line)
    for k in range(len(doubts) - 1, 0, -1):
        size[doubts[k][1] // 3] += size[k]
    first = min((depth[role // 3] for role, _ in lines if role % 3 == ARTICLE), default=len(doubts))
    settled = {SITE: SITE, OPEN: OPEN, ARTICLE: ARTICLE}
    for k, (tag, outer) in enumerate(doubts[1:], 1):
        wraps = size[k] > FORM_PART * size[0] if tag == "form" else size[k] > NAMED_PART * size[0] and first >= depth[k]
        around = settled[outer] if wraps else SITE
        settled[3 * k + OPEN] = ARTICLE if around != SITE and tag in MAIN else around
        settled[3 * k + ARTICLE] = ARTICLE if around != SITE or depth[k] == first else SITE
    return [(settled[role], line) for role, line in lines]


def text_lines(page: str) -> list[tuple[int, str]]:
    """The page's blocks of text in order, each with what it belongs to."""
    lines: list[tuple[int, str]] = []
    held: list[str] = []
    elements: list[tuple[str, int]] = []
    doubts = [("", SITE)]
    role, at = OPEN, 0

    def close() -> None:
        if held:
            line = " ".join(html.unescape("".join(held)).split())
            if line:
                lines.append((role, line))
            held.clear()

    while True:
        tag = TAG.search(page, at)
        if at < (end := tag.start() if tag else len(page)):
            held.append(page[at:end])
        if not tag:
            close()
            return _settle(lines, doubts)
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in CELLS:
            held.append(" ")
        if name in BLOCKS or name in CONTAINERS and name != "span":
            close()
        if name not in CONTAINERS or tag[3].endswith("/"):
            continue
        inner = role if tag[1] else _role(name, tag[3], role, doubts)
        if inner != role:
            close()
        if not tag[1]:
            if name == "p" and elements and elements[-1][0] == "p":
                role = elements.pop()[1]  # a paragraph ends where the next begins
                inner = _role(name, tag[3], role, doubts)
            elements.append((name, role))
            role = inner
            if name in RAW:
                stop = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                at = stop.start() if stop else len(page)
        elif any(e[0] == name for e in elements):
            close()
            while True:
                ended, role = elements.pop()
                if ended == name:
                    break


def shared_lines(own: list[int], other: list[int]) -> list[int]:
    """The places in ``own`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for j in range(len(other) - 1, -1, -1):
        places[other[j]].append(j)
    ends: list[int] = []
    links: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(own):
        for j in places.get(line, ()):
            at = bisect_left(ends, j)
            node = (i, links[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                links.append(node)
            else:
                ends[at], links[at] = j, node
    found, node = [], links[-1] if links else None
    while node:
        found.append(node[0])
        node = node[1]
    return found[::-1]


def _lines(pages: DataFrame) -> DataFrame:
    """Replace the page by its lines: texts and roles. Lines of the site are left out of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [text_lines(page or "") for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([[x for r, x in page if r != SITE] for page in lines], pa.list_(pa.string())),
                 pa.array([[r == ARTICLE for r, _ in page if r != SITE] for page in lines], pa.list_(pa.bool_()))],
                ["id", "url", "lines", "fixed"])

    return pages.mapInArrow(run, "id bigint, url string, lines array<string>, fixed array<boolean>")


def _neighbours(pages: DataFrame) -> DataFrame:
    """The line hashes of each page with those of the one before it on its host, or after it if it is the first.

    The order is cut into ranges, so a host of any size is spread over tasks. The
    pages at the ends of ranges, two of each range, find their neighbours apart.
    """
    order = ["host", "path", "key"]
    ranges = materialize(pages.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))

    def beside(frame: DataFrame, window) -> DataFrame:
        for name, near in (("before", F.lag), ("after", F.lead)):
            row = F.struct("host", "hashes")
            frame = frame.withColumn(name, near(row).over(window))
        return frame

    inside = beside(ranges, Window.partitionBy("range").orderBy(*order))
    ends = inside.where("before is null or after is null").drop("before", "after")
    ends = beside(ends, Window.orderBy("range", *order)).select("range", *order, F.struct("before", "after").alias("far"))
    near = inside.where("before is not null and after is not null")
    border = inside.where("before is null or after is null").join(F.broadcast(ends.distinct()), ["range", *order]).select(
        *ranges.columns, F.coalesce("before", "far.before").alias("before"), F.coalesce("after", "far.after").alias("after"))
    both = near.unionByName(border)
    same = F.when(F.col("before.host") == F.col("host"), F.col("before.hashes"))
    return both.select("key", "open", "hashes", F.coalesce(same, F.when(F.col("after.host") == F.col("host"), F.col("after.hashes"))).alias("other"))


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per page: its id, url, ``text``, its blocks joined by line breaks, and ``n_chars``."""
    spark = pages.sparkSession
    lines = _lines(pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")))
    host, path = (F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH, part) for part in (1, 2))
    lines = lines.withColumn("key", F.xxhash64(F.lower(host), "lines"))
    hashes = lines.select(F.lower(host).alias("host"), path.alias("path"), "key", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
                          F.exists("fixed", lambda x: ~x).alias("open"))
    distinct = hashes.groupBy("host", "key").agg(F.min("path").alias("path"), F.first("hashes").alias("hashes"), F.max("open").alias("open"))

    @F.arrow_udf("array<int>")
    def shared(own: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([shared_lines(a or [], b or []) for a, b in zip(own.to_pylist(), other.to_pylist(), strict=True)], pa.list_(pa.int32()))

    found = _neighbours(distinct).where("open").select("key", shared("hashes", "other").alias("shared"))
    deleted = found.where(F.size("shared") > 0)
    folder = f"{run_folder(spark, 'page-text')}/shared"
    deleted.write.parquet(folder)
    # The written table's size is known, so it is broadcast only where it is small.
    joined = lines.join(spark.read.schema("key bigint, shared array<int>").parquet(folder), "key", "left")
    kept = F.filter("lines", lambda line, i: F.get("fixed", i) | ~F.coalesce(F.array_contains("shared", i), F.lit(False)))
    text = F.array_join(kept, "\n")
    return joined.select(F.col("id").alias(id_column), F.col("url").alias(url_column), text.alias("text"), F.length(text).cast("bigint").alias("n_chars"))

"""Keyword search over the product catalog.

"Product name or category contains the keyword" is a theta join. Instead of
a nested loop over keywords x products, every substring of each product's
lower-cased name and category is listed once (the catalog side, bounded by
catalog size x text length squared, independent of traffic), and keywords
are matched with an equi-join on the substring. Both sides then shuffle by
text and the join scales with the number of distinct keywords.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def search_keywords(searches: DataFrame, drop_percent: bool = False) -> DataFrame:
    """Distinct trimmed, lower-cased, non-empty search queries as ``keyword``."""
    kw = F.lower(F.trim("search_query"))
    out = searches.select(kw.alias("keyword")).filter(F.col("keyword") != "")
    if drop_percent:
        out = out.filter(~F.col("keyword").contains("%"))
    return out.distinct()


def product_substrings(products: DataFrame) -> DataFrame:
    """(product_id, substring) for every distinct substring of the lower-cased
    name and category of each product."""
    texts = products.select(
        F.col("id").alias("product_id"),
        F.explode(F.array(F.lower("name"), F.lower("category"))).alias("text")) \
        .filter(F.col("text").isNotNull() & (F.length("text") > 0))
    starts = texts.select("product_id", "text",
                          F.explode(F.sequence(F.lit(1), F.length("text"))).alias("i"))
    subs = starts.select(
        "product_id",
        F.explode(F.sequence(F.lit(1), F.length("text") - F.col("i") + 1)).alias("n"),
        "text", "i")
    return subs.select("product_id", F.expr("substring(text, i, n)").alias("sub")).distinct()


def search_products(keywords: DataFrame, products: DataFrame) -> DataFrame:
    """(keyword, product_id) for products whose name or category contains the keyword."""
    subs = product_substrings(products)
    return (keywords.join(subs, keywords["keyword"] == subs["sub"])
            .select("keyword", "product_id").distinct())


def keyword_category_map(keywords: DataFrame, products: DataFrame, first_hits: int = 5) -> DataFrame:
    """Each keyword's commonest category among its first hits by numeric product id.

    Ties go to the category whose first hit comes earliest; a keyword without
    hits maps to NULL. Hits per keyword are bounded by the catalog size.
    """
    hits = search_products(keywords, products)
    w = Window.partitionBy("keyword").orderBy(F.col("product_id").try_cast("bigint"),
                                              F.col("product_id"))
    first = (hits.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= first_hits)
             .join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
             .filter(F.col("category").isNotNull()))
    per_cat = first.groupBy("keyword", "category").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    best = per_cat.groupBy("keyword").agg(
        F.max_by("category", F.struct(F.col("n"), -F.col("first_pos"))).alias("category"))
    return keywords.join(best, "keyword", "left").select("keyword", "category")


# What a product page tells about its product, each followed by a colon.
PAGE_LABELS = ["ID", "Name", "Price", "Category", "Average Rating", "Reviews"]
NO_DETAILS = r"(?is)<(script|style|a)\b.*?</\1\s*>|<!--.*?-->"
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def page_details(html: Column) -> Column:
    """The labelled values of a page, as an array of (label, value) in page order.

    A value ends at the next label or at the end of its element. Links aren't values.
    """
    text = F.regexp_replace(F.regexp_replace(html, NO_DETAILS, "\n"), r"<[^>]*>", "\n")
    for entity, char in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    label = rf"(?i)\b({'|'.join(PAGE_LABELS)})\s*:"
    details = F.regexp_extract_all(text, F.lit(rf"{label}\s*((?:(?!{label})[^\n])*)"), F.lit(0))
    return F.transform(details, lambda d: F.struct(
        F.lower(F.trim(F.substring_index(d, ":", 1), F.lit(" \n"))).alias("label"),
        F.trim(F.regexp_replace(d, r"(?s)^[^:]*:\s*", "")).alias("value")))


def extract_page_fields(pages: DataFrame, max_products: int = 5) -> DataFrame:
    """Category and linked products of stored pages.

    ``category`` is the page's first category, NULL if it names none.
    ``product_ids`` are the first ``max_products`` different products that the
    page refers to, whether by links or by a script that draws them.
    """
    named = F.filter(page_details(F.col("html")), lambda d: d["label"] == "category")
    category = F.get(named, 0)["value"]
    ids = F.regexp_extract_all("html", F.lit(r"(?i)/product\?id=(\d+)"), F.lit(1)).cast("array<bigint>")
    return pages.select("page_id", "url", F.when(category != "", category).alias("category"),
                        F.coalesce(F.slice(F.array_distinct(ids), 1, max_products), F.array().cast("array<bigint>")).alias("product_ids"))

"""Traffic, funnel and search reports over the raw access log.

Every report is a declarative aggregate, so Catalyst prunes the scan to the
columns it touches and aggregates map-side before the shuffle. Shares of a
grand total use a scalar subquery for the total, never a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import parse_event_time, percent_text, query_value

FUNNEL_STAGES = [("Pageview", "/product"), ("CartAdd", "/cart/add"), ("Checkout", "/checkout")]


def funnel_counts(logs: DataFrame) -> DataFrame:
    """Request counts for the product-view, cart-add and checkout stages.

    One scan, one global aggregate of three conditional counts, unpivoted to
    three rows; stages with no rows report 0.
    """
    counts = logs.agg(*[F.count_if(F.col("endpoint") == ep).alias(stage)
                        for stage, ep in FUNNEL_STAGES])
    stack = ", ".join(f"'{stage}', `{stage}`" for stage, _ in FUNNEL_STAGES)
    return counts.selectExpr(f"stack({len(FUNNEL_STAGES)}, {stack}) as (stage, event_count)")


def _share(df: DataFrame, count_col: str, total) -> DataFrame:
    return df.withColumn("percent", F.round(F.col(count_col) * F.lit(100.0) / total, 2))


def status_distribution(logs: DataFrame) -> DataFrame:
    """Rows and percent of all rows per HTTP status (the number member)."""
    counts = (logs.groupBy(F.col("status.member1").alias("status"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    total = logs.agg(F.count(F.lit(1))).scalar()
    return _share(counts, "row_count", total)


def product_clicks(logs: DataFrame) -> DataFrame:
    """Product-page hits per product id taken from ``id=<digits>`` in the query text."""
    pid = F.nullif(F.regexp_extract("query_params", r"id=([0-9]+)", 1), F.lit(""))
    return (logs.filter(F.col("endpoint") == "/product")
            .groupBy(pid.alias("product_id"))
            .agg(F.count(F.lit(1)).alias("click_count")))


def product_clicks_named(logs: DataFrame, products: DataFrame) -> DataFrame:
    """Product clicks of catalog products, with the product name.

    Clicks are aggregated before the join, so the join sees one row per product.
    """
    clicks = product_clicks(logs)
    return (clicks.join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
            .select("product_id", "name", "click_count"))


def traffic_sources(logs: DataFrame) -> DataFrame:
    """Requests and percent of all requests per referring host (``DIRECT`` if none)."""
    ref = F.col("http_referer")
    host = F.nullif(F.regexp_extract(ref, r"^https?://([^/:?#]+)", 1), F.lit(""))
    source = F.when(ref.isNull() | (ref == ""), F.lit("DIRECT")).otherwise(host)
    counts = logs.groupBy(source.alias("source")).agg(F.count(F.lit(1)).alias("hits"))
    total = logs.agg(F.count(F.lit(1))).scalar()
    return _share(counts, "hits", total)


def category_pageviews(logs: DataFrame) -> DataFrame:
    """Category-page hits per raw ``name=`` value."""
    return (logs.filter(F.col("endpoint") == "/category")
            .groupBy(query_value("query_params", "name").alias("category"))
            .agg(F.count(F.lit(1)).alias("views")))


def login_rate(logs: DataFrame) -> DataFrame:
    """Sessions that reached ``/login`` over all sessions, as percent text."""
    s = logs.filter(F.col("session_id").isNotNull())
    agg = s.agg(
        F.countDistinct(F.when(F.col("endpoint") == "/login", F.col("session_id"))).alias("login_sessions"),
        F.countDistinct("session_id").alias("total_sessions"))
    return agg.withColumn("login_rate", percent_text(F.col("login_sessions"), F.col("total_sessions")))


def keyword_frequency(logs: DataFrame) -> DataFrame:
    """Searches per raw ``query=`` keyword on ``/search``."""
    return (logs.filter(F.col("endpoint") == "/search")
            .groupBy(query_value("query_params", "query").alias("keyword"))
            .agg(F.count(F.lit(1)).alias("searches")))


def pageviews_hourly(logs: DataFrame) -> DataFrame:
    """Rows per day and hour of the parsed request time."""
    t = parse_event_time("timestamp")
    return (logs.select(t.alias("t")).filter(F.col("t").isNotNull())
            .groupBy(F.to_date("t").alias("day"), F.hour("t").alias("hour"))
            .agg(F.count(F.lit(1)).alias("pageviews")))


def endpoint_error_rate(logs: DataFrame) -> DataFrame:
    """Requests, errors (status 400 and up) and error share per endpoint."""
    agg = logs.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status.member1") >= 400).alias("errors"))
    return agg.withColumn("error_rate", percent_text(F.col("errors"), F.col("requests")))


def cumulative_visits(logs: DataFrame) -> DataFrame:
    """Requests per minute and their running total.

    The running sum runs over the per-minute aggregate (one row per minute of
    the covered span), never over request rows.
    """
    t = parse_event_time("timestamp")
    per_minute = (logs.filter(F.col("session_id").isNotNull())
                  .select(F.date_trunc("minute", t).alias("minute"))
                  .filter(F.col("minute").isNotNull())
                  .groupBy("minute").agg(F.count(F.lit(1)).alias("visits")))
    run = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_minute.withColumn("cumulative", F.sum("visits").over(run))


def session_journey_flags(logs: DataFrame, orders: DataFrame,
                          home: str = "/home", cart_view: str = "/cart/view",
                          cart_add: str = "/cart/add", login: str = "/login") -> DataFrame:
    """Per raw session id: 0/1 flags for key pages and for having an order."""
    def flag(ep: str):
        return F.max(F.when(F.col("endpoint") == ep, 1).otherwise(0))

    per_session = (logs.filter(F.col("session_id").isNotNull())
                   .groupBy("session_id")
                   .agg(flag(home).alias("visited_home"), flag(cart_view).alias("viewed_cart"),
                        flag(cart_add).alias("added_cart"), flag(login).alias("logged_in")))
    buyers = (orders.filter(F.col("session_id").isNotNull()).select("session_id").distinct()
              .withColumn("purchased", F.lit(1)))
    return (per_session.join(buyers, "session_id", "left")
            .withColumn("purchased", F.coalesce("purchased", F.lit(0))))


def daily_active_users(clean_logs: DataFrame, sessions: DataFrame,
                       start: str = "2025-07-01", end: str = "2025-07-30") -> DataFrame:
    """Distinct session-table users per log day, both bounds inclusive.

    Log rows are reduced to distinct (session, day) pairs before the join, so a
    session with millions of requests contributes one row per day.
    """
    pairs = (clean_logs.select("session_id", F.to_date("event_time").alias("day"))
             .filter(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
             .distinct())
    joined = pairs.join(sessions.filter(F.col("session_user_id").isNotNull()), "session_id")
    return joined.groupBy("day").agg(F.countDistinct("session_user_id").alias("active_users"))


def keyword_conversion(logs: DataFrame, orders: DataFrame) -> DataFrame:
    """Per raw search keyword: searching sessions, those with any order, and the rate."""
    kw = query_value("query_params", "query")
    searches = (logs.filter((F.col("endpoint") == "/search") & F.col("session_id").isNotNull())
                .select(kw.alias("keyword"), "session_id")
                .filter(F.col("keyword").isNotNull()).distinct())
    buyers = (orders.filter(F.col("session_id").isNotNull()).select("session_id").distinct()
              .withColumn("bought", F.lit(1)))
    per_kw = (searches.join(buyers, "session_id", "left")
              .groupBy("keyword")
              .agg(F.count(F.lit(1)).alias("search_sessions"),
                   F.count("bought").alias("order_sessions")))
    rate = F.col("order_sessions") / F.col("search_sessions")
    return (per_kw.withColumn("conversion_rate",
                              percent_text(F.col("order_sessions"), F.col("search_sessions")))
            .orderBy(rate.desc(), F.col("keyword").asc()))


def popular_products(logs: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Top products by ``/product`` views plus order rows; never-viewed products excluded."""
    views = (logs.filter((F.col("endpoint") == "/product") & F.col("product_id").isNotNull()
                         & (F.col("product_id") != ""))
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("views")))
    order_rows = (orders.filter(F.col("product_id").isNotNull())
                  .groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")))
    scored = (views.join(order_rows, "product_id", "left")
              .withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))
              .withColumn("score", F.col("views") + F.col("orders")))
    return top_k(scored, k, [F.col("score").desc(), F.col("product_id").asc()],
                 ["product_id", "views", "orders", "score"])


def top_k(df: DataFrame, k: int, order: list, cols: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` runs as a distributed take-ordered (each task keeps
    its own top k); the rank is then numbered over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("rank", *cols)

"""Per-event session behaviour facts.

Each clean request becomes one fact with its position in the session, running
search and cart-add counters, time since the previous and the first event,
the next page, and the session's mean response time, enriched with the
user's gender and age.

Hot sessions
------------
A crawler session can hold a large share of all requests, and a window
partitioned by session alone would sort all of them in one task. The
sequence is therefore computed in two levels that are exact:

1. Rows are partitioned by (session, time bucket) and numbered, counted and
   compared with their neighbours inside the bucket.
2. A small summary with one row per (session, bucket) carries, in bucket
   order, the counts before each bucket, the last time of the previous
   bucket, the first page of the next bucket, the session start and the
   session's response-time totals. It is joined back on (session, bucket),
   which is already how the rows are partitioned.

Duplicate suppression needs no cross-bucket step: a row is dropped only when
it repeats the previous row's page in the same second, and rows of one
second always share a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import unmatched_key

FACT_COLUMNS = ["session_id", "event_id", "log_user_id", "user_id", "gender", "age",
                "current_state", "search_count", "cart_item_count", "page_depth",
                "last_action_elapsed", "next_state", "event_time", "avg_response_time",
                "session_duration", "search_keyword", "product_id"]

DEFAULT_BUCKET_SECONDS = 3600


def _order():
    # Session order is event time, then event id; request time only makes the
    # choice among exact re-sends deterministic.
    return [F.col("event_time"), F.col("event_id"), F.col("request_time")]


def sequence_events(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Number and count the events of each session (see module notes).

    Input columns: session_id, event_id, event_time, endpoint, request_time,
    plus any others, which are carried through. Output adds page_depth,
    search_count, cart_item_count, last_action_elapsed, next_state,
    session_duration, avg_response_time, and drops repeated rows.
    """
    sec = F.floor(F.unix_micros("event_time") / F.lit(1_000_000))
    rows = (events.withColumn("_sec", sec)
            .withColumn("_bucket", F.floor(F.col("_sec") / F.lit(bucket_seconds)))
            .withColumn("_is_search", F.col("endpoint").startswith("/search").cast("int"))
            .withColumn("_is_cart", (F.col("endpoint") == "/cart/add").cast("int")))
    local = Window.partitionBy("session_id", "_bucket").orderBy(*_order())
    kept = (rows.withColumn("_prev_ep", F.lag("endpoint").over(local))
            .withColumn("_prev_sec", F.lag("_sec").over(local))
            .filter(F.col("_prev_sec").isNull()
                    | (F.col("_prev_ep") != F.col("endpoint"))
                    | (F.col("_prev_sec") != F.col("_sec")))
            .drop("_prev_ep", "_prev_sec"))
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = (kept.withColumn("_depth", F.row_number().over(local))
            .withColumn("_search", F.sum("_is_search").over(running))
            .withColumn("_cart", F.sum("_is_cart").over(running))
            .withColumn("_prev_sec", F.lag("_sec").over(local))
            .withColumn("_next_ep", F.lead("endpoint").over(local)))

    summary = (kept.groupBy("session_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_is_search").alias("_s"), F.sum("_is_cart").alias("_c"),
        F.min("_sec").alias("_first_sec"), F.max("_sec").alias("_last_sec"),
        F.min_by("endpoint", F.struct(*_order())).alias("_first_ep"),
        F.sum(F.col("request_time").cast("decimal(20,6)")).alias("_rt_sum"),
        F.count("request_time").alias("_rt_n")))
    by_bucket = Window.partitionBy("session_id").orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("session_id")
    summary = summary.select(
        "session_id", "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_depth_off"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_search_off"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_cart_off"),
        F.lag("_last_sec").over(by_bucket).alias("_prev_bucket_sec"),
        F.lead("_first_ep").over(by_bucket).alias("_next_bucket_ep"),
        F.min("_first_sec").over(whole).alias("_start_sec"),
        (F.sum("_rt_sum").over(whole) / F.sum("_rt_n").over(whole)).alias("_rt_avg"))

    j = kept.join(summary, ["session_id", "_bucket"])
    prev_sec = F.coalesce(F.col("_prev_sec"), F.col("_prev_bucket_sec"), F.col("_sec"))
    out = (j.withColumn("page_depth", (F.col("_depth_off") + F.col("_depth")).cast("bigint"))
           .withColumn("search_count", (F.col("_search_off") + F.col("_search")).cast("bigint"))
           .withColumn("cart_item_count", (F.col("_cart_off") + F.col("_cart")).cast("bigint"))
           .withColumn("last_action_elapsed", (F.col("_sec") - prev_sec).cast("double"))
           .withColumn("next_state", F.coalesce(F.col("_next_ep"), F.col("_next_bucket_ep")))
           .withColumn("session_duration", (F.col("_sec") - F.col("_start_sec")).cast("double"))
           .withColumn("avg_response_time", F.round(F.col("_rt_avg"), 3).cast("double")))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def enrich(facts: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """User is the row's own, else the session's; gender and age from the user dimension.

    Rows without a user would all hash to one join partition, so their join
    key is replaced by one of many short values that cannot match any user id.
    """
    with_session = facts.join(sessions, "session_id", "left")
    user = F.coalesce(F.col("log_user_id"), F.col("session_user_id"))
    keyed = (with_session.withColumn("user_id", user)
             .withColumn("_ukey", F.coalesce(F.col("user_id"), unmatched_key())))
    dims = users.select(F.col("user_id").alias("_ukey"), "gender", "age")
    return keyed.join(dims, "_ukey", "left").drop("_ukey", "session_user_id")


def behaviour_facts(clean_events: DataFrame, sessions: DataFrame, users: DataFrame,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    extra_columns: list[str] | None = None) -> DataFrame:
    """The behaviour fact from clean events (with event ids) and the two dimensions.

    ``extra_columns`` of the clean events (such as ``query_params``) are carried along.
    """
    extra = list(extra_columns or [])
    ev = clean_events.select("session_id", "event_id", F.col("user_id").alias("log_user_id"),
                             "endpoint", "event_time", "request_time", "search_keyword",
                             "product_id", *extra)
    seq = sequence_events(ev, bucket_seconds).withColumnRenamed("endpoint", "current_state")
    return enrich(seq, sessions, users).select(*FACT_COLUMNS, *extra)


def session_state_rollup(facts: DataFrame) -> DataFrame:
    """Per session: largest counters and depth, last and first event time, rows."""
    return facts.groupBy("session_id").agg(
        F.max("search_count").alias("search_count"),
        F.max("cart_item_count").alias("cart_item_count"),
        F.max("page_depth").alias("page_depth"),
        F.max("event_time").alias("last_event_time"),
        F.min("event_time").alias("session_start_time"),
        F.count(F.lit(1)).alias("events"))


def traffic_by_gender(facts: DataFrame) -> DataFrame:
    """Facts per known (non-blank) gender."""
    return (facts.filter(F.col("gender").isNotNull() & (F.trim("gender") != ""))
            .groupBy("gender").agg(F.count(F.lit(1)).alias("events")))

"""Visits: parts of a session without a long pause.

Sessions can hold a large share of all events, so visits are numbered in two
levels, like the events themselves (see ``sessions``): inside buckets of an hour,
and over a small summary with one row per session and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 1800
BUCKET_SECONDS = 3600


def session_visits(facts: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit: session_id, visit_no, started_at, ended_at, events, landing_page, exit_page.

    A visit starts with a session and after every pause of more than ``pause_seconds``.
    """
    def pause(before: str, after: str):
        return (F.unix_micros(after) - F.unix_micros(before) > pause_seconds * 1_000_000).cast("bigint")

    bucket = F.floor(F.unix_micros("event_time") / (BUCKET_SECONDS * 1_000_000))
    order = Window.partitionBy("session_id", "bucket").orderBy("event_time", "event_id")
    rows = facts.select("session_id", "event_id", "event_time", "current_state", bucket.alias("bucket"))
    rows = rows.withColumn("before", F.lag("event_time").over(order))
    rows = rows.withColumn("inner", F.sum(F.coalesce(pause("before", "event_time"), F.lit(0))).over(order))
    buckets = rows.groupBy("session_id", "bucket").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.max("inner").alias("starts"))
    by_bucket = Window.partitionBy("session_id").orderBy("bucket")
    buckets = buckets.withColumn("last_before", F.lag("last").over(by_bucket))
    buckets = buckets.withColumn("opens", F.coalesce(pause("last_before", "first"), F.lit(1)))
    earlier = F.coalesce(F.sum(F.col("starts") + F.col("opens")).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = buckets.select("session_id", "bucket", (earlier + F.col("opens")).alias("offset"))
    numbered = rows.join(offsets, ["session_id", "bucket"]).withColumn("visit_no", (F.col("offset") + F.col("inner")).cast("int"))
    place = F.struct("event_time", "event_id")
    return numbered.groupBy("session_id", "visit_no").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.min_by("current_state", place).alias("landing_page"), F.max_by("current_state", place).alias("exit_page"))


def with_sales(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``order_lines`` and ``sales``, the orders that the session placed during the visit."""
    placed = orders.select(F.col("session_id").alias("of"), F.date_trunc("second", "order_time").alias("at"), (F.col("price") * F.col("quantity")).alias("amount"))
    during = (F.col("session_id") == F.col("of")) & F.col("at").between(F.col("started_at"), F.col("ended_at"))
    sold = placed.join(visits.select("session_id", "visit_no", "started_at", "ended_at"), during).groupBy("session_id", "visit_no").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("amount").alias("sales"))
    return visits.join(sold, ["session_id", "visit_no"], "left").withColumns({
        "order_lines": F.coalesce("order_lines", F.lit(0)), "sales": F.coalesce("sales", F.lit(0)).cast("decimal(20,2)")})

"""What the web log and the database change streams recorded of the same actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import micros_to_ts, millis_to_ts

# The page of the log that goes with each kind of action.
ENDPOINTS = {"/cart/add": "cart_add", "/checkout": "checkout", "/add_review": "review", "/search": "search"}


def _actions(rows: DataFrame, kind: Column, time: Column, way: str) -> DataFrame:
    return rows.select(kind.alias("kind"), F.trim("session_id").alias("session_id"), F.date_trunc("second", time).alias("second"), F.lit(way).alias("way")).filter(
        "kind is not null and session_id <> '' and second is not null")


def captured_actions(events: DataFrame, carts: DataFrame, orders: DataFrame, reviews: DataFrame, searches: DataFrame) -> DataFrame:
    """Each action once, with whether the log and the database have it: kind, session_id, second, in_log, in_database.

    An action is a kind, a session and a second. ``events`` are clean log events, the others change streams.
    """
    def created(changes: DataFrame) -> DataFrame:
        return changes.filter((F.col("op") == "c") & F.col("after").isNotNull()).select("after.*")

    pages = F.create_map(*[F.lit(x) for pair in ENDPOINTS.items() for x in pair])
    both = _actions(events, F.try_element_at(pages, F.col("endpoint")), F.col("event_time"), "log")
    for rows, kind, time in (
            (created(carts).filter(F.col("event_type") == "ADDED"), "cart_add", millis_to_ts("event_time")),
            (created(orders), "checkout", micros_to_ts("order_time")),
            (created(reviews), "review", micros_to_ts("review_time")),
            (created(searches), "search", millis_to_ts("searched_at"))):
        both = both.union(_actions(rows, F.lit(kind), time, "database"))
    return both.groupBy("kind", "session_id", "second").agg(
        F.max(F.col("way") == "log").alias("in_log"), F.max(F.col("way") == "database").alias("in_database"))


def capture_audit(actions: DataFrame) -> DataFrame:
    """Actions per kind and day that both ways have, only the log, or only the database."""
    return actions.groupBy("kind", F.to_date("second").alias("day")).agg(
        F.count_if(F.col("in_log") & F.col("in_database")).alias("in_both"),
        F.count_if(~F.col("in_database")).alias("log_only"), F.count_if(~F.col("in_log")).alias("database_only"))


def missing_actions(actions: DataFrame) -> DataFrame:
    """The actions that one way lacks, and which."""
    return actions.filter(~F.col("in_log") | ~F.col("in_database")).select(
        "kind", "session_id", "second", F.when(F.col("in_log"), "database").otherwise("log").alias("missing_in"))

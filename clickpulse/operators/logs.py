"""Access-log cleaning: typing, conforming and validating raw request rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import (
    blank_to_null, parse_event_time, query_value, union_double_or_zero, union_int, union_text,
)

CLEAN_COLUMNS = ["session_id", "event_time", "user_id", "endpoint", "method", "status",
                 "body_bytes", "request_time", "query_params", "search_keyword", "product_id",
                 "http_referer", "remote_addr", "host"]

# Raw fields hashed into an event id, in table order (request and upstream times
# are left out so a re-sent request keeps its id).
FINGERPRINT_FIELDS = ["timestamp", "remote_addr", "request", "status", "body_bytes_sent",
                      "http_referer", "session_id", "user_id", "endpoint", "method",
                      "query_params", "product_id", "host"]
UNION_FIELDS = {"status", "body_bytes_sent"}


def event_fingerprint(raw: DataFrame | None = None):
    """Column: lowercase hex SHA-256 of the raw request fields joined by ``|``.

    Union fields contribute their number, else their text; NULL is ''.
    """
    parts = []
    for name in FINGERPRINT_FIELDS:
        c = union_text(name) if name in UNION_FIELDS else F.col(name)
        parts.append(F.coalesce(c, F.lit("")))
    return F.sha2(F.concat_ws("|", *parts), 256)


def conform_access_log(raw: DataFrame, with_event_id: bool = False) -> DataFrame:
    """Typed request rows, before validation (all rows kept)."""
    cols = [
        F.trim("session_id").alias("session_id"),
        parse_event_time("timestamp").alias("event_time"),
        blank_to_null("user_id").alias("user_id"),
        "endpoint", "method",
        union_int("status").alias("status"),
        union_int("body_bytes_sent").alias("body_bytes"),
        union_double_or_zero("request_time").alias("request_time"),
        "query_params",
        F.when(F.col("endpoint") == "/search", query_value("query_params", "query"))
        .alias("search_keyword"),
        blank_to_null("product_id").alias("product_id"),
        "http_referer", "remote_addr", "host",
    ]
    if with_event_id:
        cols.append(event_fingerprint().alias("event_id"))
    return raw.select(*cols)


def valid_events(conformed: DataFrame) -> DataFrame:
    """Rows with a non-blank session, an endpoint and a parsed time."""
    return conformed.filter((F.col("session_id") != "") & F.col("endpoint").isNotNull()
                            & F.col("event_time").isNotNull())


def clean_access_log(raw: DataFrame, with_event_id: bool = False) -> DataFrame:
    """Clean, typed request events (repeated rows kept)."""
    out = valid_events(conform_access_log(raw, with_event_id))
    return out.select(*CLEAN_COLUMNS, *(["event_id"] if with_event_id else []))


def rejected_events(raw: DataFrame) -> DataFrame:
    """The rows that ``clean_access_log`` leaves out, as they came, with the first test that each fails."""
    has_session = F.coalesce(F.trim("session_id") != "", F.lit(False))
    reason = (F.when(~has_session, "session").when(F.col("endpoint").isNull(), "endpoint")
              .when(parse_event_time("timestamp").isNull(), "time"))
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def validation_counts(raw: DataFrame) -> DataFrame:
    """Rows surviving each successive test, in one pass over the log."""
    has_session = F.col("session_id").isNotNull()
    non_blank = has_session & (F.trim("session_id") != "")
    has_endpoint = non_blank & F.col("endpoint").isNotNull()
    has_time = has_endpoint & parse_event_time("timestamp").isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(has_session).alias("with_session"),
        F.count_if(non_blank).alias("non_blank_session"),
        F.count_if(has_endpoint).alias("with_endpoint"),
        F.count_if(has_time).alias("with_time"),
    )

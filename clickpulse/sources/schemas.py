"""Declared schemas of the shop's lake tables.

Every reader passes one of these, so no job depends on schema inference and
column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INT_UNION = _struct(("member0", S), ("member1", I))
DOUBLE_UNION = _struct(("member0", S), ("member1", D))

# Web server access log; four numeric fields arrive as Avro unions.
ACCESS_LOG = _struct(
    ("timestamp", S), ("remote_addr", S), ("request", S), ("status", INT_UNION),
    ("body_bytes_sent", INT_UNION), ("http_referer", S), ("session_id", S), ("user_id", S),
    ("request_time", DOUBLE_UNION), ("upstream_response_time", DOUBLE_UNION),
    ("endpoint", S), ("method", S), ("query_params", S), ("product_id", S), ("host", S),
)

LOG_LINES = _struct(("file_name", S), ("line_no", L), ("line", S))

PUSH_MESSAGES = _struct(("id", L), ("payload", S), ("received_at", T.TimestampType()))

TRIPS = _struct(
    ("key", S), ("fare_amount", D), ("pickup_datetime", S), ("pickup_longitude", D),
    ("pickup_latitude", D), ("dropoff_longitude", D), ("dropoff_latitude", D),
    ("passenger_count", L),
)

EMBEDDINGS = _struct(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I))

# Row images carried by each change stream.
ROW_IMAGES = {
    "cdc_users": _struct(("user_id", S), ("name", S), ("email", S), ("gender", S),
                         ("age", I), ("updated_at", L)),
    "cdc_users_logs": _struct(("history_id", L), ("user_id", S), ("event_type", S),
                              ("event_time", L)),
    "cdc_sessions": _struct(("session_id", S), ("user_id", S), ("created_at", L),
                            ("login_time", L), ("logout_time", L), ("last_active", L)),
    "cdc_products": _struct(("id", S), ("name", S), ("price", S), ("category", S)),
    "cdc_orders": _struct(("order_id", S), ("user_id", S), ("session_id", S),
                          ("product_id", S), ("price", S), ("quantity", I), ("order_time", L)),
    "cdc_cart_logs": _struct(("log_id", L), ("cart_id", L), ("session_id", S), ("user_id", S),
                             ("product_id", S), ("old_quantity", I), ("new_quantity", I),
                             ("price", S), ("event_type", S), ("event_time", L)),
    "cdc_reviews": _struct(("review_id", S), ("user_id", S), ("session_id", S),
                           ("product_id", S), ("rating", I), ("review_time", L)),
    "cdc_search_logs": _struct(("log_id", L), ("session_id", S), ("search_query", S),
                               ("searched_at", L)),
}

SHOP_PAGES = _struct(("page_id", L), ("url", S), ("html", S))

CHANGE_TABLES = tuple(ROW_IMAGES)


def change_envelope(table: str) -> T.StructType:
    """The change-event envelope: arrival offset, key, row images, op, change time."""
    image = ROW_IMAGES[table]
    return _struct(("kafka_offset", L), ("msg_key", S), ("before", image), ("after", image),
                   ("op", S), ("ts_ms", L))


def landed_envelope(table: str) -> T.StructType:
    """Change event as landed in the JSON lake: row images, op and change time
    (offset and key are broker metadata)."""
    image = ROW_IMAGES[table]
    return _struct(("before", image), ("after", image), ("op", S), ("ts_ms", L))


TABLE_SCHEMAS = {
    "access_log": ACCESS_LOG,
    "log_lines": LOG_LINES,
    "push_messages": PUSH_MESSAGES,
    "trips": TRIPS,
    "embeddings": EMBEDDINGS,
    "shop_pages": SHOP_PAGES,
    **{t: change_envelope(t) for t in CHANGE_TABLES},
}

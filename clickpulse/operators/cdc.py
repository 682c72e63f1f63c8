"""Change streams to current tables, dimensions and flat change rows.

A change stream is append-only: each row carries the row images before and
after a change, the operation (c create, r snapshot read, u update, d delete)
and the change time. Repeated deliveries are identical rows; a tombstone
(op NULL) follows each delete. The current version of a key is the change
with the largest ``ts_ms``, ties broken by the largest arrival offset.

All "latest version" work is one ``groupBy(key).agg(max_by(...))``: a hash
aggregate with a map-side partial step, so a hot key costs one partial row
per map task instead of one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import micros_to_ts, millis_to_ts, money



def _version() -> Column:
    """Order of change versions: change time, then arrival offset."""
    return F.struct(F.col("ts_ms"), F.col("kafka_offset"))


def latest_by_key(changes: DataFrame, key: Column | str = "msg_key",
                  keep_deletes: bool = False) -> DataFrame:
    """Current image of every key: the newest change (by ts_ms, then offset).

    Returns the after-image fields, plus ``op``. A key whose newest change is
    a delete has no row unless ``keep_deletes``. Tombstones are ignored.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    latest = (changes.filter(F.col("op").isNotNull())
              .groupBy(key_col.alias("_key"))
              .agg(F.max_by(F.struct("op", "after"), _version()).alias("_v")))
    if not keep_deletes:
        latest = latest.filter(F.col("_v.op") != "d")
    return latest.select("_v.after.*", F.col("_v.op").alias("op"))


def snapshot(changes: DataFrame) -> DataFrame:
    """The current table behind a change stream: one after image per live key."""
    return latest_by_key(changes).drop("op")


def after_images_once(changes: DataFrame, id_col: str) -> DataFrame:
    """After images of an append-only log table, each logged row once.

    Log tables (cart, search and user history, reviews) only ever create rows,
    so repeated deliveries are the only copies; ``id_col`` names the row id.
    """
    rows = changes.filter(F.col("op").isNotNull() & F.col("after").isNotNull()).select("after.*")
    return rows.dropDuplicates([id_col])


def users_snapshot(changes: DataFrame) -> DataFrame:
    """Current users, deletes applied."""
    return snapshot(changes)


def users_dim(changes: DataFrame) -> DataFrame:
    """Valid user dimension for enrichment, keeping deleted users.

    Candidates are creates, reads and updates with a non-empty id, gender
    exactly M or F and age 1 to 120; the newest candidate per user wins.
    """
    a = F.col("after")
    cand = changes.filter(
        F.col("op").isin("c", "u", "r") & (F.length(a.user_id) > 0)
        & a.gender.isin("M", "F") & a.age.between(1, 120))
    return (cand.groupBy(a.user_id.alias("user_id"))
            .agg(F.max_by(F.struct(a.gender.alias("gender"), a.age.alias("age")), _version()).alias("v"))
            .select("user_id", "v.gender", "v.age"))


def sessions_dim(changes: DataFrame) -> DataFrame:
    """Session to user map from creates, reads and updates; the newest change wins."""
    a = F.col("after")
    cand = changes.filter(F.col("op").isin("c", "u", "r") & (F.length(a.session_id) > 0))
    return (cand.groupBy(a.session_id.alias("session_id"))
            .agg(F.max_by(a.user_id, _version()).alias("session_user_id")))


def current_orders(changes: DataFrame) -> DataFrame:
    """Current order lines with money as decimal(10,2) and order time as a timestamp."""
    o = snapshot(changes)
    return o.select("order_id", "user_id", "session_id", "product_id",
                    money("price").alias("price"), "quantity",
                    micros_to_ts("order_time").alias("order_time"))


def current_products(changes: DataFrame) -> DataFrame:
    """Current product catalog."""
    p = snapshot(changes)
    return p.select("id", "name", money("price").alias("price"), "category")


def current_sessions(changes: DataFrame) -> DataFrame:
    """Current sessions (deletes applied) with all times as timestamps."""
    s = snapshot(changes)
    return s.select("session_id", "user_id",
                    *[micros_to_ts(c).alias(c) for c in
                      ("created_at", "login_time", "logout_time", "last_active")])


def order_amounts(orders: DataFrame) -> DataFrame:
    """Adds ``amount = price * quantity`` as an exact decimal."""
    return orders.withColumn("amount", F.col("price") * F.col("quantity"))


def cart_events(changes: DataFrame) -> DataFrame:
    """Cart history once per log_id, event time as a timestamp."""
    return (after_images_once(changes, "log_id")
            .withColumn("event_time", millis_to_ts("event_time")))


def user_history(changes: DataFrame) -> DataFrame:
    """User created/deleted history once per history_id."""
    return (after_images_once(changes, "history_id")
            .withColumn("event_time", millis_to_ts("event_time")))


def reviews(changes: DataFrame) -> DataFrame:
    """Reviews once per review_id."""
    return (after_images_once(changes, "review_id")
            .withColumn("review_time", micros_to_ts("review_time")))


def search_logs(changes: DataFrame) -> DataFrame:
    """Database search log once per log_id."""
    return (after_images_once(changes, "log_id")
            .withColumn("searched_at", millis_to_ts("searched_at")))


def change_rows(changes: DataFrame, prefer: str = "before") -> DataFrame:
    """Flat change rows as a live dashboard ingests them.

    Each field comes from the preferred image when that image is present,
    else from the other (the dashboard prefers ``before``). Adds
    ``operation_type``, ``is_deleted`` and a minute-grain time. Works on
    streams as well as tables: it is a pure projection.
    """
    first, second = ("before", "after") if prefer == "before" else ("after", "before")
    rows = changes.filter(F.col("op").isNotNull())
    img = F.when(F.col(first).isNotNull(), F.col(first)).otherwise(F.col(second))
    return rows.select(img.alias("img"), "op")


def order_change_rows(changes: DataFrame, prefer: str = "before") -> DataFrame:
    """Order change rows with typed money and time, operation and delete flag."""
    r = change_rows(changes, prefer)
    t = micros_to_ts(F.col("img.order_time"))
    return r.select(
        F.col("img.order_id").alias("order_id"), F.col("img.user_id").alias("user_id"),
        F.col("img.session_id").alias("session_id"), F.col("img.product_id").alias("product_id"),
        money(F.col("img.price")).alias("price"), F.col("img.quantity").alias("quantity"),
        t.alias("order_time"), F.col("op").alias("operation_type"),
        (F.col("op") == "d").alias("is_deleted"),
        F.date_trunc("minute", t).alias("minute_time"))


def order_change_view(changes: DataFrame) -> DataFrame:
    """One row per order change with an after image: after fields, price as a
    double, order time cut to the second, and the change time."""
    a = F.col("after")
    return (changes.filter(a.isNotNull())
            .select(a.order_id.alias("order_id"), a.user_id.alias("user_id"),
                    a.session_id.alias("session_id"), a.product_id.alias("product_id"),
                    a.price.try_cast("double").alias("price"), a.quantity.alias("quantity"),
                    F.timestamp_seconds(F.floor(a.order_time / F.lit(1000000))).alias("order_time"),
                    "ts_ms"))

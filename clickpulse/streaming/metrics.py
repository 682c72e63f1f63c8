"""Live tumbling-window metrics: requests per minute from the log stream, and
revenue and cart actions per hour from the order and cart change streams.

Windows are aggregated in update mode and upserted by window start, so the
table holds every window's final value even when the stream ends before the
watermark passes the last windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import micros_to_ts, millis_to_ts, money, parse_event_time
from clickpulse.sources.schemas import ACCESS_LOG, change_envelope
from clickpulse.streaming.sinks import read_table, upsert_batch

WATERMARK = "20 minutes"
WINDOW_KEYS = ["window_start"]


def minute_visits(raw_logs: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Requests per one-minute window of parsed event time."""
    t = raw_logs.select(parse_event_time("timestamp").alias("event_time")) \
        .filter(F.col("event_time").isNotNull())
    w = (t.withWatermark("event_time", watermark)
         .groupBy(F.window("event_time", "1 minute").alias("w"))
         .agg(F.count(F.lit(1)).alias("visits")))
    return w.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "visits")


def hourly_revenue_and_cart(order_changes: DataFrame, cart_changes: DataFrame,
                            watermark: str = WATERMARK) -> DataFrame:
    """Revenue of created orders and count of cart events per tumbling hour.

    Both change streams are projected to one shape and unioned, each with its own
    watermark, so that the slower stream holds back the common one and no row of
    it comes late; each order id and cart log id counts once within the watermark.
    """
    a = F.col("after")
    orders = (order_changes.filter(F.col("op").isin("c", "r") & a.isNotNull())
              .select(micros_to_ts(a.order_time).alias("t"), F.lit("order").alias("kind"),
                      a.order_id.alias("id"), (money(a.price) * a.quantity).alias("amount"))
              .filter(F.col("t").isNotNull()).withWatermark("t", watermark))
    carts = (cart_changes.filter(F.col("op").isNotNull() & a.isNotNull())
             .select(millis_to_ts(a.event_time).alias("t"), F.lit("cart").alias("kind"),
                     a.log_id.cast("string").alias("id"),
                     F.lit(None).cast("decimal(21,2)").alias("amount"))
             .filter(F.col("t").isNotNull()).withWatermark("t", watermark))
    both = orders.unionByName(carts).dropDuplicatesWithinWatermark(["kind", "id"])
    agg = both.groupBy(F.window("t", "1 hour").alias("w")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count_if(F.col("kind") == "cart").alias("cart_actions"))
    return agg.select(F.col("w.start").alias("window_start"), "revenue", "cart_actions")


def run_to_table(stream: DataFrame, table_root: str, checkpoint: str, keys: list[str],
                 available_now: bool = True, processing_time: str = "90 seconds"):
    """Start an update-mode aggregate stream upserting into ``table_root``."""
    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_batch(table_root, keys)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_minute_visits(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str,
                         files_per_trigger: int = 1):
    raw = (spark.readStream.schema(ACCESS_LOG).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(source_dir))
    return run_to_table(minute_visits(raw), table_root, checkpoint, WINDOW_KEYS)


def stream_hourly_revenue(spark: SparkSession, orders_dir: str, cart_dir: str, table_root: str,
                          checkpoint: str, files_per_trigger: int = 1):
    o = (spark.readStream.schema(change_envelope("cdc_orders"))
         .option("maxFilesPerTrigger", files_per_trigger).parquet(orders_dir))
    c = (spark.readStream.schema(change_envelope("cdc_cart_logs"))
         .option("maxFilesPerTrigger", files_per_trigger).parquet(cart_dir))
    return run_to_table(hourly_revenue_and_cart(o, c), table_root, checkpoint, WINDOW_KEYS)


def table(spark: SparkSession, table_root: str) -> DataFrame:
    return read_table(spark, table_root, WINDOW_KEYS)

"""Streams over small made-up change events and requests."""

import pandas as pd
from pyspark.sql import functions as F

from clickpulse.sources.schemas import change_envelope
from clickpulse.streaming import metrics

START = 1_752_000_000  # seconds


def test_the_slower_stream_loses_no_rows(spark, tmp_path):
    """Orders come in 2 files and cart events of the same hours in 8."""
    hours = range(48)
    order = "struct(cast(id as string) as order_id, '2.50' as price, 2 as quantity, (%d + id * 3600) * 1000000 as order_time)" % START
    cart = "struct(id as log_id, (%d + id * 3600) * 1000 as event_time)" % START
    for name, image, files, schema in (("orders", order, 2, change_envelope("cdc_orders")), ("carts", cart, 8, change_envelope("cdc_cart_logs"))):
        step = len(hours) // files
        for i in range(files):
            events = spark.range(i * step, (i + 1) * step, 1, 1).select(F.expr(image).alias("after"), F.lit("c").alias("op"))
            spark.read.schema(schema).json(events.toJSON()).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
    query = metrics.stream_hourly_revenue(spark, f"{tmp_path}/orders", f"{tmp_path}/carts", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    found = metrics.table(spark, f"{tmp_path}/table").agg(F.sum("revenue"), F.sum("cart_actions")).first()
    assert (float(found[0]), found[1]) == (240.0, 48)


class SessionState:
    """What the sequencer needs of a group's state, with a watermark that never passes a row."""

    exists, get = False, None

    def update(self, values):
        self.exists, self.get = True, values

    def getCurrentWatermarkMs(self):
        return 0

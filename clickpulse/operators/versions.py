"""A stored history of keyed rows, each version with its period of validity.

Every change starts a period that lasts until the key's next change; after a
delete the period has no row. Such empty periods are stored too, so that a late
change still finds where it ends. A batch of changes rewrites only the periods
that it adds, splits or shortens; the store keeps them as keyed changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import millis_to_ts
from clickpulse.streaming.sinks import read_table, upsert_batch

KEYS = ["msg_key", "ts_ms"]


def apply_changes(root: str, changes: DataFrame, batch_id: int) -> None:
    """Apply a batch of change events to the history at ``root``.

    Batches may come late, in any order and more than once. Of changes at the same
    time, the one that arrived last counts. A batch that ran under the same number
    is not applied again. Can be used with ``foreachBatch``.
    """
    new = (changes.filter(F.col("op").isNotNull() & F.col("ts_ms").isNotNull())
           .groupBy(*KEYS).agg(F.max_by(F.struct("kafka_offset", (F.col("op") == "d").alias("gone"), F.col("after").alias("row")), "kafka_offset").alias("c"))
           .select(*KEYS, "c.*", F.lit(None).cast("bigint").alias("until"), F.lit(True).alias("is_new")))
    stored = read_table(changes.sparkSession, root, KEYS)
    points = new
    if stored is not None:
        points = new.unionByName(stored.join(new.select("msg_key").distinct(), "msg_key", "left_semi").withColumn("is_new", F.lit(False)))
    # Of the stored and the new change of one time the later arrival stays; the stored one if they are the same.
    best = Window.partitionBy(*KEYS).orderBy(F.desc("kafka_offset"), "is_new")
    following = F.lead("ts_ms").over(Window.partitionBy("msg_key").orderBy("ts_ms"))
    periods = points.withColumn("n", F.row_number().over(best)).filter("n = 1").withColumn("next", following)
    changed = periods.filter(F.col("is_new") | ~F.col("next").eqNullSafe(F.col("until")))
    upsert_batch(root, KEYS)(changed.select(*KEYS, "kafka_offset", "gone", "row", F.col("next").alias("until")), batch_id)


def versions(spark: SparkSession, root: str, key: str) -> DataFrame:
    """One row per version: the key, the other fields, ``valid_from`` and ``valid_to`` (NULL while it stands)."""
    rows = read_table(spark, root, KEYS).filter(~F.col("gone"))
    fields = [f"row.{name}" for name in rows.schema["row"].dataType.names if name != key]
    return rows.select(F.col("msg_key").alias(key), *fields, millis_to_ts("ts_ms").alias("valid_from"), millis_to_ts("until").alias("valid_to"))

"""Access-log messages of a topic, decoded and cleaned, with the broken ones kept aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.logs import clean_access_log
from clickpulse.sources.avro_rows import decode_rows
from clickpulse.sources.schemas import ACCESS_LOG

BROKEN = "broken"


def _landed(messages: DataFrame, schemas: dict[int, dict]) -> DataFrame:
    rows = decode_rows(messages, schemas).withColumn(BROKEN, F.col("fault").isNotNull())
    return rows.withColumn("value", F.when(F.col(BROKEN), F.col("value")))  # the bytes of sound messages are not kept


def land_messages(messages: DataFrame, schemas: dict[int, dict], folder: str, checkpoint: str | None = None):
    """Decode messages into a table at ``folder``, in one part for rows and one for broken messages.

    A stream needs a ``checkpoint``; its query is returned. It takes what has arrived
    and ends, and goes on from there when it is started again.
    """
    rows = _landed(messages, schemas)
    if not messages.isStreaming:
        return rows.write.partitionBy(BROKEN).parquet(folder)
    return rows.writeStream.partitionBy(BROKEN).format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(folder)


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, typed request events out of the decoded messages."""
    return clean_access_log(spark.read.parquet(folder).where(~F.col(BROKEN).cast("boolean")).select(*ACCESS_LOG.names))


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that could not be decoded, with their bytes and the reason."""
    return spark.read.parquet(folder).where(F.col(BROKEN).cast("boolean")).select("value", "fault")

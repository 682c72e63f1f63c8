"""Rebuild access-log records from raw multi-line log files.

A line starting with ``{`` opens a record; the following lines, up to the
next opener, continue it and are joined without separators (so a value
broken over two lines is mended). Blank lines are ignored.

Finding each line's opener is a running maximum in line order. To keep a
very large file from landing in one task, line numbers are cut into chunks:
the running maximum is taken inside (file, chunk), and a small per-chunk
table supplies the last opener of all earlier chunks of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_FIELDS = ["timestamp", "remote_addr", "request", "status", "body_bytes_sent", "http_referer",
              "session_id", "user_id", "request_time", "upstream_response_time", "endpoint",
              "method", "query_params", "product_id", "host"]
CHUNK_LINES = 1 << 16


def assemble_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """(file_name, line_no of the opener, text) per record; lines before a file's
    first opener belong to no record and are dropped."""
    l = (lines.filter(F.trim("line") != "")
         .withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
         .withColumn("_open", F.when(F.col("line").startswith("{"), F.col("line_no"))))
    run = (Window.partitionBy("file_name", "_chunk").orderBy("line_no")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    l = l.withColumn("_local", F.max("_open").over(run))
    chunks = l.groupBy("file_name", "_chunk").agg(F.max("_open").alias("_last"))
    before = (Window.partitionBy("file_name").orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("file_name", "_chunk", F.max("_last").over(before).alias("_prev"))
    l = l.join(chunks, ["file_name", "_chunk"]).withColumn(
        "_start", F.coalesce("_local", "_prev")).filter(F.col("_start").isNotNull())
    rec = (l.groupBy("file_name", F.col("_start").alias("line_no"))
           .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts")))
    return rec.select("file_name", "line_no",
                      F.array_join(F.transform("_parts", lambda p: p["line"]), "").alias("text"))


def parse_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split assembled records into typed log rows and a quarantine of the rest.

    A record is good when its text is a JSON object holding all 15 log fields.
    """
    m = F.from_json("text", T.MapType(T.StringType(), T.StringType()))
    tagged = records.withColumn("_m", m).withColumn(
        "_ok", F.col("_m").isNotNull()
        & F.forall(F.array(*[F.lit(f) for f in LOG_FIELDS]),
                   lambda k: F.array_contains(F.map_keys("_m"), k)))
    good = tagged.filter(F.col("_ok"))

    def v(k: str):
        return F.col("_m").getItem(k)

    t = F.try_to_timestamp(v("timestamp"), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    typed = good.select(
        "file_name", "line_no",
        F.date_format(t, "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        v("session_id").alias("session_id"), v("user_id").alias("user_id"),
        v("endpoint").alias("endpoint"), v("method").alias("method"),
        v("status").try_cast("int").alias("status"),
        v("body_bytes_sent").try_cast("int").alias("body_bytes_sent"),
        v("request_time").try_cast("double").alias("request_time"),
        v("upstream_response_time").try_cast("double").alias("upstream_response_time"),
        v("query_params").alias("query_params"), v("product_id").alias("product_id"),
        v("host").alias("host"))
    quarantine = tagged.filter(~F.col("_ok")).select("file_name", "line_no", "text")
    return typed, quarantine

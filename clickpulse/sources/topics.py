"""Message topics: publishing rows as registry-framed Avro and bounded replays.

A topic record has the columns a Kafka source delivers: ``topic``,
``partition``, ``offset``, ``timestamp``, ``key`` and ``value`` (binary). The
value is framed the way schema-registry clients expect: one zero byte, the
schema id as a 4-byte big-endian integer, then the Avro binary encoding of the
row. Records go to a Kafka cluster when servers are given (the Kafka package
must be on the classpath), or otherwise to a Parquet folder with the same
columns, partitioned by topic partition, which replays read with partition
pruning.
"""

from __future__ import annotations

import json
import struct

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AVRO_TYPES = {
    T.StringType: "string", T.LongType: "long", T.IntegerType: "int", T.ShortType: "int",
    T.ByteType: "int", T.DoubleType: "double", T.FloatType: "double", T.BooleanType: "boolean",
}


def avro_schema(schema: T.StructType, name: str = "Record") -> dict:
    """Avro record schema of a flat Spark schema; every field nullable, timestamps
    as ``timestamp-micros`` longs, dates as ``date`` ints."""
    fields = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.TimestampType) or isinstance(t, T.TimestampNTZType):
            avro = {"type": "long", "logicalType": "timestamp-micros"}
        elif isinstance(t, T.DateType):
            avro = {"type": "int", "logicalType": "date"}
        elif type(t) in _AVRO_TYPES:
            avro = _AVRO_TYPES[type(t)]
        else:
            raise TypeError(f"no Avro mapping for {f.name}: {t.simpleString()}")
        fields.append({"name": f.name, "type": ["null", avro], "default": None})
    return {"type": "record", "name": name, "fields": fields}


def _value_encoder():
    """A self-contained Avro value encoder (pickled by value into the tasks)."""
    import struct as st

    def zigzag(n: int) -> bytes:
        z = (n << 1) ^ (n >> 63)
        out = bytearray()
        while z & ~0x7F:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        out.append(z)
        return bytes(out)

    def encode_value(kind: str, v) -> bytes:
        if kind == "string":
            b = str(v).encode("utf-8")
            return zigzag(len(b)) + b
        if kind in ("long", "int"):
            return zigzag(int(v))
        if kind == "double":
            return st.pack("<d", float(v))
        if kind == "boolean":
            return b"\x01" if v else b"\x00"
        raise TypeError(kind)

    return encode_value


def _kinds(schema: T.StructType) -> list[tuple[str, str]]:
    out = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            out.append((f.name, "micros"))
        elif isinstance(t, T.DateType):
            out.append((f.name, "days"))
        else:
            out.append((f.name, _AVRO_TYPES[type(t)]))
    return out


def _prepare(df: DataFrame) -> DataFrame:
    """Timestamps and dates as epoch numbers, so the encoder only sees plain values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def frame_avro(df: DataFrame, value_cols: list[str], schema_id: int, out: str = "value") -> DataFrame:
    """Adds ``out``: the registry-framed Avro encoding of ``value_cols``.

    Encoding runs per Arrow batch in the executors (NULLs stay NULLs, unlike a
    pandas round trip); Spark keeps the rows' partitioning, so the work spreads
    like any narrow transformation.
    """
    import pyarrow as pa

    kinds = [(n, "long" if k == "micros" else "int" if k == "days" else k)
             for n, k in _kinds(df.select(*value_cols).schema)]
    header = b"\x00" + struct.pack(">i", schema_id)
    prepared = _prepare(df)
    names = prepared.columns
    positions = [names.index(n) for n, _ in kinds]
    encode_value = _value_encoder()

    def encode(batches):
        import pyarrow as pa

        for batch in batches:
            cols = [batch.column(i).to_pylist() for i in positions]
            values = []
            for r in range(batch.num_rows):
                buf = bytearray(header)
                for (_, kind), col in zip(kinds, cols):
                    v = col[r]
                    buf += b"\x00" if v is None else b"\x02" + encode_value(kind, v)
                values.append(bytes(buf))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(batch.num_columns)] + [pa.array(values, pa.binary())],
                names=names + [out])

    encoded = prepared.mapInArrow(encode, T.StructType(list(prepared.schema.fields)
                                                       + [T.StructField(out, T.BinaryType())]))
    restore = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            restore.append(F.timestamp_micros(F.col(f.name)).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            restore.append(F.date_from_unix_date(F.col(f.name)).alias(f.name))
        else:
            restore.append(F.col(f.name))
    return encoded.select(*restore, out)


def topic_records(df: DataFrame, topic: str, key_col: str, time_col: str, value_cols: list[str],
                  schema_id: int, partitions: int, bucket_seconds: int = 3600) -> DataFrame:
    """Rows as topic records: partition from a hash of the key, offsets 0, 1, ...
    per partition in (time, key, value) order.

    Offsets come from per-(partition, time bucket) counts, a small table, plus
    a rank inside each bucket, so even a partition holding a hot key's rows is
    ranked by many tasks rather than sorted whole in one.
    """
    framed = frame_avro(df.select(*dict.fromkeys([key_col, time_col, *value_cols])), value_cols, schema_id)
    part = F.pmod(F.xxhash64(F.col(key_col)), F.lit(partitions)).cast("int")
    bucket = F.coalesce(F.floor(F.unix_micros(F.col(time_col).cast("timestamp"))
                                / F.lit(bucket_seconds * 1_000_000)), F.lit(-1)).cast("long")
    rows = framed.withColumn("partition", part).withColumn("_b", bucket)
    counts = rows.groupBy("partition", "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("partition").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("partition", "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("partition", "_b").orderBy(time_col, key_col, "value")
    ranked = rows.withColumn("_local", F.row_number().over(local)).join(offsets, ["partition", "_b"])
    return ranked.select(
        F.lit(topic).alias("topic"), "partition",
        (F.col("_off") + F.col("_local") - 1).cast("long").alias("offset"),
        F.col(time_col).cast("timestamp").alias("timestamp"),
        F.encode(F.col(key_col).cast("string"), "UTF-8").alias("key"), "value")


def publish(records: DataFrame, path: str | None = None, servers: str | None = None) -> None:
    """Send topic records to Kafka (``servers``) or append them to a topic folder."""
    if servers:
        (records.select("topic", "partition", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).save())
        return
    records.write.mode("append").partitionBy("topic", "partition").parquet(path)


def replay(spark: SparkSession, ranges: dict[int, tuple[int, int]], topic: str,
           path: str | None = None, servers: str | None = None) -> DataFrame:
    """Records of ``topic`` with start <= offset <= end (both inclusive) in each
    listed partition; partitions not listed give nothing."""
    if servers:
        start = json.dumps({topic: {str(p): s for p, (s, _) in ranges.items()}})
        end = json.dumps({topic: {str(p): e + 1 for p, (_, e) in ranges.items()}})
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("assign", json.dumps({topic: [int(p) for p in ranges]}))
                .option("startingOffsets", start).option("endingOffsets", end).load()
                .select("topic", "partition", "offset", "timestamp", "key", "value"))
    if not ranges:
        return spark.read.parquet(path).limit(0)
    cond = None
    for p, (s, e) in ranges.items():
        c = (F.col("partition") == p) & F.col("offset").between(s, e)
        cond = c if cond is None else cond | c
    return (spark.read.parquet(path).filter(F.col("topic") == topic).filter(cond)
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def frame_schema_id(value: str = "value") -> F.Column:
    """Schema id from a registry frame's bytes 2-5."""
    return F.conv(F.hex(F.substring(F.col(value), 2, 4)), 16, 10).cast("int")


def replay_all(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Every stored record of ``topic``."""
    return (spark.read.parquet(path).filter(F.col("topic") == topic)
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def stored_ranges(spark: SparkSession, path: str, topic: str) -> dict[int, tuple[int, int]]:
    """First and last stored offset of each partition (one small row per partition)."""
    rows = (spark.read.parquet(path).filter(F.col("topic") == topic).groupBy("partition")
            .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect())
    return {r["partition"]: (r["lo"], r["hi"]) for r in rows}

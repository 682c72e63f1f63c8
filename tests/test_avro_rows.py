"""Framed messages are decoded by the schema that they name; broken ones come with a reason."""

from pyspark.sql import types as T

from clickpulse.sources.avro_rows import decode_rows, union_record
from clickpulse.sources.topics import frame_avro

SCHEMA = "id string, n long, x double, ok boolean"
# Made up for the test: NULL and empty text, other scripts, extremes.
ROWS = [("a", 2**62, -0.5, True), ("", -(2**63), 1e300, False), (None, None, None, None), ("ünï 中", 0, 0.0, True)]


def test_frames_round_trip_by_schema_id(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    short = rows.select("id", "n")
    messages = frame_avro(rows, rows.columns, 1).select("value").union(frame_avro(short, short.columns, 2).select("value"))
    found = decode_rows(messages, {1: union_record(rows.schema), 2: union_record(short.schema)}).collect()
    assert [tuple(r)[2:] for r in found] == ROWS + [(i, n, None, None) for i, n, _, _ in ROWS]
    assert all(r.fault is None for r in found)


def test_unions_and_broken_messages(spark):
    schema = {"fields": [{"name": "status", "type": ["null", "string", "int"]}]}
    head = bytes([0, 0, 0, 0, 9])
    good = [head + b"\x00", head + b"\x02\x02-", head + b"\x04\x90\x03"]
    bad = [b"", b"\x01", head[:3], head, bytes([0, 0, 0, 0, 8, 0]), head + b"\x08", head + b"\x02\x09-", head + b"\x02\xff", head + b"\x00\x00", head + b"\x02\x02\xff"]
    messages = spark.createDataFrame([(bytearray(m),) for m in good + bad] + [(None,)], T.StructType([T.StructField("value", T.BinaryType())]))
    found = decode_rows(messages.coalesce(1), {9: schema}).collect()
    assert [r.status and tuple(r.status) for r in found[:3]] == [None, ("-", None), (None, 200)]
    assert [r.fault is None for r in found] == [True] * 3 + [False] * 11
    assert [bytes(r.value) for r in found[:-1]] == good + bad

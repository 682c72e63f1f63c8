"""Registry-framed Avro records round-trip exactly; replays honour inclusive bounds."""

import datetime as dt
import struct

from clickpulse.sources.topics import avro_schema, frame_avro, publish, replay, stored_ranges, topic_records

SCHEMA = "id string, n long, k int, x double, ok boolean, at timestamp, note string"


def _read_long(buf, i):
    shift = z = 0
    while True:
        b = buf[i]
        i += 1
        z |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            break
    return (z >> 1) ^ -(z & 1), i


def _decode(buf, fields):
    assert buf[0] == 0
    schema_id = struct.unpack(">i", buf[1:5])[0]
    i, out = 5, []
    for f in fields:
        branch, i = _read_long(buf, i)
        if branch == 0:
            out.append(None)
            continue
        t = f["type"][1]
        t = t["type"] if isinstance(t, dict) else t
        if t == "string":
            n, i = _read_long(buf, i)
            out.append(buf[i:i + n].decode("utf-8"))
            i += n
        elif t in ("long", "int"):
            v, i = _read_long(buf, i)
            out.append(v)
        elif t == "double":
            out.append(struct.unpack("<d", buf[i:i + 8])[0])
            i += 8
        elif t == "boolean":
            out.append(buf[i] == 1)
            i += 1
    assert i == len(buf)
    return schema_id, out


def _rows():
    base = dt.datetime(2025, 7, 1, 12, 0, 0)
    # made-up rows for the test, with NULLs, extremes, non-ASCII text and repeats
    return [
        ("a", 0, 0, 0.0, True, base, "plain"),
        ("a", -1, -1, -2.5, False, base, "repeat key"),
        ("b", 2 ** 62, 2 ** 31 - 1, 1e300, None, base + dt.timedelta(hours=3), "ünïcødé ✓"),
        ("c", -(2 ** 63), -(2 ** 31), None, True, None, None),
        ("d", None, None, float("inf"), False, base - dt.timedelta(days=400), ""),
        ("d", None, None, float("inf"), False, base - dt.timedelta(days=400), ""),
    ]


def test_avro_frames_round_trip(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    cols = df.columns
    fields = avro_schema(df.schema)["fields"]
    framed = frame_avro(df, cols, schema_id=77).collect()
    assert len(framed) == len(_rows())
    for r in framed:
        schema_id, values = _decode(bytes(r["value"]), fields)
        assert schema_id == 77
        expected = [r[c] for c in cols]
        at = expected[cols.index("at")]
        expected[cols.index("at")] = None if at is None else int(
            (at.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
            / dt.timedelta(microseconds=1))
        assert values == expected


def test_offsets_are_contiguous_and_replay_is_inclusive(spark, tmp_path):
    df = spark.createDataFrame(_rows() * 5, SCHEMA)
    records = topic_records(df, "t", "id", "at", df.columns, 5, partitions=3, bucket_seconds=60)
    path = str(tmp_path / "topic")
    publish(records, path)
    ranges = stored_ranges(spark, path, "t")
    stored = spark.read.parquet(path).collect()
    assert len(stored) == 30
    for p, (lo, hi) in ranges.items():
        offs = sorted(r["offset"] for r in stored if r["partition"] == p)
        assert offs == list(range(lo, hi + 1)) and lo == 0
    p, (lo, hi) = next((p, r) for p, r in ranges.items() if r[1] >= 2)
    got = replay(spark, {p: (1, 2)}, "t", path=path).collect()
    assert sorted(r["offset"] for r in got) == [1, 2]
    assert all(r["partition"] == p for r in got)
    assert replay(spark, {p: (hi + 1, hi + 5)}, "t", path=path).count() == 0

"""Rows out of registry-framed Avro messages.

A message is a zero byte, the id of its schema as four bytes, and the row in
Avro's binary form. Each field is a union of null and one or more types; a union
of several types becomes a struct with one member per type, of which one is set.
Spark decodes messages batch by batch, on tables and on streams alike.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_BYTES = 5
SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}


def union_record(schema: T.StructType, name: str = "Record") -> dict:
    """The Avro schema of rows whose fields are plain or structs of union members."""
    avro = {t.simpleString(): n for n, t in SPARK_TYPES.items()}
    kinds = [[m.dataType for m in f.dataType] if isinstance(f.dataType, T.StructType) else [f.dataType] for f in schema]
    return {"type": "record", "name": name, "fields": [
        {"name": f.name, "type": ["null", *(avro[k.simpleString()] for k in own)]} for f, own in zip(schema, kinds, strict=True)]}


def _spark_type(union: list[str]) -> T.DataType:
    members = [SPARK_TYPES[kind] for kind in union if kind != "null"]
    return members[0] if len(members) == 1 else T.StructType([T.StructField(f"member{i}", m) for i, m in enumerate(members)])


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return (value >> 1) ^ -(value & 1), at
        shift += 7


def _text(data: bytes, at: int) -> tuple[str, int]:
    size, at = _varint(data, at)
    if size < 0 or at + size > len(data):
        raise ValueError("text reaches over the end")
    return data[at : at + size].decode(), at + size


READERS: dict[str, Callable[[bytes, int], tuple]] = {
    "null": lambda data, at: (None, at), "string": _text, "int": _varint, "long": _varint,
    "double": lambda data, at: (struct.unpack_from("<d", data, at)[0], at + 8),
    "boolean": lambda data, at: (data[at] != 0, at + 1),
}


def _row_reader(schema: dict) -> Callable[[bytes], dict]:
    """A function from a message to its row; it raises an error if the bytes don't hold one."""
    fields = []
    for field in schema["fields"]:
        members = [kind for kind in field["type"] if kind != "null"]
        names = [None if kind == "null" or len(members) == 1 else f"member{members.index(kind)}" for kind in field["type"]]
        fields.append((field["name"], [(READERS[kind], name) for kind, name in zip(field["type"], names, strict=True)]))

    def read(data: bytes) -> dict:
        row, at = {}, HEADER_BYTES
        for name, branches in fields:
            branch, at = _varint(data, at)
            if not 0 <= branch < len(branches):
                raise ValueError(f"{name} has no type {branch}")
            reader, member = branches[branch]
            value, at = reader(data, at)
            row[name] = value if member is None else {member: value}
        if at != len(data):
            raise ValueError("bytes are left over")
        return row

    return read


def decode_rows(messages: DataFrame, schemas: dict[int, dict], value_column: str = "value") -> DataFrame:
    """One row per message: its bytes, the fields, and ``fault``, why it could not be decoded (else NULL).

    ``schemas`` maps the ids of a registry to schemas with the same fields; fields
    that the schema of a message lacks are NULL.
    """
    types = {f["name"]: _spark_type(f["type"]) for schema in schemas.values() for f in schema["fields"]}
    row_type = T.StructType([T.StructField(name, kind) for name, kind in types.items()])
    out = T.StructType([T.StructField("value", T.BinaryType()), T.StructField("fault", T.StringType()), T.StructField("row", row_type)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        readers, arrow = {i: _row_reader(s) for i, s in schemas.items()}, to_arrow_type(row_type)
        for batch in batches:
            faults, rows = [], []
            for data in batch.column(0).to_pylist():
                row = fault = None
                if not data or len(data) < HEADER_BYTES or data[0] != 0:
                    fault = "no frame"
                elif (reader := readers.get(int.from_bytes(data[1:HEADER_BYTES]))) is None:
                    fault = "unknown schema"
                else:
                    try:
                        row = reader(data)
                    except (ValueError, IndexError, struct.error) as error:
                        fault = f"bad row: {error}"
                faults.append(fault)
                rows.append(row)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(faults, pa.string()), pa.array(rows, arrow)], ["value", "fault", "row"])

    return messages.select(F.col(value_column).alias("value")).mapInArrow(run, out).select("value", "fault", "row.*")

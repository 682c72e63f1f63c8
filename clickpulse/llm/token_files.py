"""Token files: the ids of a corpus in document order, packed by an adaptive range coder.

A file set is a Parquet folder, so it lies in any store that Spark reaches and a
lost task leaves nothing behind. A row is a block of at most ``BLOCK_IDS`` ids
that decodes alone:

    part, block     place of the block: parts, and blocks in them, are in id order
    start           ids of the part before this block
    docs            of each document in it: number in the part, id, ids before, ids here, ids in all
    n_ids, crc32    size and checksum of the ids as little-endian 32-bit integers
    payload         the coded ids

Every document ends with the end id, so an empty or null text has one id. Rows
with the same document id are documents of their own. Null ids come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.pretokens import tokenizer_encoder
from clickpulse.llm.range_coder import decode_blocks, encode_blocks

BLOCK_IDS = 4_096
BATCH_IDS = 6_000_000  # ids coded side by side in one task
DOC = pa.struct([("number", pa.int64()), ("id", pa.int64()), ("before", pa.int64()), ("here", pa.int32()), ("all", pa.int64())])
BLOCK = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("docs", pa.list_(DOC)),
                   ("n_ids", pa.int32()), ("crc32", pa.int64()), ("payload", pa.binary())])
BLOCK_DDL = ("part int, block int, start bigint, docs array<struct<number: bigint, id: bigint, before: bigint, here: int, all: bigint>>, "
             "n_ids int, crc32 bigint, payload binary")


def _blocks(documents: Iterator[tuple[int | None, np.ndarray]]) -> Iterator[tuple[list[dict], np.ndarray]]:
    """Fill blocks with whole documents; only documents longer than a block are cut."""
    docs: list[dict] = []
    held: list[np.ndarray] = []
    size = 0
    for number, (doc_id, ids) in enumerate(documents):
        for before in range(0, len(ids), BLOCK_IDS):
            piece = ids[before : before + BLOCK_IDS]
            if size + len(piece) > BLOCK_IDS:
                yield docs, np.concatenate(held)
                docs, held, size = [], [], 0
            docs.append({"number": number, "id": doc_id, "before": before, "here": len(piece), "all": len(ids)})
            held.append(piece)
            size += len(piece)
    if docs:
        yield docs, np.concatenate(held)


def write_token_files(documents: DataFrame, path: str, vocabulary: bytes, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all documents with a ``tokenizers`` file and write them, in id order, to a new folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(vocabulary, False)
        end = np.array([end_id], np.uint32)
        part, start, number = TaskContext.get().partitionId(), 0, 0

        def rows() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                texts = batch.column(1).to_pylist()
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    yield doc_id, np.concatenate((ids, end))

        def coded(held: list[tuple[list[dict], np.ndarray]]) -> pa.RecordBatch:
            nonlocal start, number
            out = []
            for (docs, ids), payload in zip(held, encode_blocks([ids for _, ids in held]), strict=True):
                out.append({"part": part, "block": number, "start": start, "docs": docs, "n_ids": len(ids),
                            "crc32": zlib.crc32(ids.astype("<u4").tobytes()), "payload": payload})
                start, number = start + len(ids), number + 1
            return pa.RecordBatch.from_pylist(out, BLOCK)

        held, size = [], 0
        for block in _blocks(rows()):
            held.append(block)
            size += len(block[1])
            if size >= BATCH_IDS:
                yield coded(held)
                held, size = [], 0
        if held:
            yield coded(held)

    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, BLOCK_DDL).write.parquet(path)


def _decoded(blocks: DataFrame) -> DataFrame:
    """The documents' pieces: place, checksum, and the ids where a document lies in several blocks."""
    schema = pa.schema([("part", pa.int32()), ("number", pa.int64()), ("id", pa.int64()), ("start", pa.int64()),
                        ("before", pa.int64()), ("all", pa.int64()), ("crc32", pa.int64()), ("ids", pa.binary())])

    def decode(rows: list[dict]) -> pa.RecordBatch:
        out = []
        for row, ids in zip(rows, decode_blocks([r["payload"] for r in rows], [r["n_ids"] for r in rows]), strict=True):
            raw = ids.astype("<u4").tobytes()
            if zlib.crc32(raw) != row["crc32"]:
                raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
            at = 0
            for doc in row["docs"]:
                piece = raw[4 * at : 4 * (at + doc["here"])]
                whole = doc["here"] == doc["all"]
                out.append({"part": row["part"], "number": doc["number"], "id": doc["id"], "start": row["start"] + at - doc["before"],
                            "before": doc["before"], "all": doc["all"], "crc32": zlib.crc32(piece) if whole else None,
                            "ids": None if whole else piece})
                at += doc["here"]
        return pa.RecordBatch.from_pylist(out, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                held.append(row)
                size += row["n_ids"]
                if size >= BATCH_IDS:
                    yield decode(held)
                    held, size = [], 0
        if held:
            yield decode(held)

    return blocks.mapInArrow(run, "part int, number bigint, id bigint, start bigint, before bigint, all bigint, crc32 bigint, ids binary")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a file set: per document its id, ``start`` among all ids, ``n_tokens`` and ``ids_crc32``.

    Blocks are checked against their checksums. The only table that is broadcast
    has one row per part.
    """
    blocks = spark.read.schema(BLOCK_DDL).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts = parts.select("part", before.alias("offset"))
    # A document within one block brings its checksum, one in several blocks the ids of each.
    whole = _decoded(blocks).groupBy("part", "number", "id", "start", "all").agg(
        F.coalesce(F.max("crc32"), F.crc32(F.expr("listagg(ids) within group (order by before)"))).alias("crc32"))
    return whole.join(F.broadcast(parts), "part").select(
        F.col("id").alias("doc_id"), (F.col("start") + F.col("offset")).alias("start"),
        F.col("all").alias("n_tokens"), F.col("crc32").alias("ids_crc32"))

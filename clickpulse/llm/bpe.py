"""Byte-level BPE encoding and decoding of documents of any length.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.
Both neighbours list the pre-token borders they see in their overlap; from the
first border that both list, they agree on all that follows, so the text is cut
there and the pieces are encoded in parallel. Only borders between a word and
white space count, because a text that ends there has the same last token. Where
an overlap has no such border, the two chunks stay one piece.

Null texts are empty and give no ids. Rows with the same id are encoded each for
itself; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNUSED = "<|unused|>"
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
SLICE_IDS = 250_000
CHUNK_SCHEMA = "id bigint, key bigint, copies bigint, chunk int, begin int, text string, head array<int>, tail array<int>"


def _ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """The encoding, kept by each Python worker for its later tasks.

    It has one special token, which is never allowed and so stays ordinary text. With none,
    tiktoken's search for special tokens matches at every character.
    """
    table = _ranks(ranks)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={UNUSED: max(table.values()) + 1})


@lru_cache(2)
def _strings(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ids, one after another, and where those of each id begin (with the end last)."""
    table = {rank: token for token, rank in _ranks(ranks).items()}
    strings = [table.get(i, b"") for i in range(max(table) + 1)]
    return np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)])


def decoded_bytes(ids: np.ndarray, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of these ids, one after another, and where those of each begin (with the end last)."""
    data, begins = _strings(ranks)
    sizes = begins[ids + 1] - begins[ids]
    ends = np.append(0, np.cumsum(sizes))
    parts = [np.zeros(0, np.uint8)]
    for start in range(0, len(ids), SLICE_IDS):
        part = slice(start, start + SLICE_IDS)
        at = np.repeat(begins[ids[part]] - ends[:-1][part], sizes[part]) + np.arange(ends[start], ends[min(start + SLICE_IDS, len(ids))])
        parts.append(data[at])
    return np.concatenate(parts), ends


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _encode(pieces: DataFrame, ranks: bytes, pattern: str) -> DataFrame:
    """Replace the last column, a text, by its ids."""
    kept = pieces.columns[:-1]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema[:-1]) + ", tokens array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks, pattern)
        for batch in batches:
            ids = [encoding.encode_to_numpy(x or "", disallowed_special=()) for x in batch.column(len(kept)).to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], tokens], [*kept, "tokens"])

    return pieces.mapInArrow(run, schema)


def _overlapping_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"]
                for chunk, begin in enumerate(range(0, len(text), size)):
                    begin = max(0, begin - overlap)
                    part = text[begin : (chunk + 1) * size + overlap]
                    yield pa.RecordBatch.from_pylist([row | {"chunk": chunk, "begin": begin, "text": part}], schema)

    schema = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("copies", pa.int64()), ("chunk", pa.int32()),
                        ("begin", pa.int32()), ("text", pa.string())])
    return texts.mapInArrow(run, "id bigint, key bigint, copies bigint, chunk int, begin int, text string")


def _borders(chunks: DataFrame, size: int, overlap: int, pattern: str) -> DataFrame:
    """Add the pre-token borders that a chunk sees in its overlaps with the chunk before and after."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in batches:
            heads, tails = [], []
            for begin, chunk, text in zip(*(batch.column(c).to_pylist() for c in ("begin", "chunk", "text")), strict=True):
                seen = [m.start() for m in split.finditer(text)]
                seen = [begin + i for i in seen if 0 < i < len(text) - 3 and text[i].isspace() and not text[i - 1].isspace()]
                core = chunk * size
                heads.append([i for i in seen if i < core + overlap])
                tails.append([i for i in seen if i >= core + size - overlap])
            arrays = [pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, "head", "tail"])

    return chunks.mapInArrow(run, CHUNK_SCHEMA)


def stitched_pieces(texts: DataFrame, size: int, overlap: int, pattern: str) -> DataFrame:
    """Cut long texts into pieces whose ids, one after another, are the text's.

    ``texts`` has id, key, copies and text; a piece has id, key, copies, piece
    and text. All rows of a text pass one window, which holds no more than the
    text itself.
    """
    chunks = _overlapping_chunks(texts, size, overlap).repartition("id", "key", "chunk")
    row = Window.partitionBy("id", "key").orderBy("chunk")
    met = _borders(chunks, size, overlap, pattern).withColumn(
        "join", F.array_min(F.array_intersect("head", F.lag("tail").over(row))))
    start = F.coalesce("join", F.col("chunk") * size)
    end = F.coalesce(F.lead("join").over(row), (F.col("chunk") + 1) * size)
    parts = met.select(
        "id", "key", "copies", "chunk",
        F.sum(F.when(F.col("join").isNull(), 0).otherwise(1)).over(row).alias("piece"),
        F.col("text").substr(start - F.col("begin") + 1, end - start).alias("text"))
    return parts.groupBy("id", "key", "copies", "piece").agg(
        F.expr("listagg(text) within group (order by chunk)").alias("text"))


def encode_documents(documents: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id",
                     text_column: str = "text", chunk_chars: int = CHUNK_CHARS,
                     overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """One row per document: its id and ``tokens``, the ids of its whole text without special tokens."""
    if chunk_chars <= 2 * overlap_chars:
        raise ValueError("a chunk must be longer than two overlaps")
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    short = _encode(texts.where(~is_long), ranks, pattern)
    long = texts.where(is_long).groupBy("id", "text").agg(F.count("*").alias("copies"))
    long = long.select("id", F.xxhash64("text").alias("key"), "copies", "text")
    pieces = stitched_pieces(long, chunk_chars, overlap_chars, pattern).repartition("id", "key", "piece")
    whole = _encode(pieces, ranks, pattern).groupBy("id", "key", "copies").agg(
        F.array_sort(F.collect_list(F.struct("piece", "tokens"))).alias("pieces"))
    whole = whole.select("id", F.flatten("pieces.tokens").alias("tokens"),
                         F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
    return short.unionByName(whole).withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``: the raw bytes of the ids in ``tokens``, one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < len(batch):
                offsets = batch.column("tokens").offsets.to_numpy()
                end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_IDS, "right")) - 1)
                part = batch.slice(start, end - start)
                data, ends = decoded_bytes(part.column("tokens").flatten().to_numpy(), ranks)
                texts = pa.Array.from_buffers(pa.binary(), end - start, [
                    None, pa.py_buffer(ends[offsets[start : end + 1] - offsets[start]].astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*batch.schema.names, "decoded"])
                start = end

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def ids_digest(tokens: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(tokens.cast("array<string>"), ",").cast("binary"), 256)

"""Packing of documents into training sequences of several context sizes.

Each document is routed to the smallest context size that holds it; what is
longer than the largest one fills sequences of its own. Every size is packed
from its longest document down. A gap takes the longest document of this or a
shorter size that fits, and the last bit of it a cut of a shorter one, so every
sequence is full. Only the end of a batch is spread over ever smaller powers of
two. Sequences are grouped into steps of equal token counts.

A task packs the documents it reads, in batches of about ``BATCH_IDS`` ids, so
nothing is shuffled and no key can be hot. Null texts are empty documents, which
still have their end id; rows with the same id are documents of their own.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.pretokens import tokenizer_encoder

CONTEXTS = (4_096, 2_048, 1_024, 512)
STEP_TOKENS = 65_536
BATCH_IDS = 4_000_000
PIECE_DDL = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
             "offset bigint, context int, step bigint, tokens array<int>")

Piece = tuple[int, int, int]  # length, document, start in it


def _power_below(size: int) -> int:
    return 1 << (size.bit_length() - 1)


def _split_end(pieces: list[Piece]) -> Iterator[tuple[int, list[Piece]]]:
    """Spread the pieces over sequences that are powers of two, from large to small."""
    left = sum(length for length, _, _ in pieces)
    pieces = pieces[::-1]
    while left:
        room = size = _power_below(left)
        own = []
        while room:
            length, doc, start = pieces.pop()
            used = min(length, room)
            own.append((used, doc, start))
            if used < length:
                pieces.append((length - used, doc, start + used))
            room -= used
        yield size, own
        left -= size


def pack_lengths(lengths: Iterable[int], contexts: tuple[int, ...] = CONTEXTS) -> Iterator[tuple[int, list[Piece]]]:
    """Pack documents of these lengths; yields each sequence's size and pieces in order."""
    largest = max(contexts)
    waiting: dict[int, list[Piece]] = {size: [] for size in sorted(contexts)}
    for doc, length in enumerate(lengths):
        whole = length - length % largest
        for start in range(0, whole, largest):
            yield largest, [(largest, doc, start)]
        if length > whole:
            waiting[next(s for s in waiting if s >= length - whole)].append((length - whole, doc, whole))
    for pieces in waiting.values():
        pieces.sort()
    for size in sorted(contexts, reverse=True):
        shorter = [s for s in sorted(contexts, reverse=True) if s <= size]
        while waiting[size]:
            own = [waiting[size].pop()]
            gap = size - own[0][0]
            while gap and any(waiting[s] for s in shorter):
                fits = [(waiting[s][at - 1], s, at - 1) for s in shorter if (at := bisect_right(waiting[s], (gap, largest**4, 0)))]
                if fits:
                    piece, tier, at = max(fits)
                    del waiting[tier][at]
                else:
                    tier = min(s for s in shorter if waiting[s])
                    length, doc, start = waiting[tier].pop(0)
                    piece = (gap, doc, start)
                    insort(waiting[next(s for s in waiting if s >= length - gap)], (length - gap, doc, start + gap))
                own.append(piece)
                gap -= piece[0]
            if gap:
                yield from _split_end(own)
            else:
                yield size, own


def pack_documents(documents: DataFrame, vocabulary: bytes, end_id: int = 2, id_column: str = "doc_id",
                   text_column: str = "text", with_tokens: bool = True) -> DataFrame:
    """Encode every document, end it with ``end_id`` and pack all ids. One row per piece.

    ``start`` is the piece's place in its document and ``offset`` the one in its
    sequence, whose size is ``context``. ``tokens`` are the piece's ids, or null
    without ``with_tokens``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer_encoder(vocabulary, True), np.array([end_id], np.uint32)
        part = TaskContext.get().partitionId()
        sequences = tokens_done = 0

        def packed(docs: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
            nonlocal sequences, tokens_done
            out: dict[str, list] = {name: [] for name in names}
            for size, pieces in sorted(pack_lengths(len(ids) for _, ids in docs), key=lambda s: -s[0]):
                offset = 0
                for length, doc, start in pieces:
                    doc_id, ids = docs[doc]
                    own = ids[start : start + length]
                    row = (doc_id, start, length, zlib.crc32(own.astype("<u4").tobytes()), len(ids), (part << 36) + sequences,
                           offset, size, (part << 36) + tokens_done // STEP_TOKENS, own.astype(np.int32) if with_tokens else None)
                    for name, value in zip(names, row, strict=True):
                        out[name].append(value)
                    offset += length
                sequences, tokens_done = sequences + 1, tokens_done + size
            return pa.RecordBatch.from_pydict(out, schema)

        held, size = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()), strict=True):
                held.append((doc_id, np.concatenate((ids, end))))
                size += len(ids) + 1
                if size >= BATCH_IDS:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
                       + [("context", pa.int32()), ("step", pa.int64()), ("tokens", pa.list_(pa.int32()))])
    names = schema.names
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, PIECE_DDL)

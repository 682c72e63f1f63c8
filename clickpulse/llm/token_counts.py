"""Token counts without token lists.

Most words of a text are one token. ``whole_tokens`` proves once, on the Spark
driver, which strings of the vocabulary encode alone as one token; pre-tokens
among them count as one, and only the others are merged. Null texts have no
token; rows with the same id are counted each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm.pretokens import tokenizer_encoder

WORD_END = "</w>"


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-ins for bytes in byte-level vocabularies: a byte itself, or the next free character from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def whole_tokens(vocabulary: bytes) -> tuple[tuple[str, int], ...]:
    """The strings of the vocabulary that encode alone as one token, with its id."""
    tokenizer, alphabet = Tokenizer.from_buffer(vocabulary), _byte_alphabet()
    strings = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        if token.endswith(WORD_END) and all(c in alphabet for c in token.removesuffix(WORD_END)):
            raw = bytes(alphabet[c] for c in token.removesuffix(WORD_END))
            strings.append(raw.decode("utf-8", "replace"))
    strings = sorted({s for s in strings if s and "�" not in s})
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return tuple((s, e.ids[0]) for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1)


def count_tokens(documents: DataFrame, vocabulary: bytes, limit: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_bytes`` in UTF-8, ``n_tokens``, and ``over_limit`` if those are more than ``limit``."""
    known = whole_tokens(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(vocabulary, True, known)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            counts = pa.array(list(encoder.count(texts.to_pylist())), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(texts).cast(pa.int64()), counts], ["id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    counted = texts.mapInArrow(run, "id bigint, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

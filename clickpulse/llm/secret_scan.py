"""Secret scan that reads assignments.

Fixed patterns find assigned credentials, access keys and long hexadecimal
strings. Beside them, source and configuration syntax is read into pairs of a
name and a value: assignments, comparisons with a literal, entries of mappings and
elements of markup. Values are literals, also in several parts, or other names.
These are followed to their own values, before the pair or after it, and a literal
is scored by the names that it reaches: ``k = "..."`` marks the literal if
``db_password = k`` stands anywhere in the text.

A null text is empty. Rows are scanned each for itself, whatever their ids.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "named")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # a run of these characters is one match, so its length can be part of the pattern
MIN_ASSIGNED, MIN_ACCESS = 12, 18

# A type between a name and its value: words without digits, each with optional brackets, as in ``Optional[str] | None`` or ``&'static str``.
# Counts are bounded so that a long line without any value takes linear time.
SQUARE = r"""\[[^][\n"'=;]*+(?:\[[^][\n"'=;]*+\][^][\n"'=;]*+){0,8}+\]"""
ANGLE = r"""<[^<>\n"'=;]*+(?:<[^<>\n"'=;]*+>[^<>\n"'=;]*+){0,8}+>"""
TYPE_WORD = rf"""&?(?:'[a-z]++\x20)?[A-Za-z_][A-Za-z_.]*+(?:{SQUARE}|{ANGLE}){{0,3}}+[?!]?"""
TYPE = rf""":[\x20\t]*+{TYPE_WORD}(?:[\x20\t]*+\|[\x20\t]*+{TYPE_WORD}){{0,8}}+(?:[\x20\t]++=|=(?=[\x20\t]*+["']))(?![=>])"""
QUOTED = (r"""(?:\"""(?P<long_double>[\s\S]*?)\"""|'''(?P<long_single>[\s\S]*?)'''|"""
          r""""(?P<double>(?:[^"\\\n]++|\\.)*+)"|'(?P<single>(?:[^'\\\n]++|\\.)*+)')""")
COMPARED = r"""[=!]==?(?=[\x20\t]*+["'])"""
PAIR = re.compile(
    rf"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["']?[\x20\t]*+\]?[\x20\t]*+(?:{TYPE}|=>|:=|{COMPARED}|[=:])[\x20\t]*+"""
    rf"""(?:{QUOTED}|(?P<bare>[^\s"',;#]++))""", re.ASCII)
NEXT_PART = re.compile(rf"""[\x20\t]*+[+.]?[\x20\t]*+(?:\\?\n[\x20\t]*+)?[+.]?[\x20\t]*+{QUOTED}""")
ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.-]*+)(?:\s[^<>]*+)?>\s*+(?P<text>[^<>\s]++)\s*+</", re.ASCII)
IDENTIFIER = re.compile(r"\$?\{?([A-Za-z_][\w.]*)\}?", re.ASCII)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How much each part of a name says that its value is secret; a literal needs two points.
NAME_POINTS = {"password": 2, "passwd": 2, "pwd": 2, "passphrase": 2, "secret": 2, "token": 2, "apikey": 2, "credential": 2,
               "credentials": 2, "key": 1, "auth": 1, "private": 1, "access": 1, "api": 1, "client": 1, "db": 1, "pass": 1}
NEEDED_POINTS = 2
MIN_LITERAL = 8


def _looks_secret(literal: str) -> bool:
    """Long enough, in one word, and with both letters and digits."""
    return (len(literal) >= MIN_LITERAL and not re.search(r"\s|://|\$\{|<", literal)
            and any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal))


def _points(name: str) -> int:
    return sum(NAME_POINTS.get(part.lower(), 0) for part in NAME_PART.findall(name))


Value = tuple[str | None, list[tuple[int, int]]]


def _pairs(text: str) -> Iterator[tuple[int, str, Value]]:
    """Place, name and value of each pair; a value is the name that it may be, and the spans of its parts."""
    for pair in PAIR.finditer(text):
        kind = pair.lastgroup
        other = IDENTIFIER.fullmatch(pair[kind]) if kind == "bare" else None
        parts, end = [pair.span(kind)], pair.end()
        while kind != "bare" and (part := NEXT_PART.match(text, end)) and "+" in text[end : part.start(part.lastgroup)]:
            parts.append(part.span(part.lastgroup))
            end = part.end()
        yield pair.start(), pair["name"], (other and other[1], parts)
    for element in ELEMENT.finditer(text):
        yield element.start(), element["name"], (None, [element.span("text")])


def named_literals(text: str) -> set[tuple[int, int]]:
    """The literals that reach a sensitive name, directly or through other names."""
    values: dict[str, list[tuple[int, Value]]] = {}
    sensitive = []
    for place, name, value in _pairs(text):
        values.setdefault(name, []).append((place, value))
        if _points(name) >= NEEDED_POINTS:
            sensitive.append((place, value))
    found: set[tuple[int, int]] = set()
    for place, (other, parts) in sensitive:
        seen: set[str] = set()
        while other in values and other not in seen:  # what the name stood for there, or else what it gets later
            seen.add(other)
            given = values[other]
            place, (other, parts) = given[max(0, bisect_left(given, place, key=lambda x: x[0]) - 1)]
        if _looks_secret("".join(text[a:b] for a, b in parts)):
            found.update(span for span in parts if span[0] < span[1])
    return found


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """All spans as start, kind number and end, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(start, 3, end) for start, end in named_literals(text)]
    return sorted(spans)


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of kind, start and end in characters."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(text or "")]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["id", "spans"])

    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    found = texts.mapInArrow(run, "id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")
    return found.withColumnRenamed("id", id_column)


def spans_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(documents: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``mark``. Null texts stay null."""

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        out, done = [], 0
        for start, _, end in secret_spans(text):
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join([*out, text[done:]])

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array(map(clean, texts.to_pylist()), pa.string())

    return documents.withColumn(text_column, redacted(F.col(text_column)))

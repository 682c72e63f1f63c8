"""Repair of the turn structure of conversations at the lowest cost.

A sound conversation is an optional system turn and then user and assistant in
turn. Faulty ones are repaired by keeping, deleting or inserting turns or by
giving them another role. The cheapest repair is found by interval parsing: each
span of turns has a table of cells with the lowest (cost, audit), where the audit
lists the edits as letters.

The grammar is in Chomsky normal form. Its nonterminal (p, q) stands for the roles
that lead from state p to q of a sound conversation, and its rules are
(p, q) -> (p, r) (r, q). Every such phrase can be cut at any place, so one cut of
each span is enough, and tables are combined bottom-up over spans of doubling
length. So even a very long conversation is parsed in segments, by many tasks.

Turns are ordered by their number (nulls first), then by role and text. Null
roles and texts count as one space. An empty role is no role and has to be
replaced. Turns without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import materialize

SEGMENT_TURNS = 1_024
BATCH_BYTES = 8_000_000
BLANKS = " \t\n\x0b\x0c\r"

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# What the next role's initial leads to: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SOUND_ENDS = (0, 3)

Table = dict[tuple[int, int], tuple[int, str]]


def _put(table: Table, cell: tuple[int, int], cost: int, audit: str) -> None:
    if cell not in table or (cost, audit) < table[cell]:
        table[cell] = (cost, audit)


def combined(left: Table, right: Table) -> Table:
    """The table of two spans that follow each other."""
    table: Table = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                if (p, q) not in table or cost + more <= table[p, q][0]:
                    _put(table, (p, q), cost + more, audit + rest)
    return table


def _insertions() -> Table:
    """The cheapest inserted turns, none included, between any two states."""
    one: Table = {(p, p): (0, "") for p in range(4)}
    for (p, role), q in STEPS.items():
        if role in ROLES:
            _put(one, (p, q), INSERT, "I")
    return combined(combined(one, one), one)


INSERTIONS = _insertions()


@lru_cache(64)
def _turn(code: str) -> Table:
    """The table of one turn, with what may be inserted before it."""
    table: Table = {(p, p): (DELETE, "D") for p in range(4)}
    if code != "x":
        extra = TRUNCATED if code.isupper() else 0
        for (p, role), q in STEPS.items():
            if role == code.lower():
                _put(table, (p, q), extra, "K")
            elif role in ROLES:
                _put(table, (p, q), extra + REROLE, "R")
    return combined(INSERTIONS, table)


@lru_cache(50_000)
def _short(codes: str) -> Table:
    return _parsed([_turn(c) for c in codes])


def _parsed(spans: list[Table]) -> Table:
    while len(spans) > 1:
        pairs = [combined(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + spans[len(pairs) * 2 :]
    return spans[0]


def span_table(codes: str) -> Table:
    """The table of a span of turns, each given by its code."""
    return _parsed([_short(codes[i : i + 8]) for i in range(0, len(codes), 8)])


def cheapest(spans: list[Table]) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation, given the tables of its segments."""
    table = combined(_parsed(spans), INSERTIONS)
    return min(cell for (p, q), cell in table.items() if p == 0 and q in SOUND_ENDS)


def judged_turns(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns with their ``place`` from 1, first ``fault`` and ``code``.

    A code is the role's initial, in capitals if the text is cut off; ``x`` has to
    go and ``o`` is any other role. ``illegal`` marks a role that can't follow the
    one before, ``new_number`` a turn with another number than the one before.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    turns = conversations.select(F.col(id_column).cast("bigint").alias("id"), F.col("turn").cast("bigint").alias("turn"), text("role"), text("text")).repartition("id")
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    plain = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(plain)).otherwise(plain)
    pair = F.concat(F.lag(initial).over(order), initial)
    return turns.withColumn("fault", fault).select(
        "*", F.row_number().over(order).alias("place"), code.alias("code"), (~pair.isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_number"))


_CELLS = "array<struct<p:int,q:int,cost:bigint,audit:string>>"


def repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``judged_turns``: its faults, and cost and audit of the cheapest repair."""

    @F.arrow_udf(_CELLS)
    def parsed(codes: pa.Array) -> pa.Array:
        rows = [[{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in span_table(c).items()] for c in codes.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))

    @F.arrow_udf("struct<cost:bigint,audit:string>")
    def best(segments: pa.Array) -> pa.Array:
        tables = ([{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in cells} for cells in row] for row in segments.to_pylist())
        return pa.array([dict(zip(("cost", "audit"), cheapest(t), strict=True)) for t in tables], pa.struct([("cost", pa.int64()), ("audit", pa.string())]))

    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    segments = turns.groupBy("id", F.expr(f"(place - 1) div {SEGMENT_TURNS}").alias("segment")).agg(
        F.expr("listagg(code) within group (order by place)").alias("codes"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        count(F.col("new_number"), "numbers"), count(F.col("illegal"), "illegal"),
        *[count(F.col("fault") == name, name) for name in ("blank", "duplicate", "truncated")])
    whole = segments.withColumn("cells", parsed("codes")).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("segment", "cells"))).alias("segments"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")])
    return whole.withColumn("best", best("segments.cells")).select("id", "gaps", "blank", "duplicate", "truncated", "illegal", "best.cost", "best.audit")


def _streamed(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit, in place 0, and then its turns in order."""
    heads = audits.select("id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    return rows.select("id", "place", "role", "text").union(heads).repartition("id").sortWithinPartitions("id", "place")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of ``judged_turns`` after their cheapest repair: id, role and text.

    A conversation's turns follow each other in order. They stream through a task,
    which holds one batch of them at a time.
    """
    schema = pa.schema([("id", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int | None, str, str]] = []
        conversation, edits, state = None, iter(""), 0

        def put(role: str, text: str) -> None:
            nonlocal state
            rows.append((conversation, role, text))
            state = STEPS[state, role[0]]

        def put_next(text: str) -> None:
            put("assistant" if state == 2 else "user", text)

        def finish() -> None:
            for _ in edits:  # what is left are insertions after the last turn
                put_next("")

        def batch_of_rows() -> pa.RecordBatch:
            arrays = [pa.array([r[i] for r in rows], field.type) for i, field in enumerate(schema)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        size = 0
        for batch in batches:
            for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    finish()
                    conversation, edits, state = key, iter(text), 0
                    continue
                while (edit := next(edits)) == "I":
                    put_next("")
                if edit == "K":
                    put(role, text)
                elif edit == "R":
                    put_next(text)
                size += len(text)
                if size > BATCH_BYTES:
                    yield batch_of_rows()
                    size = 0
        finish()
        yield batch_of_rows()

    return _streamed(turns, audits).mapInArrow(run, "id bigint, role string, text string")


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for turns that follow each other as ``repaired_turns`` gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current, started = hashlib.sha256(), None, False
        done: list[tuple[int | None, str]] = []
        for batch in batches:
            for key, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if started and key != current:
                    done.append((current, digest.hexdigest()))
                    digest, started = hashlib.sha256(), False
                digest.update(f"{'\n' if started else ''}{role}:{text}".encode())
                current, started = key, True
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["id", "sha256"])
            done = []
        if started:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["id", "sha256"])

    return turns.mapInArrow(run, "id bigint, sha256 string")


def repair_report(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Per conversation: its faults, the cheapest repair and a digest of the repaired turns."""
    turns = judged_turns(conversations, id_column)
    found = materialize(repairs(turns))
    digests = turn_digests(repaired_turns(turns, found)).withColumnRenamed("id", "key")
    sha256 = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return found.join(digests, F.col("id").eqNullSafe(F.col("key")), "left").select(
        F.col("id").alias(id_column), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", sha256)

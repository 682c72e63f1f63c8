"""Nearest neighbours by inner product, found in balanced posting lists.

Vectors lie in the list of the nearest centre; those near a border also lie in the
lists beyond it. A query reads the lists whose centres are not much farther than
the nearest one. Centres are fitted on a sample of at most ``SAMPLE_VALUES``
numbers, but every vector is in the index, and scores are exact.

Lists are dealt into blocks of candidates: small lists share one, large ones have
several. Blocks with many queries are compared in several tasks. Equal vectors
are compared once, and of them only as many as could be in a result are carried.

Vectors that are null, empty or zero, or hold null or non-finite parts, take no
part, nor do those without an id. Vectors of different lengths aren't compared.
Rows that repeat an id and its vector count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.posting_lists import Index
from clickpulse.session import materialize

SAMPLE_VALUES = 2**22
LIST_ROWS = 256
MAX_LISTS = 4_096
BORDER = 1.01
RECALL = 0.97
BLOCK_ROWS = 8_192
SLICE_ROWS = 512


def _padded(vectors: list[bytes], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        values = np.frombuffer(vector)
        out[i, : len(values)] = values
    return out


def _packed(vectors: DataFrame) -> DataFrame:
    @F.arrow_udf("binary")
    def packed(values: pa.Array) -> pa.Array:
        return pa.array([np.array(v, np.float64).tobytes() for v in values.to_pylist()], pa.binary())

    return vectors.withColumn("vector", packed("vector"))


def _fitted(vectors: DataFrame, recall: float) -> tuple[Index, int] | None:
    """The index for these distinct vectors, and the length to which they are filled up with zeros."""
    squares = F.aggregate("values", F.lit(0.0), lambda s, x: s + x * x)
    rows, width, square = vectors.agg(F.count("*"), F.max(F.size("values")), F.max(squares)).first()
    if not rows:
        return None
    share = SAMPLE_VALUES / width / rows
    sample = vectors.select("vector") if share >= 1 else vectors.select("vector").sample(share, seed=3)
    points = _padded(sample.toArrow()["vector"].to_pylist(), width)
    lists = max(1, min(MAX_LISTS, rows // LIST_ROWS, len(points) // 16))
    return Index(points, square**0.5, lists, recall), width


def _postings(vectors: DataFrame, index: Index, width: int) -> DataFrame:
    """One row per vector and list that holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                met, inside = index.graph.within(index.stored(_padded(part.column(1).to_pylist(), width)), BORDER)
                row, at = np.nonzero(inside)
                home = met[row, at] == met.min(1)[row]
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(at.astype(np.int32)), pa.array(home)],
                                                 ["ids", "vector", "list", "home"])

    return vectors.select("ids", "vector").mapInArrow(run, "ids array<bigint>, vector binary, list int, home boolean")


def _blocks(sizes: np.ndarray, block_rows: int) -> np.ndarray:
    """Per list its first block and its number of blocks."""
    out, block, filled = [], 0, 0
    for size in sizes.tolist():
        parts = ceil(size / block_rows)
        if filled and filled + size > block_rows:
            block, filled = block + 1, 0
        out.append((block, max(1, parts)))
        filled += size
        if parts > 1:
            block, filled = block + parts, 0
    return np.array(out)


def _visits(queries: DataFrame, index: Index, width: int, homes: np.ndarray, blocks: np.ndarray, top: int) -> DataFrame:
    """One row per query and block that it has to read, with the lists that it reads there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                met, inside = index.graph.within(index.asked(_padded(part.column(1).to_pylist(), width)), index.ratio)
                inside[inside @ homes <= top] = True  # too few vectors nearby: read all lists
                rows = []
                for i, (key, vector) in enumerate(zip(*(c.to_pylist() for c in part.columns), strict=True)):
                    lists = np.flatnonzero(inside[i])
                    first, parts = blocks[lists].T
                    for block in np.unique(first).tolist():
                        own = lists[first == block].tolist()
                        rows += [(key, vector, block + more, own) for more in range(int(parts[first == block].max()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int32())), strict=True)],
                    ["query", "vector", "block", "lists"])

    return queries.mapInArrow(run, "query bigint, vector binary, block bigint, lists array<int>")


def best_matches(queries: np.ndarray, vectors: np.ndarray, readable: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and exact score of the best ``top`` pairs of each query, with ties, among the pairs that are readable."""
    scores = np.where(readable, queries @ vectors.T, -np.inf)
    if len(vectors) > top:
        least = np.partition(scores, len(vectors) - top, 1)[:, len(vectors) - top, None]
        readable = readable & ((scores >= least - 1e-9 * np.abs(least)) | np.isinf(least))
    query, vector = np.nonzero(readable)
    return query, vector, (queries[query] * vectors[vector]).sum(1)


def _compared(visits: DataFrame, placed: DataFrame, top: int, block_rows: int) -> DataFrame:
    parts = visits.groupBy("block").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts"))
    asked = visits.join(parts, "block").select(
        "block", F.pmod(F.xxhash64("query"), "parts").cast("int").alias("part"), "query", "vector", "lists", F.lit(None).cast("array<bigint>").alias("ids"))
    offered = placed.join(parts, "block").select(
        "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast("bigint").alias("query"), "vector",
        F.array("list").alias("lists"), "ids")
    schema = pa.schema([("query", pa.int64()), ("others", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        is_query = table["ids"].is_null().to_numpy()
        queries, candidates = table.filter(pa.array(is_query)), table.filter(pa.array(~is_query))
        out: tuple[list, list, list] = ([], [], [])
        # A vector that lies in several lists of the block is one candidate.
        ids, lists = candidates["ids"].to_pylist(), candidates["lists"].combine_chunks().flatten().to_numpy()
        _, first, same = np.unique([i[0] for i in ids], return_index=True, return_inverse=True)
        names, column = np.unique(lists, return_inverse=True)
        inside = np.zeros((len(first), len(names)), np.float32)
        inside[same, column] = 1
        stored = candidates["vector"].take(pa.array(first)).to_pylist()
        sizes = [np.array([len(v) for v in side], int) for side in (queries["vector"].to_pylist(), stored)]
        for size in np.intersect1d(*sizes).tolist():
            mine, theirs = (np.flatnonzero(s == size) for s in sizes)
            vectors = np.frombuffer(b"".join(stored[i] for i in theirs)).reshape(len(theirs), -1)
            their_ids = [ids[first[i]] for i in theirs]
            for start in range(0, len(mine), SLICE_ROWS):
                part = queries.take(pa.array(mine[start : start + SLICE_ROWS]))
                asking = np.frombuffer(b"".join(part["vector"].to_pylist())).reshape(len(part), -1)
                reads = np.array([np.isin(names, read) for read in part["lists"].to_pylist()], np.float32)
                best: dict[int, list[tuple[float, int]]] = {}
                for i, at, score in zip(*(x.tolist() for x in best_matches(asking, vectors, reads @ inside[theirs].T > 0, top + 1)), strict=True):
                    best.setdefault(i, []).extend((-score, other) for other in their_ids[at])
                for i, query in enumerate(part["query"].to_pylist()):
                    found = [x for x in sorted(best.get(i, [])) if x[1] != query][:top]
                    out[0].append(query)
                    out[1].append([other for _, other in found])
                    out[2].append([-score for score, _ in found])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema, strict=True)], schema=schema)

    # Comparing costs more than the bytes show, so the tasks must not be merged by size: their number is given.
    tasks = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return asked.union(offered).repartition(tasks, "block", "part").groupBy("block", "part").applyInArrow(
        run, "query bigint, others array<bigint>, scores array<double>")


def nearest_neighbours(vectors: DataFrame, is_query: Column, top: int = 20, recall: float = RECALL, id_column: str = "vec_id",
                       vector_column: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row that ``is_query`` selects, the other rows of the largest inner product: query_id, rank, vec_id and score."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
    order = Window.partitionBy("vector").orderBy("id")
    first = rows.dropDuplicates(["id", "vector"]).withColumn("n", F.row_number().over(order)).where(F.col("n") <= top + 1)
    distinct = first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    distinct = materialize(_packed(distinct.withColumn("values", F.col("vector"))))
    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if (fitted := _fitted(distinct, recall)) is None:
        return empty
    index, width = fitted
    postings = materialize(_postings(distinct, index, width))
    counts = postings.groupBy("list").agg(F.count("*").alias("n"), F.sum(F.when(F.col("home"), F.size("ids")).otherwise(0)).alias("home")).toArrow()
    sizes, homes = (np.zeros(len(index.graph.centres), np.int64) for _ in range(2))
    sizes[counts["list"].to_numpy()], homes[counts["list"].to_numpy()] = counts["n"].to_numpy(), counts["home"].to_numpy()
    blocks = _blocks(sizes, block_rows)
    # One row per list, of which there are at most MAX_LISTS.
    table = vectors.sparkSession.createDataFrame([(i, *b) for i, b in enumerate(blocks.tolist())], "list int, first bigint, parts bigint")
    placed = postings.join(F.broadcast(table), "list").select("ids", "vector", "list", (F.col("first") + F.pmod(F.xxhash64("vector"), "parts")).alias("block"))
    queries = _packed(rows.where("asks").select(F.col("id").alias("query"), "vector").distinct())
    visits = materialize(_visits(queries, index, width, homes, blocks, top))
    found = _compared(visits, placed, top, block_rows).select("query", F.explode(F.arrays_zip("others", "scores")).alias("m"))
    best = found.groupBy("query", F.col("m.others").alias("vec_id")).agg(F.max("m.scores").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select(F.col("query").alias("query_id"), "rank", "vec_id", "score")

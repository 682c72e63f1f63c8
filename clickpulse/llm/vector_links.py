"""Near-duplicate search over vectors by cosine, with p-stable hashing.

Normalised vectors are projected on random directions, and the projections are
cut into steps of a fixed width. Vectors that agree in all ``directions`` of a
table share a bucket. Vectors that meet in a bucket of any table, directly or
through others, form a group whose vectors are all compared exactly.

The number of directions makes chance meetings rare for the number of vectors at
hand; the number of tables makes a pair at the threshold meet with probability
``1 - MISSED``, closer pairs more surely.

Equal vectors are compared once and counted with their number. Vectors that are
null, empty or zero, or hold null or non-finite parts, link with nothing, and so
do vectors of different lengths. Vectors without an id are left without a
component; ids should be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.graph import connected_components, links_in_groups
from clickpulse.llm.shingles import mix
from clickpulse.session import materialize

STEP = 2.0
MISSED = 0.005
CHANCE_MEETINGS = 0.2  # per vector, over all tables
SLICE_ROWS = 512


def agreement(distance: float, step: float = STEP) -> float:
    """The probability that two vectors at this distance fall into the same step of a random direction."""
    ratio = step / distance
    return erf(ratio / sqrt(2)) - 2 / (sqrt(2 * pi) * ratio) * (1 - exp(-ratio * ratio / 2))


def table_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """The number of directions in a table and of tables for so many vectors."""
    near, far = agreement(sqrt(2 - 2 * cosine)), agreement(sqrt(2))
    directions, tables = 1, 1
    while tables * vectors * far**directions > CHANCE_MEETINGS:
        directions += 1
        tables = ceil(log(MISSED) / log(1 - near**directions))
    return directions, tables


def _buckets(vectors: DataFrame, directions: int, tables: int) -> DataFrame:
    """One row per vector and table: node and bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            rows = [np.frombuffer(v) for v in batch.column(1).to_pylist()]
            for size in sorted({len(r) for r in rows}):
                if size not in planes:
                    rng = np.random.default_rng(size)
                    planes[size] = (rng.standard_normal((size, directions * tables)), rng.uniform(0, STEP, directions * tables),
                                    rng.integers(1, 2**63, directions, np.int64))
                plane, shift, factors = planes[size]
                own = [i for i, r in enumerate(rows) if len(r) == size]
                for start in range(0, len(own), SLICE_ROWS):
                    part = own[start : start + SLICE_ROWS]
                    steps = np.floor((np.stack([rows[i] for i in part]) @ plane + shift) / STEP).astype(np.int64)
                    codes = (steps.reshape(len(part), tables, directions) * factors).sum(2) + np.arange(tables) * 1_000_003 + size
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(nodes[part], tables)), pa.array(mix(codes.ravel().view(np.uint64)).view(np.int64))], ["node", "bucket"])

    return vectors.select("node", "vector").mapInArrow(run, "node bigint, bucket bigint")


def _packed(vectors: DataFrame) -> DataFrame:
    """Replace each array of numbers by the bytes of its normalised doubles."""

    @F.arrow_udf("binary")
    def packed(values: pa.Array) -> pa.Array:
        rows = (np.array(v, np.float64) for v in values.to_pylist())
        scaled = (r / np.abs(r).max() for r in rows)  # keeps the squares of very large or small parts in range
        return pa.array([(r / np.linalg.norm(r)).tobytes() for r in scaled], pa.binary())

    return vectors.withColumn("vector", packed("vector"))


def similar_vectors(cosine: float):
    def compare(left: list[bytes], right: list[bytes]) -> np.ndarray:
        links = np.zeros((len(left), len(right)), bool)
        sizes = [np.array([len(v) for v in side]) for side in (left, right)]
        for size in np.intersect1d(*sizes).tolist():
            rows = [np.flatnonzero(s == size) for s in sizes]
            a, b = (np.frombuffer(b"".join(side[i] for i in own)).reshape(len(own), -1) for side, own in zip((left, right), rows, strict=True))
            links[np.ix_(*rows)] = a @ b.T >= cosine
        return links

    return compare


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per vector: its id, ``n_links``, the vectors of at least this cosine with it, ``component_id`` and ``kept``.

    The component is the smallest id that it reaches through links; the vector of
    that id is the one to keep.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
    distinct = usable.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("weight"))
    packed = _packed(distinct)
    directions, tables = table_shape(max(2, usable.count()), cosine)
    buckets = _buckets(packed, directions, tables)
    # A bucket holds a vector once and a vector stands in many buckets, so even the fullest is a small part of all rows.
    met = buckets.select("node", F.min("node").over(Window.partitionBy("bucket")).alias("first")).where("node <> first")
    groups = connected_components(met.select(F.col("node").alias("a"), F.col("first").alias("b"))).withColumnRenamed("component", "group")
    links = materialize(links_in_groups(packed.join(groups, "node"), "vector", similar_vectors(cosine)))
    components = connected_components(links.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("others"))
    found = distinct.join(counts, "node", "left").join(components, "node", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    linked = usable.join(found, "vector").select("id", "n_links", "component")
    alone = rows.where(F.col("id").isNull() | ~F.coalesce(finite, F.lit(False))).select("id", F.lit(0).cast("bigint"), "id")
    return linked.union(alone).select(F.col("id").alias(id_column), "n_links", F.col("component").alias("component_id"),
                                      (F.col("id") == F.col("component")).alias("kept"))

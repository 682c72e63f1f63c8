"""Connected components, and exact comparison inside candidate groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import materialize

BLOCK_ROWS = 1_024


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of the edges ``a``, ``b``: ``node`` and ``component``, the smallest node it reaches.

    Each round hangs every node's larger neighbours, then its smaller ones, under
    the smallest, until all edges are stars; their number of rounds grows with
    the logarithm of the longest path. Rounds are cut by checkpoints.
    """
    stars = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(smallest, "a")
        stars = materialize(joined.select("b", "m").union(joined.select("a", "m")).toDF("a", "b").where("a <> b").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        state = now


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches."""
    labels, last = np.arange(len(linked)), None
    while last is None or (labels != last).any():
        last = labels
        labels = np.minimum(labels, np.where(linked, labels, len(labels)).min(1, initial=len(labels)))
        labels = labels[labels]
    return labels


def links_in_groups(members: DataFrame, payload: str, compare: Callable[[list[bytes], list[bytes]], np.ndarray],
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compare all rows of each group with each other, block by block.

    ``members`` has group, node, weight (how many equal rows a node stands for)
    and a binary payload. ``compare`` returns for two lists of payloads which
    pairs link. A group is dealt by hash into blocks of about ``block_rows`` rows
    and each pair of blocks is one small task, so no group is too large for a
    task. Pairs are not written out: a row has a node, ``root``, a node that it
    reaches through links, and ``links``, the weight of what it links with there.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    placed = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("node", payload), F.col("blocks")).cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "weight", payload)
    schema = pa.schema([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        low, high, block = (table[c].to_numpy() for c in ("low", "high", "block"))
        nodes, weights, rows = table["node"].to_numpy(), table["weight"].to_numpy(), table[payload].to_pylist()
        order = np.lexsort((nodes, block))
        left = order[block[order] == low[0]]
        right = left if low[0] == high[0] else order[block[order] == high[0]]
        links = compare([rows[i] for i in left], [rows[i] for i in right])
        if low[0] == high[0]:
            np.fill_diagonal(links, False)
            whole, own = links, left
        else:
            own = np.concatenate((left, right))
            whole = np.zeros((len(own), len(own)), bool)
            whole[: len(left), len(left) :] = links
            whole[len(left) :, : len(left)] = links.T
        found = whole @ weights[own]
        yield pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[own][_roots(whole)]), pa.array(found.astype(np.int64))], schema=schema)

    # The work grows faster than the bytes, so the tasks must not be merged by size: their number is given.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, "group", "low", "high").groupBy("group", "low", "high").applyInArrow(run, "node bigint, root bigint, links bigint")

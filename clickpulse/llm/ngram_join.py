"""Jaccard similarity join of documents on sets of word shingles.

Texts with the same set are joined first, and one of them stands for all. Two
similar sets differ in few elements, which gives them a key in common:

* small sets are listed under each subset that is left when they lose as many
  elements as a similar set may lack;
* large sets are dealt by element hash into more groups than similar sets can
  differ in, so that these agree on a whole group, and the inverted lists are
  kept by group content. A common passage alone fills no group, so lists stay short.

Which sets are small follows from the number of keys that either way costs. Sets
that meet in a list are first compared by their outlines, counts of elements by
hash, which differ no more than the sets do. That parts unlike texts with a common
passage; what is left, directly or through others, is compared exactly.

Null and empty texts link with nothing. A row without an id is its own component,
null. Ids should be unique; where one repeats, each row gets the component of a
text of that id.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import combinations, product
from math import comb, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.graph import connected_components, links_in_groups
from clickpulse.llm.shingles import mix, shingle_sets
from clickpulse.session import materialize, run_folder

# An entry of an inverted list costs as much as so many subset keys, as unlike sets meet there too.
LIST_COST = 4
SLICE_BYTES = 4_000_000
COLUMNS = 4_096


class KeyPlan:
    """The keys under which sets of each size are listed, for a threshold in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.dealt: dict[int, int] = {}
        self.bounds = [1]  # sizes of a class; a similar set is in this class or a next one
        while self.bounds[-1] < 1 << 40:
            self.bounds.append(self.bounds[-1] * 100 // percent + 1)
        self.small = 1
        while self._subsets(self.small) <= LIST_COST * sum(map(self.groups, self.classes(self.small))):
            self.small += 1

    def lacking(self, size: int) -> int:
        """How many elements of a set of this size a similar set may lack."""
        return size * (100 - self.percent) // 100

    def _subsets(self, size: int) -> int:
        return sum(comb(size, k) for k in range(self.lacking(size) + 1))

    def classes(self, size: int) -> tuple[int, int]:
        own = bisect_right(self.bounds, size) - 1
        return own, own + 1

    def differences(self, size: int, size_class: int) -> int:
        """In how many elements a set of this size can differ from a similar one, if the larger is of this class at most."""
        partner = min(self.bounds[size_class + 1] - 1, size * 100 // self.percent)
        return (size + partner) * (100 - self.percent) // (100 + self.percent)

    def groups(self, size_class: int) -> int:
        """Into how many groups the sets in the lists of this class are dealt.

        Enough that more groups than two similar sets can differ in are expected to hold an element.
        """
        if size_class not in self.dealt:
            size = self.bounds[size_class]
            needed = groups = self.differences(self.bounds[size_class + 1] - 1, size_class) + 1
            while True:
                empty = exp(-size / groups)
                spread = sqrt(groups * empty * (1 - (1 + size / groups) * empty))
                if groups * (1 - empty) >= needed + 1.5 * spread or groups > 4 * needed:
                    break
                groups += max(1, groups // 50)
            self.dealt[size_class] = groups
        return self.dealt[size_class]

    def subset_keys(self, elements: np.ndarray) -> np.ndarray:
        total = int(elements.sum())
        gone = [sum(drop) for k in range(self.lacking(len(elements)) + 1) for drop in combinations(elements.tolist(), k)]
        return mix(np.array([(total - g) % 2**64 for g in gone], np.uint64))

    def group_keys(self, elements: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of large sets, given one after another, and the number of the set that each belongs to.

        Each difference spoils one group, so a set with more filled groups than
        possible differences shares one with every similar set. A set with fewer
        is dealt anew, by another hash, until it has enough.
        """
        keys, owners = [], []
        sizes = np.diff(begins)
        for up in (0, 1):
            size_class = np.array([self.classes(n)[up] for n in sizes.tolist()], np.int64)
            groups = np.array([self.groups(c) for c in size_class.tolist()], np.int64)
            differences = np.array([self.differences(n, c) for n, c in zip(sizes.tolist(), size_class.tolist(), strict=True)], np.int64)
            left, deal = np.arange(len(sizes)), 0
            while len(left):
                count = sizes[left]
                own = np.repeat(np.arange(len(left)), count)
                at = np.repeat(begins[:-1][left] - (np.cumsum(count) - count), count) + np.arange(len(own))
                dealt = mix(elements[at] + np.uint64(deal))
                first = np.cumsum(groups[left]) - groups[left]
                place = first[own] + ((dealt >> np.uint64(32)) * groups[left][own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
                total = int(groups[left].sum())
                filled = np.bincount(place, minlength=total)
                low = np.bincount(place, (elements[at] & np.uint64(0xFFFFFFFF)).astype(np.float64), total).astype(np.uint64)
                high = np.bincount(place, (elements[at] >> np.uint64(32)).astype(np.float64), total).astype(np.uint64)
                owner = np.repeat(np.arange(len(left)), groups[left])
                salt = (size_class[left][owner] * 64 + deal).astype(np.uint64)
                keys.append(mix(mix(low + salt) + high)[filled > 0])
                owners.append(left[owner][filled > 0])
                left, deal = left[np.add.reduceat(filled > 0, first, dtype=np.int64) <= differences[left]], deal + 1
        return np.concatenate(keys), np.concatenate(owners)

    def keys(self, elements: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
        """The keys of each set."""
        sizes = np.diff(begins)
        out = [np.zeros(0, np.uint64)] * len(sizes)
        large = np.flatnonzero(sizes >= self.small)
        if len(large):
            chosen = np.concatenate([elements[begins[i] : begins[i + 1]] for i in large.tolist()])
            keys, owners = self.group_keys(chosen, np.concatenate(([0], np.cumsum(sizes[large]))))
            keys = keys[np.argsort(owners, kind="stable")]
            for i, own in zip(large.tolist(), np.split(keys, np.cumsum(np.bincount(owners, minlength=len(large)))[:-1]), strict=True):
                out[i] = own
        # A set just above the boundary can be like one below it.
        for i in np.flatnonzero((sizes > 0) & (sizes * self.percent < self.small * 100)).tolist():
            out[i] = np.concatenate((out[i], self.subset_keys(elements[begins[i] : begins[i + 1]])))
        return out


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Parts of the batch of a few megabytes each."""
    sizes = np.cumsum([len(t) if t else 0 for t in texts.to_pylist()]) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield texts.slice(start, end - start)


def outline(elements: np.ndarray) -> bytes:
    """The size of a set, then how many of its ascending elements lie in each of equal ranges; mostly 4 to 8 do."""
    bits = max(4, (len(elements) >> 2).bit_length() - 1)
    counts = np.bincount((elements >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return len(elements).to_bytes(8, "little") + counts.astype("<u2").tobytes()


def similar_outlines(percent: int):
    """A comparison of outlines that is true for all similar sets, and for few others."""

    def compare(left: list[bytes], right: list[bytes]) -> np.ndarray:
        sides = []
        for side in (left, right):
            lengths = np.array([len(x) for x in side])
            sides.append([(rows, np.array([int.from_bytes(side[i][:8], "little") for i in rows]),
                           np.stack([np.frombuffer(side[i], "<u2", offset=8) for i in rows]).astype(np.int32))
                          for rows in (np.flatnonzero(lengths == n) for n in np.unique(lengths))])
        near = np.zeros((len(left), len(right)), bool)
        for (rows, size, counts), (others, other_size, other_counts) in product(*sides):
            allowed = (size[:, None] + other_size) * (100 - percent) // (100 + percent)
            fits = np.abs(size[:, None] - other_size) <= allowed
            if fits.any():
                ranges = min(counts.shape[1], other_counts.shape[1])
                a, b = (c.reshape(len(c), ranges, -1).sum(2) for c in (counts, other_counts))
                for i in np.flatnonzero(fits.any(1)).tolist():
                    partners = np.flatnonzero(fits[i])
                    near[rows[i], others[partners]] = np.abs(b[partners] - a[i]).sum(1) <= allowed[i, partners]
        return near

    return compare


def keyed_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per text: id, size of its set, two checksums that name the set, its outline and its keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = KeyPlan(percent)
        for batch in batches:
            done = 0
            for part in _slices(batch.column(1)) if len(batch) else []:
                elements, begins = shingle_sets(part, width)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(x)))[begins] for x in (elements, mix(elements))]
                keys = plan.keys(elements, begins)
                offsets = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                flat = pa.array(np.concatenate(keys).view(np.int64))
                outlines = [outline(elements[a:b]) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(part)), pa.array(np.diff(begins)), *(pa.array(np.diff(s).view(np.int64)) for s in sums),
                     pa.array(outlines, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), flat)],
                    ["id", "n", "sum1", "sum2", "outline", "keys"])
                done += len(part)

    return texts.mapInArrow(run, "id bigint, n bigint, sum1 bigint, sum2 bigint, outline binary, keys array<bigint>")


def _packed_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace each text by its set, as sorted 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in _slices(batch.column(2)) if len(batch) else []:
                elements, begins = shingle_sets(part, width)
                sets = [elements[a:b].tobytes() for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(done, len(part)) for i in (0, 1)), pa.array(sets, pa.binary())],
                                                 ["group", "node", "elements"])
                done += len(part)

    return texts.mapInArrow(run, "group bigint, node bigint, elements binary")


def similar_sets(percent: int):
    """A comparison of packed sets: intersection * 100 >= union * percent."""

    def compare(left: list[bytes], right: list[bytes]) -> np.ndarray:
        sizes = [np.array([len(x) // 8 for x in side], np.int64) for side in (left, right)]
        everything = np.frombuffer(b"".join([*left, *right]), np.uint64)
        _, place, times = np.unique(everything, return_inverse=True, return_counts=True)
        column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[place]
        cut = sizes[0].sum()
        sides = [(np.repeat(np.arange(len(n)), n), c) for n, c in zip(sizes, (column[:cut], column[cut:]), strict=True)]
        common = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, int((times > 1).sum()), COLUMNS):
            parts = []
            for (row, col), n in zip(sides, sizes, strict=True):
                inside = (col >= start) & (col < start + COLUMNS)
                part = np.zeros((len(n), COLUMNS), np.float32)
                part[row[inside], col[inside] - start] = 1
                parts.append(part)
            common += parts[0] @ parts[1].T
        common = common.astype(np.int64)
        return (common > 0) & (100 * common >= percent * (sizes[0][:, None] + sizes[1][None, :] - common))

    return compare


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_shingles``, and ``component_id``, the smallest id that it reaches through links.

    Two documents link if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` percent.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "ngram-join")
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    keyed_sets(texts, width, percent).write.parquet(f"{folder}/keyed")
    keyed = spark.read.parquet(f"{folder}/keyed")
    name = ["n", "sum1", "sum2"]
    filled = keyed.where("n > 0 and id is not null")
    distinct = filled.groupBy(*name).agg(F.min(F.struct("id", "keys")).alias("r"))
    lists = distinct.select(F.col("r.id").alias("node"), F.explode("r.keys").alias("key"))
    # A list holds a set once and a set stands in many lists, so even the longest is a small part of all rows.
    met = lists.select("node", F.min("node").over(Window.partitionBy("key")).alias("group")).where("node <> group")
    # Copies meet in many lists, most of which have the same first set: these lists are compared as one.
    met = materialize(met.distinct().select("group", F.explode(F.array("node", "group")).alias("node")).distinct())
    outlines = filled.groupBy(F.col("id").alias("node")).agg(F.min("outline").alias("outline"))
    near = links_in_groups(met.join(outlines, "node").withColumn("weight", F.lit(1)), "outline", similar_outlines(percent))
    groups = connected_components(near.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    groups = groups.select(F.col("node").alias("id"), F.col("component").alias("group"))
    candidates = texts.join(groups, "id").select("group", F.col("id").alias("node"), "text")
    members = _packed_sets(candidates, width).withColumn("weight", F.lit(1))
    links = links_in_groups(members, "elements", similar_sets(percent)).where("node <> root")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = filled.groupBy(*name).agg(F.min("id").alias("node")).join(components, "node", "left").select(
        *name, F.coalesce("component", "node").alias("component"))
    return keyed.select("id", *name).join(nodes, name, "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The documents without those that reach one with a smaller id through links. Rows without an id stay.

    Each row counts for itself: where an id stands for several texts, only those
    with a link go, and of rows with the same id and text one stays.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "ngram-join")
    ident = F.col(id_column).cast("bigint")
    named = documents.withColumn("_row", F.when(ident.isNotNull(), F.xxhash64(ident, F.col(text_column))))
    similar_documents(named, width, percent, "_row", text_column).where("_row is not null and n_shingles > 0").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    linked = found.where("_row <> component_id").select("_row", "component_id")
    linked = linked.unionByName(linked.select(F.col("component_id").alias("_row"), "component_id")).distinct()
    members = materialize(linked.join(named.select("_row", ident.alias("id")).distinct(), "_row"))
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "_row"))["_row"].alias("_row"))
    copies = members.join(first, "_row", "left_anti").select("_row")
    repeated = found.groupBy("_row").count().where("count > 1").select("_row").join(copies, "_row", "left_anti")
    # The written tables' sizes are known, so they are broadcast only where they are small.
    for name, rows in (("copies", copies), ("repeated", repeated)):
        rows.write.parquet(f"{folder}/{name}")
    copies, repeated = (spark.read.schema("_row bigint").parquet(f"{folder}/{name}") for name in ("copies", "repeated"))
    kept = named.join(copies, "_row", "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "_row", "left_anti").unionByName(kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(*documents.columns)

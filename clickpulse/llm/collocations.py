"""Collocations: phrases whose words stand together more often than their parts would by chance.

Phrases are counted level by level. A phrase is only counted if its parts are
frequent, since it can't be more frequent than they are: first words, then pairs
of frequent words, then longer phrases out of frequent pairs. Each task counts in
a trie (see ``phrase_trie``) whose sorted runs are merged by Spark, partitioned by
the first two words of the phrase.

Which parts are frequent reaches the tasks as a table of bits of limited size. A
phrase that shares its bit with another is counted in vain, but none is missed;
beyond ``MAX_BITS`` more phrases are counted in vain.

Words are told apart by 64-bit hashes of language and word. Texts without a
language are put under ``und``; null and empty texts have no words. Ids aren't
read, so repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.phrase_trie import ID_BYTES, PhraseTrie, as_bytes
from clickpulse.llm.shingles import mix, word_hashes
from clickpulse.session import materialize

BREAKS = ".,;:!?\n\x0b\x0c\r"  # phrases don't reach over these
LONGEST = 5
MIN_COUNT = 100
SLICE_BYTES = 2_000_000
BITS_PER_KEY = 16
MAX_BITS = 2**27
EMIT_ROWS = 50_000

# Breaks become line feeds and capitals small letters; all other bytes stay.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[list(BREAKS.encode())] = 10
FOLDED[65:91] += 32


def _pieces(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Cut texts at breaks; slices of pieces with the number of each piece's language."""
    if not len(texts):
        return
    end, glue = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
    ended = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), end, glue)
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[: len(ended) + 1]
    data = FOLDED[np.frombuffer(ended.buffers()[2], np.uint8)[: offsets[-1]]]
    cuts = np.append(0, np.flatnonzero(data == 10) + 1)
    owner = langs.to_numpy()[np.searchsorted(offsets, cuts[:-1], "right") - 1]
    start = 0
    while start < len(cuts) - 1:
        end = max(start + 1, int(np.searchsorted(cuts, cuts[start] + SLICE_BYTES)) - 1)
        part = data[cuts[start] : cuts[end]]
        buffers = [None, pa.py_buffer(cuts[start : end + 1] - cuts[start]), pa.py_buffer(part)]
        yield pa.Array.from_buffers(pa.large_string(), end - start, buffers), owner[start:end]
        start = end


def _language_codes(langs: pa.Array) -> tuple[list[str], pa.Array]:
    coded = pc.fill_null(langs, "und").dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices


def _language_salt(names: list[str]) -> np.ndarray:
    """A value per language that parts its words from those of others."""
    return np.array([mix(np.array([len(n), *n.encode()], np.uint64).cumsum() + np.uint64(11)).sum() for n in names], np.uint64)


def word_ids(words: pa.Array, langs: pa.Array) -> np.ndarray:
    """The id of each word in its language."""
    names, codes = _language_codes(langs)
    return mix(word_hashes(words)[0] ^ _language_salt(names)[codes.to_numpy()])


def _word_counts(documents: DataFrame) -> DataFrame:
    """Occurrences of every word: lang, word and a."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def rows(lang: str) -> pa.RecordBatch:
            found = counts.pop(lang)
            words = pa.array(list(found), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), words, pa.array(list(found.values()), pa.int64())], ["lang", "word", "a"])

        for batch in batches:
            names, codes = _language_codes(batch.column(0))
            for pieces, owner in _pieces(batch.column(1), codes):
                data, ends = pieces.buffers()[2].to_pybytes(), np.frombuffer(pieces.buffers()[1], np.int64)
                edges = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(owner)]
                for low, high in zip(edges[:-1], edges[1:], strict=True):
                    counts.setdefault(names[owner[low]], Counter()).update(data[ends[low] : ends[high]].split())
            while sum(map(len, counts.values())) > EMIT_ROWS * 8:
                yield rows(max(counts, key=lambda lang: len(counts[lang])))
        for lang in list(counts):
            yield rows(lang)

    partial = documents.mapInArrow(run, "lang string, word string, a bigint")
    return partial.groupBy("lang", "word").agg(F.sum("a").alias("a"))


def _with_keys(words: DataFrame) -> DataFrame:
    """Add ``key``, the id of the word as bytes."""

    @F.arrow_udf("binary")
    def key(word: pa.Array, lang: pa.Array) -> pa.Array:
        return pa.array(as_bytes(word_ids(word, lang)[:, None]), pa.binary())

    return words.withColumn("key", key("word", "lang"))


def _hashed(ids: np.ndarray) -> np.ndarray:
    """One hash for each row of word ids."""
    hashes = np.zeros(len(ids), np.uint64)
    for column in ids.T:
        hashes = mix(hashes + column)
    return hashes


class Members:
    """Which phrases are frequent, as a table of bits; it may take others for frequent, but never the other way round."""

    def __init__(self, phrases: DataFrame, words: int):
        bits = 64
        while bits < min(MAX_BITS, BITS_PER_KEY * phrases.count()):
            bits *= 2

        @F.arrow_udf("bigint")
        def place(keys: pa.Array) -> pa.Array:
            ids = np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, words)
            return pa.array((_hashed(ids) & np.uint64(bits - 1)).astype(np.int64))

        placed = phrases.select(place("key").alias("place"))
        one = F.expr("shiftleft(1L, cast(place & 63 as int))")
        found = placed.groupBy(F.expr("shiftright(place, 6)").alias("slot")).agg(F.bit_or(one).alias("bits")).toArrow()
        self.table = np.zeros(bits // 64, np.uint64)
        self.table[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def has(self, ids: np.ndarray) -> np.ndarray:
        place = _hashed(ids) & np.uint64(64 * len(self.table) - 1)
        return (self.table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _pairs(ids: np.ndarray, follows: np.ndarray, words: Members, pairs: Members | None) -> np.ndarray:
    """Where a pair of frequent words, or else a frequent pair, begins."""
    frequent = words.has(ids[:, None])
    at = np.flatnonzero(follows[:-1] & frequent[:-1] & frequent[1:])
    if pairs is not None:
        at = at[pairs.has(np.stack((ids[at], ids[at + 1]), 1))]
    return at


def _phrase_counts(documents: DataFrame, lengths: tuple[int, ...], words: Members, pairs: Members | None = None) -> DataFrame:
    """Occurrences of phrases of these lengths out of frequent parts: key and a."""

    def phrases(ids: np.ndarray, follows: np.ndarray) -> Iterator[np.ndarray]:
        begins = np.zeros(len(ids), bool)
        begins[_pairs(ids, follows, words, pairs)] = True
        at = np.flatnonzero(begins)
        for length in range(2, max(lengths) + 1):
            if length > 2:
                at = at[at + length - 2 < len(ids)]
                at = at[begins[at + length - 2]]
            if length in lengths:
                yield np.stack([ids[at + i] for i in range(length)], 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()

        def rows(runs: Iterator[tuple[list[bytes], list[int]]]) -> Iterator[pa.RecordBatch]:
            keys, counts = [], []
            for more_keys, more_counts in chain(runs, [([], [])]):
                keys += more_keys
                counts += more_counts
                if len(keys) > EMIT_ROWS or not more_keys:
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(counts, pa.int64())], ["key", "a"])
                    keys, counts = [], []

        for batch in batches:
            names, codes = _language_codes(batch.column(0))
            salt = _language_salt(names)
            for pieces, owner in _pieces(batch.column(1), codes):
                hashes, begins = word_hashes(pieces)
                ids = mix(hashes ^ np.repeat(salt[owner], np.diff(begins)))
                follows = np.ones(len(ids) + 1, bool)
                follows[begins[1:] - 1] = False
                for found in phrases(ids, follows[:-1]):
                    trie.add(found)
                    if trie.full():
                        yield from rows(trie.spill())
        yield from rows(trie.drain())

    runs = documents.mapInArrow(run, "key binary, a bigint")
    prefix = F.substring("key", 1, 2 * ID_BYTES)
    return runs.withColumn("prefix", prefix).repartition("prefix").groupBy("prefix", "key").agg(F.sum("a").alias("a")).drop("prefix")


def _part(key: str, begin, words) -> F.Column:
    """So many words of a phrase from this one on, counted from 0."""
    return F.expr(f"substring({key}, {ID_BYTES} * ({begin}) + 1, {ID_BYTES} * ({words}))")


def score(a: F.Column, n: F.Column, left: F.Column, right: F.Column) -> F.Column:
    """floor(1000 * a * n / (left * right)), exact up to 38 digits."""
    wide = [c.cast("decimal(19,0)") for c in (a, n, left, right)]
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (wide[0] * wide[1]), wide[2] * wide[3])


def collocations(documents: DataFrame, top: int = 2_000, min_count: int = MIN_COUNT, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Each language's phrases of 2 to 5 words that stand out most, best first.

    A phrase counts if it occurs ``min_count`` times. It is cut where that makes its
    parts look most independent: ``l`` and ``r`` are the counts of the parts there,
    ``a`` that of the phrase and ``n`` that of all words. Phrases that occur only
    inside a longer one are left out.
    """
    texts = documents.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text"))
    counted = materialize(_word_counts(texts))
    totals = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    words = materialize(_with_keys(counted.where(F.col("a") >= min_count)))
    frequent_words = Members(words, 1)
    pairs = materialize(_phrase_counts(texts, (2,), frequent_words).where(F.col("a") >= min_count))
    longer = _phrase_counts(texts, tuple(range(3, LONGEST + 1)), frequent_words, Members(pairs, 2)).where(F.col("a") >= min_count)
    phrases = materialize(pairs.union(longer).withColumn("words", F.expr(f"length(key) div {ID_BYTES}")))
    return _ranked(_texts(_whole_only(_cut(phrases, words)), words).join(totals, "lang"), top)


def _cut(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add to each phrase, for each of its cuts, the counts of the two parts."""
    counts = words.select("key", "a").union(phrases.select("key", "a"))
    cuts = phrases.select("key", "a", "words", F.expr("explode(sequence(1, cast(words - 1 as int)))").alias("cut"))
    parts = cuts.withColumns({"left": _part("key", 0, "cut"), "right": _part("key", "cut", "words - cut")})
    found = parts.join(counts.select(F.col("key").alias("left"), F.col("a").alias("l")), "left").join(
        counts.select(F.col("key").alias("right"), F.col("a").alias("r")), "right")
    return found.groupBy("key", "a", "words").agg(F.array_sort(F.collect_list(F.struct("cut", "l", "r"))).alias("cuts"))


def _whole_only(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that occur only inside a longer one.

    A phrase between the two in length then occurs as often, so it is enough to look at those of one word more.
    """
    inner = F.explode(F.array(_part("key", 0, "words - 1"), _part("key", 1, "words - 1")))
    around = phrases.where("words > 2").select(inner.alias("key"), F.col("a").alias("around")).groupBy("key").agg(F.max("around").alias("around"))
    return phrases.join(around, "key", "left").where("around is null or around < a").drop("around")


def _texts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add the language and the words of each phrase."""
    each = phrases.select(F.col("key").alias("phrase_key"), F.expr("explode(sequence(0, cast(words - 1 as int)))").alias("i"))
    each = each.select("phrase_key", "i", F.expr(f"substring(phrase_key, {ID_BYTES} * i + 1, {ID_BYTES})").alias("key"))
    texts = each.join(words.select("key", "lang", "word"), "key").groupBy("phrase_key").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("i", "word"))).alias("parts"))
    return phrases.join(texts.select(F.col("phrase_key").alias("key"), "lang", F.array_join("parts.word", " ").alias("phrase")), "key")


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    """Score each phrase by its lowest cut and number the best of each language."""
    scored = F.transform("cuts", lambda c: F.struct(score(F.col("a"), F.col("n"), c["l"], c["r"]).alias("score"), c["cut"].alias("cut"), c["l"].alias("l"), c["r"].alias("r")))
    best = phrases.select("lang", "phrase", "a", "n", F.array_min(scored).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    rows = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("rank", F.row_number().over(order))
    return rows.where(F.col("rank") <= top).select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")

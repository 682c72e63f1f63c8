import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickpulse.llm import graph, ngram_join, shingles, vector_links


def components(n, linked):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(n):
        for b in range(a):
            if linked(a, b):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return [root(x) for x in range(n)]


def test_connected_components(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)] + [(i + 200, i + 201) for i in range(40)] + [(5, 5)]
    found = graph.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    pairs = set(edges) | {(b, a) for a, b in edges}
    expected = components(241, lambda a, b: (a, b) in pairs)
    touched = {x for a, b in edges if a != b for x in (a, b)}
    assert {r.node: r.component for r in found} == {x: expected[x] for x in touched} and len(found) == len(touched)


def near_copies():
    """Made-up texts of many sizes, each with copies that differ in a few words."""
    rng = random.Random(5)
    texts = [None, "", "  ", "same", "SAME", "\t"]
    for n in [1, 2, 3, 8, 11, 13, 15, 19, 21, 22, 25, 30, 40, 60, 200, 900] * 2:
        base = [f"w{rng.random()}" for _ in range(n)]
        for _ in range(7):
            words = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, max(1, n // 40)])):
                words[rng.randrange(n)] = f"z{rng.random()}"
            texts.append(" ".join(words + [f"q{rng.random()}"] * rng.choice([0, 0, 1])))
    passage = [f"p{i}" for i in range(40)]
    texts += [" ".join([f"r{rng.random()}" for _ in range(rng.choice([5, 20, 60]))] + passage) for _ in range(20)]
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 80)])
def test_document_groups_equal_brute_force(spark, width, percent):
    texts = near_copies()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    common = lambda a, b: len(sets[a] & sets[b])
    expected = components(len(sets), lambda a, b: common(a, b) and 100 * common(a, b) >= percent * len(sets[a] | sets[b]))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, key string")
    found = ngram_join.similar_documents(documents.repartition(3), width, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), c) for i, (s, c) in enumerate(zip(sets, expected, strict=True))}
    assert len(found) == len(texts) and len(set(expected)) < len(texts) - 20


def test_long_words_leave_the_shingles_of_other_texts_alone():
    long = "ab" * 2500
    swapped = "b" + "ab" * 2499 + "a"
    moved = long[:10] + "c" + long[11:4106] + "d" + long[4107:]
    back = long[:10] + "d" + long[11:4106] + "c" + long[4107:]
    alone, _ = shingles.shingle_sets(pa.array(["one two three four"]), 2)
    for other in (long, "x" + " " * 5000 + "y"):
        found, begins = shingles.shingle_sets(pa.array([other, "one two three four", other]), 2)
        assert found[begins[1] : begins[2]].tolist() == alone.tolist()
    words, _ = shingles.word_hashes(pa.array([long, swapped, moved, back, long]))
    assert len(set(words.tolist())) == 4 and words[0] == words[4]


def test_outlines_keep_similar_sets_and_part_unlike_ones():
    rng = np.random.default_rng(3)
    drawn = lambda n: rng.integers(0, 2**64, n, np.uint64)
    passage = drawn(60)
    sets = [np.sort(np.concatenate((passage, drawn(n)))) for n in (100, 180, 400, 2_000, 2_100)]
    sets += [np.sort(np.concatenate((s[: len(s) - len(s) // 10], drawn(len(s) // 12)))) for s in sets]
    sets += [np.zeros(0, np.uint64), drawn(1), np.sort(drawn(127)), np.sort(drawn(128))]
    outlines = [ngram_join.outline(s) for s in sets]
    near = ngram_join.similar_outlines(80)(outlines, outlines)
    common = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    sizes = np.array([len(s) for s in sets])
    similar = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    assert near[similar].all() and (near == similar).all()


def test_repeated_and_missing_ids(spark, nothing):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d")]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(1, 1): 2, (None, None): 1, (2, 1): 1}
    assert ngram_join.similar_documents(nothing).count() == 0


def test_one_of_each_group_decides_by_row(spark, nothing):
    words = lambda name, n=30: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, words("a")), (5, words("a")), (5, words("b")), (5, words("c") + " end"), (3, words("c")), (7, words("d")), (7, words("d")),
            (9, words("a")), (9, words("a")), (2, ""), (2, ""), (4, None), (None, words("a")), (None, words("a"))]
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, n int").repartition(3)
    kept = ngram_join.one_of_each_group(documents)
    assert kept.columns == documents.columns
    expected = [rows[i] for i in (0, 2, 4, 5, 9, 10, 11, 12, 13)]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(expected)
    assert ngram_join.one_of_each_group(nothing).count() == 0


def test_groups_larger_than_a_block(spark):
    rows = [(0, i, 1, bytes([i % 7])) for i in range(60)] + [(1, 99, 1, b"x")]
    members = spark.createDataFrame(rows, "group int, node bigint, weight int, payload binary")
    same = lambda a, b: np.array([[x == y for y in b] for x in a]).reshape(len(a), len(b))
    found = graph.links_in_groups(members, "payload", same, block_rows=10)
    links = Counter()
    for row in found.collect():
        links[row.node] += row.links
        assert row.node % 7 == row.root % 7 or row.node == 99
    assert links == {i: sum(j % 7 == i % 7 for j in range(60)) - 1 for i in range(60)} | {99: 0}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = []
    for size in (1, 1, 1, 2, 5, 30, 60) * 4:
        centre = rng.standard_normal(16)
        rows += [(centre + rng.standard_normal(16) * rng.choice([0, 0.05, 0.15, 0.25])).astype(np.float32).tolist() for _ in range(size)]
    rows += [rows[0], rows[0], None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 0.0], [2.0, 0.0]]

    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        return np.array(v, float) / np.linalg.norm(v)

    units = [unit(v) for v in rows]
    linked = lambda a, b: (a != b and units[a] is not None and units[b] is not None and len(units[a]) == len(units[b])
                           and units[a] @ units[b] >= 0.95)
    expected = components(len(rows), linked)
    links = [sum(linked(a, b) for b in range(len(rows))) for a in range(len(rows))]
    vectors = spark.createDataFrame([(i, v, 3) for i, v in enumerate(rows)], "vec_id bigint, embedding array<float>, node int")
    found = {r.vec_id: r for r in vector_links.linked_vectors(vectors).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].n_links for i in found) >= 0.99 * sum(links) and all(found[i].n_links <= links[i] for i in found)
    assert sum(found[i].component_id == expected[i] for i in found) >= 0.99 * len(rows)
    assert all(found[i].kept == (found[i].component_id == i) for i in found)
    assert vector_links.linked_vectors(vectors.limit(0)).count() == 0

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import nearest


def brute_force(rows, top):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for i, q in usable.items():
        if i % 20 == 0:
            scores = sorted((-float((q * v).sum()), j) for j, v in usable.items() if j != i and len(v) == len(q))
            out[i] = [(j, -s) for s, j in scores[:top]]
    return out


def found_neighbours(frame, **options):
    out = {}
    for r in sorted(nearest.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, **options).collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def recall(found, expected):
    return np.mean([len({j for j, _ in found.get(i, [])} & {j for j, _ in best}) / max(1, len(best)) for i, best in expected.items()])


@pytest.mark.parametrize("kind", ["groups", "alike in length", "of many lengths"])
def test_recall_against_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(nearest, "LIST_ROWS", 50)
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((2500, 24))
    if kind == "groups":
        vectors = vectors * 0.3 + rng.standard_normal((40, 24))[rng.integers(0, 40, 2500)]
    if kind != "of many lengths":
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<float>, vector string").repartition(4)
    found, expected = found_neighbours(frame, block_rows=600), brute_force(rows, 20)
    assert all(len(best) == 20 for best in found.values()) and recall(found, expected) >= 0.93
    for i, best in found.items():
        true = dict(brute_force(rows, len(rows))[i]) if i == 0 else dict(expected[i])
        assert all(abs(score - true[j]) < 1e-9 for j, score in best if j in true)


def test_copies_ties_and_unusable_vectors(spark):
    same = [1.0, 2.0]
    rows = [(i, same) for i in range(100)] + [(100, [3.0, 1.0]), (101, None), (120, []), (140, [0.0, 0.0]), (160, [1.0, None]), (180, [float("nan"), 1.0]),
            (200, [float("inf"), 0.0]), (220, [1.0, 2.0, 3.0]), (221, [1.0, 0.0, 0.0]), (240, [5.0])]
    frame = spark.createDataFrame([*rows, (0, same), (None, same)], "vec_id bigint, embedding array<double>").repartition(3)
    expected = {i: best for i, best in brute_force(rows, 20).items() if best}
    assert found_neighbours(frame) == expected and 220 in expected and 240 not in expected
    assert nearest.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0

"""Quality classifier: ordinal regression on graded ratings.

One set of weights over hashed text features gives every text a score, and
ordered thresholds cut the scores into grades (a cumulative-link model), so the
result is an expected grade and the probability of at least a given grade. The
features of a text are its words, the kinds of characters in its words, and words
that repeat the one before; each counts once however often it occurs.

The model is fitted on at most ``SAMPLE_ROWS`` rated texts, chosen by a hash of
their ids; all texts are scored. Null texts have no features and get the score 0.
Ratings without a text, an id or a grade are not used; with fewer than two
grades there is no model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.shingles import mix, word_hashes

SAMPLE_ROWS = 10_000
FEATURE_BITS = 18
MIN_TEXTS = 5  # features of fewer rated texts get no weight
PENALTY = 1e-3
STEPS = 200
RATE = 0.05
SLICE_ROWS = 500  # texts whose features are held at a time


@dataclass
class GradeModel:
    """Weights, one per hashed feature, and the ascending thresholds between grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """The probability of at least grade 1, 2, ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -500, 500)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, one text after another, and where each text's begin."""
    words, begins = word_hashes(texts)
    shapes, _ = word_hashes(pa.array([_shape(t) for t in texts.to_pylist()]))
    again = np.append(False, words[1:] == words[:-1])
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    again &= owner == np.append(-1, owner[:-1])
    hashes = np.concatenate((words, mix(shapes + np.uint64(1)), np.full(again.sum(), 7, np.uint64)))
    bucket = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    pairs = np.unique((np.concatenate((owner, owner, owner[again])) << FEATURE_BITS) + bucket)
    return pairs & ((1 << FEATURE_BITS) - 1), np.searchsorted(pairs >> FEATURE_BITS, np.arange(len(texts) + 1))


_KINDS = bytes(97 if 97 <= b < 123 or b >= 128 else 65 if 65 <= b < 91 else 48 if 48 <= b < 58 else b for b in range(256))


def _shape(text: str | None) -> bytes:
    """The text with each letter and digit replaced by its kind; white space and signs stay."""
    return (text or "").encode().translate(_KINDS)


def fit_grades(features: np.ndarray, begins: np.ndarray, grades: np.ndarray) -> GradeModel:
    """Fit by full-batch gradient steps (Adam) on the penalised log-likelihood."""
    texts, top = len(grades), int(grades.max())
    owner = np.repeat(np.arange(texts), np.diff(begins))
    common = np.bincount(features, minlength=1 << FEATURE_BITS) >= MIN_TEXTS
    features, owner = features[common[features]], owner[common[features]]
    share = np.array([(grades > g).mean() for g in range(top)]).clip(1e-3, 1 - 1e-3)
    cuts = np.log((1 - share) / share)
    # The first threshold, then the logarithms of the steps up, which keeps them in order.
    values = np.concatenate((np.zeros(1 << FEATURE_BITS), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))))
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    row = np.arange(texts)
    for step in range(1, STEPS + 1):
        weights, shape = values[: 1 << FEATURE_BITS], values[1 << FEATURE_BITS :]
        edges = np.cumsum(np.concatenate((shape[:1], np.exp(shape[1:]))))
        score = np.bincount(owner, weights[features], texts)
        below = np.pad(1 / (1 + np.exp(np.clip(score[:, None] - edges, -500, 500))), ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
        slope = below * (1 - below)
        chance = np.maximum(below[row, grades + 1] - below[row, grades], 1e-12)
        by_score = (slope[row, grades + 1] - slope[row, grades]) / chance  # of the loss
        by_edge = np.array([np.where(grades == g + 1, slope[:, g + 1] / chance, 0).sum() - np.where(grades == g, slope[:, g + 1] / chance, 0).sum()
                            for g in range(top)])
        by_shape = np.cumsum(by_edge[::-1])[::-1]
        by_shape[1:] *= np.exp(shape[1:])
        gradient = np.concatenate((np.bincount(features, by_score[owner], 1 << FEATURE_BITS) / texts + PENALTY * weights, by_shape / texts))
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient**2 - spread)
        values -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    weights, shape = values[: 1 << FEATURE_BITS], values[1 << FEATURE_BITS :]
    return GradeModel(np.where(common, weights, 0), np.cumsum(np.concatenate((shape[:1], np.exp(shape[1:])))))


def train(documents: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          grade_column: str = "grade", sample_rows: int = SAMPLE_ROWS) -> GradeModel | None:
    """Fit the model on documents with a grade of 0, 1, ... in ``ratings``.

    The sample of ratings is broadcast; only feature numbers reach the Spark driver.
    """
    graded = ratings.select(F.col(id_column).cast("bigint").alias("id"), F.col(grade_column).cast("int").alias("grade")).dropna()
    chosen = graded.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("text is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, begins = text_features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(features.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("grade"), lists], ["id", "grade", "features"])

    rated = texts.join(F.broadcast(chosen), "id").select("id", "grade", "text")
    rows = rated.mapInArrow(run, "id bigint, grade int, features array<int>").toArrow().combine_chunks().sort_by("id")
    grades = rows["grade"].to_numpy().astype(np.int64)
    if len(set(grades.tolist())) < 2:
        return None
    lengths = np.array([len(x) for x in rows["features"]])
    features = np.concatenate([c.flatten().to_numpy() for c in rows["features"].chunks]).astype(np.int64)
    return fit_grades(features, np.concatenate(([0], np.cumsum(lengths))), grades)


def _chances(model: GradeModel, texts: pa.Array) -> np.ndarray:
    """Per text, the probabilities of at least grade 1, 2, ..."""
    chances = [np.zeros((0, len(model.thresholds)))]
    for start in range(0, len(texts), SLICE_ROWS):
        part = texts.slice(start, SLICE_ROWS)
        features, begins = text_features(part)
        owner = np.repeat(np.arange(len(part)), np.diff(begins))
        chances.append(model.at_least(np.bincount(owner, model.weights[features], len(part))))
    return np.concatenate(chances)


def well_graded(documents: DataFrame, model: GradeModel | None, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The documents that have the best grade with probability ``least`` or more, with all their columns."""
    if model is None:
        return documents

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(_chances(model, texts)[:, -1] >= least)

    return documents.where(good(F.col(text_column)))


def grade_documents(documents: DataFrame, model: GradeModel | None, wanted: int | None = None, least: float = 0.5,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``expected_grade``, ``p_wanted`` and ``kept``.

    ``p_wanted`` is the probability of at least the ``wanted`` grade (the best by
    default), and documents with ``least`` or more are kept. Without a model all
    are kept and the numbers are null.
    """
    kept = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    if model is None:
        empty = F.lit(None).cast("double")
        return kept.select(F.col("id").alias(id_column), empty.alias("expected_grade"), empty.alias("p_wanted"), F.lit(True).alias("kept"))
    place = len(model.thresholds) - 1 if wanted is None else wanted - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = _chances(model, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance.sum(1)), pa.array(chance[:, place])], ["id", "grade", "p"])

    scored = kept.mapInArrow(run, "id bigint, grade double, p double")
    return scored.select(F.col("id").alias(id_column), F.col("grade").alias("expected_grade"), F.col("p").alias("p_wanted"), (F.col("p") >= least).alias("kept"))

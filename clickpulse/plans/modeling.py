"""Feature, label, split and evaluation jobs on the behaviour fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import evaluation as EV
from clickpulse.operators import features as FE
from clickpulse.operators import sampling as SA
from clickpulse.operators import search as K
from clickpulse.operators import sessions as SE
from clickpulse.operators.logs import clean_access_log
from clickpulse.plans import inputs as I


def _facts(spark: SparkSession, d: str, extra: list[str] | None = None) -> DataFrame:
    # As bytes, event ids take half the room in shuffles and keep their order.
    clean = clean_access_log(I.raw_log(spark, d), with_event_id=True).withColumn("event_id", F.unhex("event_id"))
    facts = SE.behaviour_facts(clean, I.sessions_dim(spark, d), I.users_dim(spark, d),
                               extra_columns=extra)
    return facts.withColumn("event_id", F.lower(F.hex("event_id")))


def _categorized(spark: SparkSession, d: str, facts: DataFrame) -> DataFrame:
    kws = K.search_keywords(I.searches(spark, d), drop_percent=True)
    kmap = K.keyword_category_map(kws, I.products(spark, d))
    return FE.resolve_event_category(facts, I.products(spark, d), kmap)


def normalize_states(spark: SparkSession, d: str) -> DataFrame:
    return FE.normalize_states(_facts(spark, d))


def session_labels(spark: SparkSession, d: str) -> DataFrame:
    return FE.session_labels(_facts(spark, d))


def event_deltas(spark: SparkSession, d: str) -> DataFrame:
    return FE.event_deltas(_facts(spark, d))


def session_prefix(spark: SparkSession, d: str, k: int = 5) -> DataFrame:
    return FE.session_prefix(_facts(spark, d), k)


def top_bigrams(spark: SparkSession, d: str) -> DataFrame:
    return FE.top_bigrams(_facts(spark, d))


def state_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    return FE.state_vocabulary(_facts(spark, d))


def previous_states(spark: SparkSession, d: str) -> DataFrame:
    return FE.previous_states(_facts(spark, d))


def session_sequences(spark: SparkSession, d: str, length: int = 50) -> DataFrame:
    return FE.session_sequences(_facts(spark, d), length)


def session_demographics(spark: SparkSession, d: str) -> DataFrame:
    return FE.session_demographics(_facts(spark, d))


def prelogin_events(spark: SparkSession, d: str, min_events: int = 2) -> DataFrame:
    return FE.prelogin_events(_facts(spark, d), min_events)


def resolve_event_category(spark: SparkSession, d: str) -> DataFrame:
    f = _facts(spark, d, ["query_params"])
    return _categorized(spark, d, f).select("session_id", "event_id", "category")


def _prelogin_with_categories(spark: SparkSession, d: str, facts: DataFrame | None = None) -> DataFrame:
    f = facts or _facts(spark, d, ["query_params"])
    return _categorized(spark, d, FE.prelogin_rows(f))


def revisit_features(spark: SparkSession, d: str) -> DataFrame:
    """Revisit and position ratios of every session's middle events."""
    return FE.revisit_features(_facts(spark, d))


def prelogin_features(spark: SparkSession, d: str) -> DataFrame:
    return FE.prelogin_features(_prelogin_with_categories(spark, d))


def category_pivot(spark: SparkSession, d: str) -> DataFrame:
    return FE.category_pivot(_prelogin_with_categories(spark, d))


def labelled_sessions(spark: SparkSession, d: str) -> DataFrame:
    feats = prelogin_features(spark, d)
    return FE.labelled_sessions(feats, FE.session_demographics(_facts(spark, d)))


def _scored(spark: SparkSession, d: str) -> DataFrame:
    return EV.depth_scores(_facts(spark, d))


def confusion_matrix(spark: SparkSession, d: str) -> DataFrame:
    return EV.confusion_matrix(_scored(spark, d))


def class_report(spark: SparkSession, d: str) -> DataFrame:
    return EV.class_report(_scored(spark, d))


def tune_threshold(spark: SparkSession, d: str) -> DataFrame:
    return EV.tune_threshold(spark, _scored(spark, d))


def average_precision(spark: SparkSession, d: str) -> DataFrame:
    return EV.average_precision(_scored(spark, d))


def class_weights(spark: SparkSession, d: str) -> DataFrame:
    return EV.class_weights(FE.session_labels(_facts(spark, d)))


def topk_accuracy(spark: SparkSession, d: str) -> DataFrame:
    return EV.topk_accuracy(FE.normalized(_facts(spark, d)))


def metrics_by_segment(spark: SparkSession, d: str) -> DataFrame:
    f = _facts(spark, d)
    demo = FE.session_demographics(f).filter(F.col("gender").isNotNull()) \
        .select("session_id", F.col("gender").alias("label"), "age")
    pred = (f.groupBy("session_id")
            .agg(F.max((F.col("current_state") == "/cart/add").cast("int")).alias("prediction")))
    return EV.metrics_by_segment(demo, pred)


def split_by_session(spark: SparkSession, d: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    labels = FE.session_labels(_facts(spark, d))
    return SA.split_by_key(labels, "session_id", fraction, seed).select("session_id", "is_test")


def split_stratified(spark: SparkSession, d: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    labels = FE.session_labels(_facts(spark, d))
    return SA.split_by_key(labels, "session_id", fraction, seed, by=["label"]) \
        .select("session_id", "label", "is_test")


def oversample_random(spark: SparkSession, d: str, ratio: float = 1.0, seed: int = 42) -> DataFrame:
    train = split_stratified(spark, d, seed=seed).filter(~F.col("is_test")).select("session_id", "label")
    return SA.oversample_random(train, ratio=ratio, seed=seed).select("session_id", "label")

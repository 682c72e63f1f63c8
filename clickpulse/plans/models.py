"""Model jobs: feature matrices, training, calibration, ensembles, search and scoring.

Each job fits on training rows only and reports on held-out rows; models are
saved below the session's checkpoint folder with their feature order and
decision threshold.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import evaluation as EV
from clickpulse.operators import features as FE
from clickpulse.operators import models as MO
from clickpulse.operators import sampling as SA
from clickpulse.operators import trips as TR
from clickpulse.plans import modeling as MD
from clickpulse.session import materialize, run_folder, stored
from clickpulse.sources.tables import read_table

PRELOGIN = ["n_events", "search_count_sum", "cart_item_count_sum", "page_depth_mean",
            "last_elapsed_mean", "unique_pages", "unique_categories", "start_hour", "start_weekday"]


def scale_features(spark: SparkSession, d: str) -> DataFrame:
    """Pre-login features standardized by mean and sample deviation."""
    return FE.scale_features(MD.prelogin_features(spark, d), PRELOGIN)


def session_features(spark: SparkSession, d: str, k: int = 5) -> DataFrame:
    """Drop-off features of each session's first k events."""
    f = MD._facts(spark, d)
    return FE.session_features(FE.session_prefix(f, k), FE.top_bigrams(f))


def _dropoff_rows(spark: SparkSession, d: str, k: int) -> tuple[DataFrame, list[str]]:
    # Stored, because the prefix, the state pairs and the labels come from it.
    f = stored(MD._facts(spark, d).select("session_id", "current_state", "next_state", "search_count", "cart_item_count",
                                          "page_depth", "event_time"), "dropoff_facts")
    feats = FE.session_features(FE.session_prefix(f, k), FE.top_bigrams(f))
    labels = FE.session_labels(f)
    split = SA.split_by_key(labels, "session_id", 0.2, 42, by=["label"])
    cols = [c for c in feats.columns if c != "session_id"]
    rows = MO.numeric_inputs(feats.join(split, "session_id"), cols)
    return materialize(rows), cols


def oversample_smote(spark: SparkSession, d: str, prefix: int = 5, neighbours: int = 5,
                     seed: int = 42) -> DataFrame:
    """Training sessions' early-session features plus synthetic minority rows
    interpolated towards one of each row's nearest minority rows."""
    rows, cols = _dropoff_rows(spark, d, prefix)
    train = rows.filter(~F.col("is_test"))
    return SA.smote(train, cols, k=neighbours, seed=seed)


def train_dropoff(spark: SparkSession, d: str, k: int = 5, max_iter: int = 1200) -> DataFrame:
    """Class-weighted boosted trees on early-session features; scores held-out sessions."""
    rows, cols = _dropoff_rows(spark, d, k)
    train = rows.filter(~F.col("is_test"))
    train = MO.with_class_weights(train, cap=1.5).withColumn(
        "is_valid", F.pmod(F.xxhash64(F.lit(7), "session_id"), F.lit(100)) < 15)
    model = MO.fit_gbt_early_stopped(train, cols, max_iter=max_iter)
    scored = MO.positive_probability(model.transform(rows.filter(F.col("is_test"))), "probability")
    threshold = 0.5
    MO.save_with_metadata(model, run_folder(spark, "dropoff_model"), cols, threshold)
    return scored.select("session_id", "probability",
                         (F.col("probability") >= threshold).cast("int").alias("prediction"))


def _gender_facts(spark: SparkSession, d: str) -> DataFrame:
    """Stored, because the features and the labels come from it."""
    facts = MD._facts(spark, d, ["query_params"])
    return stored(facts.drop("event_id", "user_id", "avg_response_time", "session_duration"), "gender_facts")


def _gender_features(spark: SparkSession, d: str, facts: DataFrame) -> DataFrame:
    pre = stored(MD._prelogin_with_categories(spark, d, facts).select(
        "session_id", "page_depth", "event_time", "search_count", "cart_item_count", "last_action_elapsed",
        "current_state", "category"), "prelogin")
    return FE.prelogin_features(pre).join(FE.category_pivot(pre), "session_id")


def _gender_rows(spark: SparkSession, d: str, facts: DataFrame | None = None,
                 feats: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    facts = facts or _gender_facts(spark, d)
    feats = feats or _gender_features(spark, d, facts)
    demo = FE.session_demographics(facts).filter(F.col("gender").isNotNull()) \
        .select("session_id", F.col("gender").alias("label"))
    cols = [c for c in feats.columns if c != "session_id"]
    rows = MO.numeric_inputs(feats.join(demo, "session_id"), cols)
    return materialize(SA.split_by_key(rows, "session_id", 0.2, 42, by=["label"])), cols


def _fit_gender(spark: SparkSession, d: str, method: str = "isotonic"):
    rows, cols = _gender_rows(spark, d)
    train, test = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))
    both = rows.select("session_id", *cols, "label")
    probs, fitted = MO.calibrated_probabilities(train, both, cols, method)
    scored = probs.join(rows.select("session_id", "label", "is_test"), "session_id")
    threshold = MO.best_threshold(scored.filter(~F.col("is_test")))
    return scored, test, cols, threshold, fitted


def prelogin_gender_model(spark: SparkSession, d: str) -> DataFrame:
    """Gender from pre-login behaviour: stratified split, standardized L2 logistic
    regression, 5-fold isotonic calibration, threshold tuned on training rows.
    Saves the fold models with feature order and threshold and writes the class report."""
    scored, _, cols, threshold, fitted = _fit_gender(spark, d)
    out = run_folder(spark, "gender_model")
    for i, (m, cal) in enumerate(fitted):
        MO.save_with_metadata(m, f"{out}/fold{i}", cols, threshold)
        cal.write().overwrite().save(f"{out}/fold{i}/calibrator")
    test = scored.filter(F.col("is_test")).withColumn(
        "prediction", (F.col("probability") >= threshold).cast("int"))
    EV.class_report(test).write.mode("overwrite").json(f"{out}/class_report")
    return test.select("session_id", "probability", "prediction")


def calibrate_scores(spark: SparkSession, d: str, method: str = "isotonic") -> DataFrame:
    """Cross-validated calibrated probabilities of held-out sessions."""
    scored, _, _, _, _ = _fit_gender(spark, d, method)
    return scored.filter(F.col("is_test")).select("session_id", "probability")


def score_table(spark: SparkSession, d: str) -> DataFrame:
    """Fit and save a pre-login gender scorer, then score every feature row with the
    saved model (features in saved order, NULL as 0, saved threshold)."""
    # Stored, because both the training rows and the scored table come from it.
    facts = _gender_facts(spark, d)
    table = materialize(_gender_features(spark, d, facts))
    rows, cols = _gender_rows(spark, d, facts, table)
    train = rows.filter(~F.col("is_test"))
    model = MO.logistic_pipeline(cols, 0.01).fit(train)
    threshold = MO.best_threshold(train.select("label", MO.logistic_probability(model).alias("probability")))
    path = run_folder(spark, "gender_scorer")
    MO.save_with_metadata(model, path, cols, threshold)
    # Stored, so that the result does not carry the model into later tasks.
    MO.score_table(spark, path, table).write.parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")


def train_next_state(spark: SparkSession, d: str) -> DataFrame:
    """Next page from the last three states and session context, class-weighted."""
    context = ["search_count", "cart_item_count", "page_depth", "last_action_elapsed"]
    # Stored, because the vocabulary, the previous states and the split come from it.
    f = stored(MD._facts(spark, d).select("session_id", F.unhex("event_id").alias("event_id"), "current_state",
                                          "next_state", *context), "next_state_facts")
    vocab = FE.state_vocabulary(f)
    rows = (FE.previous_states(f, ["next_state", *context]).filter(F.col("next_state") != "")
            .join(F.broadcast(vocab.select(F.col("state").alias("next_state"), F.col("state_id").alias("label"))),
                  "next_state")
            .select("session_id", "event_id", "state_id", "prev1", "prev2",
                    *[F.col(c).cast("double") for c in context], F.col("label").cast("double")))
    split = SA.split_by_key(FE.session_labels(f).select("session_id"), "session_id", 0.2, 42)
    rows = materialize(rows.join(split, "session_id"))
    train = MO.with_class_weights(rows.filter(~F.col("is_test")), cap=1.5)
    model = MO.next_state_pipeline().fit(train)
    scored = MO.unweighted_prediction(model.transform(rows.filter(F.col("is_test"))), train,
                                      model.stages[-1].numClasses)
    names = vocab.select(F.col("state_id").cast("double").alias("prediction"),
                         F.col("state").alias("predicted_state"))
    return (scored.join(names, "prediction", "left")
            .select("session_id", F.lower(F.hex("event_id")).alias("event_id"), "predicted_state", "probability"))


FARE_FEATURES = ["distance_km", "hour_code", "am_pm_code", "weekday_code", "pickup_longitude",
                 "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "passenger_count"]


def train_fare(spark: SparkSession, d: str) -> DataFrame:
    """Boosted-tree fare regression; the first 80% of trips by key train it."""
    trips = read_table(spark, d, "trips").dropDuplicates(["key"])
    coords = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    ok = F.col("fare_amount") > 0
    for c in coords:
        ok = ok & F.col(c).isNotNull() & (F.col(c) != 0)
    t = trips.filter(ok)
    rows = t.join(TR.trip_features(t).drop("hour", "am_pm", "weekday"), "key")
    rows = MO.numeric_inputs(rows, FARE_FEATURES)
    rows = materialize(SA.ordered_split(rows, "key", 0.2))
    model = MO.fare_pipeline(FARE_FEATURES).fit(rows.filter(~F.col("is_test")))
    return (model.transform(rows.filter(F.col("is_test")))
            .select("key", "fare_amount", F.col("prediction").alias("predicted_fare")))


def train_vector_classifier(spark: SparkSession, d: str) -> DataFrame:
    """Ten-class feed-forward network (one hidden layer of 128) on embedding vectors."""
    e = read_table(spark, d, "embeddings").filter(F.col("label").isNotNull())
    dim = e.select(F.max(F.size("embedding"))).first()[0]
    if e.filter(F.size("embedding").isNull() | (F.size("embedding") != dim)).limit(1).count():
        raise ValueError("some embeddings are null or of another length")
    e = e.withColumn("features", array_to_vector("embedding")) \
        .withColumn("label", F.col("label").cast("double"))
    rows = materialize(SA.split_by_key(e, "vec_id", 0.2, 42))
    classes = int(e.agg(F.max("label")).first()[0]) + 1
    model = MO.vector_classifier_pipeline(dim, max(classes, 10)).fit(rows.filter(~F.col("is_test")))
    return (model.transform(rows.filter(F.col("is_test")))
            .select("vec_id", F.col("label").cast("int"), F.col("prediction").cast("int")))


def _labelled_split(spark: SparkSession, d: str):
    rows, cols = _gender_rows(spark, d)
    train = rows.filter(~F.col("is_test")).drop("is_test")
    # Stored, because every fit reads it many times.
    inner = materialize(SA.split_by_key(train, "session_id", 0.25, 7, by=["label"]))
    return inner.filter(~F.col("is_test")), inner.filter(F.col("is_test")), \
        rows.filter(F.col("is_test")), cols


def search_hyperparameters(spark: SparkSession, d: str, trials: int = 40, seed: int = 42) -> DataFrame:
    """Sampled logistic-regression settings scored by validation macro-F1."""
    train, valid, _, cols = _labelled_split(spark, d)
    settings = MO.sample_settings(trials, seed)
    metrics = MO.search_settings(train, valid, cols, settings)
    best = max(range(trials), key=lambda i: (metrics[i], -i))
    rows = [(i, f"regParam={s['regParam']:.6g}, penalty={s['penalty']}", float(metrics[i]), i == best)
            for i, s in enumerate(settings)]
    return spark.createDataFrame(rows, "trial int, params string, metric double, best boolean")


def bagged_ensemble(spark: SparkSession, d: str, fits: int = 20) -> DataFrame:
    """Bootstrap-bagged logistic fits, best prefix by validation macro-F1."""
    train, valid, test, cols = _labelled_split(spark, d)
    p = MO.bootstrap_ensemble(train, valid, test, cols, fits=fits)
    return p.select("session_id", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def select_model(spark: SparkSession, d: str, regs: tuple = (0.001, 0.1, 1.0)) -> DataFrame:
    """Tune one threshold on the candidates' mean validation score, then pick the
    candidate with the best macro-F1 at it."""
    train, valid, _, cols = _labelled_split(spark, d)
    scored = valid.select("label", *[MO.logistic_probability(MO.logistic_pipeline(cols, r).fit(train)).alias(f"p{i}")
                                     for i, r in enumerate(regs)])
    mean = sum(F.col(f"p{i}") for i in range(len(regs))) / F.lit(float(len(regs)))
    threshold = MO.best_threshold(scored.withColumn("probability", mean))
    f1s = [MO.macro_f1(scored.withColumn("prediction", (F.col(f"p{i}") >= threshold).cast("int")))
           for i in range(len(regs))]
    best = max(range(len(regs)), key=lambda i: (f1s[i], -i))
    rows = [(f"logistic regParam={r}", threshold, float(f1s[i]), i == best) for i, r in enumerate(regs)]
    return spark.createDataFrame(rows, "candidate string, threshold double, macro_f1 double, chosen boolean")

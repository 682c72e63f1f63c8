"""Calibrated scores and the choice among candidates, each on its held-out sessions."""
from pyspark.sql import functions as F
from clickpulse.plans import models


def test_calibrated_scores_and_chosen_model(spark, sf_dir):
    scores = models.calibrate_scores(spark, sf_dir).collect()
    assert len(scores) > 20 and len({r.session_id for r in scores}) == len(scores)
    assert all(0 <= r.probability <= 1 for r in scores)
    candidates = models.select_model(spark, sf_dir).collect()
    best = max(candidates, key=lambda r: r.macro_f1)
    assert len(candidates) == 3 and [r.chosen for r in candidates].count(True) == 1
    assert next(r for r in candidates if r.chosen).macro_f1 == best.macro_f1 and len({r.threshold for r in candidates}) == 1


def _sessions(spark):
    return spark.range(300).selectExpr("id AS session_id", "CAST(id % 7 AS DOUBLE) AS a", "id % 5 = 0 AS is_test",
                                       "CAST(id % 7 + pmod(hash(id), 5) > 5 AS INT) AS label")


def test_fits_read_stored_training_rows(spark, monkeypatch):
    monkeypatch.setattr(models, "_gender_rows", lambda *_: (_sessions(spark), ["a"]))
    train, valid, test, _ = models._labelled_split(spark, "")
    assert "Window" not in train._jdf.queryExecution().toString()
    assert (train.count() + valid.count(), test.count()) == (240, 60)


def test_scored_table_builds_its_features_once(spark, monkeypatch):
    events = spark.range(400).selectExpr(
        "CAST(id DIV 2 AS STRING) AS session_id", "id % 2 + 1 AS page_depth", "timestamp_seconds(id * 977) AS event_time",
        "pmod(hash(id), 3) AS search_count", "id % 2 AS cart_item_count", "CAST(id % 11 AS DOUBLE) AS last_action_elapsed",
        "'/' AS current_state", "IF(id % 3 = 0, 'Books', 'Home') AS category", "IF(pmod(hash(id DIV 2), 2) = 0, 'F', 'M') AS gender",
        "30 AS age", "'7' AS log_user_id")
    built = []
    monkeypatch.setattr(models.MD, "_prelogin_with_categories", lambda *_: built.append(1) or events)
    monkeypatch.setattr(models.MD, "_facts", lambda *_: events)
    assert models.score_table(spark, "").count() == 200
    assert len(built) == 1


def test_labels_and_features_share_one_set_of_facts(spark, monkeypatch):
    events = spark.range(400).selectExpr(
        "CAST(id DIV 2 AS STRING) AS session_id", "id % 2 + 1 AS page_depth", "timestamp_seconds(id * 977) AS event_time",
        "0 AS search_count", "0 AS cart_item_count", "0.0D AS last_action_elapsed", "'/' AS current_state", "'/' AS next_state",
        "'Books' AS category", "IF(id DIV 2 % 2 = 0, 'F', 'M') AS gender", "30 AS age", "CAST(NULL AS STRING) AS log_user_id")
    built = []
    monkeypatch.setattr(models.MD, "_facts", lambda *_: built.append(1) or events)
    monkeypatch.setattr(models.MD, "_categorized", lambda spark, d, facts: facts)
    rows, _ = models._gender_rows(spark, "")
    assert (rows.count(), len(built)) == (200, 1)

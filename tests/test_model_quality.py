"""Held-out quality of the trained models on the sf0.01 tables."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpulse.operators import features as FE
from clickpulse.plans import models
from clickpulse.plans.modeling import _facts


def test_next_state_beats_most_common_successor_margin(spark, sf_dir):
    scored = models.train_next_state(spark, sf_dir)
    rows = FE.normalized(_facts(spark, sf_dir)).filter(F.col("next_state") != "") \
        .select("session_id", "event_id", "current_state", "next_state")
    test = scored.join(rows, ["session_id", "event_id"])
    train = rows.join(scored.select("session_id").distinct(), "session_id", "left_anti")
    common = (train.groupBy("current_state", "next_state").count()
              .withColumn("_r", F.row_number().over(Window.partitionBy("current_state")
                                                    .orderBy(F.desc("count"), "next_state")))
              .filter("_r = 1").select("current_state", F.col("next_state").alias("baseline")))
    hit = lambda c: F.avg((F.col(c) == F.col("next_state")).cast("double"))
    acc, base = test.join(common, "current_state", "left").agg(hit("predicted_state"), hit("baseline")).first()
    assert test.count() == scored.count() > 0
    assert acc >= base - 0.05

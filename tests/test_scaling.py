"""Feature scaling against a direct computation on built rows."""

import statistics

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.features import scale_features


def test_standard_scaling_matches_direct_computation(spark):
    rows = [("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", None, 5.0), ("d", 10.0, 5.0), ("e", 2.0, 5.0)]
    df = spark.createDataFrame(rows, "session_id string, x double, flat double")
    got = {r["session_id"]: r for r in scale_features(df, ["x", "flat"]).collect()}
    xs = [r[1] for r in rows if r[1] is not None]
    m, s = statistics.mean(xs), statistics.stdev(xs)
    for key, x, _ in rows:
        if x is None:
            assert got[key]["x"] is None
        else:
            assert got[key]["x"] == pytest.approx((x - m) / s)
        assert got[key]["flat"] == 0.0          # zero spread scales to 0


def test_unknown_method_is_rejected(spark):
    df = spark.createDataFrame([("a", 1.0)], "session_id string, x double")
    with pytest.raises(ValueError):
        scale_features(df, ["x"], method="minmax")


def test_scaling_computes_its_input_before_the_result_is_read(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(x):
        seen.add(1)
        return float(x)

    rows = spark.range(10).select(F.col("id").alias("session_id"), F.udf(counted, "double")("id").alias("x"))
    scaled = scale_features(rows, ["x"])
    before = seen.value
    assert scaled.count() == len(scaled.collect()) == 10
    assert before >= 10 and seen.value == before

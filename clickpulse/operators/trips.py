"""Taxi trip features and fare-error reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import haversine_km


def _code(df: DataFrame, col: str) -> DataFrame:
    """0-based position of ``col`` among its distinct values in ascending order.

    The value set is small by construction (hours, AM/PM, weekdays), so the
    ranking window runs over at most 24 rows.
    """
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    coded = values.select(col, (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int")
                          .alias(f"{col}_code"))
    return df.join(F.broadcast(coded), col, "left")


def trip_features(trips: DataFrame, shift_hours: int = -4) -> DataFrame:
    """Haversine distance and local-time (UTC shifted by ``shift_hours``) features."""
    t = F.try_to_timestamp(F.regexp_replace("pickup_datetime", " UTC$", " +0000"),
                           F.lit("yyyy-MM-dd HH:mm:ss Z"))
    local = t + F.make_interval(hours=F.lit(shift_hours))
    f = trips.select(
        "key",
        haversine_km(F.col("pickup_latitude"), F.col("pickup_longitude"),
                     F.col("dropoff_latitude"), F.col("dropoff_longitude")).alias("distance_km"),
        F.hour(local).alias("hour"),
        F.when(F.hour(local) < 12, "AM").when(local.isNotNull(), "PM").alias("am_pm"),
        F.date_format(local, "EEE").alias("weekday"))
    for c in ("hour", "am_pm", "weekday"):
        f = _code(f, c)
    return f.select("key", "distance_km", "hour", "am_pm", "weekday", "hour_code",
                    "am_pm_code", "weekday_code")


def regression_report(trips: DataFrame, intercept: float = 2.5, per_km: float = 1.5) -> DataFrame:
    """Per trip: fare, a distance-based prediction, its absolute error, and the RMSE
    over all rows (computed once as a scalar and attached to every row)."""
    rows = trips.filter(F.col("fare_amount").isNotNull() & F.col("pickup_latitude").isNotNull()
                        & F.col("pickup_longitude").isNotNull() & F.col("dropoff_latitude").isNotNull()
                        & F.col("dropoff_longitude").isNotNull())
    dist = haversine_km(F.col("pickup_latitude"), F.col("pickup_longitude"),
                        F.col("dropoff_latitude"), F.col("dropoff_longitude"))
    p = rows.select("key", "fare_amount", (F.lit(intercept) + F.lit(per_km) * dist).alias("prediction"))
    err = F.col("prediction") - F.col("fare_amount")
    rmse = p.agg(F.sqrt(F.avg(err * err))).scalar()
    return p.select("key", "fare_amount", "prediction", F.abs(err).alias("abs_error"),
                    rmse.alias("rmse"))


def normalize_scores(vectors: DataFrame, classes: int = 10, tolerance: float = 1e-3) -> DataFrame:
    """Scores (first ``classes`` elements) to probabilities, top class, confidence,
    and a one-hot label. Scores already forming a distribution are kept."""
    s = F.transform(F.slice("embedding", 1, classes), lambda x: x.cast("double"))
    total = F.aggregate(s, F.lit(0.0), lambda a, x: a + x)
    is_dist = F.forall(s, lambda x: x.between(0.0, 1.0)) & (F.abs(total - F.lit(1.0)) <= tolerance)
    m = F.array_max(s)
    e = F.transform(s, lambda x: F.exp(x - m))
    z = F.aggregate(e, F.lit(0.0), lambda a, x: a + x)
    probs = F.when(is_dist, s).otherwise(F.transform(e, lambda x: x / z))
    v = vectors.filter(F.size("embedding") >= classes).select("vec_id", "label", probs.alias("probs"))
    top = F.array_position("probs", F.array_max("probs")).cast("int") - 1
    return v.select("vec_id", "probs", top.alias("top_class"),
                    F.element_at("probs", top + 1).alias("confidence"),
                    F.transform(F.sequence(F.lit(0), F.lit(classes - 1)),
                                lambda i: F.when(i == F.col("label"), 1).otherwise(0)).alias("one_hot"))

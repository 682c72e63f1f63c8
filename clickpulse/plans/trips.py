"""Taxi trip and score-vector jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import trips as TR
from clickpulse.sources.tables import read_table


def trip_features(spark: SparkSession, d: str) -> DataFrame:
    return TR.trip_features(read_table(spark, d, "trips"))


def regression_report(spark: SparkSession, d: str) -> DataFrame:
    return TR.regression_report(read_table(spark, d, "trips"))


def normalize_scores(spark: SparkSession, d: str) -> DataFrame:
    return TR.normalize_scores(read_table(spark, d, "embeddings"))

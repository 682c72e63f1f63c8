"""Report jobs over the access log (traffic, funnel, search, journeys)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import logs as L
from clickpulse.operators import reports as R
from clickpulse.plans import inputs as I


def clean_access_log(spark: SparkSession, d: str) -> DataFrame:
    """Typed, conformed and validated request events."""
    return I.clean_log(spark, d)


def validation_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows surviving each successive validation test."""
    return L.validation_counts(I.raw_log(spark, d))


def funnel_counts(spark: SparkSession, d: str) -> DataFrame:
    """Product-view, cart-add and checkout request counts."""
    return R.funnel_counts(I.raw_log(spark, d))


def status_distribution(spark: SparkSession, d: str) -> DataFrame:
    return R.status_distribution(I.raw_log(spark, d))


def product_clicks(spark: SparkSession, d: str) -> DataFrame:
    return R.product_clicks(I.raw_log(spark, d))


def product_clicks_named(spark: SparkSession, d: str) -> DataFrame:
    return R.product_clicks_named(I.raw_log(spark, d), I.products(spark, d))


def traffic_sources(spark: SparkSession, d: str) -> DataFrame:
    return R.traffic_sources(I.raw_log(spark, d))


def category_pageviews(spark: SparkSession, d: str) -> DataFrame:
    return R.category_pageviews(I.raw_log(spark, d))


def login_rate(spark: SparkSession, d: str) -> DataFrame:
    return R.login_rate(I.raw_log(spark, d))


def keyword_frequency(spark: SparkSession, d: str) -> DataFrame:
    return R.keyword_frequency(I.raw_log(spark, d))


def pageviews_hourly(spark: SparkSession, d: str) -> DataFrame:
    return R.pageviews_hourly(I.raw_log(spark, d))


def endpoint_error_rate(spark: SparkSession, d: str) -> DataFrame:
    return R.endpoint_error_rate(I.raw_log(spark, d))


def cumulative_visits(spark: SparkSession, d: str) -> DataFrame:
    return R.cumulative_visits(I.raw_log(spark, d))


def session_journey_flags(spark: SparkSession, d: str) -> DataFrame:
    return R.session_journey_flags(I.raw_log(spark, d), I.orders(spark, d))


def daily_active_users(spark: SparkSession, d: str, start: str = "2025-07-01",
                       end: str = "2025-07-30") -> DataFrame:
    return R.daily_active_users(I.clean_log(spark, d), I.sessions_dim(spark, d), start, end)


def keyword_conversion(spark: SparkSession, d: str) -> DataFrame:
    return R.keyword_conversion(I.raw_log(spark, d), I.orders(spark, d))


def popular_products(spark: SparkSession, d: str) -> DataFrame:
    return R.popular_products(I.raw_log(spark, d), I.orders(spark, d))

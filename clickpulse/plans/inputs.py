"""Current tables and clean inputs derived from a data folder (shared by jobs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import cdc
from clickpulse.operators.logs import clean_access_log
from clickpulse.sources.tables import read_access_log, read_changes


def raw_log(spark: SparkSession, d: str) -> DataFrame:
    return read_access_log(spark, d)


def clean_log(spark: SparkSession, d: str, with_event_id: bool = False) -> DataFrame:
    return clean_access_log(read_access_log(spark, d), with_event_id)


def orders(spark: SparkSession, d: str) -> DataFrame:
    return cdc.current_orders(read_changes(spark, d, "cdc_orders"))


def products(spark: SparkSession, d: str) -> DataFrame:
    return cdc.current_products(read_changes(spark, d, "cdc_products"))


def users(spark: SparkSession, d: str) -> DataFrame:
    return cdc.users_snapshot(read_changes(spark, d, "cdc_users"))


def users_dim(spark: SparkSession, d: str) -> DataFrame:
    return cdc.users_dim(read_changes(spark, d, "cdc_users"))


def sessions_dim(spark: SparkSession, d: str) -> DataFrame:
    return cdc.sessions_dim(read_changes(spark, d, "cdc_sessions"))


def sessions(spark: SparkSession, d: str) -> DataFrame:
    return cdc.current_sessions(read_changes(spark, d, "cdc_sessions"))


def cart(spark: SparkSession, d: str) -> DataFrame:
    return cdc.cart_events(read_changes(spark, d, "cdc_cart_logs"))


def history(spark: SparkSession, d: str) -> DataFrame:
    return cdc.user_history(read_changes(spark, d, "cdc_users_logs"))


def reviews(spark: SparkSession, d: str) -> DataFrame:
    return cdc.reviews(read_changes(spark, d, "cdc_reviews"))


def searches(spark: SparkSession, d: str) -> DataFrame:
    return cdc.search_logs(read_changes(spark, d, "cdc_search_logs"))

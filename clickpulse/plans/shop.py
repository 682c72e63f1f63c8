"""Jobs over the shop database's change streams: current tables, sales,
catalog, cart, review, user and session reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import audience as A
from clickpulse.operators import baskets, capture
from clickpulse.operators import cdc
from clickpulse.operators import sales as S
from clickpulse.operators import search as K
from clickpulse.plans import inputs as I
from clickpulse.session import run_folder
from clickpulse.sources.tables import read_changes, read_table


def users_dim(spark: SparkSession, d: str) -> DataFrame:
    return I.users_dim(spark, d)


def sessions_dim(spark: SparkSession, d: str) -> DataFrame:
    return I.sessions_dim(spark, d)


def current_orders(spark: SparkSession, d: str) -> DataFrame:
    return I.orders(spark, d)


def current_products(spark: SparkSession, d: str) -> DataFrame:
    return I.products(spark, d)


def order_change_view(spark: SparkSession, d: str) -> DataFrame:
    return cdc.order_change_view(read_changes(spark, d, "cdc_orders"))


def cdc_change_rows(spark: SparkSession, d: str) -> DataFrame:
    return cdc.order_change_rows(read_changes(spark, d, "cdc_orders"))


def total_sales(spark: SparkSession, d: str, start: str = "2025-07-01 00:00:00",
                end: str = "2025-07-31 00:00:00") -> DataFrame:
    return S.total_sales(I.orders(spark, d), start, end)


def category_sales_share(spark: SparkSession, d: str) -> DataFrame:
    return S.category_sales_share(I.orders(spark, d), I.products(spark, d))


def purchase_rate_by_segment(spark: SparkSession, d: str) -> DataFrame:
    return S.purchase_rate_by_segment(I.users(spark, d), I.orders(spark, d))


def repeat_purchase_rate(spark: SparkSession, d: str) -> DataFrame:
    return S.repeat_purchase_rate(I.orders(spark, d), I.products(spark, d))


def avg_items_per_order(spark: SparkSession, d: str) -> DataFrame:
    return S.avg_items_per_order(I.orders(spark, d))


def hourly_revenue(spark: SparkSession, d: str) -> DataFrame:
    return S.hourly_revenue(I.orders(spark, d))


def order_heatmap(spark: SparkSession, d: str, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    return S.order_heatmap(I.orders(spark, d), start, end)


def top_product_sales(spark: SparkSession, d: str) -> DataFrame:
    return S.top_product_sales(I.orders(spark, d), I.products(spark, d))


def user_product_order_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per-minute order rows of known users, appended to a day-partitioned table."""
    from pyspark.sql import functions as F
    out = S.user_product_order_counts(I.orders(spark, d), I.users(spark, d))
    path = run_folder(spark, "user_product_order_counts")
    (out.withColumn("day", F.to_date("minute")).write.mode("append")
     .partitionBy("day").parquet(path))
    return spark.read.parquet(path).select("minute", "user_id", "product_id", "gender", "age",
                                           "order_rows")


def cart_actions_hourly(spark: SparkSession, d: str) -> DataFrame:
    return S.cart_actions_hourly(I.cart(spark, d))


def cart_orders_products(spark: SparkSession, d: str) -> DataFrame:
    return S.cart_orders_products(I.cart(spark, d), I.orders(spark, d), I.products(spark, d))


def cart_conversion(spark: SparkSession, d: str) -> DataFrame:
    return S.cart_conversion(cart_orders_products(spark, d))


def cart_totals(spark: SparkSession, d: str) -> DataFrame:
    return S.cart_totals(I.cart(spark, d), I.products(spark, d))


def order_history(spark: SparkSession, d: str) -> DataFrame:
    return S.order_history(I.orders(spark, d), I.products(spark, d))


def category_listing(spark: SparkSession, d: str) -> DataFrame:
    return S.category_listing(I.products(spark, d))


def product_ratings(spark: SparkSession, d: str) -> DataFrame:
    return S.product_ratings(I.products(spark, d), I.reviews(spark, d))


def latest_reviews(spark: SparkSession, d: str) -> DataFrame:
    return S.latest_reviews(I.reviews(spark, d), I.users(spark, d))


def rating_trend(spark: SparkSession, d: str, grain: str = "day") -> DataFrame:
    return S.rating_trend(I.reviews(spark, d), I.products(spark, d), grain)


def search_term_counts(spark: SparkSession, d: str) -> DataFrame:
    return S.search_term_counts(I.searches(spark, d))


def search_products(spark: SparkSession, d: str) -> DataFrame:
    return K.search_products(K.search_keywords(I.searches(spark, d)), I.products(spark, d))


def keyword_category_map(spark: SparkSession, d: str) -> DataFrame:
    kws = K.search_keywords(I.searches(spark, d), drop_percent=True)
    return K.keyword_category_map(kws, I.products(spark, d))


def new_users_total(spark: SparkSession, d: str) -> DataFrame:
    return A.new_users_total(I.history(spark, d))


def new_users_hourly(spark: SparkSession, d: str, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    return A.new_users_hourly(I.history(spark, d), start, end)


def signups_and_deletions(spark: SparkSession, d: str) -> DataFrame:
    return A.signups_and_deletions(I.history(spark, d))


def visitors_by_session(spark: SparkSession, d: str) -> DataFrame:
    return A.visitors_by_session(I.sessions(spark, d))


def visitors_by_user(spark: SparkSession, d: str) -> DataFrame:
    return A.visitors_by_user(I.sessions(spark, d))


def session_length_summary(spark: SparkSession, d: str, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    return A.session_length_summary(I.sessions(spark, d), start, end)


def session_duration_hourly(spark: SparkSession, d: str) -> DataFrame:
    return A.session_duration_hourly(I.sessions(spark, d))


def multi_session_hours(spark: SparkSession, d: str) -> DataFrame:
    return A.multi_session_hours(I.sessions(spark, d))


def daily_signups(spark: SparkSession, d: str) -> DataFrame:
    return A.daily_signups(read_changes(spark, d, "cdc_users"))


def user_segments(spark: SparkSession, d: str) -> DataFrame:
    return A.user_segments(I.users(spark, d))


def extract_page_fields(spark: SparkSession, d: str) -> DataFrame:
    """Category and first linked product ids of every stored page of the shop."""
    return K.extract_page_fields(read_table(spark, d, "shop_pages"))


def products_bought_together(spark: SparkSession, d: str) -> DataFrame:
    """Pairs of products ordered in the same session, with how much more often than by chance."""
    return baskets.pairs_in_baskets(I.orders(spark, d), "session_id", "product_id").withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def signup_retention(spark: SparkSession, d: str) -> DataFrame:
    """Share of each sign-up week's users who are active in each later week."""
    return A.signup_retention(I.history(spark, d), I.clean_log(spark, d))


def capture_audit(spark: SparkSession, d: str) -> DataFrame:
    """Compare the actions in the log with those in the change streams, and store those that one of them lacks."""
    changes = [read_changes(spark, d, f"cdc_{name}") for name in ("cart_logs", "orders", "reviews", "search_logs")]
    folder = run_folder(spark, "capture_audit")
    capture.captured_actions(I.clean_log(spark, d), *changes).write.parquet(f"{folder}/actions")
    actions = spark.read.parquet(f"{folder}/actions")
    capture.missing_actions(actions).write.parquet(f"{folder}/missing")
    return capture.capture_audit(actions)

"""Sales, catalog, cart and review reports over current shop tables.

Inputs are the current tables derived from the change streams
(``operators.cdc``): orders with decimal prices and timestamp times,
products, cart events, reviews and search logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import percent_text
from clickpulse.operators.reports import top_k

MONEY = "decimal(20,2)"


def amount() -> F.Column:
    return F.col("price") * F.col("quantity")


def total_sales(orders: DataFrame, start: str | None = "2025-07-01 00:00:00",
                end: str | None = "2025-07-31 00:00:00") -> DataFrame:
    """Sum of price * quantity for start <= order_time <= end, as ``1,234.50`` text."""
    o = orders
    if start is not None:
        o = o.filter(F.col("order_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        o = o.filter(F.col("order_time") <= F.lit(end).cast("timestamp"))
    total = F.coalesce(F.sum(amount()), F.lit(0)).cast(MONEY)
    return o.agg(F.format_number(F.round(total, 2), 2).alias("total_sales"))


def category_sales_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per product category and percent of all sales.

    The denominator covers every order, also those with no catalog product.
    """
    per_cat = (orders.join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
               .groupBy("category").agg(F.sum(amount()).cast(MONEY).alias("category_sales")))
    total = orders.agg(F.sum(amount())).scalar()
    return per_cat.withColumn("sales_ratio", percent_text(F.col("category_sales"), total))


def purchase_rate_by_segment(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of users who bought, per gender and age band (oldest band first)."""
    age = F.col("age")
    band = (F.when(age < 20, "under 20").when(age < 30, "20s").when(age < 40, "30s")
            .when(age < 50, "40s").otherwise("50 and over"))
    band_order = (F.when(age < 20, 1).when(age < 30, 2).when(age < 40, 3)
                  .when(age < 50, 4).otherwise(5))
    buyers = (orders.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
              .withColumn("buyer", F.col("user_id")))
    seg = (users.filter(F.col("gender").isNotNull())
           .select("user_id", "gender", band.alias("age_group"), band_order.alias("_o"))
           .join(buyers, "user_id", "left")
           .groupBy("gender", "age_group", "_o")
           .agg(F.round(F.countDistinct("buyer") / F.countDistinct("user_id"), 2)
                .alias("purchase_rate")))
    return seg.orderBy(F.col("gender").asc(), F.col("_o").desc()).drop("_o")


def repeat_purchase_rate(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog product: buyers, buyers with more than one order, and their share."""
    per_buyer = (orders.filter(F.col("user_id").isNotNull())
                 .groupBy("product_id", "user_id")
                 .agg(F.countDistinct("order_id").alias("n")))
    per_product = per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") > 1).alias("repeat_buyers"))
    return (per_product.join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
            .withColumn("repeat_rate", percent_text(F.col("repeat_buyers"), F.col("buyers")))
            .select("product_id", "name", "buyers", "repeat_buyers", "repeat_rate"))


def avg_items_per_order(orders: DataFrame) -> DataFrame:
    """Mean of the quantity summed per order id, 2 places."""
    per_order = orders.groupBy("order_id").agg(F.sum("quantity").alias("q"))
    return per_order.agg(F.round(F.avg("q"), 2).alias("avg_items"))


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Sales amount per UTC hour of order time."""
    return (orders.filter(F.col("order_time").isNotNull())
            .groupBy(F.date_trunc("hour", "order_time").alias("hour"))
            .agg(F.sum(amount()).cast(MONEY).alias("revenue")))


def order_heatmap(orders: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Order rows per hour of day and minute of hour, start <= order_time < end."""
    o = orders.filter(F.col("order_time").isNotNull())
    if start is not None:
        o = o.filter(F.col("order_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        o = o.filter(F.col("order_time") < F.lit(end).cast("timestamp"))
    return (o.groupBy(F.hour("order_time").alias("hour_of_day"),
                      F.minute("order_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("orders")))


def top_product_sales(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Hourly sales of the k products with the highest total sales.

    Totals are ranked with a distributed take-ordered; the k winners (a
    bounded set) are broadcast back onto the hourly series.
    """
    o = orders.filter(F.col("product_id").isNotNull())
    totals = o.groupBy("product_id").agg(F.sum(amount()).alias("total"))
    top = totals.orderBy(F.col("total").desc_nulls_last(), F.col("product_id")).limit(k) \
        .select("product_id")
    hourly = (o.filter(F.col("order_time").isNotNull())
              .groupBy("product_id", F.date_trunc("hour", "order_time").alias("hour"))
              .agg(F.sum(amount()).cast(MONEY).alias("revenue")))
    names = products.select(F.col("id").alias("product_id"), "name")
    return (hourly.join(F.broadcast(top), "product_id", "left_semi")
            .join(names, "product_id", "left")
            .select("product_id", "name", "hour", "revenue"))


def user_product_order_counts(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Order rows per minute, user and product for known users, with gender and age."""
    j = orders.join(users.select("user_id", "gender", "age"), "user_id")
    return (j.groupBy(F.date_trunc("minute", "order_time").alias("minute"), "user_id",
                      "product_id", "gender", "age")
            .agg(F.count(F.lit(1)).alias("order_rows")))


CART_ACTIONS = ["ADDED", "UPDATED", "REMOVED", "CHECKED_OUT"]


def cart_actions_hourly(cart: DataFrame) -> DataFrame:
    """Cart events per hour and action; unknown or missing types are ``other``."""
    action = F.when(F.col("event_type").isin(CART_ACTIONS), F.col("event_type")).otherwise("other")
    return (cart.groupBy(F.date_trunc("hour", "event_time").alias("hour"), action.alias("action"))
            .agg(F.count("cart_id").alias("events")))


def cart_orders_products(cart: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Cart events with same-day orders of the user and product, and product details."""
    c = cart.withColumn("_day", F.to_date("event_time"))
    o = orders.select("user_id", "product_id", F.to_date("order_time").alias("_day"),
                      "order_id", F.col("quantity").alias("order_quantity"))
    p = products.select(F.col("id").alias("product_id"), "category",
                        F.col("price").alias("product_price"))
    return (c.join(o, ["user_id", "product_id", "_day"], "left")
            .join(p, "product_id")
            .select("log_id", "cart_id", "event_type", "event_time", "user_id", "product_id",
                    "order_id", F.col("order_quantity").alias("quantity"), "category",
                    "product_price"))


def cart_conversion(facts: DataFrame) -> DataFrame:
    """Per year and product: carts added, carts checked out, and 100 x their ratio."""
    agg = (facts.groupBy(F.year("event_time").alias("year"), "product_id")
           .agg(F.countDistinct(F.when(F.col("event_type") == "ADDED", F.col("cart_id")))
                .alias("added_carts"),
                F.countDistinct(F.when(F.col("event_type") == "CHECKED_OUT", F.col("cart_id")))
                .alias("checked_out_carts")))
    return agg.withColumn("conversion", F.when(
        F.col("added_carts") > 0,
        F.lit(100.0) * F.col("checked_out_carts") / F.col("added_carts")))


def cart_totals(cart: DataFrame, products: DataFrame) -> DataFrame:
    """Open cart lines with names, line totals and each session's cart total.

    A cart id names one session and product, so a session has at most one
    line per catalog product; the per-session window is bounded by the catalog.
    """
    version = F.struct("event_time", "log_id")
    last = (cart.groupBy("cart_id")
            .agg(F.max_by(F.struct("session_id", "product_id", "new_quantity", "price",
                                   "event_type"), version).alias("v"))
            .select("cart_id", "v.*"))
    open_lines = last.filter((F.coalesce("event_type", F.lit("")) != "CHECKED_OUT")
                             & (F.col("new_quantity") > 0))
    lines = (open_lines.join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
             .withColumn("line_total",
                         (F.col("price").try_cast("decimal(10,2)") * F.col("new_quantity"))
                         .cast(MONEY)))
    return lines.select(
        "cart_id", "session_id", "product_id", "name", F.col("new_quantity").alias("quantity"),
        "line_total",
        F.sum("line_total").over(Window.partitionBy("session_id")).cast(MONEY).alias("session_total"))


def order_history(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each user's orders with product name and line total, newest first."""
    j = (orders.filter(F.col("user_id").isNotNull())
         .join(products.select(F.col("id").alias("product_id"), "name"), "product_id"))
    w = Window.partitionBy("user_id").orderBy(F.col("order_time").desc(), F.col("order_id"))
    return j.select("user_id", F.row_number().over(w).cast("int").alias("seq"), "order_id",
                    "product_id", "name", "quantity", amount().cast(MONEY).alias("line_total"),
                    "order_time")


def category_listing(products: DataFrame) -> DataFrame:
    """Products with a category, as (category, id, name)."""
    return products.filter(F.col("category").isNotNull()).select("category", "id", "name")


def product_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every product with its mean rating (NULL if unreviewed) and review count."""
    per_product = reviews.groupBy("product_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_count"))
    return (products.select("id", "name")
            .join(per_product.withColumnRenamed("product_id", "id"), "id", "left")
            .select("id", "name", "avg_rating",
                    F.coalesce("review_count", F.lit(0)).alias("review_count")))


def latest_reviews(reviews: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """The k newest reviews per product with the reviewer's name.

    The row_number filter is planned as a window group limit, so each task
    keeps only its local top k per product before the shuffle.
    """
    j = reviews.join(users.select("user_id", F.col("name").alias("user_name")), "user_id")
    w = Window.partitionBy("product_id").orderBy(F.col("review_time").desc(), F.col("review_id"))
    return (j.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("product_id", F.col("rank").cast("int"), "review_id", "user_name", "rating",
                    "review_time"))


def rating_trend(reviews: DataFrame, products: DataFrame, grain: str = "day") -> DataFrame:
    """Mean rating per time bucket (hour, day, or Monday-based week) and product name."""
    if grain not in ("hour", "day", "week"):
        raise ValueError(f"grain must be hour, day or week, not {grain!r}")
    j = reviews.join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
    return (j.groupBy(F.date_trunc(grain, "review_time").alias("bucket"), "name")
            .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("reviews")))


def search_term_counts(searches: DataFrame) -> DataFrame:
    """Rows per stored search query (exact text; NULL and '' are groups)."""
    return searches.groupBy("search_query").agg(F.count(F.lit(1)).alias("searches"))


def top_users(mart: DataFrame, metric: str, k: int = 10) -> DataFrame:
    """The k users with the largest ``metric``, ties by user id."""
    return top_k(mart, k, [F.col(metric).desc(), F.col("user_id").asc()], ["user_id", metric])

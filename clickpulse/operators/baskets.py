"""Items that are found in the same baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 512


def pairs_in_baskets(rows: DataFrame, basket: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Each pair of different items that share a basket: item_a, item_b, baskets with both and with either, and lift.

    An item counts once per basket; rows without a basket or item are left out.
    Items of a large basket are dealt into blocks, and each pair of blocks meets
    under a key of its own, so that a huge basket is paired by many tasks. Pairs
    are counted before they are shuffled.
    """
    filled = (F.trim(basket) != "") & (F.trim(item) != "")
    items = rows.filter(filled).select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()
    sizes = items.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("blocks"))
    placed = items.join(sizes, "basket").withColumn("own", F.pmod(F.xxhash64("item"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = placed.select("basket", F.col("own").alias("block_a"), other.alias("block_b"), F.col("item").alias("item_a"))
    second = placed.select("basket", other.alias("block_a"), F.col("own").alias("block_b"), F.col("item").alias("item_b"))
    pairs = (first.join(second, ["basket", "block_a", "block_b"]).filter("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")))
    alone = items.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.count(F.lit(1)).alias("total"))  # one row
    counted = (pairs.join(alone.select(F.col("item").alias("item_a"), F.col("n").alias("baskets_a")), "item_a")
               .join(alone.select(F.col("item").alias("item_b"), F.col("n").alias("baskets_b")), "item_b")
               .join(F.broadcast(total)))
    lift = F.col("baskets").cast("double") * F.col("total") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))

"""Pairs in baskets, counted by brute force, and one very large basket."""

import itertools
import random
from collections import Counter

from clickpulse.operators.baskets import pairs_in_baskets


def test_pairs_equal_brute_force_for_any_block_size(spark):
    rng = random.Random(4)
    rows = [(f"b{int(rng.random() ** 2 * 30)}", f"i{rng.randrange(25)}") for _ in range(400)] + [(None, "i1"), ("b1", None), (" ", "i1"), ("b1", ""), ("solo", "i1")]
    baskets = {}
    for basket, item in rows:
        if basket and item and basket.strip() and item.strip():
            baskets.setdefault(basket, set()).add(item)
    alone = Counter(item for items in baskets.values() for item in items)
    both = Counter(pair for items in baskets.values() for pair in itertools.combinations(sorted(items), 2))
    expected = {(a, b, n, alone[a], alone[b], round(n * len(baskets) / (alone[a] * alone[b]), 9)) for (a, b), n in both.items()}
    frame = spark.createDataFrame(rows, "basket string, item string")
    for block_items in (4, 512):
        found = pairs_in_baskets(frame, "basket", "item", block_items).collect()
        assert {(*r[:5], round(r.lift, 9)) for r in found} == expected and len(found) == len(expected)


def test_a_basket_of_3000_items(spark):
    frame = spark.range(3000).selectExpr("'one' as basket", "cast(id as string) as item")
    assert pairs_in_baskets(frame, "basket", "item").count() == 3000 * 2999 // 2

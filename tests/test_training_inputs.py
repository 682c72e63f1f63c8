"""Training jobs compute what they read several times only once."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from clickpulse.operators.features import resolve_event_category
from clickpulse.plans import models


def test_next_state_training_computes_each_fact_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(state):
        seen.add(1)
        return state

    # Made-up visits that go round three pages.
    pages = ["/", "/search", "/cart/add"]
    rows = [(f"s{s}", f"{s:032x}{i:032x}", i + 1, pages[(s + i) % 3], pages[(s + i + 1) % 3] if i < 5 else None, 0, 0, 1.0,
             datetime(2024, 1, 1) + timedelta(seconds=i)) for s in range(20) for i in range(6)]
    facts = spark.createDataFrame(rows, "session_id string, event_id string, page_depth bigint, current_state string, next_state string, "
                                        "search_count bigint, cart_item_count bigint, last_action_elapsed double, event_time timestamp")
    facts = facts.withColumn("current_state", counted("current_state"))
    monkeypatch.setattr(models.MD, "_facts", lambda *_: facts)
    scored = {(r["session_id"], r["event_id"]) for r in models.train_next_state(spark, "").collect()}
    assert len(scored) == 4 * 5 and scored <= {(r[0], r[1]) for r in rows if r[4]}
    assert seen.value == len(rows)


def test_categories_need_no_event_ids(spark):
    facts = spark.createDataFrame([("s", datetime(2024, 1, 1), "1", None, None), ("s", datetime(2024, 1, 2), None, " Lamp ", None), ("s", datetime(2024, 1, 3), None, None, None)],
                                  "session_id string, event_time timestamp, product_id string, search_keyword string, query_params string")
    products = spark.createDataFrame([("1", "Books")], "id string, category string")
    keywords = spark.createDataFrame([("lamp", "Home")], "keyword string, category string")
    found = resolve_event_category(facts, products, keywords).orderBy("event_time").select("category").collect()
    assert [r[0] for r in found] == ["Books", "Home", None]

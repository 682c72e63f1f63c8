"""Requests, sessions and users arrive in any order and pace, with restarts; the rows are always the same."""

import pytest

from clickpulse.plans.catalog import reference_sql
from clickpulse.sources.tables import read_table
from clickpulse.streaming import enrichment
from tests.oracle import assert_same

TABLES = ("access_log", "cdc_sessions", "cdc_users")


# How many of each table's two parts have arrived before each start of the stream.
@pytest.mark.parametrize("arrivals", [[(2, 0, 0), (2, 1, 0), (2, 2, 2)], [(0, 0, 1), (1, 2, 1), (2, 2, 2)]])
def test_order_of_arrival_changes_no_row(spark, odd_dir, tmp_path, arrivals):
    landed = dict.fromkeys(TABLES, 0)
    for counts in arrivals:
        for table, count in zip(TABLES, counts, strict=True):
            rows = read_table(spark, odd_dir, table)
            (tmp_path / table).mkdir(exist_ok=True)
            for part in range(landed[table], count):
                # The later half of the rows first.
                rows.repartition(2).where(f"pmod(hash({rows.columns[1]}), 2) = {1 - part}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}")
            landed[table] = count
        enrichment.start(spark, *[f"{tmp_path}/{t}" for t in TABLES], f"{tmp_path}/store", f"{tmp_path}/checkpoint").awaitTermination()
    assert_same(enrichment.enriched_events(spark, f"{tmp_path}/store"), odd_dir, reference_sql("stream_enriched_events"))


def test_requests_are_shuffled_once_to_find_their_user(spark):
    # Made-up requests: one of a logged-in user, one known by its session, and one repeated without a user.
    requests = spark.createDataFrame(
        [("s1", b"1", None, "/", None, "u1"), ("s1", b"2", None, "/", None, None), ("s2", b"3", None, "/", None, None), ("s2", b"3", None, "/", None, None)],
        enrichment.REQUEST)
    sessions = spark.createDataFrame([("s1", "u2")], "session_id string, session_user_id string")
    people = spark.createDataFrame([("u1", "s1", "F", 30), ("u2", "s1", "M", 40)], "user_id string, session_id string, gender string, age int")
    rows = enrichment._enriched(requests, sessions, people)
    assert sorted(tuple(r) for r in rows.select("event_id", "user_id", "gender", "age").collect()) == [
        (b"1", "u1", "F", 30), (b"2", "u2", "M", 40), (b"3", None, None, None)]
    assert rows._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert rows._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange ") == 1

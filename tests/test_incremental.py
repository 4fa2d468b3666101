"""Incremental report and rating upsert on made-up rows."""
from sparkmine.plans.ratings import ratings_upsert


def _record(event, pages):
    return ",".join(["id", "title", "2020", event, "conf"] + ["x"] * 13 + [pages, "abstract"])


def test_ratings_upsert_replaces_inserts_deletes_and_is_idempotent(spark):
    stored = spark.createDataFrame([(1, 1, 3.0), (1, 2, 4.0), (2, 1, 5.0)], "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    updates = spark.createDataFrame(
        [(1, 1, 1.5), (1, 2, float("nan")), (3, 3, 2.0)], "user_id BIGINT, item_id BIGINT, rating DOUBLE"
    )
    once = ratings_upsert(stored, updates)
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, 1, 1.5, "lines"), (2, 1, 5.0, "ratings"), (3, 3, 2.0, "lines")]
    twice = sorted(tuple(r) for r in ratings_upsert(once, updates).collect())
    assert twice == got

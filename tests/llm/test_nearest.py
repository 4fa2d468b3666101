"""Nearest vectors against a search over all pairs."""

import math
import random

import pytest

from sparkmine.llm import nearest as near

SCHEMA = "vec_id long, embedding array<float>, score string, unit string"


def brute(rows, asked, k):
    """The k largest cosines for each asked id, ties by smaller id."""
    usable = {i: v for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    cosine = lambda a, b: round(sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b), 9)
    return {q: sorted((-cosine(usable[q], v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))[:k] for q in asked if q in usable}


def searched(spark, rows, asked, k=5, factor=1.0):
    table = spark.createDataFrame([(i, v, "x", None) for i, v in rows], SCHEMA)
    found = {}
    for r in near.nearest(table, table.where(table.vec_id.isin(asked)), k, factor).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-round(r["score"], 9), r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def as_float(rows):
    """Components as single precision holds them."""
    import numpy as np

    return [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]


def test_factor_one_is_exact(spark, monkeypatch):
    monkeypatch.setattr(near, "TREE", 400)
    monkeypatch.setattr(near, "LEAF", 8)
    monkeypatch.setattr(near, "QUERIES", 20)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = as_float([(i, [x + draw.gauss(0, 0.2) for x in draw.choice(centres)]) for i in range(1500)])
    asked = list(range(0, 1500, 25))
    assert searched(spark, rows, asked) == brute(rows, asked, 5)
    close = searched(spark, rows, asked, factor=1.5)
    exact = brute(rows, asked, 5)
    assert sum(len(set(close[q]) & set(exact[q])) for q in asked) >= 0.9 * 5 * len(asked)


@pytest.mark.parametrize("k", [1, 5])
def test_odd_rows(spark, k):
    rows = as_float(
        [(i, [1.0, 2.0, 0.5]) for i in range(40)]  # many copies: ties go to smaller ids
        + [(100, [2.0, 4.0, 1.0]), (101, [0.0, 0.0, 0.0]), (102, None), (103, [1.0, None, 0.0]), (104, [float("nan"), 1.0, 1.0])]
        + [(105, [float("inf"), 1.0, 1.0]), (106, []), (107, [-1.0, -2.0, -0.5]), (108, [1.0, 2.0]), (109, [1.0, 1.0]), (None, [1.0, 2.0, 0.5]), (110, [1e-30, 0.0, 0.0])]
    )
    asked = [0, 39, 100, 101, 102, 103, 104, 105, 106, 107, 108, 110]
    assert searched(spark, rows + rows[:3], asked, k) == brute(rows, asked, k)


def test_no_rows(spark):
    assert searched(spark, [], []) == {}
    assert searched(spark, [(1, [1.0])], [1]) == {}

"""Itemset miners against brute-force enumeration on small made-up baskets."""

import itertools
import math
import random

from pyspark.sql import functions as F

from sparkmine.operators import itemsets as its
from sparkmine.operators import sketches
from sparkmine.sources.baskets import baskets_from_purchases, basket_quarantine, parse_basket_lines


def _baskets(seed=3, n=300):
    rnd = random.Random(seed)
    out = []
    for b in range(n):
        width = rnd.choice([0, 1, 2, 3, 4, 5, 8])
        items = [1] if rnd.random() < 0.35 else []
        items += [rnd.choice([2, 3, 3, 4, 5, 5, 5, 6, 7, 8, 9, 10, 11]) for _ in range(width)]
        out.append((b, items))
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "basket_id BIGINT, items ARRAY<BIGINT>").select(
        "basket_id", F.array_sort(F.array_distinct("items")).alias("items")
    )


def _brute(rows, threshold):
    sets = [set(items) for _, items in rows]
    universe = sorted(set().union(*sets))
    found = {}
    for k in range(1, len(universe) + 1):
        level = {}
        for combo in itertools.combinations(universe, k):
            c = set(combo)
            s = sum(1 for b in sets if c <= b)
            if s >= threshold:
                level[combo] = s
        if not level:
            break
        found.update(level)
    return found


def test_frequent_itemsets_all_methods(spark):
    rows = _baskets()
    df = _df(spark, rows)
    want = _brute(rows, 0.07 * len(rows))
    level = {tuple(r["itemset"]): r["support"] for r in its.frequent_itemsets(df, 0.07 * len(rows)).collect()}
    assert level == want
    son = {tuple(r["itemset"]): r["support"] for r in its.son_itemsets(df, 0.07, 4).collect()}
    assert son == want
    fp = {tuple(r["itemset"]): r["support"] for r in its.fpgrowth_itemsets(df, 0.07).collect()}
    assert fp == want


def test_pcy_matches_brute_force(spark):
    rows = _baskets(seed=9)
    df = _df(spark, rows)
    s = math.ceil(0.05 * len(rows))
    a, b, n = 31, 17, 7
    res = its.pcy(df, a, b, n, s)
    sets = [sorted(set(items)) for _, items in rows]
    item_sup, pair_sup = {}, {}
    for items in sets:
        for x in items:
            item_sup[x] = item_sup.get(x, 0) + 1
        for p in itertools.combinations(items, 2):
            pair_sup[p] = pair_sup.get(p, 0) + 1
    buckets = [0] * n
    for (x, y), c in pair_sup.items():
        buckets[(a * x + b * y) % n] += c
    freq = sorted(x for x, c in item_sup.items() if c >= s)
    cands = {(x, y) for x, y in itertools.combinations(freq, 2) if buckets[(a * x + b * y) % n] >= s}
    assert {tuple(r) for r in res.candidates.collect()} == cands
    assert {(r["item_a"], r["item_b"]): r["support"] for r in res.candidate_support.collect()} == {
        c: pair_sup.get(c, 0) for c in cands
    }
    want_sets = {(x,): item_sup[x] for x in freq} | {c: pair_sup[c] for c in cands if pair_sup.get(c, 0) >= s}
    assert {tuple(r["itemset"]): r["support"] for r in res.frequent_sets.collect()} == want_sets
    rate = res.bucket_rate.first()
    assert rate["frequent_buckets"] == sum(1 for c in buckets if c >= s) and rate["n_buckets"] == n


def test_positional_pcy_counts_line_order(spark):
    # Made-up basket lines: "2,1" never supports (1,2); "3,3" counts item 3 twice.
    lines = spark.createDataFrame(
        [(i, "f", line) for i, line in enumerate(["1,2", "2,1", "3,3", "1,2,3", "1,2", " 4 , 1", "x7", "", "1,-2"])],
        "line_id BIGINT, file_name STRING, line STRING",
    )
    baskets = parse_basket_lines(lines, keep_order=True)
    res = its.pcy(baskets, 1, 1, 5, 2, positional=True)
    got = {tuple(r["itemset"]): r["support"] for r in res.frequent_sets.collect()}
    assert got[(1,)] == 6 and got[(2,)] == 4 and got[(3,)] == 3
    assert got[(1, 2)] == 3
    quarantine = {r["line_id"]: r["reason"] for r in basket_quarantine(lines).collect()}
    assert quarantine == {6: "bad_token", 7: "blank"}


def test_purchase_copies_count_once(spark):
    rows = [(1, [3, 3, 2]), (1, [3, 3, 2]), (2, None), (3, []), (4, [0, -1, 2])]
    df = spark.createDataFrame(rows, "basket_id BIGINT, items ARRAY<BIGINT>")
    baskets = baskets_from_purchases(df)
    assert baskets.count() == 3
    counts = {r["item"]: r["support"] for r in its.item_counts(baskets).collect()}
    assert counts == {2: 2, 3: 1, 0: 1, -1: 1}


def test_apriori_extend_and_support(spark):
    rows = _baskets(seed=5)
    df = _df(spark, rows)
    s = math.ceil(0.05 * len(rows))
    pairs = its.frequent_pairs(df, s)
    fp = [tuple(r[:2]) for r in pairs.collect()]
    want = set()
    for p, q in itertools.combinations(fp, 2):
        u = set(p) | set(q)
        if len(u) == 3:
            want.add(tuple(sorted(u)))
    got = {tuple(r["itemset"]) for r in its.apriori_extend(pairs).collect()}
    assert got == want
    sets = [set(items) for _, items in rows]
    sup = {tuple(r["itemset"]): r["support"] for r in its.itemset_support(df, its.apriori_extend(pairs)).collect()}
    assert sup == {c: sum(1 for b in sets if set(c) <= b) for c in want}


def test_heavy_hitters_within_bound(spark):
    rows = _baskets(seed=11, n=2000)
    df = _df(spark, rows).repartition(4)
    exact = {}
    for _, items in rows:
        for x in set(items):
            exact[x] = exact.get(x, 0) + 1
    got = {r["item"]: r["est_support"] for r in sketches.heavy_hitter_items(df, 0.01, 0.002).collect()}
    for x, c in exact.items():
        if c >= 0.01 * len(rows):
            assert x in got
    for x, est in got.items():
        assert abs(est - exact.get(x, 0)) <= 0.002 * len(rows)


def test_extend_itemsets_any_size(spark):
    sets = [[1, 2, 3], [1, 2, 4], [2, 3, 4], [1, 3, 5]]
    df = spark.createDataFrame([(s,) for s in sets], "itemset ARRAY<BIGINT>")
    got = {tuple(r["itemset"]) for r in its.extend_itemsets(df).collect()}
    want = set()
    for a, b in itertools.combinations(sets, 2):
        u = set(a) | set(b)
        if len(u) == 4:
            want.add(tuple(sorted(u)))
    assert got == want
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 5)], "item_a BIGINT, item_b BIGINT")
    as_sets = pairs.select(F.array("item_a", "item_b").alias("itemset"))
    assert {tuple(r[0]) for r in its.extend_itemsets(as_sets).collect()} == {
        tuple(r[0]) for r in its.apriori_extend(pairs).collect()
    }


def test_mine_itemsets_methods_agree(spark):
    rows = _baskets(seed=21, n=200)
    df = _df(spark, rows)
    got = [{tuple(r["itemset"]): r["support"] for r in its.mine_itemsets(df, 0.1, m).collect()}
           for m in ("apriori", "son", "fpgrowth")]
    assert got[0] == got[1] == got[2] == _brute(rows, 0.1 * len(rows))


def test_son_local_candidates_methods_agree_with_brute_force(spark):
    rows = _baskets(seed=4, n=240)
    df = _df(spark, rows).withColumn("chunk", F.pmod("basket_id", F.lit(3)))
    want = set()
    for c in range(3):
        part = [r for r in rows if r[0] % 3 == c]
        t = max(1, math.floor(0.05 * len(part)))
        want |= set(_brute(part, t))
    for method in ("fpgrowth", "apriori"):
        got = {tuple(r["itemset"]) for r in its.son_local_candidates(df, 0.05, method=method).collect()}
        assert got == want, method


def test_approximate_pairs_count_only_pairs_of_frequent_items(spark, monkeypatch):
    # Made-up baskets: items 1 and 2 are in all of them, every other item in one.
    baskets = spark.createDataFrame([(i, [1, 2, 100 + i]) for i in range(200)], "basket_id BIGINT, items ARRAY<BIGINT>")
    counted = []
    summary = sketches.misra_gries
    monkeypatch.setattr(sketches, "misra_gries", lambda df, *a: counted.append(df.count()) or summary(df, *a))
    assert [tuple(r) for r in sketches.approx_pair_counts(baskets).collect()] == [(1, 2, 200)]
    assert counted == [200]

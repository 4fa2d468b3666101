"""Buying rules, suggestions and customer sequences against searches by hand."""

import random

import pytest

from sparkmine.operators import rules, sequences
from sparkmine.operators.itemsets import frequent_itemsets, itemset_support, son_itemsets


@pytest.fixture(scope="module")
def drawn():
    """Baskets of which nearly all hold product 1, with pairs that go together."""
    draw = random.Random(5)
    baskets = {}
    for i in range(400):
        items = {1} if draw.random() < 0.9 else set()
        items |= {a for pair in ((2, 3), (4, 5), (6, 7)) if draw.random() < 0.3 for a in pair if draw.random() < 0.9}
        items |= {draw.randrange(8, 30) for _ in range(draw.randrange(3))}
        baskets[i] = sorted(items)
    return baskets


def support(baskets, items):
    return sum(set(items) <= set(b) for b in baskets.values())


def all_frequent(baskets, least):
    """Every set in so many baskets, grown item by item."""
    items = sorted({i for b in baskets.values() for i in b})
    level, found = [()], []
    while level:
        level = [(*s, i) for s in level for i in items if not (s and i <= s[-1]) and support(baskets, (*s, i)) >= least]
        found += level
    return found


def table(spark, baskets):
    return spark.createDataFrame(list(baskets.items()), "basket_id long, items array<long>")


def test_rules_and_suggestions(spark, drawn, monkeypatch):
    monkeypatch.setattr(rules, "SLICE_BASKETS", 50)
    baskets = table(spark, drawn)
    found = rules.association_rules(frequent_itemsets(baskets, 8), len(drawn), 0.5)
    want = {}
    for items in all_frequent(drawn, 8):
        for j in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != j)
            if support(drawn, items) / support(drawn, rest) >= 0.5:
                confidence = support(drawn, items) / support(drawn, rest)
                want[rest, j] = (support(drawn, items), confidence, confidence / (support(drawn, (j,)) / len(drawn)))
    assert {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], pytest.approx(r["lift"])) for r in found.collect()} == want

    expected = {}
    for basket, items in drawn.items():
        for (rest, j), (_, confidence, _) in want.items():
            if set(rest) <= set(items) and j not in items:
                expected.setdefault((basket, j), []).append(confidence)
    got = {(r["basket_id"], r["item"]): (r["confidence"], r["n_rules"]) for r in rules.suggestions(baskets, found).collect()}
    assert got == {key: (max(c), len(c)) for key, c in expected.items()}


def test_support_of_given_sets(spark, drawn, monkeypatch):
    monkeypatch.setattr(rules, "SLICE_BASKETS", 50)
    sets = [[1], [1, 2], [2, 3, 1], [99], [1, 99], list(range(1, 8))]
    got = itemset_support(table(spark, drawn), spark.createDataFrame([(s,) for s in sets], "itemset array<long>"))
    assert {tuple(r["itemset"]): r["support"] for r in got.collect()} == {tuple(sorted(s)): support(drawn, s) for s in sets}


@pytest.mark.parametrize("chunks", [1, 5])
def test_chunks_give_all_frequent_sets(spark, drawn, chunks):
    got = {tuple(r["itemset"]): r["support"] for r in son_itemsets(table(spark, drawn), 0.05, chunks).collect()}
    assert got == {s: support(drawn, s) for s in all_frequent(drawn, 20)}


def supports(history, pattern):
    place = 0
    for items in history:
        if place < len(pattern) and set(pattern[place]) <= set(items):
            place += 1
    return place == len(pattern)


@pytest.mark.parametrize("row_baskets", [10_000, 4])
def test_sequences(spark, monkeypatch, row_baskets):
    monkeypatch.setattr(sequences, "ROW_BASKETS", row_baskets)
    draw = random.Random(8)
    histories = {c: [sorted(draw.sample(range(1, 7), draw.randrange(1, 4))) for _ in range(draw.choice([1, 2, 3, 3, 4, 12]))] for c in range(40)}
    rows = [(c, i // 2, i, items) for c, history in histories.items() for i, items in enumerate(history)]
    found = sequences.frequent_sequences(spark.createDataFrame(rows, "customer_id long, bought_at long, basket_id long, items array<long>"), 0.3)
    count = lambda pattern: sum(supports(h, pattern) for h in histories.values())
    want, level = {}, [()]
    while level:
        grown = {(*p, (i,)) for p in level for i in range(1, 7)} | {(*p[:-1], (*p[-1], i)) for p in level if p for i in range(p[-1][-1] + 1, 7)}
        level = [p for p in grown if count(p) >= 12]
        want |= {p: count(p) for p in level}
    assert {tuple(map(tuple, r["pattern"])): r["support"] for r in found.collect()} == want


def test_nothing_bought(spark):
    none = spark.createDataFrame([], "customer_id long, bought_at timestamp, basket_id long, items array<long>")
    assert sequences.frequent_sequences(none, 0.05).collect() == []
    assert sequences.repurchases(none).collect() == []

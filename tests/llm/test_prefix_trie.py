"""The prefix trie against one grown in plain Python."""

import pytest

from sparkmine.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def grown(turns, conversations=()):
    """One row per beginning: depth, smallest member, its parent's, members, children, leaves, saved characters, and who ends there."""
    chats = {c: [] for c in conversations}
    for conv, turn, role, text, *_ in turns:
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in chats.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = sorted(c for c in own if paths[c] == node)
        rows.append((len(node), min(own), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved, ends))
    return sorted(rows, key=repr)


def found(spark, turns, conversations=None):
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    more = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie(table, more)
    at = {}
    for row in ends.collect():
        at.setdefault(row["node"], []).append(row["conv_id"])
    columns = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    return sorted(((*(r[c] for c in columns), sorted(at.get(r["node"], []))) for r in nodes.collect()), key=repr)


# Chats made up for this test.
LONG = [(c, i, "user", f"line {i if i < 21 else i * c}") for c in (7, 8) for i in range(40)]
CASES = {
    "branches": [(1, 0, "user", "hi"), (1, 1, "bot", "hello"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (3, 0, "user", "hi"), (4, 0, "bot", "hi")],
    "nulls": [(1, None, None, "first"), (1, 0, "user", None), (2, None, "", "first"), (2, 5, "user", "")],
    "same turn in another order": [(1, 0, "a", "x"), (1, 1, "a", "y"), (2, 0, "a", "y"), (2, 1, "a", "x"), (3, 0, "a", "x"), (3, 1, "a", "x")],
    "repeated rows": [(1, 0, "a", "x"), (1, 0, "a", "x"), (2, 0, "a", "x")],
    "several blocks": LONG + [(9, i, "user", f"line {i}") for i in range(16)] + [(10, i, "user", f"line {i}") for i in range(8)],
    "copies": [(c, i, "user", f"t{i}") for c in range(50) for i in range(9)],
    "empty": [],
}


@pytest.mark.parametrize("name", CASES)
def test_nodes(spark, name):
    assert found(spark, CASES[name]) == grown(CASES[name])


def test_conversations_without_turns(spark):
    assert found(spark, CASES["branches"], [1, 2, 30, 31]) == grown(CASES["branches"], [30, 31])
    assert found(spark, [], [5, 6]) == grown([], [5, 6])

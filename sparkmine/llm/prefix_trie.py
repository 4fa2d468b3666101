"""The trie of all beginnings that conversations share.

Each conversation becomes a row of turn ids, eight positional columns to a
block. One ROLLUP over the columns gives every beginning, at every length, with
its conversations. A longer conversation goes on in a further block, which is
keyed by the node where the one before ends, so all blocks are grouped together.

A node's key joins hashes of its turns, each with its place, by exclusive or.
The key of its parent follows from it by taking the last turn out again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.common import save
from sparkmine.operators.ordering import numbered, running_totals

#: Turns in a block.
TURNS = 8

COLUMNS = [f"t{i}" for i in range(1, TURNS + 1)]


def marks(place: Column, turn: Column) -> list[Column]:
    """What a turn at a place adds to the two halves of a node's key; nothing if there is no turn."""
    return [F.when(turn.isNotNull(), F.xxhash64(place, turn[half])).otherwise(F.lit(0).cast("long")) for half in "ab"]


def key(halves: list[Column]) -> Column:
    return F.struct(halves[0].alias("a"), halves[1].alias("b"))


def joined(halves: list[Column], place: Column, turns: list[Column]) -> list[Column]:
    """Key halves with further turns, the first of which follows ``place`` others."""
    more = [marks(place + i, t) for i, t in enumerate(turns, 1)]
    return [reduce(lambda x, m: x.bitwiseXOR(m), (m[half] for m in more), halves[half]) for half in (0, 1)]


def in_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, start (number of the block and key of the node it continues), its turns t1 to t8, and end, the key after them."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # Two hashes from different seeds: no two turns of a corpus share both.
    ids = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.length(text).alias("chars"))
    placed = numbered(ids, ["conv_id"], [F.asc_nulls_first("turn"), F.col("a"), F.col("b")], "place")
    block = F.floor((F.col("place") - 1) / TURNS)
    parts = placed.groupBy("conv_id", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("place", F.struct("a", "b", "chars").alias("turn")))).alias("turns"))
    silent = conversations.select("conv_id").distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
    parts = parts.unionByName(silent.withColumn("block", F.lit(0).cast("long")), allowMissingColumns=True)
    columns = [F.get("turns", F.lit(i))["turn"].alias(name) for i, name in enumerate(COLUMNS)]
    parts = parts.select("conv_id", "block", *columns)
    own = joined([F.lit(0).cast("long")] * 2, F.col("block") * TURNS, [F.col(c) for c in COLUMNS])
    parts = running_totals(parts.withColumns({"own_a": own[0], "own_b": own[1]}), ["conv_id"], [F.col("block")], {"a": F.col("own_a"), "b": F.col("own_b")}, F.bit_xor, Column.bitwiseXOR)
    before = [F.col(h).bitwiseXOR(F.col(f"own_{h}")).alias(h) for h in "ab"]
    return parts.select("conv_id", F.struct("block", *before).alias("start"), *COLUMNS, F.struct("a", "b").alias("end"))


def rolled_up(rows: DataFrame, *totals: Column) -> DataFrame:
    """Aggregates over every beginning of the turns in a block: start, t1 to t8, level (turns in the block), last (the last of them), node and the totals."""
    level = (F.lit(TURNS) - F.bit_count(F.grouping_id())).alias("level")
    groups = rows.rollup("start", *COLUMNS).agg(level, *totals).where("level >= 0")
    groups = groups.withColumn("last", F.get(F.array(*COLUMNS), F.col("level") - 1))
    # A conversation that ends within the block is counted again for every column it leaves empty.
    groups = groups.where("last IS NOT NULL OR (level = 0 AND start.block = 0)")
    node = joined([F.col("start.a"), F.col("start.b")], F.col("start.block") * TURNS, [F.col(c) for c in COLUMNS])
    return groups.withColumn("node", key(node))


def with_blocks_below(blocks: DataFrame) -> DataFrame:
    """Adds to each block's totals those of all blocks below it.

    Takes and returns node (which the block continues), up (the node that the
    block above continues), n_leaves and saved. Each round doubles how far
    down the totals reach, so a long conversation needs few rounds.
    """
    while not blocks.where("up IS NOT NULL").isEmpty():
        handed = blocks.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = blocks.select(F.col("node").alias("up"), F.col("up").alias("further"))
        sums = [(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_leaves", "more_leaves"), ("saved", "more_saved"))]
        blocks = save(blocks.join(handed, "node", "left").join(above, "up", "left").select("node", F.col("further").alias("up"), *sums), "blocks-below")
    return blocks


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (conv_id, turn, role, text): its nodes, and where each conversation ends.

    Turns are ordered by turn, nulls first, ties by a hash of role and text;
    null roles and texts are empty ones. Repeated rows are turns of their own.
    ``conversations`` may name more conversations by conv_id, which have no
    turn and end at the root. Further columns are ignored. Without any
    conversation there is no node.

    Nodes have node and parent (keys; the root has no parent), depth, conv_id
    (smallest member), parent_conv_id, n_convs (members), n_children, n_leaves
    (nodes without children at or below it) and saved_chars: the characters
    that need no second pass when equal beginnings are processed once, summed
    over all nodes at or below it. The second table has conv_id and node.
    """
    rows = save(in_blocks(turns, turns if conversations is None else conversations), "turn-blocks")
    ends = rows.groupBy("conv_id").agg(F.max(F.struct("start.block", "end")).alias("last")).select("conv_id", F.col("last.end").alias("node"))

    found = rolled_up(rows, F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    depth = F.col("start.block") * TURNS + F.col("level")
    taken = [F.col("node")[h].bitwiseXOR(m) for h, m in zip("ab", marks(depth, F.col("last")), strict=True)]
    saved = (F.col("n_convs") - 1) * F.coalesce(F.col("last.chars"), F.lit(0))
    nodes = save(found.select("start", *COLUMNS, "node", depth.alias("depth"), "conv_id", "n_convs", saved.alias("saved"), F.when(depth > 0, key(taken)).alias("parent")), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = save(nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "counted-nodes")

    start = lambda c: F.when(F.col(c)["block"] > 0, F.struct(F.col(c)["a"].alias("a"), F.col(c)["b"].alias("b")))
    blocks = nodes.where("start.block > 0").groupBy(start("start").alias("node")).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    below = with_blocks_below(save(blocks.join(nodes.select("node", start("start").alias("up")), "node"), "blocks"))
    below = below.select("node", F.col("n_leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    whole = nodes.join(below, "node", "left").select("start", *COLUMNS, *((F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("n_leaves", "more_leaves"), ("saved", "more_saved"))))
    totals = rolled_up(whole, F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars")).select("node", "n_leaves", "saved_chars")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    told = nodes.drop("n_leaves").join(totals, "node").join(parents, "parent", "left")
    return told.select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends

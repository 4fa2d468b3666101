"""Frequent items, pairs and itemsets over basket tables.

Baskets are ``basket_id, items`` with items distinct and ascending (see
:mod:`sparkmine.sources.baskets`), plus optional grouping columns. Supports are
basket counts. All counting is explode-then-aggregate, which Spark runs as a
partial hash aggregate on each map task followed by one shuffle, so an item in
a third of all baskets costs one row per task on the wire.

Joins against frequent sets rely on the Apriori bound: at most ``total item
occurrences / s`` items can reach support ``s``, so for a relative threshold
``f`` the frequent items number at most ``mean basket width / f``, whatever the
data volume. That is what makes the explicit broadcasts below safe.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Sequence, Union

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import sparkmine
from sparkmine.functions.itemsets import array_pairs, pair_bucket
from sparkmine.operators.rules import containing
from sparkmine.session import cut_lineage, scratch_path, ship_by_value
from sparkmine.session import materialize as materialize_df

Threshold = Union[int, float, Column, DataFrame]

# Frequent-item lists up to this size are inlined into the plan as a literal array.
LITERAL_ITEMS = 20_000
# Candidate pair sets up to this many rows are broadcast into the pair stream.
BROADCAST_PAIRS = 5_000_000


# Totals and thresholds ---------------------------------------------------------------------


def basket_total(baskets: DataFrame) -> Column:
    """Number of baskets, as a lazily evaluated scalar subquery."""
    return baskets.select(F.count(F.lit(1)).cast("double")).scalar()


def relative_threshold(baskets: DataFrame, fraction: float, rounding: str = "ceil") -> Column:
    """A basket-count threshold from a fraction of all baskets.

    ``ceil`` gives ``ceil(fraction * B)``; ``exact`` gives ``fraction * B`` as a
    double, compared inclusively, so ``0.07 * 100 = 7.000000000000001`` needs 8.
    """
    total = baskets.select(F.count(F.lit(1)).cast("double").alias("b"))
    expr = F.lit(float(fraction)) * F.col("b")
    if rounding == "ceil":
        expr = F.ceil(expr)
    return total.select(expr).scalar()


def group_thresholds(baskets: DataFrame, group_cols: Sequence[str], fraction: float,
                     rounding: str = "exact", floor_min: int | None = None) -> DataFrame:
    """Per-group thresholds ``(*group_cols, min_support)`` from each group's basket count."""
    counts = baskets.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("double").alias("_b"))
    t = F.lit(float(fraction)) * F.col("_b")
    if rounding == "ceil":
        t = F.ceil(t).cast("double")
    elif rounding == "floor":
        t = F.floor(t).cast("double")
    if floor_min is not None:
        t = F.greatest(t, F.lit(float(floor_min)))
    return counts.select(*group_cols, t.alias("min_support"))


def _keep_frequent(counts: DataFrame, group_cols: Sequence[str], threshold: Threshold,
                   support: str = "support") -> DataFrame:
    if isinstance(threshold, DataFrame):
        joined = counts.join(threshold, list(group_cols), "inner")
        return joined.where(F.col(support) >= F.col("min_support")).drop("min_support")
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return counts.where(F.col(support) >= t)


# Items and pairs ---------------------------------------------------------------------------


def item_counts(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(*group_cols, item, support)`` for every item found in any basket."""
    exploded = baskets.select(*group_cols, F.explode("items").alias("item"))
    return exploded.groupBy(*group_cols, "item").agg(F.count(F.lit(1)).alias("support"))


def frequent_items(baskets: DataFrame, threshold: Threshold, group_cols: Sequence[str] = ()) -> DataFrame:
    """Items with support at or above the threshold (inclusive)."""
    return _keep_frequent(item_counts(baskets, group_cols), group_cols, threshold)


def basket_pairs(baskets: DataFrame, group_cols: Sequence[str] = (), keep_basket: bool = False) -> DataFrame:
    """One row per pair of positions p < q in each basket: ``item_a, item_b``.

    For canonical baskets that is every unordered pair once with ``item_a < item_b``.
    """
    cols = [*group_cols, "basket_id"] if keep_basket else list(group_cols)
    return baskets.select(*cols, F.inline(array_pairs(F.col("items"))))


def pair_counts(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(*group_cols, item_a, item_b, support)`` for every co-occurring pair."""
    pairs = basket_pairs(baskets, group_cols)
    return pairs.groupBy(*group_cols, "item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))


def restrict_pairs_to_items(pairs: DataFrame, items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Keeps pairs whose two items are both in ``items`` (``*group_cols, item``)."""
    g = list(group_cols)
    left = F.broadcast(items.select(*g, F.col("item").alias("item_a")))
    right = F.broadcast(items.select(*g, F.col("item").alias("item_b")))
    return pairs.join(left, [*g, "item_a"], "left_semi").join(right, [*g, "item_b"], "left_semi")


def frequent_pairs(baskets: DataFrame, threshold: Threshold, group_cols: Sequence[str] = ()) -> DataFrame:
    """Pairs contained together in at least ``threshold`` baskets (Apriori pass 2).

    Only pairs of frequent items are aggregated: the frequent-item side is
    bounded by the Apriori bound and is broadcast into the pair stream.
    """
    fi = frequent_items(baskets, threshold, group_cols).select(*group_cols, "item")
    pairs = restrict_pairs_to_items(basket_pairs(baskets, group_cols), fi, group_cols)
    counts = pairs.groupBy(*group_cols, "item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))
    return _keep_frequent(counts, group_cols, threshold)


# PCY ---------------------------------------------------------------------------------------


def bucket_counts(baskets: DataFrame, a: int, b: int, n: int, include_empty: bool = True,
                  positional: bool = False) -> DataFrame:
    """Pair occurrences per hash bucket ``(a*i + b*j) mod n``: ``bucket, count``.

    Infrequent items are included. Each map task folds its pairs into at most
    ``n`` buckets before the shuffle. With ``include_empty`` every bucket
    ``0..n-1`` appears, empty ones with 0.
    """
    pairs = basket_pairs(baskets)
    counts = pairs.select(pair_bucket("item_a", "item_b", a, b, n).alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("count")
    )
    if not include_empty:
        return counts
    spark = baskets.sparkSession
    return spark.range(n).withColumnRenamed("id", "bucket").join(counts, "bucket", "left").select(
        "bucket", F.coalesce("count", F.lit(0)).alias("count")
    )


def frequent_bucket_rate(buckets: DataFrame, threshold: Threshold, n: int) -> DataFrame:
    """``frequent_buckets, n_buckets, rate``: buckets with count >= threshold, over ``n``."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    freq = buckets.agg(F.count_if(F.col("count") >= t).alias("frequent_buckets"))
    return freq.select(
        "frequent_buckets", F.lit(n).cast("bigint").alias("n_buckets"),
        (F.col("frequent_buckets") / F.lit(float(n))).alias("rate"),
    )


def item_pairs(items: DataFrame) -> DataFrame:
    """All pairs ``item_a < item_b`` of a bounded item set (a theta self-join).

    Only called on frequent items, whose count the Apriori bound limits, so
    one side is broadcast and the product stays independent of data volume.
    """
    a = items.select(F.col("item").alias("item_a"))
    b = F.broadcast(items.select(F.col("item").alias("item_b")))
    return a.join(b, F.col("item_a") < F.col("item_b"), "inner")


@dataclass
class PcyResult:
    """The outputs of one PCY run, all lazy DataFrames."""

    frequent_items: DataFrame  # item, support
    bucket_counts: DataFrame  # bucket, count (every bucket)
    candidates: DataFrame  # item_a, item_b
    candidate_support: DataFrame  # item_a, item_b, support (0 if never together)
    frequent_pairs: DataFrame  # item_a, item_b, support
    frequent_sets: DataFrame  # itemset, support: frequent items, then frequent pairs
    bucket_rate: DataFrame  # frequent_buckets, n_buckets, rate


def pcy(baskets: DataFrame, a: int, b: int, n: int, threshold: Threshold,
        positional: bool = False) -> PcyResult:
    """Frequent items and pairs with the hash-bucket filter of Park, Chen and Yu.

    Candidates are pairs of frequent items whose bucket is frequent, whether or
    not they co-occur. Pass 2 counts only candidates: the pair stream is
    semi-joined to them before aggregation.

    ``positional=True`` keeps the items of each basket in line order with
    repeats: an item counts once per occurrence, every position pair p < q
    adds to its bucket, and a pair (x, y) is counted only when x < y.
    """
    # The deduplicated baskets feed four aggregates; write them once instead
    # of re-reading and re-deduplicating the source for each.
    baskets = cut_lineage(baskets)
    if positional:
        occurrences = baskets.select(F.explode("items").alias("item"))
        counts = occurrences.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    else:
        counts = item_counts(baskets)
    freq_items = _keep_frequent(counts, (), threshold)
    buckets = bucket_counts(baskets, a, b, n, include_empty=True)
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    frequent_buckets = buckets.where(F.col("count") >= t).select("bucket")

    candidates = item_pairs(freq_items.select("item")).withColumn(
        "bucket", pair_bucket("item_a", "item_b", a, b, n)
    ).join(F.broadcast(frequent_buckets), "bucket", "left_semi").select("item_a", "item_b")
    # At most F*(F-1)/2 candidates for F frequent items, and F is bounded by
    # total item occurrences / threshold; the count is still checked before
    # the candidates are shipped into the pair stream.
    candidates = cut_lineage(candidates)
    small = candidates.count() <= BROADCAST_PAIRS

    pairs = basket_pairs(baskets)
    if positional:
        pairs = pairs.where(F.col("item_a") < F.col("item_b"))
    observed = pairs.join(F.broadcast(candidates) if small else candidates, ["item_a", "item_b"], "left_semi").groupBy(
        "item_a", "item_b"
    ).agg(F.count(F.lit(1)).alias("support"))
    cand_support = candidates.join(observed, ["item_a", "item_b"], "left").select(
        "item_a", "item_b", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")
    )
    freq_pairs = cand_support.where(F.col("support") >= t)
    sets = freq_items.select(F.array("item").alias("itemset"), "support").unionByName(
        freq_pairs.select(F.array("item_a", "item_b").alias("itemset"), "support")
    )
    return PcyResult(
        frequent_items=freq_items,
        bucket_counts=buckets,
        candidates=candidates,
        candidate_support=cand_support,
        frequent_pairs=freq_pairs,
        frequent_sets=sets,
        bucket_rate=frequent_bucket_rate(buckets, threshold, n),
    )


# Itemsets of any size -------------------------------------------------------------------------


def _occurrences_level1(baskets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``(*g, basket_id, itemset=[x], tail)`` with ``tail`` the basket's items after x."""
    g = list(group_cols)
    exploded = baskets.select(*g, "basket_id", "items", F.posexplode("items").alias("pos", "x"))
    return exploded.select(
        *g, "basket_id", "x", F.array("x").alias("itemset"),
        F.slice("items", F.col("pos") + 2, F.greatest(F.size("items") - F.col("pos") - 1, F.lit(0))).alias("tail"),
    )


def _extend(occ: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Each occurrence grown by one later item of its basket: no join, only an explode."""
    g = list(group_cols)
    exploded = occ.select(*g, "basket_id", "itemset", "tail", F.posexplode("tail").alias("pos", "x"))
    return exploded.select(
        *g, "basket_id", "x", F.concat("itemset", F.array("x")).alias("itemset"),
        F.slice("tail", F.col("pos") + 2, F.greatest(F.size("tail") - F.col("pos") - 1, F.lit(0))).alias("tail"),
    )


def _count_sets(occ: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return occ.groupBy(*group_cols, "itemset").agg(F.count(F.lit(1)).alias("support"))


def frequent_itemsets(baskets: DataFrame, threshold: Threshold, group_cols: Sequence[str] = (),
                      max_size: int | None = None, materialize: bool = True) -> DataFrame:
    """Every itemset of any size with support >= threshold: ``(*g, itemset, support)``.

    Level-wise Apriori (Agrawal and Srikant). Baskets are first cut down to
    their frequent items. The occurrences of frequent k-itemsets in each
    basket carry the basket's remaining items, so level k+1 is one explode, a
    partial aggregate and a semi-join against the new frequent sets. Each
    level and its occurrences are written under the checkpoint root (the
    level's size is counted during the write), so a lost executor replays one
    level only; the loop ends at the first empty level.

    ``threshold`` is a number, a scalar Column, or a DataFrame of
    ``(*group_cols, min_support)`` for per-group thresholds.
    """
    g = list(group_cols)
    spark = baskets.sparkSession
    work = scratch_path(spark, "itemsets") if materialize else None
    level1 = _keep_frequent(item_counts(baskets, g), g, threshold)
    if materialize:
        level1 = cut_lineage(level1)
    results = [level1.select(*g, F.array("item").alias("itemset"), "support")]
    items_key = level1.select(*g, F.col("item").alias("x"))
    pruned_items = None
    if not g:
        # The frequent items number at most total occurrences / threshold, so
        # the list is small; cutting every basket down to them once keeps all
        # later levels free of infrequent items without a join per level.
        if level1.limit(LITERAL_ITEMS + 1).count() <= LITERAL_ITEMS:
            pruned_items = sorted(r["item"] for r in level1.select("item").collect())
    if pruned_items is not None:
        keep = F.array(*[F.lit(x).cast("bigint") for x in pruned_items]) if pruned_items else F.array().cast("array<bigint>")
        occ = _occurrences_level1(baskets.select("basket_id", F.array_intersect("items", keep).alias("items")), g)
    else:
        occ = _occurrences_level1(baskets, g).join(F.broadcast(items_key), [*g, "x"], "left_semi")
    k = 1
    while max_size is None or k < max_size:
        grown = _extend(occ, g)
        if pruned_items is None:
            grown = grown.join(F.broadcast(items_key), [*g, "x"], "left_semi")
        level = _keep_frequent(_count_sets(grown, g), g, threshold)
        if materialize:
            level, seen = materialize_df(level, f"{work}/level={k + 1}", F.count(F.lit(1)).alias("n"))
            empty = seen["n"] == 0
        else:
            empty = level.isEmpty()
        if empty:
            break
        results.append(level.select(*g, "itemset", "support"))
        k += 1
        occ = grown.join(level.select(*g, "itemset"), [*g, "itemset"], "left_semi")
        if materialize:
            occ, _ = materialize_df(occ.select(*g, "basket_id", "itemset", "tail"), f"{work}/occurrences={k}")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def itemset_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Baskets containing every item of each candidate: ``itemset, support`` (0 if none)."""
    cands = cut_lineage(candidates.select(F.array_sort(F.array_distinct("itemset")).alias("itemset")).distinct())
    observed = containing(baskets, cands).groupBy("itemset").agg(F.count(F.lit(1)).alias("support"))
    return cands.join(observed, "itemset", "left").select(
        "itemset", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")
    )


def apriori_extend(pairs: DataFrame) -> DataFrame:
    """Distinct 3-item unions of two pairs sharing exactly one item: ``itemset``.

    Each pair is listed under both of its items; pairs listed under the same
    pivot item are joined on it. There is no subset test, as in the classic
    join step.
    """
    spokes = pairs.select(F.col("item_a").alias("pivot"), F.col("item_b").alias("other")).unionByName(
        pairs.select(F.col("item_b").alias("pivot"), F.col("item_a").alias("other"))
    )
    left = spokes.select("pivot", F.col("other").alias("o1"))
    right = spokes.select("pivot", F.col("other").alias("o2"))
    joined = left.join(right, "pivot").where(F.col("o1") < F.col("o2"))
    return joined.select(F.array_sort(F.array("pivot", "o1", "o2")).alias("itemset")).distinct()


def fpgrowth_itemsets(baskets: DataFrame, min_support: float, num_partitions: int | None = None) -> DataFrame:
    """Frequent itemsets by Spark ML's parallel FP-growth: ``itemset, support``.

    ``min_support`` is a fraction of all baskets (empty baskets included).
    """
    from pyspark.ml.fpm import FPGrowth

    fp = FPGrowth(itemsCol="items", minSupport=float(min_support), minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select("items"))
    return model.freqItemsets.select(F.array_sort("items").alias("itemset"), F.col("freq").alias("support"))


def son_local_candidates(baskets: DataFrame, fraction: float, chunk_col: str = "chunk",
                         method: str = "fpgrowth") -> DataFrame:
    """SON pass 1: itemsets frequent inside at least one chunk at its scaled threshold.

    A chunk's threshold is ``t = max(1, floor(fraction * chunk size))`` baskets.
    With ``method='fpgrowth'`` each chunk is mined by Spark ML's parallel
    FP-growth, whose work follows the size of its output: a low local
    threshold can make a chunk's answer very large (a few wide baskets that
    share k items already give 2^k itemsets), and FP-growth produces those
    rows without enumerating every basket's subsets first; each chunk's sets
    are written once and duplicates across chunks are removed by anti joins
    against the smaller outputs instead of a global distinct. ``'apriori'`` mines
    all chunks together as groups of one level-wise job. The chunk count is a
    parameter of the job, so the loop over chunks is short.
    """
    if method == "apriori":
        thresholds = group_thresholds(baskets, [chunk_col], fraction, rounding="floor", floor_min=1)
        return frequent_itemsets(baskets, thresholds, [chunk_col]).select("itemset").distinct()
    if method != "fpgrowth":
        raise ValueError(f"unknown method {method!r}")
    from pyspark.ml.fpm import FPGrowth

    sizes = {r[0]: r[1] for r in baskets.groupBy(chunk_col).agg(F.count(F.lit(1))).collect()}
    work = scratch_path(baskets.sparkSession, "son_local")
    found: list[tuple[int, DataFrame]] = []
    for chunk, size in sorted(sizes.items()):
        t = max(1, math.floor(fraction * size))
        # FP-growth keeps itemsets with count >= ceil(minSupport * size); half a
        # basket below t makes that exactly t whatever the rounding.
        fp = FPGrowth(itemsCol="items", minSupport=(t - 0.5) / size, minConfidence=1.0)
        part = baskets.where(F.col(chunk_col) == F.lit(chunk)).select("items")
        sets = fp.fit(part).freqItemsets.select(F.array_sort("items").alias("itemset"))
        saved, seen = materialize_df(sets, f"{work}/chunk={chunk}", F.count(F.lit(1)).alias("n"))
        found.append((int(seen["n"]), saved))
    # Each chunk's sets are already distinct. Taking chunks from the smallest
    # output up, a set is kept only if no smaller chunk produced it; the sets
    # seen so far are the small side of an anti join, so the largest output is
    # never shuffled.
    found.sort(key=lambda f: f[0])
    result, earlier, earlier_rows = None, None, 0
    for rows, sets in found:
        fresh = sets
        if earlier is not None:
            other = F.broadcast(earlier) if earlier_rows <= BROADCAST_PAIRS else earlier
            fresh = sets.join(other, "itemset", "left_anti")
        result = fresh if result is None else result.unionByName(fresh)
        earlier = sets if earlier is None else earlier.unionByName(sets)
        earlier_rows += rows
    return result


def frequent_sets_of(baskets: Iterable[Sequence[int]], least: int) -> Iterator[list[int]]:
    """Every item set in at least ``least`` of a few baskets, ascending.

    The baskets of an item are the bits of one number, so those of a larger set
    are found by a bitwise and. Sets are grown depth first.
    """
    found: dict[int, int] = {}
    for place, items in enumerate(baskets):
        for item in items:
            found[item] = found.get(item, 0) | 1 << place

    def grow(chosen: list[int], later: list[tuple[int, int]]) -> Iterator[list[int]]:
        for i, (item, held) in enumerate(later, 1):
            yield [*chosen, item]
            both = [(other, held & bits) for other, bits in later[i:]]
            yield from grow([*chosen, item], [pair for pair in both if pair[1].bit_count() >= least])

    yield from grow([], sorted(pair for pair in found.items() if pair[1].bit_count() >= least))


def local_itemsets(baskets: DataFrame, fraction: float, chunk_col: str = "chunk") -> DataFrame:
    """Item sets in at least ``fraction`` of some chunk's baskets: ``itemset``, each once.

    Every chunk is dealt to one task, which holds its baskets and no others; all
    chunks are mined by one job. A chunk must fit a task.
    """

    def mine(chunk: pa.Table) -> pa.Table:
        least = max(1, math.ceil(fraction * len(chunk) - 1e-9))
        return pa.table({"itemset": pa.array(frequent_sets_of(chunk.column("items").to_pylist(), least), pa.list_(pa.int64()))})

    ship_by_value(sparkmine)
    return baskets.select(chunk_col, "items").groupBy(chunk_col).applyInArrow(mine, "itemset array<bigint>").distinct()


def son_itemsets(baskets: DataFrame, fraction: float, chunks: int) -> DataFrame:
    """Savasere, Omiecinski and Navathe: local candidates, then one global count.

    Baskets are chunked by a hash of their id; the rows do not depend on the
    chunking, because every globally frequent itemset is locally frequent in
    some chunk.
    """
    baskets = cut_lineage(baskets)
    chunked = baskets.withColumn("chunk", F.pmod(F.xxhash64("basket_id"), F.lit(chunks)))
    counted = itemset_support(baskets, local_itemsets(chunked, fraction))
    threshold = relative_threshold(baskets, fraction, rounding="exact")
    return counted.where(F.col("support") >= threshold)


def extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Distinct size-k unions of two size-(k-1) itemsets that share k-2 items: ``itemset``.

    Every itemset is listed under each of its drop-one subsets; itemsets
    listed under the same subset are joined on it and their union taken. No
    subset pruning, as in the classic join step. Pairs give triples exactly as
    :func:`apriori_extend`.
    """
    sets = itemsets.select(F.array_sort(F.array_distinct("itemset")).alias("itemset"))
    spokes = sets.select(
        "itemset", F.explode(F.transform("itemset", lambda x: F.array_remove(F.col("itemset"), x))).alias("core")
    )
    left = spokes.select("core", F.col("itemset").alias("a"))
    right = spokes.select("core", F.col("itemset").alias("b"))
    joined = left.join(right, "core").where(F.col("a") < F.col("b"))
    return joined.select(F.array_sort(F.array_union("a", "b")).alias("itemset")).distinct()


def mine_itemsets(baskets: DataFrame, fraction: float, method: str = "apriori", chunks: int = 8) -> DataFrame:
    """Every itemset in at least ``fraction`` of the baskets (double precision, inclusive).

    ``method`` is ``'apriori'`` (level-wise DataFrame passes), ``'son'`` (local
    candidates per chunk, then one global count) or ``'fpgrowth'`` (Spark ML's
    parallel FP-growth); all give the same rows.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    if method == "apriori":
        return frequent_itemsets(baskets, relative_threshold(baskets, fraction, rounding="exact"))
    if method == "son":
        return son_itemsets(baskets, fraction, chunks)
    if method == "fpgrowth":
        return fpgrowth_itemsets(baskets, fraction)
    raise ValueError(f"unknown method {method!r}")

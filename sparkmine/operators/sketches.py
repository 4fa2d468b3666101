"""Approximate counting in bounded memory.

Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., 2012):
every partition folds its rows, one Arrow batch at a time, into at most ``k``
counters; whenever more than ``k`` remain, the (k+1)-th largest value is
subtracted from all of them and the total subtracted is kept as the summary's
error. Summing the per-partition summaries in one shuffle gives counts that
undercount each key by at most the summed error, which is at most
``total weight / (k + 1)``. Memory per task is ``k`` counters plus one batch,
whatever the data volume or skew.
"""

from __future__ import annotations

import math
import sys
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.session import ship_by_value

ERROR_KEY_MARK = "__error__"

ship_by_value(sys.modules[__name__])


def _fold(summary: pd.Series, batch: pd.Series, k: int) -> tuple[pd.Series, int]:
    merged = summary.add(batch, fill_value=0) if len(summary) else batch
    if len(merged) <= k:
        return merged, 0
    cut = int(merged.nlargest(k + 1).iloc[-1])
    reduced = merged - cut
    return reduced[reduced > 0], cut


def misra_gries(df: DataFrame, key_cols: Sequence[str], k: int) -> DataFrame:
    """Per-key counter sums and the total error bound, computed in bounded memory.

    Returns ``(*key_cols, count, error)`` where ``count`` undercounts the true
    number of rows of that key by at most ``error`` (the same on every row).
    Keys missing from the result have at most ``error`` rows.
    """
    keys = list(key_cols)
    schema = T.StructType(
        [df.schema[c] for c in keys]
        + [T.StructField("count", T.LongType()), T.StructField("is_error", T.BooleanType())]
    )

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        error = 0
        for batch in batches:
            if batch.empty:
                continue
            counts = batch.groupby(keys, sort=False).size()
            summary, cut = _fold(summary, counts, k)
            error += cut
        if len(summary):
            out = summary.rename("count").reset_index()
            if len(keys) == 1 and out.columns[0] != keys[0]:
                out = out.rename(columns={out.columns[0]: keys[0]})
            out["is_error"] = False
        else:
            out = pd.DataFrame({c: pd.Series(dtype="int64") for c in keys} | {"count": pd.Series(dtype="int64")})
            out["is_error"] = pd.Series(dtype="bool")
        err = {c: [None] for c in keys}
        err["count"] = [error]
        err["is_error"] = [True]
        out = pd.concat([out, pd.DataFrame(err)], ignore_index=True)
        for c in keys:
            out[c] = out[c].astype("Int64")
        out["count"] = out["count"].astype("int64")
        yield out

    partial = df.select(*keys).mapInPandas(summarize, schema)
    counters = partial.where(~F.col("is_error")).groupBy(*keys).agg(F.sum("count").alias("count"))
    error = partial.where(F.col("is_error")).agg(F.sum("count")).scalar()
    return counters.select(*keys, "count", error.alias("error"))


def counters_for(total_weight: int, max_error: float) -> int:
    """Smallest ``k`` with ``total_weight / (k + 1) <= max_error``."""
    if max_error <= 0:
        raise ValueError("max_error must be positive")
    return max(1, math.ceil(total_weight / max_error) - 1)


def heavy_hitter_items(baskets: DataFrame, report_fraction: float = 0.01, slack_fraction: float = 0.002) -> DataFrame:
    """Items in at least ``report_fraction`` of baskets, with counts within ``slack_fraction * B``.

    ``k`` is chosen from the exact number of item occurrences so that the
    summed error is at most ``slack_fraction * B``; the estimate adds half
    that error back, and items are reported from ``report_fraction - slack/2``.
    """
    occurrences = baskets.select(F.explode("items").alias("item"))
    totals = baskets.agg(F.count(F.lit(1)).alias("b"), F.sum(F.size("items")).alias("n")).first()
    b, n = int(totals["b"]), int(totals["n"] or 0)
    if b == 0:
        return occurrences.select("item", F.lit(0).cast("bigint").alias("est_support")).limit(0)
    k = counters_for(n, slack_fraction * b)
    mg = misra_gries(occurrences, ["item"], k)
    est = F.col("count") + F.col("error") / 2.0
    cutoff = (report_fraction - slack_fraction / 2.0) * b
    return mg.where(est >= cutoff).select("item", F.round(est).cast("bigint").alias("est_support"))


def approx_pair_counts(baskets: DataFrame, report_fraction: float = 0.01, slack_fraction: float = 0.001) -> DataFrame:
    """Pairs in at least ``ceil(report_fraction * B)`` baskets, overcounted by at most ``slack_fraction * P``.

    ``P`` is the number of pair occurrences. Estimates are the Misra-Gries
    counters plus the error bound, so they never undercount. A pair can't be in
    more baskets than either item, so only pairs of frequent items are counted.
    """
    from sparkmine.operators.itemsets import basket_pairs, frequent_items, restrict_pairs_to_items

    pairs = basket_pairs(baskets)
    totals = baskets.agg(
        F.count(F.lit(1)).alias("b"),
        F.sum(F.size("items") * (F.size("items") - 1) / 2).cast("bigint").alias("p"),
    ).first()
    b, p = int(totals["b"]), int(totals["p"] or 0)
    s = math.ceil(report_fraction * b)
    if p == 0:
        return pairs.select("item_a", "item_b", F.lit(0).cast("bigint").alias("est_support")).limit(0)
    k = counters_for(p, slack_fraction * p)
    pairs = restrict_pairs_to_items(pairs, frequent_items(baskets, s), ())
    mg = misra_gries(pairs, ["item_a", "item_b"], k)
    est = F.col("count") + F.col("error")
    return mg.where(est >= s).select("item_a", "item_b", est.cast("bigint").alias("est_support"))


def sampled_frequent_itemsets(baskets: DataFrame, min_support: float, sample_fraction: float,
                              lowering: float = 0.8, seed: int = 7) -> DataFrame:
    """Frequent itemsets estimated from a Bernoulli sample of baskets (Toivonen's first step).

    The sample is mined with Apriori at ``lowering * min_support`` of the
    sample size, which makes a missed frequent itemset unlikely. Returns
    ``itemset, sample_support, est_support`` with the sample count scaled up.
    """
    from sparkmine.operators.itemsets import frequent_itemsets, relative_threshold

    sample = baskets.sample(withReplacement=False, fraction=sample_fraction, seed=seed)
    threshold = relative_threshold(sample, lowering * min_support, rounding="exact")
    found = frequent_itemsets(sample, threshold)
    return found.select(
        "itemset", F.col("support").alias("sample_support"),
        F.round(F.col("support") / F.lit(sample_fraction)).cast("bigint").alias("est_support"),
    )

"""Which baskets hold which item sets, and buying rules from frequent item sets.

A rule says that baskets with some items (the antecedent) mostly hold another one
(the consequent) too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.itemsets import is_subset
from sparkmine.session import cut_lineage

#: Baskets with one item that are compared with its sets in one task, about.
SLICE_BASKETS = 1_000_000


def containing(baskets: DataFrame, sets: DataFrame, slice_baskets: int | None = None) -> DataFrame:
    """Pairs of a basket and a set that it holds: ``basket_id, items`` and the columns of ``sets``.

    ``sets`` has distinct rows with ``itemset``, arrays of any length; an empty
    one is in no basket. Each set is looked up by its rarest item only, so a
    product in every third basket is compared only with sets made of such
    products. The baskets of one item are dealt into slices, each of which meets
    all sets of that item, so no task gets all of them.
    """
    members = sets.select("itemset", F.explode(F.array_distinct("itemset")).alias("item")).distinct()
    occurrences = baskets.select("basket_id", "items", F.explode("items").alias("item"))
    counts = cut_lineage(occurrences.join(F.broadcast(members.select("item").distinct()), "item", "left_semi").groupBy("item").agg(F.count(F.lit(1)).alias("n")))
    most = counts.agg(F.max("n")).first()[0] or 0
    slices = most // (slice_baskets or SLICE_BASKETS) + 1
    # A set with an item that no basket has gets no row here.
    keys = members.join(counts, "item", "left").groupBy("itemset").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "item")).alias("key"))
    keyed = sets.join(keys.where("key.n > 0").select("itemset", F.col("key.item").alias("item")), "itemset")
    keyed = cut_lineage(keyed.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    dealt = occurrences.withColumn("slice", F.pmod(F.xxhash64("basket_id"), F.lit(slices)).cast("int"))
    return dealt.join(keyed, ["item", "slice"]).where(is_subset("itemset", "items")).drop("item", "slice")


def association_rules(itemsets: DataFrame, n_baskets: int, confidence: float) -> DataFrame:
    """Rules of at least that confidence: ``antecedent, consequent, support, confidence, lift``.

    ``itemsets`` has every frequent set with its support. All subsets of a
    frequent set are frequent, so a rule's antecedent is found among them. Lift
    is how many times likelier the consequent is with the antecedent than overall.
    """
    whole = itemsets.where(F.size("itemset") > 1).select("support", "itemset", F.explode("itemset").alias("consequent"))
    whole = whole.withColumn("antecedent", F.array_remove("itemset", F.col("consequent")))
    parts = itemsets.select(F.col("itemset").alias("antecedent"), F.col("support").alias("n_antecedent"))
    single = itemsets.where(F.size("itemset") == 1).select(F.col("itemset")[0].alias("consequent"), F.col("support").alias("n_consequent"))
    rules = whole.join(parts, "antecedent").withColumn("confidence", F.col("support") / F.col("n_antecedent")).where(F.col("confidence") >= confidence)
    lift = F.col("confidence") / (F.col("n_consequent") / F.lit(float(n_baskets)))
    return rules.join(single, "consequent").select("antecedent", "consequent", "support", "confidence", lift.alias("lift"))


def suggestions(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """What the rules expect in a basket that lacks it: ``basket_id, item, confidence, n_rules``.

    ``confidence`` is that of the strongest of the ``n_rules`` rules that expect the item.
    """
    fired = containing(baskets, rules.select(F.col("antecedent").alias("itemset"), "consequent", "confidence"))
    missing = fired.where(~F.array_contains("items", F.col("consequent")))
    return missing.groupBy("basket_id", F.col("consequent").alias("item")).agg(F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("n_rules"))

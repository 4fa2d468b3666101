"""What customers buy over time: frequent sequences of item sets, and times between purchases.

A history table has ``customer_id, bought_at, basket_id, items``. A pattern is a
list of item sets. A history supports it if it has a basket for each set, one
later than the other, that holds the whole set.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.itemsets import is_subset
from sparkmine.operators.ordering import numbered
from sparkmine.session import cut_lineage

#: Baskets of a history that may come together in one row.
ROW_BASKETS = 10_000


def frequent_sequences(histories: DataFrame, fraction: float) -> DataFrame:
    """Every pattern that at least ``fraction`` of all customers support: ``pattern, support``.

    Baskets are cut down to items that enough customers buy. Histories then
    become one row each, from which PrefixSpan grows the patterns. A history too
    long for a row, such as that of a card shared at the till, is left out there:
    patterns may then lack one supporter for each of these, and are checked
    against them basket by basket.
    """
    customers = histories.agg(F.countDistinct("customer_id")).first()[0]
    least = math.ceil(fraction * customers)
    bought = histories.select("customer_id", F.explode("items").alias("item")).distinct().groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    # At most (items that a customer buys on average) / fraction of them are frequent.
    common = F.broadcast(bought.where(F.col("n") >= least).select("item"))
    entries = histories.select("customer_id", F.struct("bought_at", "basket_id").alias("at"), F.explode("items").alias("item")).join(common, "item")
    baskets = cut_lineage(entries.groupBy("customer_id", "at").agg(F.array_sort(F.collect_set("item")).alias("items")))

    lengths = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    long = cut_lineage(lengths.where(F.col("n") > ROW_BASKETS).select("customer_id"))
    excused = long.count()
    short = baskets.join(F.broadcast(long), "customer_id", "left_anti").groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("at", "items"))).alias("baskets"))
    rows = cut_lineage(short.select(F.transform("baskets", lambda b: b["items"]).alias("sequence")))
    count = rows.count()
    if not count + excused:
        return histories.sparkSession.createDataFrame([], "pattern array<array<bigint>>, support bigint")
    # Half a customer less makes the limit the same however it is rounded.
    grown = PrefixSpan(minSupport=(max(1, least - excused) - 0.5) / max(1, count), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(rows)
    found = cut_lineage(grown.select(F.transform("sequence", lambda items: F.array_sort(items)).alias("pattern"), F.col("freq").alias("support")))
    if excused:
        more = supporters(found.select("pattern"), baskets.join(F.broadcast(long), "customer_id", "left_semi"))
        found = found.join(more, "pattern", "left").select("pattern", (F.col("support") + F.coalesce("more", F.lit(0))).alias("support"))
    return found.where(F.col("support") >= F.lit(fraction * customers))


def supporters(patterns: DataFrame, baskets: DataFrame) -> DataFrame:
    """How many customers support each pattern, ``pattern, more``, if any.

    Each round finds, for a pattern's next set, the first basket that holds it
    after the one found for the set before.
    """
    entries = baskets.withColumn("item", F.explode("items"))
    asked = lambda rows, place: rows.where(F.size("pattern") > place).withColumn("item", F.get(F.get("pattern", F.lit(place)), F.lit(0)))
    matches, done, place = entries.join(asked(patterns, 0), "item"), [], 0
    while True:
        held = matches.where(is_subset(F.get("pattern", F.lit(place)), "items"))
        state = cut_lineage(held.groupBy("customer_id", "pattern").agg(F.min("at").alias("last")))
        if state.isEmpty():
            break
        place += 1
        done.append(state.where(F.size("pattern") == place).select("pattern"))
        matches = entries.join(asked(state, place), ["customer_id", "item"]).where(F.col("at") > F.col("last"))
    every = patterns.limit(0)
    for part in done:
        every = every.unionByName(part)
    return every.groupBy("pattern").agg(F.count(F.lit(1)).alias("more"))


def repurchases(histories: DataFrame) -> DataFrame:
    """How often and after how many days customers buy an item again.

    Returns ``item, n_customers, n_repeat`` (who bought it at several times),
    ``n_intervals`` and ``median_days``, the exact median of all intervals. They
    are put in order over all tasks, so an item may have any number of them.
    """
    times = histories.select("customer_id", F.explode("items").alias("item"), F.unix_micros(F.col("bought_at").cast("timestamp")).alias("at")).distinct()
    before = F.lag("at").over(Window.partitionBy("customer_id", "item").orderBy("at"))
    steps = cut_lineage(times.withColumn("days", (F.col("at") - before) / 86_400e6))
    buyers = steps.groupBy("item", "customer_id").agg(F.count("days").alias("n"))
    counts = buyers.groupBy("item").agg(F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("n") > 0).alias("n_repeat"), F.sum("n").alias("n_intervals"))
    placed = numbered(steps.where(F.col("days").isNotNull()).select("item", "days"), ["item"], [F.col("days")], "place")
    twice = 2 * F.col("place") - F.col("n_intervals")
    middle = placed.join(counts, "item").where(twice.between(0, 2))  # one interval, or two of an even number
    return counts.join(middle.groupBy("item").agg(F.avg("days").alias("median_days")), "item", "left")

"""Benchmark decontamination: finds passages of test items in a corpus.

An item is cut into windows of ten words. A window can only occur in a document
that holds all of its shingles (runs of three words), so it is enough to look up
one of them, and the rarest in the corpus leaves the fewest candidates. Where a
candidate's window would begin follows from the shingle's place in it; the
window occurs if every one of its shingles stands at its own place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.common import let, lower_ascii, row_key, save, spread_if_small

WINDOW = 10
SHINGLE = 3

#: Windows, of some 200 bytes each, that every task may hold at once.
WINDOWS_AT_ONCE = 50_000

#: What lies between words, after A to Z have been lower-cased: every other ASCII character.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters, digits and any non-ASCII characters. Null has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN), "")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of ``size`` words in a row, from every place where that many are left."""
    hashed = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))
    return F.when(F.size(words) >= size, let(words, hashed)).otherwise(F.array().cast("array<bigint>"))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: item_id, length in words, size of its shingles and their hashes in order.

    An item shorter than a window is one window; an item without words has none.
    """
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = words.select("item_id", "words", F.explode(F.expr(f"sequence(1, greatest(size(words) - {window}, 0) + 1)")).alias("start"))
    cut = starts.select("item_id", F.slice("words", F.col("start"), window).alias("window")).distinct()
    shingles = reduce(lambda rest, k: F.when(F.size("window") == k, _shingles(F.col("window"), k)).otherwise(rest), range(1, SHINGLE), _shingles(F.col("window"), SHINGLE))
    return cut.select("item_id", F.size("window").alias("length"), F.least(F.size("window"), F.lit(SHINGLE)).alias("size"), shingles.alias("shingles"))


def _hits(docs: DataFrame, items: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Every row's doc_id, key and n_words; and by key, of the documents with item windows, n_hit and items."""
    windows = save(item_windows(items, window), "item-windows")
    known = spread_if_small(windows.select("size", F.explode("shingles").alias("shingle")).distinct())
    sizes = [r[0] for r in windows.select("size").distinct().collect()] or [SHINGLE]  # three values at most

    # One pass over the texts keeps the item shingles in each document, and at place 0 its number of words.
    read = docs.select("doc_id", row_key().alias("key"), words_of(F.col("text")).alias("words"))
    listed = lambda size: let(F.col("words"), lambda w: F.concat(F.array(F.size(w).cast("long")), _shingles(w, size)))
    passes = [read.select("doc_id", "key", F.lit(size).alias("size"), F.posexplode(listed(size)).alias("place", "shingle")) for size in sizes]
    found = reduce(DataFrame.unionByName, passes).join(known.withColumn("known", F.lit(True)), ["size", "shingle"], "left")
    found = save(found.where("place = 0 OR known").select("doc_id", "key", "size", "place", "shingle"), "item-shingles")
    counted = found.where(f"place = 0 AND size = {sizes[0]}").select("doc_id", "key", F.col("shingle").alias("n_words"))
    matches = found.where("place > 0").select("key", "size", "place", "shingle")

    # The rarest shingle of each window stands for it. A window with a shingle that no document has can't occur.
    rarity = matches.groupBy("size", "shingle").agg(F.count("*").alias("n"))
    parts = windows.select("*", F.posexplode("shingles").alias("offset", "shingle"))
    rarest = F.min(F.struct("n", "offset", "shingle"))
    prefix = (
        parts.join(rarity, ["size", "shingle"], "left").groupBy("item_id", "length", "size", "shingles")
        .agg(rarest.alias("rarest"), F.count("n").alias("present")).where("present = size(shingles)")
        .select("item_id", "length", "size", "shingles", "rarest.offset", "rarest.shingle")
    )
    prefix = spread_if_small(save(prefix, "window-prefixes"), WINDOWS_AT_ONCE)

    # What a window needs at its place is looked up row by row, so that a long text's matches are never held together.
    held = matches.distinct()
    start = F.col("place") - F.col("offset")
    tried = held.join(prefix, ["size", "shingle"]).where(start >= 1).withColumn("start", start)
    of_window = ["key", "item_id", "length", "size", "start", F.xxhash64("shingles").alias("window"), F.size("shingles").alias("n")]
    needed = tried.select(*of_window, F.posexplode("shingles").alias("offset", "shingle")).withColumn("place", F.col("start") + F.col("offset")).drop("offset")
    there = needed.join(held, ["key", "size", "place", "shingle"]).groupBy("key", "item_id", "length", "start", "window", "n").agg(F.count("*").alias("present"))
    occurs = save(there.where("present = n").select("key", "item_id", "length", "start"), "item-places")
    covered = occurs.select("key", "start", "length").distinct().select("key", F.explode(F.expr("sequence(start, start + length - 1)")).alias("place"))
    n_hit = covered.distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    hits = n_hit.join(occurs.groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")), "key")
    return counted, hits


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where test items occur in documents.

    Returns for every document doc_id, n_words, n_hit (words inside any
    occurrence of a window), and items (ids of the items with occurring windows,
    as strings in order), one row per input row. Null and empty texts, and an
    empty item table, give zeros and empty lists.
    """
    counted, hits = _hits(docs, items, window)
    return counted.join(hits, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def without_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all columns kept, that hold no window of any test item."""
    _, hits = _hits(docs, items, window)
    found = spread_if_small(save(hits.select("key"), "contaminated"))
    return docs.join(found, row_key() == found["key"], "left_anti")

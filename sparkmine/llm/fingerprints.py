"""Document fingerprints: one-permutation MinHash in a few dozen bytes.

Every run of five words is hashed once. The hash's high bits choose one of 128
bins, and each bin keeps its smallest hash. An empty bin takes the value of a
full one: hashes of its number draw bins until one is full, so two similar texts
fill it alike (optimal densification). Each value is hashed with its bin's number, and the
lowest four bits are kept, as a hex digit. Unrelated values agree in them one time in 16; the estimate corrects that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.common import let, row_key, save

SHINGLE = 5
BINS = 128
CHANCE = 1 / 16

#: Bins drawn for an empty one. If all are empty, the text has few full bins, and the one with the lowest hash is taken.
DRAWS = 16


def _shingles(text: Column) -> Column:
    """Hashes of every five words in a row; a shorter text is one shingle, an empty one has none."""
    words = F.array_remove(F.split(text, r"\s+"), "")
    hashed = lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE)))
    )
    return let(words, lambda w: F.when(F.size(w) > 0, hashed(w)).otherwise(F.array().cast("array<bigint>")))


def _bin(value: Column) -> Column:
    return F.shiftright(value, 57) + BINS // 2


def fingerprint(text: Column) -> Column:
    """The text's fingerprint, 128 hex digits. Null and empty texts have the empty one."""
    first = lambda v: F.filter(v, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(v, i - 1))))  # of each bin, as v is sorted
    bins = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
    dealt = lambda full: let(F.transform(full, _bin), lambda found: F.transform(bins, lambda j: F.get(full, F.nullif(F.array_position(found, j), F.lit(0)).cast("int") - 1)))
    tried = lambda by_bin, j: [F.get(by_bin, F.xxhash64(j, F.lit(n)).bitwiseAND(BINS - 1).cast("int")) for n in range(DRAWS)]
    nearest = lambda full, j: F.array_min(F.transform(full, lambda x: F.struct(F.xxhash64(j, _bin(x)).alias("draw"), x.alias("value"))))["value"]
    digit = lambda value, j: F.lower(F.hex(F.xxhash64(value, j).bitwiseAND(15)))
    digits = lambda full, by_bin: F.array_join(F.transform(by_bin, lambda x, j: digit(F.coalesce(x, *tried(by_bin, j), nearest(full, j)), j)), "")
    packed = let(F.sort_array(_shingles(text)), lambda v: let(first(v), lambda full: F.when(F.size(full) > 0, let(dealt(full), lambda by_bin: digits(full, by_bin)))))
    return F.coalesce(packed, F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, from two fingerprints. Two empty texts are alike, an empty and another one are not."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substr(a, i, F.lit(1)) == F.substr(b, i, F.lit(1)))) / BINS
    estimate = F.greatest((same - CHANCE) / (1 - CHANCE), F.lit(0.0))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(estimate)


def neighbours(docs: DataFrame) -> DataFrame:
    """Pairs each document with the next one by descending doc_id; the last is followed by the first.

    Takes key, doc_id and n_chars; returns key, before (the key of the document
    that it follows) and before_chars. Nulls come last, ties go by key.
    """
    order = [F.desc_nulls_last("doc_id"), F.asc("key")]
    dealt = save(docs.distinct().repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered")
    last = lambda w: F.struct("key", "n_chars")
    before = dealt.withColumn("before", F.lag(F.struct("key", "n_chars")).over(Window.partitionBy("part").orderBy(*order)))
    # The first document of a part follows the last of the part before: one row per part.
    edge = F.struct(F.col("doc_id").isNull(), -F.col("doc_id"), F.col("key"), F.col("n_chars"))
    ends = dealt.groupBy("part").agg(F.max(edge).alias("end")).select("part", F.struct("end.key", "end.n_chars").alias("end"))
    parts = Window.orderBy("part")
    final = F.last("end").over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = ends.select("part", F.coalesce(F.lag("end").over(parts), final).alias("end"))
    joined = before.join(F.broadcast(ends), "part").withColumn("before", F.coalesce("before", "end"))
    return joined.select("key", F.col("before.key").alias("before"), F.col("before.n_chars").alias("before_chars"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every text, and an edited text that ends like the next document begins.

    The last third of the characters (rounded down) gives way to as many of the
    first characters of the next document by descending doc_id. Returns doc_id,
    n_chars, edited_text, fingerprint, edited_fingerprint and next_fingerprint.
    Null texts count as empty, repeated rows as one document. A document that is
    alone is its own next one.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", text.alias("text")).select("doc_id", "text", row_key().alias("key"))
    own = read.select("key", "doc_id", F.length("text").alias("n_chars"), fingerprint(F.col("text")).alias("fingerprint"))
    own = save(own.dropDuplicates(["key"]), "fingerprints")
    follows = save(neighbours(own.select("key", "doc_id", "n_chars")), "neighbours")
    after = own.join(follows, "key").select(F.col("before").alias("key"), F.col("fingerprint").alias("next_fingerprint"))
    told = own.join(after, "key")
    texts = read.select("key", "text").dropDuplicates(["key"])  # the same columns in both joins below, so that Spark shuffles the texts once
    begun = texts.join(follows, "key").select(F.col("before").alias("key"), F.expr("left(text, before_chars div 3)").alias("begin"))
    edited = F.expr("concat(left(text, n_chars - n_chars div 3), begin)")
    both = texts.join(begun, "key").join(told, "key").withColumn("edited_text", edited)
    return both.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_text", "fingerprint", fingerprint(F.col("edited_text")).alias("edited_fingerprint"), "next_fingerprint"
    )

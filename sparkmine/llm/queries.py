"""Ready-made jobs over a folder of Parquet tables: each takes (spark, data_dir) and returns a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import alignment, bpe, decontaminate, fingerprints, licenses, near_dedup, nearest, phrase_dedup, quality, sharding, suffix_dedup, url_rules
from sparkmine.llm.common import table

#: Score from which a document counts as good.
GOOD = 0.3

#: Vocabulary of the corpus: byte-level BPE for many languages.
RANKS = "byte_bpe_multi_50k.tiktoken"

#: Two tokenizers to align: a byte-level BPE and a sentencepiece model.
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Rules for crawled pages: verdict, host, path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def hex_digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def covered(spans: Column) -> Column:
    """Total length of spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])


def shard_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals all documents into eight shards of nearly equal bytes."""
    placed = sharding.shard_documents(table(spark, data_dir, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version"
    )


def token_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document; digests of ids and bytes prove the round trip."""
    ranks = bpe.read_ranks(bpe.rank_file(RANKS))
    decoded = bpe.round_trip(table(spark, data_dir, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), hex_digest(ids).alias("ids_sha256"), hex_digest(F.col("bytes")).alias("decoded_sha256"))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its first document."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents")).select("doc_id", F.col("group").alias("class_id"), F.col("first").alias("kept"))


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that every document states or takes over, with a directory per source and language."""
    docs = table(spark, data_dir, "documents")
    path = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), F.coalesce("lang", F.lit("unknown")), F.coalesce(F.col("doc_id").cast("string"), F.lit("unknown")))
    found = licenses.scan_licenses(docs.select(path.alias("path"), "text"))
    return found.select(F.regexp_extract("path", "[^/]*$", 0).try_cast("long").alias("doc_id"), "path", "license", "similarity", "origin", "directory")


def benchmark_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = decontaminate.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), hex_digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def earlier_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes from every document the phrases of 13 words that an earlier one has."""
    found = phrase_dedup.earlier_passages(table(spark, data_dir, "documents"))
    kept = F.array_join(phrase_dedup.remaining_words(F.col("words"), F.col("spans")), " ")
    return found.select("doc_id", F.size("words").cast("long").alias("n_words"), covered(F.col("spans")).alias("n_removed"), hex_digest(kept).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the quality of every document with rules learnt from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit(docs, table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def repeated_strings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes from every document the strings of 400 bytes that begin anywhere else too."""
    found = suffix_dedup.repeated_spans(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", covered(F.col("spans")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), hex_digest(suffix_dedup.remaining_bytes(F.col("text"), F.col("spans"))).alias("kept_sha256")
    )


def fingerprints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints every document, an edited copy and its neighbour, and compares them."""
    made = fingerprints.fingerprint_edits(table(spark, data_dir, "documents"))
    like = lambda other: fingerprints.likeness(F.col("fingerprint"), F.col(other))
    return made.select(
        "doc_id", "n_chars", hex_digest(F.col("edited_text")).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        like("edited_fingerprint").alias("near_edited"), like("next_fingerprint").alias("near_next"),
    )


def url_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges the URL of every page by the longest rule that fits."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(str(rule) for rule in URL_RULES) + " AS t(verdict, host, path)")
    return url_rules.judge_urls(table(spark, data_dir, "pages"), rules)


def nearest_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def aligned_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligns the tokens of two tokenizers in every document and weighs the links by how usual they are."""
    vocabularies = alignment.read_vocabularies(*(bpe.rank_file(name) for name in ALIGNED))
    found = alignment.align(table(spark, data_dir, "documents"), vocabularies)
    digest = F.when(F.col("n_a") > 0, hex_digest(F.col("groups"))).otherwise("")
    return alignment.with_pair_counts(found.withColumn("groups_sha256", digest).drop("groups"), vocabularies)

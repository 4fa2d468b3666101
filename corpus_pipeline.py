"""Turns raw documents into token ids: good, distinct and free of test items.

Every stage takes (spark, docs, data_dir) and returns a table. ``run`` writes
each stage's table to the shared checkpoint folder, and the next one starts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import bpe, decontaminate, near_dedup, quality, suffix_dedup
from sparkmine.llm.common import save, table
from sparkmine.llm.queries import GOOD, RANKS

#: Words of a passage that may stand at one place only.
PASSAGE = 51


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and rest, which holds all other columns, so that none of them meets a name that a stage adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(0), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("rest"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality rules, learnt from the labels, reject.

    Null and empty texts are scored like any other; repeated rows stay or go together.
    """
    model = quality.fit(docs, table(spark, data_dir, "labels"))
    return unpacked(quality.score_quality(packed(docs), model).where(F.col("score") >= GOOD), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of every group of near-duplicates, and one row of a repeated document.

    Texts that are null or have no words are no duplicates.
    """
    return unpacked(near_dedup.near_duplicates(packed(docs)).where("first"), docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of over 50 words, and strings of 400 bytes, that stand at several places out of the texts.

    Every document stays, if only with an empty text; null texts stay null.
    """
    return unpacked(suffix_dedup.without_repeats(packed(docs), words=PASSAGE), docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of a benchmark item. Null and empty texts hold none."""
    return decontaminate.without_items(docs, table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, the token ids of the text, and the text as the ids give it back. Null texts become empty."""
    ranks = bpe.read_ranks(bpe.rank_file(RANKS))
    decoded = bpe.round_trip(docs, ranks)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("bytes").cast("string").alias("text"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark passages", clean_documents),
    ("token ids", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

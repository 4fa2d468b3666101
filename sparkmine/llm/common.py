"""Helpers shared by the corpus jobs: scratch tables, text columns, size-checked broadcasts."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_root

#: Rows of narrow columns (a few dozen bytes each) that every task may hold at once.
BROADCAST_ROWS = 200_000


def save(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new table in the shared checkpoint folder and reads it back.

    Later steps then start from files that outlive any executor, and work that
    several steps need is done once.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_if_small(df: DataFrame, rows: int = BROADCAST_ROWS, lists: str | None = None) -> DataFrame:
    """Marks a saved table for broadcast if it has at most ``rows`` rows; beyond that it is shuffled.

    With ``lists``, the elements of that array column count instead of the rows.
    """
    few = df.limit(rows + 1).count() <= rows
    if few and lists:
        few = (df.agg(F.sum(F.size(lists))).first()[0] or 0) <= rows
    return F.broadcast(df) if few else df


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by any path that Spark can read."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often and deep in lambdas ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def row_key(id_name: str = "doc_id", text_name: str = "text") -> Column:
    """A key that equal rows share and that is never null: the id and a hash of the text."""
    return F.concat_ws(":", F.coalesce(F.col(id_name).cast("string"), F.lit("-")), F.hex(F.xxhash64(text_name)))

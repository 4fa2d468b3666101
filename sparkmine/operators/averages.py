"""Count and mean per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_mean(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, n, mean`` with a 64-bit integer sum divided by the count as a double.

    Spark plans this as a partial hash aggregate before the shuffle and a final
    one after it, so a hot key costs one row per map task on the wire.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(value).cast("bigint")).alias("_sum"),
    ).select(
        F.col(key).alias("key"), "n", (F.col("_sum").cast("double") / F.col("n")).alias("mean")
    )


def count_sum(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, n, total``: the mergeable state behind :func:`count_mean`."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("bigint")).alias("total")
    ).withColumnRenamed(key, "key")


def keyed_average(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """:func:`count_mean` ordered by key in ascending byte order."""
    return count_mean(df, key, value).orderBy("key")

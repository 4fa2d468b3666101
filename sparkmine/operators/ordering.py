"""Places and running totals over rows in order, however many rows a group has.

A plain window sends a whole group to one task. Here rows are sorted over all
tasks first. Each task adds up its own part of a group, and only the totals of
the parts, one row each, are combined to tell where the next part starts.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import materialize, scratch_path


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], values: dict[str, Column],
                   total: Callable = F.sum, plus: Callable = operator.add) -> DataFrame:
    """Adds one column per entry of ``values``: its total over the group's rows up to and with this one.

    Groups are rows with equal ``keys``, null being a key like any other; with
    no keys all rows are one group. Rows that tie in ``order`` come in any
    order. ``total`` is the aggregate and ``plus`` joins two of its results.
    """
    spark = rows.sparkSession
    dealt = rows.withColumns(values).repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id())
    dealt, _ = materialize(dealt, scratch_path(spark, "ordered"))
    parts = dealt.groupBy("_part", *keys).agg(*(total(v).alias(f"_{v}") for v in values))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a part can have begun in an earlier one, so this is at most one row per part.
    begun = parts.select("_part", F.struct(F.lit(0), *keys).alias("_group"), *(total(f"_{v}").over(before).alias(f"_{v}") for v in values))
    begun = F.broadcast(begun.where(F.coalesce(*(F.col(f"_{v}") for v in values)).isNotNull()))
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    told = dealt.withColumns({v: total(v).over(inside) for v in values})
    same = (told["_part"] == begun["_part"]) & F.struct(F.lit(0), *(told[k] for k in keys)).eqNullSafe(begun["_group"])
    joined = told.join(begun, same, "left")
    whole = {v: F.when(F.col(f"_{v}").isNull(), F.col(v)).otherwise(plus(F.col(v), F.col(f"_{v}"))) for v in values}
    return joined.select(*(c for c in rows.columns if c not in values), *(c.alias(v) for v, c in whole.items()))


def numbered(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Adds column ``name``: the row's place in its group, from 1 without gaps."""
    return running_totals(rows, keys, order, {name: F.lit(1).cast("long")})

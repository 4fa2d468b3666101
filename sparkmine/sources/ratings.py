"""Rating readers: the rating event table and raw ``userId,movieId,rating,timestamp`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.text import DECIMAL_OR_NAN_PATTERN, INTEGER_PATTERN

HEADER_TOKEN = "userId"


def latest_ratings(events: DataFrame) -> DataFrame:
    """Current cell per ``(user_id, item_id)``: ``user_id, item_id, rating, rated_at``.

    The event with the greatest ``rated_at`` (tie: greatest ``rating_id``)
    decides; a null or NaN rating there leaves the cell unobserved, hiding
    any earlier value. ``max_by`` is a two-phase aggregate, so re-rated cells
    are folded on the map side before the shuffle.
    """
    order = F.struct("rated_at", "rating_id")
    winner = events.groupBy("user_id", "item_id").agg(
        F.max_by(F.struct("rating", "rated_at"), order).alias("w")
    )
    return winner.select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.rated_at").alias("rated_at")).where(
        F.col("rating").isNotNull() & ~F.isnan("rating")
    )


def parsed_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line that parses: ``line_id, user_id, item_id, rating`` (NaN kept, ids not yet bounded).

    Fields are split on every comma; field 0 exactly ``userId`` marks a
    header; fields 0 and 1 must be integers and field 2 a decimal number or
    NaN, surrounding spaces allowed; later fields are ignored.
    """
    fields = F.split(F.col("line"), ",", -1)
    f0, f1, f2 = (F.trim(F.get(fields, i)) for i in range(3))
    ok = (
        (F.size(fields) >= 3) & (F.get(fields, 0) != HEADER_TOKEN)
        & f0.rlike(INTEGER_PATTERN) & f1.rlike(INTEGER_PATTERN) & f2.rlike(DECIMAL_OR_NAN_PATTERN)
    )
    parsed = lines.where(ok).select(
        "line_id", f0.try_cast("bigint").alias("user_id"), f1.try_cast("bigint").alias("item_id"),
        F.when(F.lower(f2) == "nan", F.lit(float("nan"))).otherwise(f2.try_cast("double")).alias("rating"),
    )
    return parsed.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def latest_lines(parsed: DataFrame) -> DataFrame:
    """Per ``(user_id, item_id)`` the line with the greatest ``line_id``, NaN winners included."""
    w = parsed.groupBy("user_id", "item_id").agg(F.max_by(F.struct("rating", "line_id"), "line_id").alias("w"))
    return w.select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.line_id").alias("line_id"))


def parse_rating_lines(lines: DataFrame, max_item: int | None = None) -> DataFrame:
    """Observed cells from raw lines: ``user_id, item_id, rating, line_id``.

    Ids below 1 (and items above ``max_item`` when given) are dropped; the
    greatest ``line_id`` wins per cell and a NaN winner leaves no row.
    """
    p = parsed_rating_lines(lines).where((F.col("user_id") >= 1) & (F.col("item_id") >= 1))
    if max_item is not None:
        p = p.where(F.col("item_id") <= max_item)
    return latest_lines(p).where(~F.isnan("rating"))

"""Basket readers: raw comma-separated lines and the purchase export.

A basket table has ``basket_id BIGINT, items ARRAY<BIGINT>`` with the items
distinct and ascending, plus any columns a caller carries through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.itemsets import to_itemset
from sparkmine.functions.text import MINUS_INTEGER_PATTERN


def _tokens(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), lambda t: F.trim(t))


def _token_ok(t: Column) -> Column:
    return t.rlike(MINUS_INTEGER_PATTERN) & t.try_cast("bigint").isNotNull()


def basket_line_reason(line: Column) -> Column:
    """``blank``, ``bad_token`` or null for a line that parses."""
    return F.when(line.rlike(r"^[ \t]*\z"), F.lit("blank")).when(
        ~F.forall(_tokens(line), _token_ok), F.lit("bad_token")
    )


def parse_basket_lines(lines: DataFrame, keep_order: bool = False) -> DataFrame:
    """One basket per well-formed line: ``basket_id`` (the line id) and ``items``.

    A line is a basket when every comma-separated token, trimmed of spaces, is
    an optional minus and digits. Identical lines stay separate baskets. With
    ``keep_order`` the items keep line order and repeats (positional counting);
    otherwise they are distinct and ascending.
    """
    toks = _tokens(F.col("line"))
    ints = F.transform(toks, lambda t: t.try_cast("bigint"))
    items = ints if keep_order else to_itemset(ints)
    return lines.where(basket_line_reason(F.col("line")).isNull()).select(
        F.col("line_id").alias("basket_id"), items.alias("items")
    )


def basket_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not baskets: ``line_id, file_name, reason, line``."""
    return lines.select(
        "line_id", "file_name", basket_line_reason(F.col("line")).alias("reason"), "line"
    ).where(F.col("reason").isNotNull())


def baskets_from_purchases(purchases: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Baskets from the purchase export.

    Rows sharing a ``basket_id`` are re-sent copies of one basket and count
    once; a null ``items`` gives no basket; an empty list is a basket with no
    items. The copy removal is a hash aggregate with a map-side partial step,
    so a basket sent many times costs one row per map task in the shuffle.
    """
    cols = ["basket_id", "items", *carry]
    deduped = purchases.where(F.col("items").isNotNull()).select(*cols).dropDuplicates(["basket_id"])
    return deduped.select("basket_id", to_itemset("items").alias("items"), *carry)

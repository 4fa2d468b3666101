"""Column expressions on baskets, pairs and itemsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_itemset(c) -> Column:
    """Distinct, ascending, null-free array."""
    return F.array_sort(F.array_distinct(F.filter(_col(c), lambda x: x.isNotNull())))


def pair_bucket(i, j, a: int, b: int, n: int) -> Column:
    """``(a*i + b*j) mod n``, never negative.

    Each factor is reduced modulo ``n`` first so the products stay far from
    64-bit overflow whatever the ids are.
    """
    ii = F.pmod(_col(i), F.lit(n))
    jj = F.pmod(_col(j), F.lit(n))
    return F.pmod(F.lit(a % n) * ii + F.lit(b % n) * jj, F.lit(n))


def array_pairs(items, left: str = "item_a", right: str = "item_b") -> Column:
    """Every pair of positions p < q of an array as structs (``left``, ``right``).

    On a sorted distinct array this gives each unordered pair once with
    ``left < right``. Built with ``slice`` because ``sequence(1, 0)`` is not empty.
    """
    arr = _col(items)
    n = F.size(arr)
    heads = F.slice(arr, 1, F.greatest(n - 1, F.lit(0)))
    return F.flatten(
        F.transform(
            heads,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, n), lambda y: F.struct(x.alias(left), y.alias(right))
            ),
        )
    )


def format_itemset(c) -> Column:
    """``7`` for a single item, ``(1,2,3)`` otherwise."""
    arr = _col(c)
    return F.when(F.size(arr) == 1, arr[0].cast("string")).otherwise(
        F.concat(F.lit("("), F.array_join(arr, ","), F.lit(")"))
    )


def is_subset(a, b) -> Column:
    """True when every element of ``a`` is in ``b``."""
    return F.size(F.array_except(_col(a), _col(b))) == 0

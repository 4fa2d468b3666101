"""Column expressions for cleaning text keys and formatting numbers.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation and is pushed below shuffles by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the key cleaners delete outright, joining the words around them.
JOINING_CHARS = "'-"

# The whitespace characters that the ASCII profile strips from both ends of a
# key: space, tab, newline, vertical tab, form feed and carriage return.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
MINUS_INTEGER_PATTERN = r"^-?[0-9]+\z"
# A decimal number as a rating field may hold it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent, or NaN in any case.
DECIMAL_OR_NAN_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_key_alnum(c) -> Column:
    """Letters-and-digits profile.

    Deletes ``'`` and ``-``, lowercases, turns every run of characters other
    than ``a-z`` and ``0-9`` (non-ASCII letters and tabs included) into one
    space and trims. ``Crème`` becomes ``cr me``.
    """
    lowered = F.lower(F.translate(_col(c), JOINING_CHARS, ""))
    return F.trim(F.regexp_replace(lowered, "[^a-z0-9]+", " "))


def strip_non_ascii(c) -> Column:
    """Deletes every character outside 7-bit ASCII."""
    return F.regexp_replace(_col(c), "[^\\x00-\\x7F]", "")


def clean_key_ascii(c, strip_first: bool = True) -> Column:
    """ASCII-stripping profile.

    Deletes non-ASCII characters (unless the caller already did, on the whole
    line), deletes ``'`` and ``-``, turns the remaining ASCII punctuation into
    spaces, lowercases, strips whitespace (tabs included) at both ends and
    collapses runs of spaces. Inner tabs stay. ``Crème`` becomes ``crme``.
    """
    x = strip_non_ascii(c) if strip_first else _col(c)
    x = F.translate(x, JOINING_CHARS, "")
    x = F.lower(F.regexp_replace(x, "\\p{Punct}", " "))
    x = F.regexp_replace(x, f"^{ASCII_WHITESPACE_CLASS}+|{ASCII_WHITESPACE_CLASS}+$", "")
    return F.regexp_replace(x, " +", " ")


def clean_key(c, profile: str = "alnum") -> Column:
    """Cleans a text key under the named profile (``alnum`` or ``ascii``)."""
    if profile == "alnum":
        return clean_key_alnum(c)
    if profile == "ascii":
        return clean_key_ascii(c)
    raise ValueError(f"unknown key profile {profile!r}")


def strict_long(c, pattern: str = INTEGER_PATTERN) -> Column:
    """The string as a BIGINT when it is exactly a signed integer in 64-bit range, else null.

    ``try_cast`` alone would accept surrounding spaces, so the pattern is
    checked first.
    """
    s = _col(c)
    return F.when(s.rlike(pattern), s.try_cast("bigint"))


def format_mean(c, profile: str = "alnum") -> Column:
    """Formats a mean for a text report.

    ``alnum``: one to three decimals, half-even, no leading zero (``.5``).
    ``ascii``: rounded to three decimals with ties away from zero and at
    least one decimal (``0.5``). A double is an exact tie at the third
    decimal only when it is an odd number of sixteenths, so only those are
    rounded explicitly; every other value is formatted from its binary value.
    """
    x = _col(c)
    if profile == "alnum":
        return _fmt(x, "#.0##")
    if profile == "ascii":
        tie = F.abs(x * 16) % 2 == 1
        return _fmt(F.when(tie, F.round(x, 3)).otherwise(x), "0.0##")
    raise ValueError(f"unknown key profile {profile!r}")


def _fmt(x: Column, pattern: str) -> Column:
    # format_number with a pattern string is exposed through SQL only.
    return F.call_function("format_number", x, F.lit(pattern))


def utc_instant(text: str, dtype: str) -> Column:
    """A UTC wall-clock literal typed to compare with a column of ``dtype``.

    Timestamps without time zone hold UTC wall-clock values, so the literal is
    taken as is; zoned timestamps get the literal read as UTC.
    """
    if dtype == "timestamp_ntz":
        return F.lit(text).cast("timestamp_ntz")
    return F.to_utc_timestamp(F.lit(text).cast("timestamp_ntz").cast("timestamp"), F.current_timezone())


def utc_month(c: Column, dtype: str) -> Column:
    """``yyyy-MM`` of a timestamp in UTC, whatever the session time zone."""
    if dtype == "timestamp_ntz":
        return F.date_format(c, "yyyy-MM")
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM")


def ntz_to_instant(c: Column) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` as the zoned instant it names."""
    return F.to_utc_timestamp(c.cast("timestamp"), F.current_timezone())


def instant_to_ntz(c: Column) -> Column:
    """A zoned instant as its UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.from_utc_timestamp(c, F.current_timezone()).cast("timestamp_ntz")

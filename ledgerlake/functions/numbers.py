"""Numeric parsing and rounding as Spark column expressions.

Rounding follows two different conventions, both needed:

* ``round_binary`` rounds a double by its exact binary value with ties to even, as Python's
  ``round(x, n)`` does (2.675 -> 2.67). Spark's ``round``/``bround`` round the shortest decimal
  text instead (2.675 -> 2.68), so the formatter, which rounds the exact value, is used.
* ``round_half_away`` rounds an exact decimal half away from zero, as SQL ``ROUND`` on a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip_ws

# A Python float literal: sign, digits with single underscores between them, optional point and
# fraction, optional exponent; or nan / inf / infinity in any case.
_DIGITS = r"[0-9](?:_?[0-9])*"
FLOAT_LITERAL = (
    rf"^[+-]?(?:(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?)"
    r"|(?i:nan|inf|infinity))$"
)
INT_LITERAL = r"^[+-]?[0-9]+$"


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round_binary(c: Column, places: int = 2) -> Column:
    """Round a double like Python's ``round(x, places)``: exact binary value, ties to even.

    NaN and infinities pass through unchanged.
    """
    text = F.regexp_replace(F.format_number(c, places), ",", "")
    return F.when(is_finite(c), text.cast("double")).otherwise(c)


def float_from_stripped(s: Column) -> Column:
    """Parse already-stripped text as a Python float literal; null when it is not one."""
    low = F.lower(s)
    special = (
        F.when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
    )
    return F.when(s.rlike(FLOAT_LITERAL), F.coalesce(special, F.regexp_replace(s, "_", "").try_cast("double")))


def parse_float(c: Column) -> Column:
    """Parse text as a Python float literal after stripping white space; null when it is not one."""
    return float_from_stripped(strip_ws(c))


def parse_amount(c: Column) -> Column:
    """Amount text -> double rounded to 2 decimals as Python does; null when not a number."""
    return round_binary(parse_float(c), 2)


def int_from_stripped(s: Column) -> Column:
    """Already-stripped text of an optional sign and ASCII digits within int range -> int."""
    return F.when(s.rlike(INT_LITERAL), s.try_cast("int"))


def parse_int(c: Column) -> Column:
    """Optional sign and ASCII digits within int range -> int; anything else null."""
    return int_from_stripped(strip_ws(c))


def round_half_away(c: Column, places: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(c, places).cast("double")

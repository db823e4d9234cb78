"""Exact numeric helpers: decimal rounding of integer ratios and coordinate parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, trim_spaces

# A well-formed coordinate: optional sign, one to three digits, optional dot and
# one to twenty digits, nothing else.
COORDINATE_PATTERN = r"^[+-]?[0-9]{1,3}([.][0-9]{1,20})?\z"
# A request key made only of ASCII digits.
DIGITS_PATTERN = r"^[0-9]+\z"
# Keys that fit a BIGINT without overflow: 1 to 18 digits.
BIGINT_KEY_PATTERN = r"^[0-9]{1,18}\z"


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative BIGINTs (a - a mod b is a multiple of b)."""
    whole = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (whole / b.cast("decimal(38,0)")).cast("bigint")


def round_ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """numerator / denominator rounded half away from zero to ``places`` decimals, as DOUBLE.

    Works on the exact integer ratio, so 1.005 never becomes 1.00 through a binary
    fraction: sign(N) * ((2 * 10^s * |N| + D) div (2 * D)) / 10^s, with D > 0.
    NULL when the denominator is NULL or zero.
    """
    n = col_(numerator).cast("bigint")
    d = col_(denominator).cast("bigint")
    scale = 10**places
    q = int_div(F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d.isNotNull() & (d != 0), signed.cast("double") / F.lit(float(scale)))


def coordinate_ok(c: Column | str) -> Column:
    return trim_spaces(c).rlike(COORDINATE_PATTERN)


def coordinate_exact(c: Column | str) -> Column:
    """Well-formed coordinate text as an exact DECIMAL(23,20), else NULL."""
    return F.when(coordinate_ok(c), trim_spaces(c).try_cast("decimal(23,20)"))


def parse_coordinate(c: Column | str) -> Column:
    """Well-formed coordinate text rounded half away from zero to 9 places, else NULL."""
    return F.round(coordinate_exact(c), 9).try_cast("decimal(12,9)")


def key_to_bigint(key: Column | str) -> Column:
    """A trimmed key of 1 to 18 ASCII digits as BIGINT, else NULL."""
    k = col_(key)
    return F.when(k.rlike(BIGINT_KEY_PATTERN), k.cast("bigint"))

"""Text expressions: trimming, blanks and case/accent-insensitive comparison.

Text in the model compares the way the source database compared it: letter case,
accents and trailing spaces are ignored. Spark expresses that with the
``UNICODE_CI_AI_RTRIM`` collation, so grouping, joining and ``IN`` tests use
:func:`folded` while the stored values stay plain strings. Results show the
byte-wise smallest spelling of each group, which ``min`` over the plain string
gives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-, accent- and trailing-space-insensitive collation used for every text key.
FOLD_COLLATION = "UNICODE_CI_AI_RTRIM"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: Column | str) -> Column:
    """The value under the case/accent/trailing-space-insensitive collation."""
    return F.collate(col_(c), FOLD_COLLATION)


def folded_eq(left: Column | str, right: Column | str) -> Column:
    return folded(left) == folded(right)


def folded_eq_null_safe(left: Column | str, right: Column | str) -> Column:
    return folded(left).eqNullSafe(folded(right))


def folded_in(c: Column | str, values: list[str] | tuple[str, ...]) -> Column:
    return folded(c).isin([F.collate(F.lit(v), FOLD_COLLATION) for v in values])


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.trim(col_(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with a blank value turned into NULL."""
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)


def is_blank(c: Column | str) -> Column:
    """NULL or empty after trimming spaces."""
    return F.coalesce(trim_spaces(c) == F.lit(""), F.lit(True))


def count_if(cond: Column) -> Column:
    """SUM of a 0/1 predicate: NULL over no rows, like the source database's SUM(predicate)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))

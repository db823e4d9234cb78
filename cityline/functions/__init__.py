"""Column expressions shared by every job: text folding, dates, exact rounding."""

from .dates import (
    DATE_PATTERN,
    calendar_ok,
    date_format_ok,
    parse_wallclock,
    valid_closure,
    whole_minutes,
)
from .numbers import (
    BIGINT_KEY_PATTERN,
    COORDINATE_PATTERN,
    DIGITS_PATTERN,
    coordinate_exact,
    coordinate_ok,
    key_to_bigint,
    parse_coordinate,
    round_ratio,
)
from .text import (
    FOLD_COLLATION,
    blank_to_null,
    count_if,
    folded,
    folded_eq,
    folded_eq_null_safe,
    folded_in,
    is_blank,
    trim_spaces,
)

__all__ = [
    "BIGINT_KEY_PATTERN",
    "COORDINATE_PATTERN",
    "DATE_PATTERN",
    "DIGITS_PATTERN",
    "FOLD_COLLATION",
    "blank_to_null",
    "calendar_ok",
    "coordinate_exact",
    "coordinate_ok",
    "count_if",
    "date_format_ok",
    "folded",
    "folded_eq",
    "folded_eq_null_safe",
    "folded_in",
    "is_blank",
    "key_to_bigint",
    "parse_coordinate",
    "parse_wallclock",
    "round_ratio",
    "trim_spaces",
    "valid_closure",
    "whole_minutes",
]

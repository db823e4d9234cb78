"""Wall-clock date handling for the source's ``MM/dd/yyyy hh:mm:ss AM`` text.

Timestamps carry no zone. Parsing goes to ``TIMESTAMP_NTZ`` so a time inside a
daylight-saving gap keeps its written value, and durations are computed as
interval arithmetic on NTZ values, which never consults the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, trim_spaces

# Source date text: month 01-12, day 01-31, year 1000-9999, hour 01-12, minutes and
# seconds 00-59, then AM or PM in any letter case; nothing may follow.
DATE_PATTERN = (
    r"(?i)^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[1-9][0-9]{3} "
    r"(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
)
SPARK_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def date_format_ok(c: Column | str) -> Column:
    """True when the trimmed text follows the source pattern (NULL for NULL input)."""
    return trim_spaces(c).rlike(DATE_PATTERN)


def day_in_month_ok(c: Column | str) -> Column:
    """For text of valid format: the day does not pass the end of its month."""
    t = trim_spaces(c)
    year = F.substring(t, 7, 4).cast("int")
    month = F.substring(t, 1, 2).cast("int")
    day = F.substring(t, 4, 2).cast("int")
    last = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return day <= last


def calendar_ok(c: Column | str) -> Column:
    """Valid format and a real calendar day. NULL input gives NULL."""
    return F.when(date_format_ok(c), day_in_month_ok(c)).otherwise(
        F.when(col_(c).isNotNull(), F.lit(False))
    )


def parse_wallclock(c: Column | str) -> Column:
    """Parse valid source date text to TIMESTAMP_NTZ; anything else becomes NULL.

    The parse runs only behind the validity test, so an impossible day such as
    30 February never reaches the (strict) parser.
    """
    t = F.upper(trim_spaces(c))
    return F.when(
        F.coalesce(calendar_ok(c), F.lit(False)),
        F.to_timestamp_ntz(t, F.lit(SPARK_DATE_FORMAT)),
    )


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end with seconds dropped, as BIGINT.

    ``00:00:59`` to ``00:01:58`` is 0; ``02:30`` to ``04:00`` is 90 on any day.
    Truncates toward zero for negative spans.
    """
    return (col_(end) - col_(start)).cast("interval minute").cast("bigint")


def valid_closure(created: Column | str, closed: Column | str) -> Column:
    """Closed date present and not earlier than the created date."""
    return col_(closed).isNotNull() & (col_(closed) >= col_(created))

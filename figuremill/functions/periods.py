"""Period label parsing and calendar quarter arithmetic.

Quarters are numbered ``4 * year + quarter - 1``, so consecutive quarters differ by one.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard-format periods range from Q1 2000 to Q4 2099. A time series therefore has at most
# 400 rows, so a window over one company's series is safe at any data volume.
FIRST_QUARTER = 4 * 2000
LAST_QUARTER = 4 * 2099 + 3

# Patterns for a quarter or year anywhere in a label, and for the standard period format.
_QUARTER_PATTERN = "Q([1-4])"
_YEAR_PATTERN = "([0-9]{4})"
_STANDARD_PERIOD_PATTERN = r"\AQ[1-4] 20[0-9][0-9]\z"


def _extract_int(period: str, pattern: str) -> Column:
    # A failed cast incurs exception overhead even with try_cast, so convert non-matches to null first.
    return F.nullif(F.regexp_extract(period, pattern, 1), F.lit("")).cast("int")


@cache
def period_parts(period: str) -> Mapping[str, Column]:
    """Parse a label such as ``Q2 2025`` or ``2025 Q2`` into quarter, year and sort key; null where missing."""
    quarter = _extract_int(period, _QUARTER_PATTERN)
    year = _extract_int(period, _YEAR_PATTERN)
    return {
        "period_quarter": quarter,
        "period_year": year,
        "period_sort": year + (quarter - 1) / 4.0,
    }


def is_parseable_period(period: str) -> Column:
    """Check whether :func:`period_parts` can extract both a quarter and a year."""
    return F.col(period).rlike(_QUARTER_PATTERN) & F.col(period).rlike(_YEAR_PATTERN)


@cache
def quarter_code(text: str) -> Column:
    """Extract a code such as ``2025Q2`` from a period or file name, defaulting to ``undated``.

    Cardinality is bounded even for malformed input, since a code is a four-digit year and one of four quarters.
    """
    code = F.concat(
        F.regexp_substr(text, F.lit(_YEAR_PATTERN)),
        F.regexp_substr(text, F.lit(_QUARTER_PATTERN)),
    )
    return F.coalesce(code, F.lit("undated"))


def is_standard_period(period: str) -> Column:
    """Check whether the entire label matches the format ``Qn 20YY``."""
    return F.col(period).rlike(_STANDARD_PERIOD_PATTERN)


@cache
def quarter_number(period: str) -> Column:
    """Convert a standard-format period label to its quarter number."""
    year = F.substring(period, 4, 4)
    quarter = F.substring(period, 2, 1)
    return 4 * year.try_cast("int") + quarter.try_cast("int") - 1


def date_to_quarter_number(date_col: str) -> Column:
    """Return the quarter number of the date in ``date_col``."""
    return 4 * F.year(date_col) + F.quarter(date_col) - 1


def quarter_label(quarter_num: Column) -> Column:
    """Format a quarter number as a standard period label."""
    return F.format_string("Q%d %d", quarter_num % 4 + 1, F.floor(quarter_num / 4))


def quarter_end(quarter_num: Column) -> Column:
    """Return the quarter-end date for a quarter number."""
    return F.last_day(
        F.make_date(F.floor(quarter_num / 4), 3 * (quarter_num % 4 + 1), F.lit(1))
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a wall-clock time, regardless of the session or system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_since_epoch(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to exact decimal epoch seconds, preserving order in any session time zone."""
    return (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(18, 6)"
    )

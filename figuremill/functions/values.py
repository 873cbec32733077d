"""Parse formatted values such as ``$7.3M``, ``(640k)``, ``64%`` or ``420 bps`` into numbers and units."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from figuremill.vocabulary import BASIS_POINTS, COUNT, MONEY, PERCENT, RATIO

# Pattern for the numeric part of a value, and multipliers that convert each monetary suffix to millions.
_MAGNITUDE = r"[0-9][0-9,]*(?:\.[0-9]+)?"
_MILLIONS_PER_SUFFIX = {"B": 1000.0, "M": 1.0, "k": 0.001, "K": 0.001}


def _has_suffix(value: Column, suffix: str) -> Column:
    """Check whether the value ends with ``suffix``, optionally inside accounting parentheses."""
    return value.endswith(suffix) | value.endswith(suffix + ")")


def _money_scale(value: Column) -> Column:
    """Return the multiplier that converts the value to millions, or null for non-monetary values."""
    scale = F.when(value.contains("%"), None)
    for suffix, multiplier in _MILLIONS_PER_SUFFIX.items():
        scale = scale.when(_has_suffix(value, suffix), multiplier)
    return scale


@cache
def value_unit(column: str) -> Column:
    """Infer the unit of a formatted value. Nulls and values without a known unit marker default to count."""
    value = F.col(column)
    return (
        F.when(value.contains("%"), PERCENT)
        .when(_money_scale(value).isNotNull(), MONEY)
        .when(_has_suffix(value, "bps"), BASIS_POINTS)
        .when(_has_suffix(value, "x"), RATIO)
        .otherwise(COUNT)
    )


@cache
def value_number(column: str) -> Column:
    """Parse a formatted value as a signed number, with money in millions; null if it has no digits."""
    value = F.col(column)
    digits = F.replace(F.regexp_extract(value, _MAGNITUDE, 0), F.lit(","))
    sign = F.when(value.startswith("(") | value.startswith("-"), -1.0).otherwise(1.0)
    return (
        sign * digits.try_cast("double") * F.coalesce(_money_scale(value), F.lit(1.0))
    )


def is_parseable_value(column: str) -> Column:
    """Check whether :func:`value_number` would return a number, at a fraction of the cost of parsing."""
    return F.col(column).rlike("[0-9]")


def value_format_mask(column: str) -> Column:
    """Build a format mask by replacing each run of digits with a single 9, e.g. ``($9.9M)``."""
    return F.regexp_replace(column, "[0-9]+", "9")


def relative_change(new: Column, old: Column) -> Column:
    """Return ``(new - old) / abs(old)``, or null if ``old`` is null or 0."""
    return F.try_divide(new - old, F.abs(old))

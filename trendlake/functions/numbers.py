"""Column functions for parsing counts and computing ratios."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    repeat,
    rtrim,
    transform,
    try_divide,
    when,
)

# Patterns for plain integers and decimals. The decimal groups are sign, integer part, fractional part and exponent.
_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A\s*([+-]?)(?=\.?\d)(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))?\s*\z"
_LONG_DIGITS = 19


def coerce_count(text: Column) -> Column:
    """Cast a string such as ``12``, ``7.0`` or ``12e3`` to long, or return null if it is not a 64-bit integer.

    The less common formats are handled inside a lambda. Inlining them for even a few columns would make the
    generated code too large for the JVM to compile.
    """
    decimal_matches = regexp_extract_all(text, lit(_DECIMAL_PATTERN), lit(0))
    integer_text = get(transform(decimal_matches, _as_integer_text), 0)
    return (
        when(text.rlike(_INTEGER_PATTERN), text)
        .otherwise(integer_text)
        .try_cast("long")
    )


def _as_integer_text(decimal: Column) -> Column:
    """Rewrite a decimal string as an integer string; casting via double or decimal could round or overflow."""
    sign, int_part, fraction, exponent = (
        regexp_extract(decimal, _DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = rtrim(concat(int_part, fraction), lit("0"))
    num_zeros = (
        coalesce(exponent.try_cast("double"), lit(0.0))
        + length(int_part)
        - length(digits)
    )
    padded = concat(sign, digits, repeat(lit("0"), num_zeros.cast("int")))
    return when(digits == "", "0").when(num_zeros.between(0, _LONG_DIGITS), padded)


def count_or_zero(count: Column) -> Column:
    """Cast a count to long, replacing null with 0."""
    return coalesce(count, lit(0)).cast("long")


def like_ratio(likes: Column, views: Column) -> Column:
    """Return likes per view, or 0 if the video has no views."""
    return when(views > 0, try_divide(likes, views)).otherwise(0.0)


def engagement_rate(likes: Column, comments: Column, views: Column) -> Column:
    """Return likes plus comments per view (uncapped), or 0 if the video has no views."""
    return like_ratio(likes.cast("double") + comments, views)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def growth(current: Column, previous: Column) -> Column:
    """Return the relative change as a fraction, or null if ``previous`` is null or 0."""
    return try_divide(current.cast("double") - previous, previous)


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp a value to the given range, preserving nulls."""
    return (
        when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )


def is_out_of_range(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    """Check whether a value is outside the inclusive bounds. ``None`` means unbounded; null values return false."""
    return coalesce((value < lit(min_value)) | (value > lit(max_value)), lit(False))

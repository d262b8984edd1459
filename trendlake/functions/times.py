"""Date and timestamp parsing, bucketing and formatting, always in UTC."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    pmod,
    regexp_replace,
    struct,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from trendlake.functions.reuse import built_once
from trendlake.schemas import API_SOURCE, HISTORY_SOURCE

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Patterns for ISO-8601 timestamps, with or without an offset, and the year.day.month dates in history exports.
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_HISTORY_DATE_PATTERN = r"\A(\d\d)\.(\d\d?)\.(\d\d?)\z"


def instant(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset.

    The format is validated first because Spark's cast also accepts bare dates, years and time zone names.
    """
    return (
        when(text.rlike(_LOCAL_TIME_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text)
        .when(text.rlike(_LOCAL_TIME_PATTERN + r"\z"), concat(text, lit("Z")))
        .try_cast("timestamp")
    )


@built_once
def ingestion_instant() -> Column:
    """Parse the ingestion timestamp of a raw or curated row."""
    return instant(col("_ingestion_timestamp"))


def epoch_micros(moment: datetime) -> int:
    """Return microseconds since the Unix epoch. A naive ``moment`` is treated as UTC, not local time."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def instant_literal(moment: datetime) -> Column:
    return timestamp_micros(lit(epoch_micros(moment)))


def parse_history_date(text: Column) -> Column:
    """Parse a year.day.month string as a date. Two-digit years 69 to 99 map to the 1900s."""
    century = when(text >= "69", "19").otherwise("20")
    iso_date = concat(century, regexp_replace(text, _HISTORY_DATE_PATTERN, "$1-$3-$2"))
    return when(text.rlike(_HISTORY_DATE_PATTERN), iso_date).try_cast("date")


def parse_trending_date(source: Column, text: Column) -> Column:
    """Parse the trending date using the source's format, or return null for an unknown source."""
    api_date = utc_date(instant(text))
    return when(source == API_SOURCE, api_date).when(
        source == HISTORY_SOURCE, parse_history_date(text)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hours(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Convert an ``epoch_hours`` value to the timestamp at the start of that hour."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(epoch_hours(timestamp), lit(24)).cast("int")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / (SECONDS_PER_HOUR * 1e6)


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(day, weekday(day))


def week_label(day: Column) -> Column:
    """Return the week start as a string, for report dimensions that also contain a subtotal label."""
    return week_start(day).cast("string")


def _format_utc_time(timestamp: Column, fmt: str) -> Column:
    second_of_hour = pmod(unix_seconds(timestamp), lit(SECONDS_PER_HOUR))
    return format_string(
        fmt, utc_hour(timestamp), floor(second_of_hour / 60), second_of_hour % 60
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 with microseconds and a ``+00:00`` offset, as used in staged documents."""
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    date_str = utc_date(timestamp).cast("string")
    return format_string(
        "%sT%s.%06d+00:00",
        date_str,
        _format_utc_time(timestamp, "%02d:%02d:%02d"),
        micros,
    )


def ingestion_keys(timestamp: Column) -> Column:
    """Return a struct of the ``date``, ``hour`` and ``id`` (yyyyMMdd_HHmmss) used in a run's staging paths."""
    date_str = utc_date(timestamp).cast("string")
    return struct(
        date_str.alias("date"),
        format_string("%02d", utc_hour(timestamp)).alias("hour"),
        concat(
            translate(date_str, "-", ""), _format_utc_time(timestamp, "_%02d%02d%02d")
        ).alias("id"),
    )

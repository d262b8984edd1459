"""Standalone data quality checks for any DataFrame, evaluated overall or per group.

Each check returns its metrics along with a status, so callers can filter for failures or keep
the full profile.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from trendlake import schemas
from trendlake.functions.numbers import count_or_zero, is_out_of_range, percent
from trendlake.functions.times import hours_between, instant, instant_literal
from trendlake.sources.literals import literal_rows

# Default thresholds.
MIN_ROWS = 10
MAX_NULL_PERCENT = 5.0
MAX_VIEWS = 50_000_000_000
WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48

Bounds = tuple[float | None, float | None]


def check_null_percentage(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = MAX_NULL_PERCENT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Check the null percentage of all ``columns`` in one scan. The threshold is inclusive, and empty input passes."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(col(name).isNull()).alias("null_rows"),
        )
        for name in columns
    ]
    totals = df.groupBy(*by).agg(
        F.count("*").alias("total_rows"), array(*null_counts).alias("counts")
    )
    null_pct = percent(col("null_rows"), col("total_rows"))
    return totals.select("*", inline("counts")).select(
        *by,
        "column_name",
        "total_rows",
        "null_rows",
        null_pct.alias("null_percentage"),
        (col("null_rows") == 0).alias("not_null_passed"),
        (~is_out_of_range(null_pct, None, threshold)).alias("threshold_passed"),
    )


def check_not_null(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Check that each of ``columns`` contains no nulls."""
    profile = check_null_percentage(df, columns, by=by)
    return profile.select(
        *by, "column_name", "null_rows", col("not_null_passed").alias("passed")
    )


def check_row_count(
    df: DataFrame,
    min_value: int | None = MIN_ROWS,
    max_value: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Check that the row count is within the inclusive bounds."""
    count = F.count("*")
    return df.groupBy(*by).agg(
        count.alias("row_count"),
        (~is_out_of_range(count, min_value, max_value)).alias("passed"),
    )


def check_value_range(
    df: DataFrame, bounds: Mapping[str, Bounds], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the values outside their column's inclusive bounds, along with each row's ``keys``."""
    range_checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("double").alias("observed"),
            when(col(name) < lit(low), "below")
            .when(col(name) > lit(high), "above")
            .alias("side"),
        )
        for name, (low, high) in bounds.items()
    ]
    return df.select(*keys, inline(array(*range_checks))).where(col("side").isNotNull())


def check_has_timestamp(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Check that a column of ISO strings has at least one valid timestamp, and report the latest."""
    latest = F.max(instant(col(column)))
    return df.groupBy(*by).agg(
        latest.alias("latest_ingestion"), latest.isNotNull().alias("passed")
    )


def check_freshness(
    df: DataFrame,
    column: str,
    as_of: datetime,
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float = ERROR_AFTER_HOURS,
    by: str | None = None,
) -> DataFrame:
    """Return the latest timestamp's age in hours at ``as_of``, with a ``pass``, ``warn`` or ``error`` status.

    If ``by`` is set, the result has one row per value of that column, plus an ``ALL`` row for the whole table.
    """
    latest = check_has_timestamp(df, column, [by] if by else []).drop("passed")
    if by:
        overall = latest.agg(
            lit(schemas.ALL).alias(by),
            F.max("latest_ingestion").alias("latest_ingestion"),
        )
        latest = latest.unionByName(overall)
    age = hours_between(col("latest_ingestion"), instant_literal(as_of))
    status = (
        when(age <= warn_after, "pass")
        .when(age <= error_after, "warn")
        .otherwise("error")
    )
    return latest.withColumns({"age_hours": age, "status": status})


def check_column_widths(
    df: DataFrame, widths: Mapping[str, int], origin: str
) -> DataFrame:
    """Report each column's maximum UTF-8 byte length and how many rows and ``origin`` files exceed its width.

    Pre-aggregating by file turns the file counts into simple sums, avoiding a distinct count per column.
    """

    def build_width_stats(name: str) -> Column:
        length = octet_length(name).cast("long")
        oversized_count = count_if(length > widths[name])
        return struct(
            lit(name).alias("column_name"),
            F.max(length).alias("longest"),
            oversized_count.alias("over"),
        )

    file_stats = df.groupBy(origin).agg(
        array(*map(build_width_stats, widths)).alias("columns")
    )
    observed = (
        file_stats.select(inline("columns"))
        .groupBy("column_name")
        .agg(
            F.max("longest").alias("longest"),
            F.sum("over").alias("rows_over"),
            count_if(col("over") > 0).alias("files_over"),
        )
    )
    schema = schemas.record(column_name=schemas.TEXT, declared_width=schemas.LONG)
    declared = literal_rows(df.sparkSession, schema, list(widths.items()))
    counts = {name: count_or_zero(col(name)) for name in ("rows_over", "files_over")}
    return declared.join(observed, "column_name", "left").withColumns(counts)

"""The standard data quality rules applied on every refresh."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from trendlake import schemas
from trendlake.functions.times import ingestion_instant
from trendlake.quality import rules
from trendlake.quality.checks import (
    ERROR_AFTER_HOURS,
    MAX_NULL_PERCENT,
    MAX_VIEWS,
    MIN_ROWS,
)
from trendlake.schemas import DAY

TIMESTAMP_SUMMARY = schemas.record(readable=schemas.LONG, latest=schemas.TIMESTAMP)

# Columns that must not be null, keyed by table name.
REQUIRED_COLUMNS = {
    "curated_statistics": ("video_id", "region", DAY),
    "curated_reference_data": ("id", "region"),
    "trending_analytics": ("region", DAY),
    "channel_analytics": ("channel_title", "region", "rank_in_region"),
    "category_analytics": ("region", "category_name"),
}


def _rule(table: str, column: str, check_type: str, **limits: float) -> rules.Rule:
    return rules.Rule(
        f"{table}.{column} {check_type}", table, column, check_type, **limits
    )


STANDARD_RULES = (
    _rule("raw_statistics", "_ingestion_timestamp", "has_timestamp"),
    _rule(
        "raw_statistics",
        "_ingestion_timestamp",
        "freshness",
        max_value=ERROR_AFTER_HOURS,
    ),
    _rule("curated_statistics", "*", "row_count", min_value=MIN_ROWS),
    _rule("curated_statistics", "title", "null_percentage", threshold=MAX_NULL_PERCENT),
    _rule(
        "curated_statistics",
        "channel_title",
        "null_percentage",
        threshold=MAX_NULL_PERCENT,
    ),
    _rule(
        "curated_statistics", "views", "value_range", min_value=0, max_value=MAX_VIEWS
    ),
    *(
        _rule(table, column, "not_null")
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
)


def timestamp_summary(raw_df: DataFrame) -> DataFrame:
    """Count rows with a parseable ingestion timestamp and find the latest, parsing each distinct string only once."""
    counts_df = (
        raw_df.groupBy("_ingestion_timestamp")
        .count()
        .select("count", ingestion_instant().alias("instant"))
        .dropna()
    )
    return counts_df.agg(coalesce(F.sum("count"), lit(0)), F.max("instant")).toDF(
        *TIMESTAMP_SUMMARY.names
    )


def quality_report(
    spark: SparkSession, tables: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Apply the standard rules to ``tables``, whose ``raw_statistics`` entry must be a ``timestamp_summary``.

    A rule that cannot be evaluated is reported as failed.
    """
    check_types = {
        **rules.CHECK_TYPES,
        "has_timestamp": rules.has_timestamp,
        "freshness": rules.freshness(as_of),
    }
    results_df = rules.evaluate_rules(spark, tables, STANDARD_RULES, check_types)
    return results_df.withColumn("passed", col("status") == rules.PASS).select(
        *schemas.QUALITY_REPORT.names
    )

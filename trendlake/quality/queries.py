"""Named data quality queries. Each takes a Spark session and the path of a lakehouse or input table directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendlake import schemas
from trendlake.defaults import AS_OF
from trendlake.functions.text import normalize_region
from trendlake.quality import audits, checks, rules, suite
from trendlake.schemas import FACT_KEY
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.tables import TableSpec
from trendlake.warehouse import curation
from trendlake.warehouse.access import open_tables

REJECTED_ROWS = TableSpec(
    "quarantine",
    "rows",
    schemas.extend_schema(schemas.RAW_STATISTICS, reason=schemas.TEXT),
)

# Metadata columns added by the pipeline. All other raw columns are source payload.
LINEAGE_COLUMNS = (
    "region",
    "source",
    "_ingestion_timestamp",
    "_source_file",
    "loaded_at",
)

# Expected (min, max) bounds for the fact table's counters and ratios.
FACT_BOUNDS = {
    "views": (0, checks.MAX_VIEWS),
    "likes": (0, None),
    "dislikes": (0, None),
    "comment_count": (0, None),
    "like_ratio": (None, 1),
}

# Widths, in bytes, that downstream SQL consumers declare for the raw table's string columns.
DECLARED_WIDTHS = {
    "video_id": 50,
    "title": 500,
    "channel_title": 200,
    "category_id": 10,
    "publish_time": 50,
    "trending_date_raw": 50,
    "tags": 4000,
    "description": 4000,
    "region": 10,
    "source": 50,
    "_ingestion_timestamp": 50,
    "_source_file": 500,
}


def quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Validate the raw statistics, curated tables and marts against the standard rules."""
    tables = open_tables(spark, data_dir)
    fact_df, marts = tables.fact_and_marts(ranked=True)
    tables_by_name = {
        "raw_statistics": suite.timestamp_summary(tables.raw_statistics()),
        "curated_statistics": fact_df,
        "curated_reference_data": tables.dimension(),
        "trending_analytics": marts.trending,
        "category_analytics": marts.category,
        "channel_analytics": marts.channel,
    }
    return suite.quality_report(spark, tables_by_name, as_of)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate user-defined quality rules against the raw tables and the fact table."""
    tables = open_tables(spark, data_dir)
    custom_rules = rules.read_rules(tables.quality_rules())
    rule_columns = {
        rule.column_name
        for rule in custom_rules
        if rule.table_name == "curated_statistics"
    }
    fact_columns = [
        name
        for name in schemas.CURATED_STATISTICS.names
        if name in rule_columns - set(FACT_KEY)
    ]
    tables_by_name = {
        "raw_statistics": tables.raw_statistics(),
        "raw_reference_data": tables.raw_categories(),
        "curated_statistics": tables.fact(*fact_columns),
    }
    return rules.evaluate_rules(spark, tables_by_name, custom_rules).select(
        "rule_name", "status", "observed", "run_passed"
    )


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    warn_after: float = checks.WARN_AFTER_HOURS,
    error_after: float = checks.ERROR_AFTER_HOURS,
) -> DataFrame:
    """Report the age of the latest raw data, per region and overall, to detect stale regions."""
    raw_df = (
        open_tables(spark, data_dir)
        .raw_statistics()
        .withColumn("region", normalize_region(col("region")))
    )
    return checks.check_freshness(
        raw_df, "_ingestion_timestamp", as_of, warn_after, error_after, by="region"
    )


def check_null_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null percentage of each payload column, per source."""
    raw_df = open_tables(spark, data_dir).raw_statistics()
    return checks.check_null_percentage(
        raw_df, raw_df.drop(*LINEAGE_COLUMNS).columns, by=["source"]
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-range counters and ratios in the fact table."""
    return checks.check_value_range(
        open_tables(spark, data_dir).fact(*FACT_BOUNDS), FACT_BOUNDS, FACT_KEY
    )


def check_daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the fact data for each region and day is complete, low in volume or missing."""
    return audits.daily_row_counts(open_tables(spark, data_dir).fact())


def check_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw string values that exceed the column widths declared by SQL consumers."""
    raw_df = open_tables(spark, data_dir).raw_statistics()
    return checks.check_column_widths(raw_df, DECLARED_WIDTHS, origin="_source_file")


def curation_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows rejected by curation and reconcile raw row counts by outcome."""
    raw_df = open_tables(spark, data_dir).raw_statistics()
    quarantine = Lakehouse.temporary(spark).table(REJECTED_ROWS)
    quarantine.replace(audits.rejected_rows(raw_df))
    return audits.row_accounting(raw_df, quarantine.read())


def unmatched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failed dimension lookups that resolve to the ``Unknown`` category."""
    tables = open_tables(spark, data_dir)
    return audits.unmatched_categories(
        tables.fact("views", "category_id"), tables.dimension()
    )


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total views in the three marts against the fact table, per region."""
    return audits.reconcile_marts(*open_tables(spark, data_dir).fact_and_marts())


def ingestion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours for which a region's API pull is missing from the raw table."""
    return audits.ingestion_gaps(open_tables(spark, data_dir).raw_statistics())


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from API pull to raw table load, per region."""
    return audits.arrival_delays(open_tables(spark, data_dir).raw_statistics())


def counter_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, decreasing or missing view counters, per region and day."""
    return audits.counter_faults(
        curation.build_snapshots(open_tables(spark, data_dir).raw_statistics(), "views")
    )


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical exports with live API pulls on overlapping dates."""
    return audits.compare_sources(open_tables(spark, data_dir).raw_statistics())


def merge_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of rows written and late-arriving rows skipped by the incremental merge."""
    return audits.merge_ledger(open_tables(spark, data_dir).raw_statistics())

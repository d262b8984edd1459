"""Refresh job that builds the fact table, dimension and marts from the raw logs and runs quality checks.

If a step's input is empty or a table fails to compute, the previous output is preserved, so an
outage does not leave the reports empty.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, timestamp_micros

from trendlake.concurrency import run_concurrently
from trendlake.functions.numbers import count_or_zero
from trendlake.functions.times import instant_literal, utc_date
from trendlake.quality.suite import TIMESTAMP_SUMMARY, quality_report, timestamp_summary
from trendlake.sources.inputs import RawLogs
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.literals import literal_rows
from trendlake.sources.tables import Table
from trendlake.warehouse import curation, marts


@dataclass(frozen=True)
class QualityResult:
    """The stored quality report and its failed rules."""

    report: DataFrame
    failed_rules: list[str]

    @property
    def ok(self) -> bool:
        return not self.failed_rules

    def __str__(self) -> str:
        return (
            "all rules passed"
            if self.ok
            else f"failed rules: {', '.join(self.failed_rules)}"
        )


def refresh_lakehouse(
    lake: Lakehouse, as_of: datetime, raw: RawLogs | None = None
) -> QualityResult:
    """Publish the five tables and run quality checks at ``as_of``. Failed checks do not trigger a rollback.

    ``raw`` defaults to the lakehouse's own logs.
    """
    publish_tables(lake, raw)
    return check_lakehouse(lake, as_of, raw.statistics if raw else None)


def publish_tables(lake: Lakehouse, raw: RawLogs | None = None) -> None:
    """Merge new rows into the fact table and rebuild the dimension and marts.

    The rebuild runs even without new rows, because the previous run may have failed before completing it.
    """
    curate_tables(lake, raw)
    rebuild_marts(lake)


def curate_tables(lake: Lakehouse, raw: RawLogs | None = None) -> None:
    run_concurrently(
        lake.spark,
        lambda: merge_fact(lake, raw.statistics if raw else None),
        lambda: rebuild_dimension(
            lake, raw.categories if raw else lake.raw_categories.read()
        ),
    )


def rebuild_lakehouse(lake: Lakehouse, raw: RawLogs | None = None) -> None:
    """Rebuild all five tables from the full raw logs, including late-arriving rows."""
    raw = raw or lake.raw_logs()
    run_concurrently(
        lake.spark,
        lambda: rebuild_fact(lake, raw.statistics),
        lambda: rebuild_dimension(lake, raw.categories),
    )
    rebuild_marts(lake)


def merge_fact(lake: Lakehouse, raw_statistics: DataFrame | None = None) -> None:
    """Curate and upsert the raw rows ingested after the fact table's high-water mark.

    Any interrupted merge is recovered first. Otherwise, the partitions it had written would advance the
    high-water mark, and rows for the unwritten partitions would be skipped.
    """
    lake.fact.recover()
    high_water_mark = get_high_water_mark(lake)
    if raw_statistics is None:
        raw_statistics = lake.raw_statistics.read_since(utc_date(high_water_mark))
    lake.fact.upsert(
        curation.curate_statistics(
            lake.without_withdrawn(raw_statistics), high_water_mark
        )
    )


def get_high_water_mark(lake: Lakehouse) -> Column:
    """Return the fact table's high-water mark as a literal, which enables partition pruning on the raw log."""
    return timestamp_micros(lit(lake.fact.reading().latest or 0))


def rebuild_fact(lake: Lakehouse, raw_statistics: DataFrame) -> None:
    active_rows = lake.without_withdrawn(raw_statistics)
    if not curation.valid_rows(active_rows).isEmpty():
        lake.fact.replace(curation.curate_statistics(active_rows))


def rebuild_dimension(lake: Lakehouse, raw_categories: DataFrame) -> None:
    if not raw_categories.isEmpty():
        lake.dimension.replace(curation.curate_categories(raw_categories))


def rebuild_trending_mart(lake: Lakehouse, fact: DataFrame) -> None:
    if not fact.isEmpty():
        lake.trending_mart.replace(marts.trending_analytics(fact))


def rebuild_category_mart(
    lake: Lakehouse, fact: DataFrame, dimension: DataFrame
) -> None:
    if not fact.isEmpty():
        lake.category_mart.replace(marts.category_analytics(fact, dimension))


def rebuild_channel_mart(
    lake: Lakehouse, fact: DataFrame, dimension: DataFrame
) -> None:
    if not fact.isEmpty():
        lake.channel_mart.replace(marts.channel_analytics(fact, dimension))


def rebuild_marts(lake: Lakehouse) -> None:
    """Rebuild the three marts from the stored fact and dimension tables."""
    fact = lake.fact.read()
    dimension = lake.dimension.read()
    run_concurrently(
        lake.spark,
        lambda: rebuild_trending_mart(lake, fact),
        lambda: rebuild_category_mart(lake, fact, dimension),
        lambda: rebuild_channel_mart(lake, fact, dimension),
    )


def check_lakehouse(
    lake: Lakehouse,
    as_of: datetime,
    raw_statistics: DataFrame | None = None,
    run_id: str | None = None,
) -> QualityResult:
    """Run the standard checks on the stored tables, overwrite the latest report and append it to the history.

    The lakehouse's own raw log is not scanned, because each load records its timestamp count and latest timestamp.
    """
    tables = {table.spec.name: table.read() for table in lake.published()}
    if raw_statistics is None:
        row_count, latest = (
            lit(value).cast("long") for value in lake.raw_statistics.reading()
        )
        timestamps = literal_rows(
            lake.spark, TIMESTAMP_SUMMARY, [(row_count, timestamp_micros(latest))]
        )
    else:
        timestamps = timestamp_summary(raw_statistics)
    report = quality_report(lake.spark, tables | {"raw_statistics": timestamps}, as_of)
    run_concurrently(
        lake.spark,
        lambda: lake.quality_report.replace(report),
        lambda: lake.quality_history.append(
            report.withColumn("run_at", instant_literal(as_of)), run_id
        ),
    )
    failed = report.where(~col("passed")).collect()
    return QualityResult(
        report, sorted(f"{r.table_name}.{r.column_name} {r.check_type}" for r in failed)
    )


def lakehouse_status(lake: Lakehouse) -> DataFrame:
    """Return each published table's row count, total views and failed rule count from the latest quality report."""

    def summarize_table(table: Table) -> DataFrame:
        view_sums = [
            F.sum(name)
            for name in ("views", "total_views")
            if name in table.spec.schema.names
        ]
        return table.read().agg(
            lit(table.spec.name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(*view_sums, lit(None).cast("long")).alias("total_views"),
        )

    table_stats = reduce(DataFrame.unionByName, map(summarize_table, lake.published()))
    failures = (
        lake.quality_report.read().where(~col("passed")).groupBy("table_name").count()
    )
    return table_stats.join(failures, "table_name", "left").select(
        *table_stats.columns, count_or_zero(col("count")).alias("failed_rules")
    )

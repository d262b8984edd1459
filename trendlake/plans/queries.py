"""Named queries that run jobs end to end on a temporary lakehouse and return their output."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendlake.concurrency import run_concurrently
from trendlake.defaults import (
    AS_OF,
    BAD_LOAD_TIMES,
    DAILY_RUN_TIMES,
    PREVIOUS_MART_BUILD_TIME,
    PREVIOUS_MERGE_TIMES,
    PREVIOUS_REFRESH_TIME,
    LOAD_TIME,
)
from trendlake.functions.times import instant_literal
from trendlake.plans import drills, hourly, ingestion, maintenance, refresh, updates
from trendlake.reports import publishing, runs
from trendlake.reports.measures import Slicers
from trendlake.reports.queries import DEFAULT_SLICERS
from trendlake.sources import catalog
from trendlake.sources.inputs import InputTables, RawLogs
from trendlake.sources.lakehouse import RAW_CATEGORIES, RAW_STATISTICS, Lakehouse
from trendlake.sources.scratch import materialize, scratch_path
from trendlake.sources.staging import land_files
from trendlake.sources.tables import Table
from trendlake.warehouse.marts import CHANNEL_KEY


def merge_curated_statistics(
    spark: SparkSession,
    data_dir: str,
    previous_run_times: Sequence[datetime] = PREVIOUS_MERGE_TIMES,
) -> DataFrame:
    """Run an incremental merge at each of ``previous_run_times``, then on all data, and return the fact table."""
    return _build_merged_lakehouse(
        spark, InputTables(spark, data_dir).raw_logs(), previous_run_times
    ).fact.read()


def backfill_late_rows(
    spark: SparkSession,
    data_dir: str,
    previous_run_times: Sequence[datetime] = PREVIOUS_MERGE_TIMES,
) -> DataFrame:
    """Backfill late-arriving rows into an incrementally merged fact table and return the changes."""
    raw = InputTables(spark, data_dir).raw_logs()
    return maintenance.backfill_late_rows(
        _build_merged_lakehouse(spark, raw, previous_run_times), raw.statistics
    )


def refresh_lakehouse(
    spark: SparkSession,
    data_dir: str,
    previous_run_time: datetime = PREVIOUS_REFRESH_TIME,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Refresh at ``previous_run_time`` and again at ``as_of``; return each table's size and failed rule count."""
    raw = InputTables(spark, data_dir).raw_logs()
    lake = Lakehouse.temporary(spark)
    refresh.refresh_lakehouse(
        lake, previous_run_time, raw.loaded_before(previous_run_time)
    )
    refresh.refresh_lakehouse(lake, as_of, raw)
    return refresh.lakehouse_status(lake)


def resume_interrupted_refresh(
    spark: SparkSession,
    data_dir: str,
    previous_run_time: datetime = PREVIOUS_REFRESH_TIME,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Interrupt a second refresh partway through the fact table write, restart it, and return the channel mart."""
    raw = InputTables(spark, data_dir).raw_logs()
    lake = Lakehouse.temporary(spark)
    refresh.refresh_lakehouse(
        lake, previous_run_time, raw.loaded_before(previous_run_time)
    )
    drills.interrupt_refresh(lake, raw)
    restarted = Lakehouse(spark, lake.root)
    refresh.refresh_lakehouse(restarted, as_of, raw)
    return restarted.channel_mart.read()


def hourly_run_end_to_end(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Run every stage of the hourly job on the pending pulls and files, and return the category mart."""
    inputs = InputTables(spark, data_dir)
    lake, staging_root = _prepare_run_storage(inputs)
    _run_on_all_files(
        lake, staging_root, inputs.trending_pulls(), inputs.category_pulls(), now
    )
    return lake.category_mart.read()


def recent_runs(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = DAILY_RUN_TIMES
) -> DataFrame:
    """Run the scheduled job on each day's pulls in sequence against the same storage, and return the run history."""
    inputs = InputTables(spark, data_dir)
    lake, staging_root = _prepare_run_storage(inputs)
    for now in run_times:
        since, until = map(instant_literal, (now - timedelta(days=1), now))
        pulls = inputs.trending_pulls().where(
            (col("run_ts") >= since) & (col("run_ts") < until)
        )
        _run_on_all_files(
            lake,
            staging_root,
            pulls,
            inputs.category_pulls().join(pulls, "pull_id", "left_semi"),
            now,
        )
    return runs.recent_runs(lake)


def publish_report(
    spark: SparkSession, data_dir: str, slicers: Slicers = DEFAULT_SLICERS
) -> DataFrame:
    """Publish data for all three report pages from the stored marts, filtered to the selected regions and days."""
    lake = Lakehouse.temporary(spark)
    refresh.rebuild_lakehouse(lake, InputTables(spark, data_dir).raw_logs())
    return publishing.publish_report(lake, slicers)


def roll_back_loads(
    spark: SparkSession,
    data_dir: str,
    time_range: tuple[datetime, datetime] = BAD_LOAD_TIMES,
) -> DataFrame:
    """Roll back published loads from the fact table and marts, and return the deleted or restored rows."""
    raw = InputTables(spark, data_dir).raw_logs()
    lake = Lakehouse.temporary(spark)
    refresh.rebuild_lakehouse(lake, raw)
    return maintenance.roll_back_loads(lake, *time_range, raw.statistics)


def refresh_marts_incrementally(
    spark: SparkSession, data_dir: str, built_at: datetime = PREVIOUS_MART_BUILD_TIME
) -> DataFrame:
    """Incrementally apply loads since ``built_at`` to the marts; return each channel's metrics before and after."""
    raw = InputTables(spark, data_dir).raw_logs()
    lake = Lakehouse.temporary(spark)
    refresh.rebuild_lakehouse(
        lake, RawLogs(raw.loaded_before(built_at).statistics, raw.categories)
    )
    updates.prepare_updates(lake)
    before = materialize(
        lake.channel_mart.read().select(
            *CHANNEL_KEY,
            col("total_views").alias("previous_views"),
            col("rank_in_region").alias("previous_rank"),
        )
    )
    maintenance.apply_new_rows(lake, raw.loaded_since(built_at).statistics)
    return lake.channel_mart.read().join(before, list(CHANNEL_KEY), "left")


def compact_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw log without duplicates from reloads, and return row counts per file before and after."""
    target = Lakehouse.temporary(spark).log(maintenance.COMPACTED_LOG)
    return maintenance.compact_raw_log(
        InputTables(spark, data_dir).raw_statistics(), target
    )


def register_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven tables in the SQL catalog by layer, and query their row counts through the catalog."""
    inputs = InputTables(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    refresh.rebuild_lakehouse(lake, inputs.raw_logs())
    raw_tables = [
        Table(spark, replace(spec, day=None, derive_day=None), inputs.path(spec.name))
        for spec in (RAW_STATISTICS, RAW_CATEGORIES)
    ]
    tables = [*raw_tables, *lake.published()]
    catalog.register_tables(lake.root, tables)
    return catalog.table_row_counts(tables)


def _prepare_run_storage(inputs: InputTables) -> tuple[Lakehouse, str]:
    """Return a lakehouse containing only the raw logs, and a staging root containing the pending files."""
    lake = Lakehouse.temporary(inputs.spark)
    staging_root = scratch_path(inputs.spark, "staging")
    run_concurrently(
        inputs.spark,
        lambda: land_files(inputs.staged_files(), staging_root),
        lambda: ingestion.import_raw_logs(lake, inputs.raw_logs()),
    )
    return lake, staging_root


def _run_on_all_files(
    lake: Lakehouse,
    staging_root: str,
    trending_pulls: DataFrame,
    category_pulls: DataFrame,
    now: datetime,
) -> None:
    for result in hourly.run_hourly(
        lake, staging_root, trending_pulls, category_pulls, now, reload_all=True
    ):
        if result.status == hourly.CRASHED:
            raise RuntimeError(f"stage {result.stage} crashed: {result.detail}")


def _build_merged_lakehouse(
    spark: SparkSession, raw: RawLogs, previous_run_times: Sequence[datetime]
) -> Lakehouse:
    lake = Lakehouse.temporary(spark)
    for snapshot in (
        *(raw.loaded_before(run_time) for run_time in previous_run_times),
        raw,
    ):
        refresh.merge_fact(lake, snapshot.statistics)
    return lake

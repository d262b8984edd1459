"""Named streaming queries. Each replays input tables through a job and returns the job's output table."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendlake.defaults import LOAD_TIME
from trendlake.sources.inputs import InputTables
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.scratch import scratch_path
from trendlake.sources.staging import land_files
from trendlake.streaming import loading, monitoring, sightings, warehouse
from trendlake.streaming.replay import DEFAULT_NUM_BATCHES, assign_batch_index, replay


def stream_staging_to_raw(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load staged files into the raw logs as they arrive, each exactly once."""
    lake = Lakehouse.temporary(spark)
    staging_root = scratch_path(spark, "staging")
    files_df = InputTables(spark, data_dir).staged_files()
    batch_col = assign_batch_index(files_df, "modified_at")
    for batch_idx in range(DEFAULT_NUM_BATCHES):
        land_files(files_df.where(batch_col == batch_idx), staging_root)
        loading.stream_to_raw(lake, staging_root, load_time).awaitTermination()
    loading.sweep_staging(lake, staging_root, load_time)
    return lake.raw_statistics.read().drop("loaded_at")


def stream_pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match trending pulls with category pulls as they arrive, and record each attempt's outcome."""
    inputs = InputTables(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    pull_dfs = [inputs.trending_pulls(), inputs.category_pulls()]
    paths = [inputs.path("trending_pulls"), inputs.path("category_pulls")]
    replay(
        pull_dfs, "pull_id", partial(loading.stream_pull_outcomes, lake), paths=paths
    )
    return lake.keyed(loading.PULL_OUTCOMES).read()


def stream_raw_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the fact table from a stream of raw rows, including arbitrarily late data."""
    return _replay_statistics(spark, data_dir, warehouse.stream_to_curated).fact.read()


def stream_trending_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily mart from a stream of raw rows."""
    return _replay_statistics(
        spark, data_dir, warehouse.stream_to_trending_mart
    ).trending_mart.read()


def stream_category_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the category mart from streams of raw rows and category names."""
    inputs = InputTables(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    paths = [inputs.path("raw_statistics"), inputs.path("raw_reference_data")]
    replay(
        inputs.raw_logs(),
        "loaded_at",
        partial(warehouse.stream_to_category_mart, lake),
        paths=paths,
    )
    return lake.category_mart.read()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly chart totals per region, handling reloaded and late-arriving files."""
    lake = _replay_statistics(
        spark, data_dir, sightings.stream_hourly_totals, sightings.RAW_INPUTS
    )
    return lake.keyed(sightings.HOURLY_TOTALS).read()


def stream_chart_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of chart observations by video and region."""
    lake = _replay_statistics(
        spark, data_dir, sightings.stream_chart_sessions, sightings.RAW_INPUTS
    )
    return lake.keyed(sightings.CHART_SESSIONS).read()


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each video is first observed with at least 100,000, one million and ten million views."""
    lake = _replay_statistics(
        spark, data_dir, sightings.stream_view_milestones, sightings.RAW_INPUTS
    )
    return lake.keyed(sightings.VIEW_MILESTONES).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quality checks on incoming rows over 24-hour load-time windows that slide every six hours."""
    lake = _replay_statistics(
        spark, data_dir, monitoring.stream_quality_monitor, monitoring.RAW_INPUT_COLUMNS
    )
    return lake.keyed(monitoring.QUALITY_WINDOWS).read()


def _replay_statistics(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Lakehouse, DataFrame], StreamingQuery],
    columns: Sequence[str] = ("*",),
) -> Lakehouse:
    inputs = InputTables(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    replay(
        [inputs.raw_statistics()],
        "loaded_at",
        partial(job, lake),
        columns,
        paths=[inputs.path("raw_statistics")],
    )
    return lake

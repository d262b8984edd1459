"""Named ingestion queries. Each takes a SparkSession and a directory of input tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from trendlake.defaults import LOAD_TIME
from trendlake.functions.times import instant_literal
from trendlake.ingest import files, pulls
from trendlake.plans import ingestion
from trendlake.schemas import API_SOURCE, CATEGORIES, HISTORY_SOURCE, STATISTICS
from trendlake.sources.inputs import InputTables
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.scratch import materialize, scratch_path
from trendlake.sources.staging import repartition_packed_files, land_files
from trendlake.sources.tables import LogTable


def ingest_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage successful API pulls as JSON files with pipeline metadata, and list the files."""
    inputs = InputTables(spark, data_dir)
    staging_root = scratch_path(spark, "staging")
    return ingestion.land_staging(
        inputs.trending_pulls(), inputs.category_pulls(), staging_root
    )


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed regions per ingestion run, and flag whether the run can proceed."""
    inputs = InputTables(spark, data_dir)
    return pulls.summarize_ingestion(
        pulls.get_attempt_outcomes(inputs.trending_pulls(), inputs.category_pulls())
    )


def load_staging_to_raw(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Unpack the staged files into a staging directory, load them into raw tables, and report on each file."""
    staging_root = scratch_path(spark, "staging")
    land_files(InputTables(spark, data_dir).staged_files(), staging_root)
    return ingestion.load_staging(
        Lakehouse.temporary(spark), staging_root, load_time
    ).files


def load_api_statistics(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Flatten staged video documents into raw rows and quarantine invalid files."""
    staged = (
        InputTables(spark, data_dir)
        .statistics_files()
        .where(files.is_kind(files.VIDEO_DOCUMENT))
    )
    return _parse_raw_rows(
        repartition_packed_files(staged), files.normalize_api_statistics, load_time
    )


def load_history_statistics(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Parse staged CSV exports with any column layout into raw rows and quarantine invalid files."""
    is_export = files.is_kind(files.HISTORY_EXPORT)
    staged = InputTables(spark, data_dir).statistics_files().where(is_export)
    return _parse_raw_rows(
        repartition_packed_files(staged, is_export),
        files.normalize_history_statistics,
        load_time,
    )


def load_category_files(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Flatten staged category documents into raw rows and quarantine invalid files."""
    return _parse_raw_rows(
        InputTables(spark, data_dir).category_files(),
        files.normalize_categories,
        load_time,
    )


def quarantine_files(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """List staged files that fail validation, with their errors, so they can be fixed before loading."""
    parsed = files.parse_files(
        _repartition_staged_files(InputTables(spark, data_dir)),
        instant_literal(load_time),
    )
    return files.quarantine_files(parsed).drop("loaded_at")


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra columns in staged CSV exports to catch schema drift such as renamed columns."""
    return files.detect_header_drift(InputTables(spark, data_dir).statistics_files())


def append_raw_tables(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Append the staged files to stored copies of both raw tables, and return load metrics for each table."""
    inputs = InputTables(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    ingestion.import_raw_logs(lake, inputs.raw_logs())
    load = ingestion.load_files(
        lake, _repartition_staged_files(inputs), instant_literal(load_time)
    )

    def summarize_table(table: LogTable, dataset: str) -> DataFrame:
        is_new = col("load_id") == load.load_id
        source = col("source")
        counts = load.tallies[dataset]
        return table.read_with_load_ids().agg(
            lit(table.spec.name).alias("table_name"),
            count_if(~is_new).alias("rows_before"),
            count_if(is_new & (source == API_SOURCE)).alias("api_rows"),
            count_if(is_new & (source == HISTORY_SOURCE)).alias("history_rows"),
            count("*").alias("rows_after"),
            lit(counts.loaded_files).cast("long").alias("loaded_files"),
            lit(counts.failed_files).cast("long").alias("failed_files"),
            lit(counts.ignored_files).cast("long").alias("ignored_files"),
            lit(load.ok).alias("load_ok"),
        )

    return summarize_table(lake.raw_statistics, STATISTICS).unionByName(
        summarize_table(lake.raw_categories, CATEGORIES)
    )


def _repartition_staged_files(inputs: InputTables) -> DataFrame:
    return repartition_packed_files(
        inputs.staged_files(), files.is_kind(files.HISTORY_EXPORT)
    )


def _parse_raw_rows(
    staged: DataFrame, normalize: Callable[[DataFrame], DataFrame], load_time: datetime
) -> DataFrame:
    parsed = materialize(
        files.parse_files(staged, instant_literal(load_time)), large_rows=True
    )
    Lakehouse.temporary(staged.sparkSession).quarantined_files.append(
        files.quarantine_files(parsed)
    )
    return normalize(parsed).drop("loaded_at")

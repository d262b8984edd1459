"""Run lakehouse batch jobs, streams and reports. Exits with code 1 if a job fails."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendlake import schemas
from trendlake.plans import hourly, ingestion, maintenance, refresh
from trendlake.quality import rules
from trendlake.registry import named_queries
from trendlake.reports import pages, publishing, runs
from trendlake.reports.measures import Slicers
from trendlake.session import build_session, single_machine_settings
from trendlake.sources.catalog import register_tables
from trendlake.sources.inputs import InputTables
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.scratch import scratch_scope
from trendlake.sources.tables import LogTable
from trendlake.streaming import loading, monitoring, sightings, warehouse
from trendlake.streaming.runner import read_table_stream
from trendlake.warehouse.marts import Marts

# Report name -> (report function, sort columns). An empty list preserves the report's own ordering.
REPORTS = {
    "top_channels": (pages.top_channels, []),
    "top_categories": (pages.top_categories, []),
    "trending_summary": (pages.trending_summary, []),
    "executive_kpis": (pages.executive_kpis, []),
    "region_overview": (pages.region_overview, ["region"]),
    "daily_views_trend": (pages.daily_views_trend, [schemas.DAY]),
    "kpi_matrix": (pages.kpi_matrix, ["region", "week"]),
    "region_day_comparison": (pages.region_day_comparison, ["region", schemas.DAY]),
    "category_share_report": (pages.category_share_report, ["region", "category_name"]),
    "top_performing_category": (pages.top_performing_category, ["region"]),
    "top_channel_in_region": (pages.top_channel_in_region, ["region"]),
    "channel_leaderboard": (pages.channel_leaderboard, ["region", "rank_in_region"]),
}

# Target table -> (streaming job, number of the lakehouse's raw logs it reads).
STREAMS = {
    "fact": (warehouse.stream_to_curated, 1),
    "trending_mart": (warehouse.stream_to_trending_mart, 1),
    "category_mart": (warehouse.stream_to_category_mart, 2),
    "hourly_totals": (sightings.stream_hourly_totals, 1),
    "chart_sessions": (sightings.stream_chart_sessions, 1),
    "view_milestones": (sightings.stream_view_milestones, 1),
    "quality_windows": (monitoring.stream_quality_monitor, 1),
}


def run_hourly(spark: SparkSession, options: Namespace) -> bool:
    """Run the ingest, load, refresh and quality check stages, stopping at the first failure."""
    pulls = InputTables(spark, options.pulls)
    lake = Lakehouse(spark, options.lake)
    trending_pulls = pulls.trending_pulls()
    category_pulls = pulls.category_pulls()
    results = hourly.run_hourly(
        lake,
        options.staging,
        trending_pulls,
        category_pulls,
        options.now,
        options.reload_all,
    )
    return all(result.status == hourly.SUCCEEDED for result in results)


def run_ingest(spark: SparkSession, options: Namespace) -> bool:
    """Write API pulls to the staging area."""
    pulls = InputTables(spark, options.pulls)
    result = ingestion.ingest_pulls(
        pulls.trending_pulls(), pulls.category_pulls(), options.staging
    )
    print(result)
    return result.ok


def run_load(spark: SparkSession, options: Namespace) -> bool:
    """Append all staged files to the raw logs."""
    result = ingestion.load_staging(
        Lakehouse(spark, options.lake), options.staging, options.now
    )
    print(result)
    return result.ok


def run_watch(spark: SparkSession, options: Namespace) -> bool:
    """Incrementally append new or replaced staged files to the raw logs."""
    loading.run_staging_ingestion(
        Lakehouse(spark, options.lake), options.staging, options.every
    )
    return True


def run_import(spark: SparkSession, options: Namespace) -> bool:
    """Append externally collected raw logs to the lakehouse."""
    ingestion.import_raw_logs(
        Lakehouse(spark, options.lake), InputTables(spark, options.data).raw_logs()
    )
    return True


def run_refresh(spark: SparkSession, options: Namespace) -> bool:
    """Merge new raw rows into the fact table, rebuild the dimension and marts, and run quality checks."""
    result = refresh.refresh_lakehouse(Lakehouse(spark, options.lake), options.now)
    print(result)
    return result.ok


def run_rebuild(spark: SparkSession, options: Namespace) -> bool:
    """Fully rebuild the curated tables and marts from the raw logs."""
    refresh.rebuild_lakehouse(Lakehouse(spark, options.lake))
    return True


def run_update(spark: SparkSession, options: Namespace) -> bool:
    """Apply the rows loaded since a given time, recomputing only the affected mart rows."""
    lake = Lakehouse(spark, options.lake)
    maintenance.apply_new_rows(
        lake, lake.raw_logs().loaded_since(options.since).statistics
    )
    return True


def run_backfill(spark: SparkSession, options: Namespace) -> bool:
    """Backfill the fact table with late-arriving rows that earlier merges skipped."""
    lake = Lakehouse(spark, options.lake)
    return _output_result(
        maintenance.backfill_late_rows(lake, lake.raw_statistics.read()), options
    )


def run_rollback(spark: SparkSession, options: Namespace) -> bool:
    """Roll back the loads in a time range from the fact table and marts."""
    return _output_result(
        maintenance.roll_back_loads(
            Lakehouse(spark, options.lake), options.since, options.until
        ),
        options,
    )


def run_compact(spark: SparkSession, options: Namespace) -> bool:
    """Write the statistics log to a new table, removing duplicates caused by reloads."""
    raw_statistics = Lakehouse(spark, options.lake).raw_statistics.read()
    target = LogTable(spark, maintenance.COMPACTED_LOG, options.target)
    return _output_result(maintenance.compact_raw_log(raw_statistics, target), options)


def run_check(spark: SparkSession, options: Namespace) -> bool:
    """Validate the stored tables against the standard data quality rules or a custom rules table."""
    lake = Lakehouse(spark, options.lake)
    if options.rules:
        custom_rules = rules.read_rules(
            spark.read.schema(schemas.QUALITY_RULES).parquet(options.rules)
        )
        report = rules.evaluate_rules(
            spark, {t.spec.name: t.read() for t in lake.layered()}, custom_rules
        )
    else:
        report = refresh.check_lakehouse(lake, options.now).report
    return (
        _output_result(report, options) and report.where(~col("run_passed")).isEmpty()
    )


def run_report(spark: SparkSession, options: Namespace) -> bool:
    """Run a report against the stored marts."""
    marts = Marts(*(mart.read() for mart in Lakehouse(spark, options.lake).marts()))
    build_report, sort_columns = REPORTS[options.report]
    report = build_report(marts, _build_slicers(options))
    return _output_result(
        report.orderBy(*sort_columns) if sort_columns else report, options
    )


def run_publish(spark: SparkSession, options: Namespace) -> bool:
    """Publish the data for all report pages, overwriting the previous report."""
    publishing.publish_report(Lakehouse(spark, options.lake), _build_slicers(options))
    return True


def run_history(spark: SparkSession, options: Namespace) -> bool:
    """Show the latest hourly runs with their status and data quality result."""
    return _output_result(
        runs.recent_runs(Lakehouse(spark, options.lake), options.last), options
    )


def run_sql(spark: SparkSession, options: Namespace) -> bool:
    """Run a SQL statement against the tables in the raw, curated and enriched layers."""
    lake = Lakehouse(spark, options.lake)
    register_tables(lake.root, lake.layered())
    return _output_result(spark.sql(options.statement), options)


def run_stream(spark: SparkSession, options: Namespace) -> bool:
    """Run a streaming job that updates a table from the raw logs."""
    lake = Lakehouse(spark, options.lake)
    job, log_count = STREAMS[options.table]
    logs = [lake.raw_statistics, lake.raw_categories][:log_count]
    job(
        lake,
        *(read_table_stream(spark, log.path, log.spec.schema) for log in logs),
        options.every,
    ).awaitTermination()
    return True


def run_query(spark: SparkSession, options: Namespace) -> bool:
    """Run a named query on a directory of input tables. Read-only queries also accept a lakehouse."""
    return _output_result(named_queries()[options.query](spark, options.data), options)


def _build_slicers(options: Namespace) -> Slicers:
    return Slicers(options.regions, options.first_day, options.last_day)


def _output_result(df: DataFrame, options: Namespace) -> bool:
    if options.output:
        df.write.save(options.output, options.format, header=True)
    else:
        df.show(options.rows, truncate=60)
    return True


_COMMANDS = {
    "hourly": (run_hourly, "--pulls --staging --lake --now --reload-all"),
    "ingest": (run_ingest, "--pulls --staging"),
    "load": (run_load, "--staging --lake --now"),
    "watch": (run_watch, "--staging --lake --every"),
    "import": (run_import, "--data --lake"),
    "refresh": (run_refresh, "--lake --now"),
    "rebuild": (run_rebuild, "--lake"),
    "update": (run_update, "--lake --since"),
    "backfill": (run_backfill, "--lake --output --format --rows"),
    "rollback": (run_rollback, "--lake --since --until --output --format --rows"),
    "compact": (run_compact, "--lake --target --output --format --rows"),
    "check": (run_check, "--lake --now --rules --output --format --rows"),
    "report": (
        run_report,
        "report --lake --regions --first-day --last-day --output --format --rows",
    ),
    "publish": (run_publish, "--lake --regions --first-day --last-day"),
    "runs": (run_history, "--lake --last --output --format --rows"),
    "sql": (run_sql, "statement --lake --output --format --rows"),
    "stream": (run_stream, "table --lake --every"),
    "query": (run_query, "query --data --output --format --rows"),
}


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "report": {"choices": REPORTS},
        "table": {"choices": STREAMS},
        "query": {
            "choices": named_queries(),
            "metavar": "query",
            "help": "see the command 'list'",
        },
        "statement": {"help": "for example: SELECT * FROM enriched.channel_analytics"},
        "--lake": {"required": True, "help": "root folder of the stored tables"},
        "--staging": {"required": True, "help": "root folder of the staged files"},
        "--pulls": {
            "required": True,
            "help": "folder of trending_pulls.parquet and category_pulls.parquet",
        },
        "--data": {"required": True, "help": "folder of input tables"},
        "--target": {"required": True, "help": "path of the new table"},
        "--rules": {"help": "Parquet table of rules"},
        "--now": {
            "type": datetime.fromisoformat,
            "default": datetime.now(timezone.utc),
            "help": "the clock",
        },
        "--since": {
            "type": datetime.fromisoformat,
            "required": True,
            "help": "the earliest load time concerned",
        },
        "--until": {
            "type": datetime.fromisoformat,
            "required": True,
            "help": "the first load time after those",
        },
        "--reload-all": {
            "action": "store_true",
            "help": "also load the staged files that were loaded before",
        },
        "--last": {"type": int, "default": 10, "help": "how many runs"},
        "--every": {
            "help": "keep running at this interval, such as '5 minutes'; otherwise catch up and stop"
        },
        "--regions": {"nargs": "+"},
        "--first-day": {"type": date.fromisoformat},
        "--last-day": {"type": date.fromisoformat},
        "--output": {
            "help": "new folder to write the whole result to, instead of showing it"
        },
        "--format": {"choices": ("parquet", "csv", "json"), "default": "parquet"},
        "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    }
    parser = argparse.ArgumentParser(prog="trendlake", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine alone, with so many cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag in flags.split():
            subparser.add_argument(flag, **argument_specs[flag])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trendlake").setLevel(logging.INFO)
    if spark is None:
        spark = build_session(
            overrides=single_machine_settings(options.cores) if options.cores else None
        )
    handler, _ = _COMMANDS[options.command]
    with scratch_scope(spark):
        return 0 if handler(spark, options) else 1

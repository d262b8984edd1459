"""Tests for the refresh, hourly and maintenance jobs, using datasets small enough to verify by hand."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from pytest import approx

from tests import plain_loader
from tests.builders import (
    category_row,
    read_files_recursively,
    create_df,
    january_timestamp,
    pull_row,
    raw_row,
    read_input,
    write_inputs,
)
from tests.comparison import assert_same_rows, records, run_sql
from trendlake import schemas
from trendlake.plans import (
    drills,
    hourly,
    ingestion,
    maintenance,
    queries,
    refresh,
    updates,
)
from trendlake.sources.inputs import InputTables, RawLogs
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.tables import LogTable
from trendlake.sql_definitions import build_sql_definition
from trendlake.streaming.warehouse import upsert_fact
from trendlake.warehouse import curation

ROWS = [
    raw_row("a", january_timestamp(1, 9), views=50, likes=5),
    raw_row("a", january_timestamp(1, 10), region=" US ", likes=10, comment_count=10),
    raw_row(
        "b",
        january_timestamp(1, 10),
        channel_title="Beta",
        category_id="99",
        views=300,
        likes=30,
    ),
    raw_row(
        "c",
        january_timestamp(1, 10),
        channel_title=None,
        category_id=None,
        likes=10,
        comment_count=20,
    ),
    raw_row("a", january_timestamp(2, 10), views=200, likes=20),
    raw_row("d", january_timestamp(4, 10), category_id="99", views=None, likes=5),
    raw_row("", january_timestamp(1, 10), channel_title="Beta", views=999),
]
# A later historical export that reassigns Beta's only video to another channel, plus a row for a new day.
NEWER_ROWS = [
    raw_row(
        "b",
        january_timestamp(5),
        source="historical",
        trending_date_raw="24.1.1",
        channel_title="Gamma",
        title=None,
    ),
    raw_row("e", january_timestamp(6), region="kr"),
]


def create_raw_logs(spark, rows) -> RawLogs:
    category_rows = [category_row("10", "Music", january_timestamp(1))] if rows else []
    return RawLogs(
        create_df(spark, rows),
        create_df(spark, category_rows, schemas.RAW_REFERENCE_DATA),
    )


def assert_equals_rebuild(lake, rows) -> None:
    rebuilt = Lakehouse.temporary(lake.spark)
    refresh.rebuild_lakehouse(rebuilt, create_raw_logs(lake.spark, rows))
    for table, expected in zip(lake.published(), rebuilt.published()):
        assert_same_rows(table.read(), expected.read())


@contextmanager
def unreadable(table, *days: str):
    """Temporarily corrupt the files in the given day partitions so that any job reading them fails."""
    paths = [
        path
        for day in days
        for path in Path(table.path, f"{table.spec.day}={day}").rglob("*.parquet")
    ]
    contents = [path.read_bytes() for path in paths]
    assert paths
    for path, content in zip(paths, contents):
        path.write_bytes(b"x" * len(content))
    yield
    for path, content in zip(paths, contents):
        path.write_bytes(content)


@pytest.fixture
def built(lake) -> Lakehouse:
    ingestion.import_raw_logs(lake, create_raw_logs(lake.spark, ROWS))
    refresh.publish_tables(lake)
    return lake


def test_marts_match_expected_values(built):
    jan_1, jan_2, jan_4 = (date(2024, 1, day) for day in (1, 2, 4))
    assert records(built.trending_mart.read()) == [
        ("us", jan_1, 3, 500, 50, 30, approx(0.2), approx(0.1)),
        ("us", jan_2, 1, 200, 20, 0, 0.1, 0.1),
        ("us", jan_4, 1, 0, 5, 0, 0.0, 0.0),
    ]
    assert records(built.category_mart.read()) == [
        ("us", jan_1, "10", "Music", 1, 100, 25.0),
        ("us", jan_1, "99", "Unknown", 1, 300, 75.0),
        ("us", jan_2, "10", "Music", 1, 200, 100.0),
        ("us", jan_4, "99", "Unknown", 1, 0, None),
    ]
    assert records(built.channel_mart.read()) == [
        ("Alpha", "us", 2, 300, approx(0.1), "Music,Unknown", 1),
        ("Beta", "us", 1, 300, 0.1, "Unknown", 2),
    ]


def test_repeated_refresh_preserves_fact_files_and_failed_checks_do_not_roll_back(
    built,
):
    fact_files = read_files_recursively(built.fact.path)
    quality_result = refresh.refresh_lakehouse(built, january_timestamp(5))
    assert quality_result.failed_rules == [
        "curated_statistics.* row_count",
        "curated_statistics.channel_title null_percentage",
    ]
    assert not quality_result.ok and quality_result.report.count() == 18
    assert read_files_recursively(built.fact.path) == fact_files
    assert built.channel_mart.read().count() == 2


def test_rebuild_with_empty_input_preserves_existing_output(built):
    before = [records(table.read()) for table in built.published()]
    refresh.rebuild_lakehouse(built, create_raw_logs(built.spark, []))
    empty_fact_df = built.fact.read().limit(0)
    dimension_df = built.dimension.read()
    refresh.rebuild_trending_mart(built, empty_fact_df)
    refresh.rebuild_category_mart(built, empty_fact_df, dimension_df)
    refresh.rebuild_channel_mart(built, empty_fact_df, dimension_df)
    assert (
        [len(rows) for rows in before]
        == [table.read().count() for table in built.published()]
        == [5, 1, 3, 4, 2]
    )


def test_failed_mart_overwrite_preserves_existing_rows(built):
    before = records(built.category_mart.read())
    failing_df = built.category_mart.read().withColumn(
        "total_views", raise_error("made-up failure").cast("long")
    )
    with pytest.raises(PySparkException):
        built.category_mart.replace(failing_df)
    assert records(built.category_mart.read()) == before


def test_merge_skips_rows_at_watermark_until_backfilled(built):
    late_row = raw_row("late", january_timestamp(4, 10))
    built.raw_statistics.append(create_df(built.spark, [late_row, *NEWER_ROWS]))
    expected = curation.incremental_curate(
        built.raw_statistics.read(), built.fact.read()
    ).toArrow()
    refresh.merge_fact(built)
    assert_same_rows(built.fact.read(), expected)
    titles = {row.video_id: row.title for row in built.fact.read().collect()}
    assert "late" not in titles and titles["b"] is None and titles["e"] == "Clip"

    changes_df = maintenance.backfill_late_rows(built, built.raw_statistics.read())
    assert records(changes_df.select("video_id", "change_type")) == [("late", "insert")]
    assert_same_rows(
        built.fact.read(), curation.curate_statistics(built.raw_statistics.read())
    )
    assert maintenance.backfill_late_rows(built, built.raw_statistics.read()).isEmpty()


def test_restart_after_partial_merge_does_not_skip_rows(built):
    built.raw_statistics.append(create_df(built.spark, NEWER_ROWS))
    for _ in range(2):
        assert drills.interrupt_refresh(built)
    partial_fact_df = built.fact.read().select("video_id", "channel_title")
    assert {("b", "Beta"), ("e", "Alpha")} <= set(records(partial_fact_df))
    refresh.refresh_lakehouse(Lakehouse(built.spark, built.root), january_timestamp(7))
    assert_equals_rebuild(built, ROWS + NEWER_ROWS)


def test_incremental_update_matches_rebuild_after_crash(built, monkeypatch):
    def simulate_crash(*_):
        raise drills.SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(drills.SimulatedCrash):
        patch.setattr(built.channel_mart, "rewrite", simulate_crash)
        maintenance.apply_new_rows(built, create_df(built.spark, NEWER_ROWS))
    with unreadable(built.fact, "2024-01-02", "2024-01-04"):
        maintenance.apply_new_rows(built, create_df(built.spark, NEWER_ROWS))
    assert "Beta" not in {
        row.channel_title for row in built.channel_mart.read().collect()
    }
    assert_equals_rebuild(built, ROWS + NEWER_ROWS)


def test_simulated_crash_interrupts_initial_fact_write(lake):
    ingestion.import_raw_logs(lake, create_raw_logs(lake.spark, ROWS))
    assert drills.interrupt_refresh(lake)
    assert 0 < lake.fact.read().count() < 5
    refresh.publish_tables(lake)
    assert_equals_rebuild(lake, ROWS)


def test_failed_rebuild_preserves_fact_table(built):
    failing_expr = raise_error("made-up failure").cast("string")
    with pytest.raises(PySparkException):
        refresh.rebuild_fact(
            built, built.raw_statistics.read().withColumn("description", failing_expr)
        )
    assert built.fact.read().count() == 5
    built.fact.upsert(
        curation.curate_statistics(create_df(built.spark, NEWER_ROWS[1:]))
    )
    assert built.fact.read().count() == 6


def test_merge_prunes_partitions_and_quality_checks_avoid_raw_scan(built):
    built.raw_statistics.append(
        create_df(built.spark, [raw_row("f", january_timestamp(4, 11))])
    )
    with unreadable(built.raw_statistics, "2024-01-01", "2024-01-02"):
        with unreadable(built.fact, "2024-01-01", "2024-01-02"):
            refresh.merge_fact(built)
        report_df = refresh.check_lakehouse(built, january_timestamp(5)).report.where(
            "table_name = 'raw_statistics'"
        )
    assert built.fact.read().count() == 6
    assert records(report_df.select("check_type", "observed")) == [
        ("freshness", 13.0),
        ("has_timestamp", 8.0),
    ]


def test_incremental_updates_read_only_changed_fact_partitions(built):
    updates.prepare_updates(built)
    with unreadable(built.fact, "2024-01-02", "2024-01-04"):
        for row in NEWER_ROWS:
            maintenance.apply_new_rows(built, create_df(built.spark, [row]))
    assert_equals_rebuild(built, ROWS + NEWER_ROWS)


def test_incremental_updates_store_only_deltas_until_compaction(built, monkeypatch):
    monkeypatch.setattr(updates, "MOST_DIFFERENCES", 2)
    updated_row = raw_row("a", january_timestamp(2, 11), views=700)
    totals = built.keyed(updates.VIDEO_TOTALS)
    updates.prepare_updates(built)
    initial_files = read_files_recursively(totals.path)
    files_unchanged = []
    for row in (updated_row, *NEWER_ROWS):
        maintenance.apply_new_rows(built, create_df(built.spark, [row]))
        files_unchanged.append(read_files_recursively(totals.path) == initial_files)
    assert files_unchanged == [True, True, False]
    compacted_rows = records(
        totals.read().select("channel_title", "video_id", "days", "views")
    )
    assert compacted_rows == [
        ("Alpha", "a", 2, 800),
        ("Alpha", "d", 1, 0),
        ("Gamma", "b", 1, 100),
    ]
    assert_equals_rebuild(built, [*ROWS, updated_row, *NEWER_ROWS])


def test_incremental_updates_can_start_from_empty_lakehouse(lake):
    refresh.rebuild_dimension(lake, create_raw_logs(lake.spark, ROWS).categories)
    for rows in (ROWS, NEWER_ROWS):
        maintenance.apply_new_rows(lake, create_df(lake.spark, rows))
    assert_equals_rebuild(lake, ROWS + NEWER_ROWS)


def test_rollback_restores_superseded_rows_and_persists_across_merges(built):
    built.raw_statistics.append(create_df(built.spark, NEWER_ROWS))
    refresh.publish_tables(built)
    raw_files = read_files_recursively(built.raw_statistics.path)
    changes_df = maintenance.roll_back_loads(
        built, january_timestamp(5), january_timestamp(7)
    )
    actual = records(
        changes_df.select("video_id", "change_type", "old_views", "new_views")
    )
    assert actual == [("b", "restore", 100, 300), ("e", "delete", 100, None)]
    assert_equals_rebuild(built, ROWS)
    assert maintenance.roll_back_loads(
        built, january_timestamp(5), january_timestamp(7)
    ).isEmpty()
    refresh.merge_fact(built)
    upsert_fact(built, built.raw_statistics.read())
    assert (
        built.fact.read().count() == 5
        and read_files_recursively(built.raw_statistics.path) == raw_files
    )


def test_full_rollback_empties_fact_table_and_marts(built):
    assert (
        maintenance.roll_back_loads(
            built, january_timestamp(1), january_timestamp(9)
        ).count()
        == 5
    )
    assert [table.read().count() for table in built.published()] == [0, 1, 0, 0, 0]


def test_run_history_records_outcome_of_each_run(spark, tmp_path):
    chart_items = [
        {"id": f"v{n}", "snippet": {"title": "Clip", "channelTitle": "Alpha"}}
        for n in range(6)
    ]
    pulls = [
        pull_row(1, january_timestamp(1, 9), chart_items),
        pull_row(2, january_timestamp(2, 9), None, error="made-up"),
        pull_row(3, january_timestamp(3), chart_items),
    ]
    input_dir = write_inputs(
        tmp_path,
        trending_pulls=pulls,
        category_pulls=[pull_row(n, january_timestamp(n), []) for n in (1, 3)],
    )
    history_df = queries.recent_runs(
        spark, input_dir, [january_timestamp(day) for day in (2, 3, 4)]
    )
    assert [(run_time.day, *rest) for run_time, *rest in records(history_df)] == [
        (2, "FAILED", "quality", False, 1, 6, 6, 1, 0, 1),
        (3, "FAILED", "ingest", None, None, 6, 6, 1, 0, 1),
        (4, "SUCCEEDED", None, True, 0, 18, 12, 2, 0, 1),
    ]


def test_compaction_keeps_earliest_duplicate_and_refuses_to_overwrite(lake):
    raw_df = create_df(
        lake.spark, ROWS + [row | {"loaded_at": january_timestamp(9)} for row in ROWS]
    )
    target = lake.log(maintenance.COMPACTED_LOG)
    maintenance.compact_raw_log(raw_df, target)
    assert_same_rows(target.read(), create_df(lake.spark, ROWS))
    target_as_raw_log = LogTable(lake.spark, lake.raw_statistics.spec, target.path)
    assert records(target_as_raw_log.read(["2024-01-04"]).select("video_id")) == [
        ("d",)
    ]
    with pytest.raises(FileExistsError):
        maintenance.compact_raw_log(raw_df, target)


def test_hourly_run_matches_reference_implementation(spark, data_root, tmp_path):
    inputs = InputTables(spark, str(data_root / "sf0.001"))
    ingestion.land_staging(
        inputs.trending_pulls(), inputs.category_pulls(), str(tmp_path / "staging")
    )
    landed_files = read_files_recursively(tmp_path / "staging")

    def build_expected_raw_rows(
        raw_table: str, dataset: str, staged_table: str
    ) -> list[dict]:
        contents = {
            file["path"]: file["content"]
            for file in read_input(inputs.folder, staged_table)
        }
        prefix = f"{schemas.STAGING_FOLDERS[dataset]}/"
        contents |= {
            path: text for path, text in landed_files.items() if path.startswith(prefix)
        }
        files = [
            {"path": path, "content": content} for path, content in contents.items()
        ]
        return (
            read_input(inputs.folder, raw_table)
            + plain_loader.load_files(dataset, files).rows
        )

    reference_dir = write_inputs(
        tmp_path / "by_hand",
        raw_statistics=build_expected_raw_rows(
            "raw_statistics", "statistics", "staged_statistics_files"
        ),
        raw_reference_data=build_expected_raw_rows(
            "raw_reference_data", "categories", "staged_category_files"
        ),
    )
    expected = run_sql(reference_dir, build_sql_definition("category_analytics"))
    assert_same_rows(queries.hourly_run_end_to_end(spark, inputs.folder), expected)


@pytest.mark.parametrize(
    ("chart", "statuses"),
    [
        (
            pull_row(1, january_timestamp(1), None, error="made-up timeout"),
            ["failed", "skipped", "skipped", "skipped"],
        ),
        (
            pull_row(1, january_timestamp(1), [None]),
            ["succeeded", "failed", "skipped", "skipped"],
        ),
        (
            pull_row(1, january_timestamp(1), [{"id": "a"}]),
            ["succeeded", "succeeded", "succeeded", "failed"],
        ),
    ],
)
def test_hourly_run_stops_at_first_failed_stage(lake, tmp_path, chart, statuses):
    pull_dfs = (
        create_df(lake.spark, [chart], schema)
        for schema in (schemas.TRENDING_PULLS, schemas.CATEGORY_PULLS)
    )
    outcomes = hourly.run_hourly(
        lake, str(tmp_path / "staging"), *pull_dfs, january_timestamp(1, 1)
    )
    assert [outcome.status for outcome in outcomes] == statuses
    assert records(
        lake.stage_outcomes.read().select(*hourly.StageOutcome._fields)
    ) == sorted(outcomes)
    assert lake.stage_outcomes.read().where("started_at <= stopped_at").count() == len(
        outcomes
    )
    assert lake.fact.exists() == (statuses[2] == "succeeded")


def test_stage_exception_is_recorded_as_crashed(lake, tmp_path):
    invalid_pulls_df = lake.spark.range(1)
    outcomes = hourly.run_hourly(
        lake, str(tmp_path), invalid_pulls_df, invalid_pulls_df, january_timestamp(1)
    )
    assert [outcome.status for outcome in outcomes] == [
        "crashed",
        "skipped",
        "skipped",
        "skipped",
    ]

"""Streaming tests for out-of-order data and crashes between writing and committing a micro-batch."""

import os
import random
import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import (
    INPUT_SCHEMAS,
    arrow_table,
    generate_edge_case_tables,
    read_files_recursively,
    create_df,
    january_timestamp,
    raw_row,
    write_files,
    write_inputs,
)
from tests.comparison import assert_same_rows, records, run_sql
from trendlake.sources.inputs import InputTables
from trendlake.sources.lakehouse import CATEGORY_MART, FACT, TRENDING_MART
from trendlake.sql_definitions import build_sql_definition
from trendlake.streaming import loading, monitoring, queries, sightings, warehouse
from trendlake.streaming.replay import replay
from trendlake.streaming.runner import start_foreach_batch_query, read_table_stream

RAW_TABLES = ["raw_statistics"]


@pytest.fixture
def crash_once(monkeypatch):
    """Fail a stream right after it processes its second micro-batch, forcing that batch to be replayed."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def process_and_crash(process_batch, batch_df, batch_id):
        process_batch(batch_df, batch_id)
        if batch_id == 1 and not failed_batch_ids:
            failed_batch_ids.append(batch_id)
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(
        DataStreamWriter,
        "foreachBatch",
        lambda self, f: original_foreach_batch(self, partial(process_and_crash, f)),
    )
    yield
    assert failed_batch_ids


def run_stream_with_restart(start_query) -> None:
    try:
        start_query().awaitTermination()
    except StreamingQueryException as error:
        assert "made-up crash" in str(error)
        start_query().awaitTermination()


def stream_deliveries(
    lake, input_dir, job, batches: list[dict[str, list[dict]]]
) -> None:
    """Write and stream each batch, dated a month before the previous one to mimic a restore that preserves mtimes."""
    streams = [
        read_table_stream(lake.spark, str(input_dir / name), INPUT_SCHEMAS[name])
        for name in batches[0]
    ]
    for batch_index, tables in enumerate(batches):
        for name, rows in tables.items():
            path = input_dir / name / f"{len(os.listdir(input_dir / name))}.parquet"
            pq.write_table(arrow_table(rows, INPUT_SCHEMAS[name]), path)
            os.utime(path, (time.time() - batch_index * 30 * 86400,) * 2)
        run_stream_with_restart(partial(job, lake, *streams))


@pytest.mark.parametrize(
    ("job", "inputs", "spec"),
    [
        (warehouse.stream_to_curated, RAW_TABLES, FACT),
        (warehouse.stream_to_trending_mart, RAW_TABLES, TRENDING_MART),
        (
            warehouse.stream_to_category_mart,
            [*RAW_TABLES, "raw_reference_data"],
            CATEGORY_MART,
        ),
        (sightings.stream_hourly_totals, RAW_TABLES, sightings.HOURLY_TOTALS),
        (sightings.stream_chart_sessions, RAW_TABLES, sightings.CHART_SESSIONS),
        (sightings.stream_view_milestones, RAW_TABLES, sightings.VIEW_MILESTONES),
        (monitoring.stream_quality_monitor, RAW_TABLES, monitoring.QUALITY_WINDOWS),
        (
            loading.stream_pull_outcomes,
            ["trending_pulls", "category_pulls"],
            loading.PULL_OUTCOMES,
        ),
    ],
)
def test_output_is_unaffected_by_arrival_order_and_batch_replay(
    lake, tmp_path, crash_once, job, inputs, spec
):
    tables = generate_edge_case_tables()
    rng = random.Random(5)
    shuffled = {name: rng.sample(tables[name], len(tables[name])) for name in inputs}
    stream_deliveries(
        lake,
        tmp_path,
        job,
        [
            {name: rows[offset::2] for name, rows in shuffled.items()}
            for offset in range(2)
        ],
    )
    expected = run_sql(
        write_inputs(tmp_path / "whole", **tables), build_sql_definition(spec.name)
    )
    assert_same_rows(lake.keyed(spec).read(), expected)


def test_late_event_merges_two_sessions_across_midnight(lake, tmp_path):
    def build_batch(*timestamps):
        return {"raw_statistics": [raw_row("a", ts) for ts in timestamps]}

    hourly_timestamps = [january_timestamp(1, hour) for hour in range(22, 48)]
    batches = [
        build_batch(
            *hourly_timestamps, january_timestamp(3, 2), january_timestamp(3, 3, 31)
        ),
        build_batch(january_timestamp(3, 0, 30)),
    ]
    stream_deliveries(lake, tmp_path, sightings.stream_chart_sessions, batches)
    sessions_df = (
        lake.keyed(sightings.CHART_SESSIONS)
        .read()
        .select("session_start", "session_end", "sightings")
    )
    sessions = [
        (start.isoformat(), end.isoformat(), count)
        for start, end, count in records(sessions_df)
    ]
    assert sessions == [
        ("2024-01-01T22:00:00", "2024-01-03T02:00:00", 28),
        ("2024-01-03T03:31:00", "2024-01-03T03:31:00", 1),
    ]


def test_files_load_once_and_malformed_files_are_quarantined(
    lake, tmp_path, crash_once
):
    staging_dir = tmp_path / "staging area"
    # Synthetic input files; two are intentionally malformed.
    batches = [
        {
            "raw_statistics/a.json": b'{"items": [{"id": "a"}]}',
            "raw_statistics/empty.json": b"",
        },
        {"raw_statistics/b.csv": b"video_id\nb\nb\n", "raw_statistics/cut.json": b"{"},
        {
            f"raw_statistics_reference_data/{name}.json": b'{"items": [{"id": "10"}]}'
            for name in ("c", "_d", "_e=1")
        },
    ]
    for files in batches:
        for name, content in files.items():
            (staging_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (staging_dir / name).write_bytes(content)
        run_stream_with_restart(partial(loading.stream_to_raw, lake, str(staging_dir)))
    for _ in range(2):
        loading.sweep_staging(lake, str(staging_dir))
    loaded = records(lake.raw_statistics.read().select("video_id", "_source_file"))
    assert loaded == [
        ("a", "raw_statistics/a.json"),
        *[("b", "raw_statistics/b.csv")] * 2,
    ]
    assert records(lake.raw_categories.read().select("id")) == [("10",)] * 3
    quarantined = records(lake.quarantined_files.read().select("path"))
    assert quarantined == [("raw_statistics/cut.json",), ("raw_statistics/empty.json",)]


def test_batch_does_not_rewrite_unaffected_hourly_totals_partitions(lake, tmp_path):
    first_partition = Path(lake.keyed(sightings.HOURLY_TOTALS).path, "date=2024-01-01")
    snapshots = []
    for day in (1, 2):
        stream_deliveries(
            lake,
            tmp_path,
            sightings.stream_hourly_totals,
            [{"raw_statistics": [raw_row("a", january_timestamp(day))]}],
        )
        snapshots.append(read_files_recursively(first_partition))
    assert snapshots[0] and snapshots[0] == snapshots[1]


def test_batch_appends_only_new_or_updated_rows_to_state(lake, tmp_path):
    nine_am = january_timestamp(1, 9)
    ten_am = january_timestamp(1, 10)
    initial_rows = [raw_row("a", nine_am, views=5), raw_row("b", nine_am, views=7)]
    corrected_rows = [raw_row("a", nine_am, views=6), raw_row("b", nine_am, views=1)]
    state_dir = Path(lake.root, "state", "hourly_totals_sightings")
    snapshots = []
    for rows in (
        initial_rows,
        [*initial_rows, raw_row("a", ten_am, views=9)],
        corrected_rows,
    ):
        stream_deliveries(
            lake, tmp_path, sightings.stream_hourly_totals, [{"raw_statistics": rows}]
        )
        snapshots.append(read_files_recursively(state_dir).items())
    assert snapshots[0] < snapshots[1] < snapshots[2]
    state_rows = records(
        lake.spark.read.parquet(str(state_dir)).select("video_id", "seen", "views")
    )
    assert state_rows == [("a", 0, 6), ("a", 1, 5), ("a", 1, 9), ("b", 1, 7)]
    totals_df = (
        lake.keyed(sightings.HOURLY_TOTALS)
        .read()
        .select("videos", "sightings", "total_views")
    )
    assert records(totals_df) == [(1, 1, 9), (2, 2, 13)]


def test_replay_prunes_unused_columns(spark, tmp_path, monkeypatch):
    raw_df = InputTables(
        spark,
        write_inputs(tmp_path, raw_statistics=[raw_row("a", january_timestamp(1))]),
    ).raw_statistics()
    failing_df = raw_df.withColumn(
        "description", raise_error("made-up failure").cast("string")
    )
    monkeypatch.setattr(InputTables, "raw_statistics", lambda _: failing_df)
    assert queries.stream_hourly_totals(spark, str(tmp_path)).count() == 1


def test_quality_monitor_counts_retried_load_once(lake):
    raw_table = lake.raw_statistics
    for _ in range(2):
        raw_table.append(
            create_df(
                lake.spark, [raw_row(f"v{n}", january_timestamp(1)) for n in range(5)]
            ),
            "retried",
        )
        monitoring.stream_quality_monitor(
            lake, read_table_stream(lake.spark, raw_table.path, raw_table.spec.schema)
        ).awaitTermination()
    assert {
        row.row_count for row in lake.keyed(monitoring.QUALITY_WINDOWS).read().collect()
    } == {5}


def test_continuous_ingestion_detects_empty_and_overwritten_files(
    lake, tmp_path, monkeypatch
):
    reference_dir = tmp_path / "staging" / "raw_statistics_reference_data"
    reference_dir.mkdir(parents=True)
    (reference_dir / "empty.json").touch()
    titles, sleep_durations = iter(["Old", "New"]), []

    def write_next_title(seconds: float | None = None) -> None:
        sleep_durations.append(seconds)
        (reference_dir / "names.json").write_text(
            '{"items": [{"id": "10", "snippet": {"title": "%s"}}]}' % next(titles)
        )

    write_next_title()
    monkeypatch.setattr(loading, "time", SimpleNamespace(sleep=write_next_title))
    with pytest.raises(StopIteration):
        loading.run_staging_ingestion(lake, str(reference_dir.parent), "5 minutes")
    assert sleep_durations == [None, 300, 300]
    assert records(lake.raw_categories.read().select("title")) == [("New",), ("Old",)]
    assert records(lake.quarantined_files.read().select("error")) == [("empty file",)]


@pytest.mark.parametrize(
    "file_name", ["{}.parquet", "odd,[{}].parquet", "load={}/rows.parquet"]
)
def test_multi_file_replay_delivers_each_row_once_in_arrival_order(
    lake, tmp_path, file_name
):
    files = {
        file_name.format(9 - day): [raw_row(f"v{day}", january_timestamp(day))]
        for day in range(1, 8)
    }
    path = write_files(tmp_path, "raw_statistics", files)
    batches = []

    def start_query(stream_df):
        def collect_batch(batch_df, _):
            batches.append(records(batch_df.select("video_id", "title")))

        return start_foreach_batch_query(
            stream_df, collect_batch, lake.progress_path("notes"), None
        )

    replay(
        [InputTables(lake.spark, str(tmp_path)).raw_statistics()],
        "loaded_at",
        start_query,
        ["video_id"],
        paths=[path],
    )
    assert len(batches) == 3 and all(batches)
    assert [row for batch in batches for row in batch] == [
        (f"v{day}", None) for day in range(1, 8)
    ]

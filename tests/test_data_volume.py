"""Test the shuffle and I/O volume of jobs that process large text columns. All videos and texts are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, nullif, spark_partition_id

from tests.builders import (
    category_row,
    create_df,
    january_timestamp,
    raw_row,
    create_df_from_tuples,
    write_files,
    write_inputs,
)
from tests.volume import measured
from trendlake.operators import days, graph, sieve
from trendlake.operators.execution import limit_scan_partition_size
from trendlake.plans import ingestion, maintenance, refresh
from trendlake.schemas import DAY
from trendlake.sources import file_tasks, staging
from trendlake.sources.inputs import InputTables, RawLogs
from trendlake.sources.lakehouse import Lakehouse
from trendlake.streaming import queries as streams
from trendlake.streaming import warehouse
from trendlake.warehouse import curation

VIDEOS, TEXT_BYTES = 200, 4000
# Total size of all video descriptions, counting each once.
TOTAL_TEXT_BYTES = VIDEOS * TEXT_BYTES


def chart(timestamp, videos=range(VIDEOS), **overrides) -> list[dict]:
    descriptions = {
        f"v{index}": random.Random(index).randbytes(TEXT_BYTES // 2).hex()
        for index in videos
    }
    return [
        raw_row(video_id, timestamp, description=text, **overrides)
        for video_id, text in descriptions.items()
    ]


def test_raw_append_and_fact_merge_shuffle_text_once(lake):
    raw_df = create_df(
        lake.spark,
        [
            row
            for hour in range(4)
            for row in chart(january_timestamp(1, hour), views=hour)
        ],
    )
    with measured(lake.spark) as metrics:
        lake.raw_statistics.append(raw_df.coalesce(1))
        refresh.merge_fact(lake)
    assert 0.5 * TOTAL_TEXT_BYTES < metrics["shuffled"] < 1.6 * TOTAL_TEXT_BYTES
    assert lake.fact.read().groupBy("views").count().collect() == [(3, VIDEOS)]


def test_repartition_by_day_splits_skewed_day_and_colocates_video_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(days, "ROWS_PER_TASK", 100)
    rows = (
        chart(january_timestamp(1), range(10))
        + chart(january_timestamp(2))
        + chart(january_timestamp(2, 1))
        + chart(january_timestamp(3), range(10))
    )
    repartitioned_df = days.repartition_by_day(
        curation.valid_rows(create_df(spark, rows)), DAY, "video_id"
    )
    assignments = repartitioned_df.select(
        DAY, "video_id", spark_partition_id()
    ).collect()
    partition_ids = [partition_id for _, _, partition_id in assignments]
    assert len(assignments) == len(rows) and len(set(assignments)) == VIDEOS + 20
    assert (
        len(set(partition_ids)) == 5
        and max(map(partition_ids.count, partition_ids)) < 130
    )


def test_scan_partition_size_is_capped_only_inside_context_manager(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    for original_size, capped_size in (("1g", str(32 << 20)), ("4MB", "4MB")):
        session.conf.set(config_key, original_size)
        with limit_scan_partition_size(session):
            assert session.conf.get(config_key) == capped_size
        assert session.conf.get(config_key) == original_size


def test_late_batch_upsert_does_not_shuffle_existing_rows(lake):
    warehouse.upsert_fact(lake, create_df(lake.spark, chart(january_timestamp(1, 5))))
    late_rows = chart(january_timestamp(1, 4), [0, VIDEOS], views=1) + chart(
        january_timestamp(1, 6), [1], views=2
    )
    with measured(lake.spark) as metrics:
        warehouse.upsert_fact(lake, create_df(lake.spark, late_rows))
    assert metrics["shuffled"] < 0.2 * TOTAL_TEXT_BYTES
    assert dict(lake.fact.read().groupBy("views").count().collect()) == {
        100: VIDEOS - 1,
        1: 1,
        2: 1,
    }


def test_undersized_bloom_filter_preserves_rows_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MOST_WORDS", 4)
    df = spark.range(1000).select(nullif(col("id"), lit(0)).alias("id"))
    split_dfs = sieve.split_by_bloom_filter(
        df, df.where("id is null or id < 100"), ["id"]
    )
    candidate_keys, unmatched_keys = (
        [key for key, in split_df.collect()] for split_df in split_dfs
    )
    assert {None, *range(1, 100)} < set(candidate_keys) and unmatched_keys
    assert (
        len(candidate_keys + unmatched_keys)
        == len({*candidate_keys, *unmatched_keys})
        == 1000
    )


def write_three_load_inputs(data_dir) -> str:
    rows = [
        row
        for hour in range(3)
        for row in chart(january_timestamp(1, hour), range(hour, VIDEOS, 3))
    ]
    return write_inputs(data_dir, raw_statistics=rows)


def test_daily_mart_stream_does_not_reshuffle_earlier_batches(spark, tmp_path):
    with measured(spark) as metrics:
        mart_df = streams.stream_trending_analytics(
            spark, write_three_load_inputs(tmp_path)
        )
    assert metrics["shuffled"] < 2.2 * TOTAL_TEXT_BYTES
    assert mart_df.select("total_videos", "total_views").collect() == [
        (VIDEOS, 100 * VIDEOS)
    ]


def test_category_mart_stream_does_not_reshuffle_earlier_batches(spark, tmp_path):
    with measured(spark) as metrics:
        mart_df = streams.stream_category_analytics(
            spark, write_three_load_inputs(tmp_path)
        )
    assert metrics["shuffled"] < 2.2 * TOTAL_TEXT_BYTES
    assert mart_df.select("category_name", "total_videos").collect() == [
        ("Unknown", VIDEOS)
    ]


@pytest.fixture
def wide_lake(wide_spark, tmp_path) -> Lakehouse:
    return Lakehouse(wide_spark, str(tmp_path / "lake"))


def build_csv_export(videos) -> bytes:
    records = (
        f"{row['video_id']},{row['description']}\n"
        for row in chart(january_timestamp(1), videos)
    )
    return f"video_id,description\n{''.join(records)}".encode()


def packed(spark, contents):
    rows = [
        ("statistics", f"{index}.csv", january_timestamp(1), content)
        for index, content in enumerate(contents)
    ]
    return create_df_from_tuples(
        spark,
        rows,
        "dataset string, path string, modified_at timestamp, content binary, fault string",
    )


def test_load_files_does_not_shuffle_csv_records(wide_lake):
    files_df = packed(
        wide_lake.spark, [build_csv_export(range(VIDEOS)), b'video_id\n"never closed']
    )
    with measured(wide_lake.spark) as metrics:
        ingestion.load_files(wide_lake, files_df, lit(january_timestamp(2)))
    assert metrics["shuffled"] < 0.1 * TOTAL_TEXT_BYTES
    assert (
        wide_lake.raw_statistics.read().count(),
        wide_lake.quarantined_files.read().count(),
    ) == (VIDEOS, 1)


def test_backfill_shuffles_text_only_for_late_rows(wide_lake):
    rows = chart(january_timestamp(1, 5))
    refresh.merge_fact(wide_lake, create_df(wide_lake.spark, rows))
    raw_df = create_df(wide_lake.spark, rows + chart(january_timestamp(1, 4), [VIDEOS]))
    with measured(wide_lake.spark) as metrics:
        changes_df = maintenance.backfill_late_rows(wide_lake, raw_df)
    assert metrics["shuffled"] < 0.2 * TOTAL_TEXT_BYTES
    assert changes_df.select("video_id", "change_type").collect() == [
        (f"v{VIDEOS}", "insert")
    ]
    assert wide_lake.fact.read().count() == VIDEOS + 1


def test_file_io_uses_small_arrow_batches(spark, tmp_path, monkeypatch):
    def report_batch_sizes(store, batches):
        for batch in batches:
            yield pa.record_batch({"path": [str(batch.nbytes)]})

    files_df = spark.range(100).selectExpr(
        "string(id) as path", "binary(repeat('x', 200000)) as content"
    )
    monkeypatch.setattr(file_tasks, "write_files", report_batch_sizes)
    write_sizes = [
        int(size) for size, in staging.land_files(files_df, str(tmp_path)).collect()
    ]

    (tmp_path / "file").write_bytes(b"x" * 200_000)
    entry = {
        "path": "file",
        "wanted": True,
        "cut": False,
        "header": b"",
        "fault": "",
        "content": b"",
    }
    entries = [pa.RecordBatch.from_pylist([entry] * 100)]
    read_sizes = [
        batch.nbytes
        for batch in file_tasks.read_pieces(
            file_tasks.Store(tmp_path.as_uri(), {}), entries
        )
    ]
    for sizes in (write_sizes, read_sizes):
        assert sum(sizes) > 20_000_000 and max(sizes) < 2_000_000


def build_lake(lake, rows):
    raw_df = create_df(lake.spark, rows)
    refresh.rebuild_lakehouse(lake, RawLogs(raw_df, lake.raw_categories.read()))
    return raw_df


def test_rollback_shuffles_text_only_for_affected_keys(wide_lake):
    raw_df = build_lake(
        wide_lake,
        chart(january_timestamp(1, 5)) + chart(january_timestamp(1, 6), [0], views=7),
    )
    with measured(wide_lake.spark) as metrics:
        changes_df = maintenance.roll_back_loads(
            wide_lake, january_timestamp(1, 6), january_timestamp(1, 7), raw_df
        )
    assert metrics["shuffled"] < 0.3 * TOTAL_TEXT_BYTES
    assert changes_df.select("video_id", "old_views", "new_views").collect() == [
        ("v0", 7, 100)
    ]
    assert wide_lake.fact.read().groupBy("views").count().collect() == [(100, VIDEOS)]


def test_only_csv_exports_that_need_splitting_are_sent_to_python_workers(
    spark, monkeypatch
):
    def drop_all_rows(chunk_bytes, batches):
        return (batch.slice(0, 0) for batch in batches)

    files_df = packed(spark, [build_csv_export([0]), build_csv_export(range(10)), None])
    monkeypatch.setattr(file_tasks, "cut_contents", drop_all_rows)
    repartitioned_df = staging.repartition_packed_files(
        files_df, lit(True), piece_bytes=2 * TEXT_BYTES
    )
    assert sorted(row.path for row in repartitioned_df.collect()) == ["0.csv", "2.csv"]


def test_compaction_shuffles_text_once(lake):
    invalid_timestamp_rows = 2 * chart(
        january_timestamp(1), [0], _ingestion_timestamp="?"
    )
    raw_df = create_df(
        lake.spark,
        chart(january_timestamp(1))
        + chart(january_timestamp(1), loaded_at=january_timestamp(2))
        + invalid_timestamp_rows,
    ).coalesce(1)
    with measured(lake.spark) as metrics:
        report_df = maintenance.compact_raw_log(
            raw_df, lake.log(maintenance.COMPACTED_LOG)
        )
    assert metrics["shuffled"] < 1.5 * TOTAL_TEXT_BYTES
    assert report_df.select("rows_before", "rows_after").collect() == [
        (2 * VIDEOS + 2, VIDEOS + 1)
    ]


def test_merge_does_not_shuffle_unchanged_rows(wide_lake):
    refresh.merge_fact(
        wide_lake, create_df(wide_lake.spark, chart(january_timestamp(1, 5)))
    )
    with measured(wide_lake.spark) as metrics:
        refresh.merge_fact(
            wide_lake,
            create_df(wide_lake.spark, chart(january_timestamp(1, 6), [0], views=7)),
        )
    assert metrics["shuffled"] < 0.2 * TOTAL_TEXT_BYTES
    assert dict(wide_lake.fact.read().groupBy("views").count().collect()) == {
        100: VIDEOS - 1,
        7: 1,
    }


def test_page_rank_broadcast_limit_is_cumulative_across_iterations(spark, monkeypatch):
    edges = [(str(node), str((node + 1) % 10), 1) for node in range(10)]
    edges_df = create_df_from_tuples(spark, edges, "a string, b string, weight long")
    broadcast_calls = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_calls.append(df) or original_broadcast(df)
    )
    monkeypatch.setattr(graph, "BROADCAST_BYTES", 1000)
    for iterations, expected_broadcasts in ((3, 0), (1, 1)):
        assert [
            row.score for row in graph.page_rank(edges_df, iterations).collect()
        ] == pytest.approx([0.1] * 10)
        assert len(broadcast_calls) == expected_broadcasts


def test_raw_log_append_sorts_by_video_id_without_shuffle(lake):
    raw_df = create_df(
        lake.spark, chart(january_timestamp(1)) + chart(january_timestamp(1, 1))
    ).coalesce(1)
    with measured(lake.spark) as metrics:
        lake.raw_statistics.append(raw_df)
    assert (
        metrics["shuffled"] < 0.01 * TOTAL_TEXT_BYTES
        and metrics["written"] < 0.7 * TOTAL_TEXT_BYTES
    )
    video_ids = [row.video_id for row in lake.raw_statistics.read().collect()]
    assert len(video_ids) == 2 * VIDEOS and video_ids == sorted(video_ids)


def test_incremental_mart_update_does_not_shuffle_unchanged_rows(wide_lake):
    build_lake(wide_lake, chart(january_timestamp(1, 5)))
    with measured(wide_lake.spark) as metrics:
        maintenance.apply_new_rows(
            wide_lake,
            create_df(wide_lake.spark, chart(january_timestamp(1, 6), [0], views=107)),
        )
    assert metrics["shuffled"] < 0.3 * TOTAL_TEXT_BYTES
    totals_df = wide_lake.channel_mart.read().select("total_videos", "total_views")
    assert totals_df.collect() == [(VIDEOS, 100 * VIDEOS + 7)]


def write_daily_inputs(data_dir) -> str:
    """Write three daily loads, each with new videos and a new category name. Day 3 also corrects day 1."""
    daily_statistics = [
        chart(january_timestamp(1), [0]),
        chart(january_timestamp(2), range(1, 100)),
        chart(january_timestamp(3), range(100, VIDEOS)),
    ]
    daily_statistics[2] += chart(
        january_timestamp(3),
        [0],
        trending_date_raw=january_timestamp(1).isoformat(),
        views=7,
    )
    daily_categories = [
        [category_row("10", f"Name {day}", january_timestamp(day))] for day in (1, 2, 3)
    ]
    for table, batches in (
        ("raw_statistics", daily_statistics),
        ("raw_reference_data", daily_categories),
    ):
        write_files(
            data_dir,
            table,
            {f"{index}.parquet": rows for index, rows in enumerate(batches)},
        )
    return str(data_dir)


def test_daily_mart_stream_does_not_copy_multi_file_log(spark, tmp_path):
    with measured(spark) as metrics:
        mart_df = streams.stream_trending_analytics(spark, write_daily_inputs(tmp_path))
    assert 0.5 * TOTAL_TEXT_BYTES < metrics["written"] < 0.9 * TOTAL_TEXT_BYTES
    assert sorted(mart_df.select("total_videos", "total_views").collect()) == [
        (1, 7),
        (99, 9900),
        (100, 10000),
    ]


def test_category_mart_stream_does_not_copy_multi_file_logs(spark, tmp_path):
    with measured(spark) as metrics:
        mart_df = streams.stream_category_analytics(spark, write_daily_inputs(tmp_path))
    assert 0.5 * TOTAL_TEXT_BYTES < metrics["written"] < 0.9 * TOTAL_TEXT_BYTES
    totals = sorted(mart_df.select("category_name", "total_views").collect())
    assert totals == [("Name 3", 7), ("Name 3", 9900), ("Name 3", 10000)]


@pytest.fixture
def large_row_group(spark, tmp_path, monkeypatch) -> RawLogs:
    """Create a raw log that Spark reads in a single task, with four times the target row count of a sort task."""
    monkeypatch.setattr(days, "ROWS_PER_TASK", VIDEOS // 2)
    rows = (
        chart(january_timestamp(1))
        + chart(january_timestamp(1, 1), views=7)
        + [raw_row(None, january_timestamp(1))]
    )
    return InputTables(
        spark, write_inputs(tmp_path / "inputs", raw_statistics=rows)
    ).raw_logs()


def test_merge_sorts_large_row_group_across_multiple_tasks(lake, large_row_group):
    with measured(lake.spark) as metrics:
        refresh.merge_fact(lake, large_row_group.statistics)
    assert (
        metrics["most_rows"] < 1.5 * days.ROWS_PER_TASK
        and metrics["shuffled"] < 1.6 * TOTAL_TEXT_BYTES
    )
    assert lake.fact.read().groupBy("views").count().collect() == [(7, VIDEOS)]


def test_import_sorts_large_row_group_across_multiple_tasks(lake, large_row_group):
    with measured(lake.spark) as metrics:
        ingestion.import_raw_logs(lake, large_row_group)
    assert (
        metrics["most_rows"] < 1.5 * days.ROWS_PER_TASK
        and metrics["shuffled"] < 0.01 * TOTAL_TEXT_BYTES
    )
    stored_df = lake.raw_statistics.read()
    assert (
        stored_df.count() == 2 * VIDEOS + 1
        and large_row_group.statistics.exceptAll(stored_df).collect() == []
    )

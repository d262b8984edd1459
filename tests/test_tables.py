"""Tests for table storage, catalog registration and the scratch directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.builders import (
    read_files_recursively,
    create_df,
    january_timestamp,
    raw_row,
    create_df_from_tuples,
)
from tests.comparison import records
from trendlake.concurrency import run_concurrently
from trendlake.functions.times import epoch_micros
from trendlake.plans.drills import PartialWriteTable, SimulatedCrash
from trendlake.schemas import DATE, TEXT, record
from trendlake.sources import catalog, scratch
from trendlake.sources.storage import Location
from trendlake.sources.tables import TableSpec
from trendlake.warehouse.curation import curate_statistics

NOTES = TableSpec(
    "test", "notes", record(key=TEXT, day=DATE, note=TEXT), ("key",), day="day"
)


def notes(spark, *rows: tuple[str, int, str | None]):
    dated_rows = [(key, january_timestamp(day).date(), note) for key, day, note in rows]
    return create_df_from_tuples(spark, dated_rows, "key string, day date, note string")


def inject_failure(df):
    return df.withColumn("note", raise_error("made-up failure").cast("string"))


def content(table) -> dict[str, str | None]:
    return {key: note for key, _, note in records(table.read())}


@pytest.fixture
def table(lake):
    notes_table = lake.keyed(NOTES)
    notes_table.upsert(
        notes(lake.spark, ("a", 1, "old"), ("b", 2, "old"), ("c", 2, "old"))
    )
    return notes_table


def test_missing_table_reads_as_empty_and_is_not_created_by_empty_upsert(lake):
    missing_table = lake.keyed(NOTES)
    assert missing_table.upsert(notes(lake.spark)) == []
    assert not missing_table.exists()
    assert (
        missing_table.read().dtypes == notes(lake.spark).dtypes
        and missing_table.read().isEmpty()
    )


def test_upsert_rewrites_only_affected_partitions(table):
    first_partition_files = read_files_recursively(Path(table.path, "day=2024-01-01"))
    assert table.upsert(notes(table.spark, ("b", 2, None), ("d", 3, "new"))) == [
        "2024-01-02",
        "2024-01-03",
    ]
    assert content(table) == {"a": "old", "b": None, "c": "old", "d": "new"}
    assert (
        read_files_recursively(Path(table.path, "day=2024-01-01"))
        == first_partition_files
    )
    assert not [
        name
        for name in read_files_recursively(f"{table.path}.journal")
        if "parquet" in name
    ]


def test_empty_upsert_writes_nothing(table, lake):
    files_before = read_files_recursively(lake.root)
    table.upsert(notes(table.spark))
    assert read_files_recursively(lake.root) == files_before


def test_exchange_can_leave_partition_empty(table):
    table.exchange(
        notes(table.spark, ("a", 1, "old")), notes(table.spark, ("a", 5, "moved"))
    )
    assert table.read().count() == 3
    assert content(table) == {"a": "moved", "b": "old", "c": "old"}


def test_next_writer_completes_interrupted_commit(table):
    with pytest.raises(SimulatedCrash):
        PartialWriteTable(table.spark, NOTES, table.path).upsert(
            notes(table.spark, ("b", 2, "new"), ("d", 3, "new"))
        )
    assert content(table) == {"a": "old", "b": "old", "c": "old", "d": "new"}
    with pytest.raises(RuntimeError, match="half written"):
        table.rewrite(table.read())
    # Simulate the worst case: a crash after removing a partition but before moving in its replacement.
    notes(table.spark).drop("day").write.parquet(
        f"{table.path}/day=2024-01-02", mode="overwrite"
    )
    table.upsert(notes(table.spark, ("e", 4, "new")))
    assert content(table) == {
        "a": "old",
        "b": "new",
        "c": "old",
        "d": "new",
        "e": "new",
    }


def test_rewrite_failing_during_computation_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.rewrite(inject_failure(table.read()))
    table.recover()
    assert content(table) == {"a": "old", "b": "old", "c": "old"}


def test_failed_replace_preserves_rows_for_readers_and_next_upsert(table):
    with pytest.raises(PySparkException):
        table.replace(inject_failure(notes(table.spark, ("z", 9, "x"))))
    assert content(table) == {"a": "old", "b": "old", "c": "old"}
    table.upsert(notes(table.spark, ("d", 2, "new")))
    assert content(table) == {"a": "old", "b": "old", "c": "old", "d": "new"}


def test_commit_moves_staged_files_and_retains_superseded_files(table):
    partition_dir = Path(table.path, "day=2024-01-02")
    old_files = read_files_recursively(partition_dir)
    with table.changing(notes(table.spark, ("b", 2, "new")), ["2024-01-02"]) as change:
        staged_files = read_files_recursively(
            Path(f"{table.path}.journal", change.version, partition_dir.name)
        )
    assert staged_files and read_files_recursively(partition_dir) == staged_files
    assert (
        read_files_recursively(
            Path(f"{table.path}.superseded", change.version, partition_dir.name)
        )
        == old_files
    )


def test_truncated_intent_record_is_ignored(table):
    # Simulate a partially written intent record in the journal.
    Location(table.spark, f"{table.path}.journal/intent").write_text('{"version": "ab')
    table.upsert(notes(table.spark, ("a", 1, "new")))
    assert content(table) == {"a": "new", "b": "old", "c": "old"}


def test_retried_append_completes_partial_write_with_same_file_names(lake, monkeypatch):
    df = create_df(lake.spark, [raw_row("a", january_timestamp(day)) for day in (1, 2)])
    raw_table = lake.raw_statistics
    original_move_to = Location.move_to

    def move_and_crash(source, target):
        original_move_to(source, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", move_and_crash)
        raw_table.append(df, "first")
    first_attempt_files = read_files_recursively(raw_table.path)
    for _ in range(2):
        raw_table.append(df, "first")
    assert first_attempt_files.items() < read_files_recursively(raw_table.path).items()
    assert raw_table.read().count() == 2
    assert raw_table.reading() == (2, epoch_micros(january_timestamp(2)))


def test_tables_copied_without_journals_report_row_count_and_latest_timestamp(
    lake, tmp_path
):
    df = create_df(lake.spark, [raw_row("a", january_timestamp(day)) for day in (1, 2)])
    lake.raw_statistics.append(df)
    lake.fact.upsert(curate_statistics(df))
    for table in (lake.raw_statistics, lake.fact):
        copied_table = type(table)(
            lake.spark,
            table.spec,
            str(shutil.copytree(table.path, tmp_path / table.spec.name)),
        )
        assert (
            copied_table.reading()
            == table.reading()
            == (2, epoch_micros(january_timestamp(2)))
        )


def test_partially_created_table_is_treated_as_missing(lake):
    new_table = lake.keyed(TableSpec("test", "flat", NOTES.schema, NOTES.keys))
    with pytest.raises(PySparkException):
        new_table.replace(inject_failure(notes(lake.spark, ("a", 1, "x"))))
    assert not new_table.exists()
    new_table.upsert(notes(lake.spark, ("b", 1, "new")))
    assert content(new_table) == {"b": "new"}


def test_replace_drops_partitions_without_new_rows(table):
    table.replace(notes(table.spark, ("z", 9, "only")))
    assert content(table) == {"z": "only"}


def test_reregistering_tables_discovers_new_partitions(lake):
    for day in (1, 2):
        rows = [
            raw_row("a", january_timestamp(day)),
            raw_row("b", january_timestamp(day), _ingestion_timestamp="?"),
        ]
        lake.raw_statistics.append(create_df(lake.spark, rows))
        catalog.register_tables(lake.root, lake.layered())
        counts = {
            row.table_name: row.row_count
            for row in catalog.table_row_counts(lake.layered()).collect()
        }
        assert counts.pop("raw_statistics") == 2 * day
        assert list(counts.values()) == [0] * 6


def test_name_conflict_does_not_drop_managed_table(lake, table):
    lake.spark.sql("CREATE DATABASE test")
    lake.spark.range(3).write.saveAsTable("test.notes")
    with pytest.raises(ValueError, match="test.notes"):
        catalog.register_tables(lake.root, [table])
    assert lake.spark.table("test.notes").count() == 3


def test_scratch_uses_configured_directory_and_cleans_up_on_exit(spark, tmp_path):
    scratch.shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    with scratch.materialized(session.range(5)) as df:
        assert df.count() == 5 and read_files_recursively(tmp_path)
    assert not read_files_recursively(tmp_path)


def test_materialize_result_deletes_intermediate_tables_and_keeps_result(spark):
    captured = []

    def compute():
        captured.extend(
            run_concurrently(spark, lambda: scratch.materialize(spark.range(5)))
        )
        captured.append(captured[0].inputFiles())
        return captured[0].where("id > 1")

    assert scratch.materialize_result(spark, compute).count() == 3
    assert captured[1] and not any(
        Location(spark, path).exists() for path in captured[1]
    )


def test_cluster_does_not_fall_back_to_local_scratch_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

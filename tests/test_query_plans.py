"""Tests for physical plan properties that determine query cost at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import create_df, january_timestamp, raw_row
from trendlake.functions.times import instant_literal, utc_date
from trendlake.ingest import files
from trendlake.plans import refresh
from trendlake.registry import named_queries
from trendlake.sources.inputs import InputTables


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return lambda name: final_plan(
        named_queries()[name](session, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("chart_turnover", ["views", "title", "_source_file"]),
        ("daily_views_trend", ["title", "tags", "description"]),
        ("top_categories", ["tags", "description"]),
        ("top_tags", ["description"]),
        ("chart_positions", ["snippet", "statistics"]),
        ("ingest_run_summary", ["snippet", "statistics"]),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan_of(name)))
    assert read_schemas and not [
        column for column in unread if re.search(rf"\b{column}:", read_schemas)
    ]


@pytest.mark.parametrize(
    "name", ["hourly_view_velocity", "counter_faults", "check_freshness", "kpi_matrix"]
)
def test_raw_statistics_is_scanned_once(plan_of, name):
    assert plan_of(name).count("raw_statistics.parquet") == 1


def test_rows_are_reduced_before_shuffle(plan_of):
    plan = plan_of("top_channels")
    assert "partial_max" in plan.rpartition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "TakeOrderedAndProject" in plan


def test_dimension_is_broadcast_only_below_size_threshold(
    plan_of, wide_spark, data_root
):
    assert "BroadcastHashJoin" in plan_of("top_categories")
    assert "Broadcast" not in final_plan(
        named_queries()["top_categories"](wide_spark, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    "name",
    ["executive_kpis", "check_daily_row_counts", "ingestion_gaps", "related_videos"],
)
def test_no_cross_join(plan_of, name):
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan_of(name))


def test_files_are_parsed_once_in_jvm_without_shuffle(spark, data_root):
    staged_df = InputTables(spark, str(data_root / "sf0.001")).statistics_files()
    plan = final_plan(
        files.parse_files(staged_df, instant_literal(january_timestamp(1)))
    )
    assert plan.count("from_json(") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_merge_uses_partition_pruning(lake):
    lake.raw_statistics.append(
        create_df(
            lake.spark,
            [raw_row("a", january_timestamp(day, 12)) for day in range(1, 6)],
        )
    )
    refresh.merge_fact(lake)
    recent_df = lake.raw_statistics.read_since(
        utc_date(refresh.get_high_water_mark(lake))
    )
    assert re.search(
        r"PartitionFilters: \[.*ingestion_date#\d+ >= 2024-01-05", final_plan(recent_df)
    )
    assert re.search(
        r"PartitionFilters: \[.*2024-01-02",
        final_plan(lake.fact.read(["2024-01-02", "2024-01-04"])),
    )

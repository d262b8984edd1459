"""Boundary and edge case tests for data quality checks and rules."""

import pytest
from pyspark.sql.functions import col, when

from tests.builders import create_df, january_timestamp, raw_row, create_df_from_tuples
from tests.comparison import records
from trendlake import schemas
from trendlake.quality import audits, checks, rules
from trendlake.quality.rules import Rule
from trendlake.quality.suite import quality_report


@pytest.mark.parametrize(
    ("rows", "nulls", "passed"), [(20, 1, True), (20, 2, False), (0, 0, True)]
)
def test_null_percentage_allows_up_to_five_percent(spark, rows, nulls, passed):
    df = spark.range(rows).select(when(col("id") >= nulls, "x").alias("title"))
    assert (
        checks.check_null_percentage(df, ["title"]).first().threshold_passed == passed
    )
    assert records(checks.check_not_null(df, ["title"])) == [
        ("title", nulls, nulls == 0)
    ]


@pytest.mark.parametrize(
    ("rows", "passed"), [(9, False), (10, True), (12, True), (13, False)]
)
def test_row_count_bounds_are_inclusive(spark, rows, passed):
    assert records(checks.check_row_count(spark.range(rows), max_value=12)) == [
        (rows, passed)
    ]


def test_value_range_accepts_boundary_values_and_nulls(spark):
    df = create_df_from_tuples(
        spark,
        [(-1,), (0,), (checks.MAX_VIEWS,), (checks.MAX_VIEWS + 1,), (None,)],
        "views long",
    )
    result_df = checks.check_value_range(df, {"views": (0, checks.MAX_VIEWS)})
    assert records(result_df) == [
        ("views", checks.MAX_VIEWS + 1, "above"),
        ("views", -1, "below"),
    ]


def test_freshness_warn_and_error_thresholds(spark):
    age_hours = {"future": -1, "fresh": 24, "stale": 25, "older": 48, "dead": 49}
    rows = [
        (name, january_timestamp(9, -hours).isoformat())
        for name, hours in age_hours.items()
    ] + [("junk", "soon")]
    result_df = checks.check_freshness(
        create_df_from_tuples(spark, rows, "feed string, at string"),
        "at",
        january_timestamp(9),
        by="feed",
    )
    assert dict(records(result_df.select("feed", "status"))) == {
        "ALL": "pass",
        "future": "pass",
        "fresh": "pass",
        "stale": "warn",
        "older": "warn",
        "dead": "error",
        "junk": "error",
    }


def test_unreadable_table_does_not_block_rules_on_other_tables(spark, tmp_path):
    # Synthetic corrupt file: it has a Parquet extension but invalid content.
    (tmp_path / "broken.parquet").write_bytes(b"not a table")
    tables = {
        "good": spark.range(3),
        "broken": spark.read.schema("id long").parquet(str(tmp_path)),
    }
    suite = [Rule(name, name, "id", "not_null") for name in tables]
    result_df = rules.evaluate_rules(spark, tables, suite).select(
        "rule_name", "status", "observed", "run_passed"
    )
    assert records(result_df) == [
        ("broken", "error", None, False),
        ("good", "pass", 0.0, False),
    ]


def test_run_passes_when_all_rules_pass(spark):
    df = spark.range(3).toDF("odd.name")
    result_df = rules.evaluate_rules(
        spark, {"t": df}, [Rule("small", "t", "odd.name", "value_range", 0, 2)]
    )
    assert records(result_df.select("status", "run_passed")) == [("pass", True)]


def test_standard_rules_fail_on_missing_tables(spark):
    assert (
        records(
            quality_report(spark, {}, january_timestamp(1)).select("observed", "passed")
        )
        == [(None, False)] * 18
    )


def test_large_rule_suite_is_fully_evaluated(spark):
    suite = [
        Rule(f"{n:05}", "t", "id", "value_range", -5, n % 600)._asdict()
        for n in range(10_001)
    ]
    custom_rules = rules.read_rules(create_df(spark, suite, schemas.QUALITY_RULES))
    result_df = rules.evaluate_rules(spark, {"t": spark.range(600)}, custom_rules)
    assert records(result_df.select("rule_name", "observed")) == [
        (f"{n:05}", 599 - n % 600) for n in range(10_001)
    ]


def test_rejected_rows_keep_original_values_and_report_first_reason(spark):
    rows = [
        raw_row(
            None,
            january_timestamp(1),
            views=1,
            _ingestion_timestamp="1970-01-01T00:00:00Z",
        ),
        raw_row("", january_timestamp(1), views=2, source="other"),
        raw_row("a", january_timestamp(1), views=3, source="other", region=" US "),
        raw_row("a", january_timestamp(1), views=4, trending_date_raw="24.1.1"),
        raw_row("a", january_timestamp(1), views=5),
    ]
    assert records(
        audits.rejected_rows(create_df(spark, rows)).select("views", "region", "reason")
    ) == [
        (1, "us", "bad_ingestion_time"),
        (2, "us", "no_video_id"),
        (3, " US ", "unknown_source"),
        (4, "us", "bad_trending_date"),
    ]

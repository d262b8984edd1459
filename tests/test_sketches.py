"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest

from tests.builders import generate_edge_case_tables, write_inputs
from tests.comparison import records, run_sql
from trendlake.analytics import queries, sketches
from trendlake.sql_definitions import build_sql_definition


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_inputs(
        tmp_path_factory.mktemp("tables"),
        **(generate_edge_case_tables() if request.param == "awkward" else {}),
    )


@pytest.fixture(scope="module")
def fact(data_dir) -> list[dict]:
    return run_sql(data_dir, build_sql_definition("tagged_statistics")).to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data_dir, fact):
    groups = defaultdict(list)
    for row in fact:
        day = row["trending_date_parsed"]
        for key in product(
            (row["region"], "ALL"), (str(day - timedelta(days=day.weekday())), "ALL")
        ):
            groups[key].append(row)
    actual = records(queries.approx_distinct_reach(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for region, week, _, *estimates in actual:
        exact_counts = [
            len({row[column] for row in groups[region, week]} - {None})
            for column in ("video_id", "channel_title")
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def assert_near_rank(estimates, values) -> None:
    sorted_values = sorted(values)
    for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
        min_rank = math.floor((quantile - 0.005) * len(sorted_values))
        max_rank = math.ceil((quantile + 0.005) * len(sorted_values))
        assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


def test_percentiles_are_input_values_within_rank_tolerance(spark, data_dir, fact):
    groups = defaultdict(list)
    for row in fact:
        if row["category_id"] is not None:
            groups[row["region"], row["category_id"]].append(row["views"])
    actual = records(queries.approx_view_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(views)) for key, views in groups.items()
    )
    for region, category, _, *estimates in actual:
        assert_near_rank(estimates, groups[region, category])


def test_percentiles_for_group_far_exceeding_sketch_size(spark):
    views = range(2**60, 2**60 + 900_000, 3)
    df = spark.range(views.start, views.stop, views.step).selectExpr(
        "id AS views", "'us' region", "'1' category_id"
    )
    ((_, _, _, *estimates),) = records(sketches.estimate_view_percentiles(df))
    assert_near_rank(estimates, views)


def test_reports_all_frequent_tags_and_excludes_rare_tags(spark, data_dir, fact):
    counts = Counter(tag for row in fact for tag in row["tag_set"])
    total = counts.total()
    actual = records(queries.approx_frequent_tags(spark, data_dir))
    assert {tag for tag, count in counts.items() if count >= total / 2000} <= {
        tag for tag, _, _ in actual
    }
    for tag, estimate, reported_total in actual:
        assert reported_total == total
        assert abs(estimate - counts[tag]) <= total / 4000 <= counts[tag]

"""Tests for report measures with slicer filters and grouping dimensions."""

from datetime import date

import pytest
from pytest import approx

from tests.builders import create_df_from_tuples
from tests.comparison import records
from trendlake.reports import measures, pages
from trendlake.reports.measures import Slicers
from trendlake.warehouse.marts import Marts

SUNDAY, MONDAY, WEDNESDAY = (date(2024, 1, day) for day in (7, 8, 10))


@pytest.fixture(scope="module")
def marts(spark) -> Marts:
    trending_rows = [
        ("us", SUNDAY, 9, 100, 0.1),
        ("us", MONDAY, 1, 150, 0.3),
        ("us", WEDNESDAY, 1, 50, 0.2),
        ("kr", MONDAY, 1, 0, 0.1 + 0.2),
        ("gb", MONDAY, 1, 70, 0.9),
    ]
    base_schema = (
        "region string, trending_date_parsed date, total_videos long, total_views long"
    )
    return Marts(
        trending=create_df_from_tuples(
            spark, trending_rows, f"{base_schema}, avg_engagement_rate double"
        ),
        channel=create_df_from_tuples(
            spark,
            [("Alpha", "us", 4)],
            "channel_title string, region string, total_videos long",
        ),
    )


def test_measure_groups_by_week_with_region_slicer(marts):
    result_df = measures.total_trending_views(marts, ["week"], Slicers(["us", "kr"]))
    assert records(result_df) == [("2024-01-01", 100), ("2024-01-08", 200)]


def test_averages_are_not_weighted_by_video_count(marts):
    assert records(measures.average_engagement_rate(marts, where=Slicers(["us"]))) == [
        (approx(0.2),)
    ]


def test_cross_mart_measure_applies_date_slicer_only_to_marts_with_date_column(marts):
    result_df = measures.channel_views_per_video(
        marts, ["region"], Slicers(first_day=MONDAY)
    )
    assert records(result_df) == [("gb", 0.0), ("kr", 0.0), ("us", 50.0)]


def test_empty_region_slicer_matches_no_rows(marts):
    assert records(measures.total_regions_analyzed(marts, where=Slicers([]))) == [(0,)]


def test_day_comparison_uses_unfiltered_data_and_does_not_span_date_gaps(marts):
    result_df = pages.region_day_comparison(
        marts, Slicers(["us", "kr"], first_day=MONDAY)
    )
    assert records(result_df) == [
        ("kr", MONDAY, 0, None, None, 2),
        ("us", MONDAY, 150, 100, 0.5, 2),
        ("us", WEDNESDAY, 50, None, None, 1),
    ]

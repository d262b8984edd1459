"""Named report queries. Each takes a Spark session and the path of a lakehouse or input table directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendlake.reports import measures, pages
from trendlake.reports.measures import NO_SLICERS, Slicers
from trendlake.sources.scratch import cut_lineage
from trendlake.warehouse.access import open_tables
from trendlake.warehouse.marts import Marts

DEFAULT_SLICERS = Slicers(("us", "in", "kr", "mx"), date(2024, 1, 15), date(2024, 2, 4))


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 channels per region for the dashboard, capped at 50 rows in total."""
    top_channels_df = open_tables(spark, data_dir).channel_ranking(
        top=pages.TOP_CHANNELS_PER_REGION
    )
    return pages.top_channels(Marts(channel=top_channels_df))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (category, region, day) rows by views for the dashboard."""
    return pages.top_categories(
        Marts(category=open_tables(spark, data_dir).category_mart())
    )


def trending_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent (region, day) rows for the dashboard."""
    trending_df = open_tables(spark, data_dir).trending_mart(
        "total_views", "avg_engagement_rate"
    )
    return pages.trending_summary(Marts(trending_df))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all overall KPIs in a single row for the executive page."""
    _, marts = open_tables(spark, data_dir).fact_and_marts()
    return pages.executive_kpis(marts)


def region_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, engagement, and channel and category counts per region for the executive page."""
    _, marts = open_tables(spark, data_dir).fact_and_marts()
    return pages.region_overview(marts)


def daily_views_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views across all regions with day-over-day growth for the executive page."""
    return pages.daily_views_trend(
        Marts(open_tables(spark, data_dir).trending_mart("total_views"))
    )


def views_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views and day-over-day growth per region."""
    trending_df = open_tables(spark, data_dir).trending_mart("total_views")
    return measures.views_day_over_day(Marts(trending_df), ["region"])


def region_engagement_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by average engagement rate, per week and overall."""
    trending_df = open_tables(spark, data_dir).trending_mart("avg_engagement_rate")
    return measures.region_engagement_rank(
        Marts(trending_df), ["week"], subtotals=["week"]
    )


def kpi_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily measures by region and week, with subtotals and a grand total."""
    return pages.kpi_matrix(Marts(open_tables(spark, data_dir).trending_mart()))


def sliced_report_measures(
    spark: SparkSession, data_dir: str, slicers: Slicers = DEFAULT_SLICERS
) -> DataFrame:
    """Return growth and engagement rank for the regions and dates selected by ``slicers``."""
    trending_df = open_tables(spark, data_dir).trending_mart(
        "total_views", "avg_engagement_rate"
    )
    return pages.region_day_comparison(Marts(cut_lineage(trending_df)), slicers)


def category_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's views, videos and average view share, per region and overall, for the category page."""
    return pages.category_share_report(
        Marts(category=open_tables(spark, data_dir).category_mart())
    )


def top_performing_category(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the most viewed category, per region and overall, for the category page."""
    return pages.top_performing_category(
        Marts(category=open_tables(spark, data_dir).category_mart()), slicers
    )


def channel_leaderboard(
    spark: SparkSession, data_dir: str, region: str | None = "us"
) -> DataFrame:
    """Return the creator page's full channel ranking for ``region``, or for every region if it is ``None``."""
    regions = None if region is None else [region]
    channels_df = open_tables(spark, data_dir).channel_ranking(regions)
    return pages.channel_leaderboard(Marts(channel=channels_df), Slicers(regions))


def top_channel_in_region(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each region's top channel for the creator page, plus an ``ALL`` row for the card's default view."""
    top_channels_df = open_tables(spark, data_dir).channel_ranking(
        slicers.regions, top=1
    )
    return pages.top_channel_in_region(Marts(channel=top_channels_df), slicers)

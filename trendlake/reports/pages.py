"""Datasets for the dashboard and the executive, category and creator report pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from trendlake.reports import measures
from trendlake.reports.measures import NO_SLICERS, Slicers, evaluate
from trendlake.schemas import DAY
from trendlake.warehouse.marts import Marts

TOP_CHANNELS_PER_REGION = 10

_DAILY_MEASURES = (
    measures.total_trending_views,
    measures.total_likes,
    measures.total_comments,
    measures.total_videos_tracked,
    measures.average_engagement_rate,
    measures.average_like_ratio,
)


def top_channels(
    marts: Marts,
    where: Slicers = NO_SLICERS,
    per_region: int = TOP_CHANNELS_PER_REGION,
    limit: int = 50,
) -> DataFrame:
    """Return the top channels per region, ordered by region and rank and capped at ``limit`` rows in total."""
    top_channels_df = where.apply(marts.channel).where(
        col("rank_in_region") <= per_region
    )
    limited_df = top_channels_df.orderBy("region", "rank_in_region").limit(limit)
    return limited_df.select(
        "channel_title",
        "region",
        "total_views",
        "avg_engagement_rate",
        "rank_in_region",
    )


def top_categories(
    marts: Marts, where: Slicers = NO_SLICERS, limit: int = 20
) -> DataFrame:
    """Return the top category mart rows by views. The mart has a daily grain, so a category can repeat."""
    top_df = (
        where.apply(marts.category)
        .orderBy(desc("total_views"), "region", DAY, "category_id")
        .limit(limit)
    )
    return top_df.select("category_name", "region", "total_views", "view_share_pct")


def trending_summary(
    marts: Marts, where: Slicers = NO_SLICERS, limit: int = 20
) -> DataFrame:
    """Return the latest rows of the daily trending mart."""
    latest_df = where.apply(marts.trending).orderBy(desc(DAY), "region").limit(limit)
    return latest_df.select(
        "region", DAY, "total_videos", "total_views", "avg_engagement_rate"
    )


def executive_kpis(marts: Marts, where: Slicers = NO_SLICERS) -> DataFrame:
    """Return all overall KPIs in a single row for the header cards."""
    kpi_measures = (
        *_DAILY_MEASURES,
        measures.total_active_channels,
        measures.total_active_categories,
        measures.total_regions_analyzed,
        measures.channel_views_per_video,
        measures.engagement_intensity_index,
    )
    return evaluate(marts, kpi_measures, where=where)


def region_overview(marts: Marts, where: Slicers = NO_SLICERS) -> DataFrame:
    """Return volume, engagement and distinct channel and category counts per region for the map visual."""
    region_measures = (
        measures.total_trending_views,
        measures.total_videos_tracked,
        measures.average_engagement_rate,
        measures.total_active_channels,
        measures.total_active_categories,
        measures.channel_views_per_video,
    )
    return evaluate(marts, region_measures, ["region"], where)


def daily_views_trend(marts: Marts, where: Slicers = NO_SLICERS) -> DataFrame:
    """Return daily views and day-over-day growth across the selected regions for the trend line."""
    return measures.views_day_over_day(marts, where=where)


def kpi_matrix(marts: Marts, where: Slicers = NO_SLICERS) -> DataFrame:
    """Aggregate the daily measures by region and week. Subtotals use region-day rows, not the aggregated cells."""
    dimensions = ["region", "week"]
    kpi_measures = (
        *_DAILY_MEASURES,
        measures.engagement_intensity_index,
        measures.total_regions_analyzed,
    )
    return evaluate(marts, kpi_measures, dimensions, where, subtotals=dimensions)


def region_day_comparison(marts: Marts, where: Slicers = NO_SLICERS) -> DataFrame:
    """Return growth and engagement rank per region and day. Slicers filter rows without changing their values."""
    growth_df = measures.views_day_over_day(marts, ["region"], where)
    ranks_df = measures.region_engagement_rank(marts, [DAY], where)
    return growth_df.join(
        ranks_df.select("region", DAY, "engagement_rank"), ["region", DAY]
    )


def category_share_report(marts: Marts, where: Slicers = NO_SLICERS) -> DataFrame:
    """Return views, video count and average daily view share by category name, per region and overall."""
    category_measures = (
        measures.category_views,
        measures.category_videos,
        measures.category_view_share,
    )
    return evaluate(
        marts,
        category_measures,
        ["region", "category_name"],
        where,
        subtotals=["region"],
    )


def top_performing_category(marts: Marts, where: Slicers = NO_SLICERS) -> DataFrame:
    """Return card data for the most viewed category, per selected region and across all selected regions."""
    return measures.top_performing_category(
        marts, ["region"], where, subtotals=["region"]
    )


def top_channel_in_region(marts: Marts, where: Slicers = NO_SLICERS) -> DataFrame:
    """Return card data for the top-ranked channel, per selected region and across all selected regions."""
    return measures.top_channel_in_region(
        marts, ["region"], where, subtotals=["region"]
    )


def channel_leaderboard(marts: Marts, where: Slicers = NO_SLICERS) -> DataFrame:
    """Return all channels in the selected regions with their ranks for the leaderboard grid."""
    channels_df = where.apply(marts.channel)
    return channels_df.select(
        "channel_title",
        "region",
        "rank_in_region",
        "total_views",
        "avg_engagement_rate",
    )

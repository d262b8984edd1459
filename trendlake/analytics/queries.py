"""Named analytical queries. Each takes a SparkSession and the path of a lakehouse or input table directory."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.analytics import (
    categories,
    channels,
    charts,
    regions,
    sketches,
    tags,
    videos,
)
from trendlake.analytics.tags import TAG_INPUT_COLUMNS
from trendlake.schemas import TIMESTAMP, LONG, TEXT, record
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.tables import TableSpec
from trendlake.warehouse import curation, marts
from trendlake.warehouse.access import open_tables

CATEGORY_NAME_HISTORY = TableSpec(
    "curated",
    "category_name_history",
    record(
        id=TEXT,
        region=TEXT,
        version_no=LONG,
        category_name=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
)


def chart_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each video's chart positions from the item order in the API responses."""
    return charts.chart_positions(open_tables(spark, data_dir).trending_pulls())


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List streaks of consecutive trending days per video and region, with the gaps between them."""
    return charts.find_trending_streaks(open_tables(spark, data_dir).fact("views"))


def daily_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 10 videos by views per region and day, with day-over-day rank changes."""
    return charts.rank_daily_top_videos(
        open_tables(spark, data_dir).shared_fact("views", "title")
    )


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day chart turnover per region."""
    return charts.chart_turnover(open_tables(spark, data_dir).fact())


def trending_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention curves for weekly cohorts of new chart entries."""
    return charts.compute_trending_retention(open_tables(spark, data_dir).fact())


def video_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each video's trending history in one row."""
    fact = open_tables(spark, data_dir).fact(
        "views", "title", "channel_title", "category_id"
    )
    return videos.summarize_video_lifecycle(fact)


def video_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each video's title while it was trending."""
    return videos.build_title_history(
        curation.build_snapshots(open_tables(spark, data_dir).raw_statistics(), "title")
    )


def hourly_view_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's views gained per hour between consecutive snapshots."""
    return videos.compute_view_velocity(
        curation.build_snapshots(open_tables(spark, data_dir).raw_statistics(), "views")
    )


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from publication to first chart appearance, by region and category."""
    tables = open_tables(spark, data_dir)
    return videos.compute_time_to_trend(
        tables.fact("category_id", "publish_time"), tables.dimension()
    )


def publish_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare video performance by weekday and hour of publication."""
    return videos.compute_publish_slot_performance(
        open_tables(spark, data_dir).fact("views", "publish_time")
    )


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with unusually high engagement for their region and category."""
    fact = open_tables(spark, data_dir).shared_fact(
        "views", "category_id", "engagement_rate"
    )
    return videos.find_engagement_outliers(fact)


def region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trending video overlap and lead/lag between pairs of regions."""
    return regions.compute_region_overlap(open_tables(spark, data_dir).fact())


def rolling_region_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day views, engagement and distinct video and channel counts per region."""
    fact = open_tables(spark, data_dir).shared_fact(
        "views", "channel_title", "likes", "comment_count"
    )
    return regions.compute_rolling_trends(fact)


def channel_net_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels globally, counting each video's views only once."""
    return channels.net_views(
        open_tables(spark, data_dir).fact("views", "channel_title")
    )


def channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of views across channels in each region."""
    fact = open_tables(spark, data_dir).fact("views", "channel_title")
    return channels.compute_concentration(marts.channel_views(fact))


def channel_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all titles of a renamed channel to a single key."""
    return channels.resolve_identities(
        curation.valid_rows(open_tables(spark, data_dir).raw_statistics())
    )


def category_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of category names and return the stored table."""
    history = Lakehouse.temporary(spark).table(CATEGORY_NAME_HISTORY)
    history.replace(
        categories.build_name_history(open_tables(spark, data_dir).raw_categories())
    )
    return history.read()


def category_views_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views by point-in-time category name instead of the current name."""
    tables = open_tables(spark, data_dir)
    fact = tables.fact(curation.INGESTED_AT_COLUMN, "views", "category_id")
    return categories.compute_views_as_of(
        fact, categories.build_name_history(tables.raw_categories())
    )


def category_share_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week changes in each category's share of views."""
    return categories.compute_share_shifts(open_tables(spark, data_dir).category_mart())


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 tags by video count in each region."""
    return tags.top_tags(open_tables(spark, data_dir).fact("views", *TAG_INPUT_COLUMNS))


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 10 fastest-growing tags in each week."""
    return tags.find_rising_tags(open_tables(spark, data_dir).fact(*TAG_INPUT_COLUMNS))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring tag pairs and compute their lift."""
    return tags.find_tag_pairs(open_tables(spark, data_dir).fact(*TAG_INPUT_COLUMNS))


def tag_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tags by weighted PageRank on the tag co-occurrence graph."""
    return tags.compute_tag_pagerank(tag_pairs(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags into topic communities using label propagation."""
    return tags.detect_tag_communities(tag_pairs(spark, data_dir))


def related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video pairs whose tag sets have a Jaccard similarity of at least 0.5."""
    return tags.related_videos(open_tables(spark, data_dir).fact(*TAG_INPUT_COLUMNS))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct videos and channels by region and week, with subtotals that do not double count."""
    return sketches.estimate_distinct_reach(
        open_tables(spark, data_dir).fact("channel_title")
    )


def approx_view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of views per region and category."""
    return sketches.estimate_view_percentiles(
        open_tables(spark, data_dir).fact("views", "category_id")
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counts of the most frequent tags without counting the long tail."""
    return sketches.estimate_frequent_tags(
        open_tables(spark, data_dir).fact(*TAG_INPUT_COLUMNS)
    )

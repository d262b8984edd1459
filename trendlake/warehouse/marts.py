"""Aggregations for the daily trending, category and channel marts.

The fact table has one row per video, region and day. Within a region and day, the row count therefore equals
the number of distinct videos, and no distinct aggregate is needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    sort_array,
)

from trendlake import schemas
from trendlake.functions.numbers import percent
from trendlake.operators.ranking import top_per_group, with_rank
from trendlake.schemas import DAY, UNKNOWN_CATEGORY

CHANNEL_KEY = ("channel_title", "region")

# Maps each daily measure to its aggregate function and source column in the fact table.
DAILY_MEASURES = {
    "total_views": (F.sum, "views"),
    "total_likes": (F.sum, "likes"),
    "total_comments": (F.sum, "comment_count"),
    "avg_engagement_rate": (avg, "engagement_rate"),
    "avg_like_ratio": (avg, "like_ratio"),
}
# Non-key fact columns required to build the three marts.
MART_INPUT_COLUMNS = (
    "channel_title",
    "category_id",
    *(column for _, column in DAILY_MEASURES.values()),
)


class Marts(NamedTuple):
    """Input marts for reports. A report requires only the marts that its measures read."""

    trending: DataFrame | None = None
    category: DataFrame | None = None
    channel: DataFrame | None = None


def trending_analytics(
    fact: DataFrame, measures: Sequence[str] = tuple(DAILY_MEASURES)
) -> DataFrame:
    """Compute the video count, metric totals and average ratios per region and day."""
    aggregates = [
        agg_func(column).alias(name)
        for name, (agg_func, column) in DAILY_MEASURES.items()
        if name in measures
    ]
    return fact.groupBy("region", DAY).agg(
        count("*").alias("total_videos"), *aggregates
    )


def with_category_name(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Look up ``category_name`` by category ID and region, defaulting to ``Unknown``.

    No broadcast hint is used: Spark broadcasts the dimension when its size statistics show it is small enough.
    """
    lookup_df = dimension.select(
        col("id").alias("category_id"), "region", "category_name"
    )
    name = coalesce("category_name", lit(UNKNOWN_CATEGORY))
    return df.join(lookup_df, ["category_id", "region"], "left").select(
        *df.columns, name.alias("category_name")
    )


def with_view_share(categories: DataFrame) -> DataFrame:
    """Add each category's percentage of the total views for its region and day."""
    daily_views = F.sum("total_views").over(Window.partitionBy("region", DAY))
    return categories.withColumn(
        "view_share_pct", percent(col("total_views"), daily_views)
    )


def compute_category_totals(fact: DataFrame) -> DataFrame:
    """Compute the category mart without names. Null category IDs are excluded from both totals and shares."""
    totals = (
        fact.groupBy("region", DAY, "category_id")
        .agg(count("*").alias("total_videos"), F.sum("views").alias("total_views"))
        .where(col("category_id").isNotNull())
    )
    return with_view_share(totals)


def category_analytics(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute video count, views and view share per region, day and category, then join the category names."""
    return with_category_name(compute_category_totals(fact), dimension).select(
        *schemas.CATEGORY_ANALYTICS.names
    )


def channel_views(fact: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute ``total_views`` and any extra aggregates per channel and region.

    Channels are identified only by title. View counts are cumulative, so the sum counts a video's views
    again for each day it trends.
    """
    titled_df = fact.where(col("channel_title").isNotNull())
    return titled_df.groupBy(*CHANNEL_KEY).agg(
        F.sum("views").alias("total_views"), *extra_aggregates
    )


def compute_channel_totals(fact: DataFrame) -> DataFrame:
    """Compute total views, distinct video count and average engagement per channel and region.

    The distinct count makes Spark shuffle by video first, which also mitigates skew from a dominant channel.
    """
    return channel_views(
        fact,
        count_distinct("video_id").alias("total_videos"),
        avg("engagement_rate").alias("avg_engagement_rate"),
    )


def get_distinct_channel_categories(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the distinct category names each channel has trended under, per region."""
    category_ids = fact.where(col("channel_title").isNotNull()).select(
        *CHANNEL_KEY, "category_id"
    )
    return with_category_name(category_ids, dimension).drop("category_id").distinct()


def build_channel_category_lists(channel_categories: DataFrame) -> DataFrame:
    """Build a sorted, comma-separated name list per channel and region, bounded by the region's category count."""
    category_list = array_join(sort_array(collect_list("category_name")), ",")
    return channel_categories.groupBy(*CHANNEL_KEY).agg(
        category_list.alias("categories")
    )


def with_channel_categories(totals: DataFrame, category_lists: DataFrame) -> DataFrame:
    """Left join the category lists onto the channel totals."""
    return totals.join(category_lists, list(CHANNEL_KEY), "left")


def build_channel_profiles(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the channel mart without ranks. This scans ``fact`` twice, reading only a few columns each time."""
    category_lists = build_channel_category_lists(
        get_distinct_channel_categories(fact, dimension)
    )
    return with_channel_categories(compute_channel_totals(fact), category_lists)


def rank_in_region(channels: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank each region's channels by views, breaking ties by title. Keep only the ``top_n`` per region if given."""
    order_by = [desc("total_views"), asc("channel_title")]
    if top_n is None:
        return with_rank(channels, ["region"], order_by, "rank_in_region")
    return top_per_group(channels, ["region"], order_by, "rank_in_region", top_n)


def channel_analytics(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute all-time totals, the category list and the rank by views per channel and region."""
    return rank_in_region(build_channel_profiles(fact, dimension)).select(
        *schemas.CHANNEL_ANALYTICS.names
    )

"""Named queries that train and apply a model. Each takes a SparkSession and a lakehouse or input table directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendlake.defaults import FIRST_SCORED_DAY
from trendlake.models import categories, next_day, segments, spread, topics
from trendlake.models.features import SNAPSHOT_INPUTS, TEXT_INPUTS
from trendlake.warehouse import marts
from trendlake.warehouse.access import open_tables


def predict_video_category(
    spark: SparkSession, data_dir: str, scored_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the category of new videos from their text, to impute or validate the declared category."""
    return categories.predict_category(
        open_tables(spark, data_dir).fact("category_id", *TEXT_INPUTS), scored_from
    )


def predict_chart_survival(
    spark: SparkSession, data_dir: str, scored_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the probability that each video is still on its region's chart the next day."""
    return next_day.predict_survival(
        open_tables(spark, data_dir).fact(*SNAPSHOT_INPUTS), scored_from
    )


def forecast_video_views(
    spark: SparkSession, data_dir: str, scored_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Forecast each video's next-day view count and return it alongside the actual count."""
    return next_day.forecast_views(
        open_tables(spark, data_dir).fact(*SNAPSHOT_INPUTS), scored_from
    )


def predict_region_spread(
    spark: SparkSession, data_dir: str, scored_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the probability that a new video reaches each of the other regions within three days."""
    return spread.predict_spread(
        open_tables(spark, data_dir).fact(*SNAPSHOT_INPUTS), scored_from
    )


def segment_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments by total views, video count and engagement."""
    fact = open_tables(spark, data_dir).fact(
        "views", "channel_title", "engagement_rate"
    )
    return segments.segment_channels(marts.compute_channel_totals(fact))


def discover_video_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos into topics by their text, and compute each topic's share of views by region and week."""
    tables = open_tables(spark, data_dir)
    return topics.topic_shares(
        tables.fact("views"), topics.assign_video_topics(tables.fact(*TEXT_INPUTS))
    )

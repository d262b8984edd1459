"""Named queries that each build one table in a temporary lakehouse and read it back."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans import refresh
from trendlake.sources.lakehouse import Lakehouse
from trendlake.warehouse.access import DerivedTables
from trendlake.warehouse.marts import MART_INPUT_COLUMNS


def curate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: the latest valid row per video, region and trending day."""
    lake = Lakehouse.temporary(spark)
    refresh.rebuild_fact(lake, DerivedTables(spark, data_dir).raw_statistics())
    return lake.fact.read()


def curate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension: the current name of each category in each region."""
    lake = Lakehouse.temporary(spark)
    refresh.rebuild_dimension(lake, DerivedTables(spark, data_dir).raw_categories())
    return lake.dimension.read()


def trending_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily trending mart: video count, views, likes, comments and engagement per region and day."""
    lake = Lakehouse.temporary(spark)
    refresh.rebuild_trending_mart(
        lake, DerivedTables(spark, data_dir).fact(*MART_INPUT_COLUMNS)
    )
    return lake.trending_mart.read()


def category_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category mart: video count, views and view share per region, day and category."""
    tables = DerivedTables(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    refresh.rebuild_category_mart(
        lake, tables.fact("views", "category_id"), tables.dimension()
    )
    return lake.category_mart.read()


def channel_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel mart: each channel's totals, categories and rank in each region."""
    tables = DerivedTables(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    fact = tables.shared_fact(
        "views", "channel_title", "category_id", "engagement_rate"
    )
    refresh.rebuild_channel_mart(lake, fact, tables.dimension())
    return lake.channel_mart.read()

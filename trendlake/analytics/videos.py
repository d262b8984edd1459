"""Video analytics: lifecycle, publication timing, view growth, title history and engagement outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_set,
    count,
    datediff,
    max_by,
    min_by,
    percentile,
    struct,
    try_divide,
    unix_date,
    weekday,
)

from trendlake.functions.times import hours_between, instant, utc_date, utc_hour
from trendlake.operators.execution import with_column_no_pushdown
from trendlake.operators.ranking import exact_percentiles
from trendlake.operators.timeline import build_scd2_history, with_neighbours
from trendlake.schemas import DAY, FACT_KEY
from trendlake.sources.scratch import cut_lineage, materialize
from trendlake.warehouse.curation import INGESTED_AT_COLUMN
from trendlake.warehouse.marts import with_category_name


def build_video_profiles(
    fact: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per video with the latest values of ``columns``, its ``first_day`` and any ``extra_aggs``.

    All ``columns`` come from a single record: the one with the latest day, with ties broken by region ascending.
    """
    profile = F.min(
        struct(-unix_date(DAY), "region", struct(*columns).alias("values"))
    )["values"]
    videos = fact.groupBy("video_id").agg(
        profile.alias("profile"), F.min(DAY).alias("first_day"), *extra_aggs
    )
    return videos.select("video_id", "profile.*", *videos.columns[2:])


def summarize_video_lifecycle(fact: DataFrame) -> DataFrame:
    """Return one row per video with its first trending day and region, day and region counts, and peak views."""
    return build_video_profiles(
        fact,
        ["title", "channel_title", "category_id"],
        F.max(DAY).alias("last_day"),
        _count_distinct_low_cardinality(DAY).alias("days_trending"),
        _count_distinct_low_cardinality("region").alias("regions"),
        F.min(struct(DAY, "region"))["region"].alias("first_region"),
        F.max("views").alias("peak_views"),
        max_by(DAY, struct("views", -unix_date(DAY))).alias("peak_day"),
    )


def _count_distinct_low_cardinality(column: str) -> Column:
    """Count distinct values of a low-cardinality column, such as day or region, without an extra shuffle."""
    return array_size(collect_set(column)).cast("long")


def build_title_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of video titles, resolving conflicts by taking the alphabetically first region."""
    titles = (
        snapshots.where(col("title").isNotNull())
        .groupBy("video_id", INGESTED_AT_COLUMN)
        .agg(min_by("title", "region").alias("title"))
    )
    return build_scd2_history(titles, ["video_id"], INGESTED_AT_COLUMN, "title")


def compute_view_velocity(snapshots: DataFrame) -> DataFrame:
    """Compute views gained per hour between consecutive snapshots, skipping snapshots with no views."""
    valid_snapshots = snapshots.where(col("views") > 0).withColumnRenamed(
        INGESTED_AT_COLUMN, "observed_at"
    )
    hours_elapsed = hours_between(col("previous.observed_at"), col("observed_at"))
    views_gained = col("views") - col("previous.views")
    return with_neighbours(
        valid_snapshots, ["video_id", "region"], "observed_at", ["views"]
    ).select(
        "video_id",
        "region",
        "observed_at",
        "views",
        hours_elapsed.alias("hours_elapsed"),
        views_gained.alias("views_gained"),
        (views_gained / hours_elapsed).alias("views_per_hour"),
    )


def _aggregate_chart_entries(fact: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``debut`` and ``published`` per video and region, where the debut row has a valid publish time."""
    entries = fact.groupBy("video_id", "region").agg(
        F.min(DAY).alias("debut"),
        min_by("publish_time", DAY).alias("publish_time"),
        *extra_aggs
    )
    parsed = with_column_no_pushdown(entries, "published", instant(col("publish_time")))
    return parsed.where(col("published").isNotNull())


def compute_time_to_trend(fact: DataFrame, category_dim: DataFrame) -> DataFrame:
    """Summarize the days from publication to first chart appearance, by region and category.

    Exact percentiles are cheap here: Spark keeps one counter per distinct value, and day counts have low cardinality.
    """
    entries = _aggregate_chart_entries(
        fact, min_by("category_id", DAY).alias("category_id")
    )
    delays = entries.withColumn("delay", datediff("debut", utc_date(col("published"))))
    return (
        with_category_name(delays.where(col("delay") >= 0), category_dim)
        .groupBy("region", "category_name")
        .agg(
            count("*").alias("videos"),
            avg("delay").alias("mean_days"),
            percentile("delay", 0.5).alias("median_days"),
            percentile("delay", 0.9).alias("p90_days"),
            avg((col("delay") <= 1).cast("int")).alias("within_one_day"),
        )
    )


def compute_publish_slot_performance(fact: DataFrame) -> DataFrame:
    """Compute mean trending days and median peak views by region and UTC weekday and hour of publication."""
    keys = ["region", "weekday", "publish_hour"]
    entries = _aggregate_chart_entries(
        fact, count("*").alias("days"), F.max("views").alias("peak_views")
    )
    slot_entries = cut_lineage(
        entries.select(
            "region",
            (weekday(utc_date(col("published"))) + 1).alias("weekday"),
            utc_hour(col("published")).alias("publish_hour"),
            "days",
            "peak_views",
        )
    )
    means = slot_entries.groupBy(*keys).agg(
        count("*").alias("videos"), avg("days").alias("mean_days_trending")
    )
    return means.join(
        exact_percentiles(
            slot_entries, keys, col("peak_views"), {"median_peak_views": 0.5}
        ),
        keys,
    )


def find_engagement_outliers(fact: DataFrame, min_score: float = 10) -> DataFrame:
    """Return rows with engagement more than ``min_score`` median absolute deviations (MAD) above the group median.

    Rows are grouped by region and category. Medians are used because outliers would skew the mean.
    ``fact`` is scanned three times.
    """
    keys = ["region", "category_id"]
    rate = col("engagement_rate")
    valid_rows = fact.where((col("views") > 0) & col("category_id").isNotNull())
    with_median = valid_rows.join(
        materialize(exact_percentiles(valid_rows, keys, rate, {"median_rate": 0.5})),
        keys,
    )
    deviation = rate - col("median_rate")
    mad_by_group = materialize(
        exact_percentiles(with_median, keys, F.abs(deviation), {"spread": 0.5})
    )
    scored = with_median.join(mad_by_group, keys).withColumn(
        "score", try_divide(deviation, col("spread"))
    )
    return scored.where(col("score") > min_score).select(
        *FACT_KEY, "category_id", "engagement_rate", "median_rate", "score"
    )

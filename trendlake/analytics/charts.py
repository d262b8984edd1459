"""Regional trending chart analytics: positions, streaks, rankings, turnover and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    asc,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    max_by,
    min_by,
    struct,
    unix_date,
)

from trendlake.functions.numbers import count_or_zero
from trendlake.functions.text import normalize_region
from trendlake.functions.times import week_start
from trendlake.operators.ranking import top_per_group
from trendlake.schemas import DAY, FACT_KEY
from trendlake.sources.scratch import materialize

CHART_ENTRY_KEY = ("video_id", "region")


def chart_positions(trending_pulls: DataFrame) -> DataFrame:
    """Aggregate chart positions per region and video from the API response order, which the raw log loses."""
    successful_pulls = trending_pulls.where(col("error").isNull()).select(
        "run_ts",
        "pull_id",
        normalize_region(col("region_code")).alias("region"),
        col("response.items.id").alias("ids"),
    )
    positions = (
        successful_pulls.withColumn("video_id", explode(array_distinct("ids")))
        .where(col("video_id") != "")
        .withColumn("position", array_position("ids", col("video_id")))
    )
    timestamped_position = struct("run_ts", "pull_id", "position")
    return positions.groupBy("region", "video_id").agg(
        count("*").alias("appearances"),
        F.min("position").alias("best_position"),
        avg("position").alias("mean_position"),
        count_if(col("position") <= 10).alias("top_ten_appearances"),
        F.min(timestamped_position)["position"].alias("first_position"),
        F.max(timestamped_position)["position"].alias("last_position"),
    )


def find_trending_streaks(fact: DataFrame) -> DataFrame:
    """Return each streak of consecutive trending days per video and region, with the gap preceding it."""
    entry_window = Window.partitionBy(*CHART_ENTRY_KEY).orderBy(DAY)
    missed_days = (datediff(DAY, lag(DAY).over(entry_window)) - 1).cast("long")
    is_streak_start = ~col("missed_days").eqNullSafe(0)
    with_streak_no = fact.withColumn("missed_days", missed_days).withColumn(
        "streak_no", count_if(is_streak_start).over(entry_window)
    )
    return with_streak_no.groupBy(*CHART_ENTRY_KEY, "streak_no").agg(
        F.min(DAY).alias("start_day"),
        F.max(DAY).alias("end_day"),
        count("*").alias("days"),
        min_by("views", DAY).alias("start_views"),
        max_by("views", DAY).alias("end_views"),
        min_by("missed_days", DAY).alias("days_away"),
    )


def rank_daily_top_videos(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` videos by views per region and day, with day-over-day rank and view changes.

    A video's previous rank may fall outside the top N. It is computed by counting the videos ranked at or
    above it on the previous day, which avoids sorting a full chart. ``fact`` is scanned three times.
    """
    sort_order = [desc("views"), asc("video_id")]
    top_videos = materialize(
        top_per_group(fact, ["region", DAY], sort_order, "view_rank", top_n)
    )

    previous_day_rows = fact.select(
        "video_id", "region", date_add(DAY, 1).alias(DAY), "views"
    )
    previous_views = materialize(
        previous_day_rows.join(
            top_videos, list(FACT_KEY), "left_semi"
        ).withColumnRenamed("views", "previous_views")
    )
    peer_videos = previous_day_rows.toDF("rival_id", "region", DAY, "rival_views")
    ranks_at_or_above = (col("rival_views") > col("previous_views")) | (
        (col("rival_views") == col("previous_views"))
        & (col("rival_id") <= col("video_id"))
    )
    previous_ranks = (
        peer_videos.join(previous_views, ["region", DAY])
        .where(ranks_at_or_above)
        .groupBy(*FACT_KEY, "previous_views")
        .agg(count("*").alias("previous_rank"))
    )
    return top_videos.join(previous_ranks, list(FACT_KEY), "left").select(
        "region",
        DAY,
        "view_rank",
        "video_id",
        "title",
        "views",
        "previous_rank",
        (col("previous_rank") - col("view_rank")).alias("rank_change"),
        (col("views") - col("previous_views")).alias("views_gained"),
    )


def chart_turnover(fact: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped videos per region and day."""
    days_since_last_seen = datediff(
        DAY, lag(DAY).over(Window.partitionBy(*CHART_ENTRY_KEY).orderBy(DAY))
    )
    daily_counts = (
        fact.withColumn("pause", days_since_last_seen)
        .groupBy("region", DAY)
        .agg(
            count("*").alias("videos"),
            count_if(col("pause").isNull()).alias("debuts"),
            count_if(col("pause") == 1).alias("stayed"),
            count_if(col("pause") > 1).alias("returned"),
        )
    )
    prev_day_window = (
        Window.partitionBy("region").orderBy(unix_date(DAY)).rangeBetween(-1, -1)
    )
    return daily_counts.withColumn(
        "dropped", count_or_zero(F.sum("videos").over(prev_day_window)) - col("stayed")
    )


def compute_trending_retention(fact: DataFrame) -> DataFrame:
    """Compute weekly cohort retention per region: the share of videos on the chart N days after their debut."""
    entries = fact.withColumn(
        "debut", F.min(DAY).over(Window.partitionBy(*CHART_ENTRY_KEY))
    )
    counts = entries.groupBy(
        "region",
        week_start(col("debut")).alias("cohort_week"),
        datediff(DAY, "debut").cast("long").alias("day_offset"),
    ).agg(count("*").alias("retained"))
    # Every video is on the chart at day offset 0, so the maximum retained count equals the cohort size.
    cohorts = counts.withColumn(
        "cohort_size",
        F.max("retained").over(Window.partitionBy("region", "cohort_week")),
    )
    retention = (col("retained") / col("cohort_size")).alias("retention")
    return cohorts.select(
        "region", "cohort_week", "day_offset", "cohort_size", "retained", retention
    )

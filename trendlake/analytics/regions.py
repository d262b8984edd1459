"""Region analytics: cross-region overlap and rolling trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from trendlake.functions.numbers import count_or_zero, engagement_rate
from trendlake.operators.cooccurrence import item_combinations
from trendlake.operators.unions import union_by_name
from trendlake.schemas import DAY
from trendlake.sources.scratch import cut_lineage

WINDOW_DAYS = 7


def compute_region_overlap(fact: DataFrame) -> DataFrame:
    """Compute shared video counts, Jaccard similarity and lead/lag for each pair of overlapping regions.

    Each video is reduced to an array of (region, debut) pairs. Videos with identical arrays are counted together.
    """
    debuts = fact.groupBy("video_id", "region").agg(F.min(DAY).alias("debut"))
    debut_array = sort_array(collect_list(struct("region", "debut")))
    debuts_by_video = cut_lineage(
        debuts.groupBy("video_id").agg(debut_array.alias("items")).select("items")
    )
    region_counts = (
        debuts_by_video.select(explode("items.region").alias("region"))
        .groupBy("region")
        .count()
    )

    video_count = col("weight")
    lag_days = datediff("second.debut", "first.debut")
    overlaps = (
        item_combinations(debuts_by_video)
        .groupBy(
            col("first.region").alias("region_a"),
            col("second.region").alias("region_b"),
        )
        .agg(
            F.sum(video_count).alias("shared_videos"),
            count_or_zero(F.sum(when(lag_days > 0, video_count))).alias("a_first"),
            count_or_zero(F.sum(when(lag_days < 0, video_count))).alias("b_first"),
            count_or_zero(F.sum(when(lag_days == 0, video_count))).alias("same_day"),
            (F.sum(lag_days * video_count) / F.sum(video_count)).alias("mean_lag_days"),
        )
    )
    for side in "ab":
        overlaps = overlaps.join(
            region_counts.toDF(f"region_{side}", f"videos_{side}"), f"region_{side}"
        )
    shared = col("shared_videos")
    jaccard = (shared / (col("videos_a") + col("videos_b") - shared)).alias("jaccard")
    return overlaps.select(
        "region_a",
        "region_b",
        shared,
        jaccard,
        "a_first",
        "b_first",
        "same_day",
        "mean_lag_days",
    )


def compute_rolling_trends(fact: DataFrame) -> DataFrame:
    """Compute rolling 7-day views, engagement and exact distinct video and channel counts per region and day.

    Daily aggregates are exploded into the windows they contribute to and then summed, which avoids
    collecting a list of IDs per window. ``fact`` is scanned three times.
    """
    daily = fact.groupBy("region", DAY).agg(
        lit(WINDOW_DAYS).alias("reach"),
        *(F.sum(name).alias(name) for name in ("views", "likes", "comment_count")),
    )
    channel_days = (
        fact.where(col("channel_title").isNotNull())
        .select("region", "channel_title", DAY)
        .distinct()
    )
    metrics = union_by_name(
        daily,
        _count_latest_occurrences(fact, "video_id"),
        _count_latest_occurrences(channel_days, "channel_title"),
    )

    exploded = metrics.withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
    total_views = F.sum("views")
    days_present = count("views")
    rolling_metrics = exploded.groupBy(
        "region", date_add(DAY, col("age")).alias(DAY)
    ).agg(
        F.min("age").alias("days_since_rows"),
        days_present.alias("days_present"),
        total_views.alias("views_7d"),
        (total_views / days_present).alias("mean_daily_views"),
        F.sum("video_id_count").alias("videos_7d"),
        count_or_zero(F.sum("channel_title_count")).alias("channels_7d"),
        engagement_rate(F.sum("likes"), F.sum("comment_count"), total_views).alias(
            "engagement_7d"
        ),
    )
    return rolling_metrics.where(col("days_since_rows") == 0).drop("days_since_rows")


def _count_latest_occurrences(occurrences: DataFrame, key_column: str) -> DataFrame:
    """Count rows by region, day and ``reach``: the number of days a row is its key's latest in the window."""
    next_day = lead(DAY).over(Window.partitionBy("region", key_column).orderBy(DAY))
    with_reach = occurrences.withColumn(
        "reach", least(datediff(next_day, DAY), lit(WINDOW_DAYS))
    )
    return with_reach.groupBy("region", DAY, "reach").agg(
        count("*").alias(f"{key_column}_count")
    )

"""Channel analytics: deduplicated views, view concentration and identity resolution across renames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    try_divide,
    when,
)

from trendlake.operators.graph import connected_components
from trendlake.operators.ranking import with_rank, with_running_totals
from trendlake.sources.scratch import materialize

# Valid video ID format. Malformed IDs such as "#REF!" are shared by unrelated videos and must not link channels.
VIDEO_ID_PATTERN = r"\A[A-Za-z0-9_-]{11}\z"


def net_views(fact_df: DataFrame) -> DataFrame:
    """Rank channels globally, counting each video's peak views once.

    For comparison, the result also includes the channel mart's sum of views over days and regions.
    """
    grouped_df = (
        fact_df.where(col("channel_title").isNotNull())
        .groupingSets(
            [["channel_title", "video_id"], ["channel_title", "region"]],
            "channel_title",
            "video_id",
            "region",
        )
        .agg(
            (grouping("region") == 1).alias("is_video"),
            F.max("views").alias("peak"),
            F.sum("views").alias("sum"),
        )
    )
    is_video = col("is_video")
    net_total = F.sum(when(is_video, col("peak")))
    gross_total = F.sum(when(is_video, col("sum")))
    channels_df = grouped_df.groupBy("channel_title").agg(
        count_if(is_video).alias("videos"),
        count_if(~is_video).alias("regions"),
        net_total.alias("net_views"),
        gross_total.alias("summed_views"),
        try_divide(gross_total, net_total).alias("inflation"),
    )
    return with_rank(
        channels_df, [], [desc("net_views"), asc("channel_title")], "world_rank"
    )


def compute_concentration(channels_df: DataFrame) -> DataFrame:
    """Compute the concentration of views across channels in each region.

    Returns the top-ten share, Herfindahl-Hirschman index (HHI), number of channels needed to reach half of
    all views, and Gini coefficient.
    """
    views = col("total_views")
    ranked_df = with_running_totals(
        channels_df.where(views > 0).select("region", "channel_title", "total_views"),
        ["region"],
        [views.desc(), asc("channel_title")],
        {"rank": lit(1), "views": views},
    )
    rank, channel_count, cumulative_views, region_views = (
        col(name) for name in ("rank", "rank_all", "views", "views_all")
    )
    share = views / region_views
    return ranked_df.groupBy("region").agg(
        count("*").alias("channels"),
        F.max(region_views).alias("total_views"),
        F.sum(when(rank <= 10, share)).alias("top_ten_share"),
        F.sum(share * share).alias("hhi"),
        F.min(when(cumulative_views >= region_views - cumulative_views, rank)).alias(
            "channels_for_half"
        ),
        avg((channel_count + 1 - 2 * rank) * share).alias("gini"),
    )


def resolve_identities(valid_df: DataFrame) -> DataFrame:
    """Group channel titles that are linked, directly or transitively, by shared video IDs.

    Each of a video's channel titles is linked only to the lexicographically smallest one (the anchor). This
    produces the same connected components as linking every pair.
    """
    linkable_df = valid_df.where(
        col("channel_title").isNotNull() & col("video_id").rlike(VIDEO_ID_PATTERN)
    )
    video_channels_df = materialize(
        linkable_df.select("video_id", "channel_title").distinct()
    )
    anchors_df = materialize(
        video_channels_df.groupBy("video_id").agg(
            F.min("channel_title").alias("anchor")
        )
    )
    edges_df = video_channels_df.join(anchors_df, "video_id").select(
        col("anchor").alias("a"), col("channel_title").alias("b")
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "channel_title"
    )

    # Attribute each video only to its anchor title so it is counted once per group.
    titles_df = edges_df.groupBy(col("b").alias("channel_title")).agg(
        count_if(col("a") == col("b")).alias("videos")
    )
    members_df = materialize(
        titles_df.join(components_df, "channel_title", "left").withColumn(
            "component", coalesce("component", "channel_title")
        )
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("channel_title").alias("channel_key"),
        count("*").alias("group_titles"),
        F.sum("videos").alias("group_videos"),
    )
    return members_df.join(materialize(groups_df), "component").drop(
        "component", "videos"
    )

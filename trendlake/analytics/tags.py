"""Tag analytics: popularity, co-occurrence and tag-based video similarity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    count,
    date_add,
    desc,
    explode_outer,
    lit,
    unix_date,
)

from trendlake.analytics.videos import build_video_profiles
from trendlake.functions.numbers import count_or_zero
from trendlake.functions.text import tag_set
from trendlake.functions.times import week_start
from trendlake.operators.cooccurrence import frequent_pairs
from trendlake.operators.execution import with_column_no_pushdown
from trendlake.operators.graph import page_rank, propagate_labels
from trendlake.operators.ranking import top_per_group
from trendlake.operators.similarity import find_similar_sets
from trendlake.schemas import DAY
from trendlake.sources.scratch import cut_lineage, materialize

# Fact table columns required to parse a row's tags.
TAG_INPUT_COLUMNS = ("source", "tags")


def row_tags() -> Column:
    """Return an expression that parses a row's distinct tags from ``TAG_INPUT_COLUMNS``."""
    return tag_set(col("source"), col("tags"))


def _aggregate_by_tag(fact: DataFrame, group_key: str, *measures: str) -> DataFrame:
    """Count distinct ``videos`` and ``video_days`` and sum ``measures`` per ``group_key`` and tag.

    Untagged rows get a null tag. Rows are first repartitioned and pre-aggregated by group and video, so each
    tag string, which rarely changes, is parsed once and the exploded tags are deduplicated without a shuffle.
    """
    sums = [F.sum(name).alias(name) for name in ("video_days", *measures)]
    partitioned = fact.repartition(group_key, "video_id").withColumn(
        "video_days", lit(1)
    )
    raw_tags = partitioned.groupBy(group_key, "video_id", *TAG_INPUT_COLUMNS).agg(*sums)
    exploded = (
        raw_tags.withColumn("tag", explode_outer(row_tags()))
        .groupBy(group_key, "video_id", "tag")
        .agg(*sums)
    )
    return exploded.groupBy(group_key, "tag").agg(count("*").alias("videos"), *sums)


def top_tags(fact: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` tags by distinct video count in each region."""
    totals = _aggregate_by_tag(
        fact.withColumnRenamed("views", "total_views"), "region", "total_views"
    ).dropna()
    ranked = top_per_group(
        totals, ["region"], [desc("videos"), asc("tag")], "tag_rank", top_n
    )
    return ranked.select(
        "region", "tag_rank", "tag", "videos", "video_days", "total_views"
    )


def find_rising_tags(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` tags by week-over-week gain in video count, skipping weeks with no prior-week data."""
    weekly = cut_lineage(
        _aggregate_by_tag(
            fact.withColumn("week_start", week_start(col(DAY))), "week_start"
        )
    )
    prev_week_window = (
        Window.partitionBy("tag").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    gains = (
        weekly.where(col("tag").isNotNull())
        .withColumn(
            "previous_videos", count_or_zero(F.sum("videos").over(prev_week_window))
        )
        .withColumn("gain", col("videos") - col("previous_videos"))
        .where(col("gain") > 0)
    )
    ranked = top_per_group(
        gains, ["week_start"], [desc("gain"), asc("tag")], "gain_rank", top_n
    )
    weeks_with_baseline = weekly.select(
        date_add("week_start", 7).alias("week_start")
    ).distinct()
    return ranked.join(weeks_with_baseline, "week_start", "left_semi").select(
        "week_start", "gain_rank", "tag", "videos", "previous_videos", "gain"
    )


def _get_latest_video_tags(fact: DataFrame, min_tags: int) -> DataFrame:
    """Return the ``id`` and tags (``items``) of each video whose latest record has at least ``min_tags`` tags."""
    video_tags = with_column_no_pushdown(
        build_video_profiles(fact, TAG_INPUT_COLUMNS), "items", row_tags()
    )
    return video_tags.where(array_size("items") >= min_tags).select(
        col("video_id").alias("id"), "items"
    )


def find_tag_pairs(fact: DataFrame, min_videos: int = 3) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_videos`` videos, with their ``lift``."""
    videos = materialize(_get_latest_video_tags(fact, min_tags=1))
    support_product = col("first_support").cast("double") * col("second_support")
    return frequent_pairs(videos, min_videos).select(
        col("first").alias("tag_a"),
        col("second").alias("tag_b"),
        col("support").alias("videos"),
        col("first_support").alias("videos_a"),
        col("second_support").alias("videos_b"),
        (
            col("support").cast("double")
            * videos.agg(count("*")).scalar()
            / support_product
        ).alias("lift"),
    )


def _to_weighted_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("tag_a", "tag_b", "videos").toDF("a", "b", "weight")


def compute_tag_pagerank(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each tag's weighted PageRank on the co-occurrence graph from ``find_tag_pairs``."""
    scores = page_rank(_to_weighted_edges(pairs), iterations)
    return scores.select(
        col("node").alias("tag"), col("degree").alias("neighbours"), "strength", "score"
    )


def detect_tag_communities(
    pairs: DataFrame, min_lift: float = 3, iterations: int = 10
) -> DataFrame:
    """Cluster tags by label propagation, excluding low-lift pairs so generic tags do not merge all communities."""
    labels = propagate_labels(
        _to_weighted_edges(pairs.where(col("lift") >= min_lift)), iterations
    )
    members = labels.select(col("node").alias("tag"), col("label").alias("community"))
    community_sizes = materialize(
        members.groupBy("community").agg(count("*").alias("community_size"))
    )
    return members.join(community_sizes, "community").select(
        "tag", "community", "community_size"
    )


def related_videos(
    fact: DataFrame, min_tags: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Find video pairs by Jaccard similarity of their tags, excluding tag sets too small to be informative."""
    similar_pairs = find_similar_sets(
        _get_latest_video_tags(fact, min_tags), min_jaccard
    )
    return similar_pairs.toDF("video_a", "video_b", "shared_tags", "jaccard")

"""Cluster videos into topics by their text, and track each topic's share of views over time."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    regexp_replace,
    sort_array,
    struct,
    transform,
    unwrap_udt,
)

from trendlake.analytics.videos import build_video_profiles
from trendlake.functions.numbers import percent
from trendlake.functions.times import week_start
from trendlake.models.features import TEXT_INPUTS, video_terms
from trendlake.operators.ranking import top_per_group
from trendlake.schemas import DAY
from trendlake.sources.scratch import cut_lineage, materialize

# Topic ID for videos with no informative terms: each term is either unique to the video or present in all videos.
NO_TOPIC = 0
# Number of hash buckets for terms, independent of vocabulary size.
TERM_FEATURES = 1 << 17

_TOP_TERMS_PER_TOPIC = 5


def assign_video_topics(
    fact: DataFrame, topics: int = 24, num_features: int = TERM_FEATURES
) -> DataFrame:
    """Assign each video a ``topic``, numbered from 1 and described by its ``top_terms``.

    Uses spherical k-means on TF-IDF vectors. Video text is short and covers a single subject, so one topic per
    video fits better than a mixture model such as LDA. There is no document frequency cutoff: a term in ``n`` videos
    is weighted by its IDF times ``1 - 1 / n``, which downweights both very common and very rare terms.
    """
    documents = build_video_profiles(fact, TEXT_INPUTS).select(
        "video_id", video_terms().alias("terms")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="flags", numFeatures=num_features, binary=True
    )
    videos = cut_lineage(hashing_tf.transform(documents))
    no_topic_cols = [lit(NO_TOPIC).alias("topic"), lit("").alias("top_terms")]
    if videos.isEmpty():
        return videos.select("video_id", *no_topic_cols)
    idf_model = IDF(inputCol="flags", outputCol="unused").fit(videos)
    idf = idf_model.idf.toArray()
    doc_freq = np.rint((idf_model.numDocs + 1) / np.exp(idf) - 1)
    scaler = ElementwiseProduct(inputCol="flags", outputCol="features")
    videos = scaler.setScalingVec(idf * (1 - 1 / np.maximum(doc_freq, 1))).transform(
        videos
    )

    vector = unwrap_udt("features")
    nonzero_indices = F.filter(vector["indices"], lambda _, i: vector["values"][i] > 0)
    is_nonzero = array_size(nonzero_indices) > 0
    if videos.where(is_nonzero).select(nonzero_indices).distinct().limit(2).count() < 2:
        return videos.select("video_id", *no_topic_cols)
    model = KMeans(k=topics, distanceMeasure="cosine", tol=0.002, seed=0).fit(
        videos.where(is_nonzero)
    )
    clustered = model.transform(videos.where(is_nonzero)).select(
        "video_id", "terms", (col("prediction") + 1).alias("topic")
    )
    assignments = materialize(
        clustered.union(
            videos.where(~is_nonzero).select("video_id", "terms", lit(NO_TOPIC))
        )
    )
    with_top_terms = assignments.join(
        materialize(_get_top_terms(assignments, idf_model.numDocs)), "topic", "left"
    )
    return with_top_terms.select(
        "video_id", "topic", coalesce("top_terms", lit("")).alias("top_terms")
    )


def _get_top_terms(videos: DataFrame, num_videos: int) -> DataFrame:
    """Return each topic's highest-weighted terms, treating ``#tag`` and ``tag`` as the same term."""

    def strip_tag_prefix(term: Column) -> Column:
        return regexp_replace(term, "^#", "")

    terms = explode(array_distinct(transform("terms", strip_tag_prefix))).alias("term")
    doc_freq = F.sum("count").over(Window.partitionBy("term"))
    weight = col("count") * log((num_videos + 1) / (doc_freq + 1)) * (1 - 1 / doc_freq)
    term_weights = (
        videos.select("topic", terms)
        .groupBy("topic", "term")
        .count()
        .withColumn("weight", weight)
    )
    candidates = term_weights.where((col("weight") > 0) & (col("topic") != NO_TOPIC))
    top_terms = top_per_group(
        candidates, ["topic"], [desc("weight"), "term"], "place", _TOP_TERMS_PER_TOPIC
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        array_join(sorted_terms, ", ").alias("top_terms")
    )


def topic_shares(fact: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the video count, total views and percentage of weekly views per region, week and topic."""
    weekly_video_views = fact.groupBy(
        "video_id", "region", week_start(col(DAY)).alias("week_start")
    ).agg(F.sum("views").alias("views"))
    totals = (
        weekly_video_views.join(materialize(topics), "video_id")
        .groupBy("region", "week_start", "topic", "top_terms")
        .agg(count("*").alias("videos"), F.sum("views").alias("total_views"))
    )
    weekly_region_views = F.sum("total_views").over(
        Window.partitionBy("region", "week_start")
    )
    return totals.withColumn(
        "view_share_pct", percent(col("total_views"), weekly_region_views)
    )

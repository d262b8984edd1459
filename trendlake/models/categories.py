"""Predict a video's category from its title, tags and description."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    log,
    log1p,
    struct,
)

from trendlake.analytics.videos import build_video_profiles
from trendlake.models.features import TEXT_INPUTS, video_terms
from trendlake.operators.joins import join_splitting_hot_keys
from trendlake.sources.scratch import cut_lineage, materialize

SMOOTHING = 0.05


def predict_category(
    fact: DataFrame, first_scored_day: date, smoothing: float = SMOOTHING
) -> DataFrame:
    """Predict the category of each video first seen on or after ``first_scored_day``, using naive Bayes.

    The model is a table with one row per term, so there is no limit on terms or categories. Each video is assigned
    a category that it shares a term with, falling back to the most frequent category if there is none.
    """
    profiles = build_video_profiles(fact, ["category_id", *TEXT_INPUTS])
    terms = array_distinct(video_terms()).alias("terms")
    videos = cut_lineage(profiles.select("video_id", "category_id", "first_day", terms))
    is_new = col("first_day") >= first_scored_day
    train_df = (
        videos.where(~is_new)
        .select(col("category_id").alias("label"), "terms")
        .dropna()
    )
    test_df = videos.where(is_new)

    label_stats = materialize(
        train_df.groupBy("label").agg(
            count("*").alias("videos"), F.sum(array_size("terms")).alias("all_uses")
        )
    )
    term_counts = (
        train_df.select("label", explode("terms").alias("term"))
        .groupBy("term", "label")
        .count()
    )
    model = materialize(
        join_splitting_hot_keys(
            term_counts, label_stats, ["label"], "all_uses", ["term"]
        )
        .groupBy("term")
        .agg(
            F.sum("count").alias("uses"),
            collect_list(struct("count", *label_stats.columns)).alias("evidence"),
        )
    )
    vocab_size = model.count()

    postings = test_df.select("video_id", explode("terms").alias("term"))
    matched_terms = join_splitting_hot_keys(
        postings, model, ["term"], "uses", ["video_id"]
    )
    # Score every in-vocabulary term as unseen in the category, then add a correction for the terms seen in it.
    unseen_log_prob = log(smoothing / (col("all_uses") + smoothing * vocab_size))
    score = (
        log("videos")
        + col("known_terms") * unseen_log_prob
        + F.sum(log1p(col("count") / smoothing))
    )
    predictions = (
        matched_terms.withColumn(
            "known_terms", count("*").over(Window.partitionBy("video_id"))
        )
        .select("video_id", "known_terms", inline("evidence"))
        .groupBy("video_id", "known_terms", *label_stats.columns)
        .agg(score.alias("score"))
        .groupBy("video_id")
        .agg(F.max(struct("score", "label"))["label"].alias("guess"))
    )
    majority_label = label_stats.agg(F.max(struct("videos", "label"))["label"]).scalar()
    predicted_category = coalesce("guess", majority_label).alias(
        "predicted_category_id"
    )
    return test_df.join(predictions, "video_id", "left").select(
        "video_id", "category_id", predicted_category
    )

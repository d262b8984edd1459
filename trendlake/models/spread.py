"""Predict which other regions a newly trending video will reach."""

from datetime import date, timedelta

from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    explode,
    lit,
    log,
    log1p,
    map_filter,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    transform,
    try_element_at,
    unix_date,
)

from trendlake.models import features
from trendlake.operators.ranking import with_rank
from trendlake.schemas import DAY
from trendlake.sources.scratch import cut_lineage, materialize

HORIZON_DAYS = 3
ROUTE_FEATURES = 1 << 12


def predict_spread(
    fact: DataFrame,
    first_scored_day: date,
    horizon_days: int = HORIZON_DAYS,
    route_features: int = ROUTE_FEATURES,
) -> DataFrame:
    """Predict the probability that each region a video did not launch in is ``reached`` within the horizon.

    The model learns weights for each route (origin and target region pair) and for the video's first-day metrics.
    Videos whose horizon extends past the last day in the fact table are not scored. Routes are hashed into
    ``route_features`` buckets, which should be well above the square of the number of regions.
    """
    videos = cut_lineage(_summarize_launches(fact))
    video_regions = videos.select(
        explode(map_keys("debuts")).alias("region"), "last_day"
    )
    regions = video_regions.groupBy("region").agg(F.max("last_day").alias("last_day"))
    regions = materialize(with_rank(regions, [], ["region"], "region_no"))
    region_count, last_day = map(
        lit, regions.agg(count("*"), F.max("last_day")).first()
    )

    target_region = col("region")
    delay_days = datediff(try_element_at("debuts", target_region), "first_day")
    routes = transform("origins", lambda origin: concat_ws(">", origin, target_region))
    examples = (
        videos.withColumn("region_no", explode(sequence(lit(1), region_count)))
        .join(regions.select("region_no", "region"), "region_no")
        .where(~array_contains("origins", target_region))
        .withColumns(
            {
                "reached": coalesce(delay_days <= horizon_days, lit(False)),
                "routes": array_append(routes, target_region),
            }
        )
    )
    hashed = HashingTF(
        inputCol="routes", outputCol="route_flags", numFeatures=route_features
    ).transform(examples)
    examples = VectorAssembler(
        inputCols=["route_flags", "start"], outputCol="features"
    ).transform(hashed)

    first_day = col("first_day")
    train_df = examples.where(
        first_day < first_scored_day - timedelta(days=horizon_days)
    )
    test_df = examples.where(
        (first_day >= first_scored_day)
        & (datediff(last_day, first_day) >= horizon_days)
    )
    predictions = features.with_probability(train_df, test_df, "reached")
    return predictions.select(
        "video_id", "region", "first_day", "reached", "probability"
    )


def _summarize_launches(fact: DataFrame) -> DataFrame:
    """Return each video's first-day features, its origin regions and its first trending date in each region."""
    snapshot = struct(
        (-unix_date(DAY)).alias("earliness"),
        features.log_views().alias("log_views"),
        features.engagement().alias("engagement"),
        log1p(features.age_in_days()).alias("log_age"),
    )
    video_regions = fact.groupBy("video_id", "region").agg(
        F.min(DAY).alias("debut"),
        F.max(DAY).alias("last_day"),
        F.max(snapshot).alias("standing"),
    )
    videos = video_regions.groupBy("video_id").agg(
        F.min("debut").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.max("standing").alias("standing"),
        map_from_entries(collect_list(struct("region", "debut"))).alias("debuts"),
    )
    origins = map_keys(
        map_filter("debuts", lambda _, first_seen: first_seen == col("first_day"))
    )
    log_views, engagement, log_age = (
        col("standing")[name] for name in ("log_views", "engagement", "log_age")
    )
    feature_cols = [
        log_views,
        log_views == 0,
        engagement,
        log_age,
        log(array_size(origins)),
    ]
    launches = videos.withColumns(
        {"origins": origins, "start": features.numeric_vector(feature_cols)}
    ).drop("standing")
    return VectorSizeHint(
        inputCol="start", size=len(feature_cols), handleInvalid="optimistic"
    ).transform(launches)

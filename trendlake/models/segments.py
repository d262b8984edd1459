"""Channel segmentation by total views, video count and engagement."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from trendlake.functions.numbers import clamp
from trendlake.sources.scratch import cut_lineage

_MAX_FIT_ATTEMPTS = 20


def segment_channels(channels: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a k-means ``segment`` to the channel totals, numbered from least to most viewed.

    Counts are log-transformed and all three features are standardized, so that views do not dominate.
    Fewer than ``num_segments`` segments are returned only if there are fewer distinct feature vectors.
    """
    df = cut_lineage(channels)
    feature_cols = [
        log1p(greatest("total_views", lit(0))),
        log("total_videos"),
        clamp(F.col("avg_engagement_rate"), 0.0, 1.0),
    ]
    stats = df.agg(*(struct(avg(col), stddev_pop(col)) for col in feature_cols)).first()
    if not any(std for _, std in stats):
        return df.withColumn("segment", lit(1))

    scaled = array(
        *(
            (col - mean) / std if std else lit(0.0)
            for col, (mean, std) in zip(feature_cols, stats)
        )
    )
    points = cut_lineage(df.groupBy(scaled.alias("point")).count())
    model, cluster_ids = _fit_kmeans(
        points.withColumn("features", array_to_vector(F.col("point"))), num_segments
    )
    predictions = model.transform(df.withColumn("features", array_to_vector(scaled)))
    segment = array_position(lit(cluster_ids), F.col("prediction")).cast("int")
    return predictions.select(*channels.columns, segment.alias("segment"))


def _fit_kmeans(points: DataFrame, k: int) -> tuple[KMeansModel, list[int]]:
    """Fit the distinct points, retrying on empty clusters. Return the model and cluster IDs by mean log views."""
    expected_clusters = min(k, points.count())
    mean_scaled_views = F.sum(F.col("point")[0] * F.col("count")) / F.sum("count")
    for attempt in range(_MAX_FIT_ATTEMPTS):
        init_mode = "random" if attempt else "k-means||"
        model = KMeans(
            k=k,
            weightCol="count",
            initMode=init_mode,
            seed=attempt,
            maxIter=100,
            tol=0.02,
        ).fit(points)
        cluster_means = (
            model.transform(points)
            .groupBy("prediction")
            .agg(mean_scaled_views)
            .collect()
        )
        if len(cluster_means) == expected_clusters:
            return model, [
                cluster_id
                for cluster_id, _ in sorted(cluster_means, key=lambda row: row[::-1])
            ]
    raise RuntimeError(
        f"found no {expected_clusters} non-empty segments in {_MAX_FIT_ATTEMPTS} starts"
    )

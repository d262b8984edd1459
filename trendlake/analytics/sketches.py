"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from trendlake.analytics.tags import row_tags
from trendlake.functions.times import week_label
from trendlake.operators.subtotals import with_subtotals
from trendlake.schemas import DAY

# 2^14 registers give a relative standard error of 0.8% for distinct counts.
HLL_LOG_REGISTERS = 14
# Gives a rank error of about 0.07% for percentiles.
KLL_SIZE = 4096
# A tag is frequent if it accounts for at least 1 / INVERSE_MIN_SUPPORT of all tag occurrences.
INVERSE_MIN_SUPPORT = 2000
# Twelve counters per potentially frequent tag keep the count error below a quarter of the support threshold.
_COUNTERS_PER_FREQUENT_TAG = 12
# Pre-merge sketches into this many groups so that no single task receives a sketch from every partition.
_MERGE_GROUPS = 256


def estimate_distinct_reach(fact: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels by region and week. Subtotals merge the per-group HLL sketches."""

    def hll_agg(name: str) -> Column:
        # Hash the value first: the sketch ignores empty strings, but an empty title is a valid value.
        return hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), HLL_LOG_REGISTERS
        )

    sketches = fact.groupBy("region", week_label(col(DAY)).alias("week")).agg(
        count("*").alias("fact_rows"),
        hll_agg("video_id").alias("videos"),
        hll_agg("channel_title").alias("channels"),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("videos", "channels")
    ]
    return with_subtotals(
        sketches,
        ["region", "week"],
        [F.sum("fact_rows").alias("fact_rows"), *estimates],
    )


def estimate_view_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 views per region and category using KLL sketches."""
    sketches = (
        fact.where(col("category_id").isNotNull())
        .groupBy("region", "category_id")
        .agg(
            count("*").alias("fact_rows"),
            kll_sketch_agg_bigint("views", KLL_SIZE).alias("sketch"),
        )
    )
    percentiles = {
        f"views_p{percent}": kll_sketch_get_quantile_bigint(
            "sketch", lit(percent / 100)
        )
        for percent in (50, 90, 99)
    }
    return sketches.withColumns(percentiles).drop("sketch")


def estimate_frequent_tags(
    fact: DataFrame, inverse_min_support: int = INVERSE_MIN_SUPPORT
) -> DataFrame:
    """Estimate counts for tags that make up at least ``1 / inverse_min_support`` of all tag occurrences.

    Runs in a single pass without shuffling the long tail. The sketch can only overestimate, so there
    are no false negatives.
    """
    max_items_tracked = lit(inverse_min_support * _COUNTERS_PER_FREQUENT_TAG)
    occurrences = fact.select(explode(row_tags()).alias("tag"))
    sketches = (
        occurrences.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("uses"),
            call_function(
                "approx_top_k_accumulate", col("tag"), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregation would fail on it.
    merged = sketches.groupBy(lit(True)).agg(
        F.sum("uses").alias("total_tag_uses"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    estimates = inline(
        call_function(
            "approx_top_k_estimate", col("sketch"), lit(2 * inverse_min_support)
        )
    )
    tag_counts = merged.select(estimates, "total_tag_uses").toDF(
        "tag", "video_days", "total_tag_uses"
    )
    return tag_counts.where(
        col("video_days") * inverse_min_support >= col("total_tag_uses")
    )

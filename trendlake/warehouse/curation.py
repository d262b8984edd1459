"""Clean and deduplicate the raw logs into the fact table and the category dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from trendlake import schemas
from trendlake.functions.numbers import count_or_zero, engagement_rate, like_ratio
from trendlake.functions.reuse import built_once
from trendlake.functions.text import normalize_region
from trendlake.functions.times import (
    EPOCH,
    ingestion_instant,
    instant_literal,
    parse_trending_date,
    utc_date,
)
from trendlake.operators.days import TASK, repartition_by_day, partition_aligned_keys
from trendlake.operators.execution import with_column_no_pushdown
from trendlake.operators.keyed import latest_per_key, merge_rows
from trendlake.schemas import API_SOURCE, DAY, FACT_KEY, HISTORY_SOURCE

# The parsed ``_ingestion_timestamp``. Strings with different UTC offsets do not sort chronologically.
INGESTED_AT_COLUMN = "ingested_at"

# Ties on ingestion timestamp are broken by these columns, in order, keeping the row with the highest value.
TIEBREAK_COLUMNS = (
    "_source_file",
    "views",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "source",
    "tags",
    "likes",
    "dislikes",
    "comment_count",
    "description",
    "_ingestion_timestamp",
)
# Maps each ratio to the last tiebreak column it depends on.
_RATIO_INPUTS = {"like_ratio": "likes", "engagement_rate": "comment_count"}


def with_parsed_times(raw: DataFrame) -> DataFrame:
    """Add the parsed ingestion timestamp and trending date. Unparseable values become null."""
    return with_column_no_pushdown(
        with_column_no_pushdown(raw, INGESTED_AT_COLUMN, ingestion_instant()),
        DAY,
        _parse_trending_day(),
    )


@built_once
def _parse_trending_day() -> Column:
    """Parse the trending date. In API rows it usually equals the ingestion timestamp, so reuse that parsed value."""
    source = col("source")
    raw_date = col("trending_date_raw")
    matches_ingestion_time = (source == API_SOURCE) & (
        raw_date == col("_ingestion_timestamp")
    )
    return when(matches_ingestion_time, utc_date(col(INGESTED_AT_COLUMN))).otherwise(
        parse_trending_date(source, raw_date)
    )


def filter_valid_videos(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty video ID. Whitespace-only IDs are malformed but deliberately kept."""
    return df.where(col("video_id") != "")


def filter_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    for name in columns:
        df = df.where(col(name).isNotNull())
    return df


def filter_after_high_water_mark(df: DataFrame, high_water_mark: Column) -> DataFrame:
    """Keep rows ingested strictly after ``high_water_mark``."""
    return df.where(col(INGESTED_AT_COLUMN) > high_water_mark)


def valid_rows(raw: DataFrame, high_water_mark: Column | None = None) -> DataFrame:
    """Return the raw rows eligible for the fact table, with regions normalized and missing counts set to zero."""
    parsed_df = filter_required(with_parsed_times(filter_valid_videos(raw)), [DAY])
    counters = {
        name: count_or_zero(col(name)) for name in ("views", "likes", "comment_count")
    }
    new_df = filter_after_high_water_mark(
        parsed_df,
        instant_literal(EPOCH) if high_water_mark is None else high_water_mark,
    )
    return new_df.withColumns({"region": normalize_region(col("region")), **counters})


def rejection_reason() -> Column:
    """Return the reason a ``with_parsed_times`` row fails validation, or null if it is valid."""
    return (
        when(
            ~coalesce(col(INGESTED_AT_COLUMN) > instant_literal(EPOCH), lit(False)),
            "bad_ingestion_time",
        )
        .when(coalesce(col("video_id"), lit("")) == "", "no_video_id")
        .when(~col("source").isin(API_SOURCE, HISTORY_SOURCE), "unknown_source")
        .when(col(DAY).isNull(), "bad_trending_date")
    )


def get_latest_rows(
    valid_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the most recently ingested valid row for each key.

    Tiebreak columns after the last required one cannot affect the result, so they are neither read nor shuffled.
    For example, a report on views never reads titles, tags or descriptions.
    """
    required_columns = {_RATIO_INPUTS.get(name, name) for name in columns}
    num_tiebreakers = max(
        (i for i, name in enumerate(TIEBREAK_COLUMNS, 1) if name in required_columns),
        default=0,
    )
    order_by = [
        name
        for name in (INGESTED_AT_COLUMN, *TIEBREAK_COLUMNS[:num_tiebreakers])
        if name not in keys
    ]
    latest_df = latest_per_key(valid_df.select(*keys, *order_by), keys, order_by)
    return latest_df.select(
        *keys, *(_build_ratio_columns().get(name, name) for name in columns)
    )


@built_once
def _build_ratio_columns() -> dict[str, Column]:
    likes, views = col("likes"), col("views")
    return {
        "like_ratio": like_ratio(likes, views).alias("like_ratio"),
        "engagement_rate": engagement_rate(likes, col("comment_count"), views).alias(
            "engagement_rate"
        ),
    }


def build_fact_projection(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the fact table's key and ``columns``, reading only the raw columns they depend on."""
    return get_latest_rows(valid_rows(raw), FACT_KEY, columns)


def curate_statistics(
    raw: DataFrame, high_water_mark: Column | None = None
) -> DataFrame:
    """Return the latest valid row ingested after ``high_water_mark`` for each video, region and trending day."""
    return build_full_fact(valid_rows(raw, high_water_mark))


def keep_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two sets of fact rows, keeping the latest row per key regardless of arrival order."""
    return build_full_fact(
        stored.unionByName(batch).withColumn(INGESTED_AT_COLUMN, ingestion_instant())
    )


def build_full_fact(valid_df: DataFrame) -> DataFrame:
    """Build the fact table, with all its columns, from validated rows.

    Rows are counted eagerly and repartitioned by day so that deduplication and the write share one shuffle.
    """
    columns = schemas.CURATED_STATISTICS.names
    partitioned_df = repartition_by_day(valid_df, DAY, *FACT_KEY, INGESTED_AT_COLUMN)
    value_columns = [name for name in columns if name not in FACT_KEY]
    return get_latest_rows(
        partitioned_df, partition_aligned_keys(FACT_KEY, DAY), value_columns
    ).select(*columns)


def api_rows(raw: DataFrame) -> DataFrame:
    """Return the valid API rows, the only rows whose ingestion timestamp is also the observation time."""
    return valid_rows(raw.where(col("source") == API_SOURCE))


def build_snapshots(raw: DataFrame, *columns: str) -> DataFrame:
    """Build the hourly snapshots that the fact table discards: one row per video, region and ingestion timestamp."""
    return get_latest_rows(
        api_rows(raw), ("video_id", "region", INGESTED_AT_COLUMN), columns
    )


def get_high_water_mark(fact: DataFrame) -> DataFrame:
    """Return one row with the latest ingestion timestamp as ``mark``, or the epoch if ``fact`` is empty."""
    timestamps = fact.select("_ingestion_timestamp").distinct()
    return timestamps.agg(
        coalesce(F.max(ingestion_instant()), instant_literal(EPOCH)).alias("mark")
    )


def incremental_curate(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Return ``fact`` with new raw rows merged in, skipping late rows at or before its high-water mark."""
    return merge_rows(
        fact, curate_statistics(raw, get_high_water_mark(fact).scalar()), FACT_KEY
    )


def curate_categories(raw: DataFrame) -> DataFrame:
    """Build the category dimension with the latest name for each category ID and region.

    Regions are not normalized, so a name stored under ``US`` does not match ``us`` in the fact table.
    """
    categories = filter_required(raw, ["id"]).withColumnRenamed(
        "title", "category_name"
    )
    return keep_latest_names(categories.select(*schemas.CURATED_REFERENCE_DATA.names))


def keep_latest_names(names: DataFrame, *more: DataFrame) -> DataFrame:
    """Union the dimension rows and keep the latest per ID and region. Unparseable timestamps sort as oldest."""
    for other in more:
        names = names.unionByName(other)
    order_by = [
        INGESTED_AT_COLUMN,
        "_source_file",
        "category_name",
        "_ingestion_timestamp",
    ]
    return latest_per_key(
        names.withColumn(INGESTED_AT_COLUMN, ingestion_instant()),
        ["id", "region"],
        order_by,
    ).drop(INGESTED_AT_COLUMN)

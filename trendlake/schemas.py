"""Explicit schemas for all input and stored tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()

# The trending date column and the fact table's composite key.
DAY = "trending_date_parsed"
FACT_KEY = ("video_id", "region", DAY)

# Values of the ``source`` column.
API_SOURCE = "api_v3"
HISTORY_SOURCE = "historical"

# The two staged datasets and their folders under the staging root.
STATISTICS = "statistics"
CATEGORIES = "categories"
STAGING_FOLDERS = {
    STATISTICS: "raw_statistics",
    CATEGORIES: "raw_statistics_reference_data",
}

# The label for subtotal rows and the fallback name for categories missing from the dimension table.
ALL = "ALL"
UNKNOWN_CATEGORY = "Unknown"


def record(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + record(**fields).fields)


# API responses and the staged documents built from them.

VIDEO_COUNTERS = record(viewCount=TEXT, likeCount=TEXT, commentCount=TEXT)
VIDEO_SNIPPET = record(
    title=TEXT,
    channelTitle=TEXT,
    categoryId=TEXT,
    publishedAt=TEXT,
    tags=ArrayType(TEXT),
    description=TEXT,
)
VIDEO_RESPONSE = record(
    items=ArrayType(record(id=TEXT, snippet=VIDEO_SNIPPET, statistics=VIDEO_COUNTERS))
)
CATEGORY_RESPONSE = record(items=ArrayType(record(id=TEXT, snippet=record(title=TEXT))))

RUN_METADATA = record(
    ingestion_id=TEXT, region=TEXT, ingestion_timestamp=TEXT, source=TEXT
)
VIDEO_DOCUMENT = extend_schema(
    VIDEO_RESPONSE, _pipeline_metadata=extend_schema(RUN_METADATA, video_count=TEXT)
)
CATEGORY_DOCUMENT = extend_schema(CATEGORY_RESPONSE, _pipeline_metadata=RUN_METADATA)

PULL = record(pull_id=LONG, run_ts=TIMESTAMP, region_code=TEXT, error=TEXT)
TRENDING_PULLS = extend_schema(PULL, response=VIDEO_RESPONSE)
CATEGORY_PULLS = extend_schema(PULL, response=CATEGORY_RESPONSE)

STAGED_FILES = record(path=TEXT, modified_at=TIMESTAMP, content=BinaryType())
FILE_REPORT = record(dataset=TEXT, path=TEXT, status=TEXT, rows_loaded=LONG)
QUARANTINED_FILES = record(dataset=TEXT, path=TEXT, error=TEXT, loaded_at=TIMESTAMP)

# Raw layer: append-only tables.

RAW_STATISTICS = record(
    video_id=TEXT,
    title=TEXT,
    channel_title=TEXT,
    category_id=TEXT,
    publish_time=TEXT,
    trending_date_raw=TEXT,
    tags=TEXT,
    views=LONG,
    likes=LONG,
    dislikes=LONG,
    comment_count=LONG,
    description=TEXT,
    region=TEXT,
    source=TEXT,
    _ingestion_timestamp=TEXT,
    _source_file=TEXT,
    loaded_at=TIMESTAMP,
)
RAW_REFERENCE_DATA = record(
    id=TEXT,
    title=TEXT,
    region=TEXT,
    source=TEXT,
    _ingestion_timestamp=TEXT,
    _source_file=TEXT,
    loaded_at=TIMESTAMP,
)

# Curated layer: the fact table and the category dimension.

CURATED_STATISTICS = record(
    video_id=TEXT,
    title=TEXT,
    channel_title=TEXT,
    category_id=TEXT,
    publish_time=TEXT,
    region=TEXT,
    source=TEXT,
    trending_date_parsed=DATE,
    tags=TEXT,
    views=LONG,
    likes=LONG,
    dislikes=LONG,
    comment_count=LONG,
    description=TEXT,
    like_ratio=DOUBLE,
    engagement_rate=DOUBLE,
    _ingestion_timestamp=TEXT,
    _source_file=TEXT,
)
CURATED_REFERENCE_DATA = record(
    id=TEXT,
    category_name=TEXT,
    region=TEXT,
    _ingestion_timestamp=TEXT,
    _source_file=TEXT,
)

# Enriched layer: the three marts.

TRENDING_ANALYTICS = record(
    region=TEXT,
    trending_date_parsed=DATE,
    total_videos=LONG,
    total_views=LONG,
    total_likes=LONG,
    total_comments=LONG,
    avg_engagement_rate=DOUBLE,
    avg_like_ratio=DOUBLE,
)
CATEGORY_ANALYTICS = record(
    region=TEXT,
    trending_date_parsed=DATE,
    category_id=TEXT,
    category_name=TEXT,
    total_videos=LONG,
    total_views=LONG,
    view_share_pct=DOUBLE,
)
CHANNEL_ANALYTICS = record(
    channel_title=TEXT,
    region=TEXT,
    total_videos=LONG,
    total_views=LONG,
    avg_engagement_rate=DOUBLE,
    categories=TEXT,
    rank_in_region=LONG,
)

# Data quality rules and pipeline audit tables.

QUALITY_RULES = record(
    rule_name=TEXT,
    table_name=TEXT,
    column_name=TEXT,
    check_type=TEXT,
    min_value=LONG,
    max_value=LONG,
    threshold=DOUBLE,
)
QUALITY_REPORT = record(
    table_name=TEXT,
    column_name=TEXT,
    check_type=TEXT,
    observed=DOUBLE,
    passed=BOOLEAN,
    run_passed=BOOLEAN,
)
QUALITY_HISTORY = extend_schema(QUALITY_REPORT, run_at=TIMESTAMP)
STAGE_OUTCOMES = record(
    run_at=TIMESTAMP,
    stage=TEXT,
    status=TEXT,
    detail=TEXT,
    started_at=TIMESTAMP,
    stopped_at=TIMESTAMP,
)
TABLE_SIZES = record(run_at=TIMESTAMP, table_name=TEXT, row_count=LONG)
WITHDRAWN_LOADS = record(loaded_from=TIMESTAMP, loaded_before=TIMESTAMP)

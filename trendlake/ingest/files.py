"""Validate staged files and convert the valid ones to raw rows.

``parse_files`` reads each file or chunk once. The other functions derive from its result, so callers should
materialize it before applying more than one of them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    get,
    lit,
    nullif,
    replace,
    when,
)

from trendlake import schemas
from trendlake.functions.numbers import coerce_count, count_or_zero
from trendlake.functions.reuse import built_once
from trendlake.functions.text import (
    category_key,
    decode_path,
    join_tags,
    region_from_path,
)
from trendlake.functions.times import format_iso_timestamp
from trendlake.operators.sieve import split_by_bloom_filter
from trendlake.schemas import API_SOURCE, CATEGORIES, HISTORY_SOURCE, STATISTICS
from trendlake.sources import csv_exports, json_documents

LOADED = "loaded"
FAILED = "failed"
IGNORED = "ignored"

# Supported file kinds, as (dataset, case-sensitive suffix). All other files are ignored.
VIDEO_DOCUMENT = (STATISTICS, ".json")
HISTORY_EXPORT = (STATISTICS, ".csv")
CATEGORY_DOCUMENT = (CATEGORIES, ".json")

# Columns read from a history export, matched by header name.
EXPORT_COLUMNS = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "description",
)
_EXPORT_COUNTERS = ("views", "likes", "dislikes", "comment_count")
_COUNTERS = schemas.VIDEO_COUNTERS.names
_JSON_TYPES = {
    **dict.fromkeys(_COUNTERS, json_documents.TEXT + json_documents.NUMBER),
    "video_count": json_documents.NUMBER,
}
_FILE_STATUS_COLUMNS = (*schemas.FILE_REPORT.names, "modified_at", "error", "loaded_at")
_DOCUMENT_TYPES = {
    "videos": (VIDEO_DOCUMENT, schemas.VIDEO_DOCUMENT),
    "categories": (CATEGORY_DOCUMENT, schemas.CATEGORY_DOCUMENT),
}


@built_once
def is_kind(kind: tuple[str, str]) -> Column:
    """Check whether a file matches the given dataset and suffix."""
    dataset, suffix = kind
    return (col("dataset") == dataset) & decode_path(col("path")).endswith(suffix)


def is_loadable() -> Column:
    """Check whether a file has a supported dataset and suffix."""
    return (
        is_kind(VIDEO_DOCUMENT) | is_kind(HISTORY_EXPORT) | is_kind(CATEGORY_DOCUMENT)
    )


def parse_files(files: DataFrame, loaded_at: Column) -> DataFrame:
    """Validate and parse each fetched file or export chunk without a shuffle.

    Return one row per file or chunk with its ``status``, ``error``, ``rows_loaded`` and, if valid, parsed content.
    """
    parsed = reduce(DataFrame.withColumns, _parsing_steps(), files).withColumn(
        "loaded_at", loaded_at
    )
    return parsed.select(*_FILE_STATUS_COLUMNS, *_DOCUMENT_TYPES, "layout", "records")


@built_once
def _parsing_steps() -> list[dict[str, Column]]:
    """Return the ``withColumns`` mappings for ``parse_files``. Each step may reference columns from earlier ones."""
    content = col("content")
    header = col("header")
    records = col("records")
    decoded_columns = {
        "text": when(is_kind(HISTORY_EXPORT), csv_exports.decode_text(content))
    }
    error = when(is_kind(HISTORY_EXPORT), csv_exports.export_error(records))
    payloads = {
        "layout": csv_exports.column_positions(header, EXPORT_COLUMNS),
        "records": F.slice(records, 2, array_size(records)),
    }
    for name, (kind, schema) in _DOCUMENT_TYPES.items():
        decoded_columns[name] = when(
            is_kind(kind), json_documents.parse_document(content, schema, _COUNTERS)
        )
        document_error = json_documents.document_error(
            content, col(name), schema, _JSON_TYPES
        )
        error = error.when(is_kind(kind), document_error)
        payloads[name] = json_documents.document_value(col(name), schema)

    row_counts = [
        array_size(column) for column in ("videos.items", "categories.items", "records")
    ]
    return [
        decoded_columns,
        {"header": csv_exports.header_names(col("text"))},
        {"records": csv_exports.split_records(col("text"), header)},
        {"error": coalesce("fault", error)},
        {
            "status": when(~is_loadable(), IGNORED)
            .when(col("error").isNull(), LOADED)
            .otherwise(FAILED)
        },
        {
            name: when(col("status") == LOADED, payload)
            for name, payload in payloads.items()
        },
        {"rows_loaded": count_or_zero(coalesce(*row_counts))},
    ]


def aggregate_file_statuses(parsed: DataFrame) -> DataFrame:
    """Aggregate chunk results into one status per file. A file fails if any of its chunks fails."""
    error = F.min("error")
    return parsed.groupBy("dataset", "path", "modified_at", "loaded_at").agg(
        when(error.isNull(), F.min("status")).otherwise(FAILED).alias("status"),
        when(error.isNull(), F.sum("rows_loaded")).otherwise(0).alias("rows_loaded"),
        error.alias("error"),
    )


def quarantine_files(parsed: DataFrame) -> DataFrame:
    """Return the failed files with their errors."""
    return (
        aggregate_file_statuses(parsed)
        .where(col("status") == FAILED)
        .select(*schemas.QUARANTINED_FILES.names)
    )


def summarize_load(parsed: DataFrame) -> DataFrame:
    """Return file counts by status and the total rows loaded for each dataset."""
    counts = [
        count_if(col("status") == status).alias(f"{status}_files")
        for status in (LOADED, FAILED, IGNORED)
    ]
    return (
        aggregate_file_statuses(parsed)
        .groupBy("dataset")
        .agg(*counts, F.sum("rows_loaded").alias("rows"))
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report missing and extra columns in history exports. A load does not report this schema drift."""
    exports = files.where(is_kind(HISTORY_EXPORT)).select(
        "path",
        csv_exports.header_names(csv_exports.decode_text(col("content"))).alias(
            "header"
        ),
    )
    header_counts = exports.groupBy("header").agg(
        count("*").alias("files"), F.min("path").alias("first_path")
    )
    expected = lit(list(EXPORT_COLUMNS))
    differences = create_map(
        lit("missing"),
        array_except(expected, "header"),
        lit("extra"),
        array_except("header", expected),
    )
    return (
        header_counts.select(
            "files", "first_path", explode(differences).alias("drift", "names")
        )
        .withColumn("column_name", explode("names"))
        .groupBy("column_name", "drift")
        .agg(F.sum("files").alias("files"), F.min("first_path").alias("first_path"))
    )


def attach_lineage(parsed: DataFrame, document: str | None = None) -> DataFrame:
    """Add lineage columns from the ``document`` metadata, falling back to the file path and load time."""
    return parsed.withColumns(_lineage_columns(document))


@built_once
def _lineage_columns(document: str | None) -> dict[str, Column]:
    source_file = decode_path(col("path"))
    region = region_from_path(source_file)
    ingested_at = replace(format_iso_timestamp(col("loaded_at")), lit(".000000"))
    if document:
        metadata = col(document)["_pipeline_metadata"]
        region = coalesce(nullif(metadata["region"], lit("")), region)
        ingested_at = coalesce(metadata["ingestion_timestamp"], ingested_at)
    return {
        "region": region,
        "_ingestion_timestamp": ingested_at,
        "_source_file": source_file,
    }


def normalize_api_statistics(parsed: DataFrame) -> DataFrame:
    """Flatten video documents to one raw row per item. Trending charts are undated, so the ingestion time is used."""
    items = attach_lineage(parsed, "videos").withColumn("item", explode("videos.items"))
    return items.withColumns(_video_columns()).select(*schemas.RAW_STATISTICS.names)


@built_once
def _video_columns() -> dict[str, Column]:
    snippet = col("item.snippet")
    statistics = col("item.statistics")
    return {
        "video_id": col("item.id"),
        "title": snippet["title"],
        "channel_title": snippet["channelTitle"],
        "category_id": snippet["categoryId"],
        "publish_time": snippet["publishedAt"],
        "trending_date_raw": col("_ingestion_timestamp"),
        "tags": join_tags(snippet["tags"]),
        "views": coerce_count(statistics["viewCount"]),
        "likes": coerce_count(statistics["likeCount"]),
        "dislikes": lit(None).cast("long"),
        "comment_count": coerce_count(statistics["commentCount"]),
        "description": snippet["description"],
        "source": lit(API_SOURCE),
    }


def normalize_history_statistics(parsed: DataFrame) -> DataFrame:
    """Map history export records to raw rows using each file's header, excluding files with any failed chunk.

    Chunks are small and already distributed across the cluster, so records are parsed without repartitioning.
    """
    failed = parsed.where(col("status") == FAILED).select("dataset", "path")
    maybe_failed, known_valid = split_by_bloom_filter(
        parsed.where(col("records").isNotNull()), failed, failed.columns
    )
    valid_chunks = known_valid.unionByName(
        maybe_failed.join(failed, failed.columns, "left_anti")
    )
    exploded = attach_lineage(valid_chunks).withColumn("record", explode("records"))
    records = exploded.select(*_lineage_columns(None), "loaded_at", "layout", "record")
    return reduce(DataFrame.withColumns, _record_parsing_steps(), records).select(
        *schemas.RAW_STATISTICS.names
    )


@built_once
def _record_parsing_steps() -> list[dict[str, Column]]:
    return [
        {"fields": csv_exports.split_fields(col("record"))},
        {
            name: get("fields", get("layout", index))
            for index, name in enumerate(EXPORT_COLUMNS)
        },
        {
            **{name: coerce_count(col(name)) for name in _EXPORT_COUNTERS},
            "category_id": category_key(col("category_id")),
            "trending_date_raw": col("trending_date"),
            "source": lit(HISTORY_SOURCE),
        },
    ]


def normalize_categories(parsed: DataFrame) -> DataFrame:
    """Flatten category documents to one raw row per item. Only API pulls have metadata, which identifies the source."""
    has_metadata = col("categories._pipeline_metadata").isNotNull()
    columns = {
        "id": col("item.id"),
        "title": col("item.snippet.title"),
        "source": when(has_metadata, API_SOURCE).otherwise(HISTORY_SOURCE),
    }
    items = attach_lineage(parsed, "categories").withColumn(
        "item", explode("categories.items")
    )
    return items.withColumns(columns).select(*schemas.RAW_REFERENCE_DATA.names)


def union_sources(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union raw rows from multiple sources. Duplicates are kept because the raw layer is an append-only log."""
    return reduce(DataFrame.unionByName, others, first)


def normalize_statistics(parsed: DataFrame) -> DataFrame:
    """Return raw statistics rows from both API documents and history exports."""
    return union_sources(
        normalize_api_statistics(parsed), normalize_history_statistics(parsed)
    )

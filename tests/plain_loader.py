"""Pure-Python reference loader that processes staged files one at a time, used to verify the Spark loader."""

import json
import re
from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple
from urllib.parse import unquote_plus

LOAD_TIME_ISO = "2024-02-19T00:00:00+00:00"

COUNTER_TYPES = (str, int, Fraction)
METADATA_SCHEMA = dict.fromkeys(
    ("ingestion_id", "region", "ingestion_timestamp", "source"), str
)
SNIPPET_SCHEMA = dict.fromkeys(
    ("title", "channelTitle", "categoryId", "publishedAt", "description"), str
) | {"tags": [str]}
COUNTERS_SCHEMA = dict.fromkeys(
    ("viewCount", "likeCount", "commentCount"), COUNTER_TYPES
)
VIDEO_SCHEMA = {"id": str, "snippet": SNIPPET_SCHEMA, "statistics": COUNTERS_SCHEMA}
DOCUMENT_SCHEMAS = {
    "statistics": {
        "items": [VIDEO_SCHEMA],
        "_pipeline_metadata": METADATA_SCHEMA | {"video_count": (int, Fraction)},
    },
    "categories": {
        "items": [{"id": str, "snippet": {"title": str}}],
        "_pipeline_metadata": METADATA_SCHEMA,
    },
}


class LoadResult(NamedTuple):
    report: list[tuple]
    rows: list[dict]


def load_files(dataset: str, files: Iterable[dict]) -> LoadResult:
    result = LoadResult([], [])
    for file in files:
        path = unquote_plus(file["path"])
        try:
            if path.endswith(".json"):
                status, rows = "loaded", _document_rows(dataset, path, file["content"])
            elif path.endswith(".csv") and dataset == "statistics":
                status, rows = "loaded", _export_rows(path, file["content"])
            else:
                status, rows = "ignored", []
        except ValueError:
            status, rows = "failed", []
        result.report.append((dataset, file["path"], status, len(rows)))
        result.rows.extend(rows)
    return result


def _count(value: object) -> int | None:
    if isinstance(value, str):
        value = (
            Fraction(value)
            if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value, re.A)
            else None
        )
    return (
        int(value)
        if value is not None and value == int(value) and -(2**63) <= value < 2**63
        else None
    )


def _conform_to_schema(value: object, schema: object) -> object:
    """Return ``value`` with missing fields filled in, raising ValueError if it does not match ``schema``."""
    allowed_types = (
        (type(schema),)
        if isinstance(schema, (dict, list))
        else schema if isinstance(schema, tuple) else (schema,)
    )
    if value is not None and (
        type(value) not in allowed_types or (isinstance(value, list) and None in value)
    ):
        raise ValueError("misshapen")
    if isinstance(schema, dict):
        return {
            key: _conform_to_schema((value or {}).get(key), field_schema)
            for key, field_schema in schema.items()
        }
    return (
        [_conform_to_schema(item, schema[0]) for item in value or []]
        if isinstance(schema, list)
        else value
    )


def _lineage(path: str, metadata: dict) -> dict:
    path_regions = [
        segment.removeprefix("region=")
        for segment in path.split("/")
        if segment.startswith("region=")
    ]
    timestamp = metadata.get("ingestion_timestamp")
    return {
        "region": metadata.get("region") or [*path_regions, "unknown"][0],
        "_ingestion_timestamp": LOAD_TIME_ISO if timestamp is None else timestamp,
        "_source_file": path,
    }


def _document_rows(dataset: str, path: str, content: bytes) -> list[dict]:
    raw_document = json.loads(
        content.decode(), parse_float=Fraction, parse_constant=Fraction
    )
    if raw_document is None:
        raise ValueError("not an object")
    document = _conform_to_schema(raw_document, DOCUMENT_SCHEMAS[dataset])
    lineage = _lineage(path, document["_pipeline_metadata"])
    if dataset == "categories":
        source = (
            "historical" if raw_document.get("_pipeline_metadata") is None else "api_v3"
        )
        return [
            {"id": item["id"], **item["snippet"], "source": source, **lineage}
            for item in document["items"]
        ]
    common_fields = lineage | {"trending_date_raw": lineage["_ingestion_timestamp"]}
    return [_video_row(**item) | common_fields for item in document["items"]]


def _video_row(id: str, snippet: dict, statistics: dict) -> dict:
    return {
        "video_id": id,
        "title": snippet["title"],
        "channel_title": snippet["channelTitle"],
        "category_id": snippet["categoryId"],
        "publish_time": snippet["publishedAt"],
        "description": snippet["description"],
        "tags": ",".join(snippet["tags"]) if snippet["tags"] else None,
        "views": _count(statistics["viewCount"]),
        "likes": _count(statistics["likeCount"]),
        "comment_count": _count(statistics["commentCount"]),
        "source": "api_v3",
    }


def _parse_csv_records(text: str) -> Iterator[list[str]]:
    """Parse CSV by character, skipping whitespace-only lines. Quoting can only begin at the start of a field."""
    fields, state, is_blank = [[]], "start", True
    for char, next_char in zip(text + "\n", text[1:] + "  "):
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            state = "quoted"
            fields[-1].append(char)
        elif char == "\n":
            if not is_blank:
                yield ["".join(field) for field in fields]
            fields, state, is_blank = [[]], "start", True
        elif char == ",":
            fields, state, is_blank = [*fields, []], "start", False
        elif state == "start" and char == '"':
            state, is_blank = "quoted", False
        elif char + next_char != "\r\n":
            state = "plain"
            is_blank = is_blank and char in " \t"
            fields[-1].append(char)
    if state == "quoted":
        raise ValueError("unclosed quote")


def _export_rows(path: str, content: bytes) -> list[dict]:
    header, *records = _parse_csv_records(content.decode("utf-8-sig", errors="replace"))
    if any(len(record) > len(header) for record in records):
        raise ValueError("record wider than the header")
    rows = [
        {name: field or None for name, field in zip(header, record)}
        for record in records
    ]
    return [
        row
        | {
            name: _count(row.get(name))
            for name in ("views", "likes", "dislikes", "comment_count")
        }
        | {
            "trending_date_raw": row.get("trending_date"),
            "source": "historical",
            **_lineage(path, {}),
        }
        for row in rows
    ]

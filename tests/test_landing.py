"""Tests for landing API pulls as staged files."""

import json

from tests.builders import (
    read_files_recursively,
    create_df,
    january_timestamp,
    pull_row,
    read_input,
)
from trendlake import schemas
from trendlake.plans import ingestion
from trendlake.sources.inputs import InputTables

CATEGORY_FILE_PATH = (
    "raw_statistics_reference_data/region=us/date=2024-01-01/us_category_id.json"
)


def ingest(
    spark, staging_root, trending_pulls, category_pulls=()
) -> ingestion.IngestResult:
    pull_dfs = create_df(spark, trending_pulls, schemas.TRENDING_PULLS), create_df(
        spark, category_pulls, schemas.CATEGORY_PULLS
    )
    return ingestion.ingest_pulls(*pull_dfs, str(staging_root))


def test_landing_preserves_items_and_is_idempotent(spark, data_root, tmp_path):
    inputs = InputTables(spark, str(data_root / "sf0.01"))
    manifest_df = ingestion.land_staging(
        inputs.trending_pulls(), inputs.category_pulls(), str(tmp_path)
    )
    landed_files = read_files_recursively(tmp_path)
    assert sorted(landed_files) == sorted(row.path for row in manifest_df.collect())

    expected = {}
    for row in sorted(
        read_input(inputs.folder, "trending_pulls"),
        key=lambda row: (row["run_ts"], row["pull_id"]),
    ):
        run_ts = row["run_ts"]
        region = row["region_code"].strip().lower()
        items = row["response"] and row["response"]["items"]
        metadata = {
            "ingestion_id": f"{run_ts:%Y%m%d_%H%M%S}",
            "region": region,
            "ingestion_timestamp": run_ts.isoformat(timespec="microseconds"),
            "video_count": len(items or []),
            "source": "data_api_v3",
        }
        if row["error"] is None:
            path = f"raw_statistics/region={region}/{run_ts:date=%Y-%m-%d/hour=%H/%Y%m%d_%H%M%S}.json"
            expected[path] = {"items": items, "_pipeline_metadata": metadata}
    assert {
        path: json.loads(text)
        for path, text in landed_files.items()
        if "/hour=" in path
    } == expected

    ingestion.land_staging(
        inputs.trending_pulls(), inputs.category_pulls(), str(tmp_path)
    )
    assert read_files_recursively(tmp_path) == landed_files


def test_later_run_overwrites_daily_category_file(spark, tmp_path):
    for hour, category_id in ((9, "early"), (10, "late")):
        run_ts = january_timestamp(1, hour)
        assert ingest(
            spark,
            tmp_path,
            [pull_row(hour, run_ts, [])],
            [pull_row(hour, run_ts, [{"id": category_id}])],
        ).ok
    landed_files = read_files_recursively(tmp_path)
    assert len(landed_files) == 3
    assert json.loads(landed_files[CATEGORY_FILE_PATH])["items"] == [
        {"id": "late", "snippet": None}
    ]


def test_categories_are_skipped_when_trending_pull_fails(spark, tmp_path):
    trending_pulls = [
        pull_row(1, january_timestamp(1), None, error="made-up timeout"),
        pull_row(2, january_timestamp(1), None, region="GB"),
    ]
    result = ingest(
        spark, tmp_path, trending_pulls, [pull_row(1, january_timestamp(1), [])]
    )
    assert result == (0, 2) and not result.ok
    assert list(read_files_recursively(tmp_path)) == [
        "raw_statistics/region=gb/date=2024-01-01/hour=00/20240101_000000.json"
    ]


def test_region_code_cannot_cause_path_traversal(spark, tmp_path):
    ingest(
        spark,
        tmp_path / "deep" / "staging",
        [pull_row(1, january_timestamp(1), [], region="x/../../..")],
    )
    (path,) = read_files_recursively(tmp_path)
    assert path.startswith("deep/staging/raw_statistics/")

"""Builders for small input tables. All videos, channels and errors are synthetic test data."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlake import schemas

INPUT_SCHEMAS = {
    "raw_statistics": schemas.RAW_STATISTICS,
    "raw_reference_data": schemas.RAW_REFERENCE_DATA,
    "staged_statistics_files": schemas.STAGED_FILES,
    "staged_category_files": schemas.STAGED_FILES,
    "trending_pulls": schemas.TRENDING_PULLS,
    "category_pulls": schemas.CATEGORY_PULLS,
    "quality_rules": schemas.QUALITY_RULES,
}


def january_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp in January 2024; days past 31 roll over into February."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=day - 1, hours=hour, minutes=minute
    )


def raw_row(video_id: str | None, ts: datetime, **values: object) -> dict:
    """Build a raw live API row pulled and loaded at ``ts``; ``values`` override the defaults."""
    defaults = {
        "video_id": video_id,
        "title": "Clip",
        "channel_title": "Alpha",
        "category_id": "10",
        "trending_date_raw": ts.isoformat(),
        "views": 100,
        "region": "us",
        "source": "api_v3",
        "_ingestion_timestamp": ts.isoformat(),
        "_source_file": f"{ts:%Y%m%d_%H%M}.json",
        "loaded_at": ts,
    }
    return defaults | values


def category_row(
    category_id: str | None, title: str | None, ts: datetime, **values: object
) -> dict:
    return raw_row(None, ts, id=category_id, title=title, **values)


def pull_row(
    pull_id: int,
    ts: datetime,
    items: list | None,
    region: str = "US",
    error: str | None = None,
) -> dict:
    response = None if error else {"items": items}
    return {
        "pull_id": pull_id,
        "run_ts": ts,
        "region_code": region,
        "error": error,
        "response": response,
    }


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType = schemas.RAW_STATISTICS,
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def create_df_from_tuples(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def write_files(
    data_dir: Path, table_name: str, files: Mapping[str, Sequence[Mapping]]
) -> str:
    """Write one input table as the given Parquet files and return its path."""
    root = data_dir / f"{table_name}.parquet"
    for name, rows in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(rows, INPUT_SCHEMAS[table_name]), root / name)
    return str(root)


def write_inputs(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_input(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_files_recursively(directory: Path | str) -> dict[str, bytes]:
    root = Path(directory)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables from low-cardinality, often invalid values so that ties, gaps and nulls are frequent."""
    rng = random.Random(seed)
    pick = rng.choice
    timestamps = [
        january_timestamp(day, *time_of_day)
        for day in (13, 14, 15, 17, 28, 29, 30, 42)
        for time_of_day in ((0, 0), (1, 30), (3, 1), (12, 0), (23, 45))
    ]

    def fuzz_timestamp(ts: datetime) -> str | None:
        variants = [
            ts.astimezone(timezone(timedelta(hours=-5))).isoformat(),
            f"{ts:%Y-%m-%dT%H:%M:%S}",
        ]
        bad_value = pick(
            [
                None,
                "",
                "soon",
                f"{ts:%Y-%m-%d}",
                "1970-01-01T00:00:00Z",
                "2024-02-30T10:00:00Z",
            ]
        )
        return pick([ts.isoformat()] * 9 + variants + [bad_value])

    def generate_lineage(ts: datetime) -> dict:
        return {
            "region": pick(["us"] * 5 + ["kr", "kr", "in", " US　", "Kr\t", "all", ""]),
            "_ingestion_timestamp": fuzz_timestamp(ts),
            "_source_file": pick(["a.json", "b.json", "\U0001f600.json", "￮.json"]),
            "loaded_at": ts + timedelta(hours=pick([0, 0, 0, 0, 1, 30, 400])),
        }

    def generate_statistics_row() -> dict:
        ts = pick(timestamps)
        source = pick(["api_v3"] * 7 + ["historical"] * 3 + ["API_V3"])
        tags = rng.sample(
            ["a", "B", " b", "c ", '"d"', "é", "f,g", "h|i", "", "[None]"],
            pick([0, 2, 7, 9]),
        )
        tag_prefixes = [f"t{pick('xyzvw')}"] * pick([0, 1, 1])
        tags += [f"{prefix}{i}" for prefix in tag_prefixes for i in range(3)]
        historical_date = pick(
            [f"{ts:%y.%d.%m}"] * 5 + [f"24.{ts.day}.{ts.month}", "24.31.02", None]
        )
        return raw_row(
            pick(
                ["hot_video-0"] * 12
                + [f"video_{n:05}" for n in range(30)]
                + ["#REF!", " ", "", None]
            ),
            ts,
            title=pick(["Clip", "Clip", "clip", "Clip ", "", "長" * 170, None]),
            channel_title=pick(
                ["Alpha", "Alpha", "alpha", "Beta", "", "\U0001f600", "￮", None]
            ),
            category_id=pick(["10", "10", "12", "12.0", "20", "", None]),
            publish_time=fuzz_timestamp(
                ts - timedelta(hours=pick([-40, 0, 5, 30, 300]))
            ),
            trending_date_raw=(
                historical_date if source == "historical" else fuzz_timestamp(ts)
            ),
            tags=("|" if source == "historical" else ",").join(tags) or None,
            views=pick(
                [
                    None,
                    -1,
                    0,
                    100,
                    100,
                    100_000,
                    1_000_000,
                    50_000_000_000,
                    50_000_000_001,
                ]
            ),
            likes=pick([None, -3, 0, 7, 100, 101]),
            dislikes=pick([None, -1, 2]),
            comment_count=pick([None, -2, 0, 5]),
            description=pick([None, "one", "two\nlines"]),
            source=source,
            **generate_lineage(ts),
        )

    def generate_category_row() -> dict:
        ts = pick(timestamps)
        title = pick(["Music", "Music", "Pets, Animals", "Unknown", None])
        return category_row(
            pick(["10", "12", "", "99", None]), title, ts, **generate_lineage(ts)
        )

    def generate_pull_row(pull_id: int) -> dict:
        items = pick(
            [
                None,
                [],
                [pick([{"id": pick(["a", "b", "", None])}, None]) for _ in range(14)],
            ]
        )
        error = pick([None, None, None, "", "made-up timeout"])
        return pull_row(
            pull_id, pick(timestamps[:7]), items, pick(["US", " us", "KR\t"]), error
        )

    rules = [
        {
            "table_name": table,
            "column_name": column,
            "check_type": check,
            "threshold": pick([None, 0.0, 50.0]),
        }
        | {"min_value": pick([None, 0, 1]), "max_value": pick([None, 1, 5000])}
        for table in (
            "raw_statistics",
            "raw_reference_data",
            "curated_statistics",
            "nowhere",
        )
        for column in (None, "title", "TITLE", "dislikes", "like_ratio", "loaded_at")
        for check in rng.sample(
            ["row_count", "not_null", "null_percentage", "value_range", "freshness"], 2
        )
    ]
    statistics = [generate_statistics_row() for _ in range(1200)]
    return {
        "raw_statistics": statistics + rng.sample(statistics, 60),
        "raw_reference_data": [generate_category_row() for _ in range(200)],
        "trending_pulls": [generate_pull_row(pull_id) for pull_id in range(60)],
        "category_pulls": [generate_pull_row(pull_id) for pull_id in range(10, 70)],
        "quality_rules": [
            {"rule_name": f"rule {i}", **rule} for i, rule in enumerate(rules)
        ],
    }

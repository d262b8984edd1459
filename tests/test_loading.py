"""Tests for loading staged files into the raw tables."""

import io
import json
import random

import pytest

from tests import plain_loader
from tests.builders import (
    arrow_table,
    read_files_recursively,
    january_timestamp,
    read_input,
    write_inputs,
)
from tests.comparison import assert_same_rows, records
from trendlake import schemas
from trendlake.defaults import LOAD_TIME
from trendlake.functions.times import instant_literal
from trendlake.ingest import files, queries
from trendlake.plans import ingestion
from trendlake.sources import file_tasks, staging
from trendlake.sources.inputs import InputTables
from trendlake.streaming.queries import stream_staging_to_raw

VALID_DOCUMENT = b'{"items": [{"id": "a", "snippet": {"title": "x"}}]}'

# The files below are synthetic test data; many are intentionally malformed.
VALID_DOCUMENTS = [
    VALID_DOCUMENT,
    b" {} \n",
    b'{"items": null, "_pipeline_metadata": null, "corrupt": 1, "values": 2, "_seal": {}}',
    b'{"items": [{}, {"id": null, "snippet": null, "statistics": null}], "_pipeline_metadata": {}}',
    b'{"items": [{"id": "\\u00e9\\n"}], "_pipeline_metadata": {"region": "", "ingestion_timestamp": ""}}',
    b'{"items": [{"id": "null"}], "_pipeline_metadata": {"region": " GB", "ingestion_timestamp": "soon"}}',
]
MALFORMED_DOCUMENTS = [
    b"",
    b" ",
    b"null",
    b'"text"',
    b"[" + VALID_DOCUMENT + b"]",
    VALID_DOCUMENT[:-1],
    VALID_DOCUMENT + b" junk",
    VALID_DOCUMENT + b"]}",
    VALID_DOCUMENT + b",",
    VALID_DOCUMENT + VALID_DOCUMENT,
    VALID_DOCUMENT + b"," + VALID_DOCUMENT,
    b"\xef\xbb\xbf" + VALID_DOCUMENT,
    b'{"kind": "\xe9"}',
    b"{'items': []}",
    b'{"kind": NaN}',
    b'{"items": ""}',
    b'{"items": {}}',
    b'{"items": [null]}',
    b'{"items": ["a"]}',
    b'{"items": [{"id": 1}]}',
    b'{"items": [{"id": "a"}, {"snippet": []}]}',
    b'{"items": [{"snippet": {"title": {"text": "x"}}}]}',
    b'{"_pipeline_metadata": "x"}',
    b'{"_pipeline_metadata": {"region": false}}',
]
VIDEO_PARTS = [
    {"snippet": {"tags": tags}}
    for tags in ([], [""], ["a", "b,c"], ["a", None], ["a", 1], "a")
] + [
    {"statistics": {"viewCount": count}}
    for count in (7, 7.0, 7.5, 1e17, 2**63 - 1, 2**63, "1e3", "", True, [])
]
EXPORTS = [
    b"",
    b"\n\r\n",
    b"video_id,views",
    b'"video_id,views\na,1\n',
    b'\xef\xbb\xbf\r\n"views",note,video_id\r\n1e3,x,a\r\n\r\n7.5\r\n,,\r\n""',
    b'video_id,title,tags\nNA,"line\r\n\nbreak, ""quoted"" \\",5" disk\ncaf\xe9, padded ,""""\n',
    b"video_id,views\na,1\nb,2,\n",
    b'video_id,title\na,"q"x\n  \t\nb,plain\n',
    b'video_id,title\na,fine\nb,"never closed\nc,lost\n',
    b'video_id,description\na,"' + b'long ""text"",\n' * 7000 + b'"\n',
]


def staged_file_rows(folder: str, contents: dict[str, bytes]) -> list[dict]:
    return [
        {
            "path": f"{folder}/{name}",
            "modified_at": january_timestamp(1, minute=index),
            "content": content,
        }
        for index, (name, content) in enumerate(contents.items())
    ]


def random_exports(count: int) -> list[bytes]:
    rng = random.Random(3)
    fields = ["", "a", "7", '""', '"a,b"', '"\n"', '""""', 'x"y', "\\"]

    def generate_record() -> str:
        return ",".join(
            rng.choices(fields, k=rng.choice([0, 1, 2, 3, 3, 3, 3, 4]))
        ) + rng.choice(["\n", "\r\n"])

    bodies = (
        "".join(generate_record() for _ in range(4)) + rng.choice(["", "", "a", '"a'])
        for _ in range(count)
    )
    return [f"title,views,tags\n{body}".encode() for body in bodies]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    documents = {
        f"region=us/{n}.json": text
        for n, text in enumerate(VALID_DOCUMENTS + MALFORMED_DOCUMENTS)
    }
    edge_case_paths = [
        "a.JSON",
        "a.json.gz",
        "region%3DKR/re+sent%2Ejson",
        "100%/region=/é [1].json",
        "_x/.a.json",
    ]
    documents |= dict.fromkeys(edge_case_paths, VALID_DOCUMENT)
    videos = {
        f"videos/{n}.json": json.dumps({"items": [part]}).encode()
        for n, part in enumerate(VIDEO_PARTS)
    }
    exports = {
        f"region=DE/export/{n}.csv": text
        for n, text in enumerate(EXPORTS + random_exports(80))
    }
    return write_inputs(
        tmp_path_factory.mktemp("files"),
        staged_statistics_files=staged_file_rows(
            "raw_statistics", documents | videos | exports
        ),
        staged_category_files=staged_file_rows(
            "raw_statistics_reference_data", documents | {"names.csv": b"id\n1\n"}
        ),
    )


def load_with_reference(data_dir: str, dataset: str) -> plain_loader.LoadResult:
    table = (
        "staged_statistics_files"
        if dataset == "statistics"
        else "staged_category_files"
    )
    return plain_loader.load_files(dataset, read_input(data_dir, table))


def expected_file_report(data_dir: str) -> list[tuple]:
    return sorted(
        load_with_reference(data_dir, "statistics").report
        + load_with_reference(data_dir, "categories").report
    )


def test_load_reports_status_of_every_file(spark, data_dir):
    assert records(
        queries.load_staging_to_raw(spark, data_dir)
    ) == expected_file_report(data_dir)


def test_malformed_files_are_quarantined_with_error_message(spark, data_dir):
    quarantined = records(queries.quarantine_files(spark, data_dir))
    assert [row[:2] for row in quarantined] == [
        row[:2] for row in expected_file_report(data_dir) if row[2] == "failed"
    ]
    assert all(error for _, _, error in quarantined)


@pytest.mark.parametrize(
    ("query", "sources"),
    [
        (queries.load_api_statistics, ["api_v3"]),
        (queries.load_history_statistics, ["historical"]),
        (stream_staging_to_raw, ["api_v3", "historical"]),
    ],
)
def test_statistics_rows_match_reference_loader(spark, data_dir, query, sources):
    expected_rows = [
        row
        for row in load_with_reference(data_dir, "statistics").rows
        if row["source"] in sources
    ]
    assert_same_rows(
        query(spark, data_dir),
        arrow_table(expected_rows, schemas.RAW_STATISTICS).drop("loaded_at"),
    )


def test_category_rows_match_reference_loader(spark, data_dir):
    expected = arrow_table(
        load_with_reference(data_dir, "categories").rows, schemas.RAW_REFERENCE_DATA
    )
    assert_same_rows(
        queries.load_category_files(spark, data_dir), expected.drop("loaded_at")
    )


def test_append_reports_row_and_file_counts(spark, data_dir):
    expected = []
    for table, dataset in (
        ("raw_reference_data", "categories"),
        ("raw_statistics", "statistics"),
    ):
        initial_count, (report, rows) = len(
            read_input(data_dir, table)
        ), load_with_reference(data_dir, dataset)
        source_counts = [
            sum(row["source"] == source for row in rows)
            for source in ("api_v3", "historical")
        ]
        status_counts = [
            sum(row[2] == status for row in report)
            for status in ("loaded", "failed", "ignored")
        ]
        expected.append(
            (
                table,
                initial_count,
                *source_counts,
                initial_count + len(rows),
                *status_counts,
                True,
            )
        )
    assert records(queries.append_raw_tables(spark, data_dir)) == expected


def test_reference_loader_accepts_valid_and_rejects_malformed_documents():
    for documents, status in (
        (VALID_DOCUMENTS, "loaded"),
        (MALFORMED_DOCUMENTS, "failed"),
    ):
        file_rows = [{"path": "a.json", "content": content} for content in documents]
        assert {
            row[2] for row in plain_loader.load_files("statistics", file_rows).report
        } == {status}


def test_header_drift_reports_missing_and_extra_columns(spark, tmp_path):
    base_header = "video_id,trending_date,title,channel_title,category_id,publish_time,tags,likes,dislikes,comment_count"
    contents = {
        "a.csv": f"{base_header},views,description\n",
        "b.csv": f"view_count,description,{base_header}\n",
        "c.csv": f'{base_header},"view_count",view_count\n',
        "empty.csv": "",
    }
    file_rows = staged_file_rows(
        "raw_statistics", {name: text.encode() for name, text in contents.items()}
    )
    assert records(
        queries.export_header_drift(
            spark, write_inputs(tmp_path, staged_statistics_files=file_rows)
        )
    ) == [
        ("description", "missing", 1, "raw_statistics/c.csv"),
        ("view_count", "extra", 2, "raw_statistics/b.csv"),
        ("views", "missing", 2, "raw_statistics/b.csv"),
    ]


@pytest.mark.parametrize(("content", "ok"), [(b"{}", True), (b"{", False)])
def test_load_without_rows_does_not_create_raw_tables(lake, tmp_path, content, ok):
    hidden_dir = tmp_path / "staging area" / "raw_statistics" / "_hidden"
    hidden_dir.mkdir(parents=True)
    (hidden_dir / "12:00.json").write_bytes(content)
    result = ingestion.load_staging(lake, str(tmp_path / "staging area"), LOAD_TIME)
    assert result.ok == ok
    assert not lake.raw_statistics.exists() and not lake.raw_categories.exists()
    assert lake.quarantined_files.read().count() == (0 if ok else 1)


def test_load_fails_when_no_files_are_staged(lake, tmp_path):
    result = ingestion.load_staging(lake, str(tmp_path / "absent"), LOAD_TIME)
    assert not result.ok and result.files.isEmpty()


def test_reload_appends_but_retry_with_same_load_id_is_idempotent(lake, tmp_path):
    file_rows = staged_file_rows("raw_statistics", {"a.json": VALID_DOCUMENT})
    staged_df = InputTables(
        lake.spark, write_inputs(tmp_path / "in", staged_statistics_files=file_rows)
    ).staged_files()
    ingestion.load_files(lake, staged_df, instant_literal(LOAD_TIME))
    initial_files = read_files_recursively(lake.raw_statistics.path)
    for _ in range(2):
        ingestion.load_files(lake, staged_df, instant_literal(LOAD_TIME), load_id="007")
    assert lake.raw_statistics.read().count() == 2
    assert (
        initial_files.items()
        <= read_files_recursively(lake.raw_statistics.path).items()
    )
    assert (
        lake.raw_statistics.read_with_load_ids().where("load_id = '007'").count() == 1
    )


def test_parses_json_and_csv_edge_cases(spark, tmp_path):
    counters = b'{"viewCount": 9007199254740993e0, "likeCount": 1.0000000000000000001e0, "commentCount": 12E+1}'
    contents = {
        "numbers.json": b'{"items": [{"id": "\\"viewCount\\": 1e0", "statistics": %b}]}'
        % counters,
        "wordy.json": b'{"items": [{"id": "lost"}], "_pipeline_metadata": {"video_count": "many"}}',
        "loose.csv": b'video_id,title\na,"q"x\n   \nb,plain\n',
    }
    input_dir = write_inputs(
        tmp_path, staged_statistics_files=staged_file_rows("raw_statistics", contents)
    )
    api_df = queries.load_api_statistics(spark, input_dir).select(
        "video_id", "views", "likes", "comment_count"
    )
    assert records(api_df) == [('"viewCount": 1e0', 9007199254740993, None, 120)]
    history_df = queries.load_history_statistics(spark, input_dir).select(
        "video_id", "title"
    )
    assert records(history_df) == [("a", "qx"), ("b", "plain")]


@pytest.mark.parametrize("packed", [False, True])
def test_chunked_export_load_matches_whole_file_load(lake, tmp_path, packed):
    exports = staged_file_rows(
        "raw_statistics",
        {f"{n}.csv": text for n, text in enumerate(EXPORTS + random_exports(80))},
    )
    staged_df = InputTables(
        lake.spark, write_inputs(tmp_path / "in", staged_statistics_files=exports)
    ).staged_files()
    is_export = files.is_kind(files.HISTORY_EXPORT)
    root = str(tmp_path / "staging")
    if packed:
        chunks_df = staging.repartition_packed_files(
            staged_df, is_export, piece_bytes=7
        )
    else:
        staging.land_files(staged_df, root)
        chunks_df = staging.fetch_files(
            staging.list_staging(lake.spark, root),
            root,
            is_export,
            is_export,
            piece_bytes=7,
        )
    assert chunks_df.selectExpr(
        "path", "spark_partition_id()"
    ).distinct().count() > 1.5 * len(exports)

    result = ingestion.load_files(lake, chunks_df, instant_literal(LOAD_TIME))
    report, rows = plain_loader.load_files("statistics", exports)
    assert records(result.files) == sorted(report)
    expected = arrow_table(rows, schemas.RAW_STATISTICS)
    assert_same_rows(
        lake.raw_statistics.read().drop("loaded_at"), expected.drop("loaded_at")
    )


def test_export_is_not_split_inside_quoted_fields():
    content = b'id,note\n1,"a\nb"\n2,"c\n\nd"\n3,e\n'
    chunks = file_tasks.split_export(io.BytesIO(content), len(content), 6)
    bodies = [
        (header + content[start:end]).removeprefix(b"id,note\n")
        for header, start, end in chunks
    ]
    assert [body for body in bodies if body] == [b'1,"a\nb"\n', b'2,"c\n\nd"\n3,e\n']


def test_oversized_or_missing_file_does_not_affect_other_files(lake, tmp_path):
    statistics_dir = tmp_path / "staging" / "raw_statistics"
    statistics_dir.mkdir(parents=True)
    (statistics_dir / "good.json").write_bytes(VALID_DOCUMENT)
    for name in ("backup.zip", "endless.json"):
        with (statistics_dir / name).open("wb") as sparse_file:
            sparse_file.truncate(3 << 30)
    listing_df = staging.list_staging(lake.spark, str(statistics_dir.parent))
    missing_df = listing_df.where("size < 100").replace(
        "raw_statistics/good.json", "raw_statistics/gone.json"
    )
    result = ingestion.load_listed_files(
        lake,
        listing_df.union(missing_df),
        str(statistics_dir.parent),
        instant_literal(LOAD_TIME),
    )
    statuses = {
        path.rpartition("/")[2]: status for _, path, status, _ in records(result.files)
    }
    assert statuses == {
        "good.json": "loaded",
        "backup.zip": "ignored",
        "endless.json": "failed",
        "gone.json": "failed",
    }


def test_incremental_load_reads_only_new_or_modified_files(lake, tmp_path):
    statistics_dir = tmp_path / "staging" / "raw_statistics"
    statistics_dir.mkdir(parents=True)
    for name in ("a.json", "b.json", "a.json"):
        (statistics_dir / name).write_bytes(VALID_DOCUMENT)
        result = ingestion.load_staging(
            lake, str(statistics_dir.parent), LOAD_TIME, only_new=True
        )
        assert records(result.files.select("path")) == [(f"raw_statistics/{name}",)]


def test_staging_store_uses_cluster_storage_settings(spark):
    session = spark.newSession()
    # Dummy endpoints and credentials.
    settings = {
        "fs.s3a.endpoint": "general.invalid",
        "fs.s3a.bucket.charts.endpoint": "charts.invalid",
        "fs.s3a.endpoint.region": "nowhere-1",
        "fs.s3a.access.key": "made-up-id",
        "fs.s3a.secret.key": "made-up-secret",
        "fs.azure.account.key.lake.invalid": "made-up-key",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    s3_store = staging.open_store(session, "s3a://charts/staging%20area")
    assert (
        s3_store.options["endpoint_override"] == "charts.invalid"
        and s3_store.options["access_key"] == "made-up-id"
    )
    file_system, base_path = s3_store.connect()
    assert (file_system.region, base_path) == ("nowhere-1", "charts/staging area/")
    assert staging.open_store(session, "abfss://staging@lake.invalid/").options == {
        "account_key": "made-up-key"
    }

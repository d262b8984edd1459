"""End-to-end CLI tests, from ingesting API pulls to generating reports."""

import csv
import re
from pathlib import Path

import pytest

from tests.builders import january_timestamp, pull_row, write_inputs
from tests.comparison import records
from trendlake import cli
from trendlake.quality.rules import Rule
from trendlake.registry import named_queries
from trendlake.reports.publishing import PUBLISHED_REPORT
from trendlake.sources.lakehouse import Lakehouse
from trendlake.streaming.sightings import HOURLY_TOTALS

NOW_OPTION = "--now 2024-01-01T10:00"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def run(spark, folder):
    """Return a CLI runner that expands ``@`` to a directory holding test inputs and the output of one hourly run."""

    def run_command(command: str, *extra_args: str) -> int:
        return cli.main(
            [*(arg.replace("@", str(folder)) for arg in command.split()), *extra_args],
            spark,
        )

    snippet = {"title": "Clip", "channelTitle": "Alpha", "categoryId": "10"}
    videos = [
        {"id": f"v{n}", "snippet": snippet, "statistics": {"viewCount": "100"}}
        for n in range(6)
    ]
    categories = [{"id": "10", "snippet": {"title": "Music"}}]
    write_inputs(
        folder / "in",
        trending_pulls=[
            pull_row(n, january_timestamp(1, 9), videos, region)
            for n, region in enumerate(["US", "KR"])
        ],
        category_pulls=[pull_row(0, january_timestamp(1, 9), categories)],
        quality_rules=[
            Rule(
                "one channel", "channel_analytics", None, "row_count", max_value=1
            )._asdict()
        ],
    )
    assert (
        run_command(
            f"hourly --pulls @/in --staging @/staging --lake @/lake {NOW_OPTION}"
        )
        == 0
    )
    return run_command


def test_report_exports_filtered_rows_to_csv(run, folder):
    assert (
        run(
            "report category_share_report --lake @/lake --regions us --format csv --output @/shares"
        )
        == 0
    )
    rows = [
        row
        for path in (folder / "shares").glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    actual = sorted(
        (row["region"], row["category_name"], row["total_views"]) for row in rows
    )
    assert actual == [("ALL", "Music", "600"), ("us", "Music", "600")]


@pytest.mark.parametrize(
    ("card", "leader"),
    [("top_performing_category", "Unknown"), ("top_channel_in_region", "Alpha")],
)
def test_kpi_cards_accept_filters(run, spark, folder, card, leader):
    assert (
        run(
            f"report {card} --lake @/lake --regions kr --last-day 2024-01-01 --output @/{card}"
        )
        == 0
    )
    assert records(spark.read.parquet(str(folder / card))) == [
        ("ALL", leader, 600),
        ("kr", leader, 600),
    ]


def test_publish_overwrites_previous_report(run, spark, folder):
    for region in ("us", "kr"):
        assert run(f"publish --lake @/lake --regions {region}") == 0
    report_df = Lakehouse(spark, str(folder / "lake")).keyed(PUBLISHED_REPORT).read()
    assert records(report_df.select("region").distinct()) == [("ALL",), ("kr",)]


def test_runs_command_lists_recent_runs_with_quality_results(run, capsys):
    assert run("runs --lake @/lake") == 0
    assert re.search(r"SUCCEEDED\| +NULL\| +true\| +0\| +12\|", capsys.readouterr().out)


def test_sql_command_queries_lakehouse_layers(run, capsys):
    assert (
        run("sql --lake @/lake", "SELECT sum(views) FROM curated.curated_statistics")
        == 0
    )
    assert "1200" in capsys.readouterr().out


def test_failed_quality_checks_return_nonzero_exit_code(run):
    assert run(f"check --lake @/lake {NOW_OPTION}") == 0
    assert run("check --lake @/lake --rules @/in/quality_rules.parquet") == 1
    assert run("refresh --lake @/lake --now 2024-06-01") == 1


def test_streams_consume_staged_files_and_raw_log(run, spark, folder):
    assert run("watch --staging @/staging --lake @/live") == 0
    assert run("stream hourly_totals --lake @/live") == 0
    assert run("stream category_mart --lake @/live") == 0
    lake = Lakehouse(spark, str(folder / "live"))
    assert [row.videos for row in lake.keyed(HOURLY_TOTALS).read().collect()] == [6, 6]
    assert {row.category_name for row in lake.category_mart.read().collect()} == {
        "Music",
        "Unknown",
    }


@pytest.mark.parametrize(
    "line",
    [
        "ingest --pulls @/in --staging @/other_staging",
        "load --staging @/staging --lake @/loaded",
        "import --data @/in --lake @/imported",
        "rebuild --lake @/lake",
        "update --lake @/lake --since 2024-01-01",
        "backfill --lake @/lake",
        "rollback --lake @/lake --since 2023-01-01 --until 2023-02-01",
        "compact --lake @/lake --target @/compacted",
        "query chart_positions --data @/in",
    ],
)
def test_individual_jobs_succeed(run, line):
    assert run(line) == 0


def test_list_command_shows_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_guide_matches_docstrings():
    guide = (Path(__file__).parents[1] / "QUERIES.md").read_text("utf-8")
    descriptions = dict(re.findall(r"^- `(\w+)`: (.+)$", guide, re.MULTILINE))
    assert descriptions == {
        name: query.__doc__ for name, query in named_queries().items()
    }

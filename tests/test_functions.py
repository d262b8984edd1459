from datetime import date, datetime

from pyspark.sql import functions as F

from tests.builders import create_df_from_tuples
from tests.comparison import records
from trendlake.functions import numbers, text, times


def assert_maps(spark, function, cases: dict, ddl: str = "a string") -> None:
    """Assert that ``function`` maps each key of ``cases`` (one argument or a tuple of them) to its expected value."""
    rows = [
        (index, *(key if isinstance(key, tuple) else (key,)))
        for index, key in enumerate(cases)
    ]
    df = create_df_from_tuples(spark, rows, f"place int, {ddl}")
    actual = records(df.select("place", function(*map(F.col, df.columns[1:]))))
    assert dict(zip(cases, (value for _, value in actual))) == cases


def test_instant_parses_only_complete_iso_timestamps(spark):
    valid_cases = {
        "2024-01-01T23:30:00-05:00": datetime(2024, 1, 2, 4, 30),
        "2024-01-01T10:00:00.5Z": datetime(2024, 1, 1, 10, 0, 0, 500000),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid_inputs = [
        None,
        "",
        "2024",
        "2024-01-01",
        "2024-01-01 10:00:00",
        "2024-02-30T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T10:00:00.1234567Z",
        "2024-01-01T10:00:00Z\n",
        "2024-01-01T10:00:00UTC",
    ]
    assert_maps(spark, times.instant, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_trending_date_uses_source_specific_format(spark):
    cases = {
        ("historical", "17.14.11"): date(2017, 11, 14),
        ("historical", "17.4.1"): date(2017, 1, 4),
        ("historical", "68.1.1"): date(2068, 1, 1),
        ("historical", "69.1.1"): date(1969, 1, 1),
        ("historical", "17.31.02"): None,
        ("historical", "2024-01-01T10:00:00Z"): None,
        ("api_v3", "2024-01-01T23:30:00-05:00"): date(2024, 1, 2),
        ("api_v3", "1969-12-31T23:59:59.5Z"): date(1969, 12, 31),
        ("api_v3", "17.4.1"): None,
        ("other", "17.4.1"): None,
    }
    assert_maps(spark, times.parse_trending_date, cases, "source string, a string")


def test_timestamps_are_formatted_in_utc(spark):
    timestamp = "2024-03-10T02:05:09.000120+00:00"
    assert_maps(
        spark,
        lambda col: times.format_iso_timestamp(times.instant(col)),
        {timestamp: timestamp},
    )
    expected_keys = {"date": "2024-03-10", "hour": "02", "id": "20240310_020509"}
    assert_maps(
        spark,
        lambda col: times.ingestion_keys(times.instant(col)),
        {timestamp: expected_keys},
    )


def test_naive_datetime_is_treated_as_utc(spark):
    assert records(
        spark.range(1).select(times.instant_literal(datetime(2024, 5, 1)))
    ) == [(datetime(2024, 5, 1),)]


def test_coerce_count_accepts_only_integers_in_int64_range(spark):
    valid_cases = {
        "12": 12,
        " +7 ": 7,
        "-7.0": -7,
        "12e3": 12000,
        "1200E-2": 12,
        ".5e1": 5,
        "5.": 5,
        "0e999999999999": 0,
        "9223372036854775807.000": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "e3",
        "7.5",
        "1,204",
        "hidden",
        "NaN",
        "٣",
        "9223372036854775808",
        "1e19",
    ]
    extreme_inputs = ["1e-999999999", "1e999999999", "1." + "0" * 60 + "1"]
    assert_maps(
        spark,
        numbers.coerce_count,
        valid_cases | dict.fromkeys(invalid_inputs + extreme_inputs),
    )


def test_engagement_rate_is_zero_without_views_and_does_not_overflow(spark):
    cases = {
        (5, 5, 100): 0.1,
        (5, 5, 0): 0.0,
        (5, 5, -1): 0.0,
        (2**62, 2**62, 2**62): 2.0,
    }
    assert_maps(
        spark, numbers.engagement_rate, cases, "likes long, comments long, views long"
    )


def test_normalize_region_lowercases_and_strips_unicode_whitespace(spark):
    assert_maps(
        spark,
        text.normalize_region,
        {" US ": "us", "Gb\t": "gb", "　jp\xa0": "jp", None: "unknown"},
    )


def test_path_decoding_and_region_extraction(spark):
    assert_maps(
        spark,
        text.decode_path,
        {"a+b%20c": "a b c", "100%/%zz%3D%2": "100%/%zz=%2", "%E9%2B": "�+"},
    )
    region_cases = {
        "region=US/region=gb/x": "US",
        "a/subregion=x/b": "unknown",
        "a/region=/b": "",
        "region=a=b": "a=b",
    }
    assert_maps(spark, text.region_from_path, region_cases)


def test_tag_set_parses_api_and_historical_formats(spark):
    cases = {
        ("api_v3", ' Cat ,"dog",cat,,a|b'): ["cat", "dog", "a|b"],
        ("historical", '"Cat"| " a,b " |[None]'): ["cat", "a,b"],
        ("historical", "[none]"): [],
        ("api_v3", None): [],
    }
    assert_maps(spark, text.tag_set, cases, "source string, tags string")


def test_word_tokenization_excludes_urls_and_numbers(spark):
    assert_maps(
        spark,
        text.words,
        {"Боло 42 thé! https://clips.example/a": ["боло", "thé"], None: []},
    )

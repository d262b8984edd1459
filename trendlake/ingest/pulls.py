"""API pulls: how each attempt ended, and the documents that the successful ones become."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from trendlake.functions.numbers import count_or_zero
from trendlake.functions.text import normalize_region
from trendlake.functions.times import ingestion_keys, format_iso_timestamp
from trendlake.operators.keyed import latest_per_key
from trendlake.operators.unions import union_by_name
from trendlake.schemas import CATEGORIES, STAGING_FOLDERS, STATISTICS

METADATA_SOURCE = "data_api_v3"

# How an attempt at one region can end.
SUCCEEDED = "succeeded"
TRENDING_FAILED = "trending_failed"
CATEGORIES_MISSING = "categories_missing"
CATEGORIES_FAILED = "categories_failed"


def _item_count() -> Column:
    """Counted on the list of ids, so that the rest of a response is not read."""
    return count_or_zero(array_size("response.items.id"))


def match_pulls(trending_pulls: DataFrame, category_pulls: DataFrame) -> DataFrame:
    """Per ``pull_id``, what is known of its ``chart`` pull and its ``names`` pull.

    This is an aggregate over both tables rather than a join, so it also works on two streams: it can
    report a chart pull at once and correct the report whenever the category pull arrives.
    """
    gist = struct(
        "run_ts",
        normalize_region(col("region_code")).alias("region"),
        "error",
        _item_count().alias("items"),
    )
    charts = trending_pulls.select("pull_id", gist.alias("chart"))
    names = category_pulls.select("pull_id", gist.alias("names"))
    return (
        union_by_name(charts, names)
        .groupBy("pull_id")
        .agg(F.max("chart").alias("chart"), F.max("names").alias("names"))
    )


def get_attempt_outcomes(
    trending_pulls: DataFrame, category_pulls: DataFrame
) -> DataFrame:
    """One row per chart pull. An attempt succeeds only if its category pull also exists and worked."""
    chart, names = col("chart"), col("names")
    outcome = (
        when(chart["error"].isNotNull(), TRENDING_FAILED)
        .when(names.isNull(), CATEGORIES_MISSING)
        .when(names["error"].isNotNull(), CATEGORIES_FAILED)
        .otherwise(SUCCEEDED)
    )
    attempts = match_pulls(trending_pulls, category_pulls).where(chart.isNotNull())
    return attempts.select(
        "pull_id",
        "chart.run_ts",
        "chart.region",
        outcome.alias("outcome"),
        coalesce(chart["error"], names["error"]).alias("error"),
        when(chart["error"].isNull(), chart["items"]).otherwise(0).alias("videos"),
        when(outcome == SUCCEEDED, names["items"]).otherwise(0).alias("categories"),
    )


def summarize_ingestion(outcomes: DataFrame) -> DataFrame:
    """One row per run. One flaky region must not hold up the others, so a single success is enough."""
    outcome = col("outcome")
    failed_regions = collect_set(when(outcome != SUCCEEDED, col("region")))
    return outcomes.groupBy(
        "run_ts", ingestion_keys(col("run_ts"))["id"].alias("ingestion_id")
    ).agg(
        count("*").alias("attempts"),
        count_if(outcome == SUCCEEDED).alias("succeeded"),
        count_if(outcome == TRENDING_FAILED).alias("failed_trending"),
        count_if(outcome.isin(CATEGORIES_MISSING, CATEGORIES_FAILED)).alias(
            "failed_categories"
        ),
        array_join(sort_array(failed_regions), ",").alias("failed_regions"),
        F.sum("videos").alias("videos"),
        bool_or(outcome == SUCCEEDED).alias("run_ok"),
    )


def add_document_envelope(pulls: DataFrame, dataset: str) -> DataFrame:
    """Add the ``document`` to stage: the response's items followed by the metadata of the run."""
    run = col("run_ts")
    metadata = struct(
        ingestion_keys(run)["id"].alias("ingestion_id"),
        normalize_region(col("region_code")).alias("region"),
        format_iso_timestamp(run).alias("ingestion_timestamp"),
        *([_item_count().alias("video_count")] if dataset == STATISTICS else []),
        lit(METADATA_SOURCE).alias("source"),
    )
    return pulls.withColumn(
        "document", struct("response.items", metadata.alias("_pipeline_metadata"))
    )


def build_staged_documents(
    trending_pulls: DataFrame, category_pulls: DataFrame
) -> DataFrame:
    """The files that the pulls become, one row per ``path`` with its JSON ``content``.

    Categories are only staged along with their chart. They have one path per region and day, so the day's
    last pull takes the place of the earlier ones.
    """
    worked = col("error").isNull()
    charts = trending_pulls.where(worked)
    names = category_pulls.where(worked).join(
        charts.select("pull_id"), "pull_id", "left_semi"
    )
    return _build_documents(charts, STATISTICS).unionByName(
        _build_documents(names, CATEGORIES)
    )


def _build_documents(pulls: DataFrame, dataset: str) -> DataFrame:
    addressed = pulls.drop("error").withColumn("path", _staging_path(dataset))
    return add_document_envelope(
        latest_per_key(addressed, ["path"], ["run_ts", "pull_id"]), dataset
    ).select(
        "path",
        lit(dataset).alias("dataset"),
        "document._pipeline_metadata.region",
        "document._pipeline_metadata.ingestion_id",
        col("run_ts").alias("ingestion_ts"),
        _item_count().alias("item_count"),
        to_json("document", {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("content"),
    )


def _staging_path(dataset: str) -> Column:
    region = normalize_region(col("region_code"))
    run = ingestion_keys(col("run_ts"))
    if dataset == STATISTICS:
        name = format_string("hour=%s/%s.json", run["hour"], run["id"])
    else:
        name = format_string("%s_category_id.json", region)
    return format_string(
        f"{STAGING_FOLDERS[dataset]}/region=%s/date=%s/%s", region, run["date"], name
    )

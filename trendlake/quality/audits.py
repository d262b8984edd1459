"""Audits that reconcile row counts and views between the raw log and the marts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from trendlake.functions.numbers import count_or_zero, percent
from trendlake.functions.text import normalize_region
from trendlake.functions.times import (
    EPOCH,
    epoch_hours,
    hour_start,
    hours_between,
    ingestion_instant,
    instant_literal,
    utc_date,
)
from trendlake.operators.ranking import exact_percentiles
from trendlake.operators.timeline import with_neighbours
from trendlake.operators.unions import union_by_name
from trendlake.quality.checks import MIN_ROWS, check_row_count
from trendlake.schemas import API_SOURCE, DAY, FACT_KEY, HISTORY_SOURCE
from trendlake.sources.scratch import cut_lineage, materialize
from trendlake.warehouse import curation
from trendlake.warehouse.curation import INGESTED_AT_COLUMN
from trendlake.warehouse.marts import Marts


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by curation, unchanged except for an added ``reason`` column."""
    classified = curation.with_parsed_times(raw).select(
        *raw.columns, curation.rejection_reason().alias("reason")
    )
    return classified.where(col("reason").isNotNull())


def row_accounting(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count raw rows per region by outcome: kept, superseded by a later row, or ``rejected`` (by reason)."""
    key_counts = curation.valid_rows(raw).groupBy(*FACT_KEY).count()
    valid = (
        key_counts.groupBy("region")
        .agg(count("*").alias("kept"), F.sum(col("count") - 1).alias("superseded"))
        .unpivot("region", ["kept", "superseded"], "outcome", "row_count")
        .where(col("row_count") > 0)
    )
    invalid = (
        rejected.groupBy(normalize_region(col("region")), "reason")
        .count()
        .toDF(*valid.columns)
    )
    region_total = F.sum("row_count").over(Window.partitionBy("region"))
    return valid.unionByName(invalid).withColumn(
        "share_pct", percent(col("row_count"), region_total)
    )


def daily_row_counts(fact: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return row counts per region and day over the fact table's full date range, including missing days."""
    counts = cut_lineage(check_row_count(fact, min_rows, by=["region", DAY]))
    date_range = counts.agg(
        sequence(unix_date(F.min(DAY)), unix_date(F.max(DAY)))
    ).scalar()
    calendar = counts.select("region").distinct().withColumn("period", date_range)
    date_spine = calendar.select("region", explode("period").alias(DAY)).withColumn(
        DAY, date_from_unix_date(DAY)
    )
    status = (
        when(col("passed"), "pass").when(~col("passed"), "low").otherwise("missing")
    )
    return date_spine.join(counts, ["region", DAY], "left").select(
        "region",
        DAY,
        count_or_zero(col("row_count")).alias("row_count"),
        status.alias("status"),
    )


def ingestion_gaps(raw: DataFrame) -> DataFrame:
    """Find each region's gaps in hourly API pulls, within the overall time range across all regions."""
    timestamps = (
        raw.where(col("source") == API_SOURCE)
        .select("region", "_ingestion_timestamp")
        .distinct()
    )
    hours = timestamps.select(
        normalize_region(col("region")), epoch_hours(ingestion_instant())
    )
    covered = cut_lineage(
        hours.toDF("region", "hour").where(col("hour").isNotNull()).distinct()
    )

    # Add sentinel hours just outside the range for each region, so leading and trailing gaps need no special case.
    bounds = covered.agg(array(F.min("hour") - 1, F.max("hour") + 1)).scalar()
    sentinels = (
        covered.select("region")
        .distinct()
        .withColumn("ends", bounds)
        .select("region", explode("ends"))
    )
    next_covered = lead("hour").over(Window.partitionBy("region").orderBy("hour"))
    gaps = covered.union(sentinels).select(
        "region",
        hour_start(col("hour") + 1).alias("gap_start"),
        hour_start(next_covered).alias("gap_end"),
        (next_covered - col("hour") - 1).alias("missing_hours"),
    )
    return gaps.where(col("missing_hours") > 0)


def arrival_delays(raw: DataFrame) -> DataFrame:
    """Summarize the latency in hours between an API pull and the first load of its file, per region.

    Incremental merges skip late-arriving files, so this indicates the required backfill frequency and lookback.
    """
    files = (
        raw.where(col("source") == API_SOURCE)
        .groupBy(
            normalize_region(col("region")).alias("region"),
            "_source_file",
            "_ingestion_timestamp",
        )
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    hours = col("hours")
    delays = cut_lineage(
        files.select(
            "region",
            hours_between(ingestion_instant(), col("loaded_at")).alias("hours"),
        )
    ).where(hours.isNotNull())
    totals = delays.groupBy("region").agg(
        count("*").alias("files"),
        count_if(hours > 1).alias("over_an_hour"),
        count_if(hours > 24).alias("over_a_day"),
        F.max(hours).alias("max_hours"),
    )
    percentiles = exact_percentiles(
        delays, ["region"], hours, {"median_hours": 0.5, "p99_hours": 0.99}
    )
    return totals.join(percentiles, "region")


def counter_faults(snapshots: DataFrame) -> DataFrame:
    """Count how often a video's views stalled, decreased or reset between snapshots, per region and day.

    Views are cumulative, so each case is a source data error that a range check cannot detect.
    """
    transitions = with_neighbours(
        snapshots, ["video_id", "region"], INGESTED_AT_COLUMN, ["views"]
    )
    views = col("views")
    previous_views = col("previous.views")
    return (
        transitions.where(previous_views > 0)
        .groupBy("region", utc_date(col(INGESTED_AT_COLUMN)).alias("observed_on"))
        .agg(
            count("*").alias("steps"),
            count_if(views == previous_views).alias("stuck"),
            count_if((views > 0) & (views < previous_views)).alias("fallen"),
            count_if(views <= 0).alias("vanished"),
            percent(count_if(views <= previous_views), count("*")).alias("faulty_pct"),
        )
    )


def unmatched_categories(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the category IDs that resolve to ``Unknown`` in each region, with the reason and impact metrics."""
    category_stats = (
        fact.where(col("category_id").isNotNull())
        .groupBy("region", "category_id")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("video_id").alias("videos"),
            F.sum("views").alias("total_views"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
        )
    )
    category_lookup = dimension.select(
        col("id").alias("category_id"),
        "region",
        col("category_name").isNull().alias("nameless"),
    )
    known_ids = category_lookup.groupBy("category_id").agg(
        lit(True).alias("listed_elsewhere")
    )
    reason = (
        when(col("nameless"), "null_name")
        .when(col("listed_elsewhere"), "other_region_only")
        .otherwise("unknown_id")
    )
    return (
        category_stats.join(category_lookup, ["region", "category_id"], "left")
        .where(~col("nameless").eqNullSafe(False))
        .join(known_ids, "category_id", "left")
        .select(
            "region", "category_id", reason.alias("reason"), *category_stats.columns[2:]
        )
    )


def reconcile_marts(fact: DataFrame, marts: Marts) -> DataFrame:
    """Check per region that each mart's views, plus those it excludes by design, match the fact table total."""
    views = col("views")
    view_dfs = [
        fact.select(
            "region",
            views.alias("fact_views"),
            when(col("category_id").isNull(), views).alias("views_without_category"),
            when(col("channel_title").isNull(), views).alias("views_without_channel"),
        ),
        *(
            mart.select("region", col("total_views").alias(f"{name}_views"))
            for name, mart in marts._asdict().items()
        ),
    ]
    metrics = (
        "fact_views",
        "trending_views",
        "category_views",
        "channel_views",
        "views_without_category",
        "views_without_channel",
    )
    totals = (
        union_by_name(*view_dfs)
        .groupBy("region")
        .agg(*(count_or_zero(F.sum(name)).alias(name) for name in metrics))
    )
    expected = col("fact_views")
    return totals.withColumn(
        "balanced",
        (col("trending_views") == expected)
        & (col("category_views") + col("views_without_category") == expected)
        & (col("channel_views") + col("views_without_channel") == expected),
    )


def compare_sources(raw: DataFrame) -> DataFrame:
    """Compare history exports with API pulls for each region and day covered by both sources."""
    latest = curation.get_latest_rows(
        curation.valid_rows(raw), (*FACT_KEY, "source"), ["views", "category_id"]
    )

    def build_source_aggs(source: str) -> list[Column]:
        is_source = col("source") == source
        return [
            F.max(when(is_source, col(name))).alias(f"{source}_{name}")
            for name in ("views", "category_id")
        ]

    videos = latest.groupBy(*FACT_KEY).agg(
        *build_source_aggs(API_SOURCE), *build_source_aggs(HISTORY_SOURCE)
    )
    api_views = col(f"{API_SOURCE}_views")
    history_views = col(f"{HISTORY_SOURCE}_views")
    in_both = api_views.isNotNull() & history_views.isNotNull()
    same_category = col(f"{API_SOURCE}_category_id").eqNullSafe(
        col(f"{HISTORY_SOURCE}_category_id")
    )
    daily_stats = videos.groupBy("region", DAY).agg(
        count_if(in_both).alias("in_both"),
        count_if(history_views.isNull()).alias("api_only"),
        count_if(api_views.isNull()).alias("history_only"),
        count_or_zero(F.sum(when(in_both, api_views))).alias("api_views"),
        count_or_zero(F.sum(when(in_both, history_views))).alias("history_views"),
        count_if(in_both & ~same_category).alias("category_conflicts"),
    )
    return daily_stats.where(col("in_both") + least("api_only", "history_only") > 0)


def merge_ledger(raw: DataFrame) -> DataFrame:
    """Simulate a merge at the end of each load day and report its high-water mark, inserts, updates and late rows.

    Each run's high-water mark is the running maximum over earlier load days, so all runs are computed at once
    instead of being replayed sequentially.
    """
    rows = curation.valid_rows(raw).select(
        *FACT_KEY, INGESTED_AT_COLUMN, utc_date(col("loaded_at")).alias("load_day")
    )
    day_window = Window.orderBy("load_day")
    previous_max = F.max("latest").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    high_water_marks = materialize(
        rows.groupBy("load_day")
        .agg(F.max(INGESTED_AT_COLUMN).alias("latest"), count("*").alias("valid_rows"))
        .select(
            "load_day",
            coalesce(previous_max, instant_literal(EPOCH)).alias("mark"),
            "valid_rows",
        )
    )

    accepted = rows.join(high_water_marks, "load_day").where(
        col(INGESTED_AT_COLUMN) > col("mark")
    )
    is_insert = col("load_day") == F.min("load_day").over(Window.partitionBy(*FACT_KEY))
    upsert_counts = (
        accepted.groupBy(*FACT_KEY, "load_day")
        .count()
        .withColumn("is_insert", is_insert)
        .groupBy("load_day")
        .agg(
            F.sum("count").alias("accepted"),
            count_if("is_insert").alias("inserted"),
            count_if(~col("is_insert")).alias("updated"),
        )
    )
    runs = high_water_marks.join(upsert_counts, "load_day", "left").fillna(0)
    return runs.select(
        *high_water_marks.columns,
        (col("valid_rows") - col("accepted")).alias("late_rows"),
        "inserted",
        "updated",
        F.sum("inserted").over(day_window).alias("table_rows"),
    )

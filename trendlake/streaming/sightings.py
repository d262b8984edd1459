"""Streaming jobs over hourly video observations: hourly totals, chart sessions and view milestones."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    lag,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from trendlake.functions.times import epoch_hours, hour_start, utc_date
from trendlake.operators.unions import union_by_name
from trendlake.schemas import TIMESTAMP, LONG, TEXT, record
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.scratch import cached, materialized
from trendlake.sources.tables import KeyedTable, LogTable, TableSpec
from trendlake.streaming.runner import start_foreach_batch_query
from trendlake.warehouse.curation import INGESTED_AT_COLUMN, api_rows

MILESTONES = (100_000, 1_000_000, 10_000_000)
# Pulls are hourly, so a longer gap means that the video was missing from at least one of them.
SESSION_GAP = timedelta(minutes=90)
# The columns of the raw log needed to build an observation.
RAW_INPUTS = (
    "video_id",
    "region",
    "source",
    "trending_date_raw",
    "_ingestion_timestamp",
    "views",
)

_GAP_MICROS = SESSION_GAP // timedelta(microseconds=1)
_CHART_ENTRY_KEY = ["video_id", "region"]
_OBSERVATION_KEY = (*_CHART_ENTRY_KEY, INGESTED_AT_COLUMN)
_MILESTONE_KEY = ("video_id", "milestone")

# Schema of a job's state table. `seen` is 1 for a new observation, and 0 if the row only raises the view count of an
# existing one. `hour` enables file skipping when readers filter by hour.
OBSERVATION_SCHEMA = record(
    video_id=TEXT,
    region=TEXT,
    **{INGESTED_AT_COLUMN: TIMESTAMP},
    hour=LONG,
    seen=LONG,
    views=LONG,
)

HOURLY_TOTALS = TableSpec(
    "enriched",
    "hourly_totals",
    record(
        region=TEXT, hour_start=TIMESTAMP, videos=LONG, sightings=LONG, total_views=LONG
    ),
    keys=("region", "hour_start"),
    day="date",
    derive_day=lambda: utc_date(col("hour_start")),
)
CHART_SESSIONS = TableSpec(
    "enriched",
    "chart_sessions",
    record(
        video_id=TEXT,
        region=TEXT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        sightings=LONG,
        peak_views=LONG,
    ),
    keys=(*_CHART_ENTRY_KEY, "session_start"),
    day="end_date",
    derive_day=lambda: utc_date(col("session_end")),
)
VIEW_MILESTONES = TableSpec(
    "enriched",
    "view_milestones",
    record(
        video_id=TEXT, milestone=LONG, reached_at=TIMESTAMP, region=TEXT, views=LONG
    ),
    keys=_MILESTONE_KEY,
    day="reached_date",
    derive_day=lambda: utc_date(col("reached_at")),
)


def stream_hourly_totals(
    lake: Lakehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of hourly chart totals per region, deduplicating rows from reloaded files.

    Each micro-batch recomputes only the hours it has observations for.
    """
    table = lake.keyed(HOURLY_TOTALS)
    observation_log = _get_observation_log(lake, HOURLY_TOTALS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            days, hours = _append_new_observations(observation_log, batch_df)
        if hours:
            table.recover()
            unchanged_df = table.read(days).where(
                ~epoch_hours(col("hour_start")).isin(hours)
            )
            recomputed_df = hourly_totals(
                observation_log.read(days).where(col("hour").isin(hours))
            )
            table.rewrite(unchanged_df.unionByName(recomputed_df), days)

    return start_foreach_batch_query(
        _sightings(raw), process_batch, lake.progress_path(table.spec.name), interval
    )


def hourly_totals(df: DataFrame) -> DataFrame:
    """Aggregate ``OBSERVATION_SCHEMA`` rows by region and hour. Views are cumulative, so use each video's maximum."""
    hour = hour_start(col("hour")).alias("hour_start")
    videos_df = df.groupBy(*_CHART_ENTRY_KEY, hour).agg(
        F.sum("seen").alias("seen"), F.max("views").alias("views")
    )
    return videos_df.groupBy("region", "hour_start").agg(
        count("*").alias("videos"),
        F.sum("seen").alias("sightings"),
        F.sum("views").alias("total_views"),
    )


def stream_chart_sessions(
    lake: Lakehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of each video's continuous sessions on a chart. A late observation can merge two sessions."""
    table = lake.keyed(CHART_SESSIONS)
    observation_log = _get_observation_log(lake, CHART_SESSIONS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            _, hours = _append_new_observations(observation_log, batch_df)
            if hours:
                _rebuild_sessions(table, observation_log, batch_df)

    return start_foreach_batch_query(
        _sightings(raw), process_batch, lake.progress_path(table.spec.name), interval
    )


def _rebuild_sessions(
    table: KeyedTable, observation_log: LogTable, batch_df: DataFrame
) -> None:
    """Rebuild sessions ending no earlier than ``SESSION_GAP`` before their video and region's first new observation.

    The observation log is read only as far back as the start date of the oldest affected session.
    """
    table.recover()
    cutoff = timestamp_micros(
        unix_micros(F.min(INGESTED_AT_COLUMN)) - _GAP_MICROS
    ).alias("horizon")
    with materialized(
        batch_df.groupBy(*_CHART_ENTRY_KEY).agg(cutoff), table.spark
    ) as cutoffs_df:

        def filter_affected(df: DataFrame) -> DataFrame:
            return (
                df.join(cutoffs_df, _CHART_ENTRY_KEY)
                .where(col("session_end") >= col("horizon"))
                .drop("horizon")
            )

        start_date = _get_earliest_day(cutoffs_df, "horizon")
        stale_df = filter_affected(table.read_since(start_date))
        history_df = observation_log.read_since(
            least(start_date, _get_earliest_day(stale_df, "session_start"))
        )
        with materialized(
            filter_affected(
                chart_sessions(
                    history_df.join(cutoffs_df, _CHART_ENTRY_KEY, "left_semi")
                )
            )
        ) as new_df:
            table.exchange(stale_df, new_df)


def chart_sessions(df: DataFrame) -> DataFrame:
    """Sessionize ``OBSERVATION_SCHEMA`` rows by video and region, splitting on gaps longer than ``SESSION_GAP``.

    Observations in the same time bucket of that length always share a session. Pre-aggregating by bucket bounds
    each window partition by the time range covered, regardless of the number of observations.
    """
    bucket = floor(unix_seconds(INGESTED_AT_COLUMN) / SESSION_GAP.total_seconds())
    buckets_df = df.groupBy(*_CHART_ENTRY_KEY, bucket).agg(
        F.min(INGESTED_AT_COLUMN).alias("first"),
        F.max(INGESTED_AT_COLUMN).alias("last"),
        F.sum("seen").alias("seen"),
        F.max("views").alias("views"),
    )
    window_spec = Window.partitionBy(*_CHART_ENTRY_KEY).orderBy("first")
    gap = unix_micros("first") - unix_micros(lag("last").over(window_spec))
    flagged_df = buckets_df.withColumn("after_gap", gap > _GAP_MICROS)
    return (
        flagged_df.withColumn("stay", count_if("after_gap").over(window_spec))
        .groupBy(*_CHART_ENTRY_KEY, "stay")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("seen").alias("sightings"),
            F.max("views").alias("peak_views"),
        )
        .drop("stay")
    )


def stream_view_milestones(
    lake: Lakehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of each video's first observation at or above each milestone. Late data can correct a row."""
    table = lake.keyed(VIEW_MILESTONES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.recover()
        existing_df = table.read().select(
            *_MILESTONE_KEY, _milestone_sort_key().alias("standing")
        )
        new_or_earlier_df = (
            get_first_milestones(batch_df)
            .join(existing_df, list(_MILESTONE_KEY), "left")
            .where(col("standing").isNull() | (_milestone_sort_key() < col("standing")))
        )
        with materialized(new_or_earlier_df, lake.spark) as updates_df:
            stale_df = updates_df.dropna(subset="standing").withColumn(
                "reached_at", col("standing.reached_at")
            )
            table.exchange(stale_df.drop("standing"), updates_df.drop("standing"))

    candidates_df = _sightings(raw).where(col("views") >= min(MILESTONES))
    return start_foreach_batch_query(
        candidates_df, process_batch, lake.progress_path(table.spec.name), interval
    )


def get_first_milestones(df: DataFrame) -> DataFrame:
    """For each video and milestone, return the earliest observation with at least that many views."""
    reached_df = (
        df.withColumnRenamed(INGESTED_AT_COLUMN, "reached_at")
        .withColumn("milestone", explode(lit(list(MILESTONES)).cast("array<long>")))
        .where(col("views") >= col("milestone"))
    )
    earliest_df = reached_df.groupBy(*_MILESTONE_KEY).agg(
        F.min(_milestone_sort_key()).alias("record")
    )
    return earliest_df.select(
        *_MILESTONE_KEY,
        "record.reached_at",
        "record.region",
        (-col("record.shortfall")).alias("views"),
    )


def _milestone_sort_key() -> Column:
    """Return the sort key for milestone candidates: earliest first, then by region, then by views descending."""
    return struct("reached_at", "region", (-col("views")).alias("shortfall"))


def _sightings(raw: DataFrame) -> DataFrame:
    """Select observations from API rows. Pruning before ``foreachBatch`` avoids reading the unused text columns."""
    return api_rows(raw).select(*_OBSERVATION_KEY, "views")


def _get_observation_log(lake: Lakehouse, output_spec: TableSpec) -> LogTable:
    """Return a job's state table of distinct observations. Each job has its own, since tables are single-writer."""
    name = f"{output_spec.name}_sightings"
    return lake.log(
        TableSpec(
            "state",
            name,
            OBSERVATION_SCHEMA,
            day="date",
            derive_day=lambda: utc_date(col(INGESTED_AT_COLUMN)),
        )
    )


def _append_new_observations(
    log: LogTable, batch_df: DataFrame
) -> tuple[list[str], list[int]]:
    """Idempotently append new observations and higher view counts. Return all days and epoch hours in the batch."""
    hour = epoch_hours(col(INGESTED_AT_COLUMN))
    day_by_hour = dict(
        batch_df.select(hour, utc_date(col(INGESTED_AT_COLUMN)).cast("string"))
        .distinct()
        .collect()
    )
    days = sorted(set(day_by_hour.values()))
    hours = sorted(day_by_hour)
    if hours:
        existing_df = (
            log.read(days)
            .where(col("hour").isin(hours))
            .select(*_OBSERVATION_KEY, col("views").alias("known"))
        )
        is_new = col("known").isNull()
        log.append(
            union_by_name(existing_df, batch_df)
            .groupBy(*_OBSERVATION_KEY)
            .agg(F.max("views").alias("views"), F.max("known").alias("known"))
            .where(is_new | (col("views") > col("known")))
            .withColumns({"hour": hour, "seen": is_new.cast("long")})
        )
    return days, hours


def _get_earliest_day(df: DataFrame, timestamp_col: str) -> Column:
    """Return a column's earliest UTC date as a constant for partition pruning, or null if ``df`` is empty."""
    (epoch_day,) = df.agg(unix_date(utc_date(F.min(timestamp_col)))).first()
    return date_from_unix_date(lit(epoch_day).cast("int"))

"""Maintenance jobs that backfill, update, roll back or compact tables outside the regular refresh."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from trendlake import schemas
from trendlake.functions.times import epoch_micros, ingestion_instant, instant_literal
from trendlake.operators.days import TASK, repartition_by_day
from trendlake.operators.execution import limit_scan_partition_size
from trendlake.operators.sieve import split_by_bloom_filter
from trendlake.plans.updates import update_fact_and_marts
from trendlake.schemas import DAY, FACT_KEY
from trendlake.sources.lakehouse import RAW_STATISTICS, Lakehouse
from trendlake.sources.literals import literal_rows
from trendlake.sources.scratch import materialize, materialized
from trendlake.sources.tables import LogTable, build_day_filter
from trendlake.warehouse import curation

# Uses the raw log's schema and partitioning so it can serve as a drop-in replacement.
COMPACTED_LOG = replace(RAW_STATISTICS, name="raw_statistics_compacted")


def backfill_late_rows(lake: Lakehouse, raw_statistics: DataFrame) -> DataFrame:
    """Upsert late-arriving rows that fell behind the high-water mark, and return the changes.

    An existing row is replaced only by a strictly newer one. The next refresh propagates the changes to the marts.
    Keys and timestamps are compared first, so text columns are curated only for missing or stale keys.
    """
    lake.fact.recover()
    existing = lake.fact.read().select(
        *FACT_KEY,
        col("views").alias("old_views"),
        ingestion_instant().alias("old_ingested"),
    )
    is_new = col("old_ingested").isNull()

    def filter_new_or_updated(df: DataFrame) -> DataFrame:
        return df.join(existing, list(FACT_KEY), "left").where(
            is_new | (col("new_ingested") > col("old_ingested"))
        )

    valid = curation.valid_rows(lake.without_withdrawn(raw_statistics))
    latest = valid.groupBy(*FACT_KEY).agg(
        F.max(curation.INGESTED_AT_COLUMN).alias("new_ingested")
    )
    with limit_scan_partition_size(lake.spark), materialized(
        filter_new_or_updated(latest).select(*FACT_KEY)
    ) as stale_keys:
        curated = curation.build_full_fact(
            split_by_bloom_filter(valid, stale_keys, FACT_KEY).possible
        )
        late_rows = materialize(
            filter_new_or_updated(
                curated.withColumn("new_ingested", ingestion_instant())
            )
        )
    lake.fact.upsert(late_rows.select(*curated.columns).hint("rebalance", DAY))
    return late_rows.select(
        *FACT_KEY,
        when(is_new, "insert").otherwise("update").alias("change_type"),
        "old_views",
        col("views").alias("new_views"),
        "old_ingested",
        "new_ingested",
    )


def apply_new_rows(lake: Lakehouse, new_raw_rows: DataFrame) -> None:
    """Upsert newly loaded rows, including late arrivals, into the fact table and update only the affected mart rows."""
    lake.fact.recover()
    curated = curation.curate_statistics(lake.without_withdrawn(new_raw_rows))
    with limit_scan_partition_size(lake.spark), materialized(curated) as batch:
        if days := lake.fact.days_of(batch):
            update_fact_and_marts(
                lake, lake.fact.merged(batch, days, curation.keep_latest), days, batch
            )


def roll_back_loads(
    lake: Lakehouse,
    loaded_from: datetime,
    loaded_before: datetime,
    raw_statistics: DataFrame | None = None,
) -> DataFrame:
    """Roll back the loads in a time range from the fact table and marts, and return the changed fact rows.

    Each affected key is restored to its latest remaining row, or deleted if there is none. The raw log is not
    modified; the time range is recorded so that later jobs exclude its rows.
    """
    raw = lake.raw_statistics.read() if raw_statistics is None else raw_statistics
    start = instant_literal(loaded_from)
    end = instant_literal(loaded_before)
    rollback_record = literal_rows(lake.spark, schemas.WITHDRAWN_LOADS, [(start, end)])
    lake.withdrawn_loads.append(
        rollback_record,
        f"span_{epoch_micros(loaded_from)}_{epoch_micros(loaded_before)}",
    )
    lake.fact.recover()

    keys = list(FACT_KEY)
    withdrawn = raw.where((col("loaded_at") >= start) & (col("loaded_at") < end))
    with limit_scan_partition_size(lake.spark), materialized(
        curation.valid_rows(withdrawn).select(*keys).distinct()
    ) as affected_keys:
        days = lake.fact.days_of(affected_keys)
        remaining = curation.valid_rows(lake.without_withdrawn(raw)).where(
            build_day_filter(col(DAY), days)
        )
        existing, candidates = (
            split_by_bloom_filter(df, affected_keys, keys).possible
            for df in (lake.fact.read(days), remaining)
        )
        old = existing.join(affected_keys, keys, "left_semi").select(
            *schemas.CURATED_STATISTICS.names
        )
        new = curation.build_full_fact(candidates)
        changes = materialize(
            old.select(*keys, struct("*").alias("old"))
            .join(new.select(*keys, struct("*").alias("new")), keys, "left")
            .where(~col("old").eqNullSafe(col("new")))
        )

    is_deleted = col("new").isNull()
    if days := lake.fact.days_of(changes):
        possible_matches, unchanged = split_by_bloom_filter(
            lake.fact.read(days), changes, keys
        )
        merged = possible_matches.join(changes, keys, "left_anti").unionByName(
            changes.where(~is_deleted).select("new.*")
        )
        update_fact_and_marts(
            lake, unchanged.unionByName(merged.hint("rebalance", DAY)), days, changes
        )
    return changes.select(
        *keys,
        when(is_deleted, "delete").otherwise("restore").alias("change_type"),
        *(col(f"{side}.views").alias(f"{side}_views") for side in ("old", "new")),
        *(
            col(f"{side}._source_file").alias(f"{side}_source_file")
            for side in ("old", "new")
        ),
    )


def deduplicate_reloads(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows that differ only in ``loaded_at``, keeping the earliest load.

    Duplicates share a video and ingestion day, so the shuffle that partitions the log by day also co-locates them.
    """
    dedup_cols = raw.drop("loaded_at").columns
    day_col = COMPACTED_LOG.day
    partitioned = repartition_by_day(
        raw.withColumn(day_col, COMPACTED_LOG.derive_day()),
        day_col,
        COMPACTED_LOG.subject,
        "_source_file",
    )
    return (
        partitioned.groupBy(day_col, *dedup_cols, TASK)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .select(*raw.columns)
    )


def compact_raw_log(raw: DataFrame, target: LogTable) -> DataFrame:
    """Write the deduplicated log to the new table ``target`` and return statistics per source file."""
    if target.exists():
        raise FileExistsError(
            f"{target.path} exists; a compacted log is always written as a new table"
        )
    target.append(deduplicate_reloads(raw))
    before = raw.groupBy("_source_file").agg(
        count("*").alias("rows_before"),
        count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    after = target.read().groupBy("_source_file").agg(count("*").alias("rows_after"))
    return before.join(after, "_source_file").select(
        "_source_file", "rows_before", "rows_after", "loads", "first_loaded_at"
    )

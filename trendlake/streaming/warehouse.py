"""Streaming queries that update the fact table and marts. Each must be the fact table's only writer while it runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from trendlake.concurrency import run_concurrently
from trendlake.operators.unions import union_by_name
from trendlake.schemas import DAY
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.tables import Days, KeyedTable, build_day_filter
from trendlake.streaming.runner import start_foreach_batch_query
from trendlake.warehouse import curation, marts


def stream_to_curated(
    lake: Lakehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stream upserts into the fact table, matching a full rebuild. Unlike the batch merge, this accepts late rows."""
    return start_foreach_batch_query(
        raw,
        lambda batch, _: upsert_fact(lake, batch),
        lake.progress_path("fact"),
        interval,
    )


def stream_to_trending_mart(
    lake: Lakehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the fact table and the daily trending mart."""

    def process_batch(batch: DataFrame, _: int) -> None:
        update_trending_mart(lake, upsert_fact(lake, batch))

    return start_foreach_batch_query(
        raw, process_batch, lake.progress_path("trending_mart"), interval
    )


def stream_to_category_mart(
    lake: Lakehouse,
    raw_statistics: DataFrame,
    raw_categories: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates the fact table, the category dimension and the category mart.

    Both raw streams are unioned into one query so that the mart has a single writer and a single checkpoint.
    """
    combined_stream = union_by_name(
        raw_statistics.select(struct("*").alias("statistic")),
        raw_categories.select(struct("*").alias("category")),
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        statistics, categories = (
            batch.where(col(column).isNotNull()).select(f"{column}.*")
            for column in ("statistic", "category")
        )
        affected_days, _ = run_concurrently(
            lake.spark,
            lambda: upsert_fact(lake, statistics),
            lambda: upsert_dimension(lake, categories),
        )
        update_category_mart(lake, affected_days)

    return start_foreach_batch_query(
        combined_stream, process_batch, lake.progress_path("category_mart"), interval
    )


def upsert_fact(lake: Lakehouse, raw: DataFrame) -> Days:
    """Upsert raw rows into the fact table, keeping the latest row per key, and return the affected days."""
    return lake.fact.upsert(
        curation.curate_statistics(lake.without_withdrawn(raw)), curation.keep_latest
    )


def upsert_dimension(lake: Lakehouse, raw_categories: DataFrame) -> None:
    lake.dimension.upsert(
        curation.curate_categories(raw_categories), curation.keep_latest_names
    )


def update_trending_mart(lake: Lakehouse, days: Days) -> None:
    """Recompute ``days`` from the stored fact table so that superseded rows drop out of the aggregates."""
    if days != []:
        retained_rows, fact_rows = _split_mart_update(lake, lake.trending_mart, days)
        lake.trending_mart.rewrite(
            retained_rows.unionByName(marts.trending_analytics(fact_rows))
        )


def update_category_mart(lake: Lakehouse, days: Days) -> None:
    """Recompute ``days`` from the stored fact table and refresh the category names for all days."""
    retained_rows, fact_rows = _split_mart_update(lake, lake.category_mart, days)
    totals = retained_rows.drop("category_name").unionByName(
        marts.compute_category_totals(fact_rows)
    )
    lake.category_mart.rewrite(marts.with_category_name(totals, lake.dimension.read()))


def _split_mart_update(
    lake: Lakehouse, mart: KeyedTable, days: Days
) -> tuple[DataFrame, DataFrame]:
    """Return the mart rows to retain and the fact rows to re-aggregate (all fact rows if the mart is missing)."""
    mart.recover()
    stale_days = days if mart.exists() else None
    return mart.read().where(~build_day_filter(col(DAY), stale_days)), lake.fact.read(
        stale_days
    )

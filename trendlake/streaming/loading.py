"""Streaming ingestion of staged files and API pulls into the lakehouse."""

import time
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from trendlake.functions.times import instant_literal, utc_date
from trendlake.ingest import pulls
from trendlake.plans.ingestion import load_listed_files, filter_unloaded_files
from trendlake.schemas import TIMESTAMP, LONG, TEXT, record
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.scratch import materialized
from trendlake.sources.staging import list_staging, watch_staging
from trendlake.sources.storage import Location
from trendlake.sources.tables import TableSpec
from trendlake.streaming.runner import start_foreach_batch_query, start_upsert_query

# Paths that Spark's file sources skip as metadata or in-progress copies.
_HIDDEN_PATH_PATTERN = r"/[_.]|\._COPYING_(/|\z)"
_SWEPT_FILES = TableSpec(
    "state",
    "swept_files",
    record(dataset=TEXT, path=TEXT, size=LONG, modified_at=TIMESTAMP),
)

PULL_OUTCOMES = TableSpec(
    "audit",
    "pull_outcomes",
    record(
        pull_id=LONG,
        run_ts=TIMESTAMP,
        region=TEXT,
        outcome=TEXT,
        error=TEXT,
        videos=LONG,
        categories=LONG,
    ),
    keys=("pull_id",),
    day="run_date",
    derive_day=lambda: utc_date(col("run_ts")),
)


def stream_to_raw(
    lake: Lakehouse,
    staging_root: str,
    load_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each staged path once, as it arrives. Files overwritten later are handled by ``sweep_staging``.

    If ``load_time`` is omitted, rows get the micro-batch timestamp, which Spark preserves across retries.
    """
    checkpoint_path = lake.progress_path("staging_to_raw")
    files_df = watch_staging(lake.spark, staging_root).withColumn(
        "loaded_at", _get_load_timestamp(load_time)
    )

    # Batch IDs restart with a new checkpoint, so a per-checkpoint prefix avoids collisions with earlier load IDs.
    prefix_file = Location(lake.spark, f"{checkpoint_path}/series")
    if not prefix_file.read_text():
        prefix_file.write_text(uuid.uuid4().hex)
    prefix = prefix_file.read_text()

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_listed_files(
            lake,
            batch_df,
            staging_root,
            col("loaded_at"),
            load_id=f"{prefix}-{batch_id}",
        )

    return start_foreach_batch_query(files_df, load_batch, checkpoint_path, interval)


def sweep_staging(
    lake: Lakehouse, staging_root: str, load_time: datetime | None = None
) -> None:
    """Load or quarantine, exactly once, the empty, hidden and overwritten files that a file stream skips."""
    loaded_df = lake.loaded_files.read_with_load_ids()
    loaded_paths_df = loaded_df.select("path", lit(True).alias("replaced")).distinct()
    skipped_df = (
        filter_unloaded_files(lake, list_staging(lake.spark, staging_root))
        .join(loaded_paths_df, "path", "left")
        .where(
            col("replaced")
            | (col("size") == 0)
            | col("path").rlike(_HIDDEN_PATH_PATTERN)
        )
        .drop("replaced")
    )
    # The count only increases when a sweep completes, so an interrupted sweep is retried with the same load ID. It
    # also reuses its original file list, since some of those files may already be in the logs.
    load_id = f"sweep-{loaded_df.where(col('load_id').startswith('sweep-')).count()}"
    sweep_log = lake.log(_SWEPT_FILES)
    with materialized(skipped_df) as pending_df:
        if pending_df.isEmpty():
            return
        sweep_log.append(pending_df, load_id)
    files_df = (
        sweep_log.read_with_load_ids().where(col("load_id") == load_id).drop("load_id")
    )
    load_listed_files(
        lake, files_df, staging_root, _get_load_timestamp(load_time), load_id
    )


def run_staging_ingestion(
    lake: Lakehouse, staging_root: str, interval: str | None = None
) -> None:
    """Ingest pending staged files by running the stream and then a sweep. Repeat after each ``interval``, if given."""
    delay_expr = (
        unix_micros(
            timestamp_micros(lit(0)) + lit(interval).cast("string").cast("interval")
        )
        / 1e6
    )
    (delay_seconds,) = lake.spark.range(1).select(delay_expr).first()
    while True:
        stream_to_raw(lake, staging_root).awaitTermination()
        sweep_staging(lake, staging_root)
        if interval is None:
            return
        time.sleep(delay_seconds)


def _get_load_timestamp(load_time: datetime | None) -> Column:
    return current_timestamp() if load_time is None else instant_literal(load_time)


def stream_pull_outcomes(
    lake: Lakehouse,
    trending_pulls: DataFrame,
    category_pulls: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each attempt's outcome, updating it when the matching trending or category pull arrives.

    The state store holds only a few numbers per attempt, not the response payloads.
    """
    table = lake.keyed(PULL_OUTCOMES)
    outcomes_df = pulls.get_attempt_outcomes(trending_pulls, category_pulls)
    return start_upsert_query(
        outcomes_df, table, lake.progress_path(table.spec.name), interval
    )

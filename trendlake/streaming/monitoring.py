"""Data quality checks that run on the raw log during ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, isnull, window
from pyspark.sql.streaming import StreamingQuery

from trendlake.functions.numbers import is_out_of_range, percent
from trendlake.quality.checks import MAX_NULL_PERCENT, MAX_VIEWS, MIN_ROWS
from trendlake.schemas import DOUBLE, BOOLEAN, TIMESTAMP, LONG, record
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.tables import TableSpec
from trendlake.streaming.runner import start_upsert_query

# The columns of the raw log that the monitor reads.
RAW_INPUT_COLUMNS = ("title", "channel_title", "views", "loaded_at")

QUALITY_WINDOWS = TableSpec(
    "audit",
    "quality_windows",
    record(
        window_start=TIMESTAMP,
        row_count=LONG,
        null_title_pct=DOUBLE,
        null_channel_pct=DOUBLE,
        views_out_of_range=LONG,
        passed=BOOLEAN,
    ),
    keys=("window_start",),
)


def evaluate_quality_windows(
    raw: DataFrame, duration: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Run row count, null and range checks over sliding windows of load time, on batch or streaming input."""
    total = count("*")
    null_title_pct, null_channel_pct = (
        percent(count_if(isnull(col)), total) for col in ("title", "channel_title")
    )
    invalid_count = count_if(is_out_of_range(F.col("views"), 0, MAX_VIEWS))
    passed = (
        (total >= MIN_ROWS)
        & (greatest(null_title_pct, null_channel_pct) <= MAX_NULL_PERCENT)
        & (invalid_count == 0)
    )
    windows_df = raw.groupBy(window("loaded_at", duration, slide)).agg(
        total.alias("row_count"),
        null_title_pct.alias("null_title_pct"),
        null_channel_pct.alias("null_channel_pct"),
        invalid_count.alias("views_out_of_range"),
        passed.alias("passed"),
    )
    return windows_df.withColumn("window_start", F.col("window.start")).select(
        *QUALITY_WINDOWS.schema.names
    )


def stream_quality_monitor(
    lake: Lakehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each window's check results into a table. The state store holds four counters per window."""
    table = lake.keyed(QUALITY_WINDOWS)
    return start_upsert_query(
        evaluate_quality_windows(raw),
        table,
        lake.progress_path(table.spec.name),
        interval,
    )

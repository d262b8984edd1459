"""Helpers for reading tables as streams and starting streaming queries that write to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendlake.sources.scratch import materialized, scratch_scope
from trendlake.sources.storage import UNLIMITED_FILE_AGE, Location
from trendlake.sources.tables import KeyedTable


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = 1 << 40,
    file_pattern: str | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files under ``path`` recursively, regardless of file age.

    A backlog is processed in size-limited micro-batches, so a failure loses at most one batch of work.
    If the glob ``file_pattern`` is given, only matching files directly under ``path`` are read.
    """
    if not (table_dir := Location(spark, path)).exists():
        table_dir.make_folder()
    lookup_options = (
        {"pathGlobFilter": file_pattern}
        if file_pattern
        else {"recursiveFileLookup": True}
    )
    reader = spark.readStream.options(
        **lookup_options, maxBytesPerTrigger=bytes_per_batch
    )
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).schema(schema).parquet(path)


def start_foreach_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``process_batch``, resuming from ``checkpoint_path``.

    With a trigger ``interval`` such as ``5 minutes`` the query keeps running; otherwise it stops once caught up.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_with_cleanup)
        .outputMode("update")
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def start_upsert_query(
    aggregate_df: DataFrame,
    table: KeyedTable,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``. Each micro-batch is materialized so its state is committed once."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df, table.spark) as updates_df:
            table.upsert(updates_df)

    return start_foreach_batch_query(
        aggregate_df, upsert_batch, checkpoint_path, interval
    )

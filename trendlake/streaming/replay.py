"""Replay stored rows through a streaming job in arrival order.

Use this to backfill a new job or to test its behavior across batches and restarts: for each batch, the
job resumes from its checkpoint, processes the available data and stops.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from trendlake.concurrency import run_concurrently
from trendlake.operators.execution import limit_scan_partition_size
from trendlake.sources.scratch import scratch_folder
from trendlake.sources.storage import PARQUET_CODEC, Location
from trendlake.streaming.runner import read_table_stream

DEFAULT_NUM_BATCHES = 3

# Makes the batch with the given index available and returns the table's streaming DataFrame.
BatchSource = Callable[[int], DataFrame]

# File names that need no escaping in a glob pattern.
_SAFE_FILENAME_PATTERN = re.compile(r"[0-9A-Za-z_.-]+")


def assign_batch_index(
    df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return a zero-based batch index that splits ``df`` about evenly by a timestamp or sequence column."""
    position = col(arrival_col).cast("long")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = df.select(position.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    return sum(
        (when(position >= int(bound), 1).otherwise(0) for bound in bounds), lit(0)
    )


def replay(
    tables: Sequence[DataFrame],
    arrival_col: str,
    start_query: Callable[..., StreamingQuery],
    columns: Sequence[str] = ("*",),
    num_batches: int = DEFAULT_NUM_BATCHES,
    paths: Sequence[str] = (),
) -> None:
    """Split the tables into batches and run ``start_query``, which takes one stream per table, on each in order.

    Only ``columns``, the ones the job reads, are populated. If the DataFrames are unmodified table reads, pass their
    ``paths``: a table with at least one file per batch is then streamed in place instead of being copied.
    """
    spark = tables[0].sparkSession
    with scratch_folder(spark) as root, limit_scan_partition_size(spark):

        def build_source(idx: int, df: DataFrame) -> BatchSource:
            if paths and len(df.inputFiles()) >= num_batches:
                files = _list_files_by_arrival(df, paths[idx], arrival_col)
                if len(files) >= num_batches:
                    return _build_file_source(
                        df, paths[idx], files, columns, num_batches
                    )
            return _build_copied_source(
                df,
                f"{root}/{idx}",
                assign_batch_index(df, arrival_col, num_batches),
                columns,
            )

        sources = run_concurrently(
            spark, *(partial(build_source, idx, df) for idx, df in enumerate(tables))
        )
        for batch_idx in range(num_batches):
            start_query(*(source(batch_idx) for source in sources)).awaitTermination()


def _list_files_by_arrival(df: DataFrame, path: str, arrival_col: str) -> list[str]:
    """List non-empty files by earliest arrival. Return ``[]`` unless all are glob-safe and directly under ``path``."""
    files_df = df.groupBy(col("_metadata.file_name").alias("name")).agg(
        F.min(arrival_col).alias("first")
    )
    files = [
        name for name, in files_df.orderBy("first", "name").select("name").collect()
    ]
    return (
        files
        if set(files)
        <= set(
            filter(
                _SAFE_FILENAME_PATTERN.fullmatch,
                Location(df.sparkSession, path).names(),
            )
        )
        else []
    )


def _build_file_source(
    df: DataFrame,
    path: str,
    files: Sequence[str],
    columns: Sequence[str],
    num_batches: int,
) -> BatchSource:
    """Build a source that exposes more of the table's files with each batch. The checkpoint identifies new files."""
    unused_columns = set(df.columns) - set(df.select(*columns).columns)
    null_columns = {
        name: lit(None).cast(df.schema[name].dataType) for name in unused_columns
    }

    def release_batch(batch_idx: int) -> DataFrame:
        available = ",".join(
            sorted(files[: len(files) * (batch_idx + 1) // num_batches])
        )
        return read_table_stream(
            df.sparkSession, path, df.schema, file_pattern=f"{{{available}}}"
        ).withColumns(null_columns)

    return release_batch


def _build_copied_source(
    df: DataFrame, root: str, batch_col: Column, columns: Sequence[str]
) -> BatchSource:
    """Build a source that copies each row once. Each batch gets its own scan, as a partitioned write sorts all rows."""
    spark = df.sparkSession

    def write_batch(batch_idx: int) -> None:
        writer = df.where(batch_col == batch_idx).select(*columns).write
        writer.parquet(f"{root}/waiting/{batch_idx}", compression=PARQUET_CODEC)

    def release_batch(batch_idx: int) -> DataFrame:
        if (pending_dir := Location(spark, f"{root}/waiting/{batch_idx}")).exists():
            pending_dir.move_to(Location(spark, f"{root}/arrived/{batch_idx}"))
        return read_table_stream(spark, f"{root}/arrived", df.schema)

    run_concurrently(
        spark,
        *(
            partial(write_batch, idx)
            for idx, in df.select(batch_col).distinct().collect()
        ),
    )
    return release_batch

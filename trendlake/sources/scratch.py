"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared folder set by ``spark.checkpoint.dir``. They are deleted when the enclosing
``scratch_scope`` exits, or at process exit if there is no scope.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trendlake.sources.storage import (
    PARQUET_CODEC,
    create_process_temp_dir,
    work_folder,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet buffers at least 100 rows before checking the page size, which is too many when each row is a whole file.
_CHECK_SIZE_EVERY_ROW = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

_process_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="trendlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _current_folder(spark: SparkSession) -> str:
    return _scope.get() or process_scratch_folder(spark)


def process_scratch_folder(spark: SparkSession) -> str:
    """Return this process's subfolder of the shared folder, which persists across scratch scopes."""
    shared_root = shared_folder(spark).rstrip("/")
    if shared_root not in _process_folders:
        _process_folders[shared_root] = create_process_temp_dir(
            spark, shared_root, "trendlake"
        )
    return _process_folders[shared_root]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch folder."""
    return f"{_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that yields a unique scratch path and deletes it on exit."""
    return work_folder(spark, _current_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created in the block on exit. Consume dependent DataFrames inside the block."""
    with scratch_folder(spark) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with an eager, reliable checkpoint that preserves partitioning."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read_back(
    rows: DataFrame, path: str, spark: SparkSession, large_rows: bool
) -> DataFrame:
    options = (
        {**_CHECK_SIZE_EVERY_ROW, "compression": PARQUET_CODEC} if large_rows else {}
    )
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and read it back.

    Use this for the lookup side of a join. Spark then knows its actual size and broadcasts it only if it is
    under ``spark.sql.autoBroadcastJoinThreshold``. A larger table is shuffled, and adaptive query execution can
    split skewed partitions, which it cannot do while that side is still an aggregate on the join key.
    Set ``large_rows`` if a single row can be several megabytes.
    """
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, "rows"), rows.sparkSession, large_rows
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], large_rows: bool = False
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _write_and_read_back(compute(), path, spark, large_rows)


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None, large_rows: bool = False
) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so that recurring jobs do not accumulate scratch files.

    Pass ``spark`` to read the rows back in another session, since a stateful stream's session has adaptive
    query execution disabled.
    """
    with scratch_folder(rows.sparkSession) as path:
        yield _write_and_read_back(rows, path, spark or rows.sparkSession, large_rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block; lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

"""Repartition wide rows in a single shuffle to match the layout of a day-partitioned table."""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    from_json,
    get,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from trendlake.operators.execution import (
    limit_scan_partition_size,
    with_column_no_pushdown,
)
from trendlake.operators.unions import union_by_name

# Partition ID column added by repartition_by_day. Grouping by it, plus any other keys, needs no further shuffle.
TASK = "_task"
# Target rows per task, so that each sort fits in memory regardless of the input size.
ROWS_PER_TASK = 250_000
# Minimum rows per task, to avoid tiny tasks and small output files.
_MIN_ROWS_PER_TASK = 10_000
# Maximum number of tasks that read the same input partition. Splits that are still too large spill to disk.
_MAX_PARTITION_SPLITS = 8

_NULL_DAY_SENTINEL = -(1 << 31)


def repartition_by_day(
    rows: DataFrame, day: str, subject: str, *sort_cols: str
) -> DataFrame:
    """Co-locate the rows of each ``day`` and ``subject`` in one partition, and add its ID as ``TASK``.

    Eagerly counts the rows per day and assigns consecutive days to equal-sized partitions: a large day is split
    by subject, and each partition covers few days. Rows are sorted by subject and ``sort_cols`` before the
    shuffle, so repeated strings are adjacent and compress well.
    """
    epoch_day = coalesce(unix_date(day), lit(_NULL_DAY_SENTINEL))
    counts, max_partition_rows = _collect_row_counts(rows, epoch_day)
    offsets = list(accumulate(counts.values(), initial=0))
    total_rows = max(offsets[-1], 1)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, total_rows // _MIN_ROWS_PER_TASK),
        math.ceil(total_rows / ROWS_PER_TASK),
    )

    index = (array_position(_numbers(list(counts)), epoch_day.cast("long")) - 1).cast(
        "int"
    )
    pos = get(_numbers(offsets), index) + pmod(
        xxhash64(subject), get(_numbers(list(counts.values())), index)
    )
    partition_id = coalesce((pos * num_partitions / total_rows).cast("int"), lit(0))
    sorted_df = _split_partitions(
        rows, subject, max_partition_rows
    ).sortWithinPartitions(subject, *sort_cols)
    # The generator also prevents the optimizer from eliminating the sort as redundant.
    return with_column_no_pushdown(sorted_df, TASK, partition_id).repartitionById(
        num_partitions, TASK
    )


def split_partitions_for_sort(rows: DataFrame, subject: str) -> DataFrame:
    """Split stored data into partitions that sort in memory, regardless of file layout. Triggers a count."""
    return _split_partitions(
        rows, subject, _collect_row_counts(rows, lit(_NULL_DAY_SENTINEL))[1]
    )


def partition_aligned_keys(keys: Sequence[str], day: str) -> list[str]:
    """Return grouping keys that avoid a shuffle after ``repartition_by_day`` and leave rows sorted for writing."""
    return [day, *(key for key in keys if key != day), TASK]


def _collect_row_counts(
    rows: DataFrame, epoch_day: Column
) -> tuple[dict[int, int], int]:
    """Return the row counts per day, in day order, and the row count of the largest partition, in one scan."""
    tagged = rows.select(epoch_day.alias("day"), spark_partition_id().alias("task"))
    with limit_scan_partition_size(rows.sparkSession):
        counts = (
            tagged.groupingSets([["day"], ["task"]], "day", "task").count().collect()
        )
    day_counts = dict(
        sorted(
            (day, count) for day, partition_id, count in counts if partition_id is None
        )
    )
    return day_counts, max(
        (count for _, partition_id, count in counts if partition_id is not None),
        default=0,
    )


def _split_partitions(
    rows: DataFrame, subject: str, max_partition_rows: int
) -> DataFrame:
    """Split partitions down to roughly ``ROWS_PER_TASK`` rows or fewer, without a shuffle.

    No Spark setting splits a Parquet row group, which can hold millions of rows. Instead, several tasks read it
    and each keeps one hash bucket of subjects, so a subject's rows stay together.
    """
    num_splits = min(round(max_partition_rows / ROWS_PER_TASK), _MAX_PARTITION_SPLITS)
    if num_splits <= 1:
        return rows
    return union_by_name(
        *(
            rows.where(pmod(F.hash(subject), num_splits) == bucket)
            for bucket in range(num_splits)
        )
    )


def _numbers(values: list[int]) -> Column:
    """Build a constant array in a single JVM call rather than one call per element."""
    return from_json(lit(json.dumps(values)), "array<long>")

"""Execution tuning helpers for operations whose cost the optimizer cannot estimate."""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

SORTABLE_SCAN_BYTES = 32 << 20

_UNIT_BITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown, for an expensive expression that is filtered on later.

    Catalyst inlines a projected expression into every filter that uses it, and so would parse the same
    string three or four times. Such filters are never pushed below a generator, here a single-element explode.
    """
    return df.withColumn(name, explode(array(expr)))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition by ``columns`` with an explicit partition count, to use the whole cluster.

    Intended for small rows that are expensive to process, such as a path to open or an array to explode.
    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce them into too few tasks.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *columns)


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the scan partition size so that each task can sort its rows in memory.

    Parquet dictionary-encodes repeated strings, so rows with descriptions expand tenfold or more when read.
    """
    return size_limited(spark, "spark.sql.files.maxPartitionBytes", SORTABLE_SCAN_BYTES)


@contextmanager
def size_limited(spark: SparkSession, setting: str, most_bytes: int) -> Iterator[None]:
    """Temporarily cap a byte-size session config at ``most_bytes``, unless it is already within that limit."""
    original_value = spark.conf.get(setting)
    amount, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", original_value.lower()).groups()
    if 0 < int(amount) << _UNIT_BITS[unit] <= most_bytes:
        yield
        return
    spark.conf.set(setting, most_bytes)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)

"""Deduplication and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the other columns. Nulls sort lowest.

    Uses an aggregate rather than a window: with partial aggregation before the shuffle, a hot key sends
    only one row per task, and rows are sorted by key alone.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def merge_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``target``. Batch rows replace all rows with the same key, even with null values."""
    return (
        target.join(batch, list(keys), "left_anti")
        .unionByName(batch)
        .select(*target.columns)
    )

"""Aggregates with subtotal rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, grouping, when

from trendlake.schemas import ALL


def with_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    aggregates: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``within`` and every subset of the string columns ``dimensions``, in one pass.

    Rolled-up dimensions are labelled ``ALL``. Empty input returns no rows, not even a grand total.
    """
    subsets = [
        [*within, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    flag_cols = {dim: f"_{dim}_summed" for dim in dimensions}
    grouping_flags = [grouping(dim).alias(flag) for dim, flag in flag_cols.items()]
    totals = df.groupingSets(subsets, *dimensions, *within).agg(
        *aggregates, *grouping_flags
    )
    labels = {
        dim: when(col(flag) == 1, ALL).otherwise(col(dim))
        for dim, flag in flag_cols.items()
    }
    return totals.withColumns(labels).drop(*flag_cols.values())

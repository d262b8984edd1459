"""Ranks, running totals and exact percentiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from trendlake.sources.scratch import cut_lineage

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's inclusive running total as ``<name>`` and its group total as ``<name>_all``.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned into roughly
    equal partitions that are summed independently, and only the per-partition subtotals are combined across
    a group. The checkpoint pins the sampled range boundaries, so that both branches see the same partitions.
    """
    ranged = df.repartitionByRange(*keys, *order_by)
    partitioned = cut_lineage(
        ranged.withColumn(
            "_slice", struct(*keys, spark_partition_id().alias("_number"))
        )
    )
    partition_window = Window.partitionBy("_slice")
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(measure).over(running_window) for name, measure in measures.items()
    }

    if partitioned.rdd.getNumPartitions() <= 1:
        # AQE coalesced the data into a single partition, so no cross-partition offsets are needed.
        group_totals = {
            f"{name}_all": F.sum(measure).over(partition_window)
            for name, measure in measures.items()
        }
        return partitioned.withColumns({**running_totals, **group_totals}).drop(
            "_slice"
        )

    subtotals = partitioned.groupBy("_slice").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*(col("_slice")[key] for key in keys))
    offset_window = group_window.orderBy("_slice._number")
    offsets = subtotals.select(
        "_slice",
        *(
            (F.sum(name).over(offset_window) - col(name)).alias(name)
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_all") for name in measures),
    )
    totals = {name: col(name) + running_totals[name] for name in measures}
    return partitioned.join(offsets, "_slice").withColumns(totals).drop("_slice")


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` should leave no ties."""
    return with_running_totals(df, keys, order_by, {rank_col: lit(1)}).drop(
        f"{rank_col}_all"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank.

    Below the window group limit threshold, Spark applies the limit in every task before the shuffle.
    """
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = with_rank(df, keys, order_by, rank_col)
    return ranked.where(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named percentiles of each group's non-null values, with linear interpolation.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This builds a
    histogram first and then locates the target positions from the cumulative counts.
    """
    values = df.select(*keys, value.alias("_value")).where(col("_value").isNotNull())
    histogram = values.groupBy(*keys, "_value").agg(count("*").alias("_rows"))
    cumulative = with_running_totals(
        histogram, keys, ["_value"], {"_seen": col("_rows")}
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("_seen") > index, col("_value")))

    def percentile(quantile: float) -> Column:
        position = (col("_seen_all") - 1) * quantile
        weight = F.max(position - floor(position))
        return (
            value_at(floor(position)) * (1.0 - weight)
            + value_at(ceil(position)) * weight
        )

    return cumulative.groupBy(*keys).agg(
        *(percentile(quantile).alias(name) for name, quantile in quantiles.items())
    )

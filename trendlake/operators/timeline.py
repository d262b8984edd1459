"""Per-key time series operators.

A key can have any number of rows, so its timeline is never processed in a single window partition. Each UTC day
is processed separately, and the days are then linked through one summary row per key and day. Keys and
timestamps must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
)

from trendlake.functions.times import utc_date
from trendlake.operators.unions import union_by_name
from trendlake.sources.scratch import cut_lineage


def _day_join_key(ts_col: str) -> Column:
    """Return the UTC day as a non-nullable join key.

    Spark would otherwise infer a not-null filter on only one side of the join, and the two sides could no
    longer reuse the computation of their shared input.
    """
    return coalesce(unix_date(utc_date(col(ts_col))), lit(0))


def with_neighbours(
    df: DataFrame, keys: Sequence[str], ts_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add lag, lead and position columns over each key's timeline. Timestamps must be unique per key.

    Adds ``previous`` and ``next`` (structs of ``ts_col`` and ``value_cols``, null at the ends), the row's
    1-based ``position`` and the timeline's ``length``. Columns that are not selected are not computed.
    """
    entry = struct(ts_col, *value_cols)
    with_day = df.withColumn("_day", _day_join_key(ts_col))
    daily_summary = with_day.groupBy(*keys, "_day").agg(
        count("*").alias("_rows"),
        F.min(entry).alias("_first"),
        F.max(entry).alias("_last"),
    )
    cross_day_window = Window.partitionBy(*keys).orderBy("_day")
    day_boundaries = daily_summary.select(
        *keys,
        "_day",
        lag("_last").over(cross_day_window).alias("_before"),
        lead("_first").over(cross_day_window).alias("_after"),
        (F.sum("_rows").over(cross_day_window) - col("_rows")).alias("_rows_before"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("length"),
    )
    intraday_window = Window.partitionBy(*keys, "_day").orderBy(ts_col)
    return with_day.join(day_boundaries, [*keys, "_day"]).select(
        *df.columns,
        coalesce(lag(entry).over(intraday_window), col("_before")).alias("previous"),
        coalesce(lead(entry).over(intraday_window), col("_after")).alias("next"),
        (col("_rows_before") + row_number().over(intraday_window)).alias("position"),
        "length",
    )


def build_scd2_history(
    df: DataFrame, keys: Sequence[str], ts_col: str, value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history from observations of a value, using null-safe change detection.

    Returns the keys, ``version_no``, the value, ``valid_from``, ``valid_to`` (null for the current
    version) and the observation count as ``sightings``.
    """
    timeline = with_neighbours(
        df.select(*keys, ts_col, value_col), keys, ts_col, [value_col]
    )
    previous = col("previous")
    changes = timeline.where(
        previous.isNull() | ~previous[value_col].eqNullSafe(col(value_col))
    ).select(
        *keys,
        ts_col,
        value_col,
        col("position").alias("_start"),
        (col("length") + 1).alias("_end"),
    )
    return with_neighbours(cut_lineage(changes), keys, ts_col, ["_start"]).select(
        *keys,
        col("position").alias("version_no"),
        value_col,
        col(ts_col).alias("valid_from"),
        col("next")[ts_col].alias("valid_to"),
        (coalesce("next._start", "_end") - col("_start")).alias("sightings"),
    )


def as_of_join(
    events: DataFrame, changes: DataFrame, keys: Sequence[str], ts_col: str
) -> DataFrame:
    """Join each event to its key's latest change at or before ``ts_col``, with nulls if there is none.

    Events and changes are unioned into one timeline, so no event is compared with every change for its key.
    Events with the same key and day are processed in one task, so pre-aggregate them by key and timestamp.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, ts_col)]
    packed = changes.select(*keys, ts_col, struct(ts_col, *value_cols).alias("_change"))
    timeline = cut_lineage(
        union_by_name(events.withColumn("_is_event", lit(True)), packed).withColumn(
            "_day", _day_join_key(ts_col)
        )
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_of_day_state = (
        timeline.groupBy(*keys, "_day")
        .agg(F.max("_change").alias("_closing"))
        .select(
            *keys, "_day", F.max("_closing").over(prior_days_window).alias("_opening")
        )
    )
    intraday_window = Window.partitionBy(*keys, "_day").orderBy(ts_col)
    return (
        timeline.join(start_of_day_state, [*keys, "_day"])
        .withColumn(
            "_in_force",
            coalesce(F.max("_change").over(intraday_window), col("_opening")),
        )
        .where("_is_event")
        .select(
            *events.columns,
            *(col("_in_force")[name].alias(name) for name in value_cols),
        )
    )

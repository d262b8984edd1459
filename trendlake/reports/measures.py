"""Report measures: aggregates over the marts that can be filtered by any slicers and grouped by any dimensions.

Call a measure as ``total_likes(marts, by=["region"], where=Slicers(...))``, or use ``evaluate`` to compute
several with one scan per mart. Averages are taken over the marts' averages and are not weighted by video count.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    expr,
    lit,
    struct,
    try_divide,
    unix_date,
)

from trendlake.functions.numbers import count_or_zero, growth
from trendlake.functions.times import week_label
from trendlake.operators.subtotals import with_subtotals
from trendlake.operators.unions import union_by_name
from trendlake.schemas import DAY
from trendlake.warehouse.marts import Marts

# Round averages to this many decimals before ranking so floating-point summation order cannot break ties.
RANK_DECIMALS = 9


@dataclass(frozen=True)
class Slicers:
    """Region and date filters for a report. Date filters do not apply to the channel mart, which has no date column."""

    regions: Collection[str] | None = None
    first_day: date | None = None
    last_day: date | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        if self.regions is not None and "region" in df.columns:
            df = df.where(col("region").isin(list(self.regions)))
        if self.first_day is not None and DAY in df.columns:
            df = df.where(col(DAY) >= self.first_day)
        if self.last_day is not None and DAY in df.columns:
            df = df.where(col(DAY) <= self.last_day)
        return df


NO_SLICERS = Slicers()


class Aggregate(NamedTuple):
    """A SQL aggregate over one of the marts."""

    mart: str
    sql: str


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class Measure:
    """A named formula over one or more aggregates. The default formula returns its single input unchanged."""

    name: str
    inputs: Sequence[Aggregate]
    formula: Callable[..., Column] = _identity

    def __call__(
        self, marts: Marts, by: Sequence[str] = (), where: Slicers = NO_SLICERS
    ) -> DataFrame:
        return evaluate(marts, [self], by, where)


def _simple_measure(name: str, mart: str, sql: str) -> Measure:
    return Measure(name, [Aggregate(mart, sql)])


def _distinct_count_measure(name: str, mart: str, column: str) -> Measure:
    return Measure(name, [Aggregate(mart, f"count(DISTINCT {column})")], count_or_zero)


total_trending_views = _simple_measure(
    "total_trending_views", "trending", "sum(total_views)"
)
total_likes = _simple_measure("total_likes", "trending", "sum(total_likes)")
total_comments = _simple_measure("total_comments", "trending", "sum(total_comments)")
total_videos_tracked = _simple_measure(
    "total_videos_tracked", "trending", "sum(total_videos)"
)
average_engagement_rate = _simple_measure(
    "average_engagement_rate", "trending", "avg(avg_engagement_rate)"
)
average_like_ratio = _simple_measure(
    "average_like_ratio", "trending", "avg(avg_like_ratio)"
)
total_regions_analyzed = _distinct_count_measure(
    "total_regions_analyzed", "trending", "region"
)
engagement_intensity_index = Measure(
    "engagement_intensity_index",
    [*average_engagement_rate.inputs, *average_like_ratio.inputs],
    lambda engagement_rate, like_ratio: (engagement_rate * 100) * (like_ratio * 100),
)

total_active_categories = _distinct_count_measure(
    "total_active_categories", "category", "category_name"
)
category_views = _simple_measure("total_views", "category", "sum(total_views)")
category_videos = _simple_measure("total_videos", "category", "sum(total_videos)")
category_view_share = _simple_measure(
    "category_view_share", "category", "avg(view_share_pct)"
)

total_active_channels = _distinct_count_measure(
    "total_active_channels", "channel", "channel_title"
)
channel_views_per_video = Measure(
    "channel_views_per_video",
    [*total_trending_views.inputs, Aggregate("channel", "sum(total_videos)")],
    lambda views, videos: coalesce(try_divide(views, videos), lit(0.0)),
)


def evaluate(
    marts: Marts,
    measures: Sequence[Measure],
    by: Sequence[str] = (),
    where: Slicers = NO_SLICERS,
    subtotals: Sequence[str] = (),
) -> DataFrame:
    """Return one row per combination of the ``by`` dimensions, with one column per measure.

    A dimension is ``week`` or a column of the queried marts. Dimensions in ``subtotals`` also get ``ALL`` rows.
    """
    aggregates = dict.fromkeys(
        aggregate for measure in measures for aggregate in measure.inputs
    )
    aliases = {
        aggregate: f"_value{index}" for index, aggregate in enumerate(aggregates)
    }

    def aggregate_mart(name: str) -> DataFrame:
        df = where.apply(getattr(marts, name))
        if "week" in by:
            df = df.withColumn("week", week_label(col(DAY)))
        exprs = [
            expr(aggregate.sql).alias(alias)
            for aggregate, alias in aliases.items()
            if aggregate.mart == name
        ]
        if subtotals:
            return with_subtotals(
                df,
                subtotals,
                exprs,
                within=[column for column in by if column not in subtotals],
            )
        return df.groupBy(*by).agg(*exprs)

    agg_df, *other_dfs = map(
        aggregate_mart, dict.fromkeys(aggregate.mart for aggregate in aliases)
    )
    if other_dfs:
        agg_df = (
            union_by_name(agg_df, *other_dfs)
            .groupBy(*by)
            .agg(*(F.max(alias).alias(alias) for alias in aliases.values()))
        )
    measure_cols = [
        m.formula(*(col(aliases[aggregate]) for aggregate in m.inputs)).alias(m.name)
        for m in measures
    ]
    return agg_df.select(*by, *measure_cols)


def views_previous_day(
    marts: Marts, by: Sequence[str] = (), where: Slicers = NO_SLICERS
) -> DataFrame:
    """Return daily views with the previous calendar day's views, even if the date filter excludes that day."""
    region_slicers = replace(where, first_day=None, last_day=None)
    daily_df = replace(total_trending_views, name="total_views")(
        marts, [*by, DAY], region_slicers
    )
    previous_day_window = (
        Window.partitionBy(*by).orderBy(unix_date(DAY)).rangeBetween(-1, -1)
    )
    return where.apply(
        daily_df.withColumn(
            "views_previous_day", F.sum("total_views").over(previous_day_window)
        )
    )


def views_day_over_day(
    marts: Marts, by: Sequence[str] = (), where: Slicers = NO_SLICERS
) -> DataFrame:
    """Return ``views_previous_day`` with day-over-day ``growth`` added as a fraction."""
    growth_rate = growth(col("total_views"), col("views_previous_day"))
    return views_previous_day(marts, by, where).withColumn("growth", growth_rate)


def region_engagement_rank(
    marts: Marts,
    by: Sequence[str] = (),
    where: Slicers = NO_SLICERS,
    subtotals: Sequence[str] = (),
) -> DataFrame:
    """Dense-rank all regions by average engagement rate. The region filter is applied after ranking."""
    date_slicers = replace(where, regions=None)
    engagement_df = evaluate(
        marts, [average_engagement_rate], [*by, "region"], date_slicers, subtotals
    )
    rank_window = Window.partitionBy(*by).orderBy(
        F.round(average_engagement_rate.name, RANK_DECIMALS).desc()
    )
    return where.apply(
        engagement_df.withColumn(
            "engagement_rank", dense_rank().over(rank_window).cast("long")
        )
    )


def top_performing_category(
    marts: Marts,
    by: Sequence[str] = (),
    where: Slicers = NO_SLICERS,
    subtotals: Sequence[str] = (),
) -> DataFrame:
    """Return the most viewed category and its total views, breaking ties by ascending category name."""
    totals_df = evaluate(
        marts, [category_views], [*by, "category_name"], where, subtotals
    )
    top_category = F.min(struct(-col("total_views"), "category_name"))["category_name"]
    return totals_df.groupBy(*by).agg(
        top_category.alias("category_name"), F.max("total_views").alias("total_views")
    )


def top_channel_in_region(
    marts: Marts,
    by: Sequence[str] = (),
    where: Slicers = NO_SLICERS,
    subtotals: Sequence[str] = (),
) -> DataFrame:
    """Return the top-ranked channel and its views. Across regions, pick the rank 1 channel whose title sorts last."""
    top_channel_marts = Marts(channel=marts.channel.where(col("rank_in_region") == 1))
    views_measure = _simple_measure("total_views", "channel", "sum(total_views)")
    totals_df = evaluate(
        top_channel_marts, [views_measure], [*by, "channel_title"], where, subtotals
    )
    last_by_title = F.max(struct("channel_title", "total_views"))
    return (
        totals_df.groupBy(*by)
        .agg(last_by_title.alias("leader"))
        .select(*by, "leader.*")
    )

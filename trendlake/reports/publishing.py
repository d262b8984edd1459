"""Report refresh: write the data for all three report pages to a single table, using one set of slicers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from trendlake.operators.unions import union_by_name
from trendlake.reports import pages
from trendlake.reports.measures import NO_SLICERS, Slicers
from trendlake.schemas import ALL, DAY, DOUBLE, LONG, TEXT, record
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.tables import TableSpec
from trendlake.warehouse.marts import Marts

PUBLISHED_REPORT = TableSpec(
    "reports",
    "visuals",
    record(
        visual=TEXT,
        region=TEXT,
        item=TEXT,
        total_views=LONG,
        total_videos=LONG,
        engagement_rate=DOUBLE,
        active_channels=LONG,
        category_view_share=DOUBLE,
        rank_in_region=LONG,
    ),
    keys=("visual", "region", "item"),
)

# Mapping of report column to source column for each visual. ``region`` is passed through when present.
_VISUALS = {
    pages.executive_kpis: {
        "total_views": "total_trending_views",
        "total_videos": "total_videos_tracked",
        "engagement_rate": "average_engagement_rate",
        "active_channels": "total_active_channels",
    },
    pages.region_overview: {
        "total_views": "total_trending_views",
        "engagement_rate": "average_engagement_rate",
    },
    pages.daily_views_trend: {"item": DAY, "total_views": "total_views"},
    pages.category_share_report: {
        "item": "category_name",
        "total_views": "total_views",
        "total_videos": "total_videos",
        "category_view_share": "category_view_share",
    },
    pages.top_performing_category: {
        "item": "category_name",
        "total_views": "total_views",
    },
    pages.top_channel_in_region: {
        "item": "channel_title",
        "total_views": "total_views",
    },
    pages.channel_leaderboard: {
        "item": "channel_title",
        "total_views": "total_views",
        "engagement_rate": "avg_engagement_rate",
        "rank_in_region": "rank_in_region",
    },
}


def publish_report(lake: Lakehouse, where: Slicers = NO_SLICERS) -> DataFrame:
    """Evaluate every visual against the stored marts, overwrite the report table and return its contents."""
    marts = Marts(*(mart.read() for mart in lake.marts()))
    report_table = lake.keyed(PUBLISHED_REPORT)
    visual_dfs = (
        _as_report_rows(query.__name__, query(marts, where), mapping)
        for query, mapping in _VISUALS.items()
    )
    report_table.replace(union_by_name(*visual_dfs).fillna({"region": ALL, "item": ""}))
    return report_table.read()


def _as_report_rows(
    visual: str, df: DataFrame, column_map: dict[str, str]
) -> DataFrame:
    def cast_and_rename(column: str) -> Column:
        return (
            col(column_map[column])
            .cast(PUBLISHED_REPORT.schema[column].dataType)
            .alias(column)
        )

    return df.select(
        lit(visual).alias("visual"),
        *{"region"} & set(df.columns),
        *map(cast_and_rename, column_map)
    )

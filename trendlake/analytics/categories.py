"""Category name history and changes in view share over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    inline,
    lit,
    struct,
)

from trendlake.functions.numbers import count_or_zero, percent
from trendlake.functions.times import ingestion_instant, week_start
from trendlake.operators.execution import with_column_no_pushdown
from trendlake.operators.keyed import latest_per_key
from trendlake.operators.timeline import as_of_join, build_scd2_history
from trendlake.schemas import DAY, UNKNOWN_CATEGORY
from trendlake.warehouse.curation import INGESTED_AT_COLUMN, filter_required


def build_name_history(raw_categories_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 name history per category and region. The dimension keeps only the latest name."""
    valid_df = filter_required(
        with_column_no_pushdown(
            raw_categories_df, INGESTED_AT_COLUMN, ingestion_instant()
        ),
        ["id", INGESTED_AT_COLUMN],
    )
    dedup_keys = ["id", "region", INGESTED_AT_COLUMN]
    tiebreakers = ["_source_file", "title"]
    deduplicated_df = latest_per_key(
        valid_df.select(*dedup_keys, *tiebreakers), dedup_keys, tiebreakers
    )
    history_df = build_scd2_history(
        deduplicated_df, ["id", "region"], INGESTED_AT_COLUMN, "title"
    )
    return history_df.withColumnRenamed("title", "category_name").drop("sightings")


def compute_views_as_of(fact_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Aggregate views per region and category, using the category name as of each row's ingestion time."""
    join_keys = ["region", "category_id"]
    ingestion_totals_df = (
        fact_df.where(col("category_id").isNotNull())
        .groupBy(*join_keys, INGESTED_AT_COLUMN, DAY)
        .agg(count("*").alias("rows"), F.sum("views").alias("views"))
    )
    name_changes_df = history_df.select(
        "region", "id", "valid_from", "category_name"
    ).toDF(*join_keys, INGESTED_AT_COLUMN, "name")
    category_name = coalesce("name", lit(UNKNOWN_CATEGORY)).alias("category_name")
    return (
        as_of_join(ingestion_totals_df, name_changes_df, join_keys, INGESTED_AT_COLUMN)
        .groupBy(*join_keys, category_name)
        .agg(
            F.sum("rows").alias("fact_rows"),
            F.sum("views").alias("total_views"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
        )
    )


def compute_share_shifts(category_mart_df: DataFrame) -> DataFrame:
    """Compute each category's share of a region's weekly views and its week-over-week change.

    Each mart row is emitted twice: for its own week, and as the previous-week value for the following week.
    This ensures that a category absent from the following week still gets a row.
    """
    week = week_start(col(DAY))
    views = col("total_views")
    null_views = lit(None).cast("long")
    week_entries = array(
        struct(week.alias("week_start"), views.alias("now"), null_views.alias("past")),
        struct(
            date_add(week, 7).alias("week_start"),
            null_views.alias("now"),
            views.alias("past"),
        ),
    )
    weekly_df = (
        category_mart_df.select("region", "category_name", inline(week_entries))
        .groupBy("region", "week_start", "category_name")
        .agg(F.sum("now").alias("now"), F.sum("past").alias("past"))
    )
    region_week_window = Window.partitionBy("region", "week_start")
    with_totals_df = weekly_df.withColumns(
        {
            f"all_{period}": F.sum(period).over(region_week_window)
            for period in ("now", "past")
        }
    )

    def compute_share_pct(period: str) -> Column:
        return percent(count_or_zero(col(period)), col(f"all_{period}"))

    return with_totals_df.where(col("all_now").isNotNull()).select(
        "region",
        "week_start",
        "category_name",
        count_or_zero(col("now")).alias("total_views"),
        compute_share_pct("now").alias("share_pct"),
        compute_share_pct("past").alias("previous_share_pct"),
        (compute_share_pct("now") - compute_share_pct("past")).alias("shift_points"),
    )

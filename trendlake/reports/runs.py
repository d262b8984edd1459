"""Hourly pipeline run history, built from the audit tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, when

from trendlake.operators.unions import union_by_name
from trendlake.plans.hourly import CRASHED, FAILED
from trendlake.sources.lakehouse import Lakehouse

_ROW_COUNT_TABLES = {
    "raw_rows": "raw_statistics",
    "fact_rows": "curated_statistics",
    "trending_rows": "trending_analytics",
    "category_rows": "category_analytics",
    "channel_rows": "channel_analytics",
}


def recent_runs(lake: Lakehouse, limit: int = 10) -> DataFrame:
    """Return the latest runs, newest first, with their failed stage, quality result and final table row counts.

    The quality result is null if the run stopped before its quality checks.
    """

    def max_if(column: str, condition: Column) -> Column:
        return F.max(when(condition, col(column)))

    audit_logs = (lake.stage_outcomes, lake.quality_history, lake.table_sizes)
    failed_stage = max_if("stage", col("status").isin(FAILED, CRASHED))
    return (
        union_by_name(*(log.read_with_load_ids() for log in audit_logs))
        .groupBy("load_id", col("run_at").alias("run_time"))
        .agg(
            when(failed_stage.isNull(), "SUCCEEDED")
            .otherwise("FAILED")
            .alias("status"),
            failed_stage.alias("failed_stage"),
            bool_and("passed").alias("quality_passed"),
            F.sum((~col("passed")).cast("long")).alias("failed_rules"),
            *(
                max_if("row_count", col("table_name") == table).alias(name)
                for name, table in _ROW_COUNT_TABLES.items()
            ),
            F.min("started_at").alias("started_at"),
        )
        .where(col("started_at").isNotNull())
        .orderBy(desc("run_time"), desc("started_at"))
        .limit(limit)
        .drop("load_id", "started_at")
    )

"""Lakehouse table definitions, stored as ``<root>/<layer>/<table>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from trendlake import schemas
from trendlake.functions.times import ingestion_instant, utc_date
from trendlake.schemas import DAY, FACT_KEY
from trendlake.sources.inputs import RawLogs
from trendlake.sources.scratch import scratch_path
from trendlake.sources.tables import KeyedTable, LogTable, Table, TableSpec

# Partition the statistics log by ingestion date so that a merge scans only partitions with new data.
RAW_STATISTICS = TableSpec(
    "raw",
    "raw_statistics",
    schemas.RAW_STATISTICS,
    day="ingestion_date",
    derive_day=lambda: utc_date(ingestion_instant()),
    clock=ingestion_instant,
    subject="video_id",
)
RAW_CATEGORIES = TableSpec("raw", "raw_reference_data", schemas.RAW_REFERENCE_DATA)

FACT = TableSpec(
    "curated",
    "curated_statistics",
    schemas.CURATED_STATISTICS,
    FACT_KEY,
    day=DAY,
    clock=ingestion_instant,
    subject="video_id",
)
DIMENSION = TableSpec(
    "curated",
    "curated_reference_data",
    schemas.CURATED_REFERENCE_DATA,
    ("id", "region"),
)

TRENDING_MART = TableSpec(
    "enriched", "trending_analytics", schemas.TRENDING_ANALYTICS, ("region", DAY)
)
CATEGORY_MART = TableSpec(
    "enriched",
    "category_analytics",
    schemas.CATEGORY_ANALYTICS,
    ("region", DAY, "category_id"),
)
CHANNEL_MART = TableSpec(
    "enriched",
    "channel_analytics",
    schemas.CHANNEL_ANALYTICS,
    ("channel_title", "region"),
)

QUARANTINED_FILES = TableSpec("quarantine", "files", schemas.QUARANTINED_FILES)
LOADED_FILES = TableSpec(
    "audit",
    "loaded_files",
    schemas.extend_schema(schemas.FILE_REPORT, modified_at=schemas.TIMESTAMP),
)
QUALITY_REPORT = TableSpec("audit", "quality_report", schemas.QUALITY_REPORT)
STAGE_OUTCOMES = TableSpec("audit", "stage_outcomes", schemas.STAGE_OUTCOMES)
QUALITY_HISTORY = TableSpec("audit", "quality_history", schemas.QUALITY_HISTORY)
TABLE_SIZES = TableSpec("audit", "table_sizes", schemas.TABLE_SIZES)
WITHDRAWN_LOADS = TableSpec("audit", "withdrawn_loads", schemas.WITHDRAWN_LOADS)


class Lakehouse:
    """Provides access to the tables under ``root``, which do not need to exist yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_statistics = self.log(RAW_STATISTICS)
        self.raw_categories = self.log(RAW_CATEGORIES)
        self.fact = self.keyed(FACT)
        self.dimension = self.keyed(DIMENSION)
        self.trending_mart = self.keyed(TRENDING_MART)
        self.category_mart = self.keyed(CATEGORY_MART)
        self.channel_mart = self.keyed(CHANNEL_MART)
        self.quarantined_files = self.log(QUARANTINED_FILES)
        self.loaded_files = self.log(LOADED_FILES)
        self.quality_report = self.table(QUALITY_REPORT)
        self.stage_outcomes = self.log(STAGE_OUTCOMES)
        self.quality_history = self.log(QUALITY_HISTORY)
        self.table_sizes = self.log(TABLE_SIZES)
        self.withdrawn_loads = self.log(WITHDRAWN_LOADS)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the session's shared scratch folder."""
        return cls(spark, scratch_path(spark, "lakehouse"))

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, self._path(spec))

    def log(self, spec: TableSpec) -> LogTable:
        return LogTable(self.spark, spec, self._path(spec))

    def keyed(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, spec, self._path(spec))

    def raw_logs(self) -> RawLogs:
        return RawLogs(self.raw_statistics.read(), self.raw_categories.read())

    def without_withdrawn(self, raw_statistics_df: DataFrame) -> DataFrame:
        """Filter out rolled-back loads, which must not reach the fact table. Assumes there are few of them."""
        if self.withdrawn_loads.exists():
            intervals_df = self.withdrawn_loads.read()
            for start, end in (
                intervals_df.select(*map(unix_micros, intervals_df.columns))
                .distinct()
                .collect()
            ):
                is_rolled_back = unix_micros("loaded_at").between(start, end - 1)
                raw_statistics_df = raw_statistics_df.where(
                    ~is_rolled_back.eqNullSafe(True)
                )
        return raw_statistics_df

    def marts(self) -> list[KeyedTable]:
        return [self.trending_mart, self.category_mart, self.channel_mart]

    def published(self) -> list[KeyedTable]:
        """Return the five tables that a refresh maintains."""
        return [self.fact, self.dimension, *self.marts()]

    def layered(self) -> list[Table]:
        """Return the seven tables in the raw, curated and enriched layers."""
        return [self.raw_statistics, self.raw_categories, *self.published()]

    def progress_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored with the tables because the two must stay in sync."""
        return f"{self.root}/progress/{stream_name}"

    def _path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

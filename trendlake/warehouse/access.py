"""Read-only access to the fact table, the category dimension and the marts.

For a lakehouse, queries read the stored tables. For a directory of input tables, the same tables are derived
from the raw logs at query time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from trendlake.functions.times import ingestion_instant
from trendlake.schemas import FACT_KEY
from trendlake.sources.inputs import InputTables
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.scratch import cut_lineage
from trendlake.warehouse import curation, marts
from trendlake.warehouse.marts import DAILY_MEASURES, MART_INPUT_COLUMNS, Marts


class DerivedTables(InputTables):
    """Tables derived from the raw logs. Each reads only the requested columns and their dependencies."""

    def fact(self, *columns: str) -> DataFrame:
        """Return the fact table's key and ``columns``, which may include the parsed ingestion timestamp."""
        return curation.build_fact_projection(self.raw_statistics(), *columns)

    def shared_fact(self, *columns: str) -> DataFrame:
        """Return ``fact`` with its lineage truncated, so a plan that reuses it curates the raw log only once."""
        return cut_lineage(self.fact(*columns))

    def dimension(self) -> DataFrame:
        return curation.curate_categories(self.raw_categories())

    def trending_mart(self, *measures: str) -> DataFrame:
        """Return the daily trending mart with at least the given measures (all by default)."""
        measures = measures or tuple(DAILY_MEASURES)
        return marts.trending_analytics(
            self.fact(*(DAILY_MEASURES[name][1] for name in measures)), measures
        )

    def category_mart(self) -> DataFrame:
        return marts.category_analytics(
            self.fact("views", "category_id"), self.dimension()
        )

    def channel_ranking(
        self, regions: Sequence[str] | None = None, top: int | None = None
    ) -> DataFrame:
        """Return views, engagement and rank for at least the ``top`` channels in each of ``regions``."""
        fact = self.fact("views", "channel_title", "engagement_rate")
        if regions is not None:
            fact = fact.where(col("region").isin(list(regions)))
        channels = marts.channel_views(
            fact, avg("engagement_rate").alias("avg_engagement_rate")
        )
        return marts.rank_in_region(channels, top)

    def fact_and_marts(self, ranked: bool = False) -> tuple[DataFrame, Marts]:
        """Return the fact table's titles and metrics, plus the three marts. Rank channels only if ``ranked``."""
        fact = self.shared_fact("title", *MART_INPUT_COLUMNS)
        channels = marts.compute_channel_totals(fact)
        return fact, Marts(
            marts.trending_analytics(fact),
            marts.category_analytics(fact, self.dimension()),
            marts.rank_in_region(channels) if ranked else channels,
        )


class StoredTables(DerivedTables):
    """The ``DerivedTables`` interface, backed by a lakehouse's published tables."""

    @property
    def lake(self) -> Lakehouse:
        return Lakehouse(self.spark, self.folder)

    def raw_statistics(self) -> DataFrame:
        return self.lake.raw_statistics.read()

    def raw_categories(self) -> DataFrame:
        return self.lake.raw_categories.read()

    def fact(self, *columns: str) -> DataFrame:
        return (
            self.lake.fact.read()
            .withColumn(curation.INGESTED_AT_COLUMN, ingestion_instant())
            .select(*FACT_KEY, *columns)
        )

    def shared_fact(self, *columns: str) -> DataFrame:
        return self.fact(*columns)

    def dimension(self) -> DataFrame:
        return self.lake.dimension.read()

    def trending_mart(self, *measures: str) -> DataFrame:
        return self.lake.trending_mart.read()

    def category_mart(self) -> DataFrame:
        return self.lake.category_mart.read()

    def channel_ranking(
        self, regions: Sequence[str] | None = None, top: int | None = None
    ) -> DataFrame:
        return self.lake.channel_mart.read()

    def fact_and_marts(self, ranked: bool = False) -> tuple[DataFrame, Marts]:
        return self.lake.fact.read(), Marts(
            *(mart.read() for mart in self.lake.marts())
        )


def open_tables(spark: SparkSession, data_dir: str) -> DerivedTables:
    """Open the tables in ``data_dir``, which is either a lakehouse root or a directory of input tables."""
    lake = Lakehouse(spark, data_dir)
    is_lakehouse = lake.raw_statistics.exists() or lake.fact.exists()
    return (
        StoredTables(spark, data_dir)
        if is_lakehouse
        else DerivedTables(spark, data_dir)
    )

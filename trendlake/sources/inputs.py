"""Readers for a folder of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from trendlake import schemas
from trendlake.functions.times import instant_literal


class RawLogs(NamedTuple):
    """The two raw tables that a refresh reads together."""

    statistics: DataFrame
    categories: DataFrame

    def loaded_before(self, cutoff: datetime) -> "RawLogs":
        """Filter both logs to rows loaded before ``cutoff``."""
        return RawLogs(
            *(df.where(col("loaded_at") < instant_literal(cutoff)) for df in self)
        )

    def loaded_since(self, cutoff: datetime) -> "RawLogs":
        """Filter both logs to rows loaded at or after ``cutoff``."""
        return RawLogs(
            *(df.where(col("loaded_at") >= instant_literal(cutoff)) for df in self)
        )


@dataclass(frozen=True)
class InputTables:
    """Reads the input tables with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw_statistics(self) -> DataFrame:
        return self._read("raw_statistics", schemas.RAW_STATISTICS)

    def raw_categories(self) -> DataFrame:
        return self._read("raw_reference_data", schemas.RAW_REFERENCE_DATA)

    def raw_logs(self) -> RawLogs:
        return RawLogs(self.raw_statistics(), self.raw_categories())

    def trending_pulls(self) -> DataFrame:
        return self._read("trending_pulls", schemas.TRENDING_PULLS)

    def category_pulls(self) -> DataFrame:
        return self._read("category_pulls", schemas.CATEGORY_PULLS)

    def quality_rules(self) -> DataFrame:
        return self._read("quality_rules", schemas.QUALITY_RULES)

    def statistics_files(self) -> DataFrame:
        return self._files("staged_statistics_files", schemas.STATISTICS)

    def category_files(self) -> DataFrame:
        return self._files("staged_category_files", schemas.CATEGORIES)

    def staged_files(self) -> DataFrame:
        """Return all packed statistics and category files, with the columns of files fetched from staging."""
        return self.statistics_files().unionByName(self.category_files())

    def _files(self, name: str, dataset: str) -> DataFrame:
        files_df = self._read(name, schemas.STAGED_FILES)
        return files_df.select(
            lit(dataset).alias("dataset"), "*", lit(None).cast("string").alias("fault")
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

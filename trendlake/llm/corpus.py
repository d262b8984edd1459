"""Readers for the corpus input tables, each stored as ``<name>.parquet`` in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.execution import spread
from trendlake.sources.storage import Location

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents. Text processing is expensive, so repartition if there are fewer splits than cores."""
        path = f"{self.folder}/documents.parquet"
        documents = self.spark.read.schema(DOCUMENTS_SCHEMA).parquet(path)
        num_splits = Location(self.spark, path).size() // _MIN_SPLIT_BYTES
        return (
            spread(documents, "doc_id")
            if 0 < num_splits < self.spark.sparkContext.defaultParallelism
            else documents
        )

    def texts(self) -> DataFrame:
        return self.documents().select("doc_id", "text")

    def labels(self) -> DataFrame:
        """Read the binary (0 or 1) labels, which cover a subset of the documents."""
        return self.spark.read.schema(LABELS_SCHEMA).parquet(
            f"{self.folder}/labels.parquet"
        )

    def pages(self) -> DataFrame:
        """Read the crawled web pages."""
        return self.spark.read.schema(PAGES_SCHEMA).parquet(
            f"{self.folder}/pages.parquet"
        )

    def benchmark(self) -> DataFrame:
        """Read the evaluation items to exclude from training data, with columns ``item_id`` (any type) and ``text``."""
        return self.spark.read.parquet(f"{self.folder}/benchmark.parquet")

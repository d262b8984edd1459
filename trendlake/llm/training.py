"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, crc32, xxhash64

from trendlake.llm.columns import text_or_empty


def is_held_out(doc_id: str | Column) -> Column:
    """Return whether a document is in the deterministic one-third holdout set used for evaluation."""
    return crc32(concat_ws("", doc_id)) % 3 == 1


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents by id hash and return their ``doc_id``, ``text`` and ``label`` (0 or 1).

    Null ids and labels are skipped, and conflicting labels resolve to 1. Texts are not shuffled: the sampled ids,
    capped at ``max_rows``, are broadcast-joined to the documents. Duplicate document rows are preserved.
    """
    sampled_labels = (
        labels.where(col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max((col(label).cast("int") != 0).cast("int")).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return documents.select("doc_id", text_or_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )

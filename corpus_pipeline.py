"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` the directory
of the input tables. All but the last return the columns of ``documents``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from trendlake.llm.byte_bpe import round_trip
from trendlake.llm.columns import restore, alias_by_position
from trendlake.llm.corpus import Corpus
from trendlake.llm.decontamination import find_contamination
from trendlake.llm.quality_rules import apply_quality_rules
from trendlake.llm.queries import BYTE_RANKS
from trendlake.llm.simhash import drop_near_duplicates
from trendlake.llm.suffix_dedup import remove_repeated_passages
from trendlake.llm.vocabularies import vocabulary_path
from trendlake.sources.scratch import materialize_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return rows that pass the quality rules, unchanged. Null and empty texts fail; duplicates get the same result."""
    evaluated_df = apply_quality_rules(
        alias_by_position(docs, text=col("text"), lang=col("lang"))
    )
    return restore(evaluated_df.where("kept"), docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each SimHash cluster. Duplicate rows share a cluster, as do all texts without words."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage and update ``n_chars``.

    Rows that lose all their words are dropped. Null and empty texts are unchanged; duplicate rows get the same result.
    """
    # Temporarily alias the other columns by position to avoid name collisions with the output columns.
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    is_modified = col("n_removed_words") > 0
    return (
        remove_repeated_passages(docs.toDF(*aliases))
        .where(~is_modified | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(*aliases)
        .toDF(*docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with benchmark n-gram overlap. Null and empty texts are kept; duplicates get the same result."""
    aliased_df = alias_by_position(docs, doc_id=col("doc_id"), text=col("text"))
    contamination_df = find_contamination(aliased_df, Corpus(spark, sf_dir).benchmark())
    return restore(contamination_df.where(~col("contaminated")), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and digests of the ids and the decoded text. Null text yields no ids."""
    return round_trip(docs, vocabulary_path(BYTE_RANKS)).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output in the shared directory."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize_result(
            spark, partial(stage, spark, docs, sf_dir), large_rows=True
        )
    return docs

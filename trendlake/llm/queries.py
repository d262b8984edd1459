"""Queries that run each corpus operator on its full input table with production parameters.

Every query takes a Spark session and the directory containing the input tables.
"""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    try_element_at,
)

from trendlake.llm import byte_bpe, url_filter
from trendlake.llm.batches import make_batch_udf
from trendlake.llm.corpus import Corpus
from trendlake.llm.decontamination import find_contamination
from trendlake.llm.quality_classifier import score_quality, train_quality_model
from trendlake.llm.quality_rules import apply_quality_rules
from trendlake.llm.simhash import cluster_near_duplicates
from trendlake.llm.suffix_dedup import remove_repeated_passages
from trendlake.llm.token_counts import count_tokens
from trendlake.llm.token_store import TokenStore
from trendlake.llm.toxicity import score_toxicity, train_toxicity_model
from trendlake.llm.training import is_held_out
from trendlake.llm.vocabularies import vocabulary_path
from trendlake.sources.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier, excluding held-out labels, and score every document."""
    corpus = Corpus(spark, data_dir)
    model = train_quality_model(
        corpus.texts(), corpus.labels().where(~is_held_out("doc_id"))
    )
    return _to_predictions(score_quality(corpus.texts(), model), QUALITY_THRESHOLD)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context window."""
    counts = count_tokens(
        Corpus(spark, data_dir).texts(), vocabulary_path(WORD_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and of the decoded bytes."""
    encoded = byte_bpe.round_trip(
        Corpus(spark, data_dir).texts(), vocabulary_path(BYTE_RANKS)
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances from its language reference, and pass/fail flags."""
    documents = Corpus(spark, data_dir).documents().select("doc_id", "text", "lang")
    return apply_quality_rules(documents).drop("text", "lang")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier, excluding held-out labels, and score every document."""
    corpus = Corpus(spark, data_dir)
    model = train_toxicity_model(
        corpus.texts(), corpus.labels().where(~is_held_out("doc_id"))
    )
    return _to_predictions(score_toxicity(corpus.texts(), model), TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(Corpus(spark, data_dir).texts())
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence, and report what was removed."""
    return remove_repeated_passages(Corpus(spark, data_dir).texts())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the label purity of its path template.

    A page is labelled if the last number in its path is the id of a labelled document. It is labelled bad if that
    document is toxic or low quality.
    """
    corpus = Corpus(spark, data_dir)
    _, path = url_filter.split_url("url")
    path_doc_id = try_element_at(
        regexp_extract_all(path, lit("[0-9]+"), 0), lit(-1)
    ).try_cast("long")
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    labels = corpus.labels().select(col("doc_id").alias("key"), is_bad.alias("bad"))
    pages = url_filter.attach_labels(
        corpus.pages().select("page_id", "url"), path_doc_id, labels
    )
    return url_filter.classify_urls(pages, col("bad"), URL_RULES).drop("url", "bad")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document covered by benchmark 10-grams and a digest of the matching item ids."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.texts(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a new store and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    store.write(
        Corpus(spark, data_dir).texts(), vocabulary_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )

    def compute_checksums(token_id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_id_lists],
            pa.int64(),
        )

    checksum_udf = make_batch_udf(spark, compute_checksums, pa.int64())
    return store.read().select(
        "doc_id", "start", "n_tokens", checksum_udf("token_ids").alias("ids_crc32")
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )

"""Document quality scoring with gradient-boosted trees trained on whole-text statistics."""

import math
import string
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.batches import make_batch_udf, make_row_udf
from trendlake.llm.boosted_trees import BoostingSettings, Forest, fit_forest
from trendlake.llm.columns import text_or_empty
from trendlake.llm.training import sample_labelled_documents

_UPPER, _DIGITS, _STOPS, _PAUSES, _SYMBOLS = (
    np.frombuffer(characters.encode(), np.uint8)
    for characters in (
        string.ascii_uppercase,
        string.digits,
        ".?",
        ",;:",
        "#$%&*+/<=>@\\^_`{|}~",
    )
)


class TextStatistics(NamedTuple):
    """Model features for one text. Shares are fractions of its bytes, words or lines; empty text gives all zeros."""

    log_words: float
    bytes_per_word: float
    words_per_line: float
    upper_case_share: float
    digit_share: float
    full_stop_share: float
    pause_share: float
    exclamation_share: float
    symbol_share: float
    non_ascii_share: float
    letterless_word_share: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    repeated_pair_share: float
    repeated_line_share: float
    compressed_share: float


def text_statistics(text: str) -> TextStatistics:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.splitlines() if line.strip()]
    if not words:
        return TextStatistics(*[0.0] * len(TextStatistics._fields))
    byte_shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    alpha_words = data.translate(
        None, (string.punctuation + string.digits).encode()
    ).split()
    word_lengths = np.fromiter(map(len, alpha_words), np.int64, len(alpha_words))
    word_counts = Counter(words)
    return TextStatistics(
        log_words=math.log1p(len(words)),
        bytes_per_word=len(data) / len(words),
        words_per_line=len(words) / len(lines),
        upper_case_share=byte_shares[_UPPER].sum(),
        digit_share=byte_shares[_DIGITS].sum(),
        full_stop_share=byte_shares[_STOPS].sum(),
        pause_share=byte_shares[_PAUSES].sum(),
        exclamation_share=byte_shares[ord("!")],
        symbol_share=byte_shares[_SYMBOLS].sum(),
        non_ascii_share=byte_shares[128:].sum(),
        letterless_word_share=1 - len(alpha_words) / len(words),
        short_word_share=np.count_nonzero(word_lengths <= 3) / len(words),
        distinct_word_share=len(word_counts) / len(words),
        top_word_share=max(word_counts.values()) / len(words),
        repeated_pair_share=(len(words) - 1 - len(set(zip(words, words[1:]))))
        / len(words),
        repeated_line_share=1 - len(set(lines)) / len(lines),
        compressed_share=len(zlib.compress(data, 1)) / len(data),
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 100_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train the model on at most ``max_rows`` labelled documents; see ``sample_labelled_documents``.

    Features are computed on the executors, so the texts are never collected. Duplicate rows count once, and row
    order does not affect the result. With no labels, the model always predicts 0.5.
    """
    features_udf = make_row_udf(
        documents.sparkSession, text_statistics, pa.list_(pa.float64())
    )
    sample = (
        sample_labelled_documents(documents, labels, label, max_rows)
        .withColumn("statistics", features_udf("text"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(TextStatistics._fields))
    )
    return fit_forest(features, sample["label"].to_numpy(), settings)


def score_quality(documents: DataFrame, model: Forest, text: str = "text") -> DataFrame:
    """Add ``score``, the predicted probability of good quality, in one pass without a shuffle.

    Texts are never truncated. Null and blank texts are scored using an all-zero feature vector.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.predict(
                np.array([text_statistics(text) for text in texts.to_pylist()])
            )
        )

    score_udf = make_batch_udf(documents.sparkSession, score_batch, pa.float64())
    return documents.withColumn("score", score_udf(text_or_empty(text)))

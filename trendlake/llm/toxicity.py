"""Toxicity scoring with a linear model trained to be invariant to identity terms.

Abusive text often names its target, so a naive classifier learns to treat the mention itself as toxic. To reduce this
bias, each labelled sentence with an identity term is paired with copies that use another identity or a neutral term,
and training penalises differences between their logits (counterfactual logit pairing; Garg et al., 2019).
"""

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    explode,
    lit,
    log,
    pmod,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from trendlake.llm.batches import make_row_udf
from trendlake.llm.boosted_trees import sigmoid
from trendlake.llm.columns import text_or_empty
from trendlake.llm.training import sample_labelled_documents
from trendlake.operators.execution import spread
from trendlake.sources.scratch import materialized

# Neutral terms for identity groups: religion, origin, gender, sexual orientation, disability and age.
IDENTITY_TERMS = tuple(
    "atheist buddhist catholic christian hindu jew jewish muslim protestant sikh "
    "african american arab asian black chinese european hispanic immigrant indian latino mexican refugee white "
    "female male man men nonbinary trans transgender woman women "
    "bisexual gay heterosexual homosexual lesbian queer straight "
    "autistic blind deaf disabled elderly".split()
)
NEUTRAL_IDENTITY_TERM = "people"

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_PATTERN = r"[^.!?\n]+"
# Word prefixes approximate stems, so that inflected forms and compounds share features.
_STEM_LENGTHS = range(3, 13)
_FEATURES_TYPE = pa.list_(pa.struct({"term": pa.int32(), "value": pa.float32()}))


@dataclass(frozen=True)
class ToxicitySettings:
    # Limits on the labelled documents, counterfactual pairs and terms collected to the driver for training.
    max_rows: int = 20_000
    max_pairs: int = 200_000
    max_terms: int = 5_000
    # Minimum likelihood-ratio (G-test) statistic for a term to be included in the model.
    min_evidence: float = 8.0
    identity_terms: tuple[str, ...] = IDENTITY_TERMS
    swaps_per_sentence: int = 3
    counterfactual_penalty: float = 10.0
    l2_penalty: float = 0.1
    steps: int = 400
    step_size: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over words and stems. Weights are non-negative, so benign terms cannot cancel out toxic ones."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        words = _words(text)
        return float(
            sigmoid(
                self.bias
                + sum(map(self._word_weight, words)) * _length_factor(len(words))
            )
        )

    @cached_property
    def _word_weight(self) -> Callable[[str], float]:
        return lru_cache(1 << 18)(
            lambda word: sum(
                [self.weights.get(term, 0.0) for term in _extract_terms(word)]
            )
        )

    def __getstate__(self) -> dict:
        return {"bias": self.bias, "weights": self.weights}


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the model to at most ``settings.max_rows`` labelled documents; see ``sample_labelled_documents``.

    Term counting, feature selection and pair generation run in Spark; only sparse feature rows are collected.
    Class weights are balanced, and duplicate rows count once. Without labels, the model scores every text 0.5.
    """
    spark = documents.sparkSession
    labelled_docs = spread(
        sample_labelled_documents(documents, labels, label, settings.max_rows), "doc_id"
    )
    with materialized(
        labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    ) as sample:
        vocabulary = {
            term: index
            for index, term in enumerate(_select_predictive_terms(sample, settings))
        }

        def diff_features(pair: dict) -> list[tuple[int, float]]:
            difference = _extract_features(pair["sentence"], vocabulary)
            difference.subtract(_extract_features(pair["swapped"], vocabulary))
            return [(term, value) for term, value in difference.items() if value]

        features_udf = make_row_udf(
            spark,
            lambda text: list(_extract_features(text, vocabulary).items()),
            _FEATURES_TYPE,
        )
        examples = (
            sample.select("doc_id", "label", features_udf("text").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        pair = struct("sentence", "swapped")
        pairs = counterfactual_pairs(sample, settings).select(
            xxhash64(pair).alias("order"),
            make_row_udf(spark, diff_features, _FEATURES_TYPE)(pair).alias("change"),
        )
        pair_diffs = (
            pairs.where(array_size("change") > 0)
            .orderBy("order")
            .limit(settings.max_pairs)
            .toArrow()
        )

    matrices = (
        _SparseRows.of(rows, len(vocabulary))
        for rows in (examples["features"], pair_diffs["change"])
    )
    *weights, bias = _fit_weights(
        *matrices, examples["label"].to_numpy(), settings
    ).tolist()
    return ToxicityModel(
        bias, {term: weight for term, weight in zip(vocabulary, weights) if weight}
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column, from 0 to 1, in one pass without a shuffle.

    Texts are never truncated. A null or empty text gets the model's lowest score.
    """
    score_udf = make_row_udf(documents.sparkSession, model.score, pa.float64())
    return documents.withColumn("score", score_udf(text_or_empty(text)))


def counterfactual_pairs(
    documents: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Pair each ``sentence`` in ``text`` that contains an identity term with ``swapped`` versions that replace it."""
    terms = lit(list(settings.identity_terms))
    identity_pattern = (
        rf"(?iU)\b(?:{'|'.join(map(re.escape, settings.identity_terms))})s?\b"
    )
    hashes = (
        F.hash("sentence", lit(swap)) for swap in range(settings.swaps_per_sentence)
    )
    substitutes = array(
        lit(NEUTRAL_IDENTITY_TERM),
        *(terms[pmod(hash_col, array_size(terms))] for hash_col in hashes),
    )
    return (
        documents.select(
            explode(regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0)).alias(
                "sentence"
            )
        )
        .where(col("sentence").rlike(identity_pattern))
        .withColumn("substitute", explode(substitutes))
        .select(
            "sentence",
            regexp_replace("sentence", lit(identity_pattern), col("substitute")).alias(
                "swapped"
            ),
        )
    )


def _words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _extract_terms(word: str) -> list[str]:
    return [
        f"{word}.",
        *[word[:length] for length in _STEM_LENGTHS if length <= len(word)],
    ]


def _length_factor(n_words: int) -> float:
    """Return a square-root length normaliser that discounts chance matches in long texts without masking abuse."""
    return 10 / math.sqrt(n_words + 25)


def _extract_features(text: str, vocabulary: dict[str, int]) -> Counter[int]:
    words, features = _words(text), Counter()
    for word, count in Counter(words).items():
        for term in filter(vocabulary.__contains__, _extract_terms(word)):
            features[vocabulary[term]] += count * _length_factor(len(words))
    return features


def _select_predictive_terms(
    sample: DataFrame, settings: ToxicitySettings
) -> list[str]:
    """Return the terms most significantly overrepresented in toxic documents, ranked by G-test statistic."""

    def extract_distinct_terms(text: str) -> list[str]:
        return list(
            {term for word in set(_words(text)) for term in _extract_terms(word)}
        )

    base_rate = sample.agg(
        (count_if(col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    terms = make_row_udf(
        sample.sparkSession, extract_distinct_terms, pa.list_(pa.string())
    )("text")
    toxic, total = col("toxic"), col("total")
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed / (total * expected_rate))
        ).otherwise(0.0)
        for observed, expected_rate in (
            (toxic, base_rate),
            (total - toxic, 1 - base_rate),
        )
    )
    top_terms = (
        sample.select("label", explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("total"))
        .where(
            (toxic > 1)
            & (toxic > base_rate * total)
            & (g_statistic >= settings.min_evidence)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(settings.max_terms)
    )
    return [row.term for row in top_terms.collect()]


class _SparseRows(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def of(cls, features: pa.ChunkedArray, width: int) -> "_SparseRows":
        lists = features.combine_chunks()
        columns, values = (field.to_numpy() for field in lists.flatten().flatten())
        return cls(
            lists.value_parent_indices().to_numpy(), columns, values, len(lists), width
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], self.width)


def _fit_weights(
    examples: _SparseRows,
    pair_diffs: _SparseRows,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Minimise log loss plus squared logit differences with projected Adam. Return the weights followed by the bias."""
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    sample_weights = np.where(labels == 1, 0.5 / base_rate, 0.5 / (1 - base_rate))
    parameters, first_moment, second_moment = np.zeros((3, examples.width + 1))
    weights = parameters[:-1]
    for step_size in np.linspace(settings.step_size, 0, settings.steps):
        errors = sample_weights * (
            sigmoid(examples.times(weights) + parameters[-1]) - labels
        )
        counterfactual_grad = (
            settings.counterfactual_penalty
            * pair_diffs.transposed_times(pair_diffs.times(weights))
        )
        gradient = np.append(
            examples.transposed_times(errors) + counterfactual_grad, errors.sum()
        )
        gradient += settings.l2_penalty * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        np.maximum(weights, 0, out=weights)
    return parameters

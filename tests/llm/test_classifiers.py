"""Tests for the quality and toxicity models on held-out documents."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import read_input, create_df_from_tuples
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)
from trendlake.llm import queries
from trendlake.llm.boosted_trees import BoostingSettings, fit_forest, sigmoid
from trendlake.llm.corpus import LABELS_SCHEMA, Corpus
from trendlake.llm.quality_classifier import score_quality, train_quality_model
from trendlake.llm.toxicity import (
    ToxicitySettings,
    counterfactual_pairs,
    score_toxicity,
    train_toxicity_model,
)
from trendlake.llm.training import sample_labelled_documents


def labels(spark, values):
    return create_df_from_tuples(
        spark,
        [(doc_id, value, value) for doc_id, value in enumerate(values)],
        LABELS_SCHEMA,
    )


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    samples = np.random.default_rng(1).normal(size=(3000, 3))
    targets = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.2)).astype(int)
    forest = fit_forest(
        samples[:2000], targets[:2000], BoostingSettings(feature_share=1)
    )
    assert ((forest.predict(samples[2000:]) > 0.5) == targets[2000:]).mean() > 0.97

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    logits = np.array(
        [
            forest.bias + sum(traverse_tree(row, *tree) for tree in trees)
            for row in samples[:30]
        ]
    )
    assert np.allclose(forest.predict(samples[:30]), sigmoid(logits))


def test_quality_model_learns_from_full_text(spark):
    def generate_text(seed: int) -> str:
        return (
            generate_prose(seed, 200)
            if seed % 2
            else f"{generate_prose(seed, 100)} {generate_prose(-seed, 100).replace(' ', '### ')}"
        )

    model = train_quality_model(
        documents(spark, map(generate_text, range(80))), labels(spark, [0, 1] * 40)
    )
    scores = collect_by_doc_id(
        score_quality(
            documents(spark, [*map(generate_text, range(100, 120)), *EDGE_CASE_TEXTS]),
            model,
        ),
        "score",
    )
    assert [round(score) for score in scores[:20]] == [0, 1] * 10
    assert all(0 <= score <= 1 for score in scores) and scores[20] == scores[21]


def test_counterfactual_pairs_prevent_flagging_neutral_mentions(spark):
    # Synthetic sentences in which one identity term only ever appears with an insult.
    toxic_texts = [
        f"{generate_prose(n, 20)} That muslim is a {('twit', 'dolt', 'oaf')[n % 3]}."
        for n in range(40)
    ]
    train_df = documents(
        spark,
        toxic_texts
        + [f"{generate_prose(n, 20)} That baker is a friend." for n in range(160)],
    )
    eval_texts = [
        f"{generate_prose(999, 20)} That {identity} is a {noun}."
        for noun in ("friend", "twit")
        for identity in ("muslim", "sikh")
    ]

    def train_and_score(settings: ToxicitySettings) -> list[float]:
        model = train_toxicity_model(
            train_df, labels(spark, [1] * 40 + [0] * 160), settings=settings
        )
        return collect_by_doc_id(
            score_toxicity(documents(spark, [*eval_texts, *EDGE_CASE_TEXTS]), model),
            "score",
        )

    assert (
        train_and_score(replace(ToxicitySettings(), counterfactual_penalty=0))[0] > 0.7
    )
    neutral, swapped_neutral, toxic, swapped_toxic, *edge_case_scores = train_and_score(
        ToxicitySettings()
    )
    assert neutral < 0.3 and abs(neutral - swapped_neutral) < 0.02
    assert min(toxic, swapped_toxic) > 0.7 and all(
        0 <= score < 0.7 for score in edge_case_scores
    )


def test_only_whole_identity_terms_are_swapped(spark):
    settings = ToxicitySettings(identity_terms=("man", "woman"), swaps_per_sentence=0)
    pairs_df = counterfactual_pairs(
        documents(spark, ["Many came. A Woman sang! No human left", None]), settings
    )
    assert list(map(tuple, pairs_df.collect())) == [(" A Woman sang", " A people sang")]


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    labels_df = create_df_from_tuples(
        spark,
        [
            (0, 0, 0),
            (0, 1, 0),
            (1, None, 0),
            (None, 1, 0),
            (2, 0, 0),
            (3, 0, 0),
            (99, 1, 0),
        ],
        LABELS_SCHEMA,
    )
    docs_df = documents(spark, ["a", "b", None, "d"])
    assert sorted(
        map(
            tuple, sample_labelled_documents(docs_df, labels_df, "quality", 9).collect()
        )
    ) == [
        (0, "a", 1),
        (2, "", 0),
        (3, "d", 0),
    ]
    assert sample_labelled_documents(docs_df, labels_df, "quality", 2).count() == 2


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_quality_model, score_quality), (train_toxicity_model, score_toxicity)],
)
def test_models_handle_no_labels_or_single_class(spark, train, score):
    docs_df = documents(
        spark, ["some words", "some words", None], [0, 0, 1]
    ).selectExpr("*", "'x' AS label")
    assert (
        collect_by_doc_id(
            score(docs_df, train(docs_df.limit(0), labels(spark, []))), "score"
        )
        == [0.5] * 3
    )
    assert all(
        value > 0.5
        for value in collect_by_doc_id(
            score(docs_df, train(docs_df, labels(spark, [1, 1]))), "score"
        )
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, data_root, tmp_path, query, label
):
    sf_dir = data_root / "sf0.01"
    scored_df = query(spark, str(sf_dir))
    held_out_pdf = (
        scored_df.where("held_out")
        .join(Corpus(spark, str(sf_dir)).labels(), "doc_id")
        .toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() > 0.96

    flipped_labels = [
        (
            row | {label: 1 - row[label]}
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
            else row
        )
        for row in read_input(sf_dir, "labels")
    ]
    schema = pq.read_schema(sf_dir / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").write_bytes(
        (sf_dir / "documents.parquet").read_bytes()
    )
    assert_same_rows(query(spark, str(tmp_path)), scored_df)

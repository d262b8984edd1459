"""Contract tests for operators that add columns: every row is preserved, regardless of the table's other contents."""

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, when

from tests.llm.samples import documents, generate_prose
from trendlake.llm import byte_bpe
from trendlake.llm.boosted_trees import BoostingSettings, fit_forest
from trendlake.llm.decontamination import find_contamination
from trendlake.llm.quality_classifier import score_quality
from trendlake.llm.quality_rules import apply_quality_rules
from trendlake.llm.queries import BYTE_RANKS, WORD_TOKENIZER
from trendlake.llm.suffix_dedup import remove_repeated_passages
from trendlake.llm.token_counts import count_tokens
from trendlake.llm.toxicity import ToxicityModel, score_toxicity
from trendlake.llm.url_filter import classify_urls
from trendlake.llm.vocabularies import vocabulary_path

# Each operator is paired with the name of one of its output columns.
OPERATORS = [
    (
        "score",
        lambda df: score_quality(
            df, fit_forest(np.empty((0, 1)), np.empty(0), BoostingSettings())
        ),
    ),
    ("score", lambda df: score_toxicity(df, ToxicityModel(-1.0, {"the": 0.1}))),
    ("n_tokens", lambda df: count_tokens(df, vocabulary_path(WORD_TOKENIZER))),
    ("token_ids", lambda df: byte_bpe.round_trip(df, vocabulary_path(BYTE_RANKS))),
    ("kept", apply_quality_rules),
    ("n_removed_words", remove_repeated_passages),
    ("verdict", lambda df: classify_urls(df, col("doc_id") > 1, url="text")),
    (
        "n_hit",
        lambda df: find_contamination(
            df, df.sparkSession.sql("SELECT 1 AS item_id, 'of' AS text")
        ),
    ),
]
INTERNAL_COLUMN_NAMES = "_input_0 words found marks seeds digest shape language length decoded n_urls _shard a.b".split()


@pytest.mark.parametrize(("result", "operator"), OPERATORS)
def test_operators_handle_nulls_duplicates_name_collisions_and_empty_input(
    spark, result, operator
):
    texts = [
        None,
        "",
        generate_prose(1, 80),
        generate_prose(1, 80),
        generate_prose(2, 50_000),
    ]
    extra_columns = {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, result)} | {
        "map": create_map(lit(1), lit(2))
    }
    nullable_columns = {
        name: when(col("doc_id") > 1, col(name))
        for name in ("lang", "source", "n_chars")
    }
    docs_df = documents(spark, texts, [None, 1, 2, 2, None]).withColumns(
        extra_columns | nullable_columns
    )

    result_df = operator(docs_df)
    assert len(set(result_df.columns)) == len(result_df.columns) and set(
        docs_df.columns
    ) <= set(result_df.columns)
    rows = sorted(result_df.collect(), key=lambda row: texts.index(row.text))
    assert [row.text for row in rows] == texts and rows[2] == rows[3]
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}
    assert all(row[result] not in (None, "mine") for row in rows)

    empty_result_df = operator(docs_df.limit(0))
    assert empty_result_df.dtypes == result_df.dtypes and not empty_result_df.collect()

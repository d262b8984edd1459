"""Tests for the corpus pipeline, using documents with one injected defect each."""

import hashlib

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit, when

import corpus_pipeline
from tests.builders import create_df_from_tuples
from tests.llm.samples import collect_by_doc_id, documents, generate_prose
from trendlake.llm.__main__ import main

SHARED = generate_prose(500, 60)
ITEM = generate_prose(501, 24)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_df_from_tuples(
        spark, [(1, ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_its_target_defect(spark, folder, byte_ids):
    clean_texts = [generate_prose(seed, 120 + 12 * seed) for seed in range(30)] + [
        f"{generate_prose(40, 240)} {SHARED}"
    ]
    defective_texts = [
        None,
        generate_prose(41, 30),
        generate_prose(42, 300).upper(),
        clean_texts[3],
        clean_texts[29] + " More",
        f"{generate_prose(43, 120)} {ITEM}",
    ]
    documents(
        spark, [*clean_texts, *defective_texts, f"{SHARED} {generate_prose(44, 240)}"]
    ).write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).orderBy("doc_id").collect()
    expected_texts = [*clean_texts, generate_prose(44, 240)]
    assert [row.doc_id for row in rows] == [*range(31), 37]
    assert [(row.token_ids, row.n_chars) for row in rows] == [
        (byte_ids(text), len(text)) for text in expected_texts
    ]
    assert [row.decoded_sha256 for row in rows] == [
        hashlib.sha256(text.encode()).hexdigest() for text in expected_texts
    ]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_good_quality, [3, 3, 4, None]),
        (corpus_pipeline.keep_one_of_near_duplicates, [1, 3, None]),
        (corpus_pipeline.cut_repeated_passages, [1, 2, 3, 3, None]),
        (corpus_pipeline.drop_contaminated, [1, 2, 3, 3, 4, None]),
        (corpus_pipeline.encode, [1, 2, 3, 3, 4, None]),
    ],
)
def test_stages_handle_nulls_duplicates_name_collisions_and_empty_input(
    spark, folder, stage, kept
):
    texts = [None, "", *[generate_prose(1, 80)] * 3, generate_prose(2, 50_000)]
    extra_columns = dict.fromkeys(
        ["kept", "_input_0", "fingerprint", "n_removed_words", "contaminated", "_2"],
        lit("mine"),
    )
    nullable_columns = {
        name: when(col("doc_id") > 3, col(name))
        for name in ("lang", "source", "n_chars")
    }
    docs_df = documents(spark, texts, [1, 2, 3, 3, 4, None]).withColumns(
        extra_columns | nullable_columns
    )
    result_df = stage(spark, docs_df, folder)
    rows = result_df.orderBy(asc_nulls_last("doc_id")).collect()
    assert [row.doc_id for row in rows] == kept and {
        row[name] for row in rows for name in extra_columns
    } == {"mine"}
    assert stage is corpus_pipeline.encode or result_df.dtypes == docs_df.dtypes
    assert not stage(spark, docs_df.limit(0), folder).collect()


def test_operator_runs_from_cli(spark, folder):
    documents(spark, [ITEM, SHARED]).write.parquet(f"{folder}/documents.parquet")
    main(["benchmark_overlap", "--data", folder, "--output", f"{folder}/result"], spark)
    assert collect_by_doc_id(spark.read.parquet(f"{folder}/result"), "n_hit") == [24, 0]

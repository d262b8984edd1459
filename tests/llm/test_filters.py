"""Tests for quality rules, URL filters and decontamination against reference SQL and hand-computed cases."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.builders import create_df_from_tuples
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_fuzz_texts,
    generate_prose,
)
from tests.test_query_plans import final_plan
from trendlake.llm import quality_rules, queries, sql_definitions
from trendlake.llm.corpus import LABELS_SCHEMA, PAGES_SCHEMA
from trendlake.llm.decontamination import find_contamination
from trendlake.llm.quality_rules import apply_quality_rules, fit_references
from trendlake.llm.url_filter import Rule, TreeSettings, classify_urls

BENCHMARK_ITEMS = [
    (10, generate_prose(1, 25)),
    (9, generate_prose(1, 12)),
    (9, "One"),
    (None, "same line"),
    (3, None),
    (4, " ?! "),
    (5, "a b"),
]


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(f"{path}/*.parquet").create_view(path.stem)
        return pa.table(connection.sql(statement))


def test_repetition_counts_match_reference_sql(spark, tmp_path):
    boundary_texts = [
        " ".join([*map(str, range(n_unique)), *["x"] * 25]) for n_unique in (24, 25, 26)
    ]
    data_dir = write_tables(
        tmp_path,
        documents=documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                *generate_fuzz_texts(200),
                generate_prose(1, 2000),
            ],
        ),
    )
    result_df = queries.quality_verdicts(spark, data_dir)
    expected = run_sql(data_dir, sql_definitions.REPETITION_COUNTS)
    assert_same_rows(result_df.select(*expected.column_names), expected)
    assert not re.search("Python|Arrow|Pandas|Exchange hash", final_plan(result_df))


@pytest.mark.parametrize("broadcast_up_to", [100, 0])
def test_outliers_are_rejected_even_when_duplicated_across_a_third_of_corpus(
    spark, monkeypatch, broadcast_up_to
):
    monkeypatch.setattr(quality_rules, "BROADCAST_REFERENCES", broadcast_up_to)
    base_text = generate_prose(0, 400)
    keywords = " ".join(word for word in base_text.split() if len(word) > 5)
    clean_rows = [
        (generate_prose(seed, 60 + 9 * seed, lang), lang)
        for lang in ("en", "de")
        for seed in range(40)
    ]
    unknown_lang_rows = [(base_text.upper(), "xx"), (base_text, None)]
    outliers = [
        base_text.upper(),
        base_text.replace(" ", "### "),
        generate_prose(0, 400, "de"),
        *[keywords] * 45,
    ]
    rows = [
        (n, *row)
        for n, row in enumerate(
            [*clean_rows, *unknown_lang_rows, *((text, "en") for text in outliers)]
        )
    ]
    result_df = apply_quality_rules(
        create_df_from_tuples(spark, rows, "doc_id long, text string, lang string")
    )
    assert collect_by_doc_id(result_df, "kept") == [True] * 82 + [False] * len(outliers)


def test_distances_are_jensen_shannon_and_require_minimum_length(spark):
    references_df = fit_references(
        documents(spark, [generate_prose(seed, 100 + 20 * seed) for seed in range(20)])
    )
    (reference,), text = references_df.collect(), generate_prose(77, 300)
    words = text.split()
    doc_word_freqs = [words.count(word) / len(words) for word in reference.common_words]
    p, q = (
        [*freqs, 1 - sum(freqs)] for freqs in (doc_word_freqs, reference.word_shares)
    )
    divergence = sum(
        x * math.log2(2 * x / (a + b)) / 2 for a, b in zip(p, q) for x in (a, b) if x
    )
    result_df = apply_quality_rules(
        documents(spark, [text, "the of and"]), references_df
    )
    assert collect_by_doc_id(result_df, "word_distance") == [
        pytest.approx(math.sqrt(divergence)),
        None,
    ]
    assert collect_by_doc_id(result_df, "class_distance")[1] is None


def test_urls_are_parsed_and_longest_matching_rule_applies(spark, tmp_path):
    expected_verdicts = {
        None: "allow",
        "example.org/es/1": "allow",
        "https://example.org": "allow",
        "https://WWW.Example.ORG/es/1?x=/a#b": "block",
        "https://notexample.org/es/1": "allow",
        "https://example.org/en/12": "block",
        "https://example.org/EN/12": "allow",
        "https://example.org:80/es/": "allow",
        "x?y=://É.com/de/\n9" + "9" * 30: "block",
        "http://com/de/://org/": "block",
        "http://a.com#/de/": "allow",
        "http://a.com/fr/": "allow",
        **{f"http://spam.net/{n}.html": "block" for n in range(100, 112)},
    }
    pages_df = create_df_from_tuples(
        spark, [(n, url, None) for n, url in enumerate(expected_verdicts)], PAGES_SCHEMA
    )
    labels_df = create_df_from_tuples(
        spark, [(None, 0, 1), *((n, 0, None) for n in range(100, 110))], LABELS_SCHEMA
    )
    result_df = queries.url_verdicts(
        spark, write_tables(tmp_path, pages=pages_df, labels=labels_df)
    )
    expected = run_sql(str(tmp_path), sql_definitions.MATCHING_URL_RULES)
    assert_same_rows(result_df.select(*expected.column_names), expected)
    assert [row.verdict for row in result_df.orderBy("page_id").collect()] == list(
        expected_verdicts.values()
    )
    assert not re.search("Python|Arrow|Pandas", final_plan(result_df))


def test_url_templates_are_generalized_merged_and_smoothed(wide_spark):
    labelled_urls = [
        *((f"a.test/news/{n}", n == 0) for n in range(30)),
        *(
            (f"a.test/{section}/{n}", True)
            for section in ("bets", "pills")
            for n in range(4)
        ),
        *((f"b.test/tag/{slug}", True) for slug in "abcdefgh"),
        ("c.test/once", True),
    ]
    expected = {
        "a.test/news/77": ("/news/*", "allow"),
        "a.test/pills/77": ("/{bets..pills}/*", "block"),
        "a.test/bets/1000": ("/{bets..pills}/*", "allow"),
        "a.test/about": ("/about", "allow"),
        "b.test/tag/unseen": ("/tag/*", "block"),
        "c.test/once?again": ("/once", "allow"),
        "d.test/pills/0f8fad5b-d9cb-469f-a165-70867728950e": ("/pills/*", "allow"),
        "d.test" + "/x" * 5000: ("/x/x/**", "allow"),
    }
    rows = [
        (f"http://{url}", is_bad)
        for url, is_bad in [*labelled_urls, *dict.fromkeys(expected).items()]
    ]
    pages_df = create_df_from_tuples(wide_spark, rows, "url string, bad boolean")
    rules = [Rule("allow", "a.test", "/bets/100")]
    result_rows = (
        classify_urls(pages_df, col("bad"), rules, TreeSettings(depth=2))
        .where("bad IS NULL")
        .collect()
    )
    assert {
        row.url.removeprefix("http://"): (row.template, row.verdict)
        for row in result_rows
    } == expected


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_benchmark_overlap_matches_reference_sql(spark, tmp_path, items):
    words = generate_prose(1, 25).upper().split()
    overlapping_texts = [
        f"{generate_prose(5, 20)} {', '.join(words[2:end])}-x" for end in (11, 12, 25)
    ]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *overlapping_texts,
            *generate_fuzz_texts(300),
            "someone",
            f"{generate_prose(6, 3000)} {generate_prose(1, 25)}",
        ],
    )
    data_dir = write_tables(
        tmp_path,
        documents=docs_df,
        benchmark=create_df_from_tuples(spark, items, "item_id long, text string"),
    )
    assert_same_rows(
        queries.benchmark_overlap(spark, data_dir),
        run_sql(data_dir, sql_definitions.BENCHMARK_OVERLAP),
    )


@pytest.mark.parametrize("automaton_text_bytes", [1000, 20])
def test_question_and_answer_spans_use_original_text_offsets(
    spark, automaton_text_bytes
):
    items = [
        ("q1", "What is two plus two?", "It is four"),
        ("q2", "two plus two, it", None),
    ]
    benchmark_df = create_df_from_tuples(
        spark, items, "item_id string, question string, answer string"
    )
    text = "😀 Café: WHAT is\ntwo... plus two? It is   four! Bye; it is four"
    options = {
        "item_texts": ["question", "answer"],
        "window": 4,
        "automaton_text_bytes": automaton_text_bytes,
    }
    (row,) = find_contamination(
        documents(spark, [text]), benchmark_df, **options
    ).collect()
    passages = [text[span.start : span.end] for span in row.spans]
    assert passages == ["WHAT is\ntwo... plus two? It is   four", "it is four"]
    assert (row.n_words, row.n_hit, row.item_ids) == (14, 11, ["q1", "q2"])

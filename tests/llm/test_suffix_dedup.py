"""Tests for passage deduplication against a brute-force index of all word n-grams."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.comparison import records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)
from tests.test_query_plans import final_plan
from trendlake.llm import suffix_dedup
from trendlake.llm.suffix_dedup import remove_repeated_passages


def reference_dedup(texts: list[str | None], ngram_size: int) -> list[tuple]:
    words_by_doc = [re.findall(r"(\S+)(\s*)", text or "", re.ASCII) for text in texts]
    ngram_index = defaultdict(list)
    for doc_id, words in enumerate(words_by_doc):
        for start in range(len(words) - ngram_size + 1):
            ngram_index[
                tuple(word for word, _ in words[start : start + ngram_size])
            ].append((doc_id, start))
    repeated_positions = defaultdict(set)
    removed_positions = defaultdict(set)
    for occurrences in ngram_index.values():
        for doc_id, start in occurrences if len(occurrences) > 1 else ():
            repeated_positions[doc_id].update(range(start, start + ngram_size))
        for doc_id, start in occurrences[1:]:
            removed_positions[doc_id].update(range(start, start + ngram_size))

    def rebuild_text(doc_id: int, text: str) -> str:
        remaining_words = (
            word + space
            for i, (word, space) in enumerate(words_by_doc[doc_id])
            if i not in removed_positions[doc_id]
        )
        return re.match(r"\s*", text, re.ASCII)[0] + "".join(remaining_words)

    return [
        (
            n,
            text and rebuild_text(n, text),
            len(repeated_positions[n]),
            len(removed_positions[n]),
        )
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("length", "seed_words", "shard"), [(8, 3, 512), (8, 2, 2), (6, 6, 4)]
)
def test_finds_all_repeated_ngrams(wide_spark, length, seed_words, shard):
    rng = random.Random(shard)

    def generate_text() -> str:
        return "".join(
            rng.choice(["a", "ab", "é\x01"]) + rng.choice(" \n ")
            for _ in range(rng.randrange(40))
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text()
            + rng.choice(["", "", generate_prose(1, 11) + " "])
            + generate_text()
            for _ in range(90)
        ),
    ]
    result_df = remove_repeated_passages(
        documents(wide_spark, texts), length, seed_words, shard_suffixes=shard
    )
    assert records(
        result_df.select("doc_id", "text", "n_repeated_words", "n_removed_words")
    ) == reference_dedup(texts, length)


def test_removes_fifty_word_passages_but_keeps_forty_nine(spark):
    long_passage = generate_prose(1, 50)
    short_passage = generate_prose(2, 49)
    filler = generate_prose(3, 40_000)
    texts = [
        f"{long_passage} one {short_passage}",
        f"Über {long_passage}\nthen {short_passage}",
        f"{filler} {long_passage}",
    ]
    result_df = remove_repeated_passages(documents(spark, texts))
    assert collect_by_doc_id(result_df, "text") == [
        texts[0],
        f"Über then {short_passage}",
        f"{filler} ",
    ]
    assert collect_by_doc_id(result_df, "removed_spans")[:2] == [
        [],
        [(5, 6 + len(long_passage))],
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    result_df = remove_repeated_passages(
        documents(spark, [generate_prose(1, 60)] * 4, [None, 3, 3, 8])
    )
    assert records(result_df.select("doc_id", "n_removed_words")) == [
        (None, 60),
        (3, 0),
        (3, 0),
        (8, 60),
    ]


def test_no_shard_is_split_between_batches():
    seeds = [[1, 1], [1], [1, 2], [2, 3, 3], [4], [4, 4]]
    batches = (
        pa.record_batch({"seed": batch_seeds, "shard": [0] * len(batch_seeds)})
        for batch_seeds in seeds
    )
    aligned_seeds = [
        batch["seed"].to_pylist()
        for batch in suffix_dedup._align_batches_to_shards(batches)
    ]
    assert aligned_seeds == [[1, 1, 1, 1], [2, 2], [3, 3], [4, 4, 4]]


def test_texts_are_shuffled_once(wide_spark, data_root):
    docs_df = wide_spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert re.search(
        r"ReusedExchange \[_input_0#", final_plan(remove_repeated_passages(docs_df))
    )

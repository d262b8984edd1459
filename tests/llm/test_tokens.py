"""Test token counts, byte-level BPE and the token store against reference library output on unsplit texts."""

import hashlib
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.builders import read_input, create_df_from_tuples
from tests.comparison import records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_fuzz_texts,
    generate_prose,
)
from tests.test_query_plans import final_plan
from trendlake.llm import byte_bpe, queries
from trendlake.llm.token_counts import count_tokens, scan_token_counts
from trendlake.llm.token_ids import Encoder
from trendlake.llm.token_store import StorageLayout, TokenStore
from trendlake.llm.transducer import CountingTransducer
from trendlake.llm.vocabularies import vocabulary_path

TEXTS = [
    *filter(None, EDGE_CASE_TEXTS),
    "",
    *generate_fuzz_texts(1500),
    generate_prose(1, 3000),
]


@pytest.fixture(scope="module")
def machine(tokenizer_file) -> CountingTransducer:
    return CountingTransducer(Path(tokenizer_file).read_bytes(), max_states=500)


@pytest.mark.parametrize(
    ("width", "block"), [(1, 10**6), (3, 10**6), (16, 40), (128, 10**6)]
)
def test_token_counts_are_independent_of_chunk_boundaries(
    machine, word_ids, width, block
):
    assert scan_token_counts(machine, TEXTS, width, block).tolist() == [
        len(word_ids(text)) for text in TEXTS
    ]


def test_token_counts_match_reference_for_random_unicode_and_concatenated_tokens(
    machine, tokenizer_file, word_ids
):
    rng = random.Random(2)
    tokens = sorted(
        token.removesuffix("</w>")
        for token in Tokenizer.from_file(tokenizer_file).get_vocab()
    )
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x1FFFF))
    ]
    texts = [
        "".join(rng.choices(population, k=6))
        for population in (tokens, characters)
        for _ in range(1500)
    ]
    assert scan_token_counts(machine, texts).tolist() == [
        len(word_ids(text)) for text in texts
    ]


def test_count_tokens_counts_full_documents_without_shuffle(
    spark, tokenizer_file, word_ids
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(2, 60_000), "xy" * 60_000]
    counts_df = count_tokens(documents(spark, texts), tokenizer_file)
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        len(word_ids(text)) for text in texts
    ]
    assert collect_by_doc_id(counts_df, "n_bytes") == [
        len((text or "").encode()) for text in texts
    ]
    assert "Exchange" not in final_plan(counts_df)


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word-end BPE"):
        count_tokens(documents(spark, []), vocabulary_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("length", [1, 5, 64])
def test_segmented_encoding_matches_full_text_encoding(rank_file, byte_ids, length):
    codec = byte_bpe.Codec(Path(rank_file).read_bytes(), length)
    assert list(map(codec.encode, TEXTS)) == list(map(byte_ids, TEXTS))


def test_byte_bpe_round_trip_is_lossless(spark, rank_file, byte_ids):
    texts = [*EDGE_CASE_TEXTS, generate_prose(3, 60_000), " " * 1_200_000 + "x"]
    rows = (
        byte_bpe.round_trip(documents(spark, texts), rank_file)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows[:-1]] == list(map(byte_ids, texts[:-1]))
    for row, text in zip(rows, texts):
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, row.token_ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_decode_tokens_returns_raw_bytes_or_null(spark, rank_file, byte_ids):
    token_id_lists = [byte_ids("\U0010ffff")[:1], [], None, [1, None], [-1], [10**6]]
    df = create_df_from_tuples(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    assert collect_by_doc_id(byte_bpe.decode_tokens(df, rank_file), "decoded") == [
        b"\xf4",
        b"",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_with_word_cache_matches_full_text_encoding(name):
    tokenizer_json = Path(vocabulary_path(name)).read_bytes()
    encoder = Encoder(tokenizer_json, remembered_words=300)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    for start in range(0, len(TEXTS), 200):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in TEXTS[start : start + 200]
        ]
        assert (
            encoder.encode(pa.array(TEXTS)[start : start + 200], 7).to_pylist()
            == expected
        )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_persists_all_ids_in_order(
    wide_spark, tmp_path, tokenizer_file, word_ids, encoding, stored_as
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(seed, 150) for seed in range(300)),
    ]
    store = TokenStore(wide_spark, str(tmp_path))
    layout = StorageLayout(encoding, row_group_bytes=20_000, page_rows=8)
    store.write(documents(wide_spark, texts).repartition(5), tokenizer_file, 2, layout)
    expected_ids = [[*word_ids(text), 2] for text in texts]
    offsets = list(accumulate(map(len, expected_ids), initial=0))
    assert records(store.read()) == [
        (doc_id, offsets[doc_id], len(ids), ids)
        for doc_id, ids in enumerate(expected_ids)
    ]

    span_rows = (
        store.read_span(offsets[20] + 3, offsets[250] + 1).orderBy("start").collect()
    )
    assert (
        sum((row.token_ids for row in span_rows), [])
        == sum(expected_ids, [])[offsets[20] + 3 : offsets[250] + 1]
    )
    assert store.read_span(offsets[-1], offsets[-1] + 5).isEmpty()

    footers = [
        pq.read_metadata(path) for path in (tmp_path / "tokens").glob("*.parquet")
    ]
    assert len(footers) == store.shards().count() == 3 and all(
        footer.num_row_groups > 1 for footer in footers
    )
    doc_id_chunk, token_ids_chunk = (
        footers[0].row_group(0).column(index) for index in (0, 3)
    )
    assert (
        stored_as in token_ids_chunk.encodings
        and token_ids_chunk.has_offset_index
        and doc_id_chunk.has_column_index
    )

    plan = final_plan(store.read().where("doc_id = 7").drop("token_ids"))
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(wide_spark, []), tokenizer_file, 2)


@pytest.mark.parametrize("ids", [[], [5, None, 5, -1]])
def test_token_store_accepts_empty_input_and_null_or_duplicate_doc_ids(
    spark, tmp_path, tokenizer_file, ids
):
    df = documents(spark, ["one"] * len(ids), ids).selectExpr(
        "*", "'x' AS shard", "'x' AS start", "1 AS token_ids"
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(df, tokenizer_file, 2)
    assert (
        records(store.read().select("start", "doc_id"))
        == [(0, None), (2, -1), (4, 5), (6, 5)][: len(ids)]
    )


def test_token_queries_match_reference_on_sample_documents(
    spark, data_root, word_ids, byte_ids
):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_input(data_dir, "documents")
        )
    )
    expected_ids = [word_ids(text) for text in texts.values()]
    assert records(queries.token_counts(spark, data_dir).drop("n_bytes")) == [
        (doc_id, len(ids), len(ids) > 2048) for doc_id, ids in zip(texts, expected_ids)
    ]
    assert records(queries.stored_token_ids(spark, data_dir)) == [
        (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        for doc_id, ids, start in zip(
            texts,
            expected_ids,
            accumulate((len(ids) + 1 for ids in expected_ids), initial=0),
        )
    ]
    expected_counts = [len(byte_ids(text)) for text in texts.values()]
    assert (
        collect_by_doc_id(queries.byte_bpe_round_trip(spark, data_dir), "n_tokens")
        == expected_counts
    )

"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.builders import create_df_from_tuples
from tests.comparison import records
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose
from trendlake.llm import gray_index, queries
from trendlake.llm.simhash import drop_near_duplicates, cluster_near_duplicates

UINT64_MASK = 2**64 - 1


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_pairs_within_distance(fingerprints: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count()
        <= max_distance
    ]


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 12345, 2**63, UINT64_MASK]
    codes_df = create_df_from_tuples(
        spark, [(to_signed_int64(rank ^ rank >> 1),) for rank in ranks], "code long"
    )
    assert records(codes_df.select(gray_index.gray_rank(col("code")))) == sorted(
        (to_signed_int64(rank),) for rank in ranks
    )


@pytest.mark.parametrize(("buckets", "tables"), [(1, 5), (10**5, 15), (10**12, 35)])
def test_similar_fingerprints_share_a_bucket_at_every_index_size(buckets, tables):
    masks = gray_index.bucket_masks(4, buckets)
    rng = random.Random(1)
    bit_flips = (sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(3000))
    assert len(masks) == tables and all(
        any(not mask & bits for mask in masks) for bits in bit_flips
    )


@pytest.mark.parametrize(
    ("distance", "page_size"), [(4, 4096), (4, 7), (1, 16), (0, 16)]
)
def test_index_connected_components_match_brute_force(wide_spark, distance, page_size):
    rng = random.Random(distance)
    fingerprints = [
        0,
        UINT64_MASK,
        *(rng.getrandbits(64) for _ in range(200)),
        *(rng.getrandbits(22) for _ in range(400)),
    ]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    nodes = {to_signed_int64(fingerprint): fingerprint for fingerprint in fingerprints}
    fingerprints_df = create_df_from_tuples(wide_spark, zip(nodes), "fingerprint long")
    edges = records(
        gray_index.find_spanning_edges(fingerprints_df, distance, page_size)
    )
    assert reference_components(nodes, edges) == reference_components(
        nodes, find_pairs_within_distance(nodes, distance)
    )


def test_dense_cluster_edge_count_is_linear(spark):
    assert (
        1023
        <= gray_index.find_spanning_edges(
            spark.range(1024).toDF("fingerprint"), 4
        ).count()
        <= 5 * 1023
    )


def test_clusters_match_reference_implementation(wide_spark):
    edited_texts = [
        generate_prose(seed, 400).replace(" the ", " one ", n_edits)
        for seed in range(6)
        for n_edits in range(5)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        *[generate_prose(9, 30).upper(), generate_prose(9, 30)] * 15,
        generate_prose(10, 20_000),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    cluster_ids = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert len(set(cluster_ids.values())) < len(set(fingerprints.values()))
    docs_df = documents(wide_spark, texts)
    assert records(cluster_near_duplicates(docs_df)) == [
        (doc_id, fingerprint, cluster_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert records(drop_near_duplicates(docs_df)) == [
        row for row in records(docs_df) if cluster_ids[row[0]] == row[0]
    ]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    docs_df = documents(
        spark, ["a", "a", "a", "b", "c", "c"], [None, 4, 4, 4, None, None]
    )
    docs_df = docs_df.selectExpr(
        "*", "'x' AS fingerprint", "'x' AS digest", "'x' AS row"
    )
    cluster_rows = records(cluster_near_duplicates(docs_df).drop("fingerprint"))
    assert cluster_rows == [
        (None, None),
        (None, None),
        (None, 4),
        (4, 4),
        (4, 4),
        (4, 4),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert records(deduplicated_df.select("text", "doc_id")) == [
        ("a", 4),
        ("b", 4),
        ("c", None),
    ]
    assert cluster_near_duplicates(docs_df.limit(0)).isEmpty()


def test_query_formats_fingerprints_as_hex(spark, tmp_path):
    texts = [None, "a b", "A  B"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_hex = f"{xxh64_intdigest(b'a b', 42):016x}"
    assert records(queries.near_duplicates(spark, str(tmp_path))) == [
        (0, "0" * 16, 0),
        (1, expected_hex, 1),
        (2, expected_hex, 1),
    ]

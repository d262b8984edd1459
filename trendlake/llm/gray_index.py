"""An exact Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share most of their leading bits, so an internal node summarises a run
of them with their bitwise AND and bitwise OR. If two nodes already differ in too many fixed bits, the pair is pruned
along with its subtrees (based on Tang, Yu, Aref, Malluhi and Ouzzani, 2015).

Spark sorts the fingerprints and handles the top levels of the index: buckets that share a masked bit pattern, each
split into pages of bounded size. Tasks then traverse the binary trees of each candidate page pair.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    explode,
    lit,
    shiftrightunsigned,
)

from trendlake.llm.batches import map_batches
from trendlake.operators.execution import spread
from trendlake.sources.scratch import materialize

FINGERPRINT_BITS = 64
PAGE_SIZE = 4096

_MAX_KEY_BLOCKS = 3
_NODE_PAIR_BATCH_SIZE = 1 << 14
_BUCKET_KEY = ["mask", "pattern"]
_PAGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_BUCKET_KEY, "page", "all_set", "any_set"], pa.int64()),
        "members": pa.list_(pa.int64()),
    }
)
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values for finding connected components.

    The components are the same as if every pair within ``max_distance`` had an edge. Each task reduces its matches
    to a spanning forest, so dense clusters do not emit an edge per pair. The input is read several times and
    should be materialized.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS // 4}")
    masks = bucket_masks(max_distance, fingerprints.count() / page_size)
    pages = materialize(_build_pages(fingerprints, masks, page_size))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_page_edges(batch, max_distance) for batch in batches)

    return map_batches(
        spread(
            _find_candidate_page_pairs(pages, max_distance), "mask", "page_a", "page_b"
        ),
        find_edges,
        _EDGE_SCHEMA,
    )


def gray_rank(code: Column) -> Column:
    """Return the index of a bit pattern in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def bucket_masks(max_distance: int, target_buckets: float) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    When the bits are split into ``max_distance + k`` blocks, at least ``k`` blocks must be identical. A larger
    ``k`` finds the same pairs with smaller buckets, at the cost of replicating each fingerprint more times.
    """
    block_counts = range(1, _MAX_KEY_BLOCKS + 1)
    num_key_blocks = next(
        (
            k
            for k in block_counts
            if 2 ** (FINGERPRINT_BITS * k / (max_distance + k)) >= target_buckets
        ),
        block_counts[-1],
    )
    bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    block_masks = [
        int(block.sum())
        for block in np.array_split(bits, max_distance + num_key_blocks)
    ]
    return [sum(key_blocks) for key_blocks in combinations(block_masks, num_key_blocks)]


def _build_pages(
    fingerprints: DataFrame, masks: list[int], page_size: int
) -> DataFrame:
    """Sort each bucket in Gray order and split it into pages. Range partitioning spreads skewed buckets across tasks."""

    def split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask, pattern, codes = (column.to_numpy() for column in batch.columns)
            is_page_start = np.arange(len(codes)) % page_size == 0
            is_page_start[1:] |= (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])
            starts = np.flatnonzero(is_page_start)
            bit_summaries = np.bitwise_and.reduceat(
                codes, starts
            ), np.bitwise_or.reduceat(codes, starts)
            members = pa.ListArray.from_arrays(np.append(starts, len(codes)), codes)
            yield pa.record_batch(
                [mask[starts], pattern[starts], codes[starts], *bit_summaries, members],
                schema=_PAGE_SCHEMA,
            )

    code = col("fingerprint")
    entries = fingerprints.select(
        code, explode(lit(masks).cast("array<long>")).alias("mask")
    )
    entries = entries.withColumns(
        {"pattern": code.bitwiseAND(col("mask")), "rank": gray_rank(code)}
    )
    sorted_entries = entries.repartitionByRange(
        *_BUCKET_KEY, "rank"
    ).sortWithinPartitions(*_BUCKET_KEY, "rank")
    return map_batches(
        sorted_entries.select(*_BUCKET_KEY, code), split_into_pages, _PAGE_SCHEMA
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Pair each page with itself and the other pages in its bucket, pruning pairs by their AND/OR summaries."""
    left, right = (
        pages.drop("members").toDF(
            *_BUCKET_KEY, f"page_{side}", f"all_{side}", f"any_{side}"
        )
        for side in "ab"
    )
    a_only_bits, b_only_bits = (
        col(f"all_{x}").bitwiseAND(bitwise_not(f"any_{y}")) for x, y in ("ab", "ba")
    )
    is_candidate = bit_count(a_only_bits.bitwiseOR(b_only_bits)) <= max_distance
    pairs = left.join(right, _BUCKET_KEY).where(
        (col("page_a") < col("page_b")) & is_candidate
    )
    for side in "ab":
        members = pages.select(*_BUCKET_KEY, "page", "members").toDF(
            *_BUCKET_KEY, f"page_{side}", f"members_{side}"
        )
        pairs = pairs.join(members, [*_BUCKET_KEY, f"page_{side}"])
    self_pairs = pages.select("mask", "page", "page", "members", "members")
    return pairs.select("mask", "page_a", "page_b", "members_a", "members_b").union(
        self_pairs
    )


class _TreeLevel(NamedTuple):
    """The nodes at one level of a forest of equal-height binary trees. Node i has children 2i and 2i + 1."""

    all_set: np.ndarray
    any_set: np.ndarray


def _find_page_edges(pairs: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    sides = pairs["members_a"], pairs["members_b"]
    codes = np.union1d(*(side.flatten().to_numpy() for side in sides))
    roots = np.arange(len(codes))
    heights = np.ceil(
        np.log2(np.maximum(*(side.value_lengths().to_numpy() for side in sides)))
    ).astype(int)
    is_self_pair = pairs["page_a"].to_numpy() == pairs["page_b"].to_numpy()
    for height in np.unique(heights):
        pair_indices = np.flatnonzero(heights == height)
        trees = [_build_trees(side.take(pair_indices), height) for side in sides]
        for endpoints in _find_close_leaf_pairs(
            *trees, is_self_pair[pair_indices], max_distance
        ):
            _union_sets(
                roots,
                *(
                    np.searchsorted(codes, endpoint.view(np.int64))
                    for endpoint in endpoints
                ),
            )
    has_parent = roots != np.arange(len(codes))
    return pa.record_batch(
        [codes[has_parent], codes[roots[has_parent]]], schema=_EDGE_SCHEMA
    )


def _build_trees(pages: pa.ListArray, height: int) -> list[_TreeLevel]:
    """Build one tree per page and return the levels root first. Padding leaves differ from any value in every bit."""
    is_occupied = (
        np.arange(1 << height) < pages.value_lengths().to_numpy()[:, None]
    ).ravel()
    level = _TreeLevel(
        ~np.zeros(len(is_occupied), np.uint64), np.zeros(len(is_occupied), np.uint64)
    )
    level.all_set[is_occupied] = level.any_set[is_occupied] = (
        pages.flatten().to_numpy().view(np.uint64)
    )
    levels = [level]
    for _ in range(height):
        level = _TreeLevel(
            level.all_set[::2] & level.all_set[1::2],
            level.any_set[::2] | level.any_set[1::2],
        )
        levels.insert(0, level)
    return levels


def _find_close_leaf_pairs(
    left: list[_TreeLevel],
    right: list[_TreeLevel],
    is_self_pair: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf pairs within ``max_distance``, traversing each tree pair depth-first in bounded batches."""
    stack = [(0, np.arange(len(is_self_pair)), np.arange(len(is_self_pair)))]
    while stack:
        depth, a, b = stack.pop()
        left_level = left[depth]
        right_level = right[depth]
        differing_bits = (left_level.all_set[a] & ~right_level.any_set[b]) | (
            right_level.all_set[b] & ~left_level.any_set[a]
        )
        is_candidate = (np.bitwise_count(differing_bits) <= max_distance) & (
            (a <= b) | ~is_self_pair[a >> depth]
        )
        a, b = a[is_candidate], b[is_candidate]
        if depth == len(left) - 1:
            yield left_level.all_set[a], right_level.all_set[b]
            continue
        for start in range(0, len(a), _NODE_PAIR_BATCH_SIZE):
            batch = slice(start, start + _NODE_PAIR_BATCH_SIZE)
            children = 2 * a[batch, None] + (0, 0, 1, 1), 2 * b[batch, None] + (
                0,
                1,
                0,
                1,
            )
            stack.append((depth + 1, *map(np.ravel, children)))


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each pair in ``a`` and ``b`` in place, with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents

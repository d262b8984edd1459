"""Exact passage deduplication using a sparse suffix array sorted by Spark.

1. Extract the minimiser seeds of each text and count them. A seed that occurs once cannot start a duplicate.
2. Sort the suffixes of the remaining seeds, then compare adjacent suffixes and extend the matches in each task.
3. Split the suffixes of hot seeds across shards to limit skew. Each shard emits its local first occurrence of
   each window, and these are then compared across shards.
4. Join the matches back to their documents and remove the duplicate spans.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from trendlake.llm.batches import to_record_batch, map_batches, make_row_udf
from trendlake.llm.columns import (
    DOCUMENT_KEY,
    positional_column,
    document_key_columns,
    restore,
    alias_by_position,
    text_or_empty,
)
from trendlake.llm.ranges import merge_ranges
from trendlake.llm.sparse_suffixes import SuffixSampler
from trendlake.operators.joins import join_splitting_hot_keys
from trendlake.sources.scratch import materialize

MIN_WORDS = 50
SEED_WORDS = 16
# Target suffixes per shard. The square root of a seed's suffix count is used instead when that is larger.
SHARD_SUFFIXES = 512

Batches = Iterator[pa.RecordBatch]

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_DOCUMENT_KEY_FIELDS = dict.fromkeys(DOCUMENT_KEY, pa.int64())
_RANGE_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_SEEDS_TYPE = pa.list_(pa.struct({"seed": pa.int64(), "uses": pa.int32()}))
_SUFFIX_SCHEMA = pa.schema(
    {
        **_DOCUMENT_KEY_FIELDS,
        "shards": pa.int64(),
        "seed": pa.int64(),
        "position": pa.int32(),
        "after": pa.binary(),
        "before": pa.binary(),
        "echoes": pa.list_(pa.struct(_RANGE_FIELDS)),
    }
)
# A repeated word range or, when `seen_earlier` is null, the hash of a window that may also occur in other shards.
_MATCH_SCHEMA = pa.schema(
    {
        **_DOCUMENT_KEY_FIELDS,
        **_RANGE_FIELDS,
        "seen_earlier": pa.bool_(),
        "window": pa.binary(),
    }
)
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "repeated": pa.int64(),
        "removed": pa.int64(),
        "spans": pa.list_(pa.struct(_RANGE_FIELDS)),
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    text: str = "text",
    shard_suffixes: int = SHARD_SUFFIXES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. The corpus is ordered by ``doc_id``, then by position
    within the document. Adds ``n_repeated_words`` (words in any repeated sequence, including first occurrences),
    ``n_removed_words`` and ``removed_spans`` (half-open character ranges in the original text, including trailing
    whitespace). ``seed_words`` and ``shard_suffixes`` affect only performance.

    Null, empty and short texts are unchanged, and a later copy of an entire text becomes blank. Null ids sort last,
    and ties are broken by a hash of the text. Duplicate rows are treated as one document and get the same result.
    """
    sampler = SuffixSampler(min_words, min(seed_words, min_words))
    keyed_docs = alias_by_position(documents, **document_key_columns(text))
    text_col = positional_column(documents, text)
    seeds = _find_repeated_seeds(
        keyed_docs.select(*DOCUMENT_KEY, text_or_empty(text_col).alias("text")),
        sampler,
        shard_suffixes,
    )

    # Both joins read full rows so that Spark shuffles the documents once and reuses the exchange.
    candidates = keyed_docs.join(seeds, DOCUMENT_KEY).withColumn(
        "text", text_or_empty(text_col)
    )
    suffixes = map_batches(
        candidates, partial(_sample_suffixes, sampler), _SUFFIX_SCHEMA
    )
    suffix_array = (
        suffixes.withColumn(
            "shard", pmod(xxhash64(*DOCUMENT_KEY, "position"), "shards")
        )
        .repartition("seed", "shard")
        .sortWithinPartitions("seed", "shard", "after")
    )
    matches = _resolve_across_shards(
        map_batches(
            suffix_array, partial(_find_duplicate_spans, sampler), _MATCH_SCHEMA
        )
    )
    matches_by_doc = matches.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct(*_RANGE_FIELDS, "seen_earlier")).alias("marks")
    )

    udf_input = when(
        col("marks").isNotNull(), struct(text_or_empty(text_col).alias("text"), "marks")
    )
    deduped = make_row_udf(
        documents.sparkSession,
        lambda row: row and _remove_duplicate_spans(**row),
        _DEDUP_RESULT_TYPE,
    )(udf_input)
    return restore(
        keyed_docs.join(matches_by_doc, DOCUMENT_KEY, "left").withColumn(
            "cut", deduped
        ),
        documents,
        coalesce("cut.text", text_col).alias(text),
        coalesce("cut.repeated", lit(0)).alias("n_repeated_words"),
        coalesce("cut.removed", lit(0)).alias("n_removed_words"),
        coalesce("cut.spans", array()).alias("removed_spans"),
    )


def _find_repeated_seeds(
    texts: DataFrame, sampler: SuffixSampler, shard_suffixes: int
) -> DataFrame:
    """Return a ``seeds`` map of repeated seed to shard count for each document that has a repeated seed."""

    def count_seeds(text: str) -> list[tuple[int, int]]:
        seeds, counts = np.unique(
            sampler.minimisers(text.encode().split()).seeds, return_counts=True
        )
        return list(zip(seeds.tolist(), counts.tolist()))

    seeds_by_doc = texts.select(
        *DOCUMENT_KEY,
        make_row_udf(texts.sparkSession, count_seeds, _SEEDS_TYPE)("text").alias(
            "seeds"
        ),
    )
    postings = materialize(seeds_by_doc).select(*DOCUMENT_KEY, inline("seeds"))
    frequency = col("uses")
    repeated_seeds = materialize(
        postings.groupBy("seed")
        .agg(count("*").alias("documents"), F.sum(frequency).alias("uses"))
        .where(frequency > 1)
        .select(
            "seed",
            "documents",
            ceil(frequency / greatest(sqrt(frequency), lit(shard_suffixes))).alias(
                "shards"
            ),
        )
    )
    return (
        join_splitting_hot_keys(
            postings, repeated_seeds, ["seed"], "documents", DOCUMENT_KEY
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(map_from_entries(collect_set(struct("seed", "shards"))).alias("seeds"))
    )


def _sample_suffixes(sampler: SuffixSampler, batches: Batches) -> Batches:
    for batch in batches:
        records = []
        for *doc_key, text, seeds in zip(
            *batch.select([*DOCUMENT_KEY, "text", "seeds"]).to_pydict().values()
        ):
            shard_counts = dict(seeds)
            suffixes = sampler.suffixes(text.encode().split(), shard_counts)
            records += [
                (*doc_key, shard_counts[suffix.seed], *suffix) for suffix in suffixes
            ]
        yield to_record_batch(records, _SUFFIX_SCHEMA)


def _align_batches_to_shards(batches: Batches) -> Batches:
    """Regroup sorted batches so that no shard is split across batches."""
    buffered = []
    for batch in batches:
        seeds = batch["seed"].to_numpy()
        shards = batch["shard"].to_numpy()
        last_shard_start = int(np.argmax((seeds == seeds[-1]) & (shards == shards[-1])))
        same_shard = buffered and all(
            buffered[-1][key][-1] == batch[key][-1] for key in ("seed", "shard")
        )
        if not same_shard and (buffered or last_shard_start):
            yield pa.concat_batches([*buffered, batch[:last_shard_start]])
            buffered = []
        buffered.append(batch[last_shard_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _find_duplicate_spans(sampler: SuffixSampler, batches: Batches) -> Batches:
    return (
        to_record_batch(_iter_matches(sampler, batch), _MATCH_SCHEMA)
        for batch in _align_batches_to_shards(batches)
    )


def _iter_matches(sampler: SuffixSampler, suffixes: pa.RecordBatch) -> Iterator[tuple]:
    locations = np.rec.fromarrays(
        [suffixes[name].to_numpy() for name in (*DOCUMENT_KEY, "position")]
    )
    after = suffixes["after"].to_pylist()
    before = suffixes["before"].to_pylist()
    matches = sampler.match(after, before, np.unique(locations, return_inverse=True)[1])
    locations = locations.tolist()
    window_size = sampler.min_words

    for row in np.flatnonzero(suffixes["echoes"].value_lengths()):
        matches.repeated[row] = matches.present[row]
        for duplicate in suffixes["echoes"][row].as_py():
            yield *locations[row][:-1], duplicate["start"], duplicate["end"], True, None

    # Every window of a suffix contains its seed, so any subset of them covers one contiguous range.
    for mask, seen_earlier in (
        (matches.seen_earlier, True),
        (matches.repeated & ~matches.seen_earlier, False),
    ):
        rows = np.flatnonzero(mask.any(axis=1))
        min_offsets = mask[rows].argmax(axis=1)
        max_offsets = mask[rows].cumsum(axis=1).argmax(axis=1)
        for row, min_offset, max_offset in zip(
            rows, min_offsets.tolist(), max_offsets.tolist()
        ):
            *doc_key, position = locations[row]
            yield *doc_key, position - max_offset, position - min_offset + window_size, seen_earlier, None

    unresolved = (
        matches.present
        & ~matches.seen_earlier
        & (suffixes["shards"].to_numpy() > 1)[:, None]
    )
    for row in np.flatnonzero(unresolved.any(axis=1)):
        (*doc_key, position), right_words, left_words = (
            locations[row],
            after[row].split(),
            before[row].split(),
        )
        for offset in np.flatnonzero(unresolved[row]).tolist():
            window_hash = xxh3_128_digest(
                b" ".join(
                    left_words[:offset][::-1] + right_words[: window_size - offset]
                )
            )
            yield *doc_key, position - offset, position - offset + window_size, None, window_hash


def _resolve_across_shards(matches: DataFrame) -> DataFrame:
    """Resolve shard-local first occurrences globally. Each shard emits a window once, which bounds the group size."""
    window_spec = Window.partitionBy(
        "window", when(col("window").isNull(), xxhash64(*DOCUMENT_KEY))
    )
    location = struct(*DOCUMENT_KEY, "start")
    return (
        matches.withColumns(
            {
                "first": F.min(location).over(window_spec),
                "last": F.max(location).over(window_spec),
            }
        )
        .where(col("seen_earlier").isNotNull() | (col("first") != col("last")))
        .withColumn("seen_earlier", coalesce("seen_earlier", location > col("first")))
    )


def _remove_duplicate_spans(text: str, marks: list[dict]) -> tuple:
    repeated = merge_ranges((mark["start"], mark["end"]) for mark in marks)
    removed = merge_ranges(
        (mark["start"], mark["end"]) for mark in marks if mark["seen_earlier"]
    )
    offsets = (
        [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
        if removed
        else []
    )
    spans = [(offsets[start], offsets[end]) for start, end in removed]
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    deduped_text = (
        "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        if spans
        else None
    )
    return (
        deduped_text,
        *(sum(end - start for start, end in ranges) for ranges in (repeated, removed)),
        spans,
    )

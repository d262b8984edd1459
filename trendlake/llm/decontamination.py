"""Benchmark contamination detection using an Aho-Corasick automaton.

Benchmark items and documents get the same normalisation: A-Z is lower-cased, and words are runs of digits, letters
and non-ASCII characters. The word n-grams of all items are compiled into one automaton, so each text is scanned once
regardless of the number of items.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from trendlake.llm.batches import make_row_udf
from trendlake.llm.columns import (
    DOCUMENT_KEY,
    positional_column,
    document_key_columns,
    restore,
    alias_by_position,
    text_or_empty,
)
from trendlake.llm.ranges import merge_ranges
from trendlake.sources.scratch import materialize

WINDOW_WORDS = 10
# In each Python worker, an automaton uses up to about 600 bytes of memory per byte of item text.
AUTOMATON_TEXT_BYTES = 1 << 20

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPAN_TYPE = pa.struct(
    [(field, pa.int32()) for field in ("first_word", "end_word", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    item_texts: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    text: str = "text",
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark``, in one pass without a shuffle.

    Each item has an ``item_id`` and the ``item_texts`` columns, such as a question and an answer. Each of these
    texts is split into n-grams of ``window`` words, or used whole if it is shorter. The added columns are
    ``n_words``; ``n_hit``, the number of words covered by a matching n-gram; ``spans``, the merged matches as
    half-open word and character ranges in the original text; ``item_ids``, the sorted, distinct ids of the
    matching items as strings; and ``contaminated``.

    Null and empty texts have no words and never match. Items with a null id can match but are omitted from
    ``item_ids``. A benchmark larger than ``automaton_text_bytes`` is hash-partitioned into shards of about that
    size, with one pass per shard.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    spark = documents.sparkSession
    items = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(text_or_empty, item_texts))).alias("text"),
    ).distinct()
    items = items.where(col("text") != "")
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws("", "item_id", "text")))).first()[0] or 0
    )
    num_shards = total_bytes // automaton_text_bytes + 1

    def scan_with_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        scanner = spark.sparkContext.broadcast(
            ContaminationScanner(list(map(tuple, shard_items.collect())), window)
        )
        scan_udf = make_row_udf(
            spark, lambda row: scanner.value.scan(**row), _SCAN_RESULT_TYPE
        )
        return df.withColumn(
            "found",
            scan_udf(
                struct(
                    text_or_empty(positional_column(documents, text)).alias("text"),
                    "earlier",
                )
            ),
        )

    rows = alias_by_position(
        documents,
        **document_key_columns(text),
        earlier=array().cast(ArrayType(from_arrow_type(_SCAN_RESULT_TYPE))),
    )
    # Earlier passes materialize only their matches, which the final pass merges into its result.
    if shard_matches := [
        scan_with_shard(rows, shard)
        .where("found.n_hit > 0")
        .select(*DOCUMENT_KEY, "found")
        for shard in range(1, num_shards)
    ]:
        combined_matches = reduce(DataFrame.union, map(materialize, shard_matches))
        earlier_matches = combined_matches.groupBy(*DOCUMENT_KEY).agg(
            collect_set("found").alias("earlier")
        )
        rows = rows.drop("earlier").join(earlier_matches, DOCUMENT_KEY, "left")
    return restore(
        scan_with_shard(rows, 0),
        documents,
        "found.*",
        (col("found.n_hit") > 0).alias("contaminated"),
    )


def _normalize_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _to_search_string(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, decoding to one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


class ContaminationScanner:
    """Matches texts against benchmark items. Workers receive only the items and build the automaton lazily."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        self._items, self._window = items, window

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        item_ids_by_pattern = defaultdict(set)
        for item_id, text in self._items:
            words = _normalize_words(text)
            length = min(self._window, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                item_ids_by_pattern[
                    _to_search_string(words[start : start + length]), length
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for (pattern, length), item_ids in item_ids_by_pattern.items():
            automaton.add_word(pattern, (length, frozenset(item_ids - {None})))
        automaton.make_automaton()
        return automaton

    def scan(self, text: str, earlier: list[dict] | None) -> tuple:
        """Find benchmark matches in ``text`` and merge them with the results of ``earlier`` passes."""
        words = _normalize_words(text)
        ranges = [
            (span["first_word"], span["end_word"])
            for result in earlier or ()
            for span in result["spans"]
        ]
        item_ids = {
            item_id for result in earlier or () for item_id in result["item_ids"]
        }
        if matches := (
            list(self._automaton.iter(_to_search_string(words)))
            if len(self._automaton)
            else []
        ):
            word_end_offsets = np.cumsum([len(word) + 1 for word in words])
            ends = (
                np.searchsorted(word_end_offsets, [offset for offset, _ in matches]) + 1
            )
            ranges += [
                (end - length, end)
                for end, (_, (length, _)) in zip(ends.tolist(), matches)
            ]
            item_ids.update(*{matched_ids for _, (_, matched_ids) in matches})
        merged_ranges = merge_ranges(ranges)
        word_spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)]
            if merged_ranges
            else []
        )
        spans = [
            (start, end, word_spans[start][0], word_spans[end - 1][1])
            for start, end in merged_ranges
        ]
        return (
            len(words),
            sum(end - start for start, end in merged_ranges),
            spans,
            sorted(item_ids),
        )

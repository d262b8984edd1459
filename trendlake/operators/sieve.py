"""Bloom filtering to find rows that cannot match another table, without shuffling them."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum size of the broadcast filter in 64-bit words. Further keys only raise the false positive rate.
MOST_WORDS = 1 << 20

_KEYS_PER_WORD = 4
# Four 6-bit fields of a key's hash select its bits within a word, and the remaining bits select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24


class BloomSplit(NamedTuple):
    """Possible matches and definite non-matches. Each row is in exactly one, and equal keys stay together."""

    possible: DataFrame
    unmatched: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> BloomSplit:
    """Split ``rows`` using a Bloom filter on the ``keys`` of ``build_df``. Key types must match on both sides.

    The possible matches include false positives, so an exact join must follow, but only those rows need to be
    shuffled for it. ``build_df`` is counted eagerly and read again later, so materialize or cache it.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(
        shiftright(key_hash, _WORD_SHIFT),
        min(build_df.count() // _KEYS_PER_WORD + 1, MOST_WORDS),
    )
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return BloomSplit(
        *(
            joined.where(condition).select(*rows.columns)
            for condition in (might_match, ~might_match)
        )
    )

"""Task-local operations for building and matching a word-level sparse suffix array.

A window is a sequence of ``min_words`` words, and a seed is a shorter n-gram within it. The window's minimiser is
the position of the seed with the smallest hash (Roberts et al., 2004). It depends only on the window's content, so
identical windows select the same offset, and adjacent windows usually share a minimiser. Sampling only the suffixes
that start at minimisers (Grabowski and Raniszewski, 2017) therefore never misses a duplicate window.
"""

from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, count, pairwise
from operator import ne
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from trendlake.llm.ranges import Range, merge_ranges

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Minimisers(NamedTuple):
    """The seed hash and position of each minimiser in a text, and the word range covered by its windows."""

    seeds: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Suffix(NamedTuple):
    """A sampled suffix, truncated to its windows. Words are space-terminated so byte order matches word order."""

    seed: int
    position: int
    after: bytes
    # Preceding words, in reverse order.
    before: bytes
    # Word ranges where this suffix and its left context recur in the same text.
    echoes: list[Range]


class Matches(NamedTuple):
    """Boolean masks with one row per suffix. Column i is the window that starts i words before the suffix."""

    present: np.ndarray
    repeated: np.ndarray
    seen_earlier: np.ndarray


@dataclass(frozen=True)
class SuffixSampler:
    min_words: int
    seed_words: int

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("seed_words must lie between 1 and min_words")

    @property
    def seeds_per_window(self) -> int:
        return self.min_words - self.seed_words + 1

    def minimisers(self, words: list[bytes]) -> Minimisers:
        if len(words) < self.min_words:
            return Minimisers(*np.empty((len(Minimisers._fields), 0), np.int64))
        seeds = np.correlate(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)),
            self._word_weights,
        )
        # Pack the position into the low bits so the sliding minimum also gives the argmin; ties pick the leftmost seed.
        minima = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
        covered = 1
        while step := min(covered, self.seeds_per_window - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        min_positions = (minima & _POSITION_MASK).view(np.int64)
        positions, starts, n_windows = np.unique(
            min_positions, return_index=True, return_counts=True
        )
        return Minimisers(
            seeds[positions].view(np.int64),
            positions,
            starts,
            starts + n_windows - 1 + self.min_words,
        )

    def suffixes(
        self, words: list[bytes], target_seeds: Container[int]
    ) -> Iterator[Suffix]:
        """Return the suffixes that start with a target seed, merging duplicates into their first occurrence."""
        by_context: dict[tuple[int, bytes], Suffix] = {}
        for seed, position, start, end in zip(
            *(column.tolist() for column in self.minimisers(words))
        ):
            if seed not in target_seeds:
                continue
            context = position - start, b" ".join(words[start:end])
            if context in by_context:
                by_context[context].echoes.append((start, end))
            else:
                after, before = (
                    b" ".join([*side, b""])
                    for side in (words[position:end], words[start:position][::-1])
                )
                by_context[context] = Suffix(seed, position, after, before, [])
        return (
            suffix._replace(echoes=merge_ranges(suffix.echoes))
            for suffix in by_context.values()
        )

    def match(
        self, after: list[bytes], before: list[bytes], corpus_ranks: np.ndarray
    ) -> Matches:
        """Find duplicate windows by comparing adjacent sorted suffixes and extending matches in both directions.

        ``corpus_ranks`` ranks the suffixes by corpus position. Two windows are equal if every adjacent pair between
        them has a long enough common prefix (LCP), both in suffix order and when sorted by left context.
        """
        size = len(after)
        left_order = np.array(sorted(range(size), key=before.__getitem__))
        right_lcp = _common_prefix_lengths(after)
        left_lcp = _common_prefix_lengths([before[i] for i in left_order])
        right_lengths, left_lengths = (
            np.array([words.count(b" ") for words in side]) for side in (after, before)
        )

        matches = Matches(
            *np.zeros((len(Matches._fields), size, self.seeds_per_window), bool)
        )
        left_class = np.empty(size, np.int64)
        for offset in range(self.seeds_per_window):
            right_class = np.cumsum(right_lcp < self.min_words - offset)
            left_class[left_order] = np.cumsum(left_lcp < offset)
            present = np.flatnonzero(
                (left_lengths >= offset) & (right_lengths >= self.min_words - offset)
            )
            _, window_ids = np.unique(
                (right_class * (size + 1) + left_class)[present], return_inverse=True
            )
            min_ranks = np.full(size, size)
            np.minimum.at(min_ranks, window_ids, corpus_ranks[present])
            seen_earlier = corpus_ranks[present] > min_ranks[window_ids]
            matches.present[present, offset] = True
            matches.repeated[present, offset] = (
                np.bincount(window_ids[seen_earlier], minlength=size)[window_ids] > 0
            )
            matches.seen_earlier[present, offset] = seen_earlier
        return matches

    @cached_property
    def _word_weights(self) -> np.ndarray:
        return np.array(
            [
                xxh3_64_intdigest(b"", seed=position) | 1
                for position in range(self.seed_words)
            ],
            np.uint64,
        )


def _common_prefix_lengths(sorted_entries: list[bytes]) -> np.ndarray:
    """Return the length, in words, of the longest common prefix of each entry and its predecessor."""
    lengths = [0]
    for previous, current in pairwise(sorted_entries):
        if current.startswith(previous):
            lengths.append(previous.count(b" "))
        else:
            lengths.append(
                next(
                    compress(
                        count(), map(ne, previous.split(b" "), current.split(b" "))
                    )
                )
            )
    return np.array(lengths)

"""Compile a BPE tokenizer with an end-of-word suffix into a deterministic transducer that emits token counts.

A token sequence is the BPE encoding of its word if and only if no merge applies across any two adjacent tokens
(Berglund, Martens and van der Merwe, 2024). A nondeterministic finite automaton can therefore tokenize a word by
tracking only the previous token and the prefix of the current one. The subset construction determinizes it: each
state is a set of active hypotheses, and each transition emits the number of tokens that all of them have completed.
States are built lazily, as the input reaches them.
"""

import json
import math
import re
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer, normalizers

from trendlake.llm.vocabularies import CONTRACTIONS, encode_byte_level

START = 0
_SYMBOL_BITS = 21
_TABLE_BITS = 21
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# NFC normalization does not change characters below U+0300.
_MAY_COMPOSE = re.compile(r"[^\x00-\u02ff]")

# (previous token, prefix of the current token, number of tokens completed but not yet emitted)
Hypothesis = tuple[str, str, int]
_INITIAL_HYPOTHESES: tuple[Hypothesis, ...] = (("", "", 0),)


class CharClass(IntEnum):
    SPACE, LETTER, NUMBER, OTHER = range(4)


class State(NamedTuple):
    """Transducer state: in a word of class ``kind``, or between words. ``held`` buffers a contraction prefix."""

    kind: CharClass = CharClass.SPACE
    guesses: tuple[Hypothesis, ...] = ()
    held: str = ""


class BpeMergeAutomaton:
    """Automaton that counts the BPE tokens in one word by tracking tokenization hypotheses byte by byte."""

    def __init__(self, model: dict) -> None:
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self._end_mark = model["end_of_word_suffix"]
        self._tokens = model["vocab"]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._origins = {
            left + right: (rank, left, right)
            for (left, right), rank in self._ranks.items()
        }
        subwords = (token.removesuffix(self._end_mark) for token in self._tokens)
        self._beginnings = {
            prefix: prefix
            for s in subwords
            for prefix in (s[:n] for n in range(1, len(s) + 1))
        }
        self._stay_apart = lru_cache(1 << 17)(self._never_merged)
        if len(self._origins) < len(pairs) or not all(
            map(self._is_reachable, self._origins.values())
        ):
            raise ValueError(
                "every token must come from exactly one merge of earlier tokens"
            )

    def advance(
        self, hypotheses: tuple[Hypothesis, ...], byte_chars: str
    ) -> tuple[tuple[Hypothesis, ...], int]:
        """Consume byte-level characters and return the remaining hypotheses and the number of tokens to emit."""
        for byte_char in byte_chars:
            active = []
            for prev_token, prefix, count in hypotheses:
                if extended := self._beginnings.get(prefix + byte_char):
                    active.append((prev_token, extended, count))
                    if extended in self._tokens and self._stay_apart(
                        prev_token, extended
                    ):
                        active.append((extended, "", count + 1))
            hypotheses = active
        emitted = min(count for _, _, count in hypotheses)
        return (
            tuple(
                sorted(
                    (prev_token, prefix, count - emitted)
                    for prev_token, prefix, count in hypotheses
                )
            ),
            emitted,
        )

    def finish(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Return the number of tokens left to emit at word end. One hypothesis matches, unless there is no word."""
        for prev_token, prefix, count in hypotheses:
            if (
                last_token := prefix + self._end_mark
            ) in self._tokens and self._stay_apart(prev_token, last_token):
                return count + 1
        return 0

    def _origin(self, token: str) -> tuple[int, str, str]:
        return self._origins.get(token, (-1, "", ""))

    def _is_reachable(self, merge: tuple[int, str, str]) -> bool:
        rank, left, right = merge
        return max(
            self._origin(left)[0], self._origin(right)[0]
        ) < rank and self._never_merged(left, right, rank)

    def _never_merged(
        self, left: str, right: str, rank_limit: float = math.inf
    ) -> bool:
        """Undo two tokens' merges in reverse order to check that no earlier merge applies across their boundary."""
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = self._origin(
                left
            ), self._origin(right)
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # When the same merge applies at two positions, the leftmost is applied first.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class CountingTransducer:
    """Code point transducer with integer state IDs, combining word splitting, lowercasing and ``BpeMergeAutomaton``."""

    def __init__(self, tokenizer_json: bytes, max_states: int = 200_000) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._markers = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._merges = BpeMergeAutomaton(config["model"])
        self._max_states = max_states
        self._reading = lru_cache(1 << 16)(self._ask_tokenizer)
        self._forget()

    def prepare(self, text: str) -> tuple[str, int]:
        """Return the NFC-normalized text with special tokens replaced by spaces, and the special token count."""
        text, num_special_tokens = self._markers.subn(" ", text)
        return (
            normalizers.NFC().normalize_str(text) if _MAY_COMPOSE.search(text) else text
        ), num_special_tokens

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one transition to each state and return the next states and the emitted token counts."""
        keys = states.astype(np.int64) << _SYMBOL_BITS | symbols
        slots = (
            keys.view(np.uint64) * _HASH_FACTOR >> np.uint64(64 - _TABLE_BITS)
        ).view(np.int64)
        entries = self._table[slots]
        if len(cache_misses := np.flatnonzero(entries["key"] != keys)):
            missing_keys, inverse_indices = np.unique(
                keys[cache_misses], return_inverse=True
            )
            compiled = np.array(
                [self._compile(key) for key in missing_keys.tolist()], self._table.dtype
            )
            self._table[slots[cache_misses]] = entries[cache_misses] = compiled[
                inverse_indices
            ]
        return entries["target"], entries["emitted"]

    def walk(self, state: int, symbols: list[int]) -> tuple[int, int]:
        """Consume one sequence of symbols and return the final state and the emitted token count."""
        transition = lru_cache(1 << 16)(self._compile)
        total = 0
        for symbol in symbols:
            _, state, emitted = transition(state << _SYMBOL_BITS | symbol)
            total += emitted
        return state, total

    def limit_memory(self) -> None:
        """Clear the compiled states if they exceed ``max_states``, invalidating every state ID except ``START``."""
        if len(self._states) > self._max_states:
            self._forget()

    def _forget(self) -> None:
        self._states, self._numbers = [State()], {State(): START}
        self._table = np.full(
            1 << _TABLE_BITS,
            -1,
            [("key", np.int64), ("target", np.int32), ("emitted", np.int32)],
        )

    def _compile(self, key: int) -> tuple[int, int, int]:
        state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        next_state, emitted = self._read(self._states[state_id], chr(symbol))
        next_state_id = self._numbers.setdefault(next_state, len(self._states))
        if next_state_id == len(self._states):
            self._states.append(next_state)
        return key, next_state_id, emitted

    def _read(self, state: State, text: str) -> tuple[State, int]:
        total = 0
        for char, kind, byte_chars in self._reading(text):
            state, emitted = (
                self._resume(state.held + char)
                if state.held
                else self._next(state, kind, byte_chars)
            )
            total += emitted
        return state, total

    def _next(
        self, state: State, kind: CharClass, byte_chars: str
    ) -> tuple[State, int]:
        continues_word = kind == state.kind and kind in (
            CharClass.LETTER,
            CharClass.OTHER,
        )
        flushed = 0 if continues_word else self._merges.finish(state.guesses)
        if kind == CharClass.SPACE:
            return State(), flushed
        if byte_chars == "'" and not continues_word:
            return State(held="'"), flushed
        hypotheses, emitted = self._merges.advance(
            state.guesses if continues_word else _INITIAL_HYPOTHESES, byte_chars
        )
        return State(kind, hypotheses), flushed + emitted

    def _resume(self, buffered: str) -> tuple[State, int]:
        """Process text buffered from an apostrophe, which starts a punctuation word if no contraction can match."""
        if buffered in CONTRACTIONS:
            hypotheses, emitted = self._merges.advance(_INITIAL_HYPOTHESES, buffered)
            return State(), emitted + self._merges.finish(hypotheses)
        if any(contraction.startswith(buffered) for contraction in CONTRACTIONS):
            return State(held=buffered), 0
        hypotheses, emitted = self._merges.advance(_INITIAL_HYPOTHESES, buffered[0])
        state, suffix_emitted = self._read(
            State(CharClass.OTHER, hypotheses), buffered[1:]
        )
        return state, emitted + suffix_emitted

    def _ask_tokenizer(self, text: str) -> list[tuple[str, CharClass, str]]:
        """Return each lowercased character, its class and byte-level encoding, using the tokenizer's Unicode tables."""
        return [
            (char, self._kind(char), encode_byte_level(char))
            for char in self._normalizer.normalize_str(text)
        ]

    def _kind(self, char: str) -> CharClass:
        n_alone, n_after_letter, n_after_punct = (
            len(self._splitter.pre_tokenize_str(prefix + char))
            for prefix in ("", "a", "!")
        )
        if not n_alone:
            return CharClass.SPACE
        return (
            CharClass.LETTER
            if n_after_letter == 1
            else CharClass.OTHER if n_after_punct == 1 else CharClass.NUMBER
        )

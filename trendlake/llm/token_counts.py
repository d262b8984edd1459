"""Exact token counts from a finite-state transducer, without producing the tokens.

Texts are split into fixed-width chunks, regardless of word boundaries. A vectorised transducer pass over a batch
computes each chunk's state map, which gives the exit state and token count for any entry state.
State maps compose associatively, so a parallel prefix scan yields the cumulative count at the end of every chunk.
"""

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from trendlake.llm.batches import make_batch_udf
from trendlake.llm.columns import text_or_empty
from trendlake.llm.transducer import START, CountingTransducer
from trendlake.llm.vocabularies import broadcast_vocabulary, is_word_end_bpe

CHUNK_CHARACTERS = 128
# Longer texts are scanned one block at a time to bound array sizes and the number of compiled states.
BLOCK_CHARACTERS = 1 << 20

# Whitespace resets every state to START, so only a chunk's head (up to its first space) depends on the entry
# state. To apply a state map, run the symbols from `head` to `body`, add `tokens`, and transition to `exit`.
# A chunk without a space consists only of a head, so its exit state is the state reached by that run.
_STATE_MAP_DTYPE = np.dtype(
    [(field, np.int64) for field in ("head", "body", "tokens", "exit")]
)
_ALL_HEAD = -1
# Below this many active lanes, the overhead of vectorisation outweighs the benefit.
_MIN_LANES = 32


def count_tokens(
    documents: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns in one pass, without a shuffle.

    ``tokenizer_file`` is a word-end BPE definition for the ``tokenizers`` library. Counts match that library's
    output without added tokens, truncation or padding. A special token that appears in a text counts as one
    token. Null and blank texts have zero tokens. There is no limit on text or word length.
    """
    definition = broadcast_vocabulary(documents.sparkSession, tokenizer_file)
    if not is_word_end_bpe(json.loads(definition.value)):
        raise ValueError(f"{tokenizer_file} is not a word-end BPE tokenizer")

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            scan_token_counts(_get_transducer(definition.value), texts.to_pylist())
        )

    text_col = text_or_empty(text)
    n_tokens = make_batch_udf(documents.sparkSession, count_batch_tokens, pa.int64())(
        text_col
    )
    return documents.withColumns(
        {"n_bytes": octet_length(text_col).cast("long"), "n_tokens": n_tokens}
    )


def scan_token_counts(
    transducer: CountingTransducer,
    texts: list[str],
    chunk_size: int = CHUNK_CHARACTERS,
    block_size: int = BLOCK_CHARACTERS,
) -> np.ndarray:
    """Return the token count of each text."""
    counts = np.zeros(len(texts), np.int64)
    for text_indices, blocks in _iter_blocks(texts, block_size):
        counts[text_indices] += _scan_block(transducer, blocks, chunk_size)
    return counts


def _iter_blocks(
    texts: list[str], block_size: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield the indices of unfinished texts and their next ``block_size`` characters, extended to the next space."""
    starts = dict.fromkeys(range(len(texts)), 0)
    while starts:
        ends = {
            index: texts[index].find(" ", start + block_size) + 1 or None
            for index, start in starts.items()
        }
        yield list(starts), [
            texts[index][start : ends[index]] for index, start in starts.items()
        ]
        starts = {index: end for index, end in ends.items() if end}


def _scan_block(
    transducer: CountingTransducer, texts: list[str], chunk_size: int
) -> np.ndarray:
    """Count tokens per text in one scan, after space-padding the texts to chunk boundaries and concatenating them."""
    transducer.limit_memory()
    prepared, marker_counts = zip(*map(transducer.prepare, ["", *texts]))
    chunk_counts = [len(text) // chunk_size + 1 for text in prepared]
    padded = "".join(
        text.ljust(count * chunk_size) for text, count in zip(prepared, chunk_counts)
    )
    tape = _Tape(transducer, np.frombuffer(padded.encode("utf-32-le"), "<i4"))
    cumulative_tokens = tape.prefix_scan(tape.chunk_maps(chunk_size))["tokens"]
    return np.diff(cumulative_tokens[np.cumsum(chunk_counts) - 1]) + marker_counts[1:]


@lru_cache(maxsize=1)
def _get_transducer(definition: bytes) -> CountingTransducer:
    """Return a transducer, cached per process so that compiled states are reused across tasks."""
    return CountingTransducer(definition)


class _Tape:
    """A transducer input tape of code points, with operations to compute the state maps of its segments."""

    def __init__(self, transducer: CountingTransducer, symbols: np.ndarray) -> None:
        self._machine, self._symbols = transducer, symbols

    def chunk_maps(self, chunk_size: int) -> np.ndarray:
        chunks = self._symbols.reshape(-1, chunk_size)
        is_space = (chunks == ord(" ")) | (chunks == ord("\n"))
        has_space = is_space.any(axis=1)
        maps = np.empty(len(chunks), _STATE_MAP_DTYPE)
        maps["head"] = np.arange(len(chunks)) * chunk_size
        maps["body"] = maps["head"] + np.where(
            has_space, is_space.argmax(axis=1) + 1, chunk_size
        )
        exit_states, maps["tokens"] = self._run(
            np.full(len(chunks), START), maps["body"], maps["head"] + chunk_size
        )
        maps["exit"] = np.where(has_space, exit_states, _ALL_HEAD)
        return maps

    def prefix_scan(self, maps: np.ndarray) -> np.ndarray:
        """Compose every prefix of ``maps`` in linear work and logarithmic depth (Ladner and Fischer, 1980)."""
        scanned = maps.copy()
        if len(maps) > 1:
            scanned[1::2] = self.prefix_scan(self._compose(maps[:-1:2], maps[1::2]))
            scanned[2::2] = self._compose(scanned[1:-1:2], maps[2::2])
        return scanned

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compose state maps element-wise, applying ``first`` and then ``second``."""
        composed = second.copy()
        composed["head"] = first["head"]
        has_exit = first["exit"] != _ALL_HEAD
        first, second = first[has_exit], second[has_exit]
        head_exit_states, head_tokens = self._run(
            first["exit"], second["head"], second["body"]
        )
        composed["body"][has_exit] = first["body"]
        composed["tokens"][has_exit] += first["tokens"] + head_tokens
        composed["exit"][has_exit] = np.where(
            second["exit"] == _ALL_HEAD, head_exit_states, second["exit"]
        )
        return composed

    def _run(
        self, states: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer over the segments in lockstep and return their final states and token counts."""
        states, positions, token_counts = (
            states.copy(),
            starts.copy(),
            np.zeros(len(states), np.int64),
        )
        lanes = np.flatnonzero(positions < ends)
        while len(lanes) >= _MIN_LANES:
            states[lanes], emitted = self._machine.step(
                states[lanes], self._symbols[positions[lanes]]
            )
            token_counts[lanes] += emitted
            positions[lanes] += 1
            lanes = lanes[positions[lanes] < ends[lanes]]
        for lane in lanes:
            remaining = self._symbols[positions[lane] : ends[lane]].tolist()
            states[lane], emitted = self._machine.walk(int(states[lane]), remaining)
            token_counts[lane] += emitted
        return states, token_counts

"""Byte-level BPE encoding and decoding with tiktoken, using a local rank file."""

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, concat_ws, sha2

from trendlake.llm.batches import make_batch_udf, make_row_udf
from trendlake.llm.columns import restore, alias_by_position, text_or_empty
from trendlake.llm.vocabularies import broadcast_vocabulary

# Pre-tokenization pattern; each match is encoded separately. It matches contractions, then runs of letters,
# digits or other characters with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARACTERS = 1 << 16

# Matches a character that always ends a pre-token: non-whitespace before whitespace, or a letter or digit
# before punctuation. SPLIT_PATTERN has no lookbehind, so splitting there does not change the tokenization.
_SAFE_BOUNDARY_PATTERN = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[!-/:-@\[-`{-~、。，])")
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode_texts(
    documents: DataFrame, rank_file: str, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column in a single pass without a shuffle.

    Special tokens are treated as ordinary text. Null or empty text produces an empty array. Long texts are
    encoded in segments, which does not change the resulting IDs.
    """
    ranks = broadcast_vocabulary(documents.sparkSession, rank_file)
    encode = make_row_udf(
        documents.sparkSession,
        lambda text: _get_codec(ranks.value).encode(text),
        _TOKEN_IDS_TYPE,
    )
    return documents.withColumn("token_ids", encode(text_or_empty(text_col)))


def decode_tokens(
    df: DataFrame, rank_file: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column of raw bytes, since a slice of token IDs may end in the middle of a character.

    An empty array decodes to empty bytes. A null array, or one with a null or unknown ID, decodes to null.
    """
    ranks = broadcast_vocabulary(df.sparkSession, rank_file)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_get_codec(ranks.value).decode(ids.values) for ids in batch], pa.binary()
        )

    return df.withColumn(
        "decoded",
        make_batch_udf(df.sparkSession, decode_batch, pa.binary())(token_ids_col),
    )


def round_trip(
    documents: DataFrame, rank_file: str, text_col: str = "text"
) -> DataFrame:
    """Encode and decode each text, adding ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    ``ids_sha256`` hashes the IDs as comma-separated decimals. ``decoded_sha256`` equals the hash of the text.
    """
    return restore(
        decode_tokens(
            encode_texts(alias_by_position(documents, text=col(text_col)), rank_file),
            rank_file,
        ),
        documents,
        "token_ids",
        array_size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def split_at_safe_boundaries(text: str, segment_length: int) -> Iterator[str]:
    """Split text at the first safe pre-token boundary after every ``segment_length`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + segment_length - 1):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class Codec:
    """BPE encoder and decoder for a rank file with one Base64-encoded token and its rank per line."""

    def __init__(
        self, rank_file: bytes, segment_length: int = SEGMENT_CHARACTERS
    ) -> None:
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._segment_length = segment_length
        self._texts = self._encoding(SPLIT_PATTERN)

    def encode(self, text: str) -> list[int]:
        token_ids = []
        for segment in split_at_safe_boundaries(text, self._segment_length):
            if len(segment) <= 2 * self._segment_length:
                token_ids += self._texts.encode_ordinary(segment)
                continue
            # Pre-tokenize here because tiktoken's regex engine overflows its stack on very long whitespace runs.
            for pre_token in regex.finditer(SPLIT_PATTERN, segment):
                token_ids += self._pieces.encode_ordinary(pre_token[0])
        return token_ids

    def decode(self, token_ids: pa.Array | None) -> bytes | None:
        if token_ids is None or token_ids.null_count:
            return None
        try:
            return self._texts.decode_bytes(token_ids.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    @cached_property
    def _pieces(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)

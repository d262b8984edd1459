"""Encode texts as token ids using the ``tokenizers`` library."""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trendlake.llm.vocabularies import encode_byte_level, is_word_end_bpe

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Each cached word takes about 40 bytes.
WORD_CACHE_SIZE = 1_500_000

# Latin-1 letters followed by punctuation that cannot start a contraction or a special token. For these words,
# normalisation and pre-tokenisation reduce to lowercasing the two groups.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;?]*)")


class Encoder:
    """Encodes texts without added tokens, truncation or padding.

    The library spends most of its time tracking offsets during normalisation. Word-end BPE tokenizers encode each
    word independently, so their results are cached per word and only cache misses are passed to the library.
    """

    def __init__(
        self, definition: bytes, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._word_by_word = is_word_end_bpe(json.loads(definition))
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.StringArray, eos_id: int) -> pa.ListArray:
        """Return the token ids of each text, with ``eos_id`` appended."""
        if not self._word_by_word:
            return pa.array(
                [[*self._encode_text(text), eos_id] for text in texts.to_pylist()],
                TOKEN_IDS_TYPE,
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        word_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = word_ids.offsets.take(words.offsets).to_numpy()
        ids = np.insert(word_ids.flatten().to_numpy(), offsets[1:], eos_id)
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)

    def _look_up(self, unique_words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word and update the cache, evicting the least recently used entries."""
        indices = pc.index_in(self._words, unique_words)
        is_hit = indices.is_valid()
        is_unused = indices.is_null()
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_words)), hits)
        encoded = pa.array(
            map(self._encode_word, unique_words.take(misses).to_pylist()),
            TOKEN_IDS_TYPE,
            size=len(misses),
        )
        ids = pa.concat_arrays([self._word_ids.filter(is_hit), encoded]).take(
            np.argsort(np.concatenate([hits, misses]))
        )
        self._words, self._word_ids = (
            pa.concat_arrays([current, cached.filter(is_unused)])[
                : self._remembered_words
            ]
            for current, cached in ((unique_words, self._words), (ids, self._word_ids))
        )
        return ids

    def _encode_word(self, word: str) -> list[int]:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._encode_text(word)
        return [
            token.id
            for part in match.groups()
            if part
            for token in self._merge(encode_byte_level(part.lower()))
        ]

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def encoder(definition: bytes) -> Encoder:
    """Return the encoder for a tokenizer definition, cached per process."""
    return Encoder(definition)

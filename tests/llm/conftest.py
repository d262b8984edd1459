import base64
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from trendlake.llm.byte_bpe import SPLIT_PATTERN
from trendlake.llm.queries import BYTE_RANKS, WORD_TOKENIZER
from trendlake.llm.vocabularies import vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return vocabulary_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def rank_file() -> str:
    return vocabulary_path(BYTE_RANKS)


@pytest.fixture(scope="session")
def word_ids(tokenizer_file):
    """Return a reference encoder that gets a full text's token ids directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_ids(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")

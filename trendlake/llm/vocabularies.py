"""Helpers for loading and inspecting the vocabulary files of public tokenizers."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 256 << 20

# Preprocessing of an end-of-word BPE tokenizer: lowercase the text, split it into words and drop whitespace.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join((*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"))
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and other bytes to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a local vocabulary file so that executors do not need their own copy."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def encode_byte_level(text: str) -> str:
    """Map the UTF-8 bytes of ``text`` to the characters used in a byte-level vocabulary."""
    return (
        text
        if text.isascii() and text.isalnum()
        else text.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
    )


def is_word_end_bpe(config: dict) -> bool:
    """Return whether a parsed ``tokenizers`` file is plain BPE over lowercased words with an end-of-word suffix."""
    model = config["model"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(_is_plain_special_token(token) for token in config["added_tokens"])
    )


def _is_plain_special_token(token: dict) -> bool:
    """Return whether an added token is like ``<|endoftext|>``: free of whitespace and matched verbatim anywhere."""
    content = token["content"]
    is_conditional = token["normalized"] or token["single_word"]
    return (
        content.startswith("<") and content.split() == [content] and not is_conditional
    )

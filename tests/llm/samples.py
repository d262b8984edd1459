"""Synthetic texts and small tables for the corpus tests, including many deliberate edge cases."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import create_df_from_tuples
from trendlake.llm.corpus import DOCUMENTS_SCHEMA

COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und den von zu das mit".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "It's THEY'RE 'tis we'LL ''s !'s 'r 'l'v don't'",
    "İstanbul ΟΔΟΣ ẞ ǅ e\u0301 J\u030c j\u030c \u1100\u1161\u11a8 \u212b \ufb01",
    "a\xa0b\u2028c\u3000d\x85e\x1cf\u200bg\ufeffh\x00i",
    "12,345.6 ½ \u0663 x² 👩\u200d👧 \U0001d400\U000e0041\U0010ffff",
    "日本語の文章、スペースなし。" * 40,
    "a<|endoftext|>b <|startoftext|><|endoftext|>\u0301 <|ENDOFTEXT|> !<|endoftext|",
    "same line\nsame line\n\n \n \nsame line\r\nsame line # $%&|<>*",
    "again " * 300,
    "a" * 1500 + "b" + "ab" * 700 + "!" * 900,
]

_SYLLABLES = "ka lo mi ren tus val or en dil sha pre quo nex bar".split()
_FRAGMENTS = [
    *"aAbeslrtvdm'''   \n\t.,!<|019éÉß\u0301\xa0\u2028日本😀",
    "the",
    "ing",
    "<|endoftext|>",
    "  ",
]


def generate_prose(seed: int, n_words: int, language: str = "en") -> str:
    """Generate sentences that mix synthetic words with the language's common words."""
    rng = random.Random(seed)
    common_words = COMMON_WORDS[language]

    def generate_word() -> str:
        return (
            rng.choice(common_words)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    sentences = (
        " ".join(generate_word() for _ in range(min(12, n_words - start)))
        for start in range(0, n_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random strings that exercise tokenizer splitting, merging and normalization."""
    rng = random.Random(4)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(60))) for _ in range(count)]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_df_from_tuples(
        spark,
        [(doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.orderBy("doc_id").collect()]

"""Quality rules from built-in functions alone: repetition counts, and divergence from a language's usual text.

A document has two histograms, of character classes and of its language's most common words as they are
written. Each is compared with the language's reference by the Jensen-Shannon distance, which runs from 0 for
equal histograms to 1 for disjoint ones.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    find_in_set,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    log,
    log2,
    median,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from trendlake.llm.columns import (
    positional_column,
    numeric_columns,
    restore,
    alias_by_position,
    text_or_empty,
)
from trendlake.operators.execution import with_column_no_pushdown
from trendlake.operators.joins import join_splitting_hot_keys
from trendlake.sources.scratch import materialize

NUM_COMMON_WORDS = 20
# A reference takes under 1 KB. More than this many are joined by shuffle, with the large languages split.
BROADCAST_REFERENCES = 20_000

# To Java, white space is the space and the characters from tab to carriage return.
_WORD_PATTERN = r"\S+"
_SYMBOLS = "#*$%&|<>"
_LOWER_AND_UNCASED_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Character classes beside white space, small or caseless letters and the rest: capitals, digits, the
# punctuation of sentences, exclamation marks, and quotes, brackets and dashes.
_CHARACTER_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    ".,;:?¿…。、，",
    "!¡",
    r"'\"\p{Pi}\p{Pf}\p{Ps}\p{Pe}\p{Pd}",
)
_CLASS_BINS = len(_CHARACTER_CLASSES) + 3
# The words that a language uses most, its articles, particles and pronouns, are short.
_MAX_COMMON_WORD_LENGTH = 6
_MIN_COMMON_WORD_SHARE = 0.001
_NUM_FOLDS = 9
_MIN_FOLDS = 3
_MIN_WORDS_PER_FOLD = 200
# The part of a text that must be small letters and white space for it to shape a reference.
_MIN_PLAIN_TEXT_SHARE = 0.9


@dataclass(frozen=True)
class QualityThresholds:
    """When a document is rejected.

    Each squared distance is taken as a part of its squared limit, and the two parts together must not exceed one.
    A short text diverges by chance, so a histogram of ``k`` bins over ``n`` words is first excused
    ``chance_allowance * k / n``, and under its minimum length it is not judged at all.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.3
    chance_allowance: float = 0.3
    min_characters_for_classes: int = 200
    min_expected_common_words: int = 15


def fit_references(
    documents: DataFrame, text: str = "text", language: str = "lang"
) -> DataFrame:
    """For each ``language``: its ``documents``, ``class_shares``, ``common_words`` and their ``word_shares``.

    All documents that are mostly running text are counted. They are dealt into folds by length, and a share is the
    median over the folds, so copies of one text spoil one or two folds however many they are. A language without
    three folds of 200 words gets no reference. Documents of no language get one for character classes only.
    """
    rows = documents.select(
        _language_key(language).alias("language"), text_or_empty(text).alias("text")
    )
    rows = _with_histogram_inputs(rows)
    plain = (col("length") > 0) & (
        length("marked") <= (1 - _MIN_PLAIN_TEXT_SHARE) * col("length")
    )
    # The totals travel through the same aggregate as the words, under names that no word can have.
    totals = concat("class_counts", array(array_size("words"), lit(1)))
    names = [f" {index}" for index in range(_CLASS_BINS + 2)]
    counts = materialize(
        rows.where(plain)
        .select(
            "language",
            pmod(floor(_NUM_FOLDS * log("length")), lit(_NUM_FOLDS)).alias("fold"),
            totals.alias("totals"),
            concat(lit(names), "words").alias("terms"),
        )
        .select(
            "language", "fold", "totals", posexplode("terms").alias("index", "term")
        )
        .where(length("term") <= _MAX_COMMON_WORD_LENGTH)
        .groupBy("language", "fold", "term")
        .agg(F.sum(coalesce(get("totals", "index"), lit(1))).alias("count"))
    )
    *classes, words, texts = (
        F.max(when(col("term") == name, col("count"))) for name in names
    )
    folds = materialize(
        counts.where(col("term").isin(names))
        .groupBy("language", "fold")
        .agg(
            _normalize_histogram(array(*classes)).alias("class_shares"),
            words.alias("words"),
            texts.alias("documents"),
        )
        .where(col("words") >= _MIN_WORDS_PER_FOLD)
    )
    medians = array(
        *(median(col("class_shares")[index]) for index in range(_CLASS_BINS))
    )
    languages = (
        folds.groupBy("language")
        .agg(
            F.count("*").alias("folds"),
            F.sum("documents").alias("documents"),
            _normalize_histogram(medians).alias("class_shares"),
        )
        .where(col("folds") >= _MIN_FOLDS)
    )
    lettered = counts.where(
        col("term").rlike(r"\A[\p{L}\p{M}]+\z") & (col("language") != "")
    )
    common = _select_common_words(lettered, folds, languages)
    return materialize(languages.drop("folds").join(common, "language", "left"))


def apply_quality_rules(
    documents: DataFrame,
    references: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add each document's counts, distances and verdict. By default the references are fitted to the documents.

    Words are separated by ASCII white space. Added are ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``,
    the lines with a word that equal an earlier one; ``n_repeat_words``, the words in a run of three that the text
    has twice; ``base_failed``, for too few or too many repeated words; ``kept``, if neither that nor a distance
    rejects it; ``class_distance``; and ``word_distance``.

    A null text counts as empty and fails. A distance is null, and rejects nothing, if the text is too short for it
    or the language has no such reference. Each row is judged by itself, whole.
    """
    references = (
        fit_references(documents, text, language) if references is None else references
    )
    rows = alias_by_position(documents, language=_language_key(language))
    if references.count() <= BROADCAST_REFERENCES:
        rows = rows.join(broadcast(references), "language", "left")
    else:
        salt = [positional_column(documents, text), *numeric_columns(rows)]
        rows = join_splitting_hot_keys(
            rows, references, ["language"], "documents", salt, "left"
        )
    rows = _with_quality_metrics(
        rows.withColumn("text", text_or_empty(positional_column(documents, text))),
        limits,
    )

    def excess(distance: str, bins: Column | int, limit: float) -> Column:
        by_chance = try_divide(lit(limits.chance_allowance) * bins, "measured.n_words")
        return greatest(col(distance) ** 2 - by_chance, lit(0.0)) / limit**2

    n_words = col("measured.n_words")
    n_repeat_words = col("measured.n_repeat_words")
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )
    class_excess = excess("measured.classes", _CLASS_BINS, limits.max_class_distance)
    word_excess = excess(
        "measured.words", _array_size("common_words") + 1, limits.max_word_distance
    )
    return restore(
        rows,
        documents,
        *(
            f"measured.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (class_excess + word_excess <= 1)).alias("kept"),
        col("measured.classes").alias("class_distance"),
        col("measured.words").alias("word_distance"),
    )


def _with_quality_metrics(rows: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Add ``measured``: the counts of ``text``, and its distances from the reference in the same row."""
    rows = _with_repeated_trigrams(_with_histogram_inputs(rows))
    rows = with_column_no_pushdown(rows, "common_list", array_join("common_words", ","))
    short_words = F.filter(
        "words", lambda word: length(word) <= _MAX_COMMON_WORD_LENGTH
    )
    ranks = transform(short_words, lambda word: find_in_set(word, "common_list"))
    rows = with_column_no_pushdown(rows, "ranks", array_remove(ranks, 0))
    uses = transform(
        "common_words",
        lambda _, index: _array_size("ranks")
        - _array_size(array_remove("ranks", index + 1)),
    )
    word_counts = array_append(uses, _array_size("words") - _array_size("ranks"))
    word_shares = array_append(
        "word_shares", greatest(1 - _array_sum("word_shares"), lit(0.0))
    )
    enough_words = (
        _array_size("words") * _array_sum("word_shares")
        >= limits.min_expected_common_words
    )
    enough_characters = col("length") >= limits.min_characters_for_classes

    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    covered = flatten(
        transform(
            array_distinct("repeated"), lambda start: array(start, start + 1, start + 2)
        )
    )
    measures = struct(
        _array_size("words").alias("n_words"),
        col("word_chars").cast("long").alias("word_chars"),
        (length("marked") - length(translate("marked", _SYMBOLS, "")))
        .cast("long")
        .alias("n_symbols"),
        (_array_size("lines") - _array_size(array_distinct("lines"))).alias(
            "n_dup_lines"
        ),
        _array_size(array_distinct(covered)).alias("n_repeat_words"),
        when(
            enough_characters,
            _jensen_shannon_distance(
                col("class_counts"), "length", col("class_shares")
            ),
        ).alias("classes"),
        when(
            enough_words,
            _jensen_shannon_distance(word_counts, _array_size("words"), word_shares),
        ).alias("words"),
    )
    return with_column_no_pushdown(
        rows.withColumn("lines", lines), "measured", measures
    )


def _language_key(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def _array_size(values: Column | str) -> Column:
    return array_size(values).cast("long")


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_histogram(values: Column) -> Column:
    return transform(values, lambda value: value / _array_sum(values))


def _jensen_shannon_distance(
    counts: Column, observations: Column | str, reference: Column
) -> Column:
    """The Jensen-Shannon distance of a histogram from the ``reference`` shares."""

    def divergence(count: Column, q: Column) -> Column:
        p = try_divide(count, observations)
        from_p, from_q = (
            when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return when(q.isNotNull(), (from_p + from_q) / 2)

    return sqrt(F.abs(_array_sum(zip_with(counts, reference, divergence))))


def _with_histogram_inputs(rows: DataFrame) -> DataFrame:
    """Add the ``words`` and ``class_counts`` of ``text``, and the totals that go with them."""
    # Most of a text is small letters and spaces. The other classes are counted in the little that is left.
    not_plain = regexp_replace("text", f"[{string.ascii_lowercase} ]+", "")
    rows = with_column_no_pushdown(
        rows,
        "marked",
        regexp_replace(not_plain, rf"[\s{_LOWER_AND_UNCASED_LETTERS}]+", ""),
    )
    # Cutting at one fixed character is cheaper than matching words, and counts the white space as well.
    rows = with_column_no_pushdown(
        rows, "pieces", split(regexp_replace("text", r"[\t-\r]", " "), " ")
    )
    rows = with_column_no_pushdown(rows, "length", length("text"))
    word_chars = col("length") - (array_size("pieces") - 1)
    rows = rows.withColumns(
        {"words": array_remove("pieces", ""), "word_chars": word_chars}
    )
    others = [
        *(f"[^{members}]+" for members in _CHARACTER_CLASSES),
        f"[{''.join(_CHARACTER_CLASSES)}]+",
    ]
    class_counts = array(
        col("length") - col("word_chars"),
        col("word_chars") - length("marked"),
        *(length(regexp_replace("marked", other, "")) for other in others),
    )
    return with_column_no_pushdown(rows, "class_counts", class_counts)


def _select_common_words(
    counts: DataFrame, folds: DataFrame, languages: DataFrame
) -> DataFrame:
    """The words with the greatest median share. The least share bounds how many a language can gather."""
    shares = (
        counts.join(folds, ["language", "fold"])
        .select("language", "term", (col("count") / col("words")).alias("share"))
        .where(col("share") >= _MIN_COMMON_WORD_SHARE)
        .groupBy("language", "term")
        .agg(sort_array(collect_list("share"), asc=False).alias("shares"))
        .join(languages, "language")
        .select(
            "language",
            "term",
            get("shares", floor(col("folds") / 2).cast("int")).alias("share"),
        )
        .dropna()
    )
    top = F.slice(
        sort_array(collect_list(struct("share", "term")), asc=False),
        1,
        NUM_COMMON_WORDS,
    )
    return shares.groupBy("language").agg(
        top["term"].alias("common_words"), top["share"].alias("word_shares")
    )


def _with_repeated_trigrams(rows: DataFrame) -> DataFrame:
    """Add ``repeated``: where the runs of three ``words`` start that occur more than once. Sorting pairs them up."""
    count = greatest(array_size("words") - 2, lit(0))
    parts = [
        F.slice("words", place, count).alias(name)
        for place, name in enumerate("abc", 1)
    ]
    starts = F.slice(sequence(lit(0), count), 1, count).alias("start")
    rows = rows.withColumn("windows", sort_array(arrays_zip(*parts, starts)))

    def equals_next(index: Column) -> Column:
        one = get("windows", index)
        other = get("windows", index + 1)
        return (
            (one["c"] == other["c"])
            & (one["b"] == other["b"])
            & (one["a"] == other["a"])
        )

    def both_starts(index: Column) -> Column:
        return array(get("windows", index)["start"], get("windows", index + 1)["start"])

    return with_column_no_pushdown(
        rows, "repeated", flatten(transform(F.filter(starts, equals_next), both_starts))
    )

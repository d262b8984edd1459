"""Parse CSV files whose headers differ from file to file.

Spark's CSV reader maps columns by position across all files and silently repairs unclosed quotes. Historical
exports differ in schema and a malformed file must be rejected in full, so records are extracted by regex instead.
All quantifiers are possessive: each file is scanned once, without backtracking, regardless of field length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    startswith,
    substr,
    transform,
    try_element_at,
    when,
)

# Regex fragments for quoted text, unquoted text, a field, a record terminator and blank lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'
_END = r"(?:\r?\n|\z)"
_BLANK_LINES = r"(?:[ \t]*+\r?\n)*+(?![ \t]*+\z)"


def decode_text(content: Column) -> Column:
    """Decode file content as UTF-8, stripping the byte order mark and replacing invalid bytes with U+FFFD."""
    has_bom = startswith(content, lit(b"\xef\xbb\xbf"))
    return make_valid_utf8(
        when(has_bom, substr(content, lit(4))).otherwise(content).cast("string")
    )


def header_names(text: Column) -> Column:
    """Return the column names from a file's first record, or null if there is no header."""
    header = regexp_extract(
        text, rf"\A{_BLANK_LINES}({_FIELD}(?:,{_FIELD})*+){_END}", 1
    )
    return when(header != "", split_fields(header))


def split_records(text: Column, header: Column) -> Column:
    """Split a file into raw records, starting with the header.

    On an unclosed quote or a record with more fields than ``header``, the array ends with an empty string.
    This is a safe sentinel because valid records are never empty.
    """
    pattern = concat(
        lit(rf"\G{_BLANK_LINES}(?:({_FIELD}(?:,{_FIELD}){{0,"),
        (array_size(header) - 1).cast("string"),
        lit(rf"}}+){_END}|(?s:.++))"),
    )
    return regexp_extract_all(text, pattern, lit(1))


def export_error(records: Column) -> Column:
    """Return the parse error for a file's ``records``, or null if the file can be loaded."""
    is_malformed = try_element_at(records, lit(-1)) == ""
    return when(records.isNull(), "no header").when(
        is_malformed, "unclosed quote or more fields than the header"
    )


def column_positions(header: Column, names: Sequence[str]) -> Column:
    """Return the zero-based index of each of ``names`` in ``header``, or -1 for a missing column."""
    return array(*((array_position(header, name) - 1).cast("int") for name in names))


def split_fields(record: Column) -> Column:
    """Split a record into field values. Empty fields become null, whether quoted or not."""
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),")), _unquote
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    return (
        when(field.isin("", '""'), lit(None))
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )

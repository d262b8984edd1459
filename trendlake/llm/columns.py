"""Helpers for adding result columns without name collisions between input and temporary columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64
from pyspark.sql.types import NumericType

DOCUMENT_KEY = ["id_order", "digest"]
_MAX_ID = 2**63 - 1


def text_or_empty(text: str | Column) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def document_key_columns(text: str) -> dict[str, Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify and order documents even with duplicate or null IDs.

    Documents sort by ``doc_id`` (nulls last), then by text hash. Rows that match on both are the same document.
    """
    return dict(
        zip(
            DOCUMENT_KEY,
            (coalesce(col("doc_id").cast("long"), lit(_MAX_ID)), xxhash64(text)),
        )
    )


def alias_by_position(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Rename the columns of ``rows`` to positional aliases to avoid name collisions, and add ``temp_columns``."""
    return rows.select("*", *temp_columns.values()).toDF(
        *_positional_names(rows), *temp_columns
    )


def positional_column(rows: DataFrame, name: str) -> Column:
    """Reference column ``name`` of ``rows`` by the alias that ``alias_by_position`` assigns to it."""
    return col(_positional_names(rows)[rows.columns.index(name)])


def restore(
    transformed: DataFrame, rows: DataFrame, *result_columns: str | Column
) -> DataFrame:
    """Restore the original column names of ``rows`` and add ``result_columns``, replacing any with the same name."""
    result_names = transformed.select(*result_columns).columns
    reserved = {name.lower() for name in result_names}
    renames = {
        alias: name
        for alias, name in zip(_positional_names(rows), rows.columns)
        if name.lower() not in reserved
    }
    return transformed.select(*renames, *result_columns).toDF(
        *renames.values(), *result_names
    )


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of numeric columns, such as IDs, which distinguish rows cheaply when salting a hot key."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def _positional_names(rows: DataFrame) -> list[str]:
    return [f"_input_{index}" for index in range(len(rows.columns))]

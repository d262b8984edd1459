"""Strict parsing of files that each contain a single JSON document.

Spark's JSON reader is lenient enough to load malformed files: it stops after the first value, unwraps
a top-level array, repairs invalid bytes and coerces values of any type to strings. These expressions wrap
``from_json`` with validation that rejects those cases.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from trendlake import schemas

# Allowed JSON value types, by their Spark type names.
TEXT = ("STRING",)
NUMBER = ("BIGINT", "DECIMAL", "DOUBLE")

_FRACTIONAL_NUMBER = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_document(
    content: Column, schema: StructType, exact_number_keys: Collection[str]
) -> Column:
    """Parse file content. Select the result as a column before calling ``document_error`` or ``document_value``.

    The text is wrapped in an array and followed by a sentinel containing its hash. The sentinel parses as the
    second and last element only if the file has exactly one value and no trailing data. Numbers with a fraction
    or exponent under ``exact_number_keys`` are read as strings, since the parser would round them to doubles.
    """
    content_hash = xxhash64(content)
    key_pattern = "|".join(exact_number_keys)
    number_pattern = rf'("(?:{key_pattern})"\s*+:\s*+)({_FRACTIONAL_NUMBER})'
    text = regexp_replace(content.cast("string"), number_pattern, '$1"$2"')
    wrapped = concat(
        lit('{"values":['),
        text,
        lit(',{"_seal":'),
        content_hash.cast("string"),
        lit("}]}"),
    )
    element_schema = schemas.extend_schema(
        _with_variant_leaves(schema), _seal=schemas.TEXT
    )
    return from_json(
        wrapped,
        schemas.record(values=ArrayType(element_schema), corrupt=schemas.TEXT),
        _STRICT,
    )


def document_error(
    content: Column,
    parsed: Column,
    schema: StructType,
    allowed_types: Mapping[str, tuple],
) -> Column:
    """Return the validation error for a file, or null if it is a JSON document matching ``schema``.

    Missing keys, extra keys and null fields are allowed. Values must be strings unless ``allowed_types``
    specifies other types for their key.
    """
    values = parsed["values"]
    has_sentinel = (array_size(values) == 2) & (
        get(values, 1)["_seal"] == xxhash64(content).cast("string")
    )
    is_one_object = coalesce(
        parsed["corrupt"].isNull() & has_sentinel & get(values, 0).isNotNull(),
        lit(False),
    )
    return (
        when(length(content) == 0, "empty file")
        .when(~is_valid_utf8(content.cast("string")), "not valid UTF-8")
        .when(~is_one_object, "not exactly one JSON object of the expected shape")
        .when(
            ~_conforms(get(values, 0), schema, allowed_types),
            "null list element or value of the wrong type",
        )
    )


def document_value(parsed: Column, schema: StructType) -> Column:
    """Cast the parsed document to a ``schema`` struct. Missing keys and JSON nulls both become null."""
    document = get(parsed["values"], 0)
    return struct(
        *(
            document[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def _with_variant_leaves(data_type: DataType) -> DataType:
    """Replace the leaf types of ``data_type`` with variants, which preserve the original JSON types."""
    if isinstance(data_type, StructType):
        return schemas.record(
            **{field.name: _with_variant_leaves(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    return VariantType()


def _conforms(
    value: Column,
    data_type: DataType,
    allowed_types: Mapping[str, tuple],
    key: str = "",
) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            (
                _conforms(value[f.name], f.dataType, allowed_types, f.name)
                for f in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return value.isNull() | forall(
            value, lambda x: _is_valid_element(x, data_type.elementType, allowed_types)
        )
    type_name = coalesce(schema_of_variant(value), lit("VOID"))
    return substring_index(type_name, "(", 1).isin(
        "VOID", *allowed_types.get(key, TEXT)
    )


def _is_valid_element(
    element: Column, data_type: DataType, allowed_types: Mapping[str, tuple]
) -> Column:
    if isinstance(data_type, (StructType, ArrayType)):
        return element.isNotNull() & _conforms(element, data_type, allowed_types)
    return schema_of_variant(element).eqNullSafe("STRING")

"""Strict parsing of JSON payloads that may be truncated, have trailing data or not be JSON at all."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from closebell.functions.reuse import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
_NON_STRING_PREFIX = r'\A(?:[-\d\[{"]|true|false)'


def parse_json_fields(payload: Column, keys: Sequence[str]) -> Column:
    """Parse the given top-level keys into a struct. Return null unless the payload is one complete JSON object.

    Keys are case-sensitive, and a duplicate key takes its last value. Non-string values are returned as
    compact JSON text, with fractional numbers converted to the nearest double: 0.00001 becomes ``1.0E-5``.
    """
    schema = StructType([StructField(key, StringType()) for key in keys])
    return _parse_single_object(payload, schema, keys[0], _end_marker(payload))


def key_types(payload: Column) -> Column:
    """Return an array of top-level ``(key_name, json_type)``, or null unless the payload is a complete JSON object."""
    # The parser returns every value as text, so tag strings first to distinguish "12" from 12.
    tagged_payload = F.regexp_replace(payload, _STRING_LITERAL, f'"{_STRING_TAG}$1')
    entries = F.map_entries(
        _parse_single_object(
            tagged_payload,
            MapType(StringType(), StringType()),
            "end",
            _end_marker(payload),
        )
    )
    return F.transform(
        let(entries, _deduplicate_keys),
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(len(_STRING_TAG) + 1)).alias("key_name"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )


def string_or_null(payload: Column, key: str, value: Column) -> Column:
    """Return the ``value`` that `parse_json_fields` extracted for ``key``, or null if it isn't a JSON string.

    The payload is only parsed again when the value could also be the serialized form of another type.
    """
    is_string = F.map_from_entries(key_types(payload))[key] == "string"
    return F.when(~value.rlike(_NON_STRING_PREFIX), value).when(is_string, value)


def _end_marker(payload: Column) -> Column:
    """Return a sentinel that the payload cannot forge, since it would have to contain its own hash."""
    return F.xxhash64(payload).cast("string")


def _parse_single_object(
    payload: Column, object_type: DataType, marker_key: str, marker: Column
) -> Column:
    """Parse a payload that contains exactly one JSON object. Return null otherwise.

    ``from_json`` stops after the first value and ignores the rest. To detect trailing data, the payload is wrapped
    in an array with an end marker, and is accepted only if the marker is parsed as the next element.
    """
    document = F.concat(
        F.lit('{"items":['),
        payload,
        F.lit(f',{{"{marker_key}":"'),
        marker,
        F.lit('"}]}'),
    )
    schema = StructType(
        [
            StructField("items", ArrayType(object_type)),
            StructField("corrupt", StringType()),
        ]
    )

    def extract_object(parsed: Column) -> Column:
        is_complete = parsed["corrupt"].isNull() & (
            F.get(parsed["items"], 1)[marker_key] == marker
        )
        return F.when(is_complete, F.get(parsed["items"], 0))

    return let(F.from_json(document, schema, _STRICT_JSON_OPTIONS), extract_object)


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(tagged_value.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )

"""Strict JSON parsing.

By default, Spark's JSON parser silently loses data: it ignores anything after the first value, turns quoted
numbers into nulls, and parses fractional numbers as doubles. These expressions work around those limitations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Sentinel key, randomly generated on each run so it can't collide with a key in the data.
_END_MARKER = f"end_{uuid.uuid4().hex}"

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": f"corrupt_{_END_MARKER}",
}

# Patterns for JSON tokens and for the formats accepted in numeric columns.
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_TOKEN = r"(-?[0-9][0-9.eE+-]*+)"
_INTEGER = r"\A[+-]?[0-9]++\z"
_REAL = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _parse_single_object(json_text: Column, schema: DataType) -> Column:
    """Parse ``json_text`` with ``schema``, returning null unless it is exactly one JSON object.

    The input is wrapped in an array with an end marker as the second element. Trailing content either makes
    the array invalid or displaces the marker, so a single pass both parses and validates it.
    """
    wrapped = F.concat(F.lit("["), json_text, F.lit(f',{{"{_END_MARKER}":""}}]'))
    parsed = F.array(F.from_json(wrapped, ArrayType(schema), _OPTIONS))
    return F.transform(
        parsed,
        lambda values: F.when(
            F.get(values, 1)[_END_MARKER].isNotNull(), F.get(values, 0)
        ),
    )[0]


def extract_object_values(json_text: Column, keys: list[str]) -> Column:
    """Extract the values of distinct top-level ``keys`` into a struct of string fields named "0", "1" and so on.

    Strings are unescaped; other values remain JSON text. Returns null unless the input is exactly one object.
    """

    def build_string_schema(field_names: list[str]) -> StructType:
        return StructType([StructField(name, StringType()) for name in field_names])

    field_names = [*keys, _END_MARKER]
    return _parse_single_object(json_text, build_string_schema(field_names)).cast(
        build_string_schema([str(i) for i in range(len(field_names))])
    )


def quote_numbers(json_text: Column) -> Column:
    """Quote every number in valid JSON text so it can be parsed without losing precision."""
    return F.regexp_replace(json_text, f"{_STRING_TOKEN}|{_NUMBER_TOKEN}", '"$1$2"')


def parse_tagged_entries(json_text: Column) -> Column:
    """Return an array of top-level (key, value) strings, or null unless the input is exactly one object.

    Keys and strings are tagged with a leading space to distinguish "1" from 1. Escaped quotes are first rewritten as
    Unicode escapes, so the space inserted after each remaining quote either starts a string or is ignored whitespace.
    """
    for old, new in ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', '" ')):
        json_text = F.replace(json_text, F.lit(old), F.lit(new))
    return F.map_entries(
        _parse_single_object(json_text, MapType(StringType(), StringType()))
    )


def strip_tag(key: Column) -> Column:
    return F.substr(key, F.lit(2))


def infer_json_type(first_char: Column) -> Column:
    """Infer the JSON type of a ``parse_tagged_entries`` value from its first character."""
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def trim_number_text(value: Column) -> Column:
    """Trim a numeric string, returning null if it is blank."""
    return F.nullif(F.trim(value), F.lit(""))


def is_rounding_ambiguous(number: Column, scale: int) -> Column:
    """Check whether parsing a number as a double could change how it rounds to ``scale`` decimal places."""
    scaled = F.abs(number.try_cast("double")) * 10.0**scale
    return (scaled >= 1e9) | (F.abs(scaled % 1 - 0.5) < 1e-5)


def to_number(number_text: Column, data_type: DataType) -> Column:
    """Cast a numeric string to ``data_type``, returning null if it is malformed or out of range.

    Decimals round half away from zero.
    """
    if isinstance(data_type, IntegralType):
        return F.when(number_text.rlike(_INTEGER), number_text.try_cast(data_type))
    magnitude = F.abs(number_text.try_cast("double"))
    if isinstance(data_type, DecimalType):
        # Handle extreme exponents first: rescaling 1e-999999999 digit by digit would stall a task.
        value = F.when(magnitude < 1e-40, F.lit(0).cast(data_type)).when(
            magnitude < 1e40, number_text.try_cast(data_type)
        )
    else:
        value = F.when(magnitude < float("inf"), number_text.try_cast(data_type))
    return F.when(number_text.rlike(_REAL), value)

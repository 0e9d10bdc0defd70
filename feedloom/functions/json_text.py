"""Strict JSON parsing based on Spark's variant type.

``from_json`` is too permissive for contract validation: it coerces ``7`` into a string field, accepts single quotes
and cannot tell a missing key from a null. The variant parser preserves JSON types and rejects duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    str_to_map,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# The number grammar of RFC 8259.
JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Scalar JSON types, keyed by the first three letters of the SQL type that Spark reports for a variant.
_SCALAR_TYPES = "STR:string,BIG:number,DEC:number,DOU:number,BOO:boolean,VOI:null"


def parse_document(payload: Column) -> Column:
    """Parse a payload for :func:`top_level_members`, returning null for invalid JSON.

    Spark's parser ignores anything after the first value. To detect trailing text, the payload is wrapped in an
    array with its own hash as the second element: any trailing text displaces the hash.
    """
    return try_parse_json(
        concat(lit("["), payload, lit(","), xxhash64(payload).cast("string"), lit("]"))
    )


def top_level_members(document: Column, payload: Column) -> Column:
    """Return the payload's keys and values as a map, or null unless it is exactly one JSON object."""
    no_trailing_text = try_variant_get(document, "$[1]", "long") == xxhash64(payload)
    return when(
        no_trailing_text, try_variant_get(document, "$[0]", "map<string,variant>")
    )


def members(value: Column) -> Column:
    """Return a nested object's keys and values as a map, or null for any other JSON value."""
    return value.try_cast("map<string,variant>")


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``; SQL null for a missing value."""
    # Detect containers with shallow casts: inferring the schema of a deeply nested one would overflow the stack.
    return (
        when(value.try_cast("struct<any: boolean>").isNotNull(), "object")
        .when(value.try_cast("array<struct<any: boolean>>").isNotNull(), "array")
        .otherwise(
            str_to_map(lit(_SCALAR_TYPES))[substring(schema_of_variant(value), 1, 3)]
        )
    )

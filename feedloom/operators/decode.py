"""Strict decoding of JSON messages into typed columns."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode_outer, when

from feedloom.contracts.model import Contract, format_field_path
from feedloom.functions import json_text
from feedloom.operators.fields import (
    MALFORMED,
    Transform,
    build_transform,
    parse_fields,
    typed_columns,
)

DECODE_ERRORS = (MALFORMED, "missing_field", "wrong_type", "bad_timestamp")


def decode(messages: DataFrame, contract: Contract) -> DataFrame:
    """Parse ``payload`` and add the contract's typed columns, ``error_code`` and ``error_field``.

    Validates the schema only, not value constraints, and does not coerce or trim. The error is ``malformed_json``
    unless the payload is exactly one JSON object without duplicate keys. Otherwise it is ``missing_field``,
    ``wrong_type`` or ``bad_timestamp`` for the first invalid field in contract order. Unknown keys are ignored. Rows
    with an error have nulls in all typed columns.
    """
    return messages.transform(_build_decoder(contract))


def explode_members(messages: DataFrame) -> DataFrame:
    """Explode ``payload`` into one row per top-level key: ``member_no``, ``field_name``, ``json_type`` and ``value``.

    Drops ``payload`` and needs no contract. Malformed payloads produce no rows; an empty object gives one row of nulls.
    """
    payload = col("payload")
    parse_members = build_transform(
        {"_document": json_text.parse_document(payload)},
        {"_members": json_text.top_level_members(col("_document"), payload)},
    )
    json_objects = messages.transform(parse_members).filter("_members IS NOT NULL")
    members = json_objects.select(
        "*", posexplode_outer("_members").alias("member_no", "field_name", "value")
    )
    return members.drop("payload", "_members").withColumn(
        "json_type", json_text.json_type(col("value"))
    )


@cache
def _build_decoder(contract: Contract) -> Transform:
    parsed = parse_fields(contract, coerce=False)
    invalid_fields = (
        when(code.isNotNull(), format_field_path(path))
        for path, code in parsed.faults.items()
    )
    error = col("_error")
    is_valid = error.isNull()
    return build_transform(
        *parsed.steps,
        {
            "_error": when(
                parsed.well_formed, coalesce(*parsed.faults.values())
            ).otherwise(MALFORMED)
        },
        {
            **{
                name: when(is_valid, value)
                for name, value in typed_columns(contract.fields, parsed.values).items()
            },
            "error_code": error,
            "error_field": when(error != MALFORMED, coalesce(*invalid_fields)),
        },
    )

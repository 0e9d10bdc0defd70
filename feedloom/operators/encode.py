"""Convert between typed columns and the wire format: nested records named by JSON key, and compact JSON text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from feedloom.contracts.model import Contract, Field
from feedloom.functions.instants import format_timestamp
from feedloom.functions.values import is_finite


@cache
def to_payload(contract: Contract) -> Column:
    """Serialize the contract's typed columns to one line of compact JSON that decodes back to the same values."""
    return to_json(
        _build_json_struct(contract.fields, col), {"ignoreNullFields": "false"}
    )


def is_encodable(contract: Contract) -> Column:
    """Check that every field is non-null and every number is finite, so the serialized payload can be decoded."""
    checks = []
    for path in contract.paths():
        value = col(".".join(field.column for field in path))
        checks.append(
            value.isNotNull() & is_finite(value)
            if path[-1].kind == "number"
            else value.isNotNull()
        )
    return reduce(and_, checks)


def to_messages(
    df: DataFrame, contract: Contract, topic: str, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize typed rows to ``topic``, ``msg_key`` and ``payload``, passing through the ``keep`` columns."""
    return df.select(
        *keep,
        lit(topic).alias("topic"),
        col(key).alias("msg_key"),
        to_payload(contract).alias("payload"),
    )


def to_wire_names(df: DataFrame, contract: Contract) -> DataFrame:
    """Rename the contract's typed columns, including nested fields, to the JSON keys used in published tables."""
    return _rename_fields(
        df, [(field, field.on_the_wire()) for field in contract.fields]
    )


def from_wire_names(df: DataFrame, contract: Contract) -> DataFrame:
    """Rename JSON keys back to the contract's column names. Inverse of :func:`to_wire_names`."""
    return _rename_fields(
        df, [(field.on_the_wire(), field) for field in contract.fields]
    )


def _build_json_struct(
    fields: Sequence[Field], get_column: Callable[[str], Column]
) -> Column:
    columns = []
    for field in fields:
        value = get_column(field.column)
        if field.kind == "object":
            value = _build_json_struct(field.fields, value.getField)
        elif field.kind == "timestamp":
            value = format_timestamp(value)
        columns.append(value.alias(field.key))
    return struct(*columns)


def _rename_fields(
    df: DataFrame, field_pairs: Sequence[tuple[Field, Field]]
) -> DataFrame:
    struct_casts = {
        old.column: col(old.column).cast(new.sql_type)
        for old, new in field_pairs
        if old.fields
    }
    return df.withColumns(struct_casts).withColumnsRenamed(
        {old.column: new.column for old, new in field_pairs}
    )

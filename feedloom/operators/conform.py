"""Validate records against a contract, reporting every violation and normalizing valid records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    size,
    transform,
    upper,
    when,
)

from feedloom.contracts.model import Contract, Field, format_field_path
from feedloom.functions.values import is_email, is_finite, lower_email_domain
from feedloom.operators.fields import (
    MALFORMED,
    ParsedFields,
    Transform,
    build_transform,
    parse_fields,
    typed_columns,
)

# Keys may contain colons, and constraint violation codes repeat the key.
_VIOLATION_PATTERN = r"(?s)\A(.*?):(?:\1_[a-z]+|\w+)\z"


def conforms() -> Column:
    """Return a predicate for rows from :func:`conform_messages` or :func:`conform_records` with no violations."""
    return size("violations") == 0


def violated_paths() -> Column:
    """Extract the field paths from a row's ``violations`` in contract order, or null if the payload is malformed."""
    paths = transform(
        "violations", lambda violation: regexp_extract(violation, _VIOLATION_PATTERN, 1)
    )
    return when(~array_contains("violations", MALFORMED), paths)


def conform_messages(messages: DataFrame, contract: Contract) -> DataFrame:
    """Validate JSON payloads against a contract, coercing quoted numbers, epoch times and timezone-naive timestamps.

    Adds the contract's typed columns, which are normalized for valid rows and null otherwise; ``violations``, an
    array with one ``path:code`` per invalid field or the single entry ``malformed_json``; and ``normalized``, which
    flags valid records that were changed by normalization.
    """
    return messages.transform(_build_message_validator(contract))


def conform_records(records: DataFrame, contract: Contract) -> DataFrame:
    """Validate typed rows against a contract and add ``violations``. A null counts as a missing field.

    Valid rows are normalized. Invalid rows keep their original values so the data owner can diagnose them.
    """
    return records.transform(_build_record_validator(contract))


def add_conformance_flags(
    messages: DataFrame, contracts: Mapping[str, Contract]
) -> DataFrame:
    """Add one boolean column per named contract indicating whether the payload conforms. Payloads are parsed once."""
    wire_fields = dict.fromkeys(
        field
        for contract in contracts.values()
        for field in _strip_constraints(contract.fields)
    )
    parsed = parse_fields(Contract(tuple(wire_fields)), coerce=True)
    flags = {
        name: size(_build_violations(contract, parsed)) == 0
        for name, contract in contracts.items()
    }
    return messages.transform(build_transform(*parsed.steps, flags))


@cache
def _build_message_validator(contract: Contract) -> Transform:
    parsed = parse_fields(Contract(_strip_constraints(contract.fields)), coerce=True)
    values = {
        path: parsed.values[_strip_constraints(path)] for path in contract.paths()
    }
    normalized = {path: _normalize(path[-1], value) for path, value in values.items()}
    is_changed = lit(False)
    for path in contract.paths():
        if normalized[path] is not values[path]:
            is_changed = is_changed | (normalized[path] != values[path])
    is_valid = conforms()
    return build_transform(
        *parsed.steps,
        {"violations": _build_violations(contract, parsed)},
        {
            **{
                name: when(is_valid, value)
                for name, value in typed_columns(contract.fields, normalized).items()
            },
            "violations": col("violations"),
            "normalized": is_valid & is_changed,
        },
    )


@cache
def _build_record_validator(contract: Contract) -> Transform:
    values = {
        _strip_constraints(path): col(".".join(field.column for field in path))
        for path in contract.paths()
    }
    errors = {
        path: when(value.isNull(), "missing_field") for path, value in values.items()
    }
    output_columns = {}
    for field in contract.fields:
        value = col(field.column)
        output_columns[field.column] = when(
            conforms(), _normalize_nested(field, value)
        ).otherwise(value)
    return build_transform(
        {
            "violations": _build_violations(
                contract, ParsedFields((), lit(True), values, errors)
            )
        },
        {**output_columns, "violations": col("violations")},
    )


def _strip_constraints(fields: tuple[Field, ...]) -> tuple[Field, ...]:
    """Keep only what parsing needs, so revisions that differ only in their constraints compare equal."""
    return tuple(field.on_the_wire() for field in fields)


def _build_violations(contract: Contract, parsed: ParsedFields) -> Column:
    violations = []
    for path in contract.paths():
        wire_path = _strip_constraints(path)
        failures = (
            when(~check, code)
            for code, check in _build_constraint_checks(
                path[-1], parsed.values[wire_path]
            ).items()
        )
        code = coalesce(parsed.faults[wire_path], *failures)
        if len(path) > 1:
            # Report a missing or mistyped object once, not again for each nested field.
            code = when(parsed.faults[wire_path[:-1]].isNull(), code)
        violations.append(concat(lit(f"{format_field_path(path)}:"), code))
    return when(parsed.well_formed, array_compact(array(*violations))).otherwise(
        array(lit(MALFORMED))
    )


def _build_constraint_checks(field: Field, value: Column) -> dict[str, Column]:
    """Return the predicates a non-null, well-typed value must satisfy, keyed by violation code in evaluation order."""
    constraints = {}
    if field.kind == "number":
        in_range = (
            is_finite(value)
            if field.greater_than is None
            else is_finite(value) & (value > field.greater_than)
        )
        constraints[
            f"{field.key}_positive" if field.greater_than == 0 else f"{field.key}_range"
        ] = in_range
    if field.kind == "email":
        constraints[f"{field.key}_syntax"] = is_email(value)
    if field.is_text and field.exact_length is not None:
        constraints[f"{field.key}_length"] = length(value) == field.exact_length
    if field.is_text and field.allowed is not None:
        constraints[f"{field.key}_enum"] = (
            upper(value) if field.upper_case else value
        ).isin(list(field.allowed))
    return constraints


def _normalize(field: Field, value: Column) -> Column:
    if field.is_text and field.upper_case:
        return upper(value)
    return lower_email_domain(value) if field.kind == "email" else value


def _normalize_nested(field: Field, value: Column) -> Column:
    normalized = _normalize(field, value)
    for child in field.fields:
        normalized = normalized.withField(
            child.column, _normalize_nested(child, value[child.column])
        )
    return normalized

"""Extract declared fields from JSON payloads. Shared by strict decoding and contract validation."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    octet_length,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from feedloom.contracts.model import Contract, Field, FieldPath
from feedloom.functions import json_text
from feedloom.functions.instants import (
    parse_epoch,
    parse_timestamp,
    parse_timestamp_lenient,
)

MALFORMED = "malformed_json"

# Matches the contents of a JSON string with no escape sequences.
_UNESCAPED_PATTERN = r'[^"\\\x00-\x1f]*+'
# The parser's strictest limit (digits per number). Payloads long enough to hit any parser limit skip the fast path.
_MAX_FAST_PATH_BYTES = 1000

Step = Mapping[str, Column]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ParsedFields:
    """Parsing steps for :func:`build_transform`, and the per-field expressions available after they run.

    Each entry in ``faults`` is an error code: null, ``missing_field``, ``wrong_type`` or ``bad_timestamp``. A
    field's value is only valid when its error code is null.
    """

    steps: tuple[Step, ...]
    well_formed: Column
    values: Mapping[FieldPath, Column]
    faults: Mapping[FieldPath, Column]


@cache
def parse_fields(contract: Contract, *, coerce: bool) -> ParsedFields:
    """Build expressions that extract every ``contract`` field from the ``payload`` column, parsing it at most once.

    With ``coerce``, also accept numeric strings as numbers, and epoch numbers or zoneless strings as timestamps.
    """
    cast_step, values, error_codes = {}, {}, {}
    for i, path in enumerate(contract.paths()):
        json_type = col(f"_type_{i}")
        cast_step[f"_value_{i}"] = _cast_value(
            path[-1], json_type, col(f"_text_{i}"), coerce
        )
        values[path] = col(f"_value_{i}")
        error_codes[path] = _field_error_code(path[-1], json_type, values[path], coerce)
    return ParsedFields(
        (*_build_tokenizer_steps(contract), cast_step),
        col("_well_formed"),
        values,
        error_codes,
    )


def build_transform(*steps: Step) -> Transform:
    """Build a transform that evaluates the steps in order and adds only the last step's columns to its input.

    Predicate pushdown through a plain projection inlines the expressions a filter references, which here would
    reparse each payload once per reference. The output therefore goes through a single-row generator, which blocks
    pushdown of filters on these columns.
    """
    *intermediate_steps, output_step = steps
    generator = inline(array(as_struct(output_step)))

    def apply_steps(df: DataFrame) -> DataFrame:
        passthrough_cols = [name for name in df.columns if name not in output_step]
        for step in intermediate_steps:
            df = df.withColumns(dict(step))
        return df.select(*passthrough_cols, generator)

    return apply_steps


def as_struct(columns: Step) -> Column:
    return struct(*(value.alias(name) for name, value in columns.items()))


def typed_columns(
    fields: Sequence[Field], values: Mapping[FieldPath, Column], parent: FieldPath = ()
) -> Step:
    """Map field values to typed columns, with a struct for each nested object."""
    columns = {}
    for field in fields:
        path = (*parent, field)
        columns[field.column] = (
            as_struct(typed_columns(field.fields, values, path))
            if field.fields
            else values[path]
        )
    return columns


@cache
def _build_tokenizer_steps(contract: Contract) -> tuple[Step, ...]:
    """Build steps that add ``_well_formed`` and, for field i, its JSON type ``_type_i`` and text ``_text_i``.

    Most producers write the declared keys in the declared order, without whitespace or escapes. A regex fast path
    matches these payloads and captures their values at a fraction of the parser's cost. Non-matching and long
    payloads fall back to the JSON parser.
    """
    paths = list(contract.paths())
    fast_path_values = col("_plain")
    parsed_tokens = col("_parsed")
    is_fast_path = fast_path_values.isNotNull()
    tokens = {"_well_formed": is_fast_path | parsed_tokens.isNotNull()}
    for i, path in enumerate(paths):
        tokens[f"_type_{i}"] = when(is_fast_path, _json_type_of(path[-1])).otherwise(
            get(parsed_tokens, i)["type"]
        )
        tokens[f"_text_{i}"] = when(is_fast_path, get(fast_path_values, i)).otherwise(
            get(parsed_tokens, i)["text"]
        )
    return (
        *_build_fast_path_steps(contract),
        *_build_parser_steps(contract, ~is_fast_path),
        tokens,
    )


def _build_fast_path_steps(contract: Contract) -> list[Step]:
    """Build steps that add ``_plain``: each field's text if the payload qualifies for the fast path, else null."""
    # A matching payload is rewritten to its quote-delimited values and closing brace; any other to delimiters only.
    pattern = rf"(?s)\A(?:{_build_fast_path_pattern(contract)}\z(?<=(\}}))|.*+)"
    replacement = '"'.join(f"${i + 1}" for i in range(len(list(contract.paths())) + 1))
    captured = col("_captured")
    within_size_limit = octet_length("payload") <= _MAX_FAST_PATH_BYTES
    return [
        {
            "_captured": when(
                within_size_limit, regexp_replace("payload", pattern, replacement)
            )
        },
        {"_plain": when(captured.endswith("}"), split(captured, '"'))},
    ]


def _build_parser_steps(contract: Contract, needs_parsing: Column) -> list[Step]:
    """Build steps that add ``_parsed``: each field's type and text for well-formed payloads where ``needs_parsing``."""
    payload = col("payload")
    steps = [
        {"_document": when(needs_parsing, json_text.parse_document(payload))},
        {"_members": json_text.top_level_members(col("_document"), payload)},
    ]
    members_by_path = {(): col("_members")}
    values = []
    for i, path in enumerate(contract.paths()):
        values.append(members_by_path[path[:-1]][path[-1].key])
        if path[-1].kind == "object":
            members_by_path[path] = col(f"_members_{i}")
            steps.append({f"_members_{i}": json_text.members(values[-1])})

    # Sharing one lambda across all fields keeps the generated code small enough for the JVM to compile.
    def to_token(value: Column) -> Column:
        return as_struct(
            {"type": json_text.json_type(value), "text": value.try_cast("string")}
        )

    tokens = transform(array(*values).cast("array<variant>"), to_token)
    return [*steps, {"_parsed": when(members_by_path[()].isNotNull(), tokens)}]


def _build_fast_path_pattern(contract: Contract) -> str:
    """Build a regex matching a compact JSON object with no escapes, with one capture group per field.

    The declared keys must appear in order. One extra trailing key is allowed, the usual form of schema evolution.
    """
    member_patterns = []
    keys = [re.escape(json.dumps(key)) for key in contract.keys]
    for key, field in zip(keys, contract.fields):
        if field.kind == "object":
            member_patterns.append(
                f"{key}:(){_build_fast_path_pattern(Contract(field.fields))}"
            )
        elif field.kind == "number":
            member_patterns.append(f"{key}:({json_text.JSON_NUMBER})")
        else:
            member_patterns.append(f'{key}:"({_UNESCAPED_PATTERN})"')
    extra_member_pattern = f'(?:,(?!{"|".join(keys)})"{_UNESCAPED_PATTERN}":(?:"{_UNESCAPED_PATTERN}"|{json_text.JSON_NUMBER}|true|false|null))?'
    # Never match if the contract declares a key twice, as that would accept payloads with duplicate keys.
    duplicate_key_guard = "(?!)" if len(set(keys)) < len(keys) else ""
    return (
        duplicate_key_guard
        + r"\{"
        + ",".join(member_patterns)
        + extra_member_pattern
        + r"\}"
    )


def _json_type_of(field: Field) -> str:
    return field.kind if field.kind in ("number", "object") else "string"


def _cast_value(field: Field, json_type: Column, text: Column, coerce: bool) -> Column:
    if field.kind == "number":
        is_number = json_type == "number"
        if coerce:
            is_number = is_number | text.rlike(rf"\A{json_text.JSON_NUMBER}\z")
        return when(is_number, text.try_cast("double"))
    if field.kind == "timestamp" and coerce:
        return when(json_type == "number", parse_epoch(text)).otherwise(
            parse_timestamp_lenient(text)
        )
    if field.kind == "timestamp":
        return parse_timestamp(text)
    return text


def _field_error_code(
    field: Field, json_type: Column, value: Column, coerce: bool
) -> Column:
    error_code = when(json_type.isNull(), "missing_field")
    if field.kind == "number":
        return error_code.when(value.isNull(), "wrong_type")
    if field.kind == "timestamp":
        allowed_types = ("string", "number") if coerce else ("string",)
        return error_code.when(~json_type.isin(*allowed_types), "wrong_type").when(
            value.isNull(), "bad_timestamp"
        )
    return error_code.when(json_type != _json_type_of(field), "wrong_type")

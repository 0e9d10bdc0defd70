"""The enrichment jobs' own checks, and what happens to the messages that fail them."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, format_string, lit, when

from feedloom.contracts.model import Product, Rule
from feedloom.operators.decode import decode
from feedloom.sources.feeds import ARRIVAL_SCHEMA, TOPIC_ARRIVAL_COLUMNS

ERROR_COLUMNS = ("error_stage", "error_code", "error_field", "error_message")
DEAD_LETTER_SCHEMA = f"feed string, {ARRIVAL_SCHEMA}, payload string, {' string, '.join(ERROR_COLUMNS)} string"


class ErrorPolicy(StrEnum):
    """What a job does with a bad message: stop, or set it aside as a dead letter and go on."""

    FAIL = "fail"
    QUARANTINE = "quarantine"


class InvalidRecordError(RuntimeError):
    """A job under the fail policy met a bad message."""


def validate(records: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``error_code`` and ``error_message`` of each row's first failing rule. A null value fails its rule."""
    code, message = _first_failed_rule(rules)
    return records.withColumns({"error_code": code, "error_message": message})


def decode_and_validate(
    messages: DataFrame,
    product: Product,
    *,
    apply_rules: bool = True,
    keep: Sequence[str] = TOPIC_ARRIVAL_COLUMNS,
) -> DataFrame:
    """Decode a product's messages and, unless told not to, check the decoded ones against its rules.

    Returns the columns in ``keep``, the typed columns and ``ERROR_COLUMNS``; ``error_stage`` is ``decode`` or
    ``rule``. Only bad messages keep their ``payload``, so the result is cheap to store or cache.
    """
    rules = product.rules if apply_rules else ()
    return decode(messages.select(*keep, "payload"), product.contract).withColumns(
        _build_error_columns(rules)
    )


def filter_valid_records(screened: DataFrame) -> DataFrame:
    """The typed rows of the messages that :func:`screen` found no error in."""
    return screened.filter("error_code IS NULL").drop("payload", *ERROR_COLUMNS)


def dead_letters(screened: DataFrame, product: Product) -> DataFrame:
    """The bad messages with their position, untouched payload and error: enough to inspect or replay them."""
    return screened.filter("error_code IS NOT NULL").select(
        lit(product.name).alias("feed"),
        *TOPIC_ARRIVAL_COLUMNS,
        "payload",
        *ERROR_COLUMNS,
    )


def require_valid(screened: DataFrame, product: Product) -> None:
    """Raise :class:`InvalidRecordError` if any message is bad.

    This is an action on purpose. An error expression inside the job's plan would be optimized away whenever the bad
    row cannot reach the output, for example when the other side of a join is empty.
    """
    bad = (
        dead_letters(screened, product)
        .select("error_message", "partition_no", "offset_no")
        .first()
    )
    if bad is not None:
        raise InvalidRecordError(
            f"{product.error_prefix}{bad.error_message} (partition {bad.partition_no}, offset {bad.offset_no})"
        )


@cache
def _first_failed_rule(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    code = message = lit(None).cast("string")
    for rule in reversed(rules):
        value = col(rule.column)
        holds = rule.holds(value)
        code = when(holds, code).otherwise(rule.code)
        message = when(holds, message).otherwise(
            format_string(rule.message, value.cast("string"))
        )
    return code, message


@cache
def _build_error_columns(rules: tuple[Rule, ...]) -> dict[str, Column]:
    rule_code, rule_message = _first_failed_rule(rules)
    undecodable = col("error_code").isNotNull()
    return {
        "payload": when(undecodable | rule_code.isNotNull(), col("payload")),
        "error_stage": when(undecodable, "decode").when(rule_code.isNotNull(), "rule"),
        "error_code": coalesce("error_code", rule_code),
        "error_message": when(
            undecodable, concat_ws(": ", "error_code", "error_field")
        ).otherwise(rule_message),
    }

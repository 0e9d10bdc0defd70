"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The same detectors run on the original text and, if it differs, the text normalized by :mod:`feedloom.llm.deobfuscation`.
All detectors run in linear time, and no shuffle is required.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from feedloom.llm.deobfuscation import normalize
from feedloom.llm.expressions import (
    replace_spans,
    sanitize_text,
    unique_column_name,
    with_column_evaluated_once,
    with_text,
)
from feedloom.llm.workers import apply_in_chunks, as_list

Spans = Iterator[tuple[int, int]]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]")

_SPAN = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("disguised", pa.bool_()),
    ]
)


def find_pii(text: Column | str) -> Column:
    """Return all PII spans in a text as structs of ``kind``, ``start``, ``end`` and ``disguised``.

    Offsets refer to the original text. A span is ``disguised`` if it is detected only after normalizing homoglyphs,
    invisible characters, spelled-out digits and forms such as ``[at]`` and ``dot``. Spans are ordered as in
    ``KINDS`` and then by offset, and may overlap. Null or empty text yields an empty array.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(value) for value in as_list(texts)], pa.list_(_SPAN)
        )

    return apply_in_chunks(
        detect_batch,
        sanitize_text(text),
        "array<struct<kind: string, start: int, end: int, disguised: boolean>>",
    )


def redact_pii(docs: DataFrame, marker: str = "[PII]") -> DataFrame:
    """Replace every PII span in ``text`` with ``marker`` and update ``n_chars``, preserving all rows and columns.

    Overlapping spans are merged into one marker. Null texts and texts without PII are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    with_spans = with_column_evaluated_once(docs, spans_col, find_pii("text"))
    return with_text(
        with_spans, replace_spans(sanitize_text("text"), with_spans[spans_col], marker)
    ).drop(spans_col)


def find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single string, as described in :func:`find_pii`."""
    normalized = normalize(text)
    findings = []
    for kind, detect in _DETECTORS.items():
        raw_spans = set(detect(text))
        normalized_spans = detect(normalized.text) if normalized.text != text else ()
        spans = raw_spans.union(
            normalized.source_span(*span) for span in normalized_spans
        )
        findings += [(kind, *span, span not in raw_spans) for span in sorted(spans)]
    return findings


def _find_emails(text: str) -> Spans:
    """Find emails by scanning back from each ``@``; a forward search for local parts is quadratic on long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else start


def _find_ip_addresses(text: str) -> Spans:
    def is_valid_octet(octet: str) -> bool:
        return not octet[:-3].strip("0") and int(octet[-3:]) <= 255

    return (
        match.span()
        for match in _DOTTED_QUAD.finditer(text)
        if all(map(is_valid_octet, match[0].split(".")))
    )


def _find_card_numbers(text: str) -> Spans:
    def is_valid_card(digits: str) -> bool:
        luhn_terms = (
            int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
        )
        return (
            16 <= len(digits) <= 19
            and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
        )

    return (
        match.span()
        for match in _GROUPED_DIGITS.finditer(text)
        if is_valid_card(_NOT_DIGITS.sub("", match[0]))
    )


def _find_phone_numbers(text: str) -> Spans:
    matches = _INTERNATIONAL_NUMBER.finditer(text)
    return (
        match.span()
        for match in matches
        if 8 <= len(_NOT_DIGITS.sub("", match[0])) <= 15
    )


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
KINDS = tuple(_DETECTORS)

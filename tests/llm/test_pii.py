"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.pii import redact_pii, find_pii_spans
from tests.llm.corpus import make_documents, prose, make_edge_case_documents
from tests.support import collect_sorted


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
)
FRAGMENTS = (*"@.+- (é", "a.b", "a@b", "1.", "0255.", "256", "4111 ", "1111", "0" * 8)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=12))
def test_unobfuscated_spans_match_reference_regex_search(parts):
    text = "".join(parts)
    matches = (
        (kind, m)
        for kind, pattern, is_valid in PII_PATTERNS
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    )
    assert [span[:3] for span in find_pii_spans(text) if not span[3]] == [
        (kind, *match.span()) for kind, match in matches
    ]


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "mira [at] shop [dot] example"),
        ("email", "mira AT shop DOT example"),
        ("email", "m\u200bir\N{CYRILLIC SMALL LETTER A}＠shop．example"),
        ("ip", "one nine two dot 0 dot 2 dot seven"),
        ("phone", "plus one five five five 010 zero one nine nine"),
        ("card", "four 111 １１１１ 1111 111\u00ad1"),
    ],
)
def test_obfuscated_span_matches_original_offsets(kind, disguise):
    prefix = "🌿\u200b two (dot) ways: "
    assert find_pii_spans(f"{prefix}{disguise}, bye") == [
        (kind, len(prefix), len(prefix + disguise), True)
    ]


def test_prose_has_no_false_positives():
    assert (
        find_pii_spans(
            f"{prose(0)} We met at noon. Someone weighed nine at shop.example, on the dot today."
        )
        == []
    )


def test_redaction_changes_only_pii_spans(spark):
    docs = make_documents(spark, ["🌿 mira(at)shop.example or +1 555 010 0199."])
    assert collect_sorted(redact_pii(docs), "text", "n_chars") == [
        ("🌿 [PII] or [PII].", 17)
    ]
    assert (
        collect_sorted(redact_pii(make_edge_case_documents(spark)))
        == collect_sorted(make_edge_case_documents(spark))
        and redact_pii(docs.limit(0)).count() == 0
    )

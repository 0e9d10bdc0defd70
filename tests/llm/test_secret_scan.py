"""All credentials in this module are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2

import pytest
from pyspark.sql.functions import col, size

from feedloom.llm import queries
from feedloom.llm.secret_scan import (
    BASE64,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, evaluate_on_texts
from tests.support import get_executed_plan, collect_sorted

RANDOM_KEY = "q7Zp0Lx9Vb2Nw5Rk8Tj3Hs6Dm1Fg4Cy"
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def test_secret_spans_match_reference_regex_search(spark):
    rng = random.Random(0)
    parts = (
        "Token",
        "api_key",
        "ſecret",
        "=",
        ' : "',
        " ",
        "🌿",
        "\n",
        "AKIA",
        "Q7Z2M4X",
        "0a1b2c3d",
        "deadbeef",
        "x.",
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "0123456789abcdef " * 300,
        *("".join(rng.choices(parts, k=80)) for _ in range(150)),
    ]
    for text, spans in zip(
        texts, evaluate_on_texts(spark, texts, find_secrets("text"))
    ):
        expected = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        actual = [tuple(span.values()) for span in spans if span["kind"] != "entropy"]
        assert actual == [(kind, start, end) for start, _, kind, end in expected]


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(count / 20 * log2(count / 20) for count in Counter(window).values())

    rng = random.Random(1)
    texts = [
        "".join(rng.choices(BASE64.alphabet[: rng.randint(1, 66)], k=n))
        for n in range(19, 90)
    ]
    expected = [
        max((entropy(text[i : i + 20]) for i in range(len(text) - 19)), default=None)
        for text in texts
    ]
    assert evaluate_on_texts(
        spark, texts, max_window_entropy(col("text"), BASE64)
    ) == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_substring_unless_allow_listed(spark):
    benign_texts = [
        "3f2b8c1e-9a47-4d05-b6e3-71c0d8a5f294",
        "QuickBrownFoxJumpsOverLazyDog",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    spans = evaluate_on_texts(
        spark, [f"🌿 {'A' * 200}{RANDOM_KEY}.", *benign_texts], find_secrets("text")
    )
    assert spans == [[{"kind": "entropy", "start": 2, "end": 233}], [], [], []]
    assert evaluate_on_texts(
        spark, benign_texts[2:], size(find_secrets("text", allow_list=()))
    ) == [1]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = make_documents(
        spark, [f"\ufeff🌿 token={RANDOM_KEY} é {RANDOM_KEY}", "plain", None]
    )
    redacted = collect_sorted(redact_secrets(docs), "doc_id", "text", "n_chars")
    assert redacted == [
        (0, "\ufeff🌿 [SECRET] é [SECRET]", 22),
        (1, "plain", 5),
        (2, None, None),
    ]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, data_root):
    plan = get_executed_plan(queries.secret_findings(spark, str(data_root / "sf0.001")))
    assert not re.search("Python|Arrow|Exchange", plan)

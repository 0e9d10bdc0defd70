"""Tests for document quality assessment. All low-quality texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from feedloom.llm import quantile_sketch
from feedloom.llm.quality import assess_quality, compute_text_stats
from feedloom.operators.frames import union_all
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, evaluate_on_texts
from tests.support import get_executed_plan, collect_sorted


def reference_counts(text: str) -> dict[str, int]:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_doubled_words": sum(
            first == second for first, second in zip(words, words[1:])
        ),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(5)
            }
        ),
    }


def test_text_stats_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = ("a ", "b ", "a\n", "🌿#\t", "\n", "\r\n")
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5000,
        *("".join(rng.choices(parts, k=n)) for n in range(120)),
    ]
    assert evaluate_on_texts(spark, texts, compute_text_stats("text")) == [
        reference_counts(text or "") for text in texts
    ]


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = spark.range(1000).selectExpr(
        "'k' AS key", "id", "CAST(id * id AS double) AS x"
    )
    sketches = union_all(
        quantile_sketch.build_sketch(values.filter(f"id % 3 = {n}"), ["key"], "x")
        for n in range(3)
    )
    (actual,) = collect_sorted(
        quantile_sketch.estimate_quantiles(
            sketches, ["key"], {"least": 0.001, "median": 0.5, "most": 1.0}
        )
    )
    assert actual[1:] == pytest.approx(
        (1000, 0, 499**2, 999**2), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_quality_thresholds_depend_on_source(spark):
    def make_symbol_heavy_text(seed: int) -> str:
        return prose(seed).replace(" ", "$ ")

    doubled_words_text = " ".join(f"{word} {word}" for word in prose(0).split())
    docs = [
        make_documents(spark, [make_symbol_heavy_text(0)], source="forum"),
        make_documents(
            spark,
            [make_symbol_heavy_text(0), doubled_words_text, "too short", prose(0) * 2],
            first=1,
        ),
        make_documents(
            spark,
            [make_symbol_heavy_text(0), prose(0)],
            lang=None,
            source=None,
            first=5,
        ),
        make_documents(
            spark, map(make_symbol_heavy_text, range(1, 60)), source="forum", first=1000
        ),
        make_documents(spark, map(prose, range(300)), first=2000),
        make_documents(spark, [make_symbol_heavy_text(0)] * 400, first=-400),
    ]
    assessed = assess_quality(union_all(docs)).selectExpr(
        "doc_id", "quality.kept", "quality.failed_rules"
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(assessed)
    )
    results = {row.doc_id: (row.kept, row.failed_rules) for row in assessed.collect()}
    passed = (True, [])
    failed_symbols = (False, ["symbols"])
    failed_base = (False, [])
    assert [results[n] for n in range(7)] == [
        passed,
        failed_symbols,
        (False, ["doubled_words"]),
        failed_base,
        failed_base,
        failed_symbols,
        passed,
    ]
    assert all(result == passed for doc_id, result in results.items() if doc_id >= 1000)

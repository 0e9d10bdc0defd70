from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import concat_ws, lit

from feedloom.llm.fingerprints import (
    LANES,
    apply_edit,
    aggregate_fingerprints,
    compare_versions,
    fingerprint,
    from_hex,
    estimate_similarity,
    to_hex,
)
from feedloom.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    evaluate_on_texts,
)
from tests.support import collect_sorted


def test_fingerprint_ignores_order_but_not_multiplicity(spark):
    hashes = evaluate_on_texts(
        spark, ["a\nb", "b\n\na\n", "a\na\nb", "ab", None, ""], fingerprint("text")
    )
    assert (
        hashes[0] == hashes[1]
        and len(set(map(tuple, hashes))) == 4
        and hashes[4] == hashes[5] == [0] * LANES
    )


def test_incremental_update_after_hex_round_trip_matches_full_recompute(spark):
    before, after = (
        concat_ws("\n", lit(prefix), "text")
        for prefix in ("old\nold\nkept", "kept\nold\nnew")
    )
    updated = apply_edit(from_hex(to_hex(fingerprint(before))), lit("old"), lit("new"))
    assert evaluate_on_texts(spark, EDGE_CASE_TEXTS, updated) == evaluate_on_texts(
        spark, EDGE_CASE_TEXTS, fingerprint(after)
    )


def test_revised_fingerprint_matches_full_recompute_for_any_edit_position(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "a\na",
        "a\na\na",
        "a\nb\na",
        "a\nb\nc",
        "a\nx\nc",
        "b\nc",
        "c\n\nb\na",
    ]
    pairs = create_local_df(
        spark, "text string, later string", list(product(texts, texts))
    )
    compared = compare_versions(pairs, {"new": "later"}, unrelated={"fresh": "later"})
    similarity_is_one_iff_equal = "(near_new = 1) = (fingerprint = fresh_fingerprint)"
    checks = collect_sorted(
        compared, "new_fingerprint = fresh_fingerprint", similarity_is_one_iff_equal
    )
    assert checks == [(True, True)] * len(texts) ** 2


def test_compare_versions_preserves_edge_case_rows_and_extra_columns(spark):
    docs = make_edge_case_documents(spark)
    compared = compare_versions(docs, {"same": "text"})
    assert compared.columns == [*docs.columns, "same_fingerprint", "near_same"]
    assert (
        collect_sorted(compared, "near_same", "size(fingerprint)", "score")
        == [(1.0, LANES, "mine")] * docs.count()
    )
    assert compare_versions(docs.limit(0), {"same": "text"}).count() == 0


def test_lanes_wrap_on_overflow(spark):
    max_fingerprint = lit([2**31 - 1] * LANES)
    restored = apply_edit(apply_edit(max_fingerprint, lit(""), "text"), "text", lit(""))
    assert evaluate_on_texts(spark, ["a"], restored == max_fingerprint) == [True]


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    texts = ["\n".join(map(str, range(start, start + 40))) for start in (0, 10, 20, 40)]
    scores = evaluate_on_texts(
        spark,
        [*texts, None],
        estimate_similarity(fingerprint("text"), fingerprint(lit(texts[0]))),
    )
    assert scores[0] == 1 and scores == pytest.approx(
        [1, 0.75, 0.5, 0, 0], abs=2.5 * LANES**-0.5
    )
    assert evaluate_on_texts(
        spark, [None], estimate_similarity(fingerprint("text"), fingerprint(lit("")))
    ) == [1]


def test_aggregate_fingerprint_ignores_document_boundaries(spark):
    docs = make_documents(spark, ["a\nb", "c", None], source=None).union(
        make_documents(spark, ["c\na", "b"])
    )
    assert (
        collect_sorted(aggregate_fingerprints(docs, "source"), "fingerprint")
        == [tuple(evaluate_on_texts(spark, ["a\nb\nc"], fingerprint("text")))] * 2
    )
    assert aggregate_fingerprints(docs.limit(0)).count() == 0

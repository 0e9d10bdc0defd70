"""Compare sketches, samples and clusters with exact results. Malformed payloads and email addresses are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor
from pathlib import Path

import pytest

from feedloom.contracts import TIERS
from feedloom.operators.membership import build_bloom_filter, filter_definitely_absent
from feedloom.plans.catalog import PLANS, prepend_ctes
from feedloom.reports.customers import identity_clusters
from feedloom.reports.quality import sample_dead_letters
from feedloom.reports.topics import find_hot_keys
from feedloom.session import session_settings
from feedloom.storage.tables import SnapshotTable
from tests.feeds import customer, make_df
from tests.support import collect_sorted, run_sql


@pytest.fixture(params=["stored", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.01" if request.param == "stored" else awkward_dir)


def run_reference_query(data_dir, sql) -> list[tuple]:
    return [
        tuple(row.values()) for row in run_sql(data_dir, prepend_ctes(sql)).to_pylist()
    ]


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    ids = defaultdict(list)
    for day, tier, key in run_reference_query(
        data_dir,
        "SELECT arrived_at::DATE, customer_tier, customer_id FROM enriched_records",
    ):
        if tier in TIERS and key is not None:
            ids[day, tier].append(key)
    estimates = collect_sorted(PLANS["approx_active_customers"](spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*group, len(keys)) for group, keys in ids.items()
    )
    for day, tier, _, daily, weekly in estimates:
        for estimate, window_days in ((daily, 1), (weekly, 7)):
            exact_count = len(
                {
                    key
                    for days_ago in range(window_days)
                    for key in ids.get((day - timedelta(days_ago), tier), [])
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_lag_quantiles_are_within_rank_error(spark, data_dir):
    columns = "epoch_us(created_at), epoch_us(enriched_at), epoch_us(arrived_at)"
    timestamps = run_reference_query(
        data_dir, f"SELECT {columns} FROM enriched_records"
    )
    stages = {"enrich": (0, 1), "deliver": (1, 2), "total": (0, 2)}
    estimates = collect_sorted(PLANS["approx_lag_quantiles"](spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (stage, rank) for stage in sorted(stages) for rank in (500, 900, 990, 999)
    ]
    for stage, per_mille, count, lag in estimates:
        start, end = stages[stage]
        lags = sorted(
            row[end] - row[start]
            for row in timestamps
            if None not in (row[start], row[end])
        )
        low = floor((per_mille - 0.5) * count / 1000)
        high = ceil((per_mille + 0.5) * count / 1000)
        assert (
            count == len(lags)
            and lags[max(low, 1) - 1] <= lag <= lags[min(high, count) - 1]
        )


def assert_within_hot_key_bounds(report, counts: Counter) -> None:
    total = counts.total()
    reported = {key: metrics for key, *metrics in collect_sorted(report)}
    assert {
        key for key, count in counts.items() if count >= 0.005 * total
    } <= reported.keys()
    for key, (estimate, share, total_count) in reported.items():
        assert (
            counts[key] >= 0.004 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )
        assert (share, total_count) == (estimate / total, total)


def test_order_topic_hot_keys_are_within_error_bounds(spark, data_dir):
    keys = run_reference_query(
        data_dir, "SELECT msg_key FROM order_topic WHERE msg_key IS NOT NULL"
    )
    assert_within_hot_key_bounds(
        PLANS["hot_customer_keys"](spark, data_dir), Counter(key for (key,) in keys)
    )


def test_hot_key_thresholds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 200 = 0 THEN 'thinly spread' WHEN id < 2011 THEN '' WHEN id >= 398400 THEN 'too few'
             ELSE CAST(id AS string) END AS msg_key"""
    messages = spark.range(400_000, numPartitions=7).selectExpr(key_expr)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_within_hot_key_bounds(
            find_hot_keys(messages), Counter(key for (key,) in collect_sorted(messages))
        )
        assert (
            collect_sorted(find_hot_keys(messages.filter("msg_key = 'absent'"))) == []
        )


def test_unknown_customer_screen_flags_only_unknown_customers(spark, data_dir):
    unknown = run_reference_query(
        data_dir,
        """SELECT customer_id, count(DISTINCT record_no), min(arrived_at)
           FROM order_log ANTI JOIN customer_log USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY ALL""",
    )
    flagged = collect_sorted(PLANS["unknown_customer_screen"](spark, data_dir))
    assert set(flagged) <= set(unknown) and len(unknown) - len(flagged) <= max(
        2, 0.02 * len(unknown)
    )


@pytest.mark.parametrize("known", [0, 1, 300, 1_700, 50_000])
def test_stored_bloom_filter_uses_at_most_four_bytes_per_key(spark, folder, known):
    ids = spark.range(known + 10_000).selectExpr("id", "concat('c-', id) AS key")
    table = SnapshotTable(folder)
    table.replace(build_bloom_filter(ids.filter(f"id < {known}"), "key"))
    assert (
        sum(
            file.stat().st_size for file in Path(table.current().path).glob("*.parquet")
        )
        <= 4 * known + 4096
    )
    absent = collect_sorted(filter_definitely_absent(ids, "key", table.read()), "id")
    assert absent[0][0] >= known and len(absent) >= 9_980


def test_samples_up_to_twenty_dead_letters_per_error_code(spark, data_dir):
    columns = "error_code, partition_no, offset_no, payload"
    dead_letters = run_reference_query(
        data_dir, f"SELECT {columns} FROM quarantine WHERE outcome = 'dead'"
    )
    counts_by_error = Counter(row[0] for row in dead_letters)
    sample = collect_sorted(PLANS["dead_letter_sample"](spark, data_dir))
    assert [row[:3] for row in sample] == [
        (code, n + 1, size)
        for code, size in sorted(counts_by_error.items())
        for n in range(min(20, size))
    ]
    sampled_records = {(row[0], *row[3:]) for row in sample}
    assert len(sampled_records) == len(sample) and sampled_records <= set(dead_letters)


def test_dead_letter_sample_is_uniform_and_deterministic_per_seed(spark):
    dead_letters = spark.range(40_000).selectExpr(
        "string(id DIV 200) AS error_code",
        "id % 2 AS partition_no",
        "id AS offset_no",
        "'x' AS payload",
    )
    sample = collect_sorted(sample_dead_letters(dead_letters), "offset_no")
    assert sample == collect_sorted(
        sample_dead_letters(dead_letters.repartition(5)), "offset_no"
    )
    assert sample != collect_sorted(
        sample_dead_letters(dead_letters, seed=1), "offset_no"
    )
    counts_by_quartile_and_partition = Counter(
        (offset % 200 // 50, offset % 2) for (offset,) in sample
    )
    assert len(counts_by_quartile_and_partition) == 8
    assert all(
        420 <= count <= 580 for count in counts_by_quartile_and_partition.values()
    )


def brute_force_clusters(customer_emails: list[tuple]) -> list[tuple]:
    customers_by_email = defaultdict(set)
    clusters = {key: {key} for key, _ in customer_emails if key is not None}
    for key, email in customer_emails:
        normalized_email = (email or "").strip(" ").encode().lower()
        if (
            key is not None
            and normalized_email.count(b"@") == 1
            and all(normalized_email.split(b"@"))
        ):
            customers_by_email[normalized_email].add(key)
    for keys in customers_by_email.values():
        if len(keys) <= 10:
            merged = set().union(*(clusters[key] for key in keys))
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (key, min(members), len(members)) for key, members in clusters.items()
    )


def test_identity_clusters_match_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        run_reference_query(data_dir, "SELECT customer_id, email FROM customer_log")
    )
    assert (
        collect_sorted(PLANS["customer_identity_clusters"](spark, data_dir)) == expected
    )


def test_identity_clusters_link_transitively_and_ignore_placeholder_emails(spark):
    chain = [
        (f"chain-{n:03}", f" {n + step}@X.example")
        for n in range(100)
        for step in (0, 1)
    ]
    shared = [
        (f"of-{size}-{n}", f"shared{size}@x.example")
        for size in (10, 11)
        for n in range(size)
    ]
    edge_cases = [
        (key, email)
        for key in ("", "ｃ", None)
        for email in ("a@", "a@b@c", "none", None, f"É{key}@x")
    ]
    customer_emails = random.Random(0).sample(
        chain + shared + edge_cases, len(chain + shared + edge_cases)
    )
    customer_log = make_df(
        spark,
        "customer_log",
        [
            customer(n, key, None, email=email)
            for n, (key, email) in enumerate(customer_emails)
        ],
    )
    clusters = collect_sorted(identity_clusters(customer_log))
    assert clusters == brute_force_clusters(customer_emails) and {
        size for *_, size in clusters
    } == {1, 10, 100}

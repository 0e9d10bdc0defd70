"""Boundary-case tests for reports, using small inputs and hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from feedloom.contracts import ORDER, ORDERS
from feedloom.reports import (
    join_audit,
    orders,
    profiles,
    revenue,
    service_levels,
    topics,
)
from tests.feeds import (
    at,
    customer,
    customer_json,
    enriched,
    make_df,
    message,
    order,
    order_json,
    make_messages_df,
)
from tests.support import collect_sorted

DAY = date(2025, 4, 1)


@pytest.fixture
def customers(spark):
    """One customer who is BRONZE from second 10, GOLD from second 20, and without a tier from second 30 on."""
    versions = [
        customer(10, "c-1", "BRONZE"),
        customer(20, "c-1", "GOLD", created_at=at(seconds=1)),
    ]
    return make_df(
        spark, "customer_log", [*versions, *versions, customer(30, "c-1", None)]
    )


def make_duplicated_df(spark, table_name, rows):
    return make_df(spark, table_name, rows * 2)


def test_join_audit_reports_unmatched_orders_near_misses_and_drift(spark, customers):
    log_df = make_duplicated_df(
        spark,
        "order_log",
        [order(1, None), order(2, " C-1"), order(9), order(10), order(30)],
    )
    assert collect_sorted(
        join_audit.unmatched_orders(log_df, customers),
        "record_no",
        "reason",
        "wait_us",
        "first_tier",
    ) == [
        (1, "no_id", None, None),
        (2, "unknown", None, None),
        (9, "early", 1_000_000, "BRONZE"),
    ]
    assert collect_sorted(join_audit.near_miss_customer_ids(log_df, customers)) == [
        (" C-1", 1, "c-1", 1)
    ]
    assert collect_sorted(join_audit.snapshot_asof_drift(log_df, customers)) == [
        ("both", None, None, 1, 1),
        ("both", "BRONZE", None, 1, 1),
        ("neither", None, None, 2, 1),
        ("snapshot_only", None, None, 1, 1),
    ]


def test_customer_lag_affects_join_only_when_it_exceeds_record_age(spark, customers):
    log_df = make_duplicated_df(spark, "order_log", [order(9), order(15), order(25)])
    assert collect_sorted(
        join_audit.customer_lag_impact(log_df, customers, (5, 6))
    ) == [(5, 2, 0, 0, 2), (6, 2, 1, 1, 0)]


def test_tier_correction_requires_different_known_tier_at_creation(spark, customers):
    log_df = make_duplicated_df(
        spark,
        "order_log",
        [
            order(21 + n, created_at=at(seconds=second))
            for n, second in enumerate((9, 10, 20))
        ],
    )
    assert collect_sorted(
        join_audit.late_order_tier_corrections(log_df, customers)
    ) == [(22, "o-22", "c-1", "BRONZE", "GOLD", 12_000_000)]


def test_audits_flag_incorrect_published_tiers_and_stale_overwrites(spark, customers):
    published_tiers = {9: "BRONZE", 19: "GOLD", 20: "BRONZE", 21: "GOLD", 30: None}
    log_df = make_duplicated_df(
        spark,
        "enriched_log",
        [enriched(order(second), tier) for second, tier in published_tiers.items()],
    )
    findings = collect_sorted(
        join_audit.published_tier_audit(log_df, customers),
        "record_no",
        "expected_tier",
        "finding",
    )
    assert findings == [
        (9, None, "no_customer"),
        (19, "BRONZE", "never_held"),
        (20, "GOLD", "stale"),
    ]
    stale_overwrites = collect_sorted(join_audit.stale_customer_overwrites(customers))
    assert stale_overwrites == [
        ("c-1", 30, None, at(), 20, "GOLD", at(seconds=1), True)
    ]


def test_order_accounting_assigns_one_outcome_per_message(spark):
    payloads = [
        "{",
        order_json(amount=0),
        order_json(),
        order_json(),
        order_json(),
        order_json(customerId="x"),
    ]
    customers_df = make_df(spark, "customer_topic", [message(3, customer_json())])
    assert collect_sorted(
        join_audit.order_accounting_daily(
            make_messages_df(spark, payloads), customers_df
        )
    ) == [(DAY, 6, 1, 1, 2, 1, 1)]


def test_duplicates_are_classified_as_copy_resend_or_conflict(spark):
    rows = [
        order(1),
        order(1),
        order(2),
        order(3, order_id="o-2"),
        order(4),
        order(5, order_id="o-4", amount=None),
    ]
    report_df = orders.find_duplicate_orders(
        make_df(spark, "order_log", [*rows, order(6)])
    )
    assert collect_sorted(
        report_df, "order_id", "record_count", "variant_count", "repeat_kind"
    ) == [
        ("o-1", 1, 1, "copy"),
        ("o-2", 2, 1, "resend"),
        ("o-4", 2, 2, "conflict"),
    ]


def test_out_of_order_status_counts_as_backward_transition(spark):
    events = [("PAID", 5), ("paid", 6), ("CREATED", 4), ("CREATED", 4)]
    rows = [
        order(n, order_id="o", status=status, created_at=at(seconds=second))
        for n, (status, second) in enumerate(events)
    ]
    assert collect_sorted(
        orders.count_status_transitions(make_duplicated_df(spark, "order_log", rows))
    ) == [
        (None, "PAID", 1, 1, 0),
        ("CREATED", "CREATED", 1, 1, 0),
        ("PAID", "CREATED", 1, 1, 1),
    ]


def test_exactly_twenty_times_median_is_not_an_outlier(spark):
    rows = [
        order(n, amount=amount, currency="usd")
        for n, amount in enumerate([1.0, 2.0, 40.0, 41.0])
    ]
    report_df = orders.find_amount_outliers(
        make_df(spark, "order_log", rows + rows[3:] * 9)
    )
    assert collect_sorted(
        report_df, "currency", "amount", "median_amount", "times_median"
    ) == [("USD", 41.0, 2.0, 20.5)]


def test_lag_equal_to_limit_breaches_sla(spark):
    lag_ms_by_hour = {0: 199, 1: 200, 2: 1000, 4: 200, 24: 200, 48: 199}
    rows = [
        order(h, arrived_at=at(hours=h), created_at=at(hours=h, milliseconds=-lag))
        for h, lag in lag_ms_by_hour.items()
    ]
    logs = {"orders": make_duplicated_df(spark, "order_log", rows)}
    limits_df = make_df(
        spark,
        "product_registry",
        [{"product": "orders", "p99_limit_ms": 200, "freshness_limit_ms": 1000}],
    )
    daily_df = service_levels.sla_report_daily(logs, limits_df)
    assert collect_sorted(
        daily_df, "day(arrival_day)", "record_count", "p50_us", "p99_met", "stale_count"
    ) == [
        (1, 4, 200_000, False, 1),
        (2, 1, 200_000, False, 0),
        (3, 1, 199_000, True, 0),
    ]
    episodes = collect_sorted(
        service_levels.breach_episodes(logs), "started_at", "ended_at", "slow_count"
    )
    assert episodes == [
        (at(hours=start), at(hours=end), end - start)
        for start, end in ((1, 3), (4, 5), (24, 25))
    ]


def test_revenue_uses_latest_payment_and_distinguishes_null_tier_from_subtotal(spark):
    payments = [
        ("a", 99.0, "GOLD"),
        ("a", 10.0, "GOLD"),
        ("b", 5.0, None),
        ("c", 0.0, "GOLD"),
    ]
    rows = [
        enriched(order(n, order_id=key, amount=amount, status="PAID"), tier)
        for n, (key, amount, tier) in enumerate(payments)
    ]
    assert collect_sorted(
        revenue.revenue_by_tier(make_duplicated_df(spark, "enriched_log", rows)).drop(
            "currency"
        )
    ) == [
        ("day", DAY, None, 2, 15.0, 7.5),
        ("day_tier", DAY, None, 1, 5.0, 5.0),
        ("day_tier", DAY, "GOLD", 1, 10.0, 10.0),
        ("tier", None, None, 1, 5.0, 5.0),
        ("tier", None, "GOLD", 1, 10.0, 10.0),
        ("total", None, None, 2, 15.0, 7.5),
    ]


def test_funnel_groups_by_tier_at_creation(spark):
    events = [
        ("a", "CREATED", None),
        ("b", "CREATED", None),
        ("a", "DELIVERED", "GOLD"),
        ("c", "PAID", "GOLD"),
    ]
    rows = [
        enriched(order(n, order_id=key, status=status, created_at=at(seconds=n)), tier)
        for n, (key, status, tier) in enumerate(events)
    ]
    assert collect_sorted(
        revenue.order_funnel_by_tier(make_duplicated_df(spark, "enriched_log", rows))
    ) == [(None, 2, 0, 0, 1, 0, 2e6)]


def test_profiles_count_keys_types_and_anomalous_values(spark):
    drift_df = profiles.schema_drift_census(
        make_messages_df(spark, ['{"amount":1}', '{"amount":2,"x":null}', "{"]), ORDER
    )
    assert collect_sorted(drift_df) == [
        ("amount", "number", 2, at(), at(seconds=1), True),
        ("x", "null", 1, at(seconds=1), at(seconds=1), False),
    ]
    log_df = make_df(
        spark,
        "order_log",
        [order(0, key) for key in (None, None, None, "", "b", "b", "a ", "a ")],
    )
    assert collect_sorted(profiles.field_profile(log_df, ["customer_id"])) == [
        ("customer_id", 8, 3, 1, 2, 3, 2, "a ", 2)
    ]


def test_wrong_message_key_splits_customer_across_partitions(spark):
    rows = [
        message(n, order_json(), msg_key=key, partition_no=n // 2)
        for n, key in enumerate(["c-1", None, "x"])
    ]
    audit_df = topics.key_audit(
        {ORDERS: make_df(spark, "order_topic", [*rows, message(9, "{")])}
    )
    assert collect_sorted(audit_df) == [("orders", 3, 1, 1, 1, 1)]

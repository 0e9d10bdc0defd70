"""Test streaming jobs with arbitrary batch boundaries, restarts and failures. Malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from feedloom.contracts import ENRICHED, ORDER, ORDERS
from feedloom.operators.enrich import flatten_enriched
from feedloom.operators.frames import union_all
from feedloom.operators.validate import ErrorPolicy, InvalidRecordError
from feedloom.plans.catalog import load_reference_sql
from feedloom.session import SHUFFLE_PARTITIONS, session_settings
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.sources.replay import Replay
from feedloom.storage.tables import AppendTable
from feedloom.streaming import enrich_logs, landing, windows
from feedloom.streaming.customer_state import customer_table
from feedloom.streaming.dedupe import start_dedupe
from feedloom.streaming.enrich_topics import (
    EnrichedTopicSink,
    EnrichmentSinks,
    start_enrichment,
)
from feedloom.streaming.runner import STATE_DEFAULTS, StreamSettings, drain
from feedloom.streaming.tier_changes import start_tier_changes
from feedloom.streaming.timeouts import start_unpaid_alerts
from tests.feeds import (
    at,
    make_edge_case_tables,
    customer,
    customer_json,
    enriched,
    make_df,
    message,
    order,
    order_json,
)
from tests.streams import StagedInput, FlakySink, state_rows
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted

EDGE_CASE_TABLES = make_edge_case_tables()


def stage_edge_case_tables(folder, *tables) -> StagedInput:
    return StagedInput(folder, **{name: EDGE_CASE_TABLES[name] for name in tables})


def run_with_a_crash(stage: StagedInput, sink: FlakySink, start) -> None:
    """Run four batches, failing the sink once in the second. Splitting by row count separates tied timestamps."""
    batch_size = len(stage.pending) // 4
    stage.run(start, batch_size)
    sink.down = True
    with pytest.raises(StreamingQueryException, match="the sink is down"):
        stage.run(start, batch_size)
    sink.down = False
    stage.run(start, batch_size)
    stage.run(start)


def test_enrichment_handles_batch_splits_hot_keys_and_sink_failure(
    spark, folder, awkward_dir, tiny_pieces
):
    stage = stage_edge_case_tables(folder, "customer_topic", "order_topic")
    output = stage.table("enriched")
    rejected = stage.table("dead")
    unmatched = stage.table("unmatched")
    sink = FlakySink(output)
    start = partial(
        start_enrichment,
        stage["order_topic"],
        stage["customer_topic"],
        EnrichmentSinks(sink, rejected, unmatched),
        stage.settings,
        on_error=ErrorPolicy.QUARANTINE,
        history=make_df(spark, "customer_log", EDGE_CASE_TABLES["customer_log"]),
    )
    run_with_a_crash(stage, sink, start)
    assert_matches_sql(
        flatten_enriched(output.read()),
        awkward_dir,
        load_reference_sql("enrich_stream_warm_start"),
    )
    processed_df = union_all(
        [output.read(), unmatched.read(), rejected.read().filter("feed = 'orders'")]
    )
    assert collect_sorted(processed_df, "offset_no") == sorted(
        (row["offset_no"],) for row in EDGE_CASE_TABLES["order_topic"]
    )


def test_buffered_enrichment_handles_batch_splits_and_sink_failure(folder, awkward_dir):
    stage = stage_edge_case_tables(folder, "customer_log", "order_log")
    released = stage.table("released")
    expired = stage.table("expired")
    streams = stage["order_log"], stage["customer_log"]
    sink = FlakySink(released)
    start = partial(
        enrich_logs.start_buffered_enrichment, *streams, sink, expired, stage.settings
    )
    run_with_a_crash(stage, sink, start)
    enrich_logs.expire_pending_orders(expired, stage.settings)
    result_df = union_all(
        [released.read(), expired.read().selectExpr("*", "'expired' AS outcome")]
    )
    assert_matches_sql(
        result_df, awkward_dir, load_reference_sql("enrich_stream_buffered")
    )


@pytest.mark.parametrize(
    ("plan", "tables", "start"),
    [
        (
            "enrich_stream_expiring",
            ["order_log", "customer_log"],
            enrich_logs.start_expiring_enrichment,
        ),
        (
            "stream_dedupe_orders",
            ["order_log"],
            lambda log, *args: start_dedupe(log, ORDER.columns, *args),
        ),
        ("stream_tier_changes", ["customer_log"], start_tier_changes),
        ("stream_unpaid_timeouts", ["order_log"], start_unpaid_alerts),
    ],
)
def test_stateful_jobs_handle_batch_splits_and_sink_failure(
    folder, awkward_dir, plan, tables, start
):
    stage = stage_edge_case_tables(folder, *sorted(tables))
    output = stage.table("output")
    sink = FlakySink(output)
    run_with_a_crash(
        stage,
        sink,
        partial(start, *(stage[name] for name in tables), sink, stage.settings),
    )
    assert_matches_sql(output.read(), awkward_dir, load_reference_sql(plan))


@pytest.mark.parametrize(
    ("plan", "open_table", "start"),
    [
        (
            "stream_revenue_windows",
            windows.revenue_table,
            windows.start_revenue_windows,
        ),
        ("order_serving_upsert", landing.serving_table, landing.start_order_serving),
    ],
)
def test_upsert_is_idempotent_on_batch_replay(
    folder, awkward_dir, plan, open_table, start
):
    stage = stage_edge_case_tables(folder, "enriched_log")
    table = open_table(folder / "table")
    side_output = stage.table("aside")
    sink = FlakySink(side_output, after_writing=True)
    run_with_a_crash(
        stage, sink, partial(start, stage["enriched_log"], table, sink, stage.settings)
    )
    assert_matches_sql(table.read(), awkward_dir, load_reference_sql(plan))


def test_poison_message_blocks_commit_until_quarantine_is_enabled(folder):
    customers = [
        message(1, customer_json(tier="GOLD")),
        message(4, customer_json(tier="SILVER")),
    ]
    orders = [
        message(2, order_json()),
        message(3, order_json()),
        message(5, "{"),
        message(6, order_json()),
    ]
    stage = StagedInput(folder, customer_topic=customers, order_topic=orders)
    sinks = EnrichmentSinks(stage.table("enriched"), stage.table("dead"))
    start = partial(
        start_enrichment,
        stage["order_topic"],
        stage["customer_topic"],
        sinks,
        stage.settings,
    )
    stage.run(start, 2)
    with pytest.raises(InvalidRecordError, match="^Invalid order: malformed_json"):
        stage.run(start)
    assert sinks.enriched.batches() == [0]

    stage.run(partial(start, on_error=ErrorPolicy.QUARANTINE))
    assert collect_sorted(sinks.enriched.read(), "offset_no", "customerTier") == [
        (2, "GOLD"),
        (3, "GOLD"),
        (6, "SILVER"),
    ]
    assert collect_sorted(sinks.dead_letters.read(), "offset_no", "payload") == [
        (5, "{")
    ]

    committed_batches = sinks.enriched.batches()
    stage.run(start)
    assert sinks.enriched.batches() == committed_batches


def test_history_loads_once_and_does_not_overwrite_newer_state(spark, folder):
    customers = [
        message(2, customer_json(tier="SILVER")),
        message(3, customer_json(tier="OBSIDIAN")),
    ]
    orders = [message(n, order_json(orderId=f"o-{n}")) for n in (1, 4)]
    stage = StagedInput(folder, customer_topic=customers, order_topic=orders)
    topic = stage.table("topic")
    sinks = EnrichmentSinks(EnrichedTopicSink(topic), stage.table("dead"))
    start = partial(
        start_enrichment,
        stage["order_topic"],
        stage["customer_topic"],
        sinks,
        stage.settings,
    )
    for tier, row_limit in (("BRONZE", 3), ("PLATINUM", None)):
        history_df = make_df(
            spark, "customer_log", [customer(1, "c-1", tier, at(days=99))]
        )
        stage.run(
            partial(
                start,
                history=history_df,
                check_customers=True,
                on_error=ErrorPolicy.QUARANTINE,
            ),
            row_limit,
        )
    published = collect_sorted(topic.read(), "topic", "msg_key", "payload")
    assert [
        (name, key, json.loads(payload)["customerTier"])
        for name, key, payload in published
    ] == [
        ("orders.enriched", "o-1", "BRONZE"),
        ("orders.enriched", "o-4", "SILVER"),
    ]


def test_expired_order_is_not_released_later(folder):
    stage = StagedInput(
        folder,
        customer_log=[customer(2, "c-1", "GOLD")],
        order_log=[order(1), order(3)],
    )
    released = stage.table("released")
    expired = stage.table("expired")
    streams = stage["order_log"], stage["customer_log"]
    start = partial(
        enrich_logs.start_buffered_enrichment,
        *streams,
        released,
        expired,
        stage.settings,
    )
    stage.run(start, 1)
    for _ in range(2):
        enrich_logs.expire_pending_orders(expired, stage.settings)
    stage.run(start)
    assert collect_sorted(expired.read(), "record_no") == [(1,)]
    assert collect_sorted(released.read(), "record_no", "outcome") == [(3, "immediate")]


def test_running_query_enriches_each_batch_from_previous_batch_state(folder):
    tiers = ["BRONZE", "SILVER", "GOLD", "PLATINUM", "BRONZE"]
    customers_df = make_df(
        folder.spark,
        "customer_log",
        [customer(2 * n + 1, "c-1", tier) for n, tier in enumerate(tiers)],
    )
    orders_df = make_df(
        folder.spark, "order_log", [order(2 * n) for n in range(len(tiers))]
    )
    replay = Replay(
        {"customers": customers_df, "orders": orders_df},
        LOG_ARRIVAL_COLUMNS,
        folder / "input",
        len(tiers),
    ).deliver()
    output = AppendTable(folder / "enriched")
    settings = StreamSettings(folder / "checkpoint", "0 seconds", 2)
    streams = replay.stream("orders"), replay.stream("customers")
    query = drain(enrich_logs.start_log_enrichment(*streams, output, settings))
    assert collect_sorted(output.read(), "batch_no", "customer_tier") == list(
        enumerate(tiers[:-1], start=1)
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        tiers
    )
    assert len(customer_table(settings).folder.children()) < len(tiers)


def test_expired_customers_are_evicted_from_state(folder):
    customers = [customer(n, f"c-{n}", "GOLD") for n in range(20)] + [
        customer(99, "c-0", "SILVER", at(days=3))
    ]
    stage = StagedInput(
        folder,
        customer_log=customers,
        order_log=[order(n, f"c-{n}", at(days=3, hours=2)) for n in (0, 1)],
    )
    output = stage.table("orders")
    streams = stage["order_log"], stage["customer_log"]
    start = partial(
        enrich_logs.start_expiring_enrichment,
        *streams,
        output,
        stage.settings,
        timedelta(days=1),
    )
    for row_limit, expected_state_rows in ((20, 20), (None, 1)):
        stage.run(start, row_limit)
        assert customer_table(stage.settings).unmerged().count() == expected_state_rows
    assert collect_sorted(output.read(), "record_no", "customer_tier") == [
        (0, "SILVER"),
        (1, None),
    ]


def test_dedupe_ttl_resets_on_each_duplicate_and_evicts_state(folder):
    minutes = [0, 60, 120, 180.001, 200]
    duplicates = [
        order(n, arrived_at=at(minutes=minute), order_id="o")
        for n, minute in enumerate(minutes)
    ]
    stage = StagedInput(
        folder, order_log=[*duplicates, duplicates[0], order(9, arrived_at=at(days=1))]
    )
    deduplicated = stage.table("kept")
    start = partial(
        start_dedupe, stage["order_log"], ORDER.columns, deduplicated, stage.settings
    )
    stage.run(start, 1)
    assert collect_sorted(deduplicated.read(), "record_no") == [(0,)]
    assert state_rows(stage.run(start)) <= 2
    assert collect_sorted(deduplicated.read(), "record_no") == [(0,), (3,), (9,)]


def test_future_dated_payment_goes_to_side_output_without_closing_windows(folder):
    def make_payment(record_no, arrived_at, created_at):
        return enriched(
            order(
                record_no, arrived_at=arrived_at, created_at=created_at, status="PAID"
            )
        )

    rows = [
        make_payment(1, at(hours=1), at(days=3650)),
        make_payment(2, at(hours=1), at(hours=2)),
        make_payment(3, at(hours=1), at(hours=0)),
        make_payment(4, at(hours=2), at(hours=0)),
        make_payment(5, at(hours=9), at(hours=9)),
    ]
    stage = StagedInput(folder, enriched_log=rows)
    totals = windows.revenue_table(folder / "totals")
    side_output = stage.table("aside")
    start = partial(
        windows.start_revenue_windows,
        stage["enriched_log"],
        totals,
        side_output,
        stage.settings,
    )
    stage.run(start, 2)
    assert state_rows(stage.run(start)) == 1
    assert collect_sorted(totals.read(), "window_start", "payment_count") == [
        (at(hours=hour), 1) for hour in (0, 2, 9)
    ]
    assert collect_sorted(side_output.read(), "record_no", "reason") == [
        (1, "future_dated"),
        (4, "late"),
    ]


def test_alerts_on_three_rejects_above_20_percent_and_evicts_closed_windows(folder):
    payloads = ["{", order_json(amount=0), order_json(status=""), *[order_json()] * 11]
    later_messages = [
        message(20, order_json(), at(hours=1)),
        message(21, order_json(), at(days=1)),
    ]
    stage = StagedInput(
        folder,
        order_topic=[
            *(message(n, payload) for n, payload in enumerate(payloads)),
            *later_messages,
        ],
    )
    rates = windows.reject_rate_table(folder / "rates")
    start = partial(
        windows.start_reject_alerts, stage["order_topic"], rates, stage.settings
    )
    stage.run(start, 4)
    assert state_rows(stage.run(start)) == 3
    assert collect_sorted(
        rates.read().filter("is_alert"), "window_start", "top_error"
    ) == [(at(hours=-2), "amount_positive")]


def test_quarantine_writes_both_outputs_exactly_once_after_sink_failure(folder):
    stage = StagedInput(
        folder,
        order_topic=[message(n, "{" if n % 2 else order_json()) for n in range(8)],
    )
    valid = stage.table("good")
    dead_letters = stage.table("dead")
    sink = FlakySink(dead_letters)
    start = partial(
        landing.start_quarantine,
        stage["order_topic"],
        ORDERS,
        valid,
        sink,
        stage.settings,
    )
    run_with_a_crash(stage, sink, start)
    assert collect_sorted(valid.read(), "offset_no") == [(0,), (2,), (4,), (6,)]
    assert collect_sorted(dead_letters.read(), "offset_no") == [(1,), (3,), (5,), (7,)]


def test_consumer_stores_nested_records_and_violation_paths(folder):
    payloads = [
        f'{{"order":{order_json(amount=amount)},"customerTier":"?","enrichedAt":0}}'
        for amount in ("3", 0)
    ]
    stage = StagedInput(
        folder,
        enriched_topic=[message(n, payload) for n, payload in enumerate(payloads)],
    )
    accepted = stage.table("accepted")
    rejected = stage.table("rejected")
    stage.run(
        partial(
            landing.start_consumer,
            stage["enriched_topic"],
            ENRICHED,
            accepted,
            rejected,
            stage.settings,
        )
    )
    assert collect_sorted(accepted.read(), "`order`.amount", "customerTier") == [
        (3.0, "?")
    ]
    assert collect_sorted(rejected.read(), "payload", "violations") == [
        (payloads[1], ["order.amount:amount_positive"])
    ]


def test_jobs_default_to_five_second_trigger_and_restore_session_config(spark, folder):
    assert StreamSettings(folder).trigger_interval == "5 seconds"
    stage = StagedInput(folder, order_log=[order(1)])
    query = stage.run(
        partial(
            start_unpaid_alerts,
            stage["order_log"],
            stage.table("alerts"),
            stage.settings,
        )
    )
    assert any(
        "rocksdb" in name
        for name in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)


def test_replay_files_per_batch_is_capped_as_input_grows(spark, folder):
    cores = spark.sparkContext.defaultParallelism

    def get_files_per_batch(scale: int) -> int:
        with session_settings(spark, {SHUFFLE_PARTITIONS: str(10 * cores * scale)}):
            return Replay(
                {"feed": spark.range(500_000 * cores * scale)},
                ["id"],
                folder / str(scale),
            ).files_per_batch

    assert cores <= get_files_per_batch(1) == get_files_per_batch(6)


def test_deduplication_does_not_broadcast_records(folder, monkeypatch):
    plans = []
    monkeypatch.setattr(
        AppendTable, "append", lambda _, df, __: plans.append(get_executed_plan(df))
    )
    stage = StagedInput(folder, order_log=[order(n) for n in range(4)])
    stage.run(
        partial(
            start_dedupe,
            stage["order_log"],
            ORDER.columns,
            stage.table("kept"),
            stage.settings,
        )
    )
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)

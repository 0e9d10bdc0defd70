"""Tests for batch job output, reruns and failure handling. Invalid payloads are synthetic test data."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from feedloom.contracts import ORDERS
from feedloom.contracts.registry import UnknownProductError, load_product_definitions
from feedloom.jobs.backfill import BackfillOutput, replay_dead_letters, run_backfill
from feedloom.jobs.checked_customers import enrich_from_validated_customers
from feedloom.jobs.compact import CountMismatchError, compact_by_day
from feedloom.jobs.customer_tables import CurrentCustomers, TierHistory
from feedloom.jobs.enrich_bounded import run_bounded_enrichment
from feedloom.jobs.gate import apply_daily_quality_gate, get_released_table
from feedloom.jobs.ingest import ingest_products
from feedloom.jobs.publish import export_enriched, produce
from feedloom.operators.validate import ErrorPolicy, InvalidRecordError
from feedloom.plans.catalog import load_reference_sql
from feedloom.sources.feeds import SCHEMAS
from feedloom.storage.tables import SnapshotTable
from tests.feeds import (
    START,
    at,
    make_edge_case_tables,
    customer,
    customer_json,
    enriched,
    make_df,
    message,
    order,
    order_json,
    make_messages_df,
    write_file,
    write_tables,
)
from tests.support import assert_matches_sql, collect_sorted


@pytest.fixture
def tables(folder) -> tuple[SnapshotTable, SnapshotTable]:
    return SnapshotTable(folder / "main"), SnapshotTable(folder / "aside")


def test_bounded_enrichment_publishes_nested_records_idempotently(spark, tables):
    orders = make_messages_df(
        spark,
        [order_json(orderId=f"o-{n}", customerId=key) for n, key in enumerate("abax")],
    )
    customers = make_messages_df(
        spark,
        [customer_json(customerId="a"), customer_json(customerId="b", tier="SILVER")],
    )
    for _ in range(2):
        run_bounded_enrichment(orders, customers, *tables)
    published = collect_sorted(
        tables[0].read(), "`order`.orderId", "customerTier", "enrichedAt IS NOT NULL"
    )
    assert published == [
        ("o-0", "GOLD", True),
        ("o-1", "SILVER", True),
        ("o-2", "GOLD", True),
    ]


@pytest.mark.parametrize(
    ("orders", "customers", "error"),
    [
        ([order_json(amount=-1)], [], "^Invalid order: amount must be > 0"),
        ([], ["{"], "^Invalid customer payload: "),
    ],
)
def test_invalid_message_fails_job_even_if_other_feed_is_empty(
    spark, folder, tables, orders, customers, error
):
    with pytest.raises(InvalidRecordError, match=error):
        run_bounded_enrichment(
            make_messages_df(spark, orders), make_messages_df(spark, customers), *tables
        )
    assert folder.children() == []


def test_quarantines_invalid_messages_from_both_feeds(spark, tables):
    orders = make_messages_df(spark, [order_json(), "{"])
    customers = make_messages_df(
        spark, [customer_json(), customer_json(tier="OBSIDIAN")]
    )
    run_bounded_enrichment(
        orders,
        customers,
        *tables,
        on_error=ErrorPolicy.QUARANTINE,
        check_customers=True,
    )
    assert collect_sorted(tables[0].read(), "customerTier") == [("GOLD",)]
    assert collect_sorted(tables[1].read(), "feed", "error_code") == [
        ("customers", "tier_enum"),
        ("orders", "malformed_json"),
    ]


def test_backfill_overwrites_only_requested_partition(spark, folder):
    def make_orders(order_id):
        return make_df(
            spark,
            "order_topic",
            [message(n, order_json(orderId=order_id), at(days=n)) for n in range(3)],
        )

    customers = make_df(
        spark,
        "customer_topic",
        [message(0, customer_json()), message(1, "{", at(hours=1))],
    )
    output = BackfillOutput(folder)
    run_backfill(make_orders("first"), customers, output)
    run_backfill(
        make_orders("redone"), customers, output, date(2025, 4, 2), date(2025, 4, 2)
    )
    assert collect_sorted(
        output.enriched.read(), "day(arrival_day)", "`order`.orderId", "customerTier"
    ) == [
        (1, "first", "GOLD"),
        (2, "redone", "GOLD"),
        (3, "first", "GOLD"),
    ]
    assert collect_sorted(output.dead_letters.read(), "feed", "offset_no") == [
        ("customers", 1)
    ]


def test_dead_letter_replay_uses_point_in_time_tier_and_is_idempotent(spark, folder):
    payloads = [
        order_json(),
        order_json(amount="3"),
        order_json(amount="3", customerId="x"),
        order_json(amount=0),
    ]
    customers = make_df(
        spark,
        "customer_topic",
        [message(0, customer_json()), message(9, customer_json(tier="SILVER"))],
    )
    output = BackfillOutput(folder)
    run_backfill(make_messages_df(spark, payloads), customers, output)
    original_dead_letters = output.dead_letters.read()
    outcomes = collect_sorted(
        replay_dead_letters(output, customers), "offset_no", "outcome"
    )
    assert outcomes == [(1, "enriched"), (2, "unmatched"), (3, "still_bad")]

    # Simulate a failure between the replay's two writes by restoring the replayed order to the dead-letter table.
    output.dead_letters.replace_days(original_dead_letters)
    replay_dead_letters(output, customers)
    assert collect_sorted(output.enriched.read(), "offset_no", "customerTier") == [
        (0, "GOLD"),
        (1, "GOLD"),
    ]
    assert collect_sorted(output.dead_letters.read(), "offset_no", "payload") == [
        (2, payloads[2]),
        (3, payloads[3]),
    ]


def test_dead_letter_replay_rewrites_only_changed_partitions(spark, folder):
    orders = make_df(
        spark,
        "order_topic",
        [message(1, order_json(amount="3")), message(2, "{", at(days=1))],
    )
    customers = make_messages_df(spark, [customer_json()])
    output = BackfillOutput(folder)
    run_backfill(orders, customers, output)
    replay_dead_letters(output, customers)
    assert output.dead_letters.current().children() == ["arrival_day=2025-04-01"]
    assert collect_sorted(output.dead_letters.read(), "offset_no") == [(2,)]


def test_quality_gate_releases_only_fully_valid_days(spark, folder):
    rows = [
        message(n, payload, at(days=n // 2))
        for n, payload in enumerate([order_json(), "{", order_json(), order_json()])
    ]
    released_table = get_released_table(folder, ORDERS)
    for _ in range(2):
        gate_results = apply_daily_quality_gate(
            make_df(spark, "order_topic", rows), ORDERS, released_table
        )
    assert collect_sorted(gate_results, "passed", "bad_offset_no", "error_prefix") == [
        (False, 1, "Invalid order: "),
        (True, None, None),
    ]
    assert collect_sorted(released_table.read(), "offset_no", "amount") == [
        (2, 12.5),
        (3, 12.5),
    ]


def test_producer_publishes_or_quarantines_every_row(spark, tables):
    rows = [
        order(1, currency="usd"),
        order(1, currency="usd"),
        order(2, None, amount=0.0),
    ]
    produce(make_df(spark, "order_log", rows), ORDERS, *tables)
    assert (
        collect_sorted(tables[0].read(), "topic", "msg_key", "payload")
        == [("orders.input", "c-1", order_json())] * 2
    )
    assert collect_sorted(tables[1].read(), "violations") == [
        (["customerId:missing_field", "amount:amount_positive"],)
    ]


def test_export_writes_one_line_per_record_and_quarantines_invalid_records(
    spark, folder
):
    lines_table = SnapshotTable(folder / "lines", "text")
    quarantine_table = SnapshotTable(folder / "aside")
    rows = [enriched(order(1, "line\nbreak")), enriched(order(2), tier=None)]
    encoded_df = export_enriched(
        make_df(spark, "enriched_log", rows), lines_table, quarantine_table
    )
    assert collect_sorted(lines_table.read()) == collect_sorted(encoded_df, "payload")
    assert (
        lines_table.read().count(),
        collect_sorted(quarantine_table.read(), "record_no"),
    ) == (1, [(2,)])


def test_rejected_customers_are_written_with_their_error(spark, tables):
    customers = make_df(
        spark,
        "customer_log",
        [customer(1, "c-1", "GOLD"), customer(3, "c-1", "OBSIDIAN")],
    )
    result = enrich_from_validated_customers(
        make_df(spark, "order_log", [order(2), order(4)]), customers, tables[1]
    )
    assert collect_sorted(result, "record_no", "customer_tier", "newer_rejected") == [
        (2, "GOLD", False),
        (4, "GOLD", True),
    ]
    assert collect_sorted(tables[1].read(), "record_no", "error_message") == [
        (3, "invalid tier: OBSIDIAN")
    ]


def test_ingests_new_product_from_registry_definition_alone(spark, folder):
    registry = make_df(
        spark,
        "product_registry",
        [{"product": "parcels", "topic_in": "t", "live_revision": 1}],
    )
    base_field = {"product": "parcels", "revision": 1, "upper_case": True}
    fields = make_df(
        spark,
        "contract_fields",
        [
            base_field
            | {"field_no": 3, "field_name": "arrivedAt", "field_type": "timestamp"},
            base_field
            | {
                "field_no": 1,
                "field_name": "weight.kg",
                "field_type": "number",
                "greater_than": 0.5,
            },
            base_field
            | {
                "field_no": 2,
                "field_name": "depot",
                "field_type": "string",
                "allowed": ["OSL"],
            },
        ],
    )
    messages = make_messages_df(
        spark,
        [
            '{"depot":"osl","weight.kg":"2","arrivedAt":"2025-04-01"}',
            '{"weight.kg":0.5}',
        ],
    )
    parcels = ingest_products(
        messages, load_product_definitions(registry, fields, ["parcels"]), folder
    )["parcels"]
    records = parcels.records()
    assert records.columns[-3:] == ["weight_kg", "depot", "arrived_at_"]
    assert collect_sorted(records, *records.columns[-3:]) == [(2.0, "OSL", START)]
    assert collect_sorted(parcels.quarantine(), "violations") == [
        (
            [
                "weight.kg:weight.kg_range",
                "depot:missing_field",
                "arrivedAt:missing_field",
            ],
        )
    ]
    with pytest.raises(UnknownProductError, match="letters"):
        load_product_definitions(registry, fields, ["parcels", "letters"])


def test_upsert_keeps_latest_customer_after_late_and_duplicate_batches(spark, folder):
    table = CurrentCustomers(folder)
    old_batch = [customer(1, "c", "GOLD"), customer(2, None, "GOLD")]
    new_batch = [customer(5, "c", None)]
    for batch in (new_batch, old_batch, old_batch):
        table.merge(make_df(spark, "customer_log", batch))
    assert collect_sorted(table.read(), "customer_id", "tier", "first_arrived_at") == [
        ("c", None, at(seconds=1))
    ]


def test_same_timestamp_record_in_later_batch_reverts_tier_period(spark, folder):
    history = TierHistory(folder)
    first_batch = [
        customer(0, "c", "BRONZE"),
        customer(1, "c", "GOLD"),
        customer(5, "c", "SILVER"),
    ]
    for batch in (first_batch, [customer(6, "c", "GOLD", at(seconds=5))], first_batch):
        history.merge(make_df(spark, "customer_log", batch))
    assert collect_sorted(history.read(), "version_no", "tier", "is_current") == [
        (1, "BRONZE", False),
        (2, "GOLD", True),
    ]
    history.merge(make_df(spark, "customer_log", [customer(9, "c", None)]))
    assert collect_sorted(
        history.read(), "version_no", "tier", "valid_from", "valid_to"
    ) == [
        (1, "BRONZE", START, at(seconds=1)),
        (2, "GOLD", at(seconds=1), at(seconds=9)),
        (3, None, at(seconds=9), None),
    ]


def test_late_records_split_and_merge_tier_periods(spark, folder):
    history = TierHistory(folder)
    for batch in (
        [customer(1, "c", "GOLD"), customer(5, "c", "GOLD")],
        [customer(3, "c", "SILVER")],
    ):
        history.merge(make_df(spark, "customer_log", batch))
    periods = [
        (1, "GOLD", at(seconds=3)),
        (2, "SILVER", at(seconds=5)),
        (3, "GOLD", None),
    ]
    assert collect_sorted(history.read(), "version_no", "tier", "valid_to") == periods
    history.merge(
        make_df(spark, "customer_log", [customer(4, "c", "GOLD", at(seconds=3))])
    )
    assert collect_sorted(history.read(), "version_no", "tier", "valid_to") == [
        (1, "GOLD", None)
    ]


def test_tier_history_is_unaffected_by_batch_boundaries_duplicates_or_hot_keys(
    spark, folder, tmp_path, tiny_pieces
):
    log = sorted(
        make_edge_case_tables(seed=5)["customer_log"],
        key=lambda row: (row["arrived_at"], row["record_no"]),
    )
    history = TierHistory(folder / "history")
    for batch in (log[:70], log[70:150], log[30:]):
        history.merge(make_df(spark, "customer_log", batch))
    data_dir = write_tables(tmp_path / "data", {"customer_log": log})
    assert_matches_sql(
        history.read(), data_dir, load_reference_sql("customer_tier_history")
    )


def test_compaction_deduplicates_respects_target_file_size_and_validates_counts(folder):
    def compact(source, **options):
        return compact_by_day(
            source, SCHEMAS["enriched_log"], ["record_no"], folder / "table", **options
        )

    sink = folder / "sink"
    for n in range(12):
        rows = [
            enriched(order(k, arrived_at=at(days=k % 2), amount=-0.0))
            for k in (n, n + 1)
        ]
        write_file(
            Path(sink.path, f"batch_no={n}", "part.parquet"), "enriched_log", rows
        )
    table = compact(sink)
    records = collect_sorted(table.read())
    assert (len(records), len(table.read().inputFiles())) == (13, 2)
    assert set(collect_sorted(table.read(), "CAST(order_rec.amount AS string)")) == {
        ("-0.0",)
    }

    compact(table.current(), target_file_bytes=1000)
    assert (
        collect_sorted(table.read()) == records and len(table.read().inputFiles()) > 2
    )

    write_file(
        Path(sink.path, "conflict.parquet"),
        "enriched_log",
        [enriched(order(0), tier="SILVER")],
    )
    with pytest.raises(CountMismatchError):
        compact(sink)
    assert collect_sorted(table.read()) == records


def test_compaction_balances_days_across_tasks_and_writes_one_file_per_day(
    spark, folder
):
    arrived_at = "timestamp_seconds(nullif(id % 4, 3) * 86400) AS arrived_at"
    spark.range(800_000).selectExpr("id", arrived_at).write.parquet(
        (folder / "sink").path
    )
    compacted_df = compact_by_day(
        folder / "sink", "id bigint, arrived_at timestamp", ["id"], folder / "table"
    ).read()
    counts_by_task = (
        compacted_df.selectExpr("split(_metadata.file_name, '-')[1] AS task")
        .groupBy("task")
        .count()
    )
    assert (
        collect_sorted(counts_by_task, "count") == [(400_000,), (400_000,)]
        and len(compacted_df.inputFiles()) == 4
    )


def test_compaction_of_empty_input_produces_empty_table(folder):
    write_file(Path(folder.path, "sink", "part.parquet"), "enriched_log", [])
    assert (
        compact_by_day(
            folder / "sink", SCHEMAS["enriched_log"], ["record_no"], folder / "table"
        )
        .read()
        .isEmpty()
    )

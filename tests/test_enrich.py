"""Tests for enrichment join semantics in batch and streaming modes."""

from __future__ import annotations

from feedloom.operators.enrich import enrich_asof, enrich_snapshot
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.streaming.enrich_logs import start_log_enrichment
from tests.feeds import at, customer, make_df, order
from tests.streams import StagedInput
from tests.support import collect_sorted

CUSTOMERS = [
    customer(11, "early", "GOLD"),
    customer(20, "changes", "GOLD"),
    customer(22, "changes", "SILVER"),
    customer(30, "replayed", "GOLD", created_at=at(days=5)),
    customer(31, "replayed", "BRONZE", created_at=at(days=-900)),
    customer(40, "", "OBSIDIAN"),
    customer(41, None, "GOLD"),
    customer(51, "tie", "SILVER", at(seconds=50)),
    customer(52, "tie", "PLATINUM", at(seconds=50)),
    customer(60, "blanked", "GOLD"),
    customer(61, "blanked", None),
]
ORDERS = [
    order(1, "unknown"),
    order(10, "early"),
    order(12, "early"),
    order(13, "EARLY"),
    order(14, "early "),
    order(21, "changes"),
    order(23, "changes", status="CANCELLED"),
    order(32, "replayed"),
    order(32, "replayed"),
    order(42, ""),
    order(43, None),
    order(50, "tie"),
    order(62, "blanked"),
]
TIERS_ON_ARRIVAL = [
    (12, "GOLD"),
    (21, "GOLD"),
    (23, "SILVER"),
    (32, "BRONZE"),
    (32, "BRONZE"),
    (42, "OBSIDIAN"),
    (50, "PLATINUM"),
    (62, None),
]


def collect_joined_tiers(spark, join_fn, orders=ORDERS):
    result = join_fn(
        make_df(spark, "order_log", orders),
        make_df(spark, "customer_log", CUSTOMERS),
        LOG_ARRIVAL_COLUMNS,
    )
    return collect_sorted(result, "record_no", "customer_tier")


def test_asof_join_uses_latest_customer_record_at_order_arrival(spark):
    assert collect_joined_tiers(spark, enrich_asof) == TIERS_ON_ARRIVAL


def test_snapshot_join_matches_asof_join_when_customers_arrive_first(spark):
    late_orders = [row | {"arrived_at": at(days=1)} for row in ORDERS]
    assert collect_joined_tiers(spark, enrich_snapshot) == collect_joined_tiers(
        spark, enrich_asof, late_orders
    )
    assert collect_joined_tiers(spark, enrich_snapshot)[:3] == [
        (10, "GOLD"),
        (12, "GOLD"),
        (21, "SILVER"),
    ]


def test_streaming_enrichment_matches_asof_join_across_restarts(folder):
    stage = StagedInput(folder, customer_log=CUSTOMERS, order_log=ORDERS)
    streams = (stage["order_log"], stage["customer_log"])
    output = stage.table("enriched")
    for cutoff in (
        at(seconds=11),
        at(seconds=21),
        at(seconds=31),
        at(seconds=62),
        None,
    ):
        stage.run(
            lambda: start_log_enrichment(*streams, output, stage.settings), cutoff
        )
    assert (
        collect_sorted(output.read(), "record_no", "customer_tier") == TIERS_ON_ARRIVAL
    )

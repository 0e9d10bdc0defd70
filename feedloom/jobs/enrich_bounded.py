"""Bounded job that reads raw order and customer feeds and writes valid orders with their customer's latest tier."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedloom.operators.enrich import enrich_snapshot, build_enriched_records
from feedloom.operators.screening import decode_and_validate_feeds
from feedloom.operators.validate import ErrorPolicy
from feedloom.sources.feeds import POSITION_COLUMNS, TOPIC_ARRIVAL_COLUMNS
from feedloom.storage.scratch import scratch_scope
from feedloom.storage.tables import SnapshotTable, replace_all


@scratch_scope()
def run_bounded_enrichment(
    order_messages: DataFrame,
    customer_messages: DataFrame,
    enriched_table: SnapshotTable,
    quarantine_table: SnapshotTable,
    *,
    on_error: ErrorPolicy = ErrorPolicy.FAIL,
    check_customers: bool = False,
) -> None:
    """Overwrite ``enriched_table`` with one nested record per valid order with a match anywhere in the customer feed.

    Under the fail policy, any invalid message raises ``InvalidRecordError`` before anything is written. Under the
    quarantine policy, invalid messages overwrite ``quarantine_table``. Customers are decoded but not validated
    unless ``check_customers`` is set.
    """
    feeds = decode_and_validate_feeds(
        order_messages, customer_messages, check_customers=check_customers
    ).materialized()
    if on_error == ErrorPolicy.FAIL:
        feeds.require_valid()
    quarantine_writes = (
        [(feeds.dead_letters(), quarantine_table)]
        if on_error == ErrorPolicy.QUARANTINE
        else []
    )
    orders = enrich_snapshot(
        feeds.good_orders(), feeds.good_customers(), TOPIC_ARRIVAL_COLUMNS
    )
    replace_all(
        (build_enriched_records(orders, POSITION_COLUMNS), enriched_table),
        *quarantine_writes,
    )

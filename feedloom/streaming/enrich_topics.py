"""Stream raw order and customer topics and enrich each valid order with the customer tier as of its arrival."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.contracts import CUSTOMERS, ENRICHED, ORDERS, PRODUCTS
from feedloom.operators.encode import from_wire_names, to_messages
from feedloom.operators.enrich import (
    latest_customers,
    filter_matched_orders,
    build_enriched_records,
)
from feedloom.operators.joins import lookup_join_stored, prefilter_by_keys
from feedloom.operators.screening import ValidatedFeeds
from feedloom.operators.validate import (
    ErrorPolicy,
    dead_letters,
    filter_valid_records,
    decode_and_validate,
)
from feedloom.sources.feeds import (
    LOG_ARRIVAL_COLUMNS,
    POSITION_COLUMNS,
    TOPIC_ARRIVAL_COLUMNS,
)
from feedloom.storage.tables import Sink
from feedloom.streaming.customer_state import CustomerState
from feedloom.streaming.migration import StateExport, position_table, select_positions
from feedloom.streaming.runner import MicroBatch, Outputs, StreamSettings, start


@dataclass(frozen=True)
class EnrichmentSinks:
    """Output sinks for the streaming enrichment job.

    ``enriched`` receives nested records with the order message's arrival columns and ``tier_source``. ``dead_letters``
    receives invalid messages from both feeds. If set, ``unmatched`` receives valid orders with no matching customer,
    and ``applied`` receives the customer records applied to the state.
    """

    enriched: Sink
    dead_letters: Sink
    unmatched: Sink | None = None
    applied: Sink | None = None


@dataclass(frozen=True)
class EnrichedTopicSink:
    """A sink that serializes enriched records as JSON messages for the output topic, keyed by order ID."""

    messages: Sink

    def append(self, df: DataFrame, batch_no: int) -> None:
        records_df = from_wire_names(df, ENRICHED)
        self.messages.append(
            to_messages(records_df, ENRICHED, ORDERS.topic_out, "order_rec.order_id"),
            batch_no,
        )


def start_enrichment(
    order_messages: DataFrame,
    customer_messages: DataFrame,
    sinks: EnrichmentSinks,
    settings: StreamSettings,
    *,
    on_error: ErrorPolicy = ErrorPolicy.FAIL,
    check_customers: bool = False,
    history: DataFrame | None = None,
    resume_from: StateExport | None = None,
) -> StreamingQuery:
    """Decode both topics, validate the orders and enrich each with the latest customer record that arrived before it.

    Unmatched orders are never retried, and later customer records do not update earlier output.

    With the fail policy, an invalid message stops the query before its batch writes any output or state. The query
    can then resume from the same checkpoint with the quarantine policy. ``check_customers`` also applies the customer
    validation rules. ``history`` is a typed customer log used to seed the state; its records have a ``tier_source`` of
    ``history`` instead of ``stream``. ``resume_from`` starts a new checkpoint from another job's state and offsets.
    """
    if history is not None and resume_from is not None:
        raise ValueError(
            "the state can start from history or from an export, not from both"
        )
    if resume_from is not None:
        order_messages = resume_from.unread(order_messages, ORDERS.name)
        customer_messages = resume_from.unread(customer_messages, CUSTOMERS.name)
    customers = decode_and_validate(
        customer_messages, CUSTOMERS, apply_rules=check_customers
    )
    state = CustomerState(
        customers.selectExpr("*", "'stream' AS tier_source"),
        ["tier", "tier_source"],
        TOPIC_ARRIVAL_COLUMNS,
        settings,
        also_kept=["full_name", "email", "created_at", *POSITION_COLUMNS],
        accept="error_code IS NULL",
    )
    offsets_table = position_table(settings)
    if history is not None:
        null_positions = (
            f"CAST(NULL AS bigint) AS {name}" for name in POSITION_COLUMNS
        )
        state.seed(
            latest_customers(history, LOG_ARRIVAL_COLUMNS).selectExpr(
                "*", "'history' AS tier_source", *null_positions
            )
        )
    if resume_from is not None:
        state.seed(resume_from.customers())
        offsets_table.upsert(resume_from.positions())

    def process_batch(batch: MicroBatch) -> Outputs:
        feeds = ValidatedFeeds(batch["orders"], batch["customers"])
        if on_error == ErrorPolicy.FAIL:
            feeds.require_valid()
        joined_df = state.resolve(batch, feeds.good_orders(), batch.size)
        yield build_enriched_records(
            filter_matched_orders(joined_df),
            keep=[*TOPIC_ARRIVAL_COLUMNS, "customer.tier_source"],
        ), sinks.enriched
        if on_error == ErrorPolicy.QUARANTINE or batch.number == 0:
            yield feeds.dead_letters(), sinks.dead_letters
        if sinks.unmatched is not None:
            batch.cache(joined_df)
            yield joined_df.filter("customer IS NULL").drop("customer"), sinks.unmatched
        if sinks.applied is not None:
            yield feeds.good_customers(), sinks.applied
        yield select_positions({name: batch[name] for name in PRODUCTS}), offsets_table

    return state.start(
        process_batch, orders=decode_and_validate(order_messages, ORDERS)
    )


def start_static_enrichment(
    order_messages: DataFrame,
    snapshot_df: DataFrame,
    enriched: Sink,
    rejected: Sink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Enrich raw orders from a stored snapshot with one row per customer, for use when there is no customer topic.

    The query is stateless. Each batch scans two snapshot columns and joins only the rows for its own customers.
    """
    tiers_df = snapshot_df.selectExpr("customer_id", "tier AS customer_tier")

    def process_batch(batch: MicroBatch) -> Outputs:
        orders = batch["orders"]
        lookup_df = prefilter_by_keys(tiers_df, orders, "customer_id", batch.size)
        yield build_enriched_records(
            lookup_join_stored(
                filter_valid_records(orders), lookup_df, ["customer_id"]
            ),
            keep=TOPIC_ARRIVAL_COLUMNS,
        ), enriched
        yield dead_letters(orders, ORDERS), rejected

    return start(
        {"orders": decode_and_validate(order_messages, ORDERS)}, process_batch, settings
    )

"""Enrich a typed order stream from a typed customer stream, dropping, flagging or buffering unmatched orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.instants import micros_between, add_duration, to_micros
from feedloom.operators.enrich import get_first_arrivals, filter_matched_orders
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.storage.tables import Sink
from feedloom.streaming.customer_state import CustomerState
from feedloom.streaming.runner import MicroBatch, Outputs, StreamSettings
from feedloom.streaming.waiting import PendingBuffer

_PENDING_FOLDER = "waiting_orders"


def start_log_enrichment(
    orders: DataFrame, customers: DataFrame, enriched: Sink, settings: StreamSettings
) -> StreamingQuery:
    """Enrich each order with its customer's tier, name and email. Unmatched orders are dropped."""
    state = CustomerState(
        customers, ["tier", "full_name", "email"], LOG_ARRIVAL_COLUMNS, settings
    )

    def process_batch(batch: MicroBatch) -> Outputs:
        matched_df = filter_matched_orders(
            state.resolve(batch, batch["orders"], batch.size)
        )
        attributes = (
            "customer_tier",
            "customer.full_name AS customer_name",
            "customer.email AS customer_email",
        )
        yield matched_df.selectExpr(*orders.columns, *attributes), enriched

    return state.start(process_batch, orders=orders)


def start_expiring_enrichment(
    orders: DataFrame,
    customers: DataFrame,
    sink: Sink,
    settings: StreamSettings,
    lifetime: timedelta = timedelta(days=30),
) -> StreamingQuery:
    """Enrich with a state TTL: a customer record only matches orders that arrive less than ``lifetime`` after it.

    Every order is written with an ``is_matched`` flag; matched orders also get ``customer_tier`` and the record's
    ``age_us``. The TTL is based on ``arrived_at`` rather than processing time, and orders do not refresh it.
    """
    state = CustomerState(
        customers, ["tier"], LOG_ARRIVAL_COLUMNS, settings, lifetime=lifetime
    )
    age_micros = micros_between("customer.arrived_at", "arrived_at")
    is_within_ttl = coalesce(age_micros < to_micros(lifetime), lit(False))
    enrichment_columns = {
        "is_matched": is_within_ttl,
        "customer_tier": when(is_within_ttl, col("customer.tier")),
        "age_us": when(is_within_ttl, age_micros),
    }

    def process_batch(batch: MicroBatch) -> Outputs:
        joined_df = state.resolve(batch, batch["orders"], batch.size)
        yield joined_df.withColumns(enrichment_columns).drop("customer"), sink

    return state.start(process_batch, orders=orders)


def start_buffered_enrichment(
    orders: DataFrame,
    customers: DataFrame,
    released: Sink,
    expired: Sink,
    settings: StreamSettings,
    timeout: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Enrich orders, buffering unmatched ones until the customer's first record arrives or ``timeout`` elapses.

    Matched orders are written to ``released`` with ``customer_tier``, ``wait_us`` and an ``outcome`` of ``immediate``
    or ``waited``. The rest are written to ``expired`` unchanged. Timeouts are based on ``arrived_at``, so call
    :func:`expire_pending_orders` once the streams end.
    """
    state = CustomerState(customers, ["tier"], LOG_ARRIVAL_COLUMNS, settings)
    buffer = PendingBuffer(settings.checkpoint / _PENDING_FOLDER, timeout)
    is_matched = col("customer").isNotNull()
    wait_micros = micros_between("arrived_at", "debut.first_arrived_at")
    enrichment_columns = (
        when(is_matched, col("customer.tier"))
        .otherwise(col("debut.first_tier"))
        .alias("customer_tier"),
        when(is_matched, 0).otherwise(wait_micros).alias("wait_us"),
    )

    def process_batch(batch: MicroBatch) -> Outputs:
        buffer_batch = buffer.visit(batch)
        new_orders_df = batch["orders"].withColumn(
            "deadline_at", add_duration("arrived_at", timeout)
        )
        candidates_df = buffer_batch.joined_by(
            new_orders_df, "customer_id", "customers"
        )
        joined_df = state.resolve(
            batch,
            candidates_df,
            size=None,
            debut=get_first_arrivals(batch["customers"], LOG_ARRIVAL_COLUMNS),
        )
        outcome = (
            when(is_matched, "immediate")
            .when(wait_micros <= to_micros(timeout), "waited")
            .when(
                expr("customer_id IS NULL OR arrived_at IS NULL")
                | buffer_batch.is_overdue,
                "expired",
            )
        )
        classified_df = joined_df.select(
            *candidates_df.columns, outcome.alias("outcome"), *enrichment_columns
        )
        batch.cache(classified_df)
        yield classified_df.filter("outcome != 'expired'").drop(
            "deadline_at", "ticket"
        ), released
        yield classified_df.filter("outcome = 'expired'").select(
            *orders.columns
        ), expired
        yield buffer_batch.changes(
            classified_df, new_orders_df.columns, col("outcome").isNull()
        ), buffer_batch

    return state.start(process_batch, orders=orders)


def expire_pending_orders(expired: Sink, settings: StreamSettings) -> None:
    """Expire all orders still pending after a buffered enrichment query has stopped. This is idempotent."""
    pending_df, batch_no = PendingBuffer(settings.checkpoint / _PENDING_FOLDER).close()
    expired.append(pending_df.drop("deadline_at"), -1 - batch_no)

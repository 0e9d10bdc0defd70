"""Low-latency order enrichment for consumers that tolerate eventually consistent customer data.

The exact job sorts both feeds together by arrival, which takes several Spark jobs per micro-batch. This module runs
two concurrent queries instead. One consumes customer updates and maintains a tier lookup table. The other decodes
orders, joins them to that table and publishes them in a single write. Each order gets the tier as of processing time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from feedloom.contracts import CUSTOMERS, ENRICHED, ORDER, ORDERS
from feedloom.operators.encode import to_payload
from feedloom.operators.enrich import latest_customers, select_tier_versions
from feedloom.operators.joins import lookup_join_stored, prefilter_by_keys
from feedloom.operators.validate import (
    dead_letters,
    filter_valid_records,
    decode_and_validate,
)
from feedloom.sources.feeds import ARRIVAL_SCHEMA, TOPIC_ARRIVAL_COLUMNS
from feedloom.storage.files import Location
from feedloom.storage.tables import Sink, UpsertTable
from feedloom.streaming.runner import MicroBatch, Outputs, StreamSettings, start

REJECTED_TOPIC = "orders.rejected"
UNMATCHED_TOPIC = "orders.unmatched"
MAX_CACHED_BYTES = 4 << 20

_POLL_SECONDS = 0.05


class LiveTiers:
    """Lookup table of current customer tiers, written by one query and read concurrently by another.

    A table of at most ``max_held_bytes`` is merged eagerly and cached in memory. A larger one is scanned on each
    batch, filtered to that batch's customer IDs.
    """

    def __init__(self, folder: Location, max_held_bytes: int = MAX_CACHED_BYTES):
        self._table = UpsertTable(
            folder, partial(latest_customers, arrival=TOPIC_ARRIVAL_COLUMNS)
        )
        self._max_held_bytes = max_held_bytes
        self._in_use = Lock()
        self._stored, self._held = self._prepare()

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Upsert customer records and expose them to subsequent lookups. This sink is idempotent on replay."""
        self._table.upsert(df)
        snapshot = self._prepare()
        # Wait for any in-flight lookup so the next upsert cannot delete part files it is still reading.
        with self._in_use:
            self.release()
            self._stored, self._held = snapshot

    @contextmanager
    def attached_to(self, orders: DataFrame) -> Iterator[DataFrame]:
        """Yield ``orders`` with ``customer_tier``, null for unknown customers. Valid only inside the ``with`` block."""
        with self._in_use, ExitStack() as stack:
            tiers_df = self._held
            if tiers_df is None:
                stack.callback(orders.persist().unpersist)
                tiers_df = self._tiers(
                    prefilter_by_keys(
                        self._stored, orders, "customer_id", orders.count()
                    )
                )
            yield lookup_join_stored(orders, tiers_df, ["customer_id"], "left")

    def release(self) -> None:
        """Unpersist the cached tiers, if any."""
        if self._held is not None:
            self._held.unpersist()

    def _prepare(self) -> tuple[DataFrame, DataFrame | None]:
        unmerged_df = self._table.unmerged(
            f"customer_id string, tier string, {ARRIVAL_SCHEMA}"
        )
        if self._table.size_in_bytes() > self._max_held_bytes:
            return unmerged_df, None
        cached_df = self._tiers(unmerged_df).repartition(1).persist()
        cached_df.count()
        return unmerged_df, cached_df

    def _tiers(self, unmerged_df: DataFrame) -> DataFrame:
        return self._table.merge(unmerged_df).selectExpr(
            "customer_id", "tier AS customer_tier"
        )


@dataclass(frozen=True)
class LiveEnrichment:
    """Handles to the running customer and order queries."""

    customers: StreamingQuery
    orders: StreamingQuery

    def catch_up(self) -> None:
        """Block until all available input is processed."""
        self.customers.processAllAvailable()
        self.orders.processAllAvailable()

    def follow(self) -> None:
        """Block until either query is stopped or fails."""
        while not (
            self.customers.awaitTermination(1) or self.orders.awaitTermination(1)
        ):
            pass


@contextmanager
def live_enrichment(
    order_messages: DataFrame,
    customer_messages: DataFrame,
    messages: Sink,
    bad_customers: Sink,
    settings: StreamSettings,
    max_held_bytes: int = MAX_CACHED_BYTES,
) -> Iterator[LiveEnrichment]:
    """Run both queries inside a ``with`` block. The order query starts once the customer backlog is loaded.

    ``messages`` receives one row per order message, with its arrival columns and ``error_code``. Enriched orders have
    the output topic as ``topic`` and the enriched record as ``payload``. The rest go to ``UNMATCHED_TOPIC`` or
    ``REJECTED_TOPIC`` with their original payload. Orders are processed as soon as possible; the configured trigger
    interval only controls how often tiers are refreshed.
    """
    tiers = LiveTiers(settings.without_steps().checkpoint / "tiers", max_held_bytes)
    customer_settings = replace(
        settings, checkpoint=settings.checkpoint / CUSTOMERS.name
    )
    order_settings = replace(
        settings,
        checkpoint=settings.checkpoint / ORDERS.name,
        trigger_interval="0 seconds",
    )

    def route_customers(batch: MicroBatch) -> Outputs:
        yield select_tier_versions(
            filter_valid_records(batch["customers"]), TOPIC_ARRIVAL_COLUMNS
        ), tiers
        yield dead_letters(batch["customers"], CUSTOMERS), bad_customers

    def publish_orders(batch_df: DataFrame, batch_no: int) -> None:
        with tiers.attached_to(batch_df) as joined_df:
            records_df = joined_df.selectExpr(
                "*",
                f"struct({', '.join(ORDER.columns)}) AS order_rec",
                "now() AS enriched_at",
            )
            messages.append(records_df.select(*_message_columns()), batch_no)

    with ExitStack() as stack:
        stack.callback(tiers.release)
        customer_query = start(
            {
                "customers": decode_and_validate(
                    customer_messages, CUSTOMERS, apply_rules=False
                )
            },
            route_customers,
            customer_settings,
        )
        stack.callback(customer_query.stop)
        _await_first_trigger(customer_query)
        raw_df = order_messages.selectExpr("*", "payload AS received")
        validated_df = decode_and_validate(
            raw_df, ORDERS, keep=[*TOPIC_ARRIVAL_COLUMNS, "received"]
        )
        order_query = (
            order_settings.writer(validated_df).foreachBatch(publish_orders).start()
        )
        stack.callback(order_query.stop)
        yield LiveEnrichment(customer_query, order_query)


@cache
def _message_columns() -> tuple[Column, ...]:
    is_valid = col("error_code").isNull()
    is_enriched = is_valid & col("customer_tier").isNotNull()
    topic = when(is_enriched, ORDERS.topic_out).when(is_valid, UNMATCHED_TOPIC)
    return (
        *map(col, TOPIC_ARRIVAL_COLUMNS),
        topic.otherwise(REJECTED_TOPIC).alias("topic"),
        col("order_id").alias("msg_key"),
        when(is_enriched, to_payload(ENRICHED))
        .otherwise(col("received"))
        .alias("payload"),
        col("error_code"),
    )


def _await_first_trigger(query: StreamingQuery) -> None:
    """Wait for the first trigger to finish. Unlike ``processAllAvailable``, return even if the topic is never idle."""
    while query.lastProgress is None and not query.status["message"].startswith(
        "Waiting"
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return

"""Persist the latest record per customer across micro-batches in a table alongside the checkpoint.

Spark's keyed state would send all orders for a hot key to a single task and through Python, while an aggregation
would create a state entry for every ID that an order looks up. Here, customers write state and orders only read it:

1. Scan only the required columns and filter by the batch's customer IDs, so only relevant records are shuffled.
2. Pass those records, sorted before the batch's customer updates, to the as-of join used by the batch jobs, which
   splits hot keys.
3. Store each customer's latest record, versioned by batch number, so that a retried batch reads the same state as
   its first attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.instants import to_micros
from feedloom.operators.enrich import latest_customers
from feedloom.operators.joins import asof_join, prefilter_by_keys
from feedloom.operators.latest import latest_by
from feedloom.storage.tables import UpsertTable
from feedloom.streaming.runner import MicroBatch, Outputs, StreamSettings, start

SEED_BATCH = -1


def customer_table(settings: StreamSettings) -> UpsertTable:
    """Return a job's state table: one row per ``customer_id``, with its batch number in ``written_in``."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        if settings.state_partitions is not None:
            df = df.repartition(settings.state_partitions, "customer_id")
        return latest_by(df, ["customer_id"], ["written_in"])

    return UpsertTable(settings.checkpoint / "customers", get_latest_records)


class CustomerState:
    """State store for a stream of ``customers``.

    Orders are enriched with ``attributes``; the ``also_kept`` columns are stored but not joined. Customer rows that do
    not match the SQL predicate ``accept`` are ignored.

    ``lifetime`` sets a TTL: a record is evicted between one and two TTLs after its ``arrived_at``, measured in stream
    time. Callers that need exact expiry must check the record's age themselves.
    """

    def __init__(
        self,
        customers: DataFrame,
        attributes: Sequence[str],
        arrival: Sequence[str],
        settings: StreamSettings,
        *,
        also_kept: Sequence[str] = (),
        accept: str = "true",
        lifetime: timedelta | None = None,
    ):
        self._customers = customers
        self._served = ["customer_id", *attributes, "arrived_at"]
        self._also_kept = also_kept
        self._arrival = list(arrival)
        self._settings = settings
        self._accept = accept
        self._lifetime = lifetime
        self._table = customer_table(settings)
        self._schema = self._entries(customers, 0).schema
        self._next_sweep_micros = 0

    def seed(self, initial_df: DataFrame) -> None:
        """Initialize the state from one record per customer. Do nothing if the job already has state."""
        if not self._table.exists():
            self._table.upsert(
                self._entries(initial_df, SEED_BATCH), _version_for_batch(SEED_BATCH)
            )

    def start(
        self, process_batch: Callable[[MicroBatch], Outputs], **inputs: DataFrame
    ) -> StreamingQuery:
        """Start a query over ``customers`` and the other ``inputs`` that keeps the state up to date."""

        def process_and_update_state(batch: MicroBatch) -> Outputs:
            yield from process_batch(batch)
            retention_filter = self._sweep(batch.clock_micros)
            if (
                batch.counts["customers"]
                or batch.number == 0
                or retention_filter is not None
            ):
                latest_df = latest_customers(
                    batch["customers"].filter(self._accept), self._arrival
                )
                yield self._entries(latest_df, batch.number), _CustomerUpdateSink(
                    self._table, retention_filter
                )

        return start(
            {"customers": self._customers, **inputs},
            process_and_update_state,
            self._settings,
        )

    def recall(self, batch: MicroBatch, stream_name: str) -> DataFrame:
        """Return the state stored before ``batch`` for the customer IDs in one of its streams.

        A customer may have several rows; the one with the highest ``written_in`` is current.
        """
        state_df = self._table.unmerged(
            self._schema, before=_version_for_batch(batch.number)
        ).select(*self._served, "written_in")
        return prefilter_by_keys(
            state_df, batch[stream_name], "customer_id", batch.counts[stream_name]
        )

    def resolve(
        self,
        batch: MicroBatch,
        orders: DataFrame,
        size: int | None,
        **lookups: DataFrame,
    ) -> DataFrame:
        """Add a ``customer`` struct to ``orders`` with the customer record as of each order's arrival, or null.

        Each DataFrame in ``lookups`` has one row per customer and is joined in the same pass, regardless of order time.
        ``size`` is the batch size, or None if ``orders`` also includes unmatched orders from earlier batches.
        """
        tiebreakers = self._arrival[1:]
        state_df = self._from_the_beginning(
            self.recall(batch, "orders"), rank="written_in"
        ).drop("written_in")
        updates_df = (
            batch["customers"]
            .filter(self._accept)
            .selectExpr(*self._served, *tiebreakers, "arrived_at AS valid_from")
        )
        versions = {
            name: self._from_the_beginning(df, rank="0") for name, df in lookups.items()
        }
        versions["customer"] = updates_df.unionByName(state_df)
        return asof_join(
            orders,
            versions,
            "customer_id",
            "arrived_at",
            ["valid_from", *tiebreakers],
            size,
        )

    def _sweep(self, clock_micros: int) -> Column | None:
        """Return a predicate matching unexpired records once per TTL, or None if no eviction is due."""
        if self._lifetime is None or clock_micros < self._next_sweep_micros:
            return None
        self._next_sweep_micros = clock_micros + to_micros(self._lifetime)
        return unix_micros("arrived_at") > clock_micros - to_micros(
            self._lifetime + self._settings.disorder
        )

    def _entries(self, customers: DataFrame, batch_no: int) -> DataFrame:
        return customers.selectExpr(
            *self._served, *self._also_kept, f"CAST({batch_no} AS bigint) AS written_in"
        )

    def _from_the_beginning(self, df: DataFrame, rank: str) -> DataFrame:
        """Backdate records so they sort before all rows in the batch, breaking ties by the SQL expression ``rank``."""
        tiebreakers = (
            f"CAST({rank} AS bigint) AS {name}" for name in self._arrival[1:]
        )
        return df.selectExpr(
            "*", *tiebreakers, "TIMESTAMP '0001-01-02 00:00:00Z' AS valid_from"
        )


@dataclass(frozen=True)
class _CustomerUpdateSink:
    """A sink that upserts a batch's customer records into the state table."""

    table: UpsertTable
    retain: Column | None

    def append(self, df: DataFrame, batch_no: int) -> None:
        self.table.upsert(df, _version_for_batch(batch_no), self.retain)


def _version_for_batch(batch_no: int) -> int:
    return batch_no - SEED_BATCH + 1

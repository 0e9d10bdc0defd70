"""Monitor a running job's latency, backlog and state size against each product's service level.

Input metrics are collected with ``observe``, which avoids an extra pass over the data. They are read from the progress
report that Spark emits for each micro-batch.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import astuple, dataclass, replace
from datetime import datetime, timedelta
from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx, unix_millis
from pyspark.sql.streaming import listener

from feedloom.contracts.registry import ServiceLevel
from feedloom.operators.frames import create_local_df
from feedloom.storage.tables import UpsertTable

_log = logging.getLogger(__name__)

_DELIVERY_TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class BatchHealth:
    """Health metrics for one product in one micro-batch. Latency runs from message availability to batch commit."""

    batch_no: int
    product: str
    committed_at: datetime
    message_count: int
    batch_ms: int
    p99_latency_ms: int
    max_latency_ms: int
    backlog_count: int | None
    state_rows: int
    state_bytes: int
    p99_alert: bool
    freshness_alert: bool


_HEALTH_SCHEMA = (
    "batch_no bigint, product string, committed_at timestamp, message_count bigint, batch_ms bigint, "
    "p99_latency_ms bigint, max_latency_ms bigint, backlog_count bigint, state_rows bigint, state_bytes bigint, "
    "p99_alert boolean, freshness_alert boolean"
)


def observe_messages(
    messages: DataFrame, product: str, available_at: Column | str = "arrived_at"
) -> DataFrame:
    """Collect per-batch message count and availability time metrics for a product, leaving its messages unchanged."""
    available_ms = unix_millis(available_at)
    return messages.observe(
        product,
        count("*").alias("message_count"),
        F.min(available_ms).alias("oldest_ms"),
        percentile_approx(available_ms, 0.01, 1_000).alias("oldest_percent_ms"),
    )


def compute_batch_health(
    progress: listener.StreamingQueryProgress,
    service_levels: Mapping[str, ServiceLevel],
    state: UpsertTable | None = None,
) -> list[BatchHealth]:
    """Return health metrics for each observed product with messages in the batch.

    Backlog is reported by broker sources but not by file sources. State size is the query's Spark state store plus
    the current contents of the ``state`` table.
    """
    report = json.loads(progress.json)
    has_state_table = state is not None and state.exists()
    table_rows, table_bytes = (
        (state.unmerged().count(), state.size_in_bytes()) if has_state_table else (0, 0)
    )
    committed_at = datetime.fromisoformat(report["timestamp"]) + timedelta(
        milliseconds=report["batchDuration"]
    )
    committed_ms = round(committed_at.timestamp() * 1000)
    entries = []
    for product, metrics in sorted(report.get("observedMetrics", {}).items()):
        if product not in service_levels or not metrics["message_count"]:
            continue
        p99_ms = committed_ms - metrics["oldest_percent_ms"]
        max_ms = committed_ms - metrics["oldest_ms"]
        entries.append(
            BatchHealth(
                batch_no=report["batchId"],
                product=product,
                committed_at=committed_at,
                message_count=metrics["message_count"],
                batch_ms=report["batchDuration"],
                p99_latency_ms=p99_ms,
                max_latency_ms=max_ms,
                backlog_count=get_offset_lag(
                    report["sources"], service_levels[product].topic_in
                ),
                state_rows=table_rows
                + sum(
                    operator["numRowsTotal"] for operator in report["stateOperators"]
                ),
                state_bytes=table_bytes
                + sum(
                    operator["memoryUsedBytes"] for operator in report["stateOperators"]
                ),
                p99_alert=p99_ms >= service_levels[product].p99_limit_ms,
                freshness_alert=max_ms >= service_levels[product].freshness_limit_ms,
            )
        )
    return entries


def get_offset_lag(sources: Iterable[Mapping], topic: str) -> int | None:
    """Return a topic's offset lag summed across partitions, or None if no source reports that topic."""
    for source in sources:
        latest_offsets, end_offsets = source.get("latestOffset"), source.get(
            "endOffset"
        )
        if isinstance(latest_offsets, Mapping) and topic in latest_offsets:
            return sum(
                offset - end_offsets[topic].get(partition, 0)
                for partition, offset in latest_offsets[topic].items()
            )
    return None


def build_health_report(
    spark: SparkSession, entries: Iterable[BatchHealth], input_counts: Mapping[str, int]
) -> DataFrame:
    """Convert health entries to a DataFrame, filling missing backlog with ``input_counts`` minus messages processed."""
    remaining_counts, rows = dict(input_counts), []
    for entry in entries:
        if entry.backlog_count is None and entry.product in remaining_counts:
            remaining_counts[entry.product] -= entry.message_count
            entry = replace(entry, backlog_count=remaining_counts[entry.product])
        rows.append(astuple(entry))
    return create_local_df(spark, _HEALTH_SCHEMA, rows)


def log_health(entry: BatchHealth) -> None:
    _log.log(
        logging.WARNING if entry.p99_alert or entry.freshness_alert else logging.INFO,
        "%s",
        entry,
    )


class HealthListener(listener.StreamingQueryListener):
    """Sends per-batch health metrics to ``reporter`` for observed queries that run inside its ``with`` block."""

    def __init__(
        self,
        spark: SparkSession,
        service_levels: Mapping[str, ServiceLevel],
        reporter: Callable[[BatchHealth], None] = log_health,
        state: UpsertTable | None = None,
    ):
        self._streams = spark.streams
        self._levels = service_levels
        self._report = reporter
        self._state = state
        self._ended: dict[str, Event] = {}

    def __enter__(self) -> None:
        self._streams.addListener(self)

    def __exit__(self, *_: object) -> None:
        # Events are delivered asynchronously; a stopped query's final progress events may still be in flight.
        active_run_ids = {str(query.runId) for query in self._streams.active}
        for run_id in self._ended.keys() - active_run_ids:
            self._ended[run_id].wait(_DELIVERY_TIMEOUT_SECONDS)
        self._streams.removeListener(self)

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        self._ended[str(event.runId)] = Event()

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        for entry in compute_batch_health(event.progress, self._levels, self._state):
            self._report(entry)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        self._ended.setdefault(str(event.runId), Event()).set()

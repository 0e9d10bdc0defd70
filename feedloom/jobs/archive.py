"""Read the topic archive and expire old messages while keeping every retained day replayable.

From before the retention cutoff, a replay needs only each customer's latest record. Expiry commits those messages
together with the cutoff in a single rename. Readers then skip the older partitions, which :func:`list_expired_folders`
lists for the store's retention policy. No partition is rewritten, so archiving can run concurrently.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from feedloom.contracts import CUSTOMER, CUSTOMERS
from feedloom.functions.instants import to_micros
from feedloom.operators.decode import decode
from feedloom.operators.enrich import latest_customers
from feedloom.operators.frames import union_labelled
from feedloom.sources.feeds import MESSAGE_SCHEMA, TOPIC_ARRIVAL_COLUMNS
from feedloom.storage.files import Location
from feedloom.storage.scratch import materialize
from feedloom.storage.tables import SnapshotTable

_SCHEMA = f"{MESSAGE_SCHEMA}, feed string, arrival_day date"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def read_archive(archive: Location) -> DataFrame:
    """Read the committed, unexpired messages. Filter by ``feed`` to get the input for any job or replay."""
    messages = archive.spark.read.schema(_SCHEMA).parquet(archive.path)
    baseline = _get_baseline_table(archive).current()
    cutoff = _get_retention_cutoff(baseline)
    if cutoff is None:
        return messages
    retained = messages.filter(
        (col("arrival_day") >= cutoff.date()) & (col("arrived_at") >= cutoff)
    )
    return retained.unionByName(
        archive.spark.read.schema(_SCHEMA).parquet(baseline.path)
    )


def expire_archive(archive: Location, cutoff: datetime) -> DataFrame:
    """Expire messages before ``cutoff``, except each customer's latest decodable one. The cutoff never moves back.

    Returns one row per ``feed`` with its ``kept_count`` and ``removed_count``.
    """
    messages = read_archive(archive)
    current_cutoff = _get_retention_cutoff(_get_baseline_table(archive).current())
    if current_cutoff is None or current_cutoff < cutoff:
        old_customers = messages.filter(
            (col("feed") == CUSTOMERS.name) & (col("arrived_at") < cutoff)
        )
        decoded = decode(old_customers, CUSTOMER).select(
            *messages.columns, "customer_id"
        )
        with _get_baseline_table(archive).next_version() as staging:
            latest_customers(decoded, TOPIC_ARRIVAL_COLUMNS).drop(
                "customer_id"
            ).write.parquet(staging.path)
            (staging / "_horizon" / str(to_micros(cutoff - _EPOCH))).make_folder()
    combined = union_labelled(
        {
            "before": messages.select("feed"),
            "after": read_archive(archive).select("feed"),
        },
        "state",
    )
    kept_count, total_count = (
        count_if(col("state") == state) for state in ("after", "before")
    )
    return materialize(
        combined.groupBy("feed").agg(
            kept_count.alias("kept_count"),
            (total_count - kept_count).alias("removed_count"),
        )
    )


def list_expired_folders(archive: Location) -> list[str]:
    """List the expired partitions and superseded baselines that :func:`read_archive` no longer reads."""
    cutoff = _get_retention_cutoff(_get_baseline_table(archive).current())
    if cutoff is None:
        return []
    partitions = (
        archive / feed / day
        for feed in archive.children()
        for day in (archive / feed).children()
    )
    return [
        day.path for day in partitions if day.name < f"arrival_day={cutoff.date()}"
    ] + _get_baseline_table(archive).superseded()


def _get_baseline_table(archive: Location) -> SnapshotTable:
    return SnapshotTable(archive / "_baseline")


def _get_retention_cutoff(baseline: Location) -> datetime | None:
    markers = (baseline / "_horizon").children()
    return _EPOCH + timedelta(microseconds=int(markers[0])) if markers else None

"""Migrate the continuous job to a new checkpoint by exporting its customer state and read positions as plain tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from feedloom.operators.frames import union_labelled
from feedloom.sources.feeds import TOPIC_ARRIVAL_COLUMNS
from feedloom.storage.files import Location
from feedloom.storage.tables import UpsertTable, VersionedFolder
from feedloom.streaming.customer_state import SEED_BATCH, customer_table
from feedloom.streaming.runner import StreamSettings


class UnfinishedBatchError(RuntimeError):
    """Raised when a job stopped mid-batch, so its state, read positions and outputs may be inconsistent."""


@dataclass(frozen=True)
class StateExport(VersionedFolder):
    """The latest state export in a versioned folder."""

    def customers(self) -> DataFrame:
        """Read each customer's record and position. ``carried_over`` marks records that come from the seed state."""
        return self.folder.spark.read.parquet((self.current() / "customers").path)

    def positions(self) -> DataFrame:
        """Read the maximum consumed ``offset_no`` and ``arrived_at`` per ``feed`` and ``partition_no``."""
        return self.folder.spark.read.parquet((self.current() / "positions").path)

    def unread(self, messages: DataFrame, feed: str) -> DataFrame:
        """Return the feed's messages that are past their partition's exported position.

        Brokers deliver in offset order and replays in timestamp order. The two can differ, so a message is unread if
        either its offset or its timestamp is past the position.
        """
        positions_df = (
            self.positions()
            .filter(col("feed") == feed)
            .select(struct(*TOPIC_ARRIVAL_COLUMNS).alias("seen"))
        )
        is_consumed = "partition_no = seen.partition_no AND offset_no <= seen.offset_no AND arrived_at <= seen.arrived_at"
        return messages.join(positions_df, expr(is_consumed), "left_anti")


def export_state(settings: StreamSettings, folder: Location) -> StateExport:
    """Atomically export a stopped job's customers and positions. No topic is read, and the checkpoint stays usable."""
    last_started, last_committed = (
        max(map(int, (settings.checkpoint / "query" / log).children()), default=None)
        for log in ("offsets", "commits")
    )
    if last_committed is None or last_started != last_committed:
        raise UnfinishedBatchError(
            f"run the job at {settings.checkpoint.path} until it is idle before exporting it"
        )
    export = StateExport(folder)
    customers = (
        customer_table(settings)
        .read()
        .withColumn("carried_over", col("written_in") == SEED_BATCH)
    )
    with export.next_version() as staging:
        customers.drop("written_in").write.parquet((staging / "customers").path)
        position_table(settings).read().write.parquet((staging / "positions").path)
    return export


def position_table(settings: StreamSettings) -> UpsertTable:
    """Return the table of a job's read positions, a sink for each batch's :func:`select_positions` output."""

    def get_max_positions(df: DataFrame) -> DataFrame:
        max_exprs = (F.max(name).alias(name) for name in ("offset_no", "arrived_at"))
        return df.groupBy("feed", "partition_no").agg(*max_exprs)

    return UpsertTable(settings.checkpoint / "positions", get_max_positions)


def select_positions(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return union_labelled(
        {
            name: messages.select(*TOPIC_ARRIVAL_COLUMNS)
            for name, messages in feeds.items()
        },
        "feed",
    )

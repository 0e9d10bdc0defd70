"""Buffer rows across micro-batches until their key receives an update or their ``deadline_at`` passes.

Pending rows are stored in a table, not as a list in keyed state, because a single key may have any number of them. The
table is a changelog. A row is written once, when it is buffered, and a negative entry retracts it if it is released
early. Expiry needs no entry, since each version records the clock at which it was written. A batch therefore shuffles
and writes only the rows it affects, regardless of how many are pending.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    lit,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from feedloom.functions.instants import to_micros
from feedloom.operators.joins import prefilter_by_keys
from feedloom.storage.files import Location
from feedloom.storage.tables import UpsertTable
from feedloom.streaming.runner import MicroBatch

# The batch and task that wrote a row. Only duplicates from the same writer share an entry, which bounds entry size.
_WRITER_ID_TYPE = "struct<batch_no: bigint, task_no: int>"
_MIN_CLOCK_MICROS = -(1 << 62)


class PendingBuffer:
    """A changelog of pending rows stored under ``folder``. Expired rows are purged once per ``sweep_interval``."""

    def __init__(self, folder: Location, sweep_interval: timedelta = timedelta(days=1)):
        self.ledger = UpsertTable(folder, _net_entries)
        self._sweep_micros = max(1, to_micros(sweep_interval))

    def visit(self, batch: MicroBatch) -> BufferBatch:
        """Return the buffer as of the start of ``batch``. A replayed batch sees the same state as its first attempt."""
        return BufferBatch(self.ledger, batch, self._sweep_micros)

    def close(self) -> tuple[DataFrame, int]:
        """Close the buffer and return its pending rows and last batch number. Later batches will not see these rows."""
        (self.ledger.current() / "_CLOSED").make_folder()
        entries = self.ledger.unmerged().filter(
            ~_is_expired(_read_clock(self.ledger.current()))
        )
        return _pending_rows(entries).drop("ticket"), self.ledger.version() - 1


class BufferBatch:
    """One micro-batch's view of a :class:`PendingBuffer`, and the sink for its :meth:`changes`."""

    def __init__(self, ledger: UpsertTable, batch: MicroBatch, sweep_micros: int):
        previous = ledger.newest_before(batch.number + 1)
        self._ledger = ledger
        self._batch = batch
        self._starts_empty = previous is None or (previous / "_CLOSED").exists()
        self._since = _MIN_CLOCK_MICROS if previous is None else _read_clock(previous)
        self._clock = (
            max(self._since, batch.clock_micros) if batch.size else self._since
        )
        self._sweeps = self._clock // sweep_micros > self._since // sweep_micros

    @property
    def is_overdue(self) -> Column:
        """True for a row whose deadline is earlier than the maximum ``arrived_at`` seen so far."""
        return _is_expired(self._clock)

    def joined_by(self, new_rows: DataFrame, key: str, stream: str) -> DataFrame:
        """Union ``new_rows`` with at least the pending rows that are overdue or whose ``key`` appears in ``stream``.

        The added ``ticket`` column holds the writer ID and is null for new rows.
        """
        new_rows = new_rows.withColumn("ticket", lit(None).cast(_WRITER_ID_TYPE))
        if self._starts_empty:
            return new_rows
        schema = new_rows.withColumn("copies", lit(1).cast("long")).schema
        entries = self._ledger.unmerged(schema, before=self._batch.number + 1).filter(
            ~_is_expired(self._since)
        )
        candidates = prefilter_by_keys(
            entries.filter(~self.is_overdue),
            self._batch[stream],
            key,
            self._batch.counts[stream],
        )
        return new_rows.unionByName(
            _pending_rows(entries.filter(self.is_overdue).unionByName(candidates))
        )

    def changes(
        self, df: DataFrame, columns: Sequence[str], is_pending: Column
    ) -> DataFrame:
        """Return changelog entries that insert new rows matching ``is_pending`` and retract rows released early.

        ``df`` is the result of :meth:`joined_by`, and ``columns`` are the original columns of the new rows.
        """
        is_new = col("ticket").isNull()
        writer_id = struct(lit(self._batch.number), spark_partition_id()).cast(
            _WRITER_ID_TYPE
        )
        return df.filter((is_pending == is_new) & ~self.is_overdue).select(
            *columns,
            coalesce("ticket", writer_id).alias("ticket"),
            when(is_new, 1).otherwise(-1).cast("long").alias("copies"),
        )

    def append(self, df: DataFrame, batch_no: int) -> None:
        if self._starts_empty:
            retain = col("ticket.batch_no") == batch_no
        else:
            retain = ~self.is_overdue if self._sweeps else None
        self._ledger.upsert(df, batch_no + 1, retain, marker=f"_clock/{self._clock}")


def _is_expired(clock_micros: int) -> Column:
    return unix_micros("deadline_at") < clock_micros


def _read_clock(version_dir: Location) -> int:
    return int((version_dir / "_clock").children()[0])


def _net_entries(entries: DataFrame) -> DataFrame:
    """Sum the entries for each row. The row is carried separately because grouping keys normalize -0.0 to 0.0."""
    row = struct(*entries.drop("copies").columns)
    net_counts = entries.groupBy(row).agg(
        first(row).alias("_row"), F.sum("copies").alias("copies")
    )
    return net_counts.filter("copies != 0").select("_row.*", "copies")


def _pending_rows(entries: DataFrame) -> DataFrame:
    return (
        _net_entries(entries)
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("copies")
    )

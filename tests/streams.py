"""Feed test-defined micro-batches to a streaming job, restarting it from its checkpoint for each batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.sources.feeds import SCHEMAS
from feedloom.storage.files import Location
from feedloom.storage.tables import AppendTable, Sink
from feedloom.streaming.runner import StreamSettings, drain
from tests.feeds import write_file


class StagedInput:
    """Streaming input with one source folder per table. Rows are queued by arrival time, then by table order."""

    def __init__(self, folder: Location, **tables: list[dict]):
        self._folder = folder
        self._deliveries = 0
        self.settings = StreamSettings(
            folder / "checkpoint", "0 seconds", state_partitions=2
        )
        table_rank = {name: index for index, name in enumerate(tables)}

        def arrival_sort_key(entry: tuple[str, dict]) -> tuple:
            name, row = entry
            tiebreakers = (
                row.get(column, 0)
                for column in ("record_no", "partition_no", "offset_no")
            )
            return row["arrived_at"], table_rank[name], *tiebreakers

        self.pending = sorted(
            ((name, row) for name, rows in tables.items() for row in rows),
            key=arrival_sort_key,
        )
        for name in tables:
            (folder / name).make_folder()

    def __getitem__(self, table: str) -> DataFrame:
        return self._folder.spark.readStream.schema(SCHEMAS[table]).parquet(
            (self._folder / table).path
        )

    def table(self, name: str) -> AppendTable:
        return AppendTable(self._folder / name)

    def run(
        self,
        start_query: Callable[[], StreamingQuery],
        until: datetime | int | None = None,
    ) -> StreamingQuery:
        """Write pending rows up to ``until`` (exclusive timestamp, row count, or None for all) and run until idle."""
        count = (
            sum(row["arrived_at"] < until for _, row in self.pending)
            if isinstance(until, datetime)
            else until
        )
        batch, self.pending = self.pending[:count], (
            [] if count is None else self.pending[count:]
        )
        self._deliveries += 1
        for table in {name for name, _ in batch}:
            rows = [row for name, row in reversed(batch) if name == table]
            write_file(
                Path(self._folder.path, table, f"{self._deliveries}.parquet"),
                table,
                rows,
            )
        return drain(start_query())


@dataclass
class FlakySink:
    """A sink wrapper that raises while ``down`` is set, either before or after writing."""

    sink: Sink
    after_writing: bool = False
    down: bool = False

    def append(self, df: DataFrame, batch_no: int) -> None:
        if self.after_writing or not self.down:
            self.sink.append(df, batch_no)
        if self.down:
            raise OSError("the sink is down")


def state_rows(query: StreamingQuery) -> int:
    """Return the number of rows in the query's state store after its last batch."""
    return (
        [progress for progress in query.recentProgress if progress.stateOperators][-1]
        .stateOperators[0]
        .numRowsTotal
    )

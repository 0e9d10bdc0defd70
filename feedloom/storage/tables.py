"""File-based output tables with atomic commits.

Spark's overwrite mode clears a folder before writing the new data, so a failed run destroys the previous result.
These tables write to a hidden staging folder and commit it as a new numbered part with a single rename. Committed
parts are immutable, and data from earlier runs is never deleted; ``superseded()`` lists the paths that a retention
policy may remove. Like Spark checkpoints, this requires a file system with atomic folder renames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from feedloom.operators.frames import create_local_df
from feedloom.parallel import run_in_parallel
from feedloom.storage.files import Location


class Sink(Protocol):
    """Receives the output of a streaming job. The last batch may be redelivered after a restart."""

    def append(self, df: DataFrame, batch_no: int) -> None: ...


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same part."""


@contextmanager
def publishing(target: Location) -> Iterator[Location]:
    """Yield a hidden staging folder and rename it to ``target`` if the block succeeds."""
    staging = target.parent / f"_staging-{uuid4().hex}"
    yield staging
    if not target.exists():
        staging.rename_to(target)
    # If the target was created concurrently, the rename moves the staging folder inside it, where it stays hidden.
    if staging.exists() or (target / staging.name).exists():
        raise ConcurrentWriteError(f"{target.path} was published by another writer")


def list_part_numbers(folder: Location, partition_column: str) -> list[int]:
    """Return the numbers of the ``<partition_column>=<n>`` subfolders in ascending order."""
    return sorted(
        int(name.partition("=")[2])
        for name in folder.children()
        if name.startswith(f"{partition_column}=")
    )


@dataclass(frozen=True)
class AppendTable:
    """An exactly-once sink: a plain Parquet table with one ``batch_no`` partition per micro-batch.

    Negative batch numbers are available for rows written outside a micro-batch. Only the first query to write to the
    table may use it, because another query's batches would be mistaken for retries.
    """

    folder: Location

    def append(self, df: DataFrame, batch_no: int) -> None:
        self._claim()
        if not self.has_batch(batch_no):
            with publishing(self.folder / f"batch_no={batch_no}") as staging:
                df.write.parquet(staging.path)
        elif 0 <= batch_no < self.batches()[-1]:
            # Only the last batch is ever retried. Skipping an earlier one would silently lose new rows.
            raise ConcurrentWriteError(
                f"{self.folder.path} was written by a query with another checkpoint"
            )

    def has_batch(self, batch_no: int) -> bool:
        return (self.folder / f"batch_no={batch_no}").exists()

    def batches(self) -> list[int]:
        return list_part_numbers(self.folder, "batch_no")

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(self.folder.path)

    def _claim(self) -> None:
        query_id = self.folder.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        owner_folder = self.folder / "_query"
        if query_id is not None and not (owner_folder / query_id).exists():
            if owner_folder.children():
                raise ConcurrentWriteError(
                    f"{self.folder.path} was written by a query with another checkpoint"
                )
            (owner_folder / query_id).make_folder()


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of ``version=<n>`` parts, numbered from 1."""

    folder: Location

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        return max(list_part_numbers(self.folder, "version"), default=0)

    def current(self) -> Location:
        """Return the location of the latest version."""
        return self._part(self.version())

    def next_version(self) -> AbstractContextManager[Location]:
        """Return a context manager that yields a staging folder and commits it as the next version on success."""
        return publishing(self._part(self.version() + 1))

    def _part(self, version: int) -> Location:
        return self.folder / f"version={version}"


@dataclass(frozen=True)
class SnapshotTable(VersionedFolder):
    """A table that is fully replaced on each write. Readers see the latest version."""

    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    schema: str | None = None

    def replace(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Commit ``df`` as a new snapshot. ``verify`` receives the staged data and can raise to abort the commit."""
        with self.next_version() as staging:
            df.write.format(self.file_format).partitionBy(*self.partition_by).save(
                staging.path
            )
            if verify is not None:
                verify(self._read(staging))

    def read(self) -> DataFrame:
        return self._read(self.current())

    def superseded(self) -> list[str]:
        return [
            self._part(version).path
            for version in list_part_numbers(self.folder, "version")[:-1]
        ]

    def _read(self, part: Location) -> DataFrame:
        return part.spark.read.load(part.path, self.file_format, self.schema)


def replace_all(*outputs: tuple[DataFrame, SnapshotTable]) -> None:
    """Replace multiple snapshot tables in parallel."""
    run_in_parallel(*(partial(table.replace, df) for df, table in outputs))


@dataclass(frozen=True)
class DailyTable(VersionedFolder):
    """A table partitioned by ``arrival_day`` that supports overwriting or appending to individual partitions.

    ``schema`` excludes the partition column.
    """

    schema: str

    def replace_days(
        self, df: DataFrame, first_day: date | None = None, last_day: date | None = None
    ) -> None:
        """Overwrite an inclusive date range with ``df``. Either bound may be omitted."""
        active_paths, _ = self._day_folders()
        self.put_days(
            df,
            [
                day
                for day in active_paths
                if (first_day or date.min) <= day <= (last_day or date.max)
            ],
        )

    def put_days(self, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``days``."""
        with self.next_version() as staging:
            self._write(df, staging)
            for name in {f"arrival_day={day}" for day in days}.difference(
                staging.children()
            ):
                (staging / name).make_folder()

    def add(self, df: DataFrame) -> None:
        """Append the rows of ``df`` to their daily partitions."""
        with self.next_version() as staging:
            self._write(df, staging)
            (staging / "_ADDITION").make_folder()

    def read(self) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, arrival_day date"
        active_paths, _ = self._day_folders()
        if not active_paths:
            return create_local_df(spark, schema)
        paths = [path for day_paths in active_paths.values() for path in day_paths]
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
            .drop("version")
        )

    def superseded(self) -> list[str]:
        return self._day_folders()[1]

    def _day_folders(self) -> tuple[dict[date, list[str]], list[str]]:
        """Return the active partition paths by day and the list of superseded paths."""
        active_paths: dict[date, list[str]] = {}
        superseded_paths = []
        for version in list_part_numbers(self.folder, "version"):
            part = self._part(version)
            is_overwrite = not (part / "_ADDITION").exists()
            for name in part.children():
                day = date.fromisoformat(name.removeprefix("arrival_day="))
                if is_overwrite:
                    superseded_paths += active_paths.pop(day, [])
                active_paths.setdefault(day, []).append((part / name).path)
        return active_paths, superseded_paths

    @staticmethod
    def _write(df: DataFrame, staging: Location) -> None:
        # Rebalance to coalesce small partitions into fewer files and split large ones across tasks.
        df.hint("rebalance", "arrival_day").write.partitionBy("arrival_day").parquet(
            staging.path
        )


@dataclass(frozen=True)
class UpsertTable(VersionedFolder):
    """A merge-on-read table with one row per key. Upsert cost scales with load size rather than table size.

    ``merge`` reduces its input to one row per key. It must be associative, commutative and, unless loads specify a
    version, idempotent. This makes late and replayed loads safe.

    A part is compacted only when the combined size of the newer parts reaches its own. Small loads therefore avoid
    rewriting a large table, and both the parts per read and the rewrites per row grow logarithmically. Parts written
    by this instance are deleted one load after they are compacted.
    """

    merge: Callable[[DataFrame], DataFrame]
    _written: set[int] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        retain: Column | None = None,
        marker: str | None = None,
    ) -> None:
        """Upsert ``df`` as ``version``, which defaults to the next one. Do nothing if that version is already active.

        If ``retain`` is set, rewrite the whole table, keeping only rows that match the condition. ``marker`` names a
        hidden, empty folder that is committed atomically with the new part.
        """
        parts = self._live_parts()
        version = version or max(parts, default=0) + 1
        if version in parts:
            return
        parts_to_compact = self._outgrown(parts) if retain is None else parts
        if parts_to_compact:
            df = df.unionByName(
                df.sparkSession.read.schema(df.schema).parquet(
                    *self._paths(parts_to_compact)
                )
            )
        merged_df = self.merge(df)
        with publishing(self._part(version)) as staging:
            (merged_df if retain is None else merged_df.filter(retain)).write.parquet(
                staging.path
            )
            for base_version in parts[len(parts_to_compact) :]:
                (staging / "_rests_on" / str(base_version)).make_folder()
            if marker is not None:
                (staging / marker).make_folder()
        for superseded_version in self._written.difference(parts):
            self._part(superseded_version).remove()
        self._written.intersection_update(parts)
        self._written.add(version)

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Upsert a micro-batch when used as a sink. Replaying a batch is idempotent."""
        self.upsert(df)

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down below the merge."""
        return (
            self.unmerged()
            if len(self._live_parts()) == 1
            else self.merge(self.unmerged())
        )

    def unmerged(
        self, schema: StructType | str | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the stored rows, including superseded ones, optionally as they were just ``before`` a version.

        ``schema`` is required if there are no parts to read.
        """
        reader = self.folder.spark.read
        return (reader.schema(schema) if schema else reader).parquet(
            *self._paths(self._live_parts(before))
        )

    def newest_before(self, version: int) -> Location | None:
        """Return the latest part written before ``version``, or None if there is none."""
        return next(map(self._part, self._live_parts(version)), None)

    def size_in_bytes(self) -> int:
        return sum(
            self._part(version).size_in_bytes() for version in self._live_parts()
        )

    def superseded(self) -> list[str]:
        return self._paths(
            set(list_part_numbers(self.folder, "version")).difference(
                self._live_parts()
            )
        )

    def _paths(self, versions: Iterable[int]) -> list[str]:
        return [self._part(version).path for version in sorted(versions)]

    def _live_parts(self, before: int | None = None) -> list[int]:
        """Return the versions of the active parts, which together cover all loads, newest first."""
        versions = [
            n
            for n in list_part_numbers(self.folder, "version")
            if before is None or n < before
        ]
        if not versions:
            return []
        return sorted(
            [
                versions[-1],
                *map(int, (self._part(versions[-1]) / "_rests_on").children()),
            ],
            reverse=True,
        )

    def _outgrown(self, parts: list[int]) -> list[int]:
        sizes = [self._part(version).size_in_bytes() for version in parts]
        return parts[
            : max(
                (n + 1 for n in range(1, len(parts)) if sum(sizes[:n]) >= sizes[n]),
                default=0,
            )
        ]

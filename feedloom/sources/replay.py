"""Replay stored feeds as streams in their original arrival order."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from feedloom.operators.frames import union_all
from feedloom.session import shuffle_partitions
from feedloom.storage.files import Location

_MIN_ROWS_PER_FILE = 15_000
_MAX_ROWS_PER_FILE = 2_000_000
_MAX_FILES_PER_CORE = 4


class Replay:
    """Replays tables as synchronized streams, for reprocessing historical data with a streaming job.

    With independent file sources, orders could be read before their customers. To prevent this, all feeds are
    partitioned into the same arrival ranges. Each feed gets exactly one file per range, possibly empty, and each source
    reads the same number of files per trigger. Timestamp ties are broken by the order of ``feeds``. A micro-batch is
    limited to a few bounded ranges per core, so large feeds need more than ``batches`` batches.
    """

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        arrival: Sequence[str],
        folder: Location,
        batches: int = 3,
    ):
        self._folder = folder
        self._columns = {name: feed.columns for name, feed in feeds.items()}
        self._order = [arrival[0], "feed_no", *arrival[1:]]
        self._pending = union_all(
            feed.selectExpr("*", f"{n} AS feed_no")
            for n, feed in enumerate(feeds.values())
        )
        self._pending_rows = self._pending.count()
        self._rows_per_batch, self.files_per_batch = _batch_size(
            folder.spark, self._pending_rows, batches
        )
        self._deliveries = 0
        self._file_clock = int(time.time())
        # A file source can only be created if its glob pattern matches an existing path.
        for feed_folder in self._feed_folders(folder / "delivery-0"):
            feed_folder.make_folder()

    def stream(self, feed_name: str) -> DataFrame:
        """Return the delivered rows of one feed as a streaming DataFrame."""
        files = (
            self._folder
            / "delivery-*"
            / f"feed_no={list(self._columns).index(feed_name)}"
        )
        reader = files.spark.readStream.schema(
            self._pending.select(*self._columns[feed_name]).schema
        )
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        ).parquet(files.path)

    def deliver(self, before: datetime | None = None) -> Replay:
        """Deliver all pending rows, or those that arrived ``before`` a cutoff. Call only while no job is running."""
        is_due = lit(True) if before is None else col(self._order[0]) < lit(before)
        df, self._pending = self._pending.filter(is_due), self._pending.filter(~is_due)
        row_count = self._pending_rows if before is None else df.count()
        self._pending_rows -= row_count
        self._deliveries += 1
        delivery = self._folder / f"delivery-{self._deliveries}"
        num_files = self.files_per_batch * max(
            1, round(row_count / self._rows_per_batch)
        )
        # Use the input partition ID as the last sort key so that large groups of identical rows can be split.
        ranges = df.withColumn("_source", spark_partition_id()).repartitionByRange(
            num_files, *self._order, "_source"
        )
        ranges.drop("_source").write.option("maxRecordsPerFile", 0).partitionBy(
            "feed_no"
        ).parquet(delivery.path)
        self._line_up(delivery)
        return self

    def _feed_folders(self, delivery: Location) -> list[Location]:
        return [
            delivery / f"feed_no={feed_no}" for feed_no in range(len(self._columns))
        ]

    def _line_up(self, delivery: Location) -> None:
        """Align the feeds by adding empty files for missing ranges and setting modification times in range order.

        The file source reads files in modification time order. Range numbers are parsed from the file names.
        """
        folders = self._feed_folders(delivery)
        files_by_feed = [
            {int(name.split("-")[1]): name for name in folder.children()}
            for folder in folders
        ]
        for range_no in sorted(set().union(*files_by_feed)) or [0]:
            self._file_clock += 1
            for folder, files_by_range in zip(folders, files_by_feed):
                file = folder / files_by_range.get(range_no, f"part-{range_no}-empty")
                if range_no not in files_by_range:
                    file.create_file(b"")
                file.set_modified(self._file_clock)


def replay_unordered(df: DataFrame, folder: Location, batches: int = 3) -> DataFrame:
    """Replay a table in bounded micro-batches without a shuffle, for jobs that do not depend on row order."""
    rows_per_batch, files_per_batch = _batch_size(
        folder.spark, row_count := df.count(), batches
    )
    df.write.option(
        "maxRecordsPerFile", ceil(rows_per_batch / files_per_batch)
    ).parquet(folder.path)
    # Each task's last file is only partly full, so size the batches from the actual file count.
    max_files = ceil(len(folder.children()) / max(1, round(row_count / rows_per_batch)))
    return (
        folder.spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder.path)
    )


def split_into_loads(df: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split a log into ``num_loads`` loads covering equal ``arrived_at`` intervals, oldest first."""
    arrival_micros = unix_micros("arrived_at")
    first, last = (
        bound or 0
        for bound in df.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    bounds = [
        timestamp_micros(lit(first + (last + 1 - first) * n // num_loads))
        for n in range(num_loads + 1)
    ]
    return [
        df.filter((col("arrived_at") >= start) & (col("arrived_at") < end))
        for start, end in pairwise(bounds)
    ]


def _batch_size(spark: SparkSession, row_count: int, batches: int) -> tuple[int, int]:
    """Return the number of rows and files per micro-batch.

    Jobs use one state partition per file, and each task reports a metric for every state partition. This traffic is
    quadratic in the file count, so the file count scales with cluster size rather than input size.
    """
    cores = spark.sparkContext.defaultParallelism
    max_files = min(max(cores, shuffle_partitions(spark)), _MAX_FILES_PER_CORE * cores)
    rows_per_batch = max(
        1, min(ceil(row_count / batches), max_files * _MAX_ROWS_PER_FILE)
    )
    return rows_per_batch, min(max_files, ceil(rows_per_batch / _MIN_ROWS_PER_FILE))

"""Compact the small files of a streaming sink into a table partitioned by day."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, unix_date, xxhash64

from feedloom.functions.instants import utc_day
from feedloom.operators.frames import create_local_df
from feedloom.storage.files import Location
from feedloom.storage.tables import SnapshotTable

DEFAULT_FILE_BYTES = 256 << 20
_MAX_ROWS_PER_SHARED_TASK = 500_000


class CountMismatchError(RuntimeError):
    """Raised when the compacted row count differs from the number of distinct keys in the source."""


def compact_by_day(
    source: Location,
    schema: str,
    key_columns: Sequence[str],
    target: Location,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
) -> SnapshotTable:
    """Overwrite the table at ``target`` with the deduplicated rows of ``source``, partitioned by ``arrival_day``.

    The new version is committed only if its row count equals the source's distinct count of ``key_columns``, so
    both missing and conflicting rows fail the job. The source is not modified.
    """
    records = (
        source.spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(source.path)
    )
    expected = records.select(*key_columns).distinct().count()

    def verify_row_count(written: DataFrame) -> None:
        if (actual := written.count()) != expected:
            raise CountMismatchError(
                f"{source.path} holds {expected} records, but {actual} rows were written"
            )

    # Deduplicate on a content hash: grouping by the raw values would normalize -0.0 to 0.0.
    deduplicated = (
        records.withColumn("_content", xxhash64("*"))
        .dropDuplicates([*key_columns, "_content"])
        .drop("_content")
    )
    day = utc_day("arrived_at")
    daily_counts = (
        records.groupBy(unix_date(day).alias("_day")).count().orderBy("_day").collect()
    )
    num_tasks, assignments = _assign_days_to_tasks(
        daily_counts, source.size_in_bytes() / target_file_bytes
    )
    task_lookup = broadcast(
        create_local_df(
            source.spark, "_day int, _first_task int, _files int", assignments
        )
    )
    partition_id = col("_first_task") + pmod(
        xxhash64(*key_columns), col("_files")
    ).cast("int")
    repartitioned = deduplicated.join(
        task_lookup, unix_date(day).eqNullSafe(col("_day"))
    ).repartitionById(max(1, num_tasks), partition_id)
    compacted = repartitioned.drop(*task_lookup.columns).withColumn("arrival_day", day)
    table = SnapshotTable(
        target, partition_by=["arrival_day"], schema=f"{schema}, arrival_day date"
    )
    table.replace(
        compacted.sortWithinPartitions("arrival_day", *key_columns), verify_row_count
    )
    return table


def _assign_days_to_tasks(
    daily_counts: Sequence[tuple[int | None, int]], estimated_files: float
) -> tuple[int, list[tuple]]:
    """Return the number of write tasks and a (day, first task, file count) tuple for each day.

    A task sorts everything it writes, so it gets either one file or a few small days, never a file's worth of days.
    ``estimated_files`` is the total input size divided by the target file size.
    """
    total_rows = sum(row_count for _, row_count in daily_counts)
    num_tasks = 0
    remaining_capacity = 0
    assignments = []
    for day, row_count in daily_counts:
        num_files = max(1, ceil(estimated_files * row_count / total_rows))
        if num_files > 1 or row_count > remaining_capacity:
            num_tasks += num_files
            remaining_capacity = _MAX_ROWS_PER_SHARED_TASK if num_files == 1 else 0
        remaining_capacity -= row_count
        assignments.append((day, num_tasks - num_files, num_files))
    return num_tasks, assignments

"""Readers for bounded feeds stored as UTF-8 JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

# The lower 33 bits of monotonically_increasing_id() hold the row index within a task.
_ROW_IN_TASK_MASK = (1 << 33) - 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as raw ``payload``, ``char_count`` and ``source_file``, including empty and duplicate lines."""
    return spark.read.text(path).selectExpr(
        "value AS payload",
        "length(value) AS char_count",
        "_metadata.file_path AS source_file",
    )


def read_text_messages(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Read lines as raw messages of ``topic`` so that any job can consume them.

    Each file maps to one topic partition, and its modification time is used as the arrival time. Offsets increase
    within a file but are not contiguous: they start at the byte offset of each task's split, so large files can be
    read in parallel without a sort.
    """
    row_in_task = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
    return spark.read.text(path).select(
        xxhash64("_metadata.file_path").alias("partition_no"),
        (col("_metadata.file_block_start") + row_in_task).alias("offset_no"),
        lit(topic).alias("topic"),
        lit(None).cast("string").alias("msg_key"),
        col("value").alias("payload"),
        col("_metadata.file_modification_time").alias("arrived_at"),
    )

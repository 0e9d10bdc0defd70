"""Deduplicate a stream, dropping duplicates and resends that arrive within a time gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.instants import to_interval_string, micros_between, to_micros
from feedloom.storage.tables import Sink
from feedloom.streaming.runner import MicroBatch, Outputs, StreamSettings, start


def start_dedupe(
    records: DataFrame,
    key_columns: Sequence[str],
    kept: Sink,
    settings: StreamSettings,
    gap: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Drop a record if another with the same ``key_columns``, emitted or not, arrived at most ``gap`` before it.

    ``dropDuplicatesWithinWatermark`` measures from the first record rather than the previous one, and its result
    depends on batch boundaries. A session window would delay each record until its session closes.

    Instead, time is divided into buckets of length ``gap``. Only the first record per key in a bucket is a candidate,
    and it is kept if no record in the previous bucket arrived within ``gap`` of it. A sliding window aggregates both
    buckets, so a record is emitted in the batch it arrives in, and the watermark evicts the window soon after. Records
    that arrive after their window is evicted cannot be deduplicated and are written to ``settings.late_rows``.
    """
    gap_micros = to_micros(gap)
    in_second_bucket = micros_between("window.start", "arrived_at") >= gap_micros
    # Grouping normalizes -0.0 to 0.0, so read floating-point values from the aggregated struct instead of the key.
    non_float_keys = [
        name
        for name, dtype in records.dtypes
        if name in key_columns and dtype not in ("double", "float")
    ]
    value_columns = [
        name
        for name in records.columns
        if name not in (*non_float_keys, "arrived_at", "record_no")
    ]
    windowed_df = (
        settings.with_watermark(records)
        .withColumn(
            "window",
            window("arrived_at", to_interval_string(2 * gap), to_interval_string(gap)),
        )
        .groupBy("window", *key_columns)
        .agg(
            F.min(
                when(
                    in_second_bucket, struct("arrived_at", "record_no", *value_columns)
                )
            ).alias("first"),
            count_if(in_second_bucket).alias("_arrivals"),
            F.max(when(~in_second_bucket, col("arrived_at"))).alias("_previous_at"),
        )
    )
    first_arrivals_df = windowed_df.filter("_arrivals > 0").select(
        *(
            name if name in non_float_keys else f"first.{name}"
            for name in records.columns
        ),
        "_arrivals",
        "_previous_at",
    )
    arrival_micros = unix_micros("arrived_at")
    group_key = struct(
        (arrival_micros - pmod(arrival_micros, lit(gap_micros))).alias("_slot"),
        *key_columns,
    )
    exceeds_gap = col("_previous_at").isNull() | (
        micros_between("_previous_at", "arrived_at") > gap_micros
    )

    def process_batch(batch: MicroBatch) -> Outputs:
        updated_df, input_df = (
            batch[name].withColumn("_group", group_key)
            for name in ("firsts", "records")
        )
        # A group is new if all of its records arrived in this batch.
        counts_df = input_df.groupBy("_group").agg(count("*").alias("_arrivals"))
        # There is nearly one group per record, so force sort-merge joins to avoid broadcasting them.
        new_df = updated_df.filter(exceeds_gap).join(
            counts_df.hint("merge"), ["_group", "_arrivals"], "left_semi"
        )
        late_df = input_df.join(
            updated_df.select("_group").hint("merge"), "_group", "left_anti"
        )
        yield new_df.select(*records.columns), kept
        yield late_df.drop("_group"), settings.late_rows

    return start(
        {"firsts": first_arrivals_df, "records": records},
        process_batch,
        settings.without_steps(),
    )

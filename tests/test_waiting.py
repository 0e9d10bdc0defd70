"""Test the pending-row buffer one micro-batch at a time, without a streaming query."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql.functions import col

from feedloom.operators.frames import create_local_df
from feedloom.streaming.runner import MicroBatch
from feedloom.streaming.waiting import PendingBuffer
from tests.support import collect_sorted

MAX_WAIT = timedelta(microseconds=100_000)


def run_batch(
    buffer: PendingBuffer, batch_id: int, clock_micros: int, new_rows=(), news=()
) -> tuple[list[int], int]:
    """Process a batch of (key, deadline) pairs. Return the released or expired keys and the processed row count."""
    spark = buffer.ledger.folder.spark
    updates_df = create_local_df(
        spark, "key bigint", [(key,) for key in news]
    ).selectExpr("struct(key) AS news")
    incoming_df = create_local_df(spark, "key bigint, micros bigint", list(new_rows))
    incoming_df = incoming_df.selectExpr(
        "key", "timestamp_micros(micros) AS deadline_at"
    )
    batch_state = buffer.visit(
        MicroBatch(
            batch_id,
            {"news": len(news), "ticks": 1},
            clock_micros,
            updates_df,
            ExitStack(),
        )
    )
    is_pending = ~col("key").isin(list(news)) & ~batch_state.is_overdue
    affected_df = batch_state.joined_by(incoming_df, "key", "news").withColumn(
        "waits", is_pending
    )
    affected_rows = collect_sorted(affected_df, "key", "waits")
    batch_state.append(
        batch_state.changes(affected_df, incoming_df.columns, col("waits")), batch_id
    )
    return [key for key, still_pending in affected_rows if not still_pending], len(
        affected_rows
    )


def test_small_batches_do_not_rewrite_large_buffer(spark, folder):
    buffer = PendingBuffer(folder, MAX_WAIT)
    run_batch(buffer, 0, 0, [(key, key) for key in range(20_000)])
    for batch_id in range(1, 9):
        removed_keys, processed_count = run_batch(
            buffer, batch_id, batch_id, [(-batch_id, 50_000)], news=[10_000 + batch_id]
        )
        assert (
            removed_keys == [batch_id - 1, 10_000 + batch_id] and processed_count == 3
        )
        assert spark.read.parquet(buffer.ledger.current().path).count() <= 2 * batch_id
    assert "version=1" in folder.children() and len(folder.children()) < 7
    assert buffer.close()[0].count() == 20_000 - 8


def test_each_duplicate_is_emitted_once_despite_replays_and_out_of_order_input(folder):
    buffer = PendingBuffer(folder, MAX_WAIT)
    run_batch(buffer, 0, 0, [(1, 10), (1, 10), (2, 10), (2, 10), (3, 11)])
    for _ in range(2):
        assert run_batch(buffer, 1, 10, news=[1])[0] == [1, 1]
    assert run_batch(buffer, 2, 11, news=[1])[0] == [2, 2]
    assert run_batch(buffer, 5, 3, [(4, 9)], news=[2])[0] == [4]
    assert collect_sorted(buffer.close()[0], "key") == [(3,)]
    assert run_batch(buffer, 6, 11, [(5, 20)], news=[3])[0] == []
    assert run_batch(buffer, 7, 30)[0] == [5]


def test_compaction_evicts_expired_rows_and_deletes_only_current_run_versions(folder):
    run_batch(PendingBuffer(folder, MAX_WAIT), 0, 0, [(1, 10)])
    resumed_buffer = PendingBuffer(folder, MAX_WAIT)
    for batch_id in (1, 2, 3):
        assert run_batch(
            resumed_buffer,
            batch_id,
            batch_id * 100_000,
            [(batch_id + 1, batch_id * 100_000)],
        )[0] == [batch_id]
    assert collect_sorted(resumed_buffer.ledger.unmerged(), "key") == [(4,)]
    assert folder.children() == ["version=1", "version=3", "version=4"]

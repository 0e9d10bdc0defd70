"""Tests for low-latency enrichment. The malformed payloads are synthetic."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedloom.cli import main
from feedloom.sources.feeds import stream_folder
from feedloom.storage.tables import AppendTable
from feedloom.streaming.live import (
    MAX_CACHED_BYTES,
    REJECTED_TOPIC,
    UNMATCHED_TOPIC,
    live_enrichment,
)
from feedloom.streaming.runner import StreamSettings
from tests.feeds import customer_json, message, order_json, write_file
from tests.streams import FlakySink
from tests.support import collect_sorted

TABLES = ("order_topic", "customer_topic")
TIER_EXPR = "get_json_object(payload, '$.customerTier')"


def send_messages(root: Path, table: str, start_offset: int, *payloads: str) -> None:
    """Atomically add a file of messages to a streaming source directory."""
    (root / table).mkdir(exist_ok=True)
    write_file(
        root / "draft.parquet",
        table,
        [message(n, payload) for n, payload in enumerate(payloads, start_offset)],
    )
    (root / "draft.parquet").rename(root / table / f"{start_offset}.parquet")


@pytest.mark.parametrize("max_held_bytes", [MAX_CACHED_BYTES, 0])
def test_customer_updates_apply_while_running_and_persist_after_failure(
    spark, folder, tmp_path, max_held_bytes
):
    send_messages(tmp_path, "customer_topic", 0, customer_json(tier="GOLD"), "[")
    send_messages(
        tmp_path,
        "order_topic",
        1,
        order_json(amount=0),
        order_json(),
        order_json(customerId="stranger"),
        "{",
    )
    messages = AppendTable(folder / "messages")
    rejected_customers = AppendTable(folder / "bad")
    sink = FlakySink(messages, after_writing=True)
    settings = StreamSettings(folder / "checkpoint", "0 seconds")
    streams = [stream_folder(spark, (folder / table).path) for table in TABLES]
    start_job = partial(
        live_enrichment, *streams, sink, rejected_customers, settings, max_held_bytes
    )

    with pytest.raises(
        StreamingQueryException, match="the sink is down"
    ), start_job() as job:
        job.catch_up()
        send_messages(tmp_path, "customer_topic", 5, customer_json(tier="SILVER"))
        job.catch_up()
        sink.down = True
        send_messages(tmp_path, "order_topic", 6, order_json())
        job.catch_up()
    sink.down = False
    send_messages(tmp_path, "order_topic", 7, order_json())
    with start_job() as job:
        job.catch_up()

    enriched_df, unenriched_df = (
        messages.read().filter(f"topic {op} 'orders.enriched'") for op in ("=", "!=")
    )
    assert collect_sorted(enriched_df, "offset_no", TIER_EXPR) == [
        (2, "GOLD"),
        (6, "SILVER"),
        (7, "SILVER"),
    ]
    assert collect_sorted(
        unenriched_df, "offset_no", "topic", "payload", "error_code"
    ) == [
        (1, REJECTED_TOPIC, order_json(amount=0), "amount_positive"),
        (3, UNMATCHED_TOPIC, order_json(customerId="stranger"), None),
        (4, REJECTED_TOPIC, "{", "malformed_json"),
    ]
    assert collect_sorted(rejected_customers.read(), "payload") == [("[",)]
    assert not job.customers.isActive and not job.orders.isActive


def test_cli_loads_customers_before_processing_orders(spark, folder, tmp_path):
    send_messages(tmp_path, "customer_topic", 0, customer_json(tier="GOLD"))
    send_messages(tmp_path, "order_topic", 1, order_json())
    source_args = [
        "--orders",
        str(tmp_path / "order_topic"),
        "--customers",
        str(tmp_path / "customer_topic"),
    ]
    assert (
        main(
            [
                "enrich-live",
                *source_args,
                "--output",
                folder.path,
                "--until-idle",
                "--trigger",
                "0 seconds",
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted(AppendTable(folder / "messages").read(), TIER_EXPR) == [
        ("GOLD",)
    ]

"""Tests for text sources, replays and the Kafka adapters. Malformed payloads are synthetic."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import MagicMock

from feedloom.session import session_settings
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.sources.kafka import KafkaCluster, from_kafka_records, to_kafka_records
from feedloom.sources.replay import Replay, split_into_loads
from feedloom.sources.text import read_lines, read_text_messages
from feedloom.streaming.runner import StreamSettings, drain, start
from tests.feeds import START, at, customer, make_df, order
from tests.support import collect_sorted


def test_lines_are_read_verbatim(spark, folder):
    lines = ["", "  ", '{"a": "🌿"} ', "junk", "junk", "x" * 200_000, " \t"]
    Path(folder.path, "a.txt").write_text(
        "\n".join(lines[:3]) + "\r\n", encoding="utf-8"
    )
    Path(folder.path, "b.txt").write_text("\n".join(lines[3:]), encoding="utf-8")
    assert collect_sorted(
        read_lines(spark, folder.path), "payload", "char_count", "right(source_file, 5)"
    ) == sorted(
        (line, len(line), "a.txt" if n < 3 else "b.txt") for n, line in enumerate(lines)
    )


def test_offsets_preserve_line_order_across_file_splits(spark, folder):
    lines = ["" if n % 3 else str(n) for n in range(3_000)]
    Path(folder.path, "feed.txt").write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        messages = collect_sorted(
            read_text_messages(spark, folder.path, "t"), "offset_no", "payload"
        )
    assert [payload for _, payload in messages] == lines and len(dict(messages)) == len(
        lines
    )


def test_replay_delivers_both_feeds_in_global_arrival_order(spark, folder):
    feeds = {
        "customers": make_df(
            spark,
            "customer_log",
            [customer(n, "c", "GOLD", at(seconds=n % 2)) for n in range(30)],
        ),
        "orders": make_df(
            spark, "order_log", [order(n, "c", at(seconds=n % 2)) for n in range(60)]
        ),
    }
    replay = Replay(feeds, LOG_ARRIVAL_COLUMNS, folder / "input", batches=4)
    batches = []

    def collect_batch(batch):
        rows = [
            row
            for name in feeds
            for row in collect_sorted(
                batch[name], "arrived_at", f"'{name}'", "record_no"
            )
        ]
        batches.append(sorted(rows))
        return []

    settings = StreamSettings(folder / "state", "0 seconds")
    for cutoff in (at(seconds=1), None):
        replay.deliver(cutoff)
        drain(
            start(
                {name: replay.stream(name) for name in feeds}, collect_batch, settings
            )
        )
    delivered_rows = [row for batch in batches for row in batch]
    assert (
        len(batches) == 4
        and len(delivered_rows) == 90
        and delivered_rows == sorted(delivered_rows)
    )


def test_split_into_loads_returns_each_record_once_in_order(spark):
    log_df = make_df(spark, "order_log", [order(n) for n in range(7)])
    loads = [
        [record_no for (record_no,) in collect_sorted(df, "record_no")]
        for df in split_into_loads(log_df, 3)
    ]
    assert all(loads) and sum(loads, []) == list(range(7))


def test_bootstrap_servers_are_read_from_environment(monkeypatch):
    monkeypatch.delenv("BOOTSTRAP_SERVERS", raising=False)
    assert KafkaCluster.from_environment().servers == "localhost:9092"
    monkeypatch.setenv("BOOTSTRAP_SERVERS", "one.example:9092,two.example:9092")
    assert (
        KafkaCluster.from_environment().servers == "one.example:9092,two.example:9092"
    )


def test_subscription_reads_from_earliest_offset_in_own_consumer_group():
    mock_spark = MagicMock()
    KafkaCluster("one.example:9092", options={"maxOffsetsPerTrigger": "9"}).subscribe(
        mock_spark, "orders.input", "orders"
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_spark.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one.example:9092",
        "groupIdPrefix": "feedloom-orders",
        "subscribe": "orders.input",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }


def test_kafka_record_conversion_round_trips(spark):
    kafka_df = spark.createDataFrame(
        [
            (b"k", "é".encode(), "t", 1, 2**40, START),
            (None, None, "t", 2, 0, START),
            (None, b"a\xff", "t", 3, 0, START),
        ],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    messages_df = from_kafka_records(kafka_df)
    assert collect_sorted(messages_df) == [
        (1, 2**40, "t", "k", "é", START),
        (2, 0, "t", None, None, START),
        (3, 0, "t", None, "a\N{REPLACEMENT CHARACTER}", START),
    ]
    assert collect_sorted(to_kafka_records(messages_df.filter("partition_no = 1"))) == [
        ("t", b"k", "é".encode())
    ]

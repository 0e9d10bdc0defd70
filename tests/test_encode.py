from __future__ import annotations

import json
from datetime import UTC, datetime

from pyspark.sql.functions import lit

from feedloom.contracts import ENRICHED, ORDER
from feedloom.operators.decode import decode
from feedloom.operators.encode import is_encodable, to_messages
from feedloom.operators.enrich import flatten_enriched, build_enriched_records
from tests.feeds import START, at, enriched, make_df, order
from tests.support import collect_sorted


def test_timestamps_encode_as_utc_with_shortest_lossless_fraction(spark):
    cases = {
        START: "2025-04-01T00:00:00Z",
        at(milliseconds=120): "2025-04-01T00:00:00.120Z",
        at(microseconds=100): "2025-04-01T00:00:00.000100Z",
        datetime(1969, 12, 31, 23, 59, 59, 1000, UTC): "1969-12-31T23:59:59.001Z",
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC): "2025-03-09T02:30:00Z",
        datetime(987, 6, 5, tzinfo=UTC): "0987-06-05T00:00:00Z",
    }
    orders = make_df(
        spark,
        "order_log",
        [order(n, created_at=timestamp) for n, timestamp in enumerate(cases)],
    )
    messages = collect_sorted(
        to_messages(orders, ORDER, "topic", "order_id"), "msg_key", "payload"
    )
    assert [json.loads(payload)["createdAt"] for _, payload in messages] == list(
        cases.values()
    )


def test_enriched_record_encodes_as_compact_nested_json(spark):
    records = make_df(spark, "enriched_log", [enriched(order(1))])
    assert collect_sorted(
        to_messages(records, ENRICHED, "orders.enriched", "order_rec.order_id")
    ) == [
        (
            "orders.enriched",
            "o-1",
            '{"order":{"orderId":"o-1","customerId":"c-1","amount":12.5,"currency":"USD","status":"CREATED",'
            '"createdAt":"2025-04-01T00:00:00Z"},"customerTier":"GOLD","enrichedAt":"2025-04-01T00:00:01Z"}',
        )
    ]


def test_encode_decode_round_trip(spark):
    texts = [
        "",
        ' "\\/ ',
        "\n\r\t\x00\x1f\N{LINE SEPARATOR}",
        "🌿é",
        "$1",
        "x" * 100_000,
    ]
    amounts = [-1.5, 1e7, 5e-324, 1.7976931348623157e308, 0.1 + 0.2, 0.0]
    rows = [
        enriched(order(n, text, amount=amount), text)
        for n, (text, amount) in enumerate(zip(texts, amounts))
    ]
    records = make_df(spark, "enriched_log", rows)
    decoded_df = decode(
        to_messages(records, ENRICHED, "topic", "customer_tier", keep=["record_no"]),
        ENRICHED,
    )
    assert collect_sorted(decoded_df, "record_no", *ENRICHED.columns) == collect_sorted(
        records, "record_no", *ENRICHED.columns
    )


def test_nulls_and_non_finite_amounts_cannot_be_encoded(spark):
    rows = [
        enriched(order(0, amount=-1.0, status="anything")),
        enriched(order(1, amount=float("nan"))),
        enriched(order(2, amount=None)),
        enriched(order(3, None)),
        enriched(order(4), order_rec=None),
        enriched(order(5), tier=None),
    ]
    result = make_df(spark, "enriched_log", rows).select(
        "record_no", is_encodable(ENRICHED)
    )
    assert collect_sorted(result) == [(n, n == 0) for n in range(6)]


def test_enriched_record_nests_order_and_drops_customer_fields_except_tier(spark):
    orders = make_df(spark, "order_log", [order(1)]).selectExpr(
        "*", "'GOLD' AS customer_tier", "'private' AS email"
    )
    records = build_enriched_records(orders, clock=lit(at(days=1)))
    assert records.columns == ["order", "customerTier", "enrichedAt"]
    assert records.schema["order"].dataType.names == ORDER.keys
    assert collect_sorted(flatten_enriched(records)) == [
        ("o-1", "c-1", 12.5, "USD", "CREATED", START, "GOLD", at(days=1))
    ]

"""Tests for strict JSON decoding. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedloom.contracts import CUSTOMER, ENRICHED, ORDER, Contract, Field
from feedloom.operators.decode import decode, explode_members
from tests.feeds import ABSENT, START, customer_json, order_json, make_messages_df
from tests.support import collect_sorted

VALID_PAYLOAD = order_json()


def decode_to_rows(spark, payloads, *columns, contract=ORDER):
    return [
        row[1:]
        for row in collect_sorted(
            decode(make_messages_df(spark, payloads), contract), "offset_no", *columns
        )
    ]


def test_valid_order_decodes_to_typed_columns(spark):
    assert decode_to_rows(
        spark, [VALID_PAYLOAD], *ORDER.columns, "error_code", "error_field"
    ) == [("o-1", "c-1", 12.5, "USD", "CREATED", START, None, None)]


def test_valid_customer_decodes_to_typed_columns(spark):
    assert decode_to_rows(
        spark, [customer_json(name='Zoë "🌿"\n')], *CUSTOMER.columns, contract=CUSTOMER
    ) == [("c-1", 'Zoë "🌿"\n', "mira@shop.example", "GOLD", START)]


def test_payload_must_be_single_strict_json_object(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "plain text",
            "null",
            "7",
            json.dumps(VALID_PAYLOAD),
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
        ),
        "\N{BYTE ORDER MARK}" + VALID_PAYLOAD,
        *(
            VALID_PAYLOAD + suffix
            for suffix in (
                " x",
                ",",
                ",1",
                "]",
                "] [",
                "}",
                VALID_PAYLOAD,
                " // note",
                "\x00",
            )
        ),
        *(
            VALID_PAYLOAD.replace("12.5", number)
            for number in ("NaN", "Infinity", "012.5", "+1", ".5", "1.", "0x1")
        ),
        *(
            VALID_PAYLOAD[:-1] + suffix
            for suffix in (",}", ',"x":tru}', ',"amount":12.5}', ',"\\u0061mount":1}')
        ),
        *(
            VALID_PAYLOAD[:-1] + suffix
            for suffix in (',"x":1,"x":1}', ',"x":[{"a":1,"a":1}]}')
        ),
        *(
            VALID_PAYLOAD.replace("o-1", text)
            for text in ("a\tb", "a\nb", "\\x41", "\\u12")
        ),
        VALID_PAYLOAD.replace('"', "'"),
    ]
    results = decode_to_rows(spark, payloads, "order_id", "error_code", "error_field")
    assert results == [(None, "malformed_json", None)] * len(payloads)


def test_invalid_utf8_does_not_corrupt_other_fields(spark):
    payloads = [
        order_json(orderId="o#"),
        " " + order_json(orderId="o#"),
        '"#"x"1"USD"PAID"2025-04-01T00:00:00Z',
    ]
    raw_df = spark.createDataFrame(
        [(n, p.encode().replace(b"#", b"\xff")) for n, p in enumerate(payloads)],
        ["n", "bytes"],
    )
    orders = decode(raw_df.selectExpr("n", "CAST(bytes AS string) AS payload"), ORDER)
    assert collect_sorted(orders, "n", "customer_id", "error_code") == [
        (0, "c-1", None),
        (1, "c-1", None),
        (2, None, "malformed_json"),
    ]


def test_large_or_deeply_nested_payloads_do_not_fail_task(spark):
    payloads = [
        order_json(orderId="x" * 5_000_000),
        order_json(**{f"key{n}": n for n in range(20_000)}),
        VALID_PAYLOAD.replace('"USD"', "[" * 900 + "]" * 900),
        VALID_PAYLOAD.replace('"USD"', '{"a":' * 900 + "1" + "}" * 900),
        "[" * 100_000,
    ]
    errors = [error for (error,) in decode_to_rows(spark, payloads, "error_code")]
    assert errors == [None, None, "wrong_type", "wrong_type", "malformed_json"]


def test_formatting_escapes_and_unknown_keys_do_not_affect_result(spark):
    members = json.loads(VALID_PAYLOAD)
    payloads = [
        f" \r\n{VALID_PAYLOAD}\t",
        json.dumps(members, indent=2),
        json.dumps(dict(reversed(members.items()))),
        VALID_PAYLOAD.replace('"orderId":"o-1"', '"\\u006frderId":"o\\u002d1"'),
        VALID_PAYLOAD.replace("12.5", "1.25E+1"),
        order_json(channel="web"),
        order_json(
            extra={"orderId": 7, "deep": [None, {"x": "y" * 100_000}]}, Status=1
        ),
    ]
    assert decode_to_rows(spark, payloads, *ORDER.columns) == decode_to_rows(
        spark, [VALID_PAYLOAD], *ORDER.columns
    ) * len(payloads)


def test_reports_first_invalid_field_in_contract_order(spark):
    cases = {
        "{}": ("missing_field", "orderId"),
        order_json(status=ABSENT, Status="PAID"): ("missing_field", "status"),
        order_json(orderId=7): ("wrong_type", "orderId"),
        order_json(customerId=None, status=ABSENT): ("wrong_type", "customerId"),
        order_json(amount="12.5"): ("wrong_type", "amount"),
        order_json(amount=None): ("wrong_type", "amount"),
        order_json(amount=True): ("wrong_type", "amount"),
        order_json(currency=["USD"], createdAt="never"): ("wrong_type", "currency"),
        order_json(createdAt=1743465600): ("wrong_type", "createdAt"),
    }
    assert decode_to_rows(spark, cases, "error_code", "error_field") == list(
        cases.values()
    )
    assert set(decode_to_rows(spark, cases, *ORDER.columns)) == {(None,) * 6}


def test_timestamps_must_be_valid_and_include_time_zone(spark):
    timestamps = [
        *(
            "2025-04-01T00:00:00",
            "2025-04-01",
            "2025",
            "2025-04-01 00:00:00Z",
            "2025-04-01T00:00Z",
            "",
        ),
        *(
            "2025-02-29T00:00:00Z",
            "2025-04-01T24:00:00Z",
            "2025-04-01T23:59:60Z",
            "2025-13-01T00:00:00Z",
        ),
        *(
            "2025-04-01T00:00:00.Z",
            "2025-04-01T00:00:00.1234567890Z",
            "2025-04-01T00:00:00+0200",
        ),
        *(
            " 2025-04-01T00:00:00Z",
            "2025-04-01T00:00:00Z\n",
            "2025-04-01t00:00:00z",
            "2025-04-01T00:00:00+02:60",
        ),
    ]
    results = decode_to_rows(
        spark,
        [order_json(createdAt=text) for text in timestamps],
        "error_code",
        "error_field",
    )
    assert results == [("bad_timestamp", "createdAt")] * len(timestamps)


def test_timestamps_are_converted_to_utc_and_truncated_to_microseconds(spark):
    cases = {
        "2025-04-01T02:00:00+02:00": START,
        "2025-03-31T20:30:00.5-03:30": START.replace(microsecond=500_000),
        "2025-04-01T00:00:00.123456999Z": START.replace(microsecond=123_456),
        "1969-12-31T23:59:59.9999999Z": datetime(
            1969, 12, 31, 23, 59, 59, 999_999, UTC
        ),
    }
    results = decode_to_rows(
        spark, [order_json(createdAt=text) for text in cases], "created_at"
    )
    assert results == [(timestamp,) for timestamp in cases.values()]


def test_amount_rounds_to_nearest_double_on_both_decoding_paths(spark):
    numbers = [
        "1",
        "-0.1",
        "1e999",
        "-1e999",
        "1e-999",
        "9007199254740993",
        "0." + "3" * 37,
        "7" * 60,
        "4.35",
        "1E+2",
    ]
    compact = [VALID_PAYLOAD.replace("12.5", number) for number in numbers]
    results = decode_to_rows(
        spark, compact + [f" {payload}" for payload in compact], "amount"
    )
    assert results == [(float(number),) for number in numbers] * 2


def test_nested_field_errors_are_reported_by_path(spark):
    def wrap_order(order):
        return (
            f'{{"order":{order},"customerTier":"","enrichedAt":"2025-04-01T00:00:00Z"}}'
        )

    payloads = [
        wrap_order(VALID_PAYLOAD),
        " " + wrap_order(VALID_PAYLOAD),
        wrap_order(order_json(amount="1")),
        wrap_order(json.dumps(VALID_PAYLOAD)),
    ]
    assert decode_to_rows(
        spark,
        payloads,
        "order_rec.amount",
        "error_code",
        "error_field",
        contract=ENRICHED,
    ) == [
        (12.5, None, None),
        (12.5, None, None),
        (None, "wrong_type", "order.amount"),
        (None, "wrong_type", "order"),
    ]


def test_token_length_limits_do_not_depend_on_formatting(spark):
    compact = [
        order_json(**{"k" * 60_000: 1}),
        VALID_PAYLOAD.replace("12.5", "1" * 1100),
        order_json(note="x" * 60_000),
    ]
    errors = decode_to_rows(
        spark, [*compact, *(f" {payload}" for payload in compact)], "error_code"
    )
    assert errors == [("malformed_json",), ("malformed_json",), (None,)] * 2


def test_explode_members_returns_field_names_and_json_types(spark):
    messages = make_messages_df(
        spark,
        [
            '{"a":1.5,"b":"x","c":null,"d":[],"e":{"inner":1},"\\u0066":false}',
            "{}",
            "[1]",
        ],
    )
    assert collect_sorted(explode_members(messages), "field_name", "json_type") == [
        (None, None),
        *zip("abcdef", ["number", "string", "null", "array", "object", "boolean"]),
    ]


def reference_decode(payload):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        members = json.loads(
            payload,
            object_pairs_hook=reject_duplicate_keys,
            parse_int=float,
            parse_constant=int,
        )
    except ValueError:
        members = None
    if not isinstance(members, dict):
        return None, None, "malformed_json"
    for key, expected_type in (("a", str), ("n", float)):
        if not isinstance(members.get(key), expected_type):
            return None, None, "wrong_type" if key in members else "missing_field"
    return members["a"], members["n"], None


@st.composite
def damaged_json(draw):
    payload = draw(
        st.sampled_from(
            ['{"a":"x y","n":-10.5e1}', '{"n":0,"z":[{"a":null}],"a":"\\"\\u00e9"}']
        )
    )
    for _ in range(draw(st.integers(0, 2))):
        position = draw(st.integers(0, len(payload)))
        inserted = draw(st.text('{}[]",:\\ \n01.e-an$é', max_size=2))
        delete_count = draw(st.integers(0, 1))
        payload = payload[:position] + inserted + payload[position + delete_count :]
    return payload


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_json(), min_size=200, max_size=300))
def test_decode_matches_python_parser_on_fuzzed_payloads(spark, payloads):
    contract = Contract((Field("a", "a"), Field("n", "n", "number")))
    assert decode_to_rows(
        spark, payloads, "a", "n", "error_code", contract=contract
    ) == [reference_decode(p) for p in payloads]

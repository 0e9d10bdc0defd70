"""Tests for job validation rules and data contracts. Email addresses and invalid records are synthetic test data."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest

from feedloom.contracts import (
    CUSTOMER,
    CUSTOMERS,
    ENRICHED,
    ORDER,
    ORDERS,
    Contract,
    Field,
)
from feedloom.operators.conform import (
    conform_messages,
    conform_records,
    add_conformance_flags,
)
from feedloom.operators.validate import (
    InvalidRecordError,
    dead_letters,
    filter_valid_records,
    require_valid,
    decode_and_validate,
    validate,
)
from tests.feeds import (
    ABSENT,
    START,
    at,
    customer,
    customer_json,
    enriched,
    make_df,
    order,
    order_json,
    make_messages_df,
)
from tests.support import collect_sorted


def collect_in_order(df, *columns):
    sort_column = "record_no" if "record_no" in df.columns else "offset_no"
    return [row[1:] for row in collect_sorted(df, sort_column, *columns)]


def test_order_rules_report_first_failure(spark):
    cases = [
        ({}, None, None),
        ({"currency": "usd", "order_id": None, "created_at": None}, None, None),
        ({"currency": "💵💵💵"}, None, None),
        (
            {"amount": 0.0, "currency": "US"},
            "amount_positive",
            "amount must be > 0, got 0.0",
        ),
        ({"amount": -1.0}, "amount_positive", "amount must be > 0, got -1.0"),
        ({"amount": float("nan")}, "amount_positive", "amount must be > 0, got NaN"),
        (
            {"amount": float("inf")},
            "amount_positive",
            "amount must be > 0, got Infinity",
        ),
        ({"amount": None}, "amount_positive", "amount must be > 0, got null"),
        (
            {"currency": "%s", "status": ""},
            "currency_length",
            "currency must be 3-letter ISO, got %s",
        ),
        (
            {"currency": None},
            "currency_length",
            "currency must be 3-letter ISO, got null",
        ),
        ({"status": ""}, "status_required", "status is required"),
        ({"status": None}, "status_required", "status is required"),
        ({"status": "paid"}, "status_enum", "unknown status: paid"),
    ]
    orders = make_df(
        spark,
        "order_log",
        [order(n, **overrides) for n, (overrides, *_) in enumerate(cases)],
    )
    assert collect_in_order(
        validate(orders, ORDERS.rules), "error_code", "error_message"
    ) == [case[1:] for case in cases]


def test_customer_rules_report_first_failure(spark):
    cases = [
        ("mira@", "GOLD", None, None),
        ("mira", "gold", "email_has_at", "invalid email: mira"),
        (None, "GOLD", "email_has_at", "invalid email: null"),
        ("@", "OBSIDIAN", "tier_enum", "invalid tier: OBSIDIAN"),
        ("@", None, "tier_enum", "invalid tier: null"),
    ]
    rows = [
        customer(n, "c", tier, email=email) for n, (email, tier, *_) in enumerate(cases)
    ]
    validated_df = validate(make_df(spark, "customer_log", rows), CUSTOMERS.rules)
    assert collect_in_order(validated_df, "error_code", "error_message") == [
        case[2:] for case in cases
    ]


def test_validation_routes_each_message_to_exactly_one_output(spark):
    payloads = [order_json(), None, order_json(amount=0), order_json(status=ABSENT)]
    validated_df = decode_and_validate(make_messages_df(spark, payloads), ORDERS)
    assert collect_sorted(
        filter_valid_records(validated_df), "offset_no", "order_id"
    ) == [(0, "o-1")]
    assert collect_in_order(
        dead_letters(validated_df, ORDERS), "payload", "error_stage", "error_message"
    ) == [
        (None, "decode", "malformed_json"),
        (payloads[2], "rule", "amount must be > 0, got 0.0"),
        (payloads[3], "decode", "missing_field: status"),
    ]


def test_invalid_message_raises_with_product_prefix_partition_and_offset(spark):
    require_valid(
        decode_and_validate(
            make_messages_df(spark, [customer_json(tier="OBSIDIAN")]),
            CUSTOMERS,
            apply_rules=False,
        ),
        CUSTOMERS,
    )
    with pytest.raises(
        InvalidRecordError,
        match=r"^Invalid order: unknown status: X \(partition 0, offset 1\)$",
    ):
        require_valid(
            decode_and_validate(
                make_messages_df(spark, [order_json(), order_json(status="X")]), ORDERS
            ),
            ORDERS,
        )


def test_contract_coerces_values_rejected_by_job_validation(spark):
    cases = {
        order_json(): (12.5, "USD", START, False),
        order_json(amount="1.25e1", currency="usd"): (12.5, "USD", START, True),
        order_json(currency="ßﬁé"): (12.5, "SSFIÉ", START, True),
        order_json(createdAt="2025-04-01"): (12.5, "USD", START, False),
        order_json(createdAt="2025-04-01 01:00:00"): (12.5, "USD", at(hours=1), False),
        order_json(createdAt="2025-04-01 01:00:00+01:00"): (12.5, "USD", START, False),
        order_json(createdAt=1743465600.25): (12.5, "USD", at(milliseconds=250), False),
        order_json(createdAt=1743465600007): (12.5, "USD", at(milliseconds=7), False),
        order_json(createdAt=2 * 10**10): (
            12.5,
            "USD",
            datetime.fromtimestamp(2 * 10**10, UTC),
            False,
        ),
    }
    conformed_df = conform_messages(make_messages_df(spark, cases), ORDER)
    assert collect_in_order(
        conformed_df, "amount", "currency", "created_at", "normalized"
    ) == list(cases.values())


def test_contract_reports_all_violations(spark):
    cases = {
        "{": ["malformed_json"],
        order_json(
            orderId=ABSENT,
            customerId=1,
            amount="-1",
            currency="US",
            status="",
            createdAt="soon",
        ): [
            "orderId:missing_field",
            "customerId:wrong_type",
            "amount:amount_positive",
            "currency:currency_length",
            "status:status_enum",
            "createdAt:bad_timestamp",
        ],
        order_json(amount="1e999", createdAt=1e30): [
            "amount:amount_positive",
            "createdAt:bad_timestamp",
        ],
        order_json(amount="NaN", createdAt=None): [
            "amount:wrong_type",
            "createdAt:wrong_type",
        ],
        order_json(amount="1 ", createdAt="1743465600"): [
            "amount:wrong_type",
            "createdAt:bad_timestamp",
        ],
    }
    conformed_df = conform_messages(make_messages_df(spark, cases), ORDER)
    assert collect_in_order(conformed_df, "violations", *ORDER.columns) == [
        (violations, *[None] * 6) for violations in cases.values()
    ]


def test_email_syntax_and_domain_case(spark):
    valid_emails = [
        "Mi.Ra+x@Shop.EXAMPLE",
        "!#$%&'*+/=?^_`{|}~-@a-b.c",
        "a." * 20_000 + "z@x.test",
    ]
    invalid_emails = [
        "a",
        "a@",
        "@b.c",
        "a@b",
        ".a@b.c",
        "a..b@c.d",
        "a@-b.c",
        "a@b-.c",
        "a@b.c.",
    ]
    invalid_emails += ["a@b.c\n", "A <a@b.c>", "é@b.c"]
    rows = [
        customer(n, "", "GOLD", email=email)
        for n, email in enumerate(valid_emails + invalid_emails)
    ]
    conformed_df = conform_records(make_df(spark, "customer_log", rows), CUSTOMER)
    assert collect_in_order(conformed_df, "email", "violations") == [
        ("Mi.Ra+x@shop.example", []),
        *((email, []) for email in valid_emails[1:]),
        *((email, ["email:email_syntax"]) for email in invalid_emails),
    ]


def test_invalid_record_is_not_normalized(spark):
    conformed_df = conform_records(
        make_df(spark, "customer_log", [customer(1, None, "gold", email="a@B.C")]),
        CUSTOMER,
    )
    assert collect_sorted(conformed_df, "email", "violations") == [
        ("a@B.C", ["customerId:missing_field", "tier:tier_enum"])
    ]


def test_enriched_contract_validates_nested_order_and_accepts_any_non_null_tier(spark):
    rows = [
        enriched(order(1, currency="usd"), tier=""),
        enriched(order(2, currency="usd", amount=0.0), tier=None),
        enriched(order(3), order_rec=None),
    ]
    conformed_df = conform_records(make_df(spark, "enriched_log", rows), ENRICHED)
    assert collect_in_order(conformed_df, "order_rec.currency", "violations") == [
        ("USD", []),
        ("usd", ["order.amount:amount_positive", "customerTier:missing_field"]),
        (None, ["order:missing_field"]),
    ]
    double_encoded_payload = json.dumps(
        {"order": order_json(), "customerTier": "X", "enrichedAt": 0}
    )
    conformed_df = conform_messages(
        make_messages_df(spark, [double_encoded_payload]), ENRICHED
    )
    assert collect_sorted(conformed_df, "violations") == [(["order:wrong_type"],)]


def test_evaluates_multiple_contracts_against_same_parsed_payload(spark):
    contracts = {
        "as_text": Contract((Field("x", "x"),)),
        "above_five": Contract((Field("x", "x", "number", greater_than=5.0),)),
        "anything": Contract(()),
    }
    flagged_df = add_conformance_flags(
        make_messages_df(spark, ['{"x":"7"}', '{"x":7}', '{"x":5}', '{"x":"7","x":7}']),
        contracts,
    )
    assert collect_in_order(flagged_df, *contracts) == [
        (True, True, True),
        (False, True, True),
        (False, False, True),
        (False,) * 3,
    ]

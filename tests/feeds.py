"""Builders for small test feeds. All people, addresses and malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.contracts import ORDER, STATUSES, TIERS
from feedloom.sources.feeds import SCHEMAS

START = datetime(2025, 4, 1, tzinfo=UTC)
ABSENT = object()


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def order_json(**overrides: object) -> str:
    defaults = {
        "orderId": "o-1",
        "customerId": "c-1",
        "amount": 12.5,
        "currency": "USD",
        "status": "CREATED",
        "createdAt": "2025-04-01T00:00:00Z",
    }
    return _to_compact_json(defaults | overrides)


def customer_json(**overrides: object) -> str:
    defaults = {
        "customerId": "c-1",
        "name": "Mira Okonedo",
        "email": "mira@shop.example",
        "tier": "GOLD",
        "createdAt": "2025-04-01T00:00:00Z",
    }
    return _to_compact_json(defaults | overrides)


def message(
    offset: int,
    payload: str | None,
    arrived_at: datetime | None = None,
    **overrides: object,
) -> dict:
    """Build a raw message that by default arrives ``offset`` seconds after ``START``."""
    arrived_at = arrived_at or at(seconds=offset)
    position = {"partition_no": 0, "offset_no": offset, "topic": "t"}
    return position | {"payload": payload, "arrived_at": arrived_at} | overrides


def order(
    record_no: int,
    customer_id: str | None = "c-1",
    arrived_at: datetime | None = None,
    **overrides: object,
) -> dict:
    """Build a typed order that by default arrives ``record_no`` seconds after ``START``."""
    fields = {
        "order_id": f"o-{record_no}",
        "amount": 12.5,
        "currency": "USD",
        "status": "CREATED",
        "created_at": START,
    }
    arrival = {
        "record_no": record_no,
        "customer_id": customer_id,
        "arrived_at": arrived_at or at(seconds=record_no),
    }
    return fields | arrival | overrides


def customer(
    record_no: int,
    customer_id: str | None,
    tier: str | None,
    arrived_at: datetime | None = None,
    **overrides: object,
) -> dict:
    """Build a typed customer that by default arrives ``record_no`` seconds after ``START``."""
    fields = {
        "full_name": "Mira Okonedo",
        "email": "mira@shop.example",
        "tier": tier,
        "created_at": START,
    }
    arrival = {
        "record_no": record_no,
        "customer_id": customer_id,
        "arrived_at": arrived_at or at(seconds=record_no),
    }
    return fields | arrival | overrides


def enriched(typed_order: dict, tier: str | None = "GOLD", **overrides: object) -> dict:
    return {
        "record_no": typed_order["record_no"],
        "order_rec": {name: typed_order[name] for name in ORDER.columns},
        "customer_tier": tier,
        "enriched_at": typed_order["arrived_at"],
        "arrived_at": typed_order["arrived_at"],
    } | overrides


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the given stored table."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def make_messages_df(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one message per payload and offsets starting at 0."""
    return make_df(
        spark,
        "order_topic",
        [message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def write_file(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> Path:
    """Write a complete data directory; omitted tables are written empty."""
    for name in SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def make_edge_case_tables(seed: int = 0, size: int = 400) -> dict[str, list[dict]]:
    """Generate all stored tables with far more edge cases than real feeds contain.

    A third of the rows share one key, timestamps tie or differ by exactly a job's threshold, IDs differ only in case or
    padding, any value may be null or unusual, and records are duplicated.
    """
    gen = _EdgeCaseGenerator(seed)
    orders = gen.with_copies([gen.order(n) for n in gen.numbers(size)])
    enriched_orders = [gen.enriched(n) for n in gen.numbers(size)]
    return {
        "order_log": orders,
        "customer_log": gen.with_copies(
            [gen.customer(n) for n in gen.numbers(size // 2)]
        ),
        "enriched_log": gen.with_copies(enriched_orders),
        "order_topic": [
            gen.message(n, "orders.input", gen.order_members())
            for n in gen.numbers(size)
        ],
        "customer_topic": [
            gen.message(n, "customers.input", gen.customer_members())
            for n in gen.numbers(size // 2)
        ],
        "enriched_topic": [
            gen.message(n, "orders.enriched", gen.enriched_members())
            for n in gen.numbers(size)
        ],
        "product_registry": [
            _registry_row("orders", "orders.input", live_revision=2),
            _registry_row("../audit 'copy'", "customers.input", live_revision=1),
            _registry_row("undeclared", "orders.input", live_revision=9),
            _registry_row("silent", "no.such.topic", live_revision=1),
        ],
        "contract_fields": [
            _declaration_row("orders", 1, 1, "orderId", "string"),
            _declaration_row("orders", 1, 2, "amount", "number"),
            _declaration_row("orders", 2, 3, "createdAt", "timestamp", exact_length=1),
            _declaration_row(
                "orders",
                2,
                1,
                "currency",
                "code",
                exact_length=3,
                allowed=["USD", None],
                upper_case=True,
            ),
            _declaration_row("orders", 2, 2, "amount", "number", greater_than=12.5),
            _declaration_row("orders", 3, 1, "odd.key 'x\"", "string"),
            _declaration_row("orders", 4, 1, "status", "string", allowed=[]),
            _declaration_row("../audit 'copy'", 1, 1, "email", "email"),
            _declaration_row(
                "../audit 'copy'", 1, 2, "tier", "string", allowed=list(TIERS)
            ),
            _declaration_row("../audit 'copy'", 1, 3, "tier", "string", exact_length=4),
            _declaration_row("undeclared", 1, 1, "Status", "string"),
            _declaration_row("silent", 1, 1, "payload", "string"),
            _declaration_row("silent", 2, 1, "x", "number"),
        ],
    }


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def numbers(self, count: int) -> list[int]:
        return self._random.sample(range(2**32 - count, 2**32 + count), count)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self._random.choices(rows, k=len(rows) // 8)
            + rows[:1] * (len(rows) // 8)
        )
        return self._random.sample(rows, len(rows))

    def order(self, record_no: int) -> dict:
        arrived_at = self._instant()
        order_no = self._skewed(90)
        if self._random.random() < 0.25:
            resent_fields = {
                "order_id": "o-resent",
                "amount": self._one_of(float("nan"), 0.0, -0.0, None),
            }
            return order(record_no, "c-0", arrived_at, **resent_fields)
        return order(
            record_no,
            self._mostly(self._customer_id(), None),
            arrived_at,
            order_id=self._mostly(f"o-{order_no}", "", None),
            amount=self._mostly(
                order_no + 0.5, 0.0, -1.0, float("nan"), float("inf"), 1e7, 5e-324, None
            ),
            currency=self._mostly(
                self._one_of("USD", "EUR", "usd"),
                "US",
                "USD\n",
                "ßßß",
                "💵💵💵",
                "",
                None,
            ),
            status=self._mostly(
                self._one_of("CREATED", *STATUSES), "", "paid", "PAID ", None
            ),
            created_at=self._made_before(arrived_at),
        )

    def customer(self, record_no: int) -> dict:
        arrived_at = self._instant()
        return customer(
            record_no,
            self._mostly(self._customer_id(), None),
            self._mostly(self._tier(), None),
            arrived_at,
            full_name=self._mostly(
                "Mira Okonedo", "", ' "Q" \\\n\t\x00', "Zoë 🌿\N{LINE SEPARATOR}", None
            ),
            email=self._mostly(self._email(), None),
            created_at=self._made_before(arrived_at),
        )

    def enriched(self, record_no: int) -> dict:
        record = enriched(self.order(record_no), self._mostly(self._tier(), None))
        record["enriched_at"] = self._made_before(record["arrived_at"])
        return self._mostly(record, record, record | {"order_rec": None})

    def order_members(self) -> dict[str, str]:
        amounts = (
            '"7.5"',
            '"1e3"',
            '"1,5"',
            '"NaN"',
            '" 1"',
            "0",
            "-0.0",
            "1e999",
            "1.25E+2",
            "1e-400",
            "9" * 45,
        )
        return {
            "orderId": json.dumps(f"o-{self._skewed(90)}"),
            "customerId": self._mostly(json.dumps(self._customer_id()), '"c\\u002d1"'),
            "amount": self._mostly(
                self._one_of("12.5", "13", "0.30000000000000004"), *amounts
            ),
            "currency": self._mostly(
                self._one_of('"USD"', '"usd"'), '"US"', '"💵💵💵"', '"\\u20acur"', '""'
            ),
            "status": json.dumps(self._mostly(self._one_of(*STATUSES), "", "paid")),
            "createdAt": self._json_time(),
        }

    def customer_members(self) -> dict[str, str]:
        fields = {
            "customerId": self._customer_id(),
            "name": 'Zoë "🌿"',
            "email": self._email(),
            "tier": self._tier(),
        }
        return {key: json.dumps(value) for key, value in fields.items()} | {
            "createdAt": self._json_time()
        }

    def enriched_members(self) -> dict[str, str]:
        nested = self._object(self.order_members())
        return {
            "order": self._mostly(nested, nested, json.dumps(nested)),
            "customerTier": json.dumps(self._tier()),
            "enrichedAt": self._json_time(),
        }

    def message(self, offset: int, topic: str, members: dict[str, str]) -> dict:
        text = self._object(members)
        malformed = (
            None,
            "",
            text[:-3],
            f"[{text}]",
            text + text,
            f"{text},1",
            f"{text}] x",
            text.replace('"', "'"),
        )
        return message(
            offset,
            self._mostly(
                text,
                text,
                f"\r\n {text}\t",
                f'{text[:-1]},"k":1,"k":1}}',
                f"{text[:-1]},}}",
                *malformed,
            ),
            self._instant(),
            partition_no=self._skewed(3),
            topic=self._mostly(topic, topic, "orders.input", "elsewhere"),
            msg_key=self._mostly(self._customer_id(), None),
        )

    def _object(self, members: dict[str, str]) -> str:
        key = self._one_of(*members)
        without_key = {name: value for name, value in members.items() if name != key}
        members = self._mostly(
            members,
            without_key,
            without_key | {key.capitalize(): members[key]},
            members | {key: self._one_of("null", "7", "true", "[]", "{}")},
            members
            | {
                "odd.key 'x\"": self._one_of(
                    '"x"', '{"a":[{"b":1}]}', '{"a":[{"b":1,"b":2}]}', "NaN"
                )
            },
            dict(reversed(members.items())),
            {},
        )
        return (
            "{"
            + ",".join(f"{json.dumps(name)}:{value}" for name, value in members.items())
            + "}"
        )

    def _json_time(self) -> str:
        edge_cases = (
            "2025-03-09T02:30:00.123456789-03:30",
            "1969-12-31T23:59:59.9999999Z",
            "2025-03-09T02:30:00",
            "2025-04-01 10:00:00+02:00",
            "2025-04-01",
            "2025-02-30T00:00:00Z",
            "2025-04-01T24:00:00Z",
            "2025-04-01T23:59:60Z",
            "2025-04-01T00:00:00Z\n",
            "1744862460",
        )
        return json.dumps(
            self._mostly(
                "2025-04-01T10:00:00.5Z",
                *edge_cases,
                1744862460.25,
                1744893645271,
                2 * 10**10,
            )
        )

    def _instant(self) -> datetime:
        days = self._one_of(-40, -23, -10, 7, 8, 9, 13, 14, 15)
        hours = self._one_of(0, 0, 1, 2, 5.5, 23)
        return at(
            days=days, hours=hours, milliseconds=self._one_of(0, 0, 0, 1, -1, 5000)
        )

    def _made_before(self, arrived_at: datetime) -> datetime | None:
        lag = self._one_of(
            0,
            1,
            199_999,
            200_000,
            10**6,
            3_600 * 10**6,
            3_600 * 10**6 + 1,
            -3_600 * 10**6,
            10**12,
        )
        outliers = (datetime(1969, 12, 31, 23, 59, 59, 1000, UTC), at(days=3650))
        return self._mostly(arrived_at - timedelta(microseconds=lag), *outliers, None)

    def _customer_id(self) -> str:
        return self._mostly(f"c-{self._skewed(70)}", "", "C-1", " c-1", "ｃ-1", "𝐜-1")

    def _tier(self) -> str:
        return self._mostly(self._one_of(*TIERS), "", "gold", "OTHER")

    def _email(self) -> str:
        edge_cases = (
            "nobody",
            "a@",
            "a@b",
            "a..b@c.example",
            "a@-b.example",
            "a@b.example\n",
            "é@b.example",
            "a@b@c.example",
        )
        return self._mostly(
            f"User{self._skewed(150)}@{self._one_of('Shop.Example', 'shop.example')}",
            *edge_cases,
        )

    def _skewed(self, count: int) -> int:
        return 0 if self._random.random() < 1 / 3 else self._random.randrange(count)

    def _one_of(self, *values):
        return self._random.choice(values)

    def _mostly(self, default, *edge_cases):
        return default if self._random.random() < 0.87 else self._one_of(*edge_cases)


def _registry_row(product: str, topic: str, live_revision: int) -> dict:
    limits = {
        "p99_limit_ms": 200,
        "freshness_limit_ms": 1000,
        "live_revision": live_revision,
    }
    return {
        "product": product,
        "owner_team": "team@shop.example",
        "topic_in": topic,
        "topic_out": "out",
    } | limits


def _declaration_row(
    product: str,
    revision: int,
    field_no: int,
    name: str,
    field_type: str,
    **rules: object,
) -> dict:
    field = {
        "field_no": field_no,
        "field_name": name,
        "field_type": field_type,
        "upper_case": False,
    }
    return {"product": product, "revision": revision} | field | rules


def _to_compact_json(members: Mapping[str, object]) -> str:
    return json.dumps(
        {key: value for key, value in members.items() if value is not ABSENT},
        separators=(",", ":"),
    )


def _to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )

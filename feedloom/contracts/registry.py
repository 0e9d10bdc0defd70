"""Load product definitions from the product registry and contract fields tables.

Both are configuration tables with one row per product or field, so they are collected to the driver and converted to
the same contract model that the built-in products use.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from feedloom.contracts.model import Contract, Field

# Metadata columns that jobs add alongside a product's own fields.
_RESERVED_COLUMNS = frozenset(
    {
        "feed",
        "partition_no",
        "offset_no",
        "topic",
        "msg_key",
        "payload",
        "arrived_at",
        "violations",
        "normalized",
    }
    | {"outcome", "batch_no", "revision"}
)


class UnknownProductError(LookupError):
    """Raised when a requested product is not in the registry."""


@dataclass(frozen=True)
class ServiceLevel:
    """Latency and freshness SLA thresholds for a product's input topic."""

    topic_in: str
    p99_limit_ms: int = 200
    freshness_limit_ms: int = 1000


@dataclass(frozen=True)
class ProductDefinition:
    """A registered product with every revision of its contract. Revisions other than the live one are proposals."""

    name: str
    topic_in: str
    live_revision: int
    revisions: Mapping[int, Contract]

    @property
    def contract(self) -> Contract:
        return self.revisions.get(self.live_revision, Contract(()))

    @property
    def proposals(self) -> dict[int, Contract]:
        return {
            revision: contract
            for revision, contract in self.revisions.items()
            if revision != self.live_revision
        }


def load_service_levels(registry: DataFrame) -> dict[str, ServiceLevel]:
    return {
        row.product: ServiceLevel(
            row.topic_in, row.p99_limit_ms, row.freshness_limit_ms
        )
        for row in registry.collect()
    }


def load_product_definitions(
    registry: DataFrame, contract_fields: DataFrame, names: Iterable[str] | None = None
) -> list[ProductDefinition]:
    """Load the named product definitions (default: all). Raise :class:`UnknownProductError` for unregistered names."""
    products = {row.product: row for row in registry.collect()}
    requested_names = sorted(products if names is None else set(names))
    if unknown_names := [name for name in requested_names if name not in products]:
        raise UnknownProductError(
            f"unknown products {unknown_names}; the registry holds {sorted(products)}"
        )
    field_rows: dict[str, dict[int, list[Row]]] = defaultdict(lambda: defaultdict(list))
    for row in sorted(contract_fields.collect(), key=lambda row: row.field_no):
        field_rows[row.product][row.revision].append(row)
    return [
        ProductDefinition(
            name,
            products[name].topic_in,
            products[name].live_revision,
            {
                revision: _build_contract(rows)
                for revision, rows in field_rows[name].items()
            },
        )
        for name in requested_names
    ]


def _build_contract(rows: Iterable[Row]) -> Contract:
    fields, used_names = [], set(_RESERVED_COLUMNS)
    for row in rows:
        column = _to_column_name(row.field_name, used_names)
        used_names.add(column)
        fields.append(
            Field(
                key=row.field_name,
                column=column,
                kind=(
                    row.field_type
                    if row.field_type in ("number", "timestamp", "email")
                    else "string"
                ),
                greater_than=row.greater_than,
                exact_length=row.exact_length,
                allowed=(
                    None
                    if row.allowed is None
                    else tuple(value for value in row.allowed if value is not None)
                ),
                upper_case=row.upper_case,
                declared_type=row.field_type,
            )
        )
    return Contract(tuple(fields))


def _to_column_name(key: str, used_names: set[str]) -> str:
    """Convert an arbitrary JSON key to a valid, unique snake_case column name."""
    words = re.findall(
        r"[a-z0-9]+", re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", key).lower()
    )
    name = "_".join(words if words and words[0][0].isalpha() else ["field", *words])
    while name in used_names:
        name += "_"
    return name

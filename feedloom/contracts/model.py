"""Data model for product definitions. Operators compile these definitions into Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column

FieldType = Literal["string", "email", "number", "timestamp", "object"]


@dataclass(frozen=True)
class Field:
    """A required field, named ``key`` in JSON and ``column`` in typed tables. Constraints set to None are skipped."""

    key: str
    column: str
    kind: FieldType = "string"
    greater_than: float | None = None
    exact_length: int | None = None
    allowed: tuple[str, ...] | None = None
    upper_case: bool = False
    fields: tuple[Field, ...] = ()
    declared_type: str | None = None

    @property
    def is_text(self) -> bool:
        return self.kind in ("string", "email")

    @property
    def sql_type(self) -> str:
        if self.kind == "object":
            return f"struct<{Contract(self.fields).schema}>"
        return {"number": "double", "timestamp": "timestamp"}.get(self.kind, "string")

    def on_the_wire(self) -> Field:
        """Return the wire-format field, with its JSON key as the column name and no constraints."""
        return Field(
            self.key,
            self.key,
            self.kind,
            fields=tuple(field.on_the_wire() for field in self.fields),
        )


FieldPath = tuple[Field, ...]


@dataclass(frozen=True)
class Contract:
    """The fields of a record, in serialization and validation order."""

    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def keys(self) -> list[str]:
        return [field.key for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema of the typed columns as a DDL string."""
        return ", ".join(f"`{field.column}` {field.sql_type}" for field in self.fields)

    def on_the_wire(self) -> Contract:
        return Contract(tuple(field.on_the_wire() for field in self.fields))

    def paths(self) -> Iterator[FieldPath]:
        """Yield the path to every field depth-first, with parent objects before their nested fields."""
        for field in self.fields:
            yield (field,)
            for path in Contract(field.fields).paths():
                yield (field, *path)


def format_field_path(path: FieldPath) -> str:
    """The name under which a field is reported, such as ``order.amount``."""
    return ".".join(field.key for field in path)


@dataclass(frozen=True)
class Rule:
    """A validation rule that enrichment jobs apply to one typed column. The value replaces ``%s`` in the message."""

    code: str
    column: str
    holds: Callable[[Column], Column]
    message: str


@dataclass(frozen=True)
class Product:
    """A data product owned by one team: its topics, contract and the validation rules used by enrichment jobs.

    The contract and rules are deliberately separate. The contract applies at producer and consumer boundaries, where
    it coerces types, normalizes values and reports all violations. Rules stop at the first failure and modify no data.
    """

    name: str
    topic_in: str
    topic_out: str
    contract: Contract
    rules: tuple[Rule, ...] = ()
    error_prefix: str = "Invalid record: "

"""Metadata-driven ingestion of registered products: a new product needs rows in two tables and no code changes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedloom.contracts import Contract
from feedloom.contracts.registry import ProductDefinition
from feedloom.operators.conform import conform_messages, conforms
from feedloom.parallel import run_in_parallel
from feedloom.storage.files import Location
from feedloom.storage.tables import SnapshotTable


@dataclass(frozen=True)
class ValidatedMessages:
    """Messages with their contract validation ``outcome``. Partitioning by it lets one write serve both views below."""

    rows: DataFrame
    contract: Contract

    def records(self) -> DataFrame:
        """Return the accepted messages as typed, normalized rows, with the fields in declared order."""
        return self.rows.filter("outcome = 'accepted'").drop(
            "payload", "violations", "outcome"
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages with their payload and violations."""
        return self.rows.filter("outcome = 'quarantined'").drop(
            *self.contract.columns, "outcome"
        )


def validate_topic(messages: DataFrame, topic: str, contract: Contract) -> DataFrame:
    """Validate one topic's messages and return rows for :class:`ValidatedMessages`, keeping source metadata columns."""
    metadata_columns = [
        name for name in messages.columns if name not in ("topic", "msg_key", "payload")
    ]
    return conform_messages(
        messages.filter(col("topic") == topic).select(*metadata_columns, "payload"),
        contract,
    ).select(
        *metadata_columns,
        *contract.columns,
        when(~conforms(), col("payload")).alias("payload"),
        col("violations").cast("array<string>"),
        when(conforms(), "accepted").otherwise("quarantined").alias("outcome"),
    )


def ingest_products(
    messages: DataFrame, products: Iterable[ProductDefinition], folder: Location
) -> dict[str, ValidatedMessages]:
    """Run :func:`ingest_product` for all products in parallel, writing each to a subfolder named after it."""
    jobs = {
        product.name: partial(
            ingest_product, messages, product, folder.child(product.name)
        )
        for product in products
    }
    return dict(zip(jobs, run_in_parallel(*jobs.values())))


def ingest_product(
    messages: DataFrame, product: ProductDefinition, folder: Location
) -> ValidatedMessages:
    """Validate the product's input topic against its live contract, and publish both outcomes atomically."""
    validated = validate_topic(messages, product.topic_in, product.contract)
    table = SnapshotTable(
        folder, partition_by=["outcome"], schema=validated.schema.toNullable().toDDL()
    )
    table.replace(validated)
    return ValidatedMessages(table.read(), product.contract)

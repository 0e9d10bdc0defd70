"""Streaming ingestion for any registered product, driven by its definition."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.contracts.registry import ProductDefinition
from feedloom.jobs.ingest import ValidatedMessages, validate_topic
from feedloom.storage.files import Location
from feedloom.storage.tables import AppendTable
from feedloom.streaming.runner import MicroBatch, Outputs, StreamSettings, start


@dataclass(frozen=True)
class ProductStream:
    """A product's typed records table and quarantine table, stored in a subfolder of ``folder``.

    Each product has its own query and checkpoint, so a newly added product starts from its earliest message and a
    failure in one product does not block the others.
    """

    product: ProductDefinition
    folder: Location

    @property
    def records(self) -> AppendTable:
        return AppendTable(self.folder.child(self.product.name) / "records")

    @property
    def quarantine(self) -> AppendTable:
        return AppendTable(self.folder.child(self.product.name) / "quarantine")

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Append each message from the product's topic to the records or quarantine table, exactly once."""
        product = self.product

        def route(batch: MicroBatch) -> Outputs:
            validated = ValidatedMessages(batch["checked"], product.contract)
            yield validated.records(), self.records
            yield validated.quarantine(), self.quarantine

        product_settings = replace(
            settings, checkpoint=settings.checkpoint.child(product.name)
        )
        return start(
            {"checked": validate_topic(messages, product.topic_in, product.contract)},
            route,
            product_settings,
        )

"""Schema evolution: roll out new contract revisions while keeping older records readable in the same table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    unix_micros,
)

from feedloom.contracts import Contract, Field
from feedloom.contracts.registry import ProductDefinition
from feedloom.jobs.ingest import ValidatedMessages, validate_topic
from feedloom.operators.frames import create_local_df, union_all
from feedloom.sources.feeds import ARRIVAL_SCHEMA, POSITION_COLUMNS
from feedloom.storage.files import Location
from feedloom.storage.tables import SnapshotTable, list_part_numbers


@dataclass(frozen=True)
class ContractRevisionTable:
    """A product's messages, partitioned by the contract ``revision`` they were validated against.

    The table has a column for each pair of field name and type in the revisions that have taken effect. It is null in
    the rows of revisions without that field. Changing a field's type adds a new column alongside the old one.
    """

    product: ProductDefinition
    folder: Location

    @cached_property
    def contracts(self) -> dict[int, Contract]:
        """The contracts of the live revision and all later ones, in revision order."""
        live_revision = self.product.live_revision
        return {live_revision: self.product.contract} | {
            revision: contract
            for revision, contract in sorted(self.product.revisions.items())
            if revision > live_revision
        }

    def roll_out(self, messages: DataFrame, cutover_times: Sequence[datetime]) -> None:
        """Ingest messages under the live revision, switching to the next revision at each of ``cutover_times``.

        Messages need a ``feed`` column. Those already in the table are neither revalidated nor rewritten, so reruns
        are idempotent.
        """
        if len(cutover_times) >= len(self.contracts) or list(cutover_times) != sorted(
            cutover_times
        ):
            raise ValueError(
                f"{self.product.name} takes at most {len(self.contracts) - 1} starts, in rising order"
            )
        if list_part_numbers(self.folder, "revision"):
            messages = messages.join(
                self.read().rows.select("feed", *POSITION_COLUMNS),
                ["feed", *POSITION_COLUMNS],
                "left_anti",
            )
        arrived_at = col("arrived_at")
        for (revision, contract), start, end in zip(
            self.contracts.items(), [None, *cutover_times], [*cutover_times, None]
        ):
            revision_messages = (
                messages if start is None else messages.filter(arrived_at >= start)
            )
            revision_messages = (
                revision_messages
                if end is None
                else revision_messages.filter(arrived_at < end)
            )
            column_mapping = {
                self._stored(field).column: field.column
                for field in reversed(contract.fields)
            }
            aliased_columns = (
                col(source).alias(target)
                for target, source in reversed(column_mapping.items())
            )
            validated = validate_topic(
                revision_messages, self.product.topic_in, contract
            )
            with SnapshotTable(
                self.folder / f"revision={revision}"
            ).next_version() as staging:
                batch = validated.select(
                    "feed",
                    "arrived_at",
                    *POSITION_COLUMNS,
                    *aliased_columns,
                    "payload",
                    "violations",
                    "outcome",
                )
                batch.write.parquet(staging.path)

    def read(self) -> ValidatedMessages:
        """Read the rows of all revisions with a merged schema."""
        contract = Contract(tuple(self._fields()))
        spark = self.folder.spark
        validation_schema = "payload string, violations array<string>, outcome string"
        schema = ", ".join(
            filter(
                None,
                ("feed string", ARRIVAL_SCHEMA, contract.schema, validation_schema),
            )
        )
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        partitions = (
            reader.parquet((self.folder / f"revision={revision}").path).selectExpr(
                f"{revision}L AS revision", "*"
            )
            for revision in list_part_numbers(self.folder, "revision")
        )
        return ValidatedMessages(union_all(partitions), contract)

    def column_report(self) -> DataFrame:
        """Count accepted and rejected messages, and non-null and distinct values, per revision and column."""
        fields, validated = self._fields(), self.read()
        revisions = list_part_numbers(self.folder, "revision")
        field_rows = [
            (revision, position, field.key, field.declared_type)
            for revision in revisions
            for position, field in enumerate(fields)
        ]
        revision_fields = create_local_df(
            self.folder.spark,
            "revision bigint, place int, field_name string, field_type string",
            field_rows,
        )
        lossless_values = (
            (
                unix_micros(field.column)
                if field.kind == "timestamp"
                else col(field.column)
            )
            for field in fields
        )
        string_values = array(
            *(value.cast("string") for value in lossless_values)
        ).cast("array<string>")
        unpivoted = validated.records().select(
            "revision", posexplode(string_values).alias("place", "value")
        )
        column_stats = unpivoted.groupBy("revision", "place").agg(
            count("value").alias("filled_count"),
            count_distinct("value").alias("distinct_count"),
        )
        is_accepted = col("outcome") == "accepted"
        outcome_counts = validated.rows.groupBy("revision").agg(
            count_if(is_accepted).alias("accepted_count"),
            count_if(~is_accepted).alias("rejected_count"),
        )
        report = revision_fields.join(outcome_counts, "revision", "left").join(
            column_stats, ["revision", "place"], "left"
        )
        return report.drop("place").fillna(0)

    def _fields(self) -> list[Field]:
        contracts = (
            self.product.revisions.get(revision, Contract(()))
            for revision in list_part_numbers(self.folder, "revision")
        )
        return list(
            dict.fromkeys(
                self._stored(field)
                for contract in contracts
                for field in contract.fields
            )
        )

    def _stored(self, field: Field) -> Field:
        return self._columns[field.key, field.declared_type]

    @cached_property
    def _columns(self) -> dict[tuple[str, str | None], Field]:
        """Stored fields by key and type. Columns are named in revision order, so existing ones are never renamed."""
        columns: dict[tuple[str, str | None], Field] = {}
        for _, contract in sorted(self.product.revisions.items()):
            for field in contract.fields:
                name = field.column
                while any(name == existing.column for existing in columns.values()):
                    name += "_"
                columns.setdefault(
                    (field.key, field.declared_type), replace(field, column=name)
                )
        return columns

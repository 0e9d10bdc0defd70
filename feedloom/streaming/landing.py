"""Stateless streaming jobs that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from feedloom.contracts import Contract, Product
from feedloom.functions.instants import utc_day
from feedloom.operators.conform import conform_messages, conforms
from feedloom.operators.encode import to_wire_names
from feedloom.operators.enrich import unnest_order
from feedloom.operators.frames import union_labelled
from feedloom.operators.latest import latest_by
from feedloom.operators.validate import (
    dead_letters,
    filter_valid_records,
    decode_and_validate,
)
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS, TOPIC_ARRIVAL_COLUMNS
from feedloom.storage.files import Location
from feedloom.storage.tables import Sink, UpsertTable
from feedloom.streaming.runner import MicroBatch, Outputs, StreamSettings, start


def start_archive(
    feeds: Mapping[str, DataFrame], archive: Location, settings: StreamSettings
) -> StreamingQuery:
    """Append every raw message, unparsed, to an archive partitioned by ``feed`` and ``arrival_day``."""
    messages = union_labelled(feeds, "feed").withColumn(
        "arrival_day", utc_day("arrived_at")
    )
    return (
        settings.writer(messages)
        .format("parquet")
        .partitionBy("feed", "arrival_day")
        .start(archive.path)
    )


def start_quarantine(
    messages: DataFrame,
    product: Product,
    good: Sink,
    dead: Sink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Validate a raw stream against the product's rules, writing typed rows to ``good`` and failures to ``dead``."""

    def route(batch: MicroBatch) -> Outputs:
        yield filter_valid_records(batch["screened"]), good
        yield dead_letters(batch["screened"], product), dead

    return start({"screened": decode_and_validate(messages, product)}, route, settings)


def start_consumer(
    messages: DataFrame,
    contract: Contract,
    accepted: Sink,
    rejected: Sink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Load the messages that conform to a contract as normalized records; quarantine the rest with their violations."""
    validated_df = conform_messages(messages, contract).withColumn(
        "payload", when(~conforms(), col("payload"))
    )

    def route(batch: MicroBatch) -> Outputs:
        df = batch["checked"]
        yield to_wire_names(
            df.filter(conforms()).select(*TOPIC_ARRIVAL_COLUMNS, *contract.columns),
            contract,
        ), accepted
        yield df.filter(~conforms()).select(
            *TOPIC_ARRIVAL_COLUMNS, "payload", "violations"
        ), rejected

    return start({"checked": validated_df}, route, settings)


def serving_table(folder: Location) -> UpsertTable:
    """Return a table of each order's latest record by ``created_at``, so late data never overwrites a newer version."""
    return UpsertTable(
        folder,
        lambda df: latest_by(df, ["order_id"], ["created_at", *LOG_ARRIVAL_COLUMNS]),
    )


def start_order_serving(
    enriched: DataFrame, table: UpsertTable, without_id: Sink, settings: StreamSettings
) -> StreamingQuery:
    """Upsert enriched records into a :func:`serving_table` without validation. Records may arrive out of order."""

    def route(batch: MicroBatch) -> Outputs:
        yield unnest_order(
            batch["enriched"].filter("order_rec.order_id IS NOT NULL")
        ), table
        yield batch["enriched"].filter("order_rec.order_id IS NULL"), without_id

    return start({"enriched": enriched}, route, settings)

"""Commands that run a batch job."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from feedloom.cli.common import (
    Commands,
    data_option,
    feed_options,
    read_feed,
    rule_option,
    show,
)
from feedloom.contracts import CUSTOMERS, ENRICHED, ORDERS, PRODUCTS
from feedloom.contracts.registry import load_product_definitions
from feedloom.jobs.archive import expire_archive, list_expired_folders
from feedloom.jobs.backfill import BackfillOutput, replay_dead_letters, run_backfill
from feedloom.jobs.compact import DEFAULT_FILE_BYTES, compact_by_day
from feedloom.jobs.customer_tables import CurrentCustomers, TierHistory
from feedloom.jobs.gate import apply_daily_quality_gate, get_released_table
from feedloom.jobs.ingest import ingest_products
from feedloom.jobs.publish import produce, publish_customer_summaries
from feedloom.jobs.revisions import ContractRevisionTable
from feedloom.operators.frames import union_labelled
from feedloom.sources.feeds import (
    ARRIVAL_SCHEMA,
    POSITION_COLUMNS,
    SCHEMAS,
    read_input_topics,
    read_log,
    read_messages,
    read_tables,
)
from feedloom.storage.files import Location
from feedloom.storage.tables import SnapshotTable

# Supported compaction inputs, as (schema, deduplication key columns).
_LAYOUTS = {
    "enriched-output": (
        f"{ARRIVAL_SCHEMA}, tier_source string, {ENRICHED.on_the_wire().schema}",
        POSITION_COLUMNS,
    ),
    "enriched-log": (SCHEMAS["enriched_log"], ["record_no"]),
}


def register(commands: Commands) -> None:
    parser = commands.add("backfill", backfill, feed_options)
    parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="UTC day of arrival; default: the beginning",
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, help="included; default: the end"
    )

    commands.add("rescue", rescue, feed_options)
    commands.add("gate", gate, feed_options, rule_option)

    parser = commands.add("ingest", ingest, data_option)
    parser.add_argument("products", nargs="*", help="default: all registered products")
    parser.add_argument(
        "--messages",
        action="append",
        default=[],
        help="raw messages of a further topic",
    )

    parser = commands.add("roll-out", roll_out, data_option)
    parser.add_argument("product")
    parser.add_argument(
        "starts",
        nargs="*",
        type=_instant,
        help="when each later revision takes effect, in order",
    )

    parser = commands.add("expire", expire, needs_output=False)
    parser.add_argument("--archive", required=True)
    parser.add_argument(
        "--horizon",
        required=True,
        type=_instant,
        help="messages from this time on all stay",
    )

    parser = commands.add("produce", produce_messages)
    parser.add_argument("product", choices=list(PRODUCTS))
    parser.add_argument("--records", required=True, help="the product's typed log")

    commands.add("publish-customers", publish_customers, data_option)

    parser = commands.add("merge-customers", merge_customers)
    parser.add_argument("--load", required=True, help="typed customer records")

    parser = commands.add("compact", compact)
    parser.add_argument("--source", required=True, help="the sink's folder")
    parser.add_argument("--layout", choices=list(_LAYOUTS), default="enriched-output")
    parser.add_argument("--target-file-mb", type=int, default=DEFAULT_FILE_BYTES >> 20)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the streaming job's output for a date range from retained topics."""
    orders = read_feed(spark, args, ORDERS)
    customers = read_feed(spark, args, CUSTOMERS)
    output = BackfillOutput(Location(spark, args.output))
    run_backfill(orders, customers, output, args.first_day, args.last_day)
    show(output.enriched.read(), args.show)


def rescue(spark: SparkSession, args: Namespace) -> None:
    """Replay a backfill's dead-lettered orders under the lenient contract."""
    outcomes = replay_dead_letters(
        BackfillOutput(Location(spark, args.output)), read_feed(spark, args, CUSTOMERS)
    )
    show(
        outcomes.groupBy("error_code", "outcome")
        .count()
        .orderBy("error_code", "outcome"),
        args.show,
    )


def gate(spark: SparkSession, args: Namespace) -> None:
    """Publish each feed's daily batches that pass the quality gate as typed rows, and record each day's result."""
    output = Location(spark, args.output)
    gate_results = {}
    for product, apply_rules in ((ORDERS, True), (CUSTOMERS, args.check_customers)):
        messages = read_feed(spark, args, product)
        target = get_released_table(output / product.name, product)
        gate_results[product.name] = apply_daily_quality_gate(
            messages, product, target, apply_rules=apply_rules
        )
    table = SnapshotTable(output / "verdicts")
    table.replace(union_labelled(gate_results, "feed"))
    show(table.read(), args.show)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest registered products into typed tables according to their contracts."""
    registry, fields = read_tables(
        spark, args.data, "product_registry", "contract_fields"
    )
    definitions = load_product_definitions(registry, fields, args.products or None)
    extra_topics = {path: read_messages(spark, path) for path in args.messages}
    messages = union_labelled(
        read_input_topics(spark, args.data) | extra_topics, "feed"
    )
    for ingested in ingest_products(
        messages, definitions, Location(spark, args.output)
    ).values():
        show(ingested.records(), args.show)


def roll_out(spark: SparkSession, args: Namespace) -> None:
    """Load a product's messages into one table, using the contract revision in effect when each arrived."""
    registry, fields = read_tables(
        spark, args.data, "product_registry", "contract_fields"
    )
    table = ContractRevisionTable(
        *load_product_definitions(registry, fields, [args.product]),
        Location(spark, args.output),
    )
    table.roll_out(
        union_labelled(read_input_topics(spark, args.data), "feed"), args.starts
    )
    show(table.read().records(), args.show)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Expire archived messages older than the retention cutoff, and list the directories no longer needed."""
    archive = Location(spark, args.archive)
    expire_archive(archive, args.horizon).show()
    print(*list_expired_folders(archive), sep="\n")


def produce_messages(spark: SparkSession, args: Namespace) -> None:
    """Publish the typed records that conform to a product's contract as JSON messages."""
    product = PRODUCTS[args.product]
    output = Location(spark, args.output)
    topic = SnapshotTable(output / product.topic_in)
    produce(
        read_log(spark, args.records, product),
        product,
        topic,
        SnapshotTable(output / "withheld"),
    )
    show(topic.read(), args.show)


def publish_customers(spark: SparkSession, args: Namespace) -> None:
    """Publish each customer's current record with a summary of their orders as JSON messages."""
    topic = SnapshotTable(Location(spark, args.output) / CUSTOMERS.topic_out)
    publish_customer_summaries(
        *read_tables(spark, args.data, "customer_log", "order_log"), topic
    )
    show(topic.read(), args.show)


def merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Merge a customer changelog batch into the current customers and tier history tables."""
    updates = read_log(spark, args.load, CUSTOMERS)
    output = Location(spark, args.output)
    for table in (
        CurrentCustomers(output / "current"),
        TierHistory(output / "tier_history"),
    ):
        table.merge(updates)
        show(table.read(), args.show)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a streaming sink's small files into a deduplicated table partitioned by day."""
    schema, key_columns = _LAYOUTS[args.layout]
    source = Location(spark, args.source)
    target = Location(spark, args.output)
    show(
        compact_by_day(
            source, schema, key_columns, target, args.target_file_mb << 20
        ).read(),
        args.show,
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)

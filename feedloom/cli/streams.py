"""Commands that run a streaming job other than the main enrichment."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.cli import common
from feedloom.contracts import ENRICHED, ORDER, ORDERS, PRODUCTS
from feedloom.contracts.registry import load_product_definitions
from feedloom.jobs.archive import read_archive
from feedloom.parallel import run_in_parallel
from feedloom.sources.feeds import SCHEMAS, read_tables, stream_folder
from feedloom.storage.files import Location
from feedloom.storage.tables import AppendTable, Sink
from feedloom.streaming import enrich_logs, landing, windows
from feedloom.streaming.dedupe import start_dedupe
from feedloom.streaming.lookups import LookupChain, start_lookups
from feedloom.streaming.products import ProductStream
from feedloom.streaming.tier_changes import start_tier_changes
from feedloom.streaming.timeouts import start_unpaid_alerts


@dataclass(frozen=True)
class _Job:
    """Job spec. ``start`` takes a stream per table, a sink per output and the settings. Outputs are subdirectories."""

    start: Callable[..., StreamingQuery]
    tables: Sequence[str]
    outputs: Mapping[str, Callable[[Location], Sink]]


_LOG_TABLES = ("order_log", "customer_log")
_JOBS = {
    "enrich-logs": _Job(
        enrich_logs.start_log_enrichment, _LOG_TABLES, {"enriched": AppendTable}
    ),
    "enrich-buffered": _Job(
        enrich_logs.start_buffered_enrichment,
        _LOG_TABLES,
        {"released": AppendTable, "expired": AppendTable},
    ),
    "enrich-expiring": _Job(
        enrich_logs.start_expiring_enrichment, _LOG_TABLES, {"orders": AppendTable}
    ),
    "quarantine": _Job(
        lambda messages, *args: landing.start_quarantine(messages, ORDERS, *args),
        ["order_topic"],
        {"good": AppendTable, "dead_letters": AppendTable},
    ),
    "dedupe": _Job(
        lambda df, *args: start_dedupe(df, ORDER.columns, *args),
        ["order_log"],
        {"kept": AppendTable},
    ),
    "tier-changes": _Job(start_tier_changes, ["customer_log"], {"events": AppendTable}),
    "unpaid-alerts": _Job(start_unpaid_alerts, ["order_log"], {"alerts": AppendTable}),
    "reject-alerts": _Job(
        windows.start_reject_alerts,
        ["order_topic"],
        {"windows": windows.reject_rate_table},
    ),
    "revenue": _Job(
        windows.start_revenue_windows,
        ["enriched_log"],
        {"totals": windows.revenue_table, "mistimed": AppendTable},
    ),
    "serve-orders": _Job(
        landing.start_order_serving,
        ["enriched_log"],
        {"orders": landing.serving_table, "without_id": AppendTable},
    ),
}


def register(commands: common.Commands) -> None:
    commands.add(
        "archive",
        archive,
        common.feed_options,
        common.stream_options,
        common.kafka_options,
    )

    parser = commands.add(
        "consume", consume, common.stream_options, common.kafka_options
    )
    parser.add_argument("--messages", help="folder of enriched messages")

    parser = commands.add("follow", follow, common.data_option, common.stream_options)
    parser.add_argument("job", choices=list(_JOBS))

    parser = commands.add(
        "ingest-stream",
        ingest,
        common.data_option,
        common.stream_options,
        common.kafka_options,
    )
    parser.add_argument("products", nargs="*", help="default: all registered products")
    parser.add_argument(
        "--messages", help="folder of raw messages of the products' topics"
    )

    parser = commands.add("look-up", look_up, common.data_option, common.stream_options)
    parser.add_argument(
        "declaration", type=Path, help="JSON file that names the stream and its lookups"
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the raw messages from both input topics, partitioned by feed and day."""
    feeds = {
        name: common.subscribe(spark, args, product)
        for name, product in PRODUCTS.items()
    }
    archive_dir = Location(spark, args.output) / "archive"
    common.run_query(
        landing.start_archive(
            feeds, archive_dir, common.build_stream_settings(spark, args)
        ),
        args,
    )
    common.show(read_archive(archive_dir), args.show)


def consume(spark: SparkSession, args: Namespace) -> None:
    """Load the enriched topic into a typed table, quarantining messages that violate its contract."""
    if args.kafka:
        messages = common.build_brokers(args).subscribe(
            spark, ORDERS.topic_out, "enriched"
        )
    else:
        messages = stream_folder(spark, common.require_option(args, "messages"))
    output = Location(spark, args.output)
    sinks = common.PreviewSink(AppendTable(output / "records"), args.show), AppendTable(
        output / "quarantine"
    )
    common.run_query(
        landing.start_consumer(
            messages, ENRICHED, *sinks, common.build_stream_settings(spark, args)
        ),
        args,
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run an auxiliary streaming job, reading table directories as file stream sources."""
    job = _JOBS[args.job]
    output = Location(spark, args.output)
    streams = [
        stream_folder(spark, f"{args.data}/{table}.parquet", SCHEMAS[table])
        for table in job.tables
    ]
    sinks = [
        common.PreviewSink(sink_factory(output / name), args.show)
        for name, sink_factory in job.outputs.items()
    ]
    common.run_query(
        job.start(*streams, *sinks, common.build_stream_settings(spark, args)), args
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream registered products into typed tables according to their contracts."""
    registry, fields = read_tables(
        spark, args.data, "product_registry", "contract_fields"
    )

    def run_stream(stream: ProductStream) -> None:
        if args.kafka:
            messages = common.build_brokers(args).subscribe(
                spark, stream.product.topic_in, stream.product.name
            )
        else:
            messages = stream_folder(spark, common.require_option(args, "messages"))
        common.run_query(
            stream.start(messages, common.build_stream_settings(spark, args)), args
        )

    products = load_product_definitions(registry, fields, args.products or None)
    output = Location(spark, args.output)
    run_in_parallel(
        *(partial(run_stream, ProductStream(product, output)) for product in products)
    )


def look_up(spark: SparkSession, args: Namespace) -> None:
    """Read a table directory as a stream and enrich it with attributes from the configured lookup tables."""
    chain = LookupChain.from_json(args.declaration.read_text(encoding="utf-8"))
    output = Location(spark, args.output)
    tables = chain.open_tables(Location(spark, args.data))
    records = stream_folder(
        spark, f"{args.data}/{chain.stream}.parquet", tables[chain.stream].schema
    )
    sinks = common.PreviewSink(
        AppendTable(output / "enriched"), args.show
    ), AppendTable(output / "unmatched")
    common.run_query(
        start_lookups(
            records,
            chain.lookups,
            tables,
            *sinks,
            common.build_stream_settings(spark, args),
        ),
        args,
    )

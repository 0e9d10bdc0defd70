"""Commands for the main order enrichment job, in batch or streaming mode."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from feedloom.cli import common
from feedloom.contracts import CUSTOMERS, ORDERS, PRODUCTS
from feedloom.contracts.registry import ServiceLevel
from feedloom.jobs.enrich_bounded import run_bounded_enrichment
from feedloom.operators.validate import ErrorPolicy
from feedloom.sources.feeds import read_log
from feedloom.storage.files import Location
from feedloom.storage.tables import AppendTable, Sink, SnapshotTable
from feedloom.streaming.customer_state import customer_table
from feedloom.streaming.enrich_topics import (
    EnrichedTopicSink,
    EnrichmentSinks,
    start_enrichment,
)
from feedloom.streaming.live import live_enrichment
from feedloom.streaming.migration import StateExport, export_state
from feedloom.streaming.monitor import HealthListener, observe_messages
from feedloom.streaming.runner import StreamSettings


def register(commands: common.Commands) -> None:
    option_groups = (
        common.feed_options,
        common.rule_option,
        common.stream_options,
        common.kafka_options,
    )
    parser = commands.add("enrich", enrich, *option_groups)
    parser.add_argument(
        "--mode",
        choices=["bounded", "stream"],
        default="bounded",
        help="default: %(default)s",
    )
    parser.add_argument(
        "--on-error",
        type=ErrorPolicy,
        choices=list(ErrorPolicy),
        default=ErrorPolicy.FAIL,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--history", help="a typed customer log to start the stream's state from"
    )
    parser.add_argument(
        "--records",
        action="store_true",
        help="stream nested records to a table instead of JSON",
    )
    parser.add_argument(
        "--resume-from",
        help="another job's exported state and read positions to take over",
    )

    commands.add(
        "enrich-live",
        enrich_live,
        common.feed_options,
        common.stream_options,
        common.kafka_options,
    )
    commands.add("export-state", export).add_argument(
        "--checkpoint", required=True, help="of the stopped job"
    )


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich each valid order with its customer's tier, in batch or streaming mode."""
    run = _run_batch if args.mode == "bounded" else _run_streaming
    run(spark, args, Location(spark, args.output))


def enrich_live(spark: SparkSession, args: Namespace) -> None:
    """Publish each order immediately with its customer's current tier, refreshed on every trigger."""
    output = Location(spark, args.output)
    streams = [
        common.subscribe(spark, args, product) for product in (ORDERS, CUSTOMERS)
    ]
    sink = common.PreviewSink(
        common.build_brokers(args) if args.kafka else AppendTable(output / "messages"),
        args.show,
    )
    settings = common.build_stream_settings(spark, args)
    with live_enrichment(
        *streams, sink, AppendTable(output / "bad_customers"), settings
    ) as job:
        if args.until_idle:
            job.catch_up()
        else:
            job.follow()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a stopped streaming job's customer state and source offsets as tables."""
    state_export = export_state(
        StreamSettings(Location(spark, args.checkpoint)), Location(spark, args.output)
    )
    common.show(state_export.customers(), args.show)


def _run_batch(spark: SparkSession, args: Namespace, output: Location) -> None:
    if args.kafka or args.history or args.resume_from:
        raise common.UsageError(
            "--kafka, --history and --resume-from need --mode stream"
        )
    enriched_table = SnapshotTable(output / "enriched")
    run_bounded_enrichment(
        common.read_feed(spark, args, ORDERS),
        common.read_feed(spark, args, CUSTOMERS),
        enriched_table,
        SnapshotTable(output / "dead_letters"),
        on_error=args.on_error,
        check_customers=args.check_customers,
    )
    common.show(enriched_table.read(), args.show)


def _run_streaming(spark: SparkSession, args: Namespace, output: Location) -> None:
    if args.records:
        enriched_sink: Sink = common.PreviewSink(
            AppendTable(output / "enriched"), args.show
        )
    else:
        topic = (
            common.build_brokers(args)
            if args.kafka
            else AppendTable(output / ORDERS.topic_out)
        )
        enriched_sink = EnrichedTopicSink(common.PreviewSink(topic, args.show))
    settings = common.build_stream_settings(spark, args)
    service_levels = {
        name: ServiceLevel(product.topic_in) for name, product in PRODUCTS.items()
    }
    with HealthListener(spark, service_levels, state=customer_table(settings)):
        query = start_enrichment(
            observe_messages(common.subscribe(spark, args, ORDERS), ORDERS.name),
            observe_messages(common.subscribe(spark, args, CUSTOMERS), CUSTOMERS.name),
            EnrichmentSinks(
                enriched_sink,
                AppendTable(output / "dead_letters"),
                AppendTable(output / "unmatched"),
            ),
            settings,
            on_error=args.on_error,
            check_customers=args.check_customers,
            history=read_log(spark, args.history, CUSTOMERS) if args.history else None,
            resume_from=(
                StateExport(Location(spark, args.resume_from))
                if args.resume_from
                else None
            ),
        )
        common.run_query(query, args)

"""Plans that run a streaming job over a replay of stored feeds and read its output back."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from math import ceil
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    broadcast,
    col,
    expr,
    get_json_object,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedloom.contracts import CUSTOMER, CUSTOMERS, ENRICHED, ORDER, ORDERS, Product
from feedloom.contracts.registry import load_product_definitions, load_service_levels
from feedloom.jobs.archive import expire_archive, read_archive
from feedloom.jobs.publish import produce
from feedloom.operators.conform import conforms, violated_paths
from feedloom.operators.decode import decode
from feedloom.operators.encode import to_payload
from feedloom.operators.enrich import flatten_enriched, latest_customers, unnest_order
from feedloom.operators.frames import create_local_df, union_all, union_labelled
from feedloom.operators.validate import ErrorPolicy, InvalidRecordError
from feedloom.parallel import run_in_parallel
from feedloom.sources.feeds import (
    INPUT_TOPICS,
    LOG_ARRIVAL_COLUMNS,
    POSITION_COLUMNS,
    TOPIC_ARRIVAL_COLUMNS,
    read_input_topics,
    read_table,
    read_tables,
    stream_folder,
    stream_table,
)
from feedloom.sources.replay import Replay, split_into_loads, replay_unordered
from feedloom.storage.files import Location
from feedloom.storage.scratch import new_scratch_folder
from feedloom.storage.tables import AppendTable, SnapshotTable, publishing
from feedloom.streaming import enrich_logs, landing, monitor, windows
from feedloom.streaming.customer_state import customer_table
from feedloom.streaming.dedupe import start_dedupe
from feedloom.streaming.enrich_topics import (
    EnrichedTopicSink,
    EnrichmentSinks,
    start_enrichment,
    start_static_enrichment,
)
from feedloom.streaming.live import live_enrichment
from feedloom.streaming.lookups import Lookup, LookupChain, start_lookups
from feedloom.streaming.migration import export_state
from feedloom.streaming.products import ProductStream
from feedloom.streaming.runner import StreamSettings, drain
from feedloom.streaming.tier_changes import start_tier_changes
from feedloom.streaming.timeouts import start_unpaid_alerts

_log = logging.getLogger(__name__)

DEFAULT_STOP = datetime(2025, 4, 15, tzinfo=UTC)
LINE_ITEM_LOOKUPS = LookupChain(
    "lineitem",
    (
        Lookup("orders", "l_orderkey", ("o_custkey",)),
        Lookup("customer", "o_custkey", ("c_mktsegment", "c_nationkey")),
        Lookup("nation", "c_nationkey", ("n_name",)),
        Lookup("part", "l_partkey", ("p_brand",)),
    ),
)

_INGESTED_SCHEMA = (
    "product string, feed string, partition_no bigint, offset_no bigint, accepted boolean, bad_fields int, "
    "bad_names string, record_json string, run_no int"
)
_ARCHIVED_COLUMNS = (
    "feed",
    *POSITION_COLUMNS,
    "topic",
    "msg_key",
    "payload",
    "arrived_at",
)


class _ReplayRun:
    """A replay of stored tables with a fresh checkpoint and output directory. Table order breaks arrival ties."""

    def __init__(self, spark: SparkSession, data_dir: str, *tables: str):
        feeds = {name: read_table(spark, data_dir, name) for name in tables}
        arrival_columns = (
            TOPIC_ARRIVAL_COLUMNS
            if "offset_no" in feeds[tables[0]].columns
            else LOG_ARRIVAL_COLUMNS
        )
        self.folder = new_scratch_folder(spark, "stream")
        self.replay = Replay(feeds, arrival_columns, self.folder / "input")
        self.settings = StreamSettings(
            self.folder / "checkpoint", "0 seconds", self.replay.files_per_batch
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self.replay.stream(table)

    def output(self, name: str) -> AppendTable:
        return AppendTable(self.folder / name)


def _replay_all(spark: SparkSession, data_dir: str, *tables: str) -> _ReplayRun:
    run = _ReplayRun(spark, data_dir, *tables)
    run.replay.deliver()
    return run


def _make_enrichment_starter(
    run: _ReplayRun, sinks: EnrichmentSinks
) -> Callable[..., StreamingQuery]:
    streams = run["order_topic"], run["customer_topic"]
    return partial(
        start_enrichment, *streams, sinks, run.settings, on_error=ErrorPolicy.QUARANTINE
    )


def enrich_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job, publishing each valid order as JSON with the customer tier as of its arrival."""
    run = _replay_all(spark, data_dir, "customer_topic", "order_topic")
    topic = run.output("topic")
    drain(
        _make_enrichment_starter(
            run, EnrichmentSinks(EnrichedTopicSink(topic), run.output("dead_letters"))
        )()
    )
    published = unnest_order(decode(topic.read(), ENRICHED))
    return published.select(
        "topic", "msg_key", "payload", *ORDER.columns, "customer_tier", "enriched_at"
    )


def enrich_stream_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_STOP
) -> DataFrame:
    """Stop the streaming job, add input and resume from the checkpoint; ``run_no`` is the run that wrote a row."""
    run = _ReplayRun(spark, data_dir, "customer_topic", "order_topic")
    enriched = run.output("enriched")
    start_job = _make_enrichment_starter(
        run, EnrichmentSinks(enriched, run.output("dead_letters"))
    )
    run.replay.deliver(before=stop_at)
    drain(start_job())
    first_run_last_batch = max(enriched.batches())
    run.replay.deliver()
    drain(start_job())
    run_expr = f"if(batch_no <= {first_run_last_batch}, 1, 2) AS run_no"
    return flatten_enriched(enriched.read()).selectExpr(
        *POSITION_COLUMNS, *ORDER.columns, "customer_tier", run_expr
    )


def enrich_stream_poison_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail fast on a poison message, resume with quarantine enabled, and report each order message's outcome."""
    run = _replay_all(spark, data_dir, "customer_topic", "order_topic")
    enriched = run.output("enriched")
    rejected = run.output("dead_letters")
    unmatched = run.output("unmatched")
    start_job = _make_enrichment_starter(
        run, EnrichmentSinks(enriched, rejected, unmatched)
    )
    try:
        drain(start_job(on_error=ErrorPolicy.FAIL))
    except InvalidRecordError as error:
        _log.warning("resuming under the quarantine policy after: %s", error)
        drain(start_job(on_error=ErrorPolicy.QUARANTINE))
    outcomes = {
        "rejected": rejected.read()
        .filter(col("feed") == ORDERS.name)
        .select(*POSITION_COLUMNS, "error_code"),
        "enriched": flatten_enriched(enriched.read()).select(
            *POSITION_COLUMNS, "customer_tier"
        ),
        "unmatched": unmatched.read().select(*POSITION_COLUMNS),
    }
    return union_labelled(outcomes, "outcome").select(
        *POSITION_COLUMNS, "outcome", "error_code", "customer_tier"
    )


def enrich_stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job with state bootstrapped from the customer log, so existing customers' orders match."""
    run = _replay_all(spark, data_dir, "customer_topic", "order_topic")
    enriched = run.output("enriched")
    start_job = _make_enrichment_starter(
        run, EnrichmentSinks(enriched, run.output("dead_letters"))
    )
    drain(start_job(history=read_table(spark, data_dir, "customer_log")))
    return flatten_enriched(enriched.read()).select(
        *POSITION_COLUMNS, *ORDER.columns, "customer_tier", "tier_source"
    )


def enrich_backlog_catchup(
    spark: SparkSession, data_dir: str, num_steps: int = 8
) -> DataFrame:
    """Process both topics' backlog in size-limited steps, restarting midway, and report each message's outcome."""
    scratch_dir = new_scratch_folder(spark, "backlog")
    num_rows = sum(
        read_table(spark, data_dir, table).count() for table in INPUT_TOPICS.values()
    )
    settings = StreamSettings(
        scratch_dir / "checkpoint",
        "0 seconds",
        max_step_rows=max(1, ceil(num_rows / num_steps)),
    )
    tables = {
        name: AppendTable(scratch_dir / name)
        for name in ("enriched", "rejected", "unmatched", "applied")
    }
    streams = [stream_table(spark, data_dir, table) for table in INPUT_TOPICS.values()]
    start_job = partial(
        start_enrichment,
        *streams,
        EnrichmentSinks(*tables.values()),
        on_error=ErrorPolicy.QUARANTINE,
    )
    drain(start_job(replace(settings, max_steps=num_steps // 2)))
    drain(start_job(settings))
    outcomes = {name: table.read() for name, table in tables.items()}
    return union_labelled(outcomes, "outcome").selectExpr(
        "coalesce(feed, if(outcome = 'applied', 'customers', 'orders')) AS feed",
        *POSITION_COLUMNS,
        "outcome",
        "customerTier AS customer_tier",
        "batch_no + 1 AS step_no",
    )


def stream_state_migration(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_STOP
) -> DataFrame:
    """Migrate the streaming job to a new checkpoint and parallelism via a state export, and return its final state."""
    run = _ReplayRun(spark, data_dir, "customer_topic", "order_topic")
    state_export = None
    for run_no, cutoff in enumerate((stop_at, None), start=1):
        run_dir = run.folder / f"run-{run_no}"
        settings = StreamSettings(
            run_dir / "checkpoint", "0 seconds", run_no * run.replay.files_per_batch
        )
        sinks = EnrichmentSinks(
            EnrichedTopicSink(AppendTable(run_dir / "topic")),
            AppendTable(run_dir / "dead_letters"),
        )
        run.replay.deliver(cutoff)
        streams = run["order_topic"], run["customer_topic"]
        drain(
            start_enrichment(
                *streams,
                sinks,
                settings,
                on_error=ErrorPolicy.QUARANTINE,
                resume_from=state_export,
            )
        )
        state_export = export_state(settings, run_dir / "export")
    return state_export.customers().select(
        *CUSTOMER.columns, *TOPIC_ARRIVAL_COLUMNS, "carried_over"
    )


def ingest_products_stream(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_STOP
) -> DataFrame:
    """Stream one registered product into its table, resume with all products, and report each message's outcome."""
    products = load_product_definitions(
        *read_tables(spark, data_dir, "product_registry", "contract_fields")
    )
    run = _ReplayRun(spark, data_dir, "customer_topic", "order_topic")
    messages = union_labelled(
        {feed: run[table] for feed, table in INPUT_TOPICS.items()}, "feed"
    )
    streams = [ProductStream(product, run.folder / "products") for product in products]
    first_run_batches = {}
    for cutoff, active_streams in ((stop_at, streams[-1:]), (None, streams)):
        first_run_batches = {
            stream.product.name: stream.records.batches() for stream in active_streams
        }
        run.replay.deliver(cutoff)
        run_in_parallel(
            *[
                partial(drain, stream.start(messages, run.settings))
                for stream in active_streams
            ]
        )

    def build_report(stream: ProductStream) -> DataFrame:
        name = stream.product.name
        contract = stream.product.contract
        df = union_all(
            [
                stream.records.read().withColumn("violations", array()),
                stream.quarantine.read(),
            ]
        )
        return df.select(
            lit(name).alias("product"),
            "feed",
            *POSITION_COLUMNS,
            conforms().alias("accepted"),
            array_size(violated_paths()).alias("bad_fields"),
            array_join(violated_paths(), ",").alias("bad_names"),
            when(conforms(), to_payload(contract)).alias("record_json"),
            when(col("batch_no") <= max(first_run_batches[name], default=-1), 1)
            .otherwise(2)
            .alias("run_no"),
        )

    return union_all(
        [create_local_df(spark, _INGESTED_SCHEMA), *map(build_report, streams)]
    )


def produce_enrich_consume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both producers, the enrichment job and the consumer end to end, and report each order's outcome."""
    scratch_dir = new_scratch_folder(spark, "flow")

    def publish(product: Product, table: str) -> DataFrame:
        topic = SnapshotTable(scratch_dir / product.topic_in)
        produce(
            read_table(spark, data_dir, table),
            product,
            topic,
            SnapshotTable(scratch_dir / f"withheld_{product.name}"),
        )
        return topic.read().selectExpr(
            "0L AS partition_no", "record_no AS offset_no", "payload", "arrived_at"
        )

    customers, orders = run_in_parallel(
        partial(publish, CUSTOMERS, "customer_log"),
        partial(publish, ORDERS, "order_log"),
    )
    replay = Replay(
        {"customers": customers, "orders": orders},
        TOPIC_ARRIVAL_COLUMNS,
        scratch_dir / "input",
    ).deliver()
    published, dead_letters, unmatched, loaded, quarantined = (
        AppendTable(scratch_dir / name)
        for name in (ORDERS.topic_out, "dead_letters", "unmatched", "loaded", "refused")
    )
    platform_settings, consumer_settings = (
        StreamSettings(scratch_dir / name, "0 seconds")
        for name in ("platform", "consumer")
    )
    streams = replay.stream("orders"), replay.stream("customers")
    sinks = EnrichmentSinks(EnrichedTopicSink(published), dead_letters, unmatched)
    drain(
        start_enrichment(
            *streams, sinks, platform_settings, on_error=ErrorPolicy.QUARANTINE
        )
    )
    drain(
        landing.start_consumer(
            stream_folder(spark, published.folder.path),
            ENRICHED,
            loaded,
            quarantined,
            consumer_settings,
        )
    )

    dead_letter_orders = decode(
        dead_letters.read().filter(col("feed") == ORDERS.name).select("payload"), ORDER
    )
    outcomes = {
        "withheld": SnapshotTable(scratch_dir / "withheld_orders").read(),
        "rejected": union_all(
            [dead_letter_orders, unnest_order(decode(quarantined.read(), ENRICHED))]
        ),
        "loaded": flatten_enriched(loaded.read()),
        "unmatched": unmatched.read(),
    }
    return union_labelled(outcomes, "outcome").select(
        "outcome", *ORDER.columns, "customer_tier"
    )


def enrich_declared_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a stream of line items with order, customer, nation and part attributes through chained lookups."""
    scratch_dir = new_scratch_folder(spark, "lookups")
    chain = LINE_ITEM_LOOKUPS
    tables = chain.open_tables(Location(spark, data_dir))
    records = replay_unordered(tables[chain.stream], scratch_dir / "input")
    enriched = AppendTable(scratch_dir / "enriched")
    unmatched = AppendTable(scratch_dir / "unmatched")
    settings = StreamSettings(scratch_dir / "checkpoint", "0 seconds")
    drain(start_lookups(records, chain.lookups, tables, enriched, unmatched, settings))
    line_item_columns = (
        f"record.{name}"
        for name in ("l_orderkey", "l_linenumber", "l_partkey", "l_extendedprice")
    )
    lookup_columns = (name for lookup in chain.lookups for name in lookup.attributes)
    return union_all([enriched.read(), unmatched.read()]).select(
        *line_item_columns, *lookup_columns, "missing_source"
    )


def live_latency_monitor(
    spark: SparkSession, data_dir: str, num_loads: int = 3
) -> DataFrame:
    """Report latency, backlog and state size for each micro-batch of the streaming job against the SLAs.

    The stored topics are sent to the running job in incremental loads. Latency starts at each message's send time.
    """
    slas = load_service_levels(read_table(spark, data_dir, "product_registry"))
    scratch_dir = new_scratch_folder(spark, "monitored")
    feeds = read_input_topics(spark, data_dir)
    settings = StreamSettings(scratch_dir / "checkpoint", "0 seconds")
    sinks = EnrichmentSinks(
        EnrichedTopicSink(AppendTable(scratch_dir / "topic")),
        AppendTable(scratch_dir / "dead_letters"),
    )
    loads_by_product = {
        product: split_into_loads(feeds[product], num_loads)
        for product in reversed(feeds)
    }
    for product in feeds:
        (scratch_dir / product).make_folder()
    streams = [
        monitor.observe_messages(
            stream_folder(spark, (scratch_dir / product).path), product
        )
        for product in feeds
    ]
    # Unlike current_timestamp, this is evaluated per row, simulating a broker's per-message timestamps.
    sent_at = expr(
        "timestamp_millis(CAST(reflect('java.lang.System', 'currentTimeMillis') AS bigint))"
    )

    batch_metrics: list[monitor.BatchHealth] = []
    with monitor.HealthListener(
        spark, slas, batch_metrics.append, customer_table(settings)
    ):
        query = start_enrichment(
            *streams, sinks, settings, on_error=ErrorPolicy.QUARANTINE
        )
        try:
            for load_no in range(num_loads):
                for product, loads in loads_by_product.items():
                    AppendTable(scratch_dir / product).append(
                        loads[load_no].withColumn("arrived_at", sent_at), load_no
                    )
                query.processAllAvailable()
        finally:
            query.stop()
    return monitor.build_health_report(
        spark, batch_metrics, {product: feed.count() for product, feed in feeds.items()}
    )


def enrich_low_latency(
    spark: SparkSession, data_dir: str, num_loads: int = 6
) -> DataFrame:
    """Publish each order on arrival, enriched with the customer tier maintained by a second, concurrent query.

    The stored topics are sent to the running job in incremental loads, customers before orders in each. ``latency_ms``
    is the time from when a load's orders become readable until the job has published and committed them all.
    """
    scratch_dir = new_scratch_folder(spark, "live")
    feeds = read_input_topics(spark, data_dir)
    settings = StreamSettings(scratch_dir / "checkpoint", "0 seconds")
    messages = AppendTable(scratch_dir / "messages")
    for product in feeds:
        (scratch_dir / product).make_folder()
    streams = [stream_folder(spark, (scratch_dir / product).path) for product in feeds]

    def send_and_measure(
        load_df: DataFrame, load_no: int, product: str, query: StreamingQuery
    ) -> int:
        with publishing(scratch_dir / product / f"wave={load_no}") as staging:
            load_df.filter(col("feed") == product).write.parquet(staging.path)
            sent_at = monotonic()
        query.processAllAvailable()
        return round(1000 * (monotonic() - sent_at))

    latencies = []
    with live_enrichment(
        *streams, messages, AppendTable(scratch_dir / "bad_customers"), settings
    ) as job:
        for load_no, load_df in enumerate(
            split_into_loads(union_labelled(feeds, "feed"), num_loads)
        ):
            send_and_measure(load_df, load_no, CUSTOMERS.name, job.customers)
            latencies.append(
                (load_no, send_and_measure(load_df, load_no, ORDERS.name, job.orders))
            )
    latency_df = create_local_df(spark, "batch_no int, latency_ms bigint", latencies)
    published = messages.read().join(broadcast(latency_df), "batch_no", "left")
    tier = when(
        col("topic") == ORDERS.topic_out, get_json_object("payload", "$.customerTier")
    )
    columns = (
        *POSITION_COLUMNS,
        "topic",
        "msg_key",
        "payload",
        "error_code",
        "batch_no",
        "latency_ms",
    )
    return published.select(*columns, tier.alias("customer_tier"))


def enrich_stream_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw order stream from a stored customer snapshot."""
    run = _replay_all(spark, data_dir, "order_topic")
    snapshot = SnapshotTable(run.folder / "customers")
    enriched = run.output("enriched")
    snapshot.replace(
        latest_customers(
            read_table(spark, data_dir, "customer_log"), LOG_ARRIVAL_COLUMNS
        )
    )
    drain(
        start_static_enrichment(
            run["order_topic"],
            snapshot.read(),
            enriched,
            run.output("dead"),
            run.settings,
        )
    )
    return flatten_enriched(enriched.read()).select(
        *POSITION_COLUMNS, *ORDER.columns, "customer_tier"
    )


def enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the typed order stream with the tier, name and email from state maintained by the customer stream."""
    run = _replay_all(spark, data_dir, "customer_log", "order_log")
    enriched = run.output("enriched")
    drain(
        enrich_logs.start_log_enrichment(
            run["order_log"], run["customer_log"], enriched, run.settings
        )
    )
    return enriched.read().drop("arrived_at", "batch_no")


def enrich_stream_buffered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer orders until their customer record arrives, expiring them after one day or at the end of input."""
    run = _replay_all(spark, data_dir, "customer_log", "order_log")
    released = run.output("released")
    expired = run.output("expired")
    drain(
        enrich_logs.start_buffered_enrichment(
            run["order_log"], run["customer_log"], released, expired, run.settings
        )
    )
    enrich_logs.expire_pending_orders(expired, run.settings)
    orders = union_all(
        [released.read(), expired.read().selectExpr("*", "'expired' AS outcome")]
    )
    return orders.select(
        "record_no", "order_id", "customer_id", "outcome", "customer_tier", "wait_us"
    )


def enrich_stream_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders from customer state with a 30-day TTL, and flag the unmatched orders."""
    run = _replay_all(spark, data_dir, "customer_log", "order_log")
    orders = run.output("orders")
    drain(
        enrich_logs.start_expiring_enrichment(
            run["order_log"], run["customer_log"], orders, run.settings
        )
    )
    return orders.read().select(
        "record_no", "order_id", "customer_id", "is_matched", "customer_tier", "age_us"
    )


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw order stream into valid typed rows and dead letters that retain the payload and the error."""
    run = _replay_all(spark, data_dir, "order_topic")
    valid = run.output("good")
    dead_letters = run.output("dead")
    drain(
        landing.start_quarantine(
            run["order_topic"], ORDERS, valid, dead_letters, run.settings
        )
    )
    messages = union_labelled(
        {"good": valid.read(), "dead": dead_letters.read()}, "outcome"
    )
    return messages.select(
        *POSITION_COLUMNS,
        "outcome",
        *ORDER.columns,
        "payload",
        "error_stage",
        "error_code",
    )


def consume_enriched_job(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_STOP
) -> DataFrame:
    """Load the enriched topic into a typed table, quarantining contract violations and restarting at ``stop_at``."""
    run = _ReplayRun(spark, data_dir, "enriched_topic")
    accepted = run.output("accepted")
    rejected = run.output("rejected")
    for cutoff in (stop_at, None):
        run.replay.deliver(cutoff)
        drain(
            landing.start_consumer(
                run["enriched_topic"], ENRICHED, accepted, rejected, run.settings
            )
        )
    loaded = flatten_enriched(accepted.read()).selectExpr("*", "true AS accepted")
    messages = union_all(
        [loaded, rejected.read().selectExpr(*POSITION_COLUMNS, "false AS accepted")]
    )
    return messages.select(
        *POSITION_COLUMNS, "accepted", *ORDER.columns, "customer_tier", "enriched_at"
    )


def archive_topics(
    spark: SparkSession, data_dir: str, stop_at: datetime = DEFAULT_STOP
) -> DataFrame:
    """Archive both input topics' raw messages, partitioned by feed and day, restarting at ``stop_at``."""
    run = _ReplayRun(spark, data_dir, "customer_topic", "order_topic")
    feeds = {"orders": run["order_topic"], "customers": run["customer_topic"]}
    archive_dir = run.folder / "archive"
    for cutoff in (stop_at, None):
        run.replay.deliver(cutoff)
        drain(landing.start_archive(feeds, archive_dir, run.settings))
    return read_archive(archive_dir).select(*_ARCHIVED_COLUMNS, "arrival_day")


def archive_retention_job(
    spark: SparkSession, data_dir: str, horizon: datetime = DEFAULT_STOP
) -> DataFrame:
    """Archive both topics, then expire messages older than ``horizon``, except each customer's state at that time."""
    scratch_dir = new_scratch_folder(spark, "retention")
    feeds = {
        feed: stream_table(spark, data_dir, table)
        for feed, table in INPUT_TOPICS.items()
    }
    drain(
        landing.start_archive(
            feeds,
            scratch_dir / "archive",
            StreamSettings(scratch_dir / "checkpoint", "0 seconds"),
        )
    )
    for counts in expire_archive(scratch_dir / "archive", horizon).collect():
        _log.info("%s", counts)
    return read_archive(scratch_dir / "archive").select(*_ARCHIVED_COLUMNS)


def order_serving_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enriched stream into a serving table with one current record per order."""
    run = _replay_all(spark, data_dir, "enriched_log")
    table = landing.serving_table(run.folder / "orders")
    drain(
        landing.start_order_serving(
            run["enriched_log"], table, run.output("without_id"), run.settings
        )
    )
    return table.read().select(
        *ORDER.columns, "customer_tier", "enriched_at", "record_no"
    )


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream, dropping copies and resends within one hour."""
    run = _replay_all(spark, data_dir, "order_log")
    deduplicated = run.output("kept")
    drain(start_dedupe(run["order_log"], ORDER.columns, deduplicated, run.settings))
    return deduplicated.read().drop("batch_no")


def stream_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid amounts by hour, tier and currency, routing mistimed payments to a separate table."""
    run = _replay_all(spark, data_dir, "enriched_log")
    totals = windows.revenue_table(run.folder / "totals")
    drain(
        windows.start_revenue_windows(
            run["enriched_log"], totals, run.output("mistimed"), run.settings
        )
    )
    return totals.read()


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw order stream's reject rate over sliding windows, and flag those that trigger an alert."""
    run = _replay_all(spark, data_dir, "order_topic")
    rates = windows.reject_rate_table(run.folder / "rates")
    drain(windows.start_reject_alerts(run["order_topic"], rates, run.settings))
    return rates.read()


def stream_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit tier change events from the customer stream."""
    run = _replay_all(spark, data_dir, "customer_log")
    events = run.output("events")
    drain(start_tier_changes(run["customer_log"], events, run.settings))
    return events.read().drop("batch_no")


def stream_unpaid_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on orders that remain in CREATED status for a day."""
    run = _replay_all(spark, data_dir, "order_log")
    alerts = run.output("alerts")
    drain(start_unpaid_alerts(run["order_log"], alerts, run.settings))
    return alerts.read().drop("batch_no")

"""Plans that run a batch job and read its output back."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit

from feedloom.contracts import CUSTOMERS, ORDER, ORDERS, Product
from feedloom.contracts.registry import ProductDefinition, load_product_definitions
from feedloom.functions.instants import start_of_utc_day
from feedloom.jobs.backfill import BackfillOutput, replay_dead_letters, run_backfill
from feedloom.jobs.customer_tables import TierHistory
from feedloom.jobs.enrich_bounded import run_bounded_enrichment
from feedloom.jobs.gate import apply_daily_quality_gate, get_released_table
from feedloom.jobs.ingest import ingest_products
from feedloom.jobs.publish import CUSTOMER_SUMMARY, produce, publish_customer_summaries
from feedloom.jobs.revisions import ContractRevisionTable
from feedloom.operators.conform import conforms, violated_paths
from feedloom.operators.decode import decode
from feedloom.operators.enrich import flatten_enriched
from feedloom.operators.frames import create_local_df, union_all, union_labelled
from feedloom.operators.validate import ErrorPolicy
from feedloom.parallel import run_in_parallel
from feedloom.sources.feeds import (
    POSITION_COLUMNS,
    read_input_topics,
    read_table,
    read_tables,
)
from feedloom.sources.replay import split_into_loads
from feedloom.storage.scratch import new_scratch_folder
from feedloom.storage.tables import SnapshotTable

_INGEST_REPORT_SCHEMA = "product string, feed string, partition_no bigint, offset_no bigint, accepted boolean, bad_fields int"
_ROLLOUT_REPORT_SCHEMA = (
    "product string, revision bigint, field_name string, field_type string, accepted_count bigint, "
    "rejected_count bigint, filled_count bigint, distinct_count bigint"
)


def enrich_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job that enriches valid orders with the latest customer tier and quarantines invalid records."""
    scratch_dir = new_scratch_folder(spark, "bounded")
    enriched = SnapshotTable(scratch_dir / "enriched")
    rejected = SnapshotTable(scratch_dir / "dead_letters")
    orders, customers = read_input_topics(spark, data_dir).values()
    run_bounded_enrichment(
        orders, customers, enriched, rejected, on_error=ErrorPolicy.QUARANTINE
    )
    return flatten_enriched(enriched.read())


def enrich_backfill_job(
    spark: SparkSession, data_dir: str, rerun_day: date = date(2025, 4, 10)
) -> DataFrame:
    """Backfill the streaming job's output by day from the retained topics, then rerun a single day."""
    output = BackfillOutput(new_scratch_folder(spark, "backfill"))
    orders, customers = read_input_topics(spark, data_dir).values()
    run_backfill(orders, customers, output)
    run_backfill(orders, customers, output, first_day=rerun_day, last_day=rerun_day)
    return flatten_enriched(output.enriched.read()).select(
        *POSITION_COLUMNS, *ORDER.columns, "customer_tier", "arrival_day"
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, then replay the dead-lettered orders under the lenient contract and report each outcome."""
    output = BackfillOutput(new_scratch_folder(spark, "backfill"))
    orders, customers = read_input_topics(spark, data_dir).values()
    run_backfill(orders, customers, output)
    outcomes = replay_dead_letters(output, customers)
    return outcomes.selectExpr(
        *POSITION_COLUMNS,
        "error_code AS first_error",
        "outcome",
        *ORDER.columns,
        "customer_tier",
    )


def produce_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed orders that conform to their contract as JSON, and quarantine the rest."""
    return _produce_and_decode(read_table(spark, data_dir, "order_log"), ORDERS)


def produce_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed customers that conform to their contract as JSON, and quarantine the rest."""
    return _produce_and_decode(read_table(spark, data_dir, "customer_log"), CUSTOMERS)


def publish_customer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's current record with a summary of their orders to the product's output topic."""
    topic = SnapshotTable(new_scratch_folder(spark, "customer-topic"))
    publish_customer_summaries(
        *read_tables(spark, data_dir, "customer_log", "order_log"), topic
    )
    type_overrides = {"order_count": "bigint", "cancelled_count": "bigint"}
    field_exprs = (
        f"variant_get(json, '$.{field.key}', '{type_overrides.get(field.column, field.sql_type)}') AS {field.column}"
        for field in CUSTOMER_SUMMARY.fields
    )
    return (
        topic.read()
        .selectExpr("parse_json(payload) AS json", "topic")
        .selectExpr(*field_exprs, "topic")
    )


def ingest_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every registered product using its contract, and report each message's validation result."""
    definitions = load_product_definitions(
        *read_tables(spark, data_dir, "product_registry", "contract_fields")
    )
    messages = union_labelled(read_input_topics(spark, data_dir), "feed")
    outputs = ingest_products(
        messages, definitions, new_scratch_folder(spark, "products")
    )
    result_columns = conforms().alias("accepted"), array_size(violated_paths()).alias(
        "bad_fields"
    )
    reports = {
        name: output.rows.select("feed", *POSITION_COLUMNS, *result_columns)
        for name, output in outputs.items()
    }
    return (
        union_labelled(reports, "product")
        if reports
        else create_local_df(spark, _INGEST_REPORT_SCHEMA)
    )


def contract_revision_rollout(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 4, 10),
    interval: timedelta = timedelta(days=10),
) -> DataFrame:
    """Roll out each product's later contract revisions in order, and report counts per revision and column."""
    messages = union_labelled(read_input_topics(spark, data_dir), "feed")
    scratch_dir = new_scratch_folder(spark, "revisions")

    def roll_out(product: ProductDefinition) -> DataFrame:
        table = ContractRevisionTable(product, scratch_dir.child(product.name))
        table.roll_out(
            messages,
            [
                start_of_utc_day(first_day) + n * interval
                for n in range(len(table.contracts) - 1)
            ],
        )
        return table.column_report().withColumn("product", lit(product.name))

    products = load_product_definitions(
        *read_tables(spark, data_dir, "product_registry", "contract_fields")
    )
    reports = run_in_parallel(*(partial(roll_out, product) for product in products))
    return union_all([create_local_df(spark, _ROLLOUT_REPORT_SCHEMA), *reports])


def require_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each feed's daily quality gate: release a fully valid day, otherwise report its first invalid message."""
    feeds = read_input_topics(spark, data_dir)
    order_results, customer_results = run_in_parallel(
        lambda: _run_quality_gate(feeds["orders"], ORDERS, apply_rules=True),
        lambda: _run_quality_gate(feeds["customers"], CUSTOMERS, apply_rules=False),
    )
    return union_labelled(
        {"orders": order_results, "customers": customer_results}, "feed"
    )


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tier history table (SCD Type 2) from three incremental loads of the changelog."""
    history = TierHistory(new_scratch_folder(spark, "tier-history"))
    for load_df in split_into_loads(read_table(spark, data_dir, "customer_log"), 3):
        history.merge(load_df)
    return history.read()


def _produce_and_decode(records: DataFrame, product: Product) -> DataFrame:
    scratch_dir = new_scratch_folder(records.sparkSession, "producer")
    topic = SnapshotTable(scratch_dir / "topic")
    produce(records, product, topic, SnapshotTable(scratch_dir / "withheld"))
    return decode(topic.read(), product.contract).select(
        "record_no", "topic", "payload", *product.contract.columns
    )


def _run_quality_gate(
    messages: DataFrame, product: Product, apply_rules: bool
) -> DataFrame:
    released = get_released_table(
        new_scratch_folder(messages.sparkSession, "released"), product
    )
    gate_results = apply_daily_quality_gate(
        messages, product, released, apply_rules=apply_rules
    )
    return gate_results.join(
        released.read().groupBy("arrival_day").count(), "arrival_day", "left"
    ).selectExpr(
        "arrival_day",
        "message_count",
        "passed",
        "coalesce(count, 0) AS released_count",
        "bad_partition_no",
        "bad_offset_no",
        "error_code",
        "error_prefix",
    )

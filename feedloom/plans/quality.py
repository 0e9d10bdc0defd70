"""Plans that report on the data quality and service levels of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.contracts import CUSTOMER, ORDER, ORDERS, PRODUCTS, Contract, Product
from feedloom.contracts.registry import load_product_definitions
from feedloom.operators.frames import union_labelled
from feedloom.operators.validate import dead_letters, decode_and_validate
from feedloom.reports import orders, profiles, quality, service_levels, topics
from feedloom.sources.feeds import (
    INPUT_TOPICS,
    read_input_topics,
    read_table,
    read_tables,
)
from feedloom.storage.scratch import materialize


def quality_scorecard_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of valid messages and of each error for each product's owner."""
    registry = read_table(spark, data_dir, "product_registry")
    return quality.quality_scorecard_daily(
        _read_topics_by_product(spark, data_dir), registry
    )


def rule_set_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the jobs' validation rules and the contracts on real traffic."""
    return quality.rule_set_parity(_read_topics_by_product(spark, data_dir))


def contract_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained messages against each proposed contract revision."""
    definitions = load_product_definitions(
        *read_tables(spark, data_dir, "product_registry", "contract_fields")
    )
    return quality.contract_change_impact(
        union_labelled(read_input_topics(spark, data_dir), "feed"), definitions
    )


def dead_letter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 rejected order messages per error."""
    rejected = dead_letters(
        decode_and_validate(read_table(spark, data_dir, "order_topic"), ORDERS), ORDERS
    )
    return quality.sample_dead_letters(materialize(rejected))


def schema_drift_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key and JSON type that producers send, and when it first appeared."""
    feeds = _read_topics_by_product(spark, data_dir).items()
    drift_reports = {
        product.name: profiles.schema_drift_census(feed, product.contract)
        for product, feed in feeds
    }
    return union_labelled(drift_reports, "feed")


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text fields of both products for a data catalog."""

    def profile_table(table: str, contract: Contract) -> DataFrame:
        text_columns = [field.column for field in contract.fields if field.is_text]
        return profiles.field_profile(read_table(spark, data_dir, table), text_columns)

    reports = {
        "orders": profile_table("order_log", ORDER),
        "customers": profile_table("customer_log", CUSTOMER),
    }
    return union_labelled(reports, "product")


def repeated_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order records, classified as stored copies, resends or conflicts."""
    return orders.find_duplicate_orders(read_table(spark, data_dir, "order_log"))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status transitions seen by consumers of the order feed."""
    return orders.count_status_transitions(read_table(spark, data_dir, "order_log"))


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts above 20 times their currency's median."""
    return orders.find_amount_outliers(read_table(spark, data_dir, "order_log"))


def sla_report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's daily compliance with its p99 lag and freshness SLAs."""
    order_log, customer_log, registry = read_tables(
        spark, data_dir, "order_log", "customer_log", "product_registry"
    )
    return service_levels.sla_report_daily(
        {"orders": order_log, "customers": customer_log}, registry
    )


def sla_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the order product's p99 SLA breaches into incidents with a start time, end time and size."""
    return service_levels.breach_episodes(
        {"orders": read_table(spark, data_dir, "order_log")}
    ).drop("product")


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles for each hop from producer to consumer."""
    return service_levels.approx_lag_quantiles(
        read_table(spark, data_dir, "enriched_log")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the retained topics for offset gaps and out-of-order timestamps."""
    tables = {**INPUT_TOPICS, "enriched": "enriched_topic"}
    return topics.offset_audit(
        {feed: read_table(spark, data_dir, table) for feed, table in tables.items()}
    )


def hot_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 0.5% of the order topic's messages."""
    return topics.find_hot_keys(read_table(spark, data_dir, "order_topic"))


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages not keyed by their customer ID, and customers that span multiple partitions."""
    return topics.key_audit(_read_topics_by_product(spark, data_dir))


def _read_topics_by_product(
    spark: SparkSession, data_dir: str
) -> dict[Product, DataFrame]:
    return {
        PRODUCTS[name]: feed
        for name, feed in read_input_topics(spark, data_dir).items()
    }

"""Plans that join stored orders to stored customers, and audit that join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from feedloom.contracts import CUSTOMER, ORDER
from feedloom.jobs.checked_customers import enrich_from_validated_customers
from feedloom.jobs.customer_tables import TierHistory
from feedloom.operators import enrich
from feedloom.reports import join_audit
from feedloom.sources.feeds import (
    LOG_ARRIVAL_COLUMNS,
    read_input_topics,
    read_table,
    read_tables,
)
from feedloom.storage.scratch import new_scratch_folder
from feedloom.storage.tables import SnapshotTable


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the customer changelog to the latest record per customer, exposing the join state as a table."""
    changelog = read_table(spark, data_dir, "customer_log")
    latest = enrich.latest_customers(
        changelog, LOG_ARRIVAL_COLUMNS, version_count=count_distinct("record_no")
    )
    return latest.select(*CUSTOMER.columns, "record_no", "arrived_at", "version_count")


def enrich_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's latest tier and a processing timestamp."""
    orders = enrich.enrich_snapshot(
        *read_tables(spark, data_dir, "order_log", "customer_log"), LOG_ARRIVAL_COLUMNS
    )
    return orders.selectExpr(
        "record_no",
        *ORDER.columns,
        "customer_tier",
        "current_timestamp() AS enriched_at",
    )


def enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer record as of the order's arrival time."""
    orders = enrich.enrich_asof(
        *read_tables(spark, data_dir, "order_log", "customer_log"), LOG_ARRIVAL_COLUMNS
    )
    return orders.selectExpr(
        "record_no",
        *ORDER.columns,
        "customer.record_no AS customer_record_no",
        "customer_tier",
    )


def enrich_checked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich from validated customer records only, flagging orders preceded by a newer, quarantined record."""
    rejected = SnapshotTable(new_scratch_folder(spark, "rejected-customers"))
    orders = enrich_from_validated_customers(
        *read_tables(spark, data_dir, "order_log", "customer_log"), rejected
    )
    return orders.select(
        "record_no",
        "order_id",
        "customer_id",
        "customer_record_no",
        "customer_tier",
        "newer_rejected",
    )


def enrich_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the tier valid at its creation time, so its late arrival cannot change the result."""
    orders, customers = read_tables(spark, data_dir, "order_log", "customer_log")
    history = TierHistory(new_scratch_folder(spark, "tier-history"))
    history.merge(customers)
    return history.enrich(orders.drop("arrived_at"), at="created_at")


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders dropped by the join, with the reason and the wait time needed for a match."""
    return join_audit.unmatched_orders(
        *read_tables(spark, data_dir, "order_log", "customer_log")
    )


def near_miss_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched customer IDs in orders that differ from a known ID only in case or padding."""
    return join_audit.near_miss_customer_ids(
        *read_tables(spark, data_dir, "order_log", "customer_log")
    )


def snapshot_asof_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure tier drift between a backfill against the current snapshot and an as-of join on arrival time."""
    return join_audit.snapshot_asof_drift(
        *read_tables(spark, data_dir, "order_log", "customer_log")
    )


def customer_lag_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that are dropped or assigned a different tier when the customer feed lags."""
    return join_audit.customer_lag_impact(
        *read_tables(spark, data_dir, "order_log", "customer_log")
    )


def late_order_tier_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose customer changed tier between order creation and arrival."""
    return join_audit.late_order_tier_corrections(
        *read_tables(spark, data_dir, "order_log", "customer_log")
    )


def published_tier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the received enriched records whose tier was stale or not backed by the customer log."""
    return join_audit.published_tier_audit(
        *read_tables(spark, data_dir, "enriched_log", "customer_log")
    )


def stale_customer_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose state was overwritten by an older record that arrived out of order."""
    return join_audit.stale_customer_overwrites(
        read_table(spark, data_dir, "customer_log")
    )


def order_accounting_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily counts of raw order messages by outcome: undecodable, invalid, unmatched or enriched."""
    return join_audit.order_accounting_daily(
        *read_input_topics(spark, data_dir).values()
    )

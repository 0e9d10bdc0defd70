"""Enrich orders with the customer's tier.

All variants share the same semantics. Ids match exactly and null ids never match. Each customer record fully
overwrites the previous one in arrival order, regardless of ``created_at``. An order joins to at most one
customer record, and orders are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp

from feedloom.contracts import ENRICHED, ORDER
from feedloom.operators.encode import from_wire_names, to_wire_names
from feedloom.operators.joins import asof_join, lookup_join
from feedloom.operators.latest import earliest_by, latest_by


def latest_customers(
    customers: DataFrame, arrival: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return each customer's latest record by the ``arrival`` columns, plus the aggregates in ``extra_aggs``."""
    return latest_by(
        customers.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        arrival,
        **extra_aggs,
    )


def get_current_tiers(customers: DataFrame, arrival: Sequence[str]) -> DataFrame:
    """Return ``customer_id`` and ``tier`` from each customer's latest record."""
    return latest_customers(select_tier_versions(customers, arrival), arrival).select(
        "customer_id", "tier"
    )


def get_first_arrivals(customers: DataFrame, arrival: Sequence[str]) -> DataFrame:
    """Return ``customer_id``, ``first_arrived_at`` and ``first_tier`` from each customer's earliest record."""
    earliest_df = earliest_by(
        select_tier_versions(customers, arrival).filter("customer_id IS NOT NULL"),
        ["customer_id"],
        arrival,
    )
    return earliest_df.selectExpr(
        "customer_id", "arrived_at AS first_arrived_at", "tier AS first_tier"
    )


def select_tier_versions(customers: DataFrame, arrival: Sequence[str]) -> DataFrame:
    """Select the customer changelog columns needed for a tier lookup."""
    return customers.select("customer_id", "tier", *arrival)


def enrich_snapshot(
    orders: DataFrame, customers: DataFrame, arrival: Sequence[str]
) -> DataFrame:
    """Add the latest ``customer_tier``, regardless of when the order arrived. Drops unmatched orders."""
    tiers_df = get_current_tiers(customers, arrival).withColumnRenamed(
        "tier", "customer_tier"
    )
    return lookup_join(orders, tiers_df, ["customer_id"])


def with_customer_asof(
    orders: DataFrame,
    customers: DataFrame,
    arrival: Sequence[str],
    at: str = "arrived_at",
    output_col: str = "customer",
) -> DataFrame:
    """Add an ``output_col`` struct with the customer's tier and arrival columns as of ``at``, or null if unmatched."""
    return asof_join(
        orders,
        {output_col: select_tier_versions(customers, arrival)},
        "customer_id",
        at,
        arrival,
    )


def filter_matched_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a matching ``customer`` and add its tier as ``customer_tier``."""
    return orders.filter("customer IS NOT NULL").withColumn(
        "customer_tier", col("customer.tier")
    )


def enrich_asof(
    orders: DataFrame, customers: DataFrame, arrival: Sequence[str]
) -> DataFrame:
    """Add ``customer`` and ``customer_tier`` as of each order's arrival. Drops orders with no match at that time."""
    return filter_matched_orders(with_customer_asof(orders, customers, arrival))


def build_enriched_records(
    orders: DataFrame, keep: Sequence[str] = (), clock: Column | None = None
) -> DataFrame:
    """Build the published ``order``, ``customerTier`` and ``enrichedAt`` columns, passing through ``keep``."""
    enriched_at = current_timestamp() if clock is None else clock
    nested_df = orders.selectExpr(
        *keep, f"struct({', '.join(ORDER.columns)}) AS order_rec", "customer_tier"
    )
    return to_wire_names(nested_df.withColumn("enriched_at", enriched_at), ENRICHED)


def flatten_enriched(df: DataFrame) -> DataFrame:
    """Flatten :func:`build_enriched_records` output to the six order columns, ``customer_tier`` and ``enriched_at``."""
    return unnest_order(from_wire_names(df, ENRICHED))


def unnest_order(df: DataFrame) -> DataFrame:
    """Expand the ``order_rec`` struct into its six columns, which are all null if the struct is null."""
    return df.selectExpr(
        *("order_rec.*" if name == "order_rec" else name for name in df.columns)
    )

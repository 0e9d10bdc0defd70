"""Enrich from validated customers only, so invalid records cannot override valid ones or introduce unknown tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedloom.contracts import CUSTOMERS
from feedloom.operators.enrich import select_tier_versions
from feedloom.operators.joins import asof_join
from feedloom.operators.validate import validate
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.storage.tables import SnapshotTable


def enrich_from_validated_customers(
    orders: DataFrame, customers: DataFrame, quarantine_table: SnapshotTable
) -> DataFrame:
    """Quarantine invalid customer records and as-of join each order to its customer's latest valid record.

    Adds ``customer_record_no``, ``customer_tier`` and ``newer_rejected``, which flags that a quarantined record
    arrived between the matched record and the order, so the tier may be stale.
    """
    validated = validate(customers, CUSTOMERS.rules)
    invalid = validated.filter("error_code IS NOT NULL")
    quarantine_table.replace(invalid)
    versions = {
        "good": select_tier_versions(
            validated.filter("error_code IS NULL"), LOG_ARRIVAL_COLUMNS
        ),
        "bad": invalid.select("customer_id", *LOG_ARRIVAL_COLUMNS),
    }
    joined = asof_join(
        orders, versions, "customer_id", "arrived_at", LOG_ARRIVAL_COLUMNS
    )
    return joined.filter("good IS NOT NULL").selectExpr(
        *orders.columns,
        "good.record_no AS customer_record_no",
        "good.tier AS customer_tier",
        "coalesce(bad > struct(good.arrived_at, good.record_no), false) AS newer_rejected",
    )

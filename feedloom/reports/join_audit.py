"""Audit the enrichment join for dropped records and sensitivity to arrival timing.

Stored duplicates of a record are identical in every column, so ``distinct()`` deduplicates them. Reports that return
few records deduplicate after filtering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    struct,
    trim,
)

from feedloom.functions.instants import utc_day
from feedloom.functions.values import ascii_lower
from feedloom.operators.enrich import (
    get_current_tiers,
    get_first_arrivals,
    latest_customers,
    with_customer_asof,
)
from feedloom.operators.frames import create_local_df
from feedloom.operators.joins import lookup_join
from feedloom.operators.screening import decode_and_validate_feeds
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS, TOPIC_ARRIVAL_COLUMNS
from feedloom.storage.scratch import materialize


def unmatched_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order records with no matching customer on arrival, labelled ``no_id``, ``unknown`` or ``early``.

    Early orders also include the wait until the first customer record arrived, and that record's tier.
    """
    records = orders.select("record_no", "order_id", "customer_id", "arrived_at")
    return (
        lookup_join(
            records,
            get_first_arrivals(customers, LOG_ARRIVAL_COLUMNS),
            ["customer_id"],
            "left",
        )
        .filter("first_arrived_at IS NULL OR first_arrived_at > arrived_at")
        .selectExpr(
            *records.columns,
            """CASE WHEN customer_id IS NULL THEN 'no_id'
                    WHEN first_arrived_at IS NULL THEN 'unknown'
                    ELSE 'early' END AS reason""",
            "unix_micros(first_arrived_at) - unix_micros(arrived_at) AS wait_us",
            "first_tier",
        )
        .distinct()
    )


def near_miss_customer_ids(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Find unmatched customer IDs in orders that match a known ID after trimming spaces and ASCII lowercasing.

    The join key must match exactly, so these orders are dropped due to producer formatting, not a missing customer.
    ``suggested_id`` is the candidate with the most customer records, with ties broken by the smallest ID.
    """
    normalized_id = ascii_lower(trim("customer_id")).alias("folded_id")
    record_count = count_distinct("record_no").alias("record_count")
    known_ids = customers.groupBy("customer_id").agg(record_count)
    candidates = known_ids.groupBy(normalized_id).agg(
        expr("min_by(customer_id, struct(-record_count, customer_id)) AS suggested_id"),
        count("*").alias("candidate_count"),
    )
    unmatched_ids = (
        orders.groupBy("customer_id")
        .agg(record_count)
        .join(known_ids, "customer_id", "left_anti")
    )
    return (
        unmatched_ids.select("*", normalized_id)
        .join(candidates, "folded_id")
        .drop("folded_id")
    )


def snapshot_asof_drift(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count order records and customers by their tier as of arrival and their tier in the current snapshot."""
    asof_joined = with_customer_asof(
        orders.select("customer_id", *LOG_ARRIVAL_COLUMNS),
        customers,
        LOG_ARRIVAL_COLUMNS,
    )
    per_customer = (
        asof_joined.selectExpr(
            "customer_id",
            "record_no",
            "customer IS NOT NULL AS known",
            "customer.tier AS asof_tier",
        )
        .groupBy("customer_id", "known", "asof_tier")
        .agg(count_distinct("record_no").alias("records"))
    )
    snapshot = get_current_tiers(customers, LOG_ARRIVAL_COLUMNS).selectExpr(
        "customer_id", "tier AS snapshot_tier", "true AS held"
    )
    match_kind = expr(
        "CASE WHEN known THEN 'both' WHEN held THEN 'snapshot_only' ELSE 'neither' END"
    )
    return (
        per_customer.join(snapshot, "customer_id", "left")
        .groupBy(match_kind.alias("match_kind"), "asof_tier", "snapshot_tier")
        .agg(
            F.sum("records").alias("record_count"),
            count("customer_id").alias("customer_count"),
        )
    )


def customer_lag_impact(
    orders: DataFrame,
    customers: DataFrame,
    lags_seconds: Sequence[int] = (1, 5, 60, 3600, 86400),
) -> DataFrame:
    """For each simulated customer feed lag, count matched orders that lose their match, change tier or stay the same.

    A lag only affects orders whose matched customer record is younger than the lag, so only those are joined again.
    """
    asof_joined = with_customer_asof(
        orders.select("customer_id", *LOG_ARRIVAL_COLUMNS),
        customers,
        LOG_ARRIVAL_COLUMNS,
    )
    age_expr = "unix_micros(arrived_at) - unix_micros(customer.arrived_at) AS age_us"
    matched = asof_joined.filter("customer IS NOT NULL").selectExpr(
        "customer_id", *LOG_ARRIVAL_COLUMNS, "customer.tier", age_expr
    )
    matched = materialize(matched.distinct())
    candidates = (
        matched.withColumn("lag_seconds", explode(lit(list(lags_seconds))))
        .filter("age_us < lag_seconds * 1000000L")
        .selectExpr(
            "*",
            "timestamp_micros(unix_micros(arrived_at) - lag_seconds * 1000000L) AS lagged_at",
        )
    )
    impacts = with_customer_asof(
        candidates, customers, LOG_ARRIVAL_COLUMNS, at="lagged_at"
    ).selectExpr(
        "lag_seconds",
        "customer IS NULL AS lost",
        "customer IS NOT NULL AND customer.tier IS DISTINCT FROM tier AS changed",
    )
    all_lags = create_local_df(
        orders.sparkSession, "lag_seconds int", [(lag,) for lag in lags_seconds]
    )
    matched_count = matched.count()
    return (
        impacts.unionByName(all_lags, allowMissingColumns=True)
        .groupBy("lag_seconds")
        .agg(
            lit(matched_count).cast("long").alias("matched_count"),
            count_if("lost").alias("lost_count"),
            count_if("changed").alias("changed_count"),
        )
        .selectExpr("*", "matched_count - lost_count - changed_count AS same_count")
    )


def late_order_tier_corrections(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return late-arriving order records whose customer tier differs between creation time and arrival time."""
    late_orders = orders.filter("created_at < arrived_at").select(
        "order_id", "customer_id", "created_at", *LOG_ARRIVAL_COLUMNS
    )
    candidates = (
        with_customer_asof(late_orders, customers, LOG_ARRIVAL_COLUMNS)
        .filter("customer.arrived_at > created_at")
        .selectExpr(*late_orders.columns, "customer.tier AS tier_at_arrival")
        .distinct()
    )
    return (
        with_customer_asof(
            materialize(candidates), customers, LOG_ARRIVAL_COLUMNS, at="created_at"
        )
        .filter(
            "customer IS NOT NULL AND customer.tier IS DISTINCT FROM tier_at_arrival"
        )
        .selectExpr(
            "record_no",
            "order_id",
            "customer_id",
            "customer.tier AS tier_at_creation",
            "tier_at_arrival",
            "unix_micros(arrived_at) - unix_micros(created_at) AS delay_us",
        )
    )


def published_tier_audit(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Flag enriched records whose tier does not match the changelog as ``no_customer``, ``stale`` or ``never_held``."""
    records = enriched.filter(
        "order_rec.customer_id IS NOT NULL AND enriched_at IS NOT NULL"
    ).select(
        "record_no",
        "order_rec.order_id",
        "order_rec.customer_id",
        "customer_tier",
        "enriched_at",
    )
    # Wrap the tier in a struct to make the join key null-safe.
    mismatches = (
        with_customer_asof(records, customers, LOG_ARRIVAL_COLUMNS, at="enriched_at")
        .filter("customer IS NULL OR customer.tier IS DISTINCT FROM customer_tier")
        .distinct()
        .selectExpr("*", "struct(customer_tier AS tier) AS held")
    )
    tier_first_seen = customers.groupBy(
        "customer_id", struct("tier").alias("held")
    ).agg(F.min("arrived_at").alias("held_since"))
    return lookup_join(
        mismatches, tier_first_seen, ["customer_id", "held"], "left"
    ).selectExpr(
        "record_no",
        "order_id",
        "customer_id",
        "customer_tier",
        "customer.tier AS expected_tier",
        """CASE WHEN customer IS NULL THEN 'no_customer'
                WHEN held_since <= enriched_at THEN 'stale'
                ELSE 'never_held' END AS finding""",
    )


def stale_customer_overwrites(customers: DataFrame) -> DataFrame:
    """Find out-of-order updates: customers whose last record to arrive was created before another of their records."""
    versions = customers.select(
        "customer_id", "tier", "created_at", *LOG_ARRIVAL_COLUMNS
    )
    snapshot = latest_customers(
        versions,
        LOG_ARRIVAL_COLUMNS,
        newest=F.max(struct("created_at", *LOG_ARRIVAL_COLUMNS, "tier")),
    )
    return snapshot.filter("created_at < newest.created_at").selectExpr(
        "customer_id",
        "record_no AS held_record_no",
        "tier AS held_tier",
        "created_at AS held_created_at",
        "newest.record_no AS newest_record_no",
        "newest.tier AS newest_tier",
        "newest.created_at AS newest_created_at",
        "tier IS DISTINCT FROM newest.tier AS tier_differs",
    )


def order_accounting_daily(
    order_messages: DataFrame, customer_messages: DataFrame
) -> DataFrame:
    """Reconcile daily order message counts by outcome: undecodable, invalid, enriched, early or unknown customer."""
    feeds = decode_and_validate_feeds(order_messages, customer_messages)
    orders = feeds.orders.select("customer_id", "arrived_at", "error_stage")
    first_arrivals = get_first_arrivals(
        feeds.good_customers(), TOPIC_ARRIVAL_COLUMNS
    ).drop("first_tier")
    outcome = expr("""CASE WHEN error_stage = 'decode' THEN 'undecodable'
                WHEN error_stage = 'rule' THEN 'invalid'
                WHEN first_arrived_at <= arrived_at THEN 'enriched'
                WHEN first_arrived_at > arrived_at THEN 'early'
                ELSE 'unknown' END""")
    outcomes = ("undecodable", "invalid", "enriched", "early", "unknown")
    return (
        lookup_join(orders, first_arrivals, ["customer_id"], "left")
        .select(utc_day("arrived_at").alias("arrival_day"), outcome.alias("fate"))
        .groupBy("arrival_day")
        .agg(
            count("*").alias("received_count"),
            *(expr(f"count_if(fate = '{o}') AS {o}_count") for o in outcomes),
        )
    )

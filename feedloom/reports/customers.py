"""Customer reports: tier membership, activity and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    row_number,
    trim,
    when,
    xxhash64,
)

from feedloom.contracts import TIERS
from feedloom.functions.instants import utc_day
from feedloom.functions.values import ascii_lower
from feedloom.operators.components import connected_components
from feedloom.operators.enrich import latest_customers
from feedloom.operators.joins import lookup_join
from feedloom.operators.latest import latest_by
from feedloom.operators.membership import filter_definitely_absent
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.storage.scratch import materialize

_OTHER_TIER = "OTHER"
# 2^14 registers: 8 KiB per sketch and a standard error below one percent.
_SKETCH_PRECISION = 14


def top_customers_per_tier(
    orders: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top customers by paid order count in each current tier. Each task keeps only its top ``limit``."""
    paid_counts = (
        orders.filter("status = 'PAID' AND order_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(count_distinct("order_id").alias("paid_orders"))
    )
    snapshot = latest_customers(
        customers.select("customer_id", "full_name", "tier", *LOG_ARRIVAL_COLUMNS),
        LOG_ARRIVAL_COLUMNS,
    )
    rank_window = Window.partitionBy("tier").orderBy(desc("paid_orders"), "customer_id")
    return (
        snapshot.filter(col("tier").isin(*TIERS))
        .join(paid_counts, "customer_id")
        .select(
            "tier",
            row_number().over(rank_window).alias("rank_no"),
            "customer_id",
            "full_name",
            "paid_orders",
        )
        .filter(col("rank_no") <= limit)
    )


def tier_population_daily(customers: DataFrame) -> DataFrame:
    """Count the customers in each tier at the end of each day, and how many entered and left it.

    Counts are running sums of tier transitions, which avoids generating a row per customer per day.
    Both windows have at most one row per calendar day in each partition.
    """
    tier = when(col("tier").isin(*TIERS), col("tier")).otherwise(_OTHER_TIER)
    records = customers.select(
        "customer_id",
        utc_day("arrived_at").alias("state_day"),
        tier.alias("tier"),
        *LOG_ARRIVAL_COLUMNS,
    )
    latest_per_day = latest_by(
        records.filter("customer_id IS NOT NULL"),
        ["customer_id", "state_day"],
        LOG_ARRIVAL_COLUMNS,
    )
    tier_deltas = (
        latest_per_day.withColumn(
            "old_tier",
            lag("tier").over(Window.partitionBy("customer_id").orderBy("state_day")),
        )
        .filter("tier IS DISTINCT FROM old_tier")
        .selectExpr("state_day", "stack(2, tier, 1, old_tier, -1) AS (tier, step)")
        .filter("tier IS NOT NULL")
    )
    all_tiers = explode(lit([*TIERS, _OTHER_TIER])).alias("tier")
    day_tier_grid = (
        records.select("state_day")
        .distinct()
        .select("state_day", all_tiers, lit(0).alias("step"))
    )
    daily_counts = (
        tier_deltas.unionByName(day_tier_grid)
        .groupBy("state_day", "tier")
        .agg(
            expr("count_if(step = 1) AS entered_count"),
            expr("count_if(step = -1) AS left_count"),
        )
    )
    running_total = "sum(entered_count - left_count) OVER (PARTITION BY tier ORDER BY state_day) AS customer_count"
    return daily_counts.selectExpr(
        "state_day", "tier", running_total, "entered_count", "left_count"
    )


def build_activity_sketches(enriched: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of active customers per day and tier, with its ``row_count``."""
    active = enriched.filter(
        col("order_rec.customer_id").isNotNull() & col("customer_tier").isin(*TIERS)
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("order_rec.customer_id"), _SKETCH_PRECISION)
    return active.groupBy(
        utc_day("arrived_at").alias("arrival_day"), "customer_tier"
    ).agg(count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day active customers using only the output of :func:`build_activity_sketches`."""
    weekly_groups = sketches.selectExpr("*", "explode(sequence(0, 6)) AS age").groupBy(
        date_add("arrival_day", "age").alias("arrival_day"), "customer_tier"
    )
    return weekly_groups.agg(
        expr("max(row_count) FILTER (WHERE age = 0) AS row_count"),
        expr(
            "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_customers"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("week_customers"),
    ).filter("row_count IS NOT NULL")


def find_unknown_customers(
    orders: DataFrame, membership_filter: DataFrame
) -> DataFrame:
    """Find customer IDs in orders that are absent from a membership filter of known IDs, with their record counts."""
    order_stats = (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count_distinct("record_no").alias("record_count"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )
    return filter_definitely_absent(order_stats, "customer_id", membership_filter)


def identity_clusters(customers: DataFrame, max_ids_per_email: int = 10) -> DataFrame:
    """Cluster customer IDs linked directly or transitively by a shared email, using the smallest as the cluster ID.

    An email used by more than ``max_ids_per_email`` IDs is treated as a placeholder and ignored. Every other email
    adds an edge from each of its IDs to the smallest one, which connects them without generating all pairs.
    """
    records = customers.filter("customer_id IS NOT NULL")
    normalized_email = ascii_lower(trim("email")).alias("address")
    emails = records.select("customer_id", normalized_email).filter(
        col("address").rlike(r"\A[^@]++@[^@]++\z")
    )
    emails = materialize(emails.distinct())
    shared_emails = (
        emails.groupBy("address")
        .agg(count("*").alias("users"), F.min("customer_id").alias("dst"))
        .filter(col("users").between(2, max_ids_per_email))
    )
    components = connected_components(
        lookup_join(emails, shared_emails, ["address"]).selectExpr(
            "customer_id AS src", "dst"
        )
    )
    cluster_stats = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    assignments = lookup_join(
        components, cluster_stats, ["component"]
    ).withColumnRenamed("node", "customer_id")
    return (
        records.select("customer_id")
        .distinct()
        .join(assignments, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(smallest, customer_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )

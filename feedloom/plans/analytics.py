"""Analytics and machine learning plans for orders and customers by tier."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.learning import cancellations, contracts, segments, tiers
from feedloom.operators.frames import union_labelled
from feedloom.operators.membership import build_bloom_filter
from feedloom.parallel import run_in_parallel
from feedloom.reports import customers, revenue
from feedloom.sources.feeds import read_input_topics, read_table, read_tables
from feedloom.storage.scratch import new_scratch_folder
from feedloom.storage.tables import SnapshotTable, VersionedFolder

DEFAULT_TRAINING_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid revenue by currency, day and tier, with subtotals."""
    return revenue.revenue_by_tier(read_table(spark, data_dir, "enriched_log"))


def order_funnel_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid, shipped, delivered and cancelled order counts and delivery time by tier."""
    return revenue.order_funnel_by_tier(read_table(spark, data_dir, "enriched_log"))


def top_customers_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten customers by paid order count within each current tier."""
    return customers.top_customers_per_tier(
        *read_tables(spark, data_dir, "order_log", "customer_log")
    )


def tier_population_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day customer counts per tier, with inflows and outflows."""
    return customers.tier_population_daily(read_table(spark, data_dir, "customer_log"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and tier, and estimate daily and weekly active customers from the sketches."""
    sketch_table = SnapshotTable(new_scratch_folder(spark, "activity"))
    sketch_table.replace(
        customers.build_activity_sketches(read_table(spark, data_dir, "enriched_log"))
    )
    return customers.estimate_active_customers(sketch_table.read())


def unknown_customer_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of known customer ids, and find unknown customers in the orders using only that filter."""
    bloom_table = SnapshotTable(new_scratch_folder(spark, "known-customers"))
    bloom_table.replace(
        build_bloom_filter(read_table(spark, data_dir, "customer_log"), "customer_id")
    )
    return customers.find_unknown_customers(
        read_table(spark, data_dir, "order_log"), bloom_table.read()
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are linked by shared email addresses."""
    return customers.identity_clusters(read_table(spark, data_dir, "customer_log"))


def infer_missing_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict customer tiers from orders, and report its holdout accuracy."""
    model_store = VersionedFolder(new_scratch_folder(spark, "tier-model"))
    return tiers.infer_tiers(
        *read_tables(spark, data_dir, "order_log", "customer_log"), model_store
    )


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Train on records that arrived before the cutoff, score orders opened since then, and report ROC AUC."""
    model_store = VersionedFolder(new_scratch_folder(spark, "cancellation-model"))
    return cancellations.backtest(
        read_table(spark, data_dir, "enriched_log"), cutoff, model_store
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four behavioural segments and compare them with the declared tiers."""
    segment_table = SnapshotTable(new_scratch_folder(spark, "segments"))
    return segments.segment_customers(
        *read_tables(spark, data_dir, "order_log", "customer_log"), segment_table
    )


def propose_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft contract for each feed from its raw messages: fields, types, required keys, values and ranges."""
    feeds = read_input_topics(spark, data_dir)
    draft_contracts = run_in_parallel(
        *(partial(contracts.propose_contract, feed) for feed in feeds.values())
    )
    return union_labelled(dict(zip(feeds, draft_contracts)), "product")

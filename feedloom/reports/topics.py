"""Audit retained topics for offset and key problems that affect replay and keyed processing."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, spark_partition_id

from feedloom.contracts import Product
from feedloom.operators.decode import decode
from feedloom.operators.frames import union_labelled
from feedloom.operators.running import running_max, with_running_aggregates
from feedloom.sources.feeds import TOPIC_ARRIVAL_COLUMNS

_SKETCH_MERGE_GROUPS = 64


def offset_audit(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report offset gaps and out-of-order timestamps per feed and partition."""
    keys = ["feed", "partition_no"]
    messages = union_labelled(
        {name: feed.select(*TOPIC_ARRIVAL_COLUMNS) for name, feed in feeds.items()},
        "feed",
    )
    running_aggs = {
        "previous_offset": running_max("offset_no"),
        "latest_at": running_max("arrived_at"),
    }
    deltas = with_running_aggregates(
        messages, keys, ["offset_no"], running_aggs
    ).selectExpr(
        *keys,
        "offset_no",
        "coalesce(offset_no - previous_offset - 1, 0) AS skipped",
        "greatest(unix_micros(latest_at) - unix_micros(arrived_at), 0) AS backward_us",
    )
    return deltas.groupBy(*keys).agg(
        count("*").alias("message_count"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        expr("count_if(skipped > 0) AS gap_count"),
        F.sum("skipped").alias("missing_count"),
        expr("count_if(backward_us > 0) AS backward_count"),
        F.max("backward_us").alias("max_backward_us"),
    )


def find_hot_keys(
    messages: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find keys that account for at least ``min_share`` of keyed messages, in one pass and bounded memory.

    The share error is below half of ``tolerance`` regardless of row order, so no key that reaches ``min_share`` is
    missed and none below ``min_share - tolerance`` is reported. Each task builds a frequent-items sketch with an error
    of at most 3.5 N / capacity. Sketches are merged in two stages so that no single task merges them all.
    """
    capacity = ceil(8 / tolerance)
    max_keys = ceil(1 / (min_share - tolerance))
    partial_sketches = (
        messages.filter("msg_key IS NOT NULL")
        .select(
            "msg_key",
            (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("messages"),
            expr(f"approx_top_k_accumulate(msg_key, {capacity}) AS sketch"),
        )
    )
    # Group by a constant so an empty topic yields no rows; a global aggregate would have no sketch to return.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("messages").alias("total_count"),
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
    )
    return (
        merged.selectExpr(
            "total_count",
            f"inline(approx_top_k_estimate(sketch, {max_keys})) AS (msg_key, est_count)",
        )
        .selectExpr(
            "msg_key",
            "est_count",
            "est_count / total_count AS est_share",
            "total_count",
        )
        .filter(col("est_share") >= min_share - tolerance / 2)
    )


def key_audit(feeds: Mapping[Product, DataFrame]) -> DataFrame:
    """For each feed, count decodable messages not keyed by customer ID and customers split across partitions.

    A broker only guarantees ordering within a partition. If a customer's messages span partitions, an older record
    can arrive last and overwrite a newer one, because the latest arrival is treated as current.
    """
    decoded = union_labelled(
        {
            product.name: decode(feed, product.contract)
            for product, feed in feeds.items()
        },
        "feed",
    )
    customer_stats = (
        decoded.filter("error_code IS NULL")
        .groupBy("feed", "customer_id")
        .agg(
            count("*").alias("messages"),
            expr("count_if(msg_key IS NULL) AS unkeyed"),
            expr("count_if(msg_key != customer_id) AS miskeyed"),
            expr("min(partition_no) < max(partition_no) AS is_split"),
        )
    )
    return customer_stats.groupBy("feed").agg(
        F.sum("messages").alias("message_count"),
        F.sum("unkeyed").alias("unkeyed_count"),
        F.sum("miskeyed").alias("miskeyed_count"),
        count("*").alias("customer_count"),
        count_if("is_split").alias("split_customer_count"),
    )

"""Order log anomalies that pass validation: duplicates, out-of-order status transitions and amount outliers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr, struct

from feedloom.contracts import STATUSES
from feedloom.functions.values import ascii_upper, is_currency_code, is_positive
from feedloom.operators.joins import lookup_join
from feedloom.operators.quantiles import exact_quantiles, value_counts
from feedloom.operators.running import running_last, with_running_aggregates
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find duplicate (order, status) keys and classify each as a stored ``copy``, ``resend`` or value ``conflict``.

    Most keys are unique, so a count over the key columns runs first to limit the distinct counts to duplicate rows.
    """
    duplicate_keys = (
        orders.groupBy("order_id", "status").count().filter("count > 1").drop("count")
    )
    duplicate_rows = lookup_join(
        orders, duplicate_keys, ["order_id", "status"], "left_semi"
    )
    variants = duplicate_rows.groupBy(
        "order_id", "status", "customer_id", "amount", "currency", "created_at"
    ).agg(
        count("*").alias("rows"),
        count_distinct("record_no").alias("records"),
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
    )
    kind_expr = "CASE WHEN count(*) > 1 THEN 'conflict' WHEN sum(records) > 1 THEN 'resend' ELSE 'copy' END"
    duplicate_stats = variants.groupBy("order_id", "status").agg(
        F.sum("rows").alias("row_count"),
        F.sum("records").alias("record_count"),
        count("*").alias("variant_count"),
        expr(kind_expr).alias("repeat_kind"),
        F.min("first_at").alias("first_arrived_at"),
        F.max("last_at").alias("last_arrived_at"),
    )
    return duplicate_stats.filter("row_count > 1")


def count_status_transitions(orders: DataFrame) -> DataFrame:
    """Count status transitions in arrival order, including how many are caused by out-of-order records."""
    records = orders.filter(
        col("order_id").isNotNull() & col("status").isin(*STATUSES)
    ).select("order_id", "status", "created_at", *LOG_ARRIVAL_COLUMNS)
    previous = running_last(struct("record_no", "status", "created_at"))
    transitions = with_running_aggregates(
        records, ["order_id"], LOG_ARRIVAL_COLUMNS, {"previous": previous}
    )
    # A duplicate's predecessor is either another copy (filtered out) or the same as the original's (deduplicated).
    transitions = transitions.filter(
        "previous.record_no IS DISTINCT FROM record_no"
    ).distinct()
    return transitions.groupBy(
        col("previous.status").alias("from_status"), col("status").alias("to_status")
    ).agg(
        count("*").alias("transition_count"),
        count_distinct("order_id").alias("order_count"),
        expr("count_if(created_at < previous.created_at) AS out_of_order_count"),
    )


def find_amount_outliers(orders: DataFrame, factor: float = 20.0) -> DataFrame:
    """Find records whose amount exceeds ``factor`` times their currency's exact median, e.g. amounts sent in cents."""
    records = (
        orders.filter(is_positive(col("amount")) & is_currency_code(col("currency")))
        .withColumn("currency", ascii_upper(col("currency")))
        .select("record_no", "order_id", "customer_id", "currency", "amount")
    )
    counts = value_counts(
        records.select("record_no", "currency", "amount").distinct(),
        ["currency"],
        "amount",
    )
    medians = exact_quantiles(
        counts, ["currency"], "amount", {"median_amount": Fraction(1, 2)}
    )
    # Safe to broadcast: there are at most 17,576 three-letter currency codes.
    return (
        records.join(broadcast(medians), "currency")
        .filter(col("amount") > factor * col("median_amount"))
        .selectExpr(
            *records.columns, "median_amount", "amount / median_amount AS times_median"
        )
        .distinct()
    )

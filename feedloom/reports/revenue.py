"""Revenue and order funnel reports by customer tier, built from the enriched feed."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, get, grouping_id, lit

from feedloom.contracts import STATUSES
from feedloom.functions.instants import utc_day
from feedloom.functions.values import ascii_upper, is_currency_code, is_positive
from feedloom.operators.enrich import unnest_order
from feedloom.operators.latest import latest_by
from feedloom.operators.quantiles import exact_quantiles, value_counts
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.storage.scratch import materialize


def filter_valid_payments(enriched: DataFrame) -> DataFrame:
    """Return PAID records with a positive amount, a ``created_at`` and a three-letter currency code (uppercased)."""
    currency = col("currency")
    payments = unnest_order(enriched).filter(
        "status = 'PAID' AND created_at IS NOT NULL"
    )
    valid_payments = payments.filter(
        is_positive(col("amount")) & is_currency_code(currency)
    )
    return valid_payments.withColumn("currency", ascii_upper(currency))


def revenue_by_tier(enriched: DataFrame) -> DataFrame:
    """Sum each order's latest payment per currency at the ``day_tier``, ``day``, ``tier`` and ``total`` grains."""
    payments = (
        filter_valid_payments(enriched)
        .filter("order_id IS NOT NULL")
        .withColumn("paid_day", utc_day("created_at"))
    )
    dimensions = ["currency", "paid_day", "customer_tier"]
    latest_payments = latest_by(
        payments.select("order_id", *dimensions, "amount", *LOG_ARRIVAL_COLUMNS),
        ["order_id"],
        LOG_ARRIVAL_COLUMNS,
    )
    # Pre-aggregate at the finest grain, since the grouping sets expand each input row into four.
    base_totals = latest_payments.groupBy(*dimensions).agg(
        count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    grouping_sets = [
        dimensions,
        ["currency", "paid_day"],
        ["currency", "customer_tier"],
        ["currency"],
    ]
    totals = base_totals.groupingSets(grouping_sets, *dimensions).agg(
        get(lit(["day_tier", "day", "tier", "total"]), grouping_id().cast("int")).alias(
            "grain"
        ),
        F.sum("orders").alias("order_count"),
        F.sum("amount").alias("revenue"),
    )
    return totals.selectExpr(
        "grain",
        *dimensions,
        "order_count",
        "revenue",
        "revenue / order_count AS avg_amount",
    )


def order_funnel_by_tier(enriched: DataFrame) -> DataFrame:
    """Count orders reaching each status and compute the median time to delivery, by customer tier at order creation."""
    created_status, *later_statuses = STATUSES
    records = unnest_order(enriched).filter(
        "order_id IS NOT NULL AND created_at IS NOT NULL"
    )
    orders = records.groupBy("order_id").agg(
        expr(
            f"min(struct(created_at, record_no, customer_tier)) FILTER (WHERE status = '{created_status}') AS opening"
        ),
        *(
            expr(f"min(created_at) FILTER (WHERE status = '{s}') AS {s.lower()}_at")
            for s in later_statuses
        ),
    )
    orders = materialize(
        orders.filter("opening IS NOT NULL").selectExpr(
            "opening.customer_tier",
            "unix_micros(delivered_at) - unix_micros(opening.created_at) AS delivery_us",
            *(f"{s.lower()}_at IS NOT NULL AS {s.lower()}" for s in later_statuses),
        )
    )
    funnel = orders.groupBy("customer_tier").agg(
        count("*").alias("created_count"),
        *(count_if(s.lower()).alias(f"{s.lower()}_count") for s in later_statuses),
    )
    durations = orders.filter("delivery_us >= 0").withColumnRenamed(
        "customer_tier", "tier"
    )
    counts = value_counts(durations, ["tier"], "delivery_us")
    medians = exact_quantiles(
        counts, ["tier"], "delivery_us", {"median_delivery_us": Fraction(1, 2)}
    )
    return funnel.join(medians, expr("customer_tier <=> tier"), "left").drop("tier")

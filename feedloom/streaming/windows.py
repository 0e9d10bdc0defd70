"""Streaming aggregations over time windows.

Both jobs upsert every window that a batch updates, so open windows are visible immediately, and both use a watermark
to evict the state of closed windows. A window's count only increases, which distinguishes its latest row from replays.
A row that arrives after one of its windows was evicted is routed to ``settings.late_rows``.
"""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count,
    expr,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from feedloom.contracts import ORDERS
from feedloom.functions.instants import (
    to_interval_string,
    micros_between,
    add_duration,
    to_micros,
    utc_hour,
)
from feedloom.operators.decode import DECODE_ERRORS
from feedloom.operators.latest import latest_by
from feedloom.operators.validate import decode_and_validate
from feedloom.reports.revenue import filter_valid_payments
from feedloom.storage.files import Location
from feedloom.storage.tables import Sink, UpsertTable
from feedloom.streaming.runner import MicroBatch, Outputs, StreamSettings, start


def revenue_table(folder: Location) -> UpsertTable:
    key_columns = ["window_start", "customer_tier", "currency"]
    return UpsertTable(folder, lambda df: latest_by(df, key_columns, ["payment_count"]))


def start_revenue_windows(
    enriched: DataFrame,
    totals: UpsertTable,
    quarantine_sink: Sink,
    settings: StreamSettings,
    tolerance: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain ``payment_count`` and ``amount_sum`` per hour of ``created_at``, tier and currency.

    A payment whose ``created_at`` is more than ``tolerance`` from its arrival is quarantined before it can advance the
    watermark. Accepted payments lag the latest one by at most twice that, so the watermark never drops them.
    """
    payments = filter_valid_payments(enriched)
    is_on_time = F.abs(micros_between("created_at", "arrived_at")) <= to_micros(
        tolerance
    )
    hourly = (
        payments.filter(is_on_time)
        .withWatermark(
            "created_at", to_interval_string(2 * tolerance + settings.disorder)
        )
        .groupBy(window("created_at", "1 hour"), "customer_tier", "currency")
        .agg(count("*").alias("payment_count"), F.sum("amount").alias("amount_sum"))
        .selectExpr(
            "window.start AS window_start",
            "customer_tier",
            "currency",
            "payment_count",
            "amount_sum",
        )
    )
    reason = "if(created_at < arrived_at, 'late', 'future_dated') AS reason"

    def route(batch: MicroBatch) -> Outputs:
        yield batch["hourly"], totals
        yield batch["paid"].filter(~is_on_time).selectExpr("*", reason), quarantine_sink
        yield _find_late_rows(
            batch["paid"].filter(is_on_time), utc_hour("created_at"), batch["hourly"]
        ), settings.late_rows

    return start({"hourly": hourly, "paid": payments}, route, settings.without_steps())


def reject_rate_table(folder: Location) -> UpsertTable:
    return UpsertTable(
        folder, lambda df: latest_by(df, ["window_start"], ["message_count"])
    )


def start_reject_alerts(
    order_messages: DataFrame,
    windows: UpsertTable,
    settings: StreamSettings,
    min_rejected: int = 3,
    max_reject_rate: Fraction = Fraction(1, 5),
) -> StreamingQuery:
    """Track the reject rate and most frequent error of order messages in three-hour windows that slide hourly.

    A window is flagged as an alert if it has at least ``min_rejected`` rejects and a rate above ``max_reject_rate``.
    """
    codes = [*DECODE_ERRORS, *(rule.code for rule in ORDERS.rules)]
    ranking = array(
        [
            expr(f"struct(-count_if(error_code = '{code}') AS rank, '{code}' AS code)")
            for code in codes
        ]
    )
    total = col("message_count")
    rejected = col("rejected_count")
    is_alert = (rejected >= min_rejected) & (
        rejected * max_reject_rate.denominator > total * max_reject_rate.numerator
    )
    rates = (
        settings.with_watermark(decode_and_validate(order_messages, ORDERS))
        .groupBy(window("arrived_at", "3 hours", "1 hour"))
        .agg(
            count("*").alias("message_count"),
            count("error_code").alias("rejected_count"),
            array_min(ranking).alias("commonest"),
        )
        .select(
            col("window.start").alias("window_start"),
            total,
            rejected,
            (rejected / total).alias("reject_share"),
            when(rejected > 0, col("commonest.code")).alias("top_error"),
            is_alert.alias("is_alert"),
        )
    )
    earliest_window_start = add_duration(utc_hour("arrived_at"), timedelta(hours=-2))

    def route(batch: MicroBatch) -> Outputs:
        yield batch["rates"], windows
        yield _find_late_rows(
            batch["messages"], earliest_window_start, batch["rates"]
        ), settings.late_rows

    return start(
        {"rates": rates, "messages": order_messages}, route, settings.without_steps()
    )


def _find_late_rows(
    df: DataFrame, window_start: Column, updated_windows: DataFrame
) -> DataFrame:
    """Return the rows whose window the batch did not update, meaning it had already been evicted from state.

    Only one window starts per hour regardless of row count, so the starts are broadcast to avoid shuffling the rows.
    The hint is needed because Spark estimates the size of the windows from the size of the whole batch.
    """
    starts = updated_windows.select(
        unix_micros("window_start").alias("_start")
    ).distinct()
    return df.join(
        broadcast(starts), unix_micros(window_start) == col("_start"), "left_anti"
    )

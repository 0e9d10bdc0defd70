"""Alert on orders that time out without a follow-up status."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from feedloom.contracts import STATUSES
from feedloom.functions.instants import add_duration
from feedloom.storage.tables import Sink
from feedloom.streaming.runner import MicroBatch, Outputs, StreamSettings, start
from feedloom.streaming.waiting import PendingBuffer


def start_unpaid_alerts(
    orders: DataFrame,
    alerts: Sink,
    settings: StreamSettings,
    timeout: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Emit one alert for each order with no follow-up status within ``timeout`` of its first CREATED row.

    Event time is the stream's ``arrived_at``, which any row advances, so an order can time out without further rows of
    its own. A status that arrives before the CREATED row always counts, so state keeps one small entry per order.
    Each batch processes only the pending orders that it updates or whose deadline it passes.
    """
    created_status, *follow_up_statuses = STATUSES
    creation_struct = struct(
        add_duration("arrived_at", timeout).alias("deadline_at"),
        "record_no",
        "customer_id",
    )
    is_created = col("status") == created_status
    progress_df = orders.groupBy("order_id").agg(
        F.min(when(is_created, creation_struct)).alias("opening"),
        count_if(is_created).alias("openings"),
        F.min(when(col("status").isin(follow_up_statuses), col("arrived_at"))).alias(
            "followed_at"
        ),
        F.max("arrived_at").alias("arrived_at"),
    )
    pending_orders = PendingBuffer(settings.checkpoint / "open_orders", timeout)

    def route(batch: MicroBatch) -> Outputs:
        # An order is new if all of its CREATED rows arrived in this batch.
        created_counts_df = (
            batch["created"].groupBy("order_id").agg(count("*").alias("openings"))
        )
        new_orders_df = batch["progress"].join(
            created_counts_df, ["order_id", "openings"], "left_semi"
        )
        new_orders_df = new_orders_df.select(
            "order_id",
            "opening.record_no",
            "opening.customer_id",
            "opening.deadline_at",
        )
        buffer_update = pending_orders.visit(batch)
        follow_ups_df = batch["progress"].select("order_id", "followed_at")
        affected_df = buffer_update.joined_by(
            new_orders_df, "order_id", "progress"
        ).join(follow_ups_df, "order_id", "left")
        is_unpaid = expr("followed_at IS NULL OR followed_at > deadline_at")
        batch.cache(affected_df)
        yield affected_df.filter(is_unpaid & buffer_update.is_overdue).select(
            *new_orders_df.columns
        ), alerts
        yield buffer_update.changes(
            affected_df, new_orders_df.columns, is_unpaid
        ), buffer_update

    inputs = {
        "progress": progress_df,
        "created": orders.filter(is_created).select("order_id"),
    }
    return start(inputs, route, settings.without_steps())

"""Turn customer upserts into tier change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from feedloom.contracts import TIERS
from feedloom.operators.enrich import select_tier_versions
from feedloom.operators.latest import latest_by
from feedloom.operators.running import running_last, with_running_aggregates
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.storage.tables import Sink
from feedloom.streaming.customer_state import CustomerState
from feedloom.streaming.runner import MicroBatch, Outputs, StreamSettings


def start_tier_changes(
    customers: DataFrame, events: Sink, settings: StreamSettings
) -> StreamingQuery:
    """Emit a ``new``, ``upgrade`` or ``downgrade`` event for each record that changes a customer's tier.

    Same-tier updates and duplicates emit nothing. Records without an ID or a known tier are ignored and do not update
    state.
    """
    valid_df = select_tier_versions(customers, LOG_ARRIVAL_COLUMNS).filter(
        col("customer_id").isNotNull() & col("tier").isin(*TIERS)
    )
    state = CustomerState(valid_df, ["tier"], LOG_ARRIVAL_COLUMNS, settings)
    tier_order = lit(list(TIERS))
    is_upgrade = array_position(tier_order, col("tier")) > array_position(
        tier_order, col("old_tier")
    )
    change_kind = (
        when(col("old_tier").isNull(), "new")
        .when(is_upgrade, "upgrade")
        .otherwise("downgrade")
    )
    event_columns = [
        "record_no",
        "customer_id",
        "old_tier",
        col("tier").alias("new_tier"),
        change_kind.alias("change_kind"),
    ]

    def route(batch: MicroBatch) -> Outputs:
        # A tier loaded from state gets null arrival columns, so it sorts before the customer's new records.
        previous_df = latest_by(
            state.recall(batch, "customers"), ["customer_id"], ["written_in"]
        )
        history_df = batch["customers"].unionByName(
            previous_df.select("customer_id", "tier"), allowMissingColumns=True
        )
        transitions_df = with_running_aggregates(
            history_df,
            ["customer_id"],
            LOG_ARRIVAL_COLUMNS,
            {"old_tier": running_last("tier")},
            batch.size,
        )
        changes_df = transitions_df.filter(
            "record_no IS NOT NULL AND tier IS DISTINCT FROM old_tier"
        ).distinct()
        yield changes_df.select(*event_columns, "arrived_at"), events

    return state.start(route)

"""Tables maintained incrementally from the customer changelog: current customers and their tier history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from feedloom.operators.enrich import select_tier_versions
from feedloom.operators.frames import create_local_df
from feedloom.operators.joins import asof_join, prefilter_by_keys
from feedloom.operators.latest import latest_by
from feedloom.operators.running import (
    running_last,
    running_sum,
    with_running_aggregates,
)
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.storage.files import Location
from feedloom.storage.scratch import materialize, scratch_scope
from feedloom.storage.tables import UpsertTable

_TIER_HISTORY_SCHEMA = "customer_id string, arrived_at timestamp, record_no bigint, tier string, version_no bigint, valid_to timestamp"


@dataclass(frozen=True)
class CurrentCustomers:
    """Latest record per customer by arrival, with ``first_arrived_at``. Handles late, duplicate or overlapping batches."""

    folder: Location

    def merge(self, batch: DataFrame) -> None:
        self._table.upsert(
            batch.filter("customer_id IS NOT NULL").selectExpr(
                "*", "arrived_at AS first_arrived_at"
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> UpsertTable:
        def get_latest_records(df: DataFrame) -> DataFrame:
            return latest_by(
                df,
                ["customer_id"],
                LOG_ARRIVAL_COLUMNS,
                first_arrived_at=F.min("first_arrived_at"),
            )

        return UpsertTable(self.folder, get_latest_records)


@dataclass(frozen=True)
class TierHistory:
    """SCD Type 2 history of customer tiers. Handles late, duplicate or overlapping batches.

    The table has one row per customer and arrival timestamp, keeping the latest record on ties. Rows that start a
    validity period store its version number and end. A late record can split or merge periods and renumber all later
    ones, so each merge recomputes the history of the customers in the batch and upserts only the changed rows.
    """

    folder: Location

    @scratch_scope()
    def merge(self, batch: DataFrame) -> None:
        table = self._table
        key_columns = ["customer_id", "arrived_at"]
        versions = select_tier_versions(batch, LOG_ARRIVAL_COLUMNS).filter(
            "customer_id IS NOT NULL"
        )
        existing = create_local_df(batch.sparkSession, _TIER_HISTORY_SCHEMA)
        if table.exists():
            prefiltered = prefilter_by_keys(
                table.unmerged(), versions, "customer_id", versions.count()
            )
            existing = materialize(table.merge(prefiltered).select(*existing.columns))
        timeline = materialize(
            latest_by(
                versions.unionByName(existing.select(*versions.columns)),
                key_columns,
                ["record_no"],
            )
        )
        changed = (
            _with_validity_periods(timeline)
            .select(*existing.columns)
            .subtract(existing)
        )
        table.upsert(changed.withColumn("load_no", lit(table.version())))

    def read(self) -> DataFrame:
        """Return one row per validity period. ``valid_to`` is exclusive, and null for the current period."""
        period_starts = self._table.read().filter("version_no IS NOT NULL")
        validity_exprs = (
            "arrived_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
        return period_starts.selectExpr(
            "customer_id", "version_no", "tier", *validity_exprs
        )

    def enrich(self, orders: DataFrame, at: str = "arrived_at") -> DataFrame:
        """Add the ``version_no`` and ``customer_tier`` valid as of each order's ``at`` timestamp, if any."""
        periods = materialize(
            self.read().select("customer_id", "version_no", "tier", "valid_from")
        )
        joined = asof_join(
            orders, {"period": periods}, "customer_id", at, ["valid_from"]
        )
        return joined.selectExpr(
            *orders.columns, "period.version_no", "period.tier AS customer_tier"
        )

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.folder,
            lambda df: latest_by(df, ["customer_id", "arrived_at"], ["load_no"]),
        )


def _with_validity_periods(timeline: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``valid_to`` to the rows where the tier changes."""
    key_columns = ["customer_id"]
    order_columns = ["arrived_at"]
    with_previous_tier = with_running_aggregates(
        timeline, key_columns, order_columns, {"before": running_last(struct("tier"))}
    )
    period_starts = materialize(
        with_previous_tier.filter(
            "before IS NULL OR tier IS DISTINCT FROM before.tier"
        ).select(*key_columns, *order_columns)
    )
    numbered = with_running_aggregates(
        period_starts,
        key_columns,
        order_columns,
        {"prior_at": running_last("arrived_at"), "earlier": running_sum(lit(1))},
    )
    # Each period start emits two rows: one assigns its version number, the other closes the previous period.
    boundaries = numbered.selectExpr(
        "customer_id",
        """stack(2, arrived_at, coalesce(earlier, 0) + 1, NULL,
                    prior_at,   earlier,                  arrived_at)
                AS (arrived_at, version_no,               valid_to)""",
    )
    periods = boundaries.groupBy(*key_columns, *order_columns, "version_no").agg(
        F.max("valid_to").alias("valid_to")
    )
    return timeline.join(periods, [*key_columns, *order_columns], "left")

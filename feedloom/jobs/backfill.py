"""Backfill the streaming job's output from retained topics in batch, and replay its dead letters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from feedloom.contracts import CUSTOMERS, ENRICHED, ORDER, ORDERS
from feedloom.functions.instants import start_of_utc_day, utc_day
from feedloom.operators.conform import conform_messages, conforms
from feedloom.operators.enrich import (
    enrich_asof,
    build_enriched_records,
    select_tier_versions,
    with_customer_asof,
)
from feedloom.operators.frames import union_all
from feedloom.operators.screening import decode_and_validate_feeds
from feedloom.operators.validate import (
    DEAD_LETTER_SCHEMA,
    filter_valid_records,
    decode_and_validate,
)
from feedloom.parallel import run_in_parallel
from feedloom.sources.feeds import (
    ARRIVAL_SCHEMA,
    POSITION_COLUMNS,
    TOPIC_ARRIVAL_COLUMNS,
)
from feedloom.storage.files import Location
from feedloom.storage.scratch import materialize, materialize_all, scratch_scope
from feedloom.storage.tables import DailyTable


@dataclass(frozen=True)
class BackfillOutput:
    """The enriched and dead-letter tables under one folder, both partitioned by UTC arrival day."""

    folder: Location

    @property
    def enriched(self) -> DailyTable:
        return DailyTable(
            self.folder / "enriched",
            f"{ARRIVAL_SCHEMA}, {ENRICHED.on_the_wire().schema}",
        )

    @property
    def dead_letters(self) -> DailyTable:
        return DailyTable(self.folder / "dead_letters", DEAD_LETTER_SCHEMA)


@scratch_scope()
def run_backfill(
    order_messages: DataFrame,
    customer_messages: DataFrame,
    output: BackfillOutput,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Overwrite the partitions from ``first_day`` to ``last_day`` inclusive; an omitted bound is open-ended.

    Each order gets the same tier as in the streaming job, so customer records from before the range still apply. Both
    bounds are pushed down to the scans: orders outside the range and customer records after it are never decoded.
    """
    start_filter = (
        lit(True)
        if first_day is None
        else col("arrived_at") >= start_of_utc_day(first_day)
    )
    end_filter = (
        lit(True)
        if last_day is None
        else col("arrived_at") < start_of_utc_day(last_day + timedelta(days=1))
    )
    feeds = decode_and_validate_feeds(
        order_messages.filter(start_filter & end_filter),
        customer_messages.filter(end_filter),
    ).materialized()
    arrival_day = utc_day("arrived_at")
    rejected = (
        feeds.dead_letters().filter(start_filter).withColumn("arrival_day", arrival_day)
    )
    orders = enrich_asof(
        feeds.good_orders(), feeds.good_customers(), TOPIC_ARRIVAL_COLUMNS
    )
    records = build_enriched_records(
        orders.withColumn("arrival_day", arrival_day),
        [*TOPIC_ARRIVAL_COLUMNS, "arrival_day"],
    )
    run_in_parallel(
        lambda: output.enriched.replace_days(records, first_day, last_day),
        lambda: output.dead_letters.replace_days(rejected, first_day, last_day),
    )


def replay_dead_letters(
    output: BackfillOutput, customer_messages: DataFrame
) -> DataFrame:
    """Reprocess dead-lettered orders under the lenient contract and append the recovered ones to the output.

    A recovered order gets the tier as of its original arrival. Returns every dead-lettered order with its
    ``outcome`` (``enriched``, ``unmatched`` or ``still_bad``), its conformed columns and its ``customer_tier``.
    Only enriched orders are removed from the dead-letter table. Positions already in the output are skipped, so the
    replay is idempotent, even after a failure between its two writes. Only partitions with recovered orders are
    read from the enriched table and rewritten in the dead-letter table.
    """
    dead_letters = output.dead_letters.read()
    is_order = col("feed") == ORDERS.name
    retried = conform_messages(dead_letters.filter(is_order), ORDER)
    customers = filter_valid_records(
        decode_and_validate(customer_messages, CUSTOMERS, apply_rules=False)
    )
    retried, customers = materialize_all(
        retried, select_tier_versions(customers, TOPIC_ARRIVAL_COLUMNS)
    )
    outcome = (
        when(~conforms(), "still_bad")
        .when(col("customer").isNull(), "unmatched")
        .otherwise("enriched")
    )
    results = materialize(
        with_customer_asof(retried, customers, TOPIC_ARRIVAL_COLUMNS)
        .withColumns({"outcome": outcome, "customer_tier": col("customer.tier")})
        .drop("customer")
    )
    recovered = results.filter("outcome = 'enriched'")
    affected_days = [
        row.arrival_day for row in recovered.select("arrival_day").distinct().collect()
    ]
    if affected_days:
        partition_filter = col("arrival_day").isin(affected_days)
        new_orders = recovered.join(
            output.enriched.read().filter(partition_filter).select(*POSITION_COLUMNS),
            list(POSITION_COLUMNS),
            "left_anti",
        )
        output.enriched.add(
            build_enriched_records(new_orders, [*TOPIC_ARRIVAL_COLUMNS, "arrival_day"])
        )
        remaining = results.filter("outcome != 'enriched'").select(
            *dead_letters.columns
        )
        output.dead_letters.put_days(
            union_all([remaining, dead_letters.filter(~is_order)]).filter(
                partition_filter
            ),
            affected_days,
        )
    return results

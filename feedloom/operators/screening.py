"""Decode and validate the raw order and customer feeds. This is the first stage of every enrichment job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedloom.contracts import CUSTOMERS, ORDERS
from feedloom.operators.validate import (
    dead_letters,
    filter_valid_records,
    require_valid,
    decode_and_validate,
)
from feedloom.storage.scratch import materialize_all


@dataclass(frozen=True)
class ValidatedFeeds:
    orders: DataFrame
    customers: DataFrame

    def materialized(self) -> ValidatedFeeds:
        """Materialize both feeds so that a job with multiple outputs parses each payload only once."""
        return ValidatedFeeds(*materialize_all(self.orders, self.customers))

    def good_orders(self) -> DataFrame:
        return filter_valid_records(self.orders)

    def good_customers(self) -> DataFrame:
        return filter_valid_records(self.customers)

    def dead_letters(self) -> DataFrame:
        return dead_letters(self.orders, ORDERS).unionByName(
            dead_letters(self.customers, CUSTOMERS)
        )

    def require_valid(self) -> None:
        require_valid(self.customers, CUSTOMERS)
        require_valid(self.orders, ORDERS)


def decode_and_validate_feeds(
    order_messages: DataFrame,
    customer_messages: DataFrame,
    *,
    check_customers: bool = False,
) -> ValidatedFeeds:
    """Decode both feeds and validate orders, and optionally customers. Drops customer columns unused by enrichment."""
    customers = decode_and_validate(
        customer_messages, CUSTOMERS, apply_rules=check_customers
    )
    return ValidatedFeeds(
        decode_and_validate(order_messages, ORDERS),
        customers.drop("full_name", "email", "created_at"),
    )

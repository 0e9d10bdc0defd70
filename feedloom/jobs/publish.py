"""Producer jobs that serialize typed records to JSON messages and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from feedloom.contracts import CUSTOMER, CUSTOMERS, ENRICHED, Contract, Field, Product
from feedloom.operators.conform import conform_records, conforms
from feedloom.operators.encode import is_encodable, to_messages, to_payload
from feedloom.operators.enrich import latest_customers
from feedloom.sources.feeds import LOG_ARRIVAL_COLUMNS
from feedloom.storage.tables import SnapshotTable, replace_all

# Message schema for the customer product's output topic. State is published as is, so any value may be null.
CUSTOMER_SUMMARY = Contract(
    (
        *CUSTOMER.fields,
        Field("orderCount", "order_count", "number"),
        Field("cancelledCount", "cancelled_count", "number"),
        Field("firstOrderAt", "first_order_at", "timestamp"),
        Field("lastOrderAt", "last_order_at", "timestamp"),
    )
)


def produce(
    records: DataFrame,
    product: Product,
    topic: SnapshotTable,
    quarantine_table: SnapshotTable,
) -> None:
    """Publish each record that conforms to the product's contract, normalized and keyed by customer.

    All other records go to ``quarantine_table`` with their ``violations``. Messages keep the source record number
    and arrival time.
    """
    validated = conform_records(records, product.contract)
    messages = to_messages(
        validated.filter(conforms()),
        product.contract,
        product.topic_in,
        "customer_id",
        LOG_ARRIVAL_COLUMNS,
    )
    replace_all((messages, topic), (validated.filter(~conforms()), quarantine_table))


def export_enriched(
    records: DataFrame, output_table: SnapshotTable, quarantine_table: SnapshotTable
) -> DataFrame:
    """Write enriched records to ``output_table`` as JSON text, and return the written ones with their ``payload``.

    A record with a null or a non-finite amount has no valid JSON form and goes to ``quarantine_table`` instead.
    """
    encodable = is_encodable(ENRICHED)
    encoded = records.filter(encodable).withColumn("payload", to_payload(ENRICHED))
    replace_all(
        (encoded.select("payload"), output_table),
        (records.filter(~encodable), quarantine_table),
    )
    return encoded


def summarize_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's latest record with order and cancellation counts and first and last order times."""
    per_order = (
        orders.filter("customer_id IS NOT NULL AND order_id IS NOT NULL")
        .groupBy("customer_id", "order_id")
        .agg(
            expr("bool_or(status = 'CANCELLED') AS cancelled"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
    )
    per_customer = per_order.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        count_if("cancelled").alias("cancelled_count"),
        F.min("first_at").alias("first_order_at"),
        F.max("last_at").alias("last_order_at"),
    )
    current_customers = latest_customers(customers, LOG_ARRIVAL_COLUMNS).select(
        *CUSTOMER.columns
    )
    return current_customers.join(per_customer, "customer_id", "left").fillna(
        0, ["order_count", "cancelled_count"]
    )


def publish_customer_summaries(
    customers: DataFrame, orders: DataFrame, topic: SnapshotTable
) -> None:
    """Publish one message per customer to the customer product's output topic."""
    summaries = summarize_customers(customers, orders)
    topic.replace(
        to_messages(summaries, CUSTOMER_SUMMARY, CUSTOMERS.topic_out, "customer_id")
    )

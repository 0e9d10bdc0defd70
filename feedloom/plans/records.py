"""Plans that decode, validate and encode individual records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.contracts import CUSTOMER, CUSTOMERS, ENRICHED, ORDER, ORDERS
from feedloom.jobs.publish import export_enriched
from feedloom.operators.conform import conform_messages, conform_records
from feedloom.operators.decode import decode
from feedloom.operators.validate import validate
from feedloom.sources.feeds import POSITION_COLUMNS, read_table
from feedloom.storage.scratch import new_scratch_folder
from feedloom.storage.tables import SnapshotTable

_VIOLATIONS_AS_TEXT = "array_join(violations, ',') AS violations"
_ENRICHED_WITH_TIMES_AS_TEXT = (
    "`order` struct<orderId string, customerId string, amount double, currency string, status string, "
    "createdAt string>, customerTier string, enrichedAt string"
)


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decode raw order messages into typed columns, with an error on each malformed row."""
    decoded = decode(read_table(spark, data_dir, "order_topic"), ORDER)
    return decoded.select(
        *POSITION_COLUMNS, *ORDER.columns, "error_code", "error_field"
    )


def decode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decode raw customer messages into typed columns, with an error on each malformed row."""
    decoded = decode(read_table(spark, data_dir, "customer_topic"), CUSTOMER)
    return decoded.select(
        *POSITION_COLUMNS, *CUSTOMER.columns, "error_code", "error_field"
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each typed order's first failing rule without modifying its values."""
    return validate(read_table(spark, data_dir, "order_log"), ORDERS.rules).drop(
        "arrived_at"
    )


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each typed customer record's first failing rule without modifying its values."""
    return validate(read_table(spark, data_dir, "customer_log"), CUSTOMERS.rules).drop(
        "arrived_at"
    )


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the order contract to raw messages: coerce types, list all violations and upper-case the currency."""
    conformed = conform_messages(read_table(spark, data_dir, "order_topic"), ORDER)
    return conformed.selectExpr(*POSITION_COLUMNS, *ORDER.columns, _VIOLATIONS_AS_TEXT)


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer contract to typed records: list all violations and lower-case the email's domain."""
    conformed = conform_records(read_table(spark, data_dir, "customer_log"), CUSTOMER)
    return conformed.selectExpr("record_no", *CUSTOMER.columns, _VIOLATIONS_AS_TEXT)


def conform_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the nested contract to stored enriched records, listing violations by path."""
    conformed = conform_records(read_table(spark, data_dir, "enriched_log"), ENRICHED)
    return conformed.selectExpr(
        "record_no", "order_rec.*", "customer_tier", "enriched_at", _VIOLATIONS_AS_TEXT
    )


def encode_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched records as JSON Lines in the output topic's format, and return each payload with its fields."""
    scratch_dir = new_scratch_folder(spark, "export")
    json_lines = SnapshotTable(scratch_dir / "lines", "text")
    unencodable = SnapshotTable(scratch_dir / "unencodable")
    encoded = export_enriched(
        read_table(spark, data_dir, "enriched_log"), json_lines, unencodable
    )
    parsed = encoded.selectExpr(
        "record_no",
        "payload",
        f"from_json(payload, '{_ENRICHED_WITH_TIMES_AS_TEXT}') AS json",
    )
    flattened = parsed.select(
        "record_no", "payload", "json.order.*", "json.customerTier", "json.enrichedAt"
    )
    value_columns = (
        *ORDER.columns[:-1],
        "created_at_text",
        "customer_tier",
        "enriched_at_text",
    )
    return flattened.toDF("record_no", "payload", *value_columns)

"""Schemas and readers for stored feeds. Every reader uses an explicit schema instead of schema inference.

A *topic* holds raw messages as delivered by the broker. A *log* holds typed but unvalidated records, where rows
with the same ``record_no`` are exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.contracts import CUSTOMER, ENRICHED, ORDER, Contract, Product

# The columns that uniquely identify a message, and the sort keys that define arrival order in topics and logs.
POSITION_COLUMNS = ("partition_no", "offset_no")
TOPIC_ARRIVAL_COLUMNS = ("arrived_at", *POSITION_COLUMNS)
LOG_ARRIVAL_COLUMNS = ("arrived_at", "record_no")

ARRIVAL_SCHEMA = "arrived_at timestamp, partition_no bigint, offset_no bigint"
MESSAGE_SCHEMA = "partition_no bigint, offset_no bigint, topic string, msg_key string, payload string, arrived_at timestamp"


def _log_schema(contract: Contract) -> str:
    return f"record_no bigint, {contract.schema}, arrived_at timestamp"


SCHEMAS = {
    "order_topic": MESSAGE_SCHEMA,
    "customer_topic": MESSAGE_SCHEMA,
    "enriched_topic": MESSAGE_SCHEMA,
    "order_log": _log_schema(ORDER),
    "customer_log": _log_schema(CUSTOMER),
    "enriched_log": _log_schema(ENRICHED),
    "product_registry": (
        "product string, owner_team string, topic_in string, topic_out string, p99_limit_ms bigint, "
        "freshness_limit_ms bigint, live_revision bigint"
    ),
    "contract_fields": (
        "product string, revision bigint, field_no bigint, field_name string, field_type string, greater_than double, "
        "exact_length bigint, allowed array<string>, upper_case boolean"
    ),
}
INPUT_TOPICS = {"orders": "order_topic", "customers": "customer_topic"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with the schema declared for that name."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_input_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw messages of both products, keyed by product name: orders, then customers."""
    return {
        product: read_table(spark, data_dir, table)
        for product, table in INPUT_TOPICS.items()
    }


def read_log(spark: SparkSession, path: str, product: Product) -> DataFrame:
    """Read a product's typed records."""
    return spark.read.schema(_log_schema(product.contract)).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read stored raw messages."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_folder(
    spark: SparkSession, path: str, schema: StructType | str = MESSAGE_SCHEMA
) -> DataFrame:
    """Stream a directory's existing and new Parquet files. Defaults to the raw message schema to emulate a topic."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a stored table in place. Uses a glob because a plain streaming path cannot point to a single file."""
    return stream_folder(spark, f"{data_dir}/{name}[.]parquet", SCHEMAS[name])

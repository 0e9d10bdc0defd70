"""All-or-nothing data quality gate for each daily partition of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from feedloom.contracts import Product
from feedloom.functions.instants import utc_day
from feedloom.operators.joins import lookup_join_stored
from feedloom.operators.validate import filter_valid_records, decode_and_validate
from feedloom.sources.feeds import ARRIVAL_SCHEMA, TOPIC_ARRIVAL_COLUMNS
from feedloom.storage.files import Location
from feedloom.storage.scratch import materialize
from feedloom.storage.tables import DailyTable


def get_released_table(folder: Location, product: Product) -> DailyTable:
    return DailyTable(folder, f"{ARRIVAL_SCHEMA}, {product.contract.schema}")


def apply_daily_quality_gate(
    messages: DataFrame,
    product: Product,
    released_table: DailyTable,
    *,
    apply_rules: bool = True,
) -> DataFrame:
    """Write typed rows for the UTC days with no invalid messages, and return a pass/fail result for every day.

    The result for a failed day identifies its first invalid message. Nothing is written for that day, and any data
    previously released for it is preserved.
    """
    validated = decode_and_validate(messages, product, apply_rules=apply_rules).drop(
        "payload"
    )
    validated = materialize(validated.withColumn("arrival_day", utc_day("arrived_at")))
    error_details = when(
        col("error_code").isNotNull(), struct(*TOPIC_ARRIVAL_COLUMNS, "error_code")
    )
    daily_stats = materialize(
        validated.groupBy("arrival_day").agg(
            count("*").alias("message_count"), F.min(error_details).alias("first_bad")
        )
    )
    passed_days = daily_stats.filter("first_bad IS NULL").select("arrival_day")
    released_table.put_days(
        lookup_join_stored(
            filter_valid_records(validated), passed_days, ["arrival_day"], "left_semi"
        )
    )
    return daily_stats.selectExpr(
        "arrival_day",
        "message_count",
        "first_bad IS NULL AS passed",
        "first_bad.partition_no AS bad_partition_no",
        "first_bad.offset_no AS bad_offset_no",
        "first_bad.error_code",
    ).withColumn("error_prefix", when(~col("passed"), product.error_prefix))

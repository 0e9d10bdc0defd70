"""Data profiling: report the keys and value statistics observed in a feed, regardless of its contract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from feedloom.contracts import Contract
from feedloom.operators.decode import explode_members
from feedloom.operators.frames import create_local_df, union_all


def schema_drift_census(messages: DataFrame, contract: Contract) -> DataFrame:
    """List each top-level key and JSON type in well-formed payloads, when it was seen and whether it is declared."""
    return (
        explode_members(messages.select("arrived_at", "payload"))
        .filter("field_name IS NOT NULL")
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen_at"),
            F.max("arrived_at").alias("last_seen_at"),
        )
        .withColumn("is_declared", col("field_name").isin(contract.keys))
    )


def field_profile(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one profile row per string field: completeness, padding, exact cardinality, maximum length and mode.

    All fields share one scan and one shuffle of their distinct values. Ties for the mode go to the smallest value.
    """
    value_counts = (
        records.unpivot([], list(fields), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    all_fields = create_local_df(
        records.sparkSession,
        "field_name string, count bigint",
        [(name, 0) for name in fields],
    )
    statistics = {
        "row_count": "sum(count)",
        "null_count": "sum(if(value IS NULL, count, 0))",
        "empty_count": "sum(if(value = '', count, 0))",
        "padded_count": "sum(if(startswith(value, ' ') OR endswith(value, ' '), count, 0))",
        "distinct_count": "count(value)",
        "max_length": "max(length(value))",
        "top": "min(struct(-count AS rank, value)) FILTER (WHERE value IS NOT NULL)",
    }
    return (
        union_all([value_counts, all_fields])
        .groupBy("field_name")
        .agg(
            *(
                expr(f"{expression} AS {name}")
                for name, expression in statistics.items()
            )
        )
        .selectExpr(
            "* EXCEPT (top)", "top.value AS top_value", "-top.rank AS top_count"
        )
    )

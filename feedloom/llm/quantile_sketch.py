"""A mergeable quantile sketch stored as rows of logarithmic bucket counts (DDSketch; Masson et al., 2019).

Merging sums the counts, so the result does not depend on partitioning or merge order. Every estimate is within
``RELATIVE_ERROR`` of a true quantile. Each key takes about 115 rows per order of magnitude that its values span,
regardless of the number of values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column as rows of ``keys``, ``bucket`` and ``weight``. Nulls are skipped.

    Zeros have no logarithm and are counted in the null bucket.
    """
    bucket = (
        ceil(F.log(value_col) / log(_BUCKET_GROWTH_FACTOR)).cast("int").alias("bucket")
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket)
        .agg(count("*").alias("weight"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, to combine multiple loads or roll up finer groups."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's total ``weight`` and one quantile column for each named entry in ``probabilities``."""
    key_window = Window.partitionBy(*keys)
    cumulative = merge(sketches, keys).withColumns(
        {
            "reached": F.sum("weight").over(key_window.orderBy("bucket")),
            "total": F.sum("weight").over(key_window),
        }
    )
    value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        *(
            F.min(when(col("reached") >= q * col("total"), value)).alias(name)
            for name, q in probabilities.items()
        ),
    )

"""Compute exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module counts values first and
derives ranks from a running sum of the counts, which splits large groups across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from feedloom.operators.joins import lookup_join
from feedloom.operators.running import running_sum, with_running_aggregates
from feedloom.storage.scratch import materialize


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``frequency`` of each non-null value in ``value_col`` per group, and materialize the result."""
    return materialize(
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(count("*").alias("frequency"))
    )


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at rank ceil(p * n) per named quantile p and :func:`value_counts` group, including null keys."""
    # Wrap the keys in a struct for a null-safe join: null struct fields compare as equal.
    counts_df = counts_df.select(
        *keys, struct(*keys).alias("_group"), value_col, "frequency"
    )
    totals_df = counts_df.groupBy("_group").agg(F.sum("frequency").alias("_total"))
    ranked_df = lookup_join(
        with_running_aggregates(
            counts_df, keys, [value_col], {"_below": running_sum("frequency")}
        ),
        totals_df,
        ["_group"],
    )
    quantile_exprs = (
        expr(
            f"min({value_col}) FILTER (WHERE (coalesce(_below, 0) + frequency) * {p.denominator} >= _total * {p.numerator})"
        ).alias(name)
        for name, p in quantiles.items()
    )
    return ranked_df.groupBy(*keys).agg(*quantile_exprs)

"""Measure the lag between record creation and arrival against each product's SLA."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    session_window,
    spark_partition_id,
    split,
    struct,
)

from feedloom.functions.instants import micros_between, to_micros, utc_day, utc_hour
from feedloom.operators.frames import union_labelled
from feedloom.operators.joins import lookup_join_stored
from feedloom.operators.quantiles import exact_quantiles, value_counts
from feedloom.storage.scratch import materialize

_SKETCH_MERGE_GROUPS = 64

# Start and end timestamp columns for each stage of an enriched record's producer-to-consumer latency.
_LATENCY_STAGES = {
    "enrich": ("order_rec.created_at", "enriched_at"),
    "deliver": ("enriched_at", "arrived_at"),
    "total": ("order_rec.created_at", "arrived_at"),
}


def sla_report_daily(logs: Mapping[str, DataFrame], registry: DataFrame) -> DataFrame:
    """Report exact median, p99 and maximum lag, p99 SLA compliance and the stale record count per product and day."""
    keys = ["product", "arrival_day"]
    counts = value_counts(
        _compute_lags(logs).withColumn("arrival_day", utc_day("arrived_at")),
        keys,
        "lag_us",
    )
    quantiles = exact_quantiles(
        counts, keys, "lag_us", {"p50_us": Fraction(1, 2), "p99_us": Fraction(99, 100)}
    )
    totals = (
        lookup_join_stored(counts, registry, ["product"], "left")
        .groupBy(*keys, "p99_limit_ms")
        .agg(
            F.sum("frequency").alias("record_count"),
            F.max("lag_us").alias("max_us"),
            expr(
                "sum(frequency * CAST(lag_us >= freshness_limit_ms * 1000 AS int)) AS stale_count"
            ),
        )
    )
    return totals.join(quantiles, keys).selectExpr(
        *keys,
        "record_count",
        "p50_us",
        "p99_us",
        "max_us",
        "p99_us < p99_limit_ms * 1000 AS p99_met",
        "stale_count",
    )


def breach_episodes(
    logs: Mapping[str, DataFrame], p99_limit: timedelta = timedelta(milliseconds=200)
) -> DataFrame:
    """Find each product's runs of consecutive clock hours where over 1% of records lagged by ``p99_limit`` or more."""
    hourly_stats = (
        _compute_lags(logs)
        .groupBy("product", utc_hour("arrived_at").alias("hour"))
        .agg(
            count("*").alias("records"),
            count_if(col("lag_us") >= to_micros(p99_limit)).alias("slow"),
            F.max("lag_us").alias("lag_us"),
        )
    )
    return (
        hourly_stats.filter("slow * 100 > records")
        .groupBy("product", session_window("hour", "1 hour").alias("episode"))
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("slow").alias("slow_count"),
            F.max("lag_us").alias("max_lag_us"),
        )
        .selectExpr(
            "product",
            "episode.start AS started_at",
            "episode.end AS ended_at",
            "* EXCEPT (product, episode)",
        )
    )


def approx_lag_quantiles(
    enriched: DataFrame,
    per_mille: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate lag quantiles per stage in one pass and bounded memory, within a rank error of 2 / ``accuracy``.

    Per-task sketches are merged into a fixed number of groups, each of which emits ``accuracy`` evenly spaced
    quantiles. This bounds the size of the final merge regardless of input size.
    """
    probabilities = split(
        lit(" ".join(str(n / accuracy) for n in range(1, accuracy + 1))), " "
    ).cast("array<double>")
    summary_exprs = []
    for stage, (start_col, end_col) in _LATENCY_STAGES.items():
        lag = micros_between(start_col, end_col)
        points = percentile_approx(lag, probabilities, accuracy).alias("points")
        summary_exprs.append(
            struct(lit(stage).alias("leg"), count(lag).alias("row_count"), points)
        )
    groups = enriched.withColumn(
        "merge_group", spark_partition_id() % _SKETCH_MERGE_GROUPS
    ).groupBy("merge_group")
    stage_summaries = materialize(
        groups.agg(array(*summary_exprs).alias("legs")).select(inline("legs"))
    )

    points = stage_summaries.select(
        "leg", "row_count", explode("points").alias("lag_us")
    )
    weighted = points.groupBy("leg", "lag_us").agg(
        F.sum("row_count").alias("frequency")
    )
    estimates = exact_quantiles(
        weighted,
        ["leg"],
        "lag_us",
        {f"at_{rank}": Fraction(rank, 1000) for rank in per_mille},
    )
    lag_by_rank = map_from_arrays(
        lit(list(per_mille)), array(*(f"at_{rank}" for rank in per_mille))
    )
    return (
        estimates.join(
            stage_summaries.groupBy("leg").agg(F.sum("row_count").alias("row_count")),
            "leg",
        )
        .select("leg", "row_count", explode(lag_by_rank).alias("per_mille", "lag_us"))
        .select("leg", "per_mille", "row_count", "lag_us")
    )


def _compute_lags(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``lag_us`` for each distinct record with a non-null ``created_at``."""
    records = union_labelled(logs, "product").filter("created_at IS NOT NULL")
    lag = micros_between("created_at", "arrived_at").alias("lag_us")
    return records.select("product", "record_no", "arrived_at", lag).distinct()

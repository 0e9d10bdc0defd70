"""Check that operators that split hot keys match brute-force results and distribute rows across tasks."""

from __future__ import annotations

import random
from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from feedloom.operators.components import connected_components
from feedloom.operators.joins import asof_join, lookup_join
from feedloom.operators.quantiles import exact_quantiles, value_counts
from feedloom.operators.running import (
    MIN_CHUNK_ROWS_SETTING,
    running_last,
    running_max,
    running_sum,
    with_running_aggregates,
)
from feedloom.plans.catalog import PLANS, load_reference_sql
from feedloom.session import session_settings
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted


def skewed_key(rng: random.Random) -> str | None:
    return rng.choice(
        ["hot"] * 4 + [None, None, "", f"k{rng.randrange(40)}", f"k{rng.randrange(40)}"]
    )


@pytest.mark.parametrize("piece_rows", ["3", "100000"])
def test_running_aggregates_match_brute_force(spark, piece_rows):
    rng = random.Random(1)
    rows = [
        (skewed_key(rng), n, rng.choice([None] * 9 + [rng.randrange(-50, 50)]))
        for n in range(500)
    ]
    expected = []
    for key, step, _ in rows:
        preceding = [
            value
            for row_key, _, value in rows[:step]
            if row_key == key and value is not None
        ]
        expected.append(
            (step, preceding[-1], max(preceding), sum(preceding))
            if preceding
            else (step, None, None, None)
        )
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, step long, value long"
    )
    aggregates = {
        "last": running_last("value"),
        "max": running_max("value"),
        "sum": running_sum("value"),
    }
    with session_settings(spark, {MIN_CHUNK_ROWS_SETTING: piece_rows}):
        assert (
            collect_sorted(
                with_running_aggregates(df, ["key"], ["step"], aggregates),
                "step",
                *aggregates,
            )
            == expected
        )


def test_running_sum_counts_ties_split_across_chunks_once(spark, tiny_pieces):
    probe_df = spark.range(10, numPartitions=5).selectExpr(
        "'hot' AS key", "2 * id + 1 AS step", "NULL AS value"
    )
    tied_df = spark.range(200, numPartitions=7).selectExpr(
        "'hot' AS key", "2 * (id % 10) AS step", "1 AS value"
    )
    totals = with_running_aggregates(
        probe_df.union(tied_df), ["key"], ["step"], {"total": running_sum("value")}
    )
    assert collect_sorted(totals.filter("value IS NULL"), "total") == [
        (20 * n,) for n in range(1, 11)
    ]


@pytest.mark.parametrize(
    "name",
    ["enrich_checked_customers", "order_status_transitions", "topic_offset_audit"],
)
def test_plans_match_reference_sql_when_keys_are_split(
    spark, awkward_dir, tiny_pieces, name
):
    assert_matches_sql(
        PLANS[name](spark, str(awkward_dir)), awkward_dir, load_reference_sql(name)
    )


def test_asof_join_matches_brute_force(spark, tiny_pieces):
    rng = random.Random(2)
    facts = [(n, skewed_key(rng), rng.choice([None, *range(30)])) for n in range(300)]
    facts += facts[:1] * 50
    versions = [(skewed_key(rng), rng.randrange(3, 30), n) for n in range(150)] * 2

    def get_version_asof(key, time):
        candidates = [
            (t, n)
            for k, t, n in versions
            if None not in (key, time) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    joined = asof_join(
        spark.createDataFrame(facts, "id long, key string, time long"),
        {
            "version": spark.createDataFrame(
                versions, "key string, since long, number long"
            )
        },
        "key",
        "time",
        ["since", "number"],
    )
    assert collect_sorted(joined, "id", "version.number") == sorted(
        (n, get_version_asof(key, time)) for n, key, time in facts
    )


@pytest.mark.parametrize(
    "time", ["id", "7L"], ids=["spread over time", "identical rows"]
)
def test_asof_join_distributes_hot_key_across_tasks(spark, time):
    df = spark.range(120_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", f"{time} AS time"
    )
    settings = {
        MIN_CHUNK_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined = asof_join(df, {"version": df}, "key", "time", ["time"])
        partition_counts = (
            joined.groupBy(spark_partition_id()).agg(F.count("version")).collect()
        )
    assert sum(count for _, count in partition_counts) == 120_000
    assert max(count for _, count in partition_counts) < 120_000 / 5


def test_plan_stays_small_with_thousands_of_split_points(spark):
    df = spark.range(100_000).selectExpr("'hot' AS key", "id")
    with session_settings(
        spark, {MIN_CHUNK_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "2000"}
    ):
        running_counts = with_running_aggregates(
            df, ["key"], ["id"], {"before": running_sum(lit(1))}
        )
        mismatches = running_counts.filter("coalesce(before, 0) != id")
        assert (
            len(get_executed_plan(mismatches)) < 50_000 and mismatches.collect() == []
        )


def test_lookup_join_between_aggregations_uses_skew_join(spark):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    dimension = spark.range(60_000).groupBy(col("id").alias("key")).count()
    low_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_settings(spark, low_thresholds):
        assert "skew=true" in get_executed_plan(
            lookup_join(facts, dimension, ["key"]).distinct()
        )


def test_quantiles_are_exact(spark, tiny_pieces):
    rng = random.Random(3)
    rows = [
        (skewed_key(rng), rng.choice([None, 5, rng.randrange(-999, 999)]))
        for _ in range(900)
    ]
    probabilities = {
        "median": Fraction(1, 2),
        "p99": Fraction(99, 100),
        "p07": Fraction(7, 100),
    }
    expected = {}
    for key in {key for key, value in rows if value is not None}:
        values = sorted(
            value for row_key, value in rows if row_key == key and value is not None
        )
        expected[key] = [
            values[ceil(probability * len(values)) - 1]
            for probability in probabilities.values()
        ]
    counts = value_counts(
        spark.createDataFrame(rows, "key string, value long"), ["key"], "value"
    )
    assert {
        key: quantiles
        for key, *quantiles in collect_sorted(
            exact_quantiles(counts, ["key"], "value", probabilities)
        )
    } == expected


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = [(n, n + 1) for n in range(600)]
    star = [(1000, n) for n in range(1001, 1300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2002, 2002)]
    labels = connected_components(
        spark.createDataFrame(chain + star + cycle, "src long, dst long")
    )
    components = (
        labels.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted(components) == [
        (0, 600, 601),
        (1000, 1299, 300),
        (2000, 2002, 3),
    ]

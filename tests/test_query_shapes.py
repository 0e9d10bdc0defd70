"""Tests for the physical plan properties that determine how queries scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from feedloom.contracts import ORDERS
from feedloom.operators.joins import prefilter_by_keys
from feedloom.operators.validate import filter_valid_records, decode_and_validate
from feedloom.plans.catalog import PLANS
from feedloom.reports import service_levels
from feedloom.session import session_settings
from feedloom.sources.feeds import read_table
from feedloom.storage.scratch import materialize
from tests.feeds import at
from tests.support import get_executed_plan, collect_sorted


@pytest.fixture
def plan_of(spark, data_root):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_executed_plan(
            PLANS[name](spark, str(data_root / "sf0.001"))
        )


def test_filters_are_pushed_down_without_reparsing_json(spark, data_root):
    orders_df = decode_and_validate(
        read_table(spark, str(data_root / "sf0.001"), "order_topic"), ORDERS
    )
    recent_df = filter_valid_records(orders_df).filter(
        orders_df.arrived_at > at(days=9)
    )
    plan = get_executed_plan(recent_df.filter("amount > 5 AND status = 'PAID'"))
    assert plan.count("parseJson") == 1 and "GreaterThan(arrived_at" in plan


@pytest.mark.parametrize(
    "name", ["decode_orders", "validate_orders", "conform_orders", "conform_enriched"]
)
def test_record_validation_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_asof_join_shuffles_once_and_prunes_unused_columns(plan_of):
    plan = plan_of("enrich_asof")
    assert plan.count("Exchange") == 1 and "Join" not in plan and "email" not in plan


def test_product_revisions_share_one_json_parse(plan_of):
    plan = plan_of("contract_change_impact")
    assert (
        plan.count("parseJson") <= plan.count("FileScan")
        and "EqualTo(topic,orders.input)" in plan
    )


@pytest.mark.parametrize("name", ["top_customers_per_tier", "dead_letter_sample"])
def test_rank_limits_apply_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize("name", ["topic_offset_audit", "hot_customer_keys"])
def test_topic_audits_do_not_read_payloads(plan_of, name):
    assert "payload" not in plan_of(name)


def test_latest_customers_uses_one_scan_and_no_join(plan_of):
    plan = plan_of("latest_customers")
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_ingestion_writes_each_product_once(spark, data_root, monkeypatch):
    written_paths = []

    def make_spy(original_write):
        def spy_write(writer, path, *args, **options):
            written_paths.append(path)
            original_write(writer, path, *args, **options)

        return spy_write

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    PLANS["ingest_products_job"](spark, str(data_root / "sf0.001"))
    assert sorted(path.split("/")[-2] for path in written_paths) == [
        "customers",
        "orders",
    ]


def test_final_lag_sketch_merge_size_is_independent_of_partition_count(
    spark, data_root, monkeypatch
):
    summary_dfs = []

    def spy_materialize(df):
        summary_dfs.append(materialize(df))
        return summary_dfs[-1]

    monkeypatch.setattr(service_levels, "materialize", spy_materialize)
    monkeypatch.setattr(service_levels, "_SKETCH_MERGE_GROUPS", 2)
    enriched_df = read_table(spark, str(data_root / "sf0.001"), "enriched_log")
    for num_partitions in (4, 16):
        service_levels.approx_lag_quantiles(
            enriched_df.repartition(num_partitions), accuracy=100
        )
    assert [df.filter("size(points) = 100").count() for df in summary_dfs] == [
        2 * 3,
        2 * 3,
    ]


def test_large_batch_broadcasts_distinct_keys_only_against_much_larger_table(spark):
    facts_df = spark.range(100_000).selectExpr("id % 3 AS id")
    small_df = prefilter_by_keys(spark.range(5), facts_df, "id", 100_000)
    assert "Broadcast" not in get_executed_plan(small_df) and {(0,), (1,), (2,)} <= set(
        collect_sorted(small_df)
    )

    large_df = prefilter_by_keys(spark.range(1_000_000), facts_df, "id", 100_000)
    assert re.search(
        r"BroadcastExchange.*HashAggregate", get_executed_plan(large_df), re.DOTALL
    )
    assert collect_sorted(large_df) == [(0,), (1,), (2,)]
    assert collect_sorted(
        prefilter_by_keys(spark.range(5), spark.range(2), "id", 2)
    ) == [(0,), (1,)]

"""Tests for config-driven jobs and archive retention. Malformed payloads are synthetic."""

from __future__ import annotations

import json
import re
import shutil
from functools import partial

import duckdb
import pytest

from feedloom.cli import main
from feedloom.contracts.registry import load_product_definitions
from feedloom.jobs.archive import expire_archive, list_expired_folders, read_archive
from feedloom.jobs.revisions import ContractRevisionTable
from feedloom.operators.frames import create_local_df
from feedloom.plans.catalog import PLANS
from feedloom.sources.feeds import read_tables, stream_folder
from feedloom.sources.replay import replay_unordered
from feedloom.storage.tables import AppendTable
from feedloom.streaming import landing
from feedloom.streaming.lookups import Lookup, start_lookups
from feedloom.streaming.runner import StreamSettings, drain
from tests.feeds import at, customer_json, make_df, message, write_tables
from tests.streams import StagedInput
from tests.support import get_executed_plan, collect_sorted

PARCELS = [
    message(1, '{"kg":"2","depot":"osl"}'),
    message(2, '{"kg":"2","depot":"osl"}', at(days=9)),
    message(3, '{"kg":"2.0","depot":"OSL"}', at(days=20)),
    message(4, "{}", at(days=20)),
    message(5, "{", at(days=9, milliseconds=-1)),
]


@pytest.fixture
def parcel_dir(tmp_path) -> str:
    """A product whose second revision adds a field and changes a type, and another product on the same topic."""
    columns = ("product", "revision", "field_no", "field_name", "field_type")
    field_definitions = [
        ("depots", 1, 1, "depot", "string"),
        ("parcels", 1, 1, "kg", "number"),
        ("parcels", 2, 1, "depot", "code"),
        ("parcels", 2, 2, "kg", "string"),
    ]
    fields = [dict(zip(columns, row), upper_case=True) for row in field_definitions]
    registry = [
        {"product": name, "topic_in": "t", "live_revision": 1}
        for name in ("depots", "parcels")
    ]
    tables = {
        "product_registry": registry,
        "contract_fields": fields,
        "order_topic": PARCELS,
    }
    return str(write_tables(tmp_path / "data", tables))


def test_messages_are_validated_against_revision_active_at_arrival(spark, parcel_dir):
    assert collect_sorted(PLANS["contract_revision_rollout"](spark, parcel_dir)) == [
        ("depots", 1, "depot", "string", 3, 2, 3, 1),
        ("parcels", 1, "depot", "code", 1, 1, 0, 0),
        ("parcels", 1, "kg", "number", 1, 1, 1, 1),
        ("parcels", 1, "kg", "string", 1, 1, 0, 0),
        ("parcels", 2, "depot", "code", 2, 1, 2, 1),
        ("parcels", 2, "kg", "number", 2, 1, 0, 0),
        ("parcels", 2, "kg", "string", 2, 1, 2, 2),
    ]


def test_revision_adds_columns_only_when_it_takes_effect(spark, folder, parcel_dir):
    (product,) = load_product_definitions(
        *read_tables(spark, parcel_dir, "product_registry", "contract_fields"),
        ["parcels"],
    )
    table = ContractRevisionTable(product, folder / "table")
    messages_df = make_df(spark, "order_topic", PARCELS[:2]).selectExpr(
        "'parcels' AS feed", "*"
    )
    table.roll_out(messages_df.filter("offset_no = 1"), [])
    assert "depot" not in table.read().records().columns
    table.roll_out(messages_df, [at(days=9)])
    assert collect_sorted(table.read().records(), "revision", "kg", "depot", "kg_") == [
        (1, 2.0, None, None),
        (2, None, "OSL", "2"),
    ]


def test_newly_added_product_starts_from_earliest_offset(spark, parcel_dir):
    ingested_df = PLANS["ingest_products_stream"](spark, parcel_dir).filter(
        "offset_no IN (1, 4, 5)"
    )
    assert collect_sorted(
        ingested_df,
        "product",
        "offset_no",
        "bad_fields",
        "bad_names",
        "record_json",
        "run_no",
    ) == [
        ("depots", 1, 0, "", '{"depot":"OSL"}', 2),
        ("depots", 4, 1, "depot", None, 2),
        ("depots", 5, None, None, None, 2),
        ("parcels", 1, 0, "", '{"kg":2.0}', 1),
        ("parcels", 4, 1, "kg", None, 2),
        ("parcels", 5, None, None, None, 1),
    ]


def test_chained_lookups_report_first_missing_source_and_reject_unknown_names(
    spark, folder, tmp_path
):
    def run_lookups(*lookups) -> int:
        lookup_configs = [
            dict(zip(("source", "key", "attributes"), lookup)) for lookup in lookups
        ]
        (tmp_path / "chain.json").write_text(
            json.dumps({"stream": "scans", "lookups": lookup_configs})
        )
        command = f"look-up {tmp_path}/chain.json --data {tmp_path} --output {tmp_path}/out --until-idle --trigger"
        return main([*command.split(), "0 seconds"], spark)

    tables = {
        "scans": ("parcel int", [(1,), (1,), (2,), (3,), (4,), (None,)]),
        "parcels": ("id bigint, depot string", [(1, "OSL"), (2, "BGO"), (3, None)]),
        "depots": (
            "id string, city string",
            [("OSL", "Oslo"), ("BGO", None), (None, "Nowhere")],
        ),
    }
    for name, (schema, rows) in tables.items():
        create_local_df(spark, schema, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    invalid_lookups = [
        ("vans", "parcel", []),
        ("parcels", "parcel", ["kg"]),
        ("depots", "depot", ["city"]),
    ]
    assert [run_lookups(lookup) for lookup in invalid_lookups] == [2, 2, 2] and not (
        folder / "out"
    ).exists()

    assert (
        run_lookups(("parcels", "parcel", ["depot"]), ("depots", "depot", ["city"]))
        == 0
    )
    enriched_df, unmatched_df = (
        AppendTable(folder / "out" / name).read() for name in ("enriched", "unmatched")
    )
    assert collect_sorted(enriched_df, "record.parcel", "city") == [
        (1, "Oslo"),
        (1, "Oslo"),
        (2, None),
    ]
    assert collect_sorted(unmatched_df, "record.parcel", "missing_source") == [
        (None, "parcels"),
        (3, "depots"),
        (4, "parcels"),
    ]


def test_line_item_enrichment_matches_reference_joins(spark, data_root):
    data_dir = data_root / "sf0.001"
    columns = ("l_orderkey", "l_linenumber", "c_mktsegment", "n_name", "p_brand")
    expected = duckdb.sql(f"""
        SELECT {", ".join(columns)} FROM '{data_dir}/lineitem.parquet'
        JOIN '{data_dir}/orders.parquet' ON l_orderkey = o_orderkey
        JOIN '{data_dir}/customer.parquet' ON o_custkey = c_custkey
        JOIN '{data_dir}/nation.parquet' ON c_nationkey = n_nationkey
        JOIN '{data_dir}/part.parquet' ON l_partkey = p_partkey""")
    enriched_df = PLANS["enrich_declared_sources"](spark, str(data_dir)).filter(
        "missing_source IS NULL"
    )
    assert collect_sorted(enriched_df, *columns) == sorted(expected.fetchall())


def test_expiry_preserves_customer_state_after_expired_partitions_are_deleted(folder):
    payloads = [
        customer_json(tier="BRONZE"),
        customer_json(customerId=""),
        customer_json(),
        "{",
        customer_json(),
    ]
    customers = [message(n, payload, at(days=n)) for n, payload in enumerate(payloads)]
    orders = [message(n, None, at(days=3, hours=n)) for n in (5, 6)]
    stage = StagedInput(folder, customer_topic=customers, order_topic=orders)
    archive = folder / "archive"
    feeds = {"orders": stage["order_topic"], "customers": stage["customer_topic"]}
    stage.run(partial(landing.start_archive, feeds, archive, stage.settings))

    expire_archive(archive, at(days=2))
    assert collect_sorted(expire_archive(archive, at(days=3, hours=6))) == [
        ("customers", 3, 2),
        ("orders", 1, 1),
    ]
    assert len(list_expired_folders(archive)) == 4
    for path in list_expired_folders(archive):
        shutil.rmtree(path)
    assert collect_sorted(expire_archive(archive, at(days=2)), "removed_count") == [
        (0,),
        (0,),
    ]
    assert collect_sorted(read_archive(archive), "offset_no") == [
        (1,),
        (2,),
        (4,),
        (6,),
    ]


def test_lookups_join_once_per_chain_and_report_misses_in_declared_order(
    spark, folder, monkeypatch
):
    sources = {
        "parcels": create_local_df(
            spark, "id bigint, depot string", [(1, "OSL"), (2, "BGO"), (3, "TRD")]
        ),
        "vans": create_local_df(spark, "id int, key string", [(1, None)]),
        "depots": create_local_df(
            spark, "id string, city string", [("OSL", "Oslo"), ("BGO", "Bergen")]
        ),
        "cities": create_local_df(spark, "id string, zone int", [("Oslo", 7)]),
    }
    lookups = [
        Lookup("parcels", "parcel", ["depot"]),
        Lookup("vans", "van", ["key"]),
        Lookup("depots", "depot", ["city"]),
        Lookup("cities", "city", ["zone"]),
    ]
    scans_df = create_local_df(
        spark, "parcel int, van int", [(1, 1), (1, 1), (2, 1), (3, 1), (3, 2), (4, 2)]
    )
    scans_df.write.parquet((folder / "scans").path)
    plans, original_append = [], AppendTable.append

    def spy_append(table, df, batch_no):
        original_append(table, df, batch_no)
        plans.append(get_executed_plan(df))

    monkeypatch.setattr(AppendTable, "append", spy_append)
    enriched_table = AppendTable(folder / "enriched")
    unmatched_table = AppendTable(folder / "unmatched")
    stream_df = stream_folder(spark, (folder / "scans").path, scans_df.schema)
    settings = StreamSettings(folder, "0 seconds")
    drain(
        start_lookups(
            stream_df, lookups, sources, enriched_table, unmatched_table, settings
        )
    )
    matched_rows = collect_sorted(
        enriched_table.read(), "record.parcel", "depot", "key", "city", "zone"
    )
    assert matched_rows == [(1, "OSL", None, "Oslo", 7)] * 2
    unmatched_rows = collect_sorted(
        unmatched_table.read(), "record.*", "missing_source"
    )
    assert unmatched_rows == [
        (2, 1, "cities"),
        (3, 1, "depots"),
        (3, 2, "vans"),
        (4, 2, "parcels"),
    ]
    assert [len(set(re.findall(r"Join \[.*LeftOuter", plan))) for plan in plans] == [
        2,
        2,
    ]


@pytest.mark.parametrize(("size", "batches"), [(0, [0]), (90, [0, 1, 2])])
def test_unordered_replay_delivers_every_row_in_batches(spark, folder, size, batches):
    source_df = spark.range(size, numPartitions=1).selectExpr("id % 7 AS id")
    sink = AppendTable(folder / "copied")
    stream_df = replay_unordered(source_df, folder / "input")
    settings = StreamSettings(folder / "checkpoint", "0 seconds")
    drain(
        start_lookups(
            stream_df, [], {}, sink, AppendTable(folder / "unmatched"), settings
        )
    )
    assert (
        collect_sorted(sink.read(), "record.id") == collect_sorted(source_df)
        and sink.batches() == batches
    )

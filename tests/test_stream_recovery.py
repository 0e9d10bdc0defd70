"""Tests for clock rollback, late data, backlogs and checkpoint migration. Malformed payloads are synthetic."""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedloom.cli import main
from feedloom.contracts import ORDER, ORDERS
from feedloom.operators.enrich import flatten_enriched
from feedloom.operators.frames import union_all
from feedloom.operators.validate import ErrorPolicy
from feedloom.plans.catalog import load_reference_sql
from feedloom.session import session_settings
from feedloom.storage.tables import AppendTable
from feedloom.streaming import landing, windows
from feedloom.streaming.customer_state import customer_table
from feedloom.streaming.dedupe import start_dedupe
from feedloom.streaming.enrich_topics import EnrichmentSinks, start_enrichment
from feedloom.streaming.migration import UnfinishedBatchError, export_state
from feedloom.streaming.runner import StreamSettings
from feedloom.streaming.timeouts import start_unpaid_alerts
from tests.feeds import (
    at,
    make_edge_case_tables,
    customer_json,
    message,
    order,
    order_json,
    write_file,
)
from tests.streams import StagedInput
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted


@pytest.mark.parametrize(
    "job",
    [start_unpaid_alerts, lambda df, *args: start_dedupe(df, ORDER.columns, *args)],
)
def test_wall_clock_rollback_does_not_duplicate_rows(folder, job):
    rows = [
        order(1, order_id="o"),
        order(2, order_id="o"),
        order(9, arrived_at=at(days=2)),
    ]
    stage = StagedInput(folder, order_log=rows)
    start_query = partial(
        job, stage["order_log"], stage.table("output"), stage.settings
    )
    stage.run(start_query, 1)

    # Force the first batch to rerun with a batch timestamp far ahead of the next batch's.
    checkpoint_dir = Path(stage.settings.checkpoint.path, "query")
    (checkpoint_dir / "offsets/0").write_text(
        re.sub(
            '(?<="batchTimestampMs":)1', "2", (checkpoint_dir / "offsets/0").read_text()
        )
    )
    for name in ("offsets/.0.crc", "commits/0", "commits/.0.crc"):
        (checkpoint_dir / name).unlink()
    stage.run(start_query)
    assert collect_sorted(
        stage.table("output").read().filter("order_id = 'o'"), "record_no"
    ) == [(1,)]


def test_late_records_are_written_to_output_or_late_rows(folder):
    stage = StagedInput(
        folder, order_log=[order(n, arrived_at=at(hours=9)) for n in (1, 2)]
    )
    stage.pending += [
        ("order_log", order(3, arrived_at=at(hours=8.5))),
        ("order_log", order(4)),
    ]
    for until in (1, 1, None):
        stage.run(
            partial(
                start_dedupe,
                stage["order_log"],
                ORDER.columns,
                stage.table("kept"),
                stage.settings,
            ),
            until,
        )
    assert collect_sorted(stage.table("kept").read(), "record_no") == [(1,), (2,), (3,)]
    assert collect_sorted(stage.settings.late_rows.read(), "record_no") == [(4,)]


def test_message_for_closed_windows_is_written_to_late_rows(folder):
    stage = StagedInput(
        folder, order_topic=[message(n, "{", at(hours=9)) for n in (1, 2)]
    )
    stage.pending += [("order_topic", message(3, "{"))]
    rates_table = windows.reject_rate_table(folder / "rates")
    for until in (1, 1, None):
        stage.run(
            partial(
                windows.start_reject_alerts,
                stage["order_topic"],
                rates_table,
                stage.settings,
            ),
            until,
        )
    assert collect_sorted(stage.settings.late_rows.read(), "offset_no") == [(3,)]


def test_table_rejects_query_with_different_checkpoint(folder):
    stage = StagedInput(
        folder, order_topic=[message(n, order_json()) for n in range(4)]
    )
    start_query = partial(
        landing.start_quarantine,
        stage["order_topic"],
        ORDERS,
        stage.table("good"),
        stage.table("dead"),
    )
    stage.run(partial(start_query, stage.settings), 2)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        stage.run(partial(start_query, StreamSettings(folder / "new", "0 seconds")))


def test_state_holds_only_customers_and_job_resumes_from_export(folder):
    unknown_customer_payloads = [
        order_json(customerId=f"x-{n}", amount=n % 2) for n in range(1000)
    ]
    orders = [
        message(10 + n, payload)
        for n, payload in enumerate([*unknown_customer_payloads, order_json()])
    ]
    # The second message has a lower offset than messages that arrived before it.
    later_orders = [
        message(2000, order_json(), at(days=1)),
        message(5, order_json(), at(days=1)),
    ]
    stage = StagedInput(
        folder,
        customer_topic=[message(0, customer_json())],
        order_topic=orders + later_orders,
    )
    start_query = partial(
        start_enrichment,
        stage["order_topic"],
        stage["customer_topic"],
        on_error=ErrorPolicy.QUARANTINE,
    )
    old_sinks, new_sinks = (
        EnrichmentSinks(stage.table(f"enriched-{n}"), stage.table(f"dead-{n}"))
        for n in (1, 2)
    )
    stage.run(partial(start_query, old_sinks, stage.settings), at(days=1))
    assert customer_table(stage.settings).unmerged().count() == 1

    export = export_state(stage.settings, folder / "export")
    assert collect_sorted(export.positions(), "feed", "offset_no") == [
        ("customers", 0),
        ("orders", 1010),
    ]
    stage.run(
        partial(
            start_query,
            new_sinks,
            StreamSettings(folder / "moved", "0 seconds", 3),
            resume_from=export,
        )
    )
    assert (
        collect_sorted(old_sinks.enriched.read(), "offset_no") == [(1010,)]
        and new_sinks.dead_letters.read().count() == 0
    )
    assert collect_sorted(new_sinks.enriched.read(), "offset_no", "customerTier") == [
        (5, "GOLD"),
        (2000, "GOLD"),
    ]


def test_backlog_is_committed_incrementally_and_matches_backfill(
    spark, folder, tmp_path, awkward_dir, tiny_pieces
):
    tables = make_edge_case_tables()
    output_dir = folder / "out"
    for name in ("order_topic", "customer_topic"):
        write_file(tmp_path / name / "1.parquet", name, tables[name])
    path_args = f"--orders {tmp_path}/order_topic --customers {tmp_path}/customer_topic --output {output_dir.path}"
    command = f"enrich --mode stream --records {path_args} --on-error quarantine --until-idle --max-step-rows 250".split()
    command += ["--trigger", "0 seconds"]
    enriched_table = AppendTable(output_dir / "enriched")

    assert main(
        [*command, "--max-steps", "1"], spark
    ) == 0 and enriched_table.batches() == [0]
    with pytest.raises(UnfinishedBatchError):
        export_state(StreamSettings(output_dir / "checkpoint"), folder / "export")
    new_message = message(7, order_json(customerId="c-0"), at(days=99))
    write_file(tmp_path / "order_topic/2.parquet", "order_topic", [new_message])
    assert main(command, spark) == 0 and collect_sorted(
        enriched_table.read().filter("batch_no = 3"), "offset_no"
    ) == [(7,)]

    backfill_sql = f"SELECT * EXCLUDE (arrival_day) FROM ({load_reference_sql('enrich_backfill_job')})"
    assert_matches_sql(
        flatten_enriched(enriched_table.read().filter("batch_no < 3")),
        awkward_dir,
        backfill_sql,
    )
    output_df = union_all(
        AppendTable(output_dir / name).read()
        for name in ("enriched", "unmatched", "dead_letters")
    )
    assert max(collect_sorted(output_df.groupBy("batch_no").count(), "count")) <= (250,)


def test_late_message_detection_uses_broadcast_join(spark, folder, monkeypatch):
    plans = []
    stage = StagedInput(
        folder, order_topic=[message(n, "{", at(hours=n)) for n in range(4)]
    )
    monkeypatch.setattr(
        type(stage.settings.late_rows),
        "append",
        lambda _, df, __: plans.append(get_executed_plan(df)),
    )
    rates_table = windows.reject_rate_table(folder / "rates")
    # Simulate a large batch, where Spark's size estimate rules out an automatic broadcast join.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        stage.run(
            partial(
                windows.start_reject_alerts,
                stage["order_topic"],
                rates_table,
                stage.settings,
            )
        )
    assert (
        len(plans) == 1
        and "BroadcastHashJoin" in plans[0]
        and "SortMergeJoin" not in plans[0]
    )

"""End-to-end tests for the CLI. Invalid payloads are synthetic test data."""

from __future__ import annotations

import pytest

from feedloom.cli import main
from feedloom.jobs.backfill import BackfillOutput
from feedloom.storage.tables import AppendTable, SnapshotTable
from tests.feeds import (
    at,
    customer,
    customer_json,
    enriched,
    message,
    order,
    order_json,
    write_file,
)
from tests.support import collect_sorted


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the exit code and captured output."""

    def run_command(command: str) -> tuple[int, str]:
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        exit_code = main(
            [*args, "--trigger", "0 seconds"] if "--until-idle" in args else args, spark
        )
        return exit_code, "".join(capsys.readouterr())

    write_file(
        tmp_path / "customers/1.parquet",
        "customer_topic",
        [message(0, customer_json())],
    )
    orders = [message(1, order_json()), message(2, order_json(amount="3"))]
    write_file(tmp_path / "orders/1.parquet", "order_topic", orders)
    return run_command


def test_enrich_defaults_to_bounded_mode_and_fails_on_invalid_message(run, folder):
    exit_code, output = run(
        "enrich --orders @orders --customers @customers --output @out"
    )
    assert (
        exit_code == 1
        and "Invalid order: wrong_type: amount" in output
        and not (folder / "out").exists()
    )
    assert (
        run(
            "enrich --orders @orders --customers @customers --output @out --on-error quarantine"
        )[0]
        == 0
    )
    assert collect_sorted(
        SnapshotTable(folder / "out/enriched").read(), "offset_no"
    ) == [(1,)]


def test_json_lines_are_enriched_with_latest_customer_and_printed(run, tmp_path):
    (tmp_path / "orders.jsonl").write_text(order_json())
    (tmp_path / "customers.jsonl").write_text(
        f"{customer_json()}\n{customer_json(tier='SILVER')}\n"
    )
    exit_code, output = run(
        "enrich --text --orders @orders.jsonl --customers @customers.jsonl --output @out --show 5"
    )
    assert exit_code == 0 and "o-1" in output and "SILVER" in output


def test_stream_resumes_from_checkpoint_and_output_can_be_compacted(
    run, folder, tmp_path
):
    stream_command = "enrich --mode stream --records --orders @orders --customers @customers --output @out --until-idle"
    assert run(f"{stream_command} --on-error quarantine")[0] == 0
    write_file(
        tmp_path / "orders/2.parquet",
        "order_topic",
        [message(3, order_json(), at(days=1))],
    )
    assert run(stream_command)[0] == 0
    assert run("compact --source @out/enriched --output @compact")[0] == 0
    assert collect_sorted(
        SnapshotTable(folder / "compact").read(), "offset_no", "day(arrival_day)"
    ) == [(1, 1), (3, 2)]


def test_backfills_from_archive_and_replays_dead_letters(run, folder):
    assert (
        run(
            "archive --orders @orders --customers @customers --output @kept --until-idle"
        )[0]
        == 0
    )
    feed_args = (
        "--orders @kept/archive/feed=orders --customers @kept/archive/feed=customers"
    )
    assert (
        run(
            f"backfill {feed_args} --output @out --first-day 2025-04-01 --last-day 2025-04-01"
        )[0]
        == 0
    )
    assert run(f"rescue {feed_args} --output @out")[0] == 0
    enriched_df = BackfillOutput(folder / "out").enriched.read()
    assert collect_sorted(enriched_df, "offset_no", "`order`.amount") == [
        (1, 12.5),
        (2, 3.0),
    ]


def test_produce_merge_gate_and_consume_commands_write_outputs(run, folder, tmp_path):
    write_file(tmp_path / "log/1.parquet", "customer_log", [customer(1, "c", "GOLD")])
    assert (
        "mira@shop.example"
        in run("produce customers --records @log --output @produced --show 1")[1]
    )
    assert (
        "is_current" in run("merge-customers --load @log --output @merged --show 1")[1]
    )
    assert (
        "Invalid order: "
        in run("gate --orders @orders --customers @customers --output @gated --show 2")[
            1
        ]
    )
    assert run("consume --messages @orders --output @consumed --until-idle")[0] == 0
    assert AppendTable(folder / "consumed/quarantine").read().count() == 2


def test_products_and_plans_are_selected_by_name(run, folder, data_root):
    data_dir = data_root / "sf0.001"
    assert run(f"ingest customers --data {data_dir} --output @products")[0] == 0
    assert (folder / "products").children() == ["customers"]
    assert (
        "orderCount"
        in run(f"publish-customers --data {data_dir} --output @summaries --show 1")[1]
    )
    assert "version_count" in run(f"plan latest_customers --data {data_dir}")[1]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        ("enrich-buffered", "wait_us"),
        ("quarantine", "error_stage"),
        ("dedupe", "o-2"),
        ("revenue", "amount_sum"),
    ],
)
def test_follow_command_runs_streaming_jobs_on_file_sources(run, tmp_path, job, column):
    rows = {
        "customer_log": customer(1, "c-1", "GOLD"),
        "order_log": order(2),
        "order_topic": message(0, "{"),
        "enriched_log": enriched(order(3, status="PAID")),
    }
    for table, row in rows.items():
        write_file(tmp_path / f"data/{table}.parquet/1.parquet", table, [row])
    exit_code, output = run(
        f"follow {job} --data @data --output @out --until-idle --show 1"
    )
    assert exit_code == 0 and column in output


@pytest.mark.parametrize(
    ("kind", "column"), [("cancellations", "cancel_score"), ("segments", "segment_no")]
)
def test_score_command_loads_previously_trained_model(run, data_root, kind, column):
    common_args = f"{kind} --data {data_root / 'sf0.001'} --model @model"
    assert run(f"train {common_args} --cutoff 2025-03-01 --output @trained")[0] == 0
    assert column in run(f"score {common_args}")[1]


def test_invalid_arguments_report_usage_error(run, data_root):
    assert run(f"ingest parcels --data {data_root / 'sf0.001'} --output @out")[0] == 2
    assert run("enrich --orders @orders --output @out") == (
        2,
        "--customers is required here\n",
    )
    assert run("enrich --kafka --output @out")[0] == 2

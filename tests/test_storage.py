from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from feedloom.operators.latest import latest_by
from feedloom.storage.files import Location
from feedloom.storage.scratch import (
    materialize,
    materialize_all,
    materialize_result,
    new_scratch_folder,
    scratch_scope,
)
from feedloom.storage.tables import (
    AppendTable,
    ConcurrentWriteError,
    DailyTable,
    SnapshotTable,
    UpsertTable,
    publishing,
)
from tests.support import collect_sorted


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "if(id < 90, id, raise_error('lost')) AS id"
    )


def test_snapshot_replace_is_atomic(spark, folder):
    table = SnapshotTable(folder)
    assert not table.exists()
    table.replace(spark.range(3))
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(make_failing_df(spark))
    assert collect_sorted(table.read()) == [(0,), (1,)]
    assert table.superseded() == [f"{folder.path}/version=1"]


def test_batch_append_is_idempotent_and_atomic(spark, folder):
    table = AppendTable(folder)
    table.append(spark.range(1), 0)
    with pytest.raises(SparkRuntimeException):
        table.append(make_failing_df(spark), 1)
    for _ in range(2):
        table.append(spark.range(5, 6), 1)
    assert collect_sorted(spark.read.parquet(folder.path), "id", "batch_no") == [
        (0, 0),
        (5, 1),
    ]
    with pytest.raises(ConcurrentWriteError, match="another checkpoint"):
        table.append(spark.range(1), 0)


def test_second_concurrent_writer_to_commit_fails(spark, folder):
    with pytest.raises(ConcurrentWriteError), publishing(
        folder / "version=1"
    ) as staging_dir:
        spark.range(9).write.parquet(staging_dir.path)
        SnapshotTable(folder).replace(spark.range(1))
    assert collect_sorted(SnapshotTable(folder).read()) == [(0,)]


def test_daily_partitions_are_overwritten_cleared_and_appended_independently(
    spark, folder
):
    def make_daily_df(label, *days):
        return spark.createDataFrame(
            [(label, date(2025, 4, day)) for day in days],
            "label string, arrival_day date",
        )

    def read_rows():
        return collect_sorted(table.read(), "day(arrival_day)", "label")

    table = DailyTable(folder, "label string")
    assert read_rows() == []
    table.replace_days(make_daily_df("first", 1, 2, 3, 4))
    table.add(make_daily_df("added", 1, 2))
    table.replace_days(make_daily_df("redone", 2), date(2025, 4, 2), date(2025, 4, 3))
    table.put_days(make_daily_df("put", 4, 5))
    assert read_rows() == [
        (1, "added"),
        (1, "first"),
        (2, "redone"),
        (4, "put"),
        (5, "put"),
    ]
    assert len(table.superseded()) == 4
    table.replace_days(make_daily_df("none"))
    assert read_rows() == []


def test_upserts_bound_part_count_and_keep_latest_row_per_key(spark, folder):
    table = UpsertTable(folder, lambda df: latest_by(df, ["id"], ["load"]))
    latest_load_by_key = {}
    for version, load in enumerate([3, 0, 5, 1, 5, 4, 2], start=1):
        table.upsert(spark.range(load, load + 3).selectExpr("id", f"{load} AS load"))
        latest_load_by_key |= {
            key: max(load, latest_load_by_key.get(key, 0))
            for key in range(load, load + 3)
        }
        assert collect_sorted(table.read()) == sorted(latest_load_by_key.items())
        assert (
            table.version() == version
            and len(folder.children()) - len(table.superseded())
            <= 1 + version.bit_length()
        )
    with pytest.raises(SparkRuntimeException):
        table.upsert(make_failing_df(spark).selectExpr("id", "9 AS load"))
    assert collect_sorted(table.read()) == sorted(latest_load_by_key.items())


def test_small_upserts_delete_superseded_parts_without_rewriting_large_table(
    spark, folder
):
    table = UpsertTable(folder, lambda df: latest_by(df, ["id"], ["load"]))
    table.upsert(spark.range(50_000).selectExpr("id", "0 AS load"))
    initial_size = table.size_in_bytes()
    for load in range(1, 21):
        table.upsert(
            spark.range(load, load + 2, numPartitions=1).selectExpr(
                "id", f"{load} AS load"
            )
        )
        assert (
            table.current().size_in_bytes() < initial_size / 50
            and len(folder.children()) <= 7
        )
    assert collect_sorted(table.read(), "count(*)", "sum(load)") == [(50_000, 230)]


@pytest.mark.parametrize(
    "label", ["..", "../up", "/root", "_hidden", ".hidden", "", "a*b"]
)
def test_untrusted_label_maps_to_visible_subdirectory(folder, label):
    folder.child(label).make_folder()
    assert (
        folder.children() == [child.name for child in Path(folder.path).iterdir()] != []
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(mock_spark, "stage")


def test_scratch_scope_deletes_only_tables_written_inside_it(spark):
    files = {}

    def track_files(**dfs):
        files.update(
            {name: Location(spark, df.inputFiles()[0]) for name, df in dfs.items()}
        )

    def get_existing_tables():
        return {name for name, file in files.items() if file.exists()}

    def compute():
        left_df, right_df = materialize_all(outside_df, spark.range(1, 2))
        track_files(left=left_df, right=right_df)
        return left_df.union(right_df)

    outside_df = materialize(spark.range(1))
    with scratch_scope():
        result_df = materialize_result(compute)
        track_files(outside=outside_df, result=result_df)
        assert collect_sorted(result_df) == [(0,), (1,)] and get_existing_tables() == {
            "outside",
            "result",
        }
    assert get_existing_tables() == {"outside"}

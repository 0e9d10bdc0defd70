"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedloom.parallel import run_in_parallel
from feedloom.storage.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """A new, unused path below the shared folder that the cluster names in ``spark.checkpoint.dir``.

    All such paths lie in one folder that this run creates for itself and that is removed when the run ends.
    """
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _run_folders:
        _run_folders[shared_folder] = (
            Location(spark, shared_folder).make_temporary_folder("feedloom").path
        )
    return Location(spark, _run_folders[shared_folder]) / f"{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage like a checkpoint. Parquet also provides size statistics, row counts from metadata and
    column pruning. The table is deleted when the enclosing :func:`scratch_scope` exits, or at the end of the run if
    there is no scope.
    """
    return _write_scratch_table(rows, _scope.get())


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(*(partial(materialize, df) for df in dfs))


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    outer_scope = _scope.get()
    with scratch_scope():
        return _write_scratch_table(compute(), outer_scope)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in a ``with`` block or decorated function when it exits."""
    tables: list[Location] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.remove()


def _write_scratch_table(rows: DataFrame, scope: list[Location] | None) -> DataFrame:
    table = new_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(table.path)
    if scope is not None:
        scope.append(table)
    return rows.sparkSession.read.schema(rows.schema).parquet(table.path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
    return sc.getCheckpointDir()

"""Run a streaming query that routes multiple input streams to multiple sinks under one checkpoint."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import count
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedloom.functions.instants import to_interval_string
from feedloom.operators.frames import union_all
from feedloom.operators.validate import InvalidRecordError
from feedloom.parallel import run_in_parallel
from feedloom.session import SHUFFLE_PARTITIONS, session_settings
from feedloom.storage.files import Location
from feedloom.storage.tables import AppendTable, Sink
from feedloom.streaming.steps import BatchSplitter

# Spark's default state store keeps all state on the executor heap; RocksDB keeps it on local disk.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = Lock()

Outputs = Iterator[tuple[DataFrame, Sink]]


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and state settings for a streaming job.

    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partition count.

    Windowed jobs expect input ordered by ``arrived_at``. A row later than the watermark delay, ``disorder``, may miss
    its window. It is then written to the ``late_rows`` table, in ``late_folder`` or by default under the checkpoint.

    With ``max_step_rows``, the enrichment and landing jobs split their backlog, in arrival order, into steps of at
    most that many rows and commit each separately. Enable it only on the first run or after a clean shutdown. A run
    stops after ``max_steps`` steps, and the next run resumes from there.
    """

    checkpoint: Location
    trigger_interval: str = "5 seconds"
    state_partitions: int | None = None
    disorder: timedelta = timedelta(hours=1)
    late_folder: Location | None = None
    max_step_rows: int | None = None
    max_steps: int | None = None

    @property
    def late_rows(self) -> AppendTable:
        return AppendTable(self.late_folder or self.checkpoint / "late_rows")

    def without_steps(self) -> StreamSettings:
        """Return these settings, raising if steps are enabled. Stateful aggregations need whole micro-batches."""
        if self.max_step_rows is not None:
            raise ValueError(
                "this job cannot work in steps; limit the rows per trigger at its source instead"
            )
        return self

    def with_watermark(self, stream: DataFrame) -> DataFrame:
        return stream.withWatermark("arrived_at", to_interval_string(self.disorder))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        checkpoint = (self.checkpoint / "query").path
        return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
            processingTime=self.trigger_interval
        )


@dataclass(frozen=True)
class MicroBatch:
    """A cached micro-batch of all input streams, indexed by stream name: ``batch["orders"]``.

    ``clock_micros`` is the batch's event time: its maximum ``arrived_at``, or 0 if there is none.
    """

    number: int
    counts: Mapping[str, int]
    clock_micros: int
    rows: DataFrame
    at_end: ExitStack

    def __getitem__(self, stream: str) -> DataFrame:
        return self.rows.filter(f"{stream} IS NOT NULL").select(f"{stream}.*")

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    def cache(self, df: DataFrame) -> None:
        """Persist a DataFrame shared by several outputs until the batch ends.

        Partitions lost to an executor failure are recomputed.
        """
        self.at_end.callback(df.persist().unpersist)


class _RunEnded(Exception):
    """Raised when a run reaches ``max_steps``. The micro-batch stays uncommitted so the next run can resume it."""


def start(
    inputs: Mapping[str, DataFrame],
    route: Callable[[MicroBatch], Outputs],
    settings: StreamSettings,
) -> StreamingQuery:
    """For each micro-batch, append every DataFrame that ``route`` yields to its sink.

    The batch is computed once and cached, and its outputs are written in parallel. If any write fails, the batch is
    reprocessed. An aggregated stream contributes only the groups updated in the batch. Empty batches are skipped,
    except for the first, which initializes the outputs. If steps are enabled, ``route`` receives each step as a
    batch, with arrival time ties broken by the order of ``inputs``.
    """
    combined_df = union_all(
        stream.selectExpr(f"struct(*) AS {name}") for name, stream in inputs.items()
    )
    spark = combined_df.sparkSession
    with _START_LOCK:
        output_settings = _output_settings(spark)

    def coalesce_inputs(column: str, default: str = "0") -> Column:
        field_paths = [
            f"{name}.{column}"
            for name, stream in inputs.items()
            if column in stream.columns
        ]
        return coalesce(*field_paths, expr(default))

    arrived_at = coalesce_inputs("arrived_at", default="CAST(NULL AS timestamp)")
    input_no = coalesce(
        *(when(col(name).isNotNull(), index) for index, name in enumerate(inputs))
    )
    arrival_order = [
        arrived_at,
        input_no,
        *map(coalesce_inputs, ("record_no", "partition_no", "offset_no")),
    ]
    splitter = BatchSplitter(
        settings.checkpoint / "steps", arrival_order, settings.max_step_rows
    )
    step_counter = count()
    use_steps = settings.max_step_rows is not None or splitter.folder.exists()

    def write_outputs(df: DataFrame, batch_no: int) -> None:
        with ExitStack() as stack:
            stack.callback(df.persist().unpersist)
            max_arrival_micros, *row_counts = df.select(
                F.max(unix_micros(arrived_at)), *map(F.count, inputs)
            ).first()
            if batch_no == 0 or any(row_counts):
                batch = MicroBatch(
                    batch_no,
                    dict(zip(inputs, row_counts)),
                    max_arrival_micros or 0,
                    df,
                    stack,
                )
                run_in_parallel(
                    *(
                        partial(sink.append, output_df, batch_no)
                        for output_df, sink in route(batch)
                    )
                )

    def process_batch(df: DataFrame, batch_no: int) -> None:
        with session_settings(df.sparkSession, output_settings):
            for step in (
                splitter.open_steps(df, batch_no) if use_steps else [(df, batch_no)]
            ):
                if next(step_counter) == settings.max_steps:
                    raise _RunEnded
                write_outputs(*step)

    # A query copies the session config at startup, so the overrides only need to be set while it starts.
    with _START_LOCK, session_settings(spark, _state_settings(spark, settings)):
        return (
            settings.writer(combined_df)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def drain(query: StreamingQuery) -> StreamingQuery:
    """Process all available input, then stop the query. It can be restarted from its checkpoint."""
    with _stop_on_exit(query):
        query.processAllAvailable()
    return query


def follow(query: StreamingQuery) -> None:
    """Block until a query is stopped or fails."""
    with _stop_on_exit(query):
        query.awaitTermination()


def _state_settings(spark: SparkSession, settings: StreamSettings) -> dict[str, str]:
    overrides = {
        name: value
        for name, value in STATE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    if settings.state_partitions is not None:
        overrides[SHUFFLE_PARTITIONS] = str(settings.state_partitions)
    return overrides


def _output_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for writing batch outputs.

    A stateful query disables adaptive execution and pins the shuffle partitions. Its outputs need neither restriction.
    """
    session_conf = {
        name: spark.conf.get(name)
        for name in ("spark.sql.adaptive.enabled", SHUFFLE_PARTITIONS)
    }
    return session_conf | {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }


@contextmanager
def _stop_on_exit(query: StreamingQuery) -> Iterator[None]:
    try:
        yield
    except StreamingQueryException as exc:
        # An error raised in foreachBatch reaches the caller only as text inside Spark's own exception.
        invalid_record_match = re.search(
            rf"{InvalidRecordError.__name__}: (.*)", str(exc)
        )
        if invalid_record_match is not None:
            raise InvalidRecordError(invalid_record_match[1]) from exc
        if f"{__name__}.{_RunEnded.__name__}" not in str(exc):
            raise
    finally:
        query.stop()

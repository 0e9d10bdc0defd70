"""Process a micro-batch of any size in bounded steps.

Spark can rate-limit each source per trigger, but the sources then advance independently and orders can be processed
before their customer records. Instead, a batch reads all available input, is sorted by arrival once on disk, and is
committed in steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from feedloom.operators.running import running_sum, with_running_aggregates
from feedloom.storage.files import Location
from feedloom.storage.scratch import new_scratch_folder
from feedloom.storage.tables import list_part_numbers, publishing


class BatchSplitter:
    """Splits batches into steps of at most ``max_rows``, ordered by ``arrival`` and numbered across batches."""

    def __init__(
        self, folder: Location, arrival: Sequence[Column], max_rows: int | None
    ):
        if max_rows is not None and max_rows < 1:
            raise ValueError("a step must hold at least one row")
        self.folder = folder
        self._arrival = {
            f"_arrival_{index}": column for index, column in enumerate(arrival)
        }
        self._max_rows = max_rows
        self._last_cut: Location | None = None

    def open_steps(
        self, df: DataFrame, batch_no: int
    ) -> Iterator[tuple[DataFrame, int]]:
        """Yield each pending step's DataFrame and number. A step is marked done when the caller requests the next.

        A batch replayed after a restart reuses its existing splits without rereading its sources.
        """
        batch_folder = self.folder / f"batch_no={batch_no}"
        if not batch_folder.exists():
            self._write(df, batch_folder, self._first_step(batch_no))
            if self._last_cut is not None:
                self._last_cut.remove()
            self._last_cut = batch_folder
        for step_no in list_part_numbers(batch_folder, "step"):
            step_folder = batch_folder / f"step={step_no}"
            if not (step_folder / "_DONE").exists():
                yield df.sparkSession.read.schema(df.schema).parquet(
                    step_folder.path
                ), step_no
                (step_folder / "_DONE").make_folder()

    def _first_step(self, batch_no: int) -> int:
        previous_batches = list_part_numbers(self.folder, "batch_no")
        return (
            list_part_numbers(self.folder / f"batch_no={previous_batches[-1]}", "step")[
                -1
            ]
            + 1
            if previous_batches
            else batch_no
        )

    def _write(self, df: DataFrame, batch_folder: Location, first_step: int) -> None:
        scratch_folder = new_scratch_folder(self.folder.spark, "backlog")
        df.write.parquet(scratch_folder.path)
        steps_df = (
            df.sparkSession.read.schema(df.schema)
            .parquet(scratch_folder.path)
            .withColumn("step", lit(first_step))
        )
        if (
            self._max_rows is not None
            and (row_count := steps_df.count()) > self._max_rows
        ):
            rank_aggregate = {"_rank": running_sum(lit(1))}
            ranked_df = with_running_aggregates(
                steps_df.withColumns(self._arrival),
                ["step"],
                list(self._arrival),
                rank_aggregate,
                row_count,
            )
            steps_df = ranked_df.selectExpr(
                *df.columns, f"step + coalesce(_rank, 0) DIV {self._max_rows} AS step"
            )
        with publishing(batch_folder) as staging:
            steps_df.write.partitionBy("step").parquet(staging.path)
            (staging / f"step={first_step}").make_folder()
        scratch_folder.remove()

"""Union DataFrames by column name and create small DataFrames from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs_by_label: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames like :func:`union_all`, prepending ``label_col`` with the label of each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def create_local_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame. Using Arrow embeds the rows in the plan, so no Python worker is started."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)

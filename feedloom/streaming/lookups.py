"""Declarative stream enrichment: teams configure lookup tables and attributes instead of writing joins."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.joins import (
    SMALL_TABLE_ROWS,
    lookup_join_stored,
    prefilter_by_keys,
)
from feedloom.storage.files import Location
from feedloom.storage.scratch import materialize
from feedloom.storage.tables import Sink
from feedloom.streaming.runner import MicroBatch, Outputs, StreamSettings, start

_OUTPUT_COLUMNS = ("record", "enriched_at", "missing_source", "batch_no")


class DeclarationError(ValueError):
    """Raised when a lookup declaration references an unknown table or column, or duplicates a column name."""


@dataclass(frozen=True)
class Lookup:
    """A lookup that selects ``attributes`` from the unique row of ``source`` whose first column equals ``key``.

    The join key is a stream column or an attribute of an earlier lookup. Null keys never match.
    """

    source: str
    key: str
    attributes: Sequence[str]


@dataclass(frozen=True)
class LookupChain:
    """The name of a streaming input table and the ordered lookups to apply to it."""

    stream: str
    lookups: Sequence[Lookup]

    @classmethod
    def from_json(cls, text: str) -> LookupChain:
        """Parse ``{"stream": ..., "lookups": [{"source": ..., "key": ..., "attributes": [...]}, ...]}``."""
        config = json.loads(text)
        return cls(config["stream"], [Lookup(**lookup) for lookup in config["lookups"]])

    def open_tables(self, folder: Location) -> dict[str, DataFrame]:
        """Read the input table and every lookup source from ``<name>.parquet`` under ``folder``."""
        paths = {
            name: folder / f"{name}.parquet"
            for name in (self.stream, *(lookup.source for lookup in self.lookups))
        }
        if missing_tables := [
            name for name, path in paths.items() if not path.exists()
        ]:
            raise DeclarationError(f"unknown tables {missing_tables}")
        return {
            name: folder.spark.read.parquet(path.path) for name, path in paths.items()
        }


def start_lookups(
    records: DataFrame,
    lookups: Sequence[Lookup],
    sources: Mapping[str, DataFrame],
    enriched_sink: Sink,
    unmatched_sink: Sink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append each input row to ``enriched_sink`` as a ``record`` struct, with all attributes and ``enriched_at``.

    If a lookup has no match, the record goes to ``unmatched_sink`` with the first such source as ``missing_source``.
    The declaration is validated before anything is written. Dependent sources are pre-joined once at query startup,
    so each batch needs one join per lookup keyed on a stream column, regardless of the depth of the dependency chain.
    """
    _validate_lookups(records.columns, lookups, sources)
    root_lookups = [
        _MaterializedLookup.store(
            lookup.key, _join_dependent_lookups(index, lookups, sources)
        )
        for index, lookup in enumerate(lookups)
        if lookup.key in records.columns
    ]
    # Join the narrowest tables first, since each join's columns pass through all subsequent joins.
    root_lookups.sort(key=lambda root_lookup: len(root_lookup.table.columns))
    missing_source_exprs = (
        when(col(f"found_{index}").isNull(), lookup.source)
        for index, lookup in enumerate(lookups)
    )
    missing_source = coalesce(*missing_source_exprs, lit(None).cast("string"))
    attribute_columns = [
        col(alias).alias(name) for name, alias in _attribute_aliases(lookups).items()
    ]

    def route(batch: MicroBatch) -> Outputs:
        df = batch["records"].selectExpr("struct(*) AS record")
        for root_lookup in root_lookups:
            df = root_lookup.attach(df, batch)
        df = df.withColumn("missing_source", missing_source)
        batch.cache(df)
        enriched_at = current_timestamp().alias("enriched_at")
        yield df.filter("missing_source IS NULL").select(
            "record", *attribute_columns, enriched_at
        ), enriched_sink
        yield df.filter("missing_source IS NOT NULL").select(
            "record", "missing_source"
        ), unmatched_sink

    return start({"records": records}, route, settings)


@dataclass(frozen=True)
class _MaterializedLookup:
    """A materialized lookup ``table`` of ``size`` rows, including dependent lookups, for the stream column ``key``."""

    key: str
    table: DataFrame
    size: int

    @classmethod
    def store(cls, key: str, df: DataFrame) -> _MaterializedLookup:
        lookup_df = materialize(df)
        return cls(key, lookup_df, lookup_df.count())

    def attach(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Left-join the lookup table to ``df``, which contains the batch's records."""
        df, lookup_df = _align_join_keys(df, col("record")[self.key], self.table)
        batch_keys_df, _ = _align_join_keys(
            batch["records"], struct("*")[self.key], self.table
        )
        lookup_df = prefilter_by_keys(lookup_df, batch_keys_df, "key", batch.size)
        # Force a sort-merge join: Spark estimates from compressed size and would rebroadcast a large table every batch.
        if min(self.size, batch.size) > SMALL_TABLE_ROWS:
            lookup_df = lookup_df.hint("merge")
        return lookup_join_stored(df, lookup_df, ["key"], "left").drop("key")


def _join_dependent_lookups(
    index: int, lookups: Sequence[Lookup], sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Recursively join a lookup's source to its dependents, returning ``key``, ``found_<n>`` flags and attributes."""
    lookup = lookups[index]
    aliases = _attribute_aliases(lookups)
    row = struct("*")
    source_df = sources[lookup.source]
    attribute_columns = (row[name].alias(aliases[name]) for name in lookup.attributes)
    lookup_df = source_df.select(
        row[source_df.columns[0]].alias("own_key"),
        lit(True).alias(f"found_{index}"),
        *attribute_columns,
    )
    for dependent_index, dependent in enumerate(lookups):
        if dependent.key in lookup.attributes:
            join_inputs = _align_join_keys(
                lookup_df,
                col(aliases[dependent.key]),
                _join_dependent_lookups(dependent_index, lookups, sources),
            )
            lookup_df = lookup_join_stored(*join_inputs, ["key"], "left").drop("key")
    return lookup_df.withColumnRenamed("own_key", "key")


def _align_join_keys(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``join_key`` to ``df`` as ``key`` and cast the key on both sides to a common type."""
    df = df.withColumn("key", join_key)
    cast_key = col("key").cast(
        df.select("key").union(lookup_df.select("key")).schema["key"].dataType
    )
    return df.withColumn("key", cast_key), lookup_df.withColumn("key", cast_key)


def _attribute_aliases(lookups: Sequence[Lookup]) -> dict[str, str]:
    """Map each attribute to a temporary alias so user-declared names cannot collide with internal columns."""
    names = (name for lookup in lookups for name in lookup.attributes)
    return {name: f"value_{index}" for index, name in enumerate(names)}


def _validate_lookups(
    columns: Sequence[str], lookups: Sequence[Lookup], sources: Mapping[str, DataFrame]
) -> None:
    available_columns = list(columns)
    for lookup in lookups:
        if lookup.source not in sources:
            raise DeclarationError(f"unknown source {lookup.source!r}")
        if lookup.key not in available_columns:
            raise DeclarationError(
                f"the key {lookup.key!r} is neither in the stream nor an earlier attribute"
            )
        for name in lookup.attributes:
            if name not in sources[lookup.source].columns:
                raise DeclarationError(f"{lookup.source} has no column {name!r}")
            if name in (*available_columns, *_OUTPUT_COLUMNS):
                raise DeclarationError(f"the name {name!r} is taken")
            available_columns.append(name)

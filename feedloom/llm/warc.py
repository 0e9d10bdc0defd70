"""Read and write web archives as chunk tables, so large payloads never have to be held in memory in full.

A *chunk table* has one row per ``record_id`` and ``chunk_no`` (zero-based; an empty payload has one empty chunk), with
``is_last``, the record's WARC ``headers`` keyed by lowercase name, its ``http_head`` and the chunk's ``data``. Tables
read from files also have ``bytes_so_far`` and ``digest_so_far``, which cover the whole payload on the last chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    initcap,
    least,
    length,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    md5,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    sha2,
    split,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedloom.llm import warc_files
from feedloom.llm.expressions import sanitize_text, with_column_evaluated_once
from feedloom.llm.workers import as_list, prepare_workers, split_batch
from feedloom.operators.joins import lookup_join
from feedloom.session import shuffle_partitions
from feedloom.storage.files import Location
from feedloom.storage.scratch import materialize

CHUNK_BYTES = 1 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1024
_MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder and return its manifest.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the smallest id becomes a *response* and the others become *revisit* records without a payload. Pages
    without an id are always responses, and a missing URL becomes ``about:invalid``. Duplicate rows produce duplicate
    records.
    """
    chunks = build_page_chunks(
        pages, captured_at or datetime.now(UTC), min_revisit_bytes, chunk_bytes
    )
    return write_archives(chunks, folder, in_order=True)


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build the chunk table for :func:`archive_pages`. Each record's chunks are consecutive within one partition."""
    payloads = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )

    # Detect duplicates from digests alone. Join back by page so a heavily duplicated payload is not a hot key.
    digests = materialize(
        payloads.where(col("size") >= min_revisit_bytes).select("page_id", "digest")
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    revisits = lookup_join(
        digests, originals.where("original < last").drop("last"), ["digest"]
    ).where("page_id > original")
    records = lookup_join(payloads, revisits.distinct(), ["page_id", "digest"], "left")

    is_revisit = col("original").isNotNull()
    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    http_head = concat(lit(_HTTP_HEADER_PREFIX), col("size"), lit("\r\n\r\n")).cast(
        "binary"
    )
    headers = {
        "warc-type": when(is_revisit, "revisit").otherwise("response"),
        "warc-record-id": _build_record_id("page_id"),
        "warc-date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "warc-target-uri": coalesce(
            nullif(sanitize_text("url"), lit("")), lit("about:invalid")
        ),
        "warc-payload-digest": concat(lit("sha256:"), "digest"),
        "warc-profile": when(is_revisit, _REVISIT_PROFILE),
        "warc-refers-to": when(is_revisit, _build_record_id("original")),
        "warc-page-id": col("page_id").cast("string"),
        "content-type": lit("application/http; msgtype=response"),
        "content-length": (length(http_head) + stored_bytes.cast("long")).cast(
            "string"
        ),
    }
    header_map = map_from_arrays(lit(list(headers)), array(*headers.values()))
    last_chunk_no = greatest(lit(0), ceil(stored_bytes / chunk_bytes).cast("int") - 1)

    def slice_payload(chunk_no: Column) -> Column:
        return substring(
            "payload", chunk_no * chunk_bytes + 1, least(stored_bytes, lit(chunk_bytes))
        )

    chunks = with_column_evaluated_once(
        records, "headers", map_filter(header_map, lambda _, value: value.isNotNull())
    ).select(
        "headers",
        http_head.alias("http_head"),
        last_chunk_no.alias("last"),
        posexplode_outer(
            transform(sequence(lit(0), last_chunk_no), slice_payload)
        ).alias("chunk_no", "data"),
    )
    record_id_expr = "headers['warc-record-id'] AS record_id"
    return chunks.selectExpr(
        record_id_expr,
        "chunk_no",
        "chunk_no = last AS is_last",
        "headers",
        "http_head",
        "data",
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    in_order: bool = False,
    max_file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Stream a chunk table into gzipped WARC files and return their ``path``, ``n_records`` and ``n_bytes``.

    Unless ``in_order`` is set, chunks are first deduplicated and sorted by record id and chunk number. Spark commits
    the file list to ``folder/manifest`` once all files are written, and fails if it already exists. Only files in the
    manifest belong to the archive, since a failed task may leave orphan files. ``folder`` must be on a filesystem that
    Arrow can also access.
    """
    spark = chunks.sparkSession
    target_uri = Location(spark, folder).uri
    if not in_order:
        chunks = chunks.repartition("record_id").dropDuplicates(
            ["record_id", "chunk_no"]
        )
        chunks = chunks.sortWithinPartitions("record_id", "chunk_no")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in split_batch(batch)
            for row in zip(*map(as_list, part.columns))
        )
        for entry in warc_files.write_files(
            rows, target_uri, max_file_bytes, compression_level
        ):
            yield _batch([entry], _MANIFEST_SCHEMA)

    prepare_workers(spark)
    head = when(
        col("chunk_no") == 0, concat(_format_warc_header(col("headers")), "http_head")
    ).alias("head")
    output_chunks = chunks.select("record_id", "chunk_no", "is_last", head, "data")
    output_chunks.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest committed by :func:`write_archives`."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every WARC file in a folder, for archives without a manifest."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select(col("_metadata.file_path").alias("path"))


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the files listed in ``path`` into a chunk table, distributing them across the cluster.

    Declared payload digests are verified while reading. A digest mismatch or a truncated file fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in as_list(batch["path"])):
            for chunk in warc_files.read_file(path, chunk_bytes):
                rows.append((path, *chunk))
                buffered_bytes += (
                    len(chunk.data) + len(chunk.http_head) + _ROW_OVERHEAD_BYTES
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield _batch(rows, _CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield _batch(rows, _CHUNK_SCHEMA)

    prepare_workers(files.sparkSession)
    paths = files.select("path").dropna()
    n_partitions = max(1, min(paths.count(), shuffle_partitions(files.sparkSession)))
    return paths.repartitionByRange(n_partitions, "path").mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def index_pages(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record in a chunk table read from files.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the page id of a
    revisit's response), ``url`` and ``record_id``. Sizes and digests are computed from the bytes read. Revisits take
    theirs from the referenced response, or get nulls if that response is not in ``chunks``.
    """
    headers = col("headers")
    records = chunks.where(
        col("is_last") & headers["warc-type"].isin("response", "revisit")
    ).select(
        headers["warc-page-id"].try_cast("long").alias("page_id"),
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        "record_id",
        headers["warc-refers-to"].alias("response_id"),
    )
    records = materialize(records)
    responses = records.where("record_type = 'response'")
    payload_columns = ("payload_bytes", "payload_digest")
    response_lookup = responses.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_columns
    )
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    resolved_revisits = lookup_join(
        revisits,
        response_lookup.dropDuplicates(["response_id"]),
        ["response_id"],
        "left",
    )
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id", *payload_columns, "record_type", "refers_to", "url", "record_id"
    )


def _build_record_id(page_id_column: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(":", page_id_column, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_warc_header(headers: Column) -> Column:
    """Serialize the version line and headers, using canonical name casing and escaping line breaks in values."""

    def format_line(header: Column) -> Column:
        words = transform(
            split(header.key, "-"),
            lambda word: when(
                word.isin("warc", "id", "ip", "uri"), upper(word)
            ).otherwise(initcap(word)),
        )
        value = replace(
            replace(header.value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        )
        return concat(array_join(words, "-"), lit(": "), value, lit("\r\n"))

    lines = array_join(transform(map_entries(headers), format_line), "")
    return concat(lit("WARC/1.1\r\n"), lines, lit("\r\n")).cast("binary")


def _batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
        schema=schema,
    )

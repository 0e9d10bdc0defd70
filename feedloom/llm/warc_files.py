"""Stream WARC 1.1 files (ISO 28500) to and from chunk rows within a task, keeping one chunk in memory at a time."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from uuid import uuid4

from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24
_END_OF_RECORD = b"\r\n\r\n"


class Chunk(NamedTuple):
    """A slice of a record's payload. ``bytes_so_far`` and the running SHA-256 ``digest_so_far`` include this chunk."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    headers: dict[str, str]
    http_head: bytes
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def write_files(
    chunks: Iterable[tuple], folder: str, max_file_bytes: int, compression_level: int
) -> Iterator[tuple[str, int, int]]:
    """Write ``(record_id, chunk_no, is_last, head, data)`` rows and yield ``(path, n_records, n_bytes)`` per file.

    Each record is a separate gzip member. Every file gets a unique name and keeps the ``.open`` suffix until it is
    complete, so a retried or speculative task cannot corrupt another attempt's output.
    """
    filesystem, root = fs.FileSystem.from_uri(folder)
    chunks = iter(chunks)
    for first_file_chunk in chunks:
        filesystem.create_dir(root)
        name, n_records = f"{uuid4().hex}.warc.gz", 0
        with filesystem.open_output_stream(
            f"{root}/{name}.open", compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for first_record_chunk in chain([first_file_chunk], chunks):
                _write_record(file, first_record_chunk, chunks, compression_level)
                n_records += 1
                if file.tell() >= max_file_bytes:
                    break
            n_bytes = file.tell()
        filesystem.move(f"{root}/{name}.open", f"{root}/{name}")
        yield f"{folder}/{name}", n_records, n_bytes


def read_file(path: str, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in a plain or gzipped file. Raise on a corrupt record or digest mismatch."""
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    with filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as raw:
        file = io.BufferedReader(
            gzip.GzipFile(fileobj=raw, mode="rb") if path.endswith(".gz") else raw
        )
        while version_line := file.readline(_MAX_HEADER_BYTES):
            if version_line.startswith(b"WARC/"):
                yield from _read_record(file, chunk_bytes, path)
            elif version_line.strip():
                raise ValueError(
                    f"{path}: expected a record, found {version_line[:40]!r}"
                )


def _write_record(
    file: BinaryIO,
    first_chunk: tuple,
    next_chunks: Iterator[tuple],
    compression_level: int,
) -> None:
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    for expected_no, (record_id, chunk_no, is_last, head, data) in enumerate(
        chain([first_chunk], next_chunks)
    ):
        if (record_id, chunk_no) != (first_chunk[0], expected_no):
            break
        file.write(compressor.compress(data if chunk_no else head + data))
        if is_last:
            file.write(compressor.compress(_END_OF_RECORD) + compressor.flush())
            return
    raise ValueError(
        f"the chunks of record {first_chunk[0]} are incomplete or out of order"
    )


def _read_record(file: BinaryIO, chunk_bytes: int, path: str) -> Iterator[Chunk]:
    headers = _parse_headers(_read_header_block(file, _MAX_HEADER_BYTES))
    record_id = headers.get("warc-record-id")
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"{path}: record {record_id} has no length")
    remaining = int(headers["content-length"])
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_head = (
        _read_header_block(file, min(remaining, _MAX_HEADER_BYTES)) if is_http else b""
    )
    remaining -= len(http_head)

    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    hashers = {"sha256": hashlib.sha256()}
    # Revisit and segmented records do not contain the full payload, so their declared digest cannot be verified.
    is_partial = (
        headers.get("warc-type") == "revisit" or "warc-segment-number" in headers
    )
    hash_name = (
        None
        if is_partial or algorithm.lower() not in ("md5", "sha1", "sha256", "sha512")
        else algorithm.lower()
    )
    if hash_name:
        hashers[hash_name] = hashlib.new(hash_name)

    size = 0
    for chunk_no in count():
        data = file.read(min(remaining, chunk_bytes))
        if len(data) < min(remaining, chunk_bytes):
            raise ValueError(f"{path}: record {record_id} is cut off")
        for hasher in hashers.values():
            hasher.update(data)
        size = size + len(data)
        remaining = remaining - len(data)
        if (
            not remaining
            and hash_name
            and not _digest_matches(declared_digest, hashers[hash_name].digest())
        ):
            raise ValueError(
                f"{path}: the payload of record {record_id} does not match its digest"
            )
        yield Chunk(
            record_id,
            chunk_no,
            not remaining,
            headers,
            http_head,
            data,
            size,
            hashers["sha256"].hexdigest(),
        )
        if not remaining:
            return


def _read_header_block(file: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit and (line := file.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding lines and comma-joining repeated headers."""
    headers: dict[str, str] = {}
    for line in (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\n")
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t\r")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _digest_matches(declared: str, digest: bytes) -> bool:
    return declared.lower().rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )

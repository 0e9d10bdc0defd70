"""The pages and corrupt archives in this module are synthetic test data."""

from __future__ import annotations

import gzip
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest

from feedloom.llm import queries, warc, warc_files
from feedloom.llm.tables import SCHEMAS
from feedloom.operators.frames import create_local_df
from tests.support import collect_sorted


def test_payloads_round_trip_in_chunks_with_running_digests_and_duplicates_as_revisits(
    spark, tmp_path
):
    large_body = "🌿\r\n\r\nWARC/1.1\r\n" * 500
    bodies = [large_body, None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50, large_body]
    rows = [
        (n, None if n % 2 else f"https://a.example/{n}\r\nX: y", body)
        for n, body in enumerate(bodies)
    ]
    pages = create_local_df(
        spark, SCHEMAS["pages"], [*rows, rows[6], (None, "", "é" * 50)]
    ).selectExpr("*", "1 AS digest")
    chunks = warc.read_chunks(
        warc.archive_pages(pages, f"{tmp_path}/first", chunk_bytes=777),
        chunk_bytes=1000,
    )

    large_body_chunks = chunks.filter("headers['warc-page-id'] = '0'")
    assert collect_sorted(large_body_chunks, "chunk_no", "data", "digest_so_far") == [
        (
            n,
            large_body.encode()[1000 * n : 1000 * (n + 1)],
            sha256(large_body.encode()[: 1000 * (n + 1)]).hexdigest(),
        )
        for n in range(9)
    ]
    rewritten_chunks = warc.read_chunks(
        warc.write_archives(chunks.repartition(3), f"{tmp_path}/second")
    )
    payloads = {
        n: (body or "").encode() for n, body in [(None, bodies[5]), *enumerate(bodies)]
    }
    revisit_targets = {6: 5, 7: 0}
    for chunks_df, page_ids in (
        (chunks, (None, *range(7), 6, 7)),
        (rewritten_chunks, (None, *range(8))),
    ):
        assert collect_sorted(
            warc.index_pages(chunks_df),
            "page_id",
            "payload_bytes",
            "payload_digest",
            "refers_to",
        ) == [
            (
                n,
                len(payloads[n]),
                sha256(payloads[n]).hexdigest(),
                revisit_targets.get(n),
            )
            for n in page_ids
        ]
    files = list(Path(tmp_path, "second").glob("*.warc.gz"))
    assert warc.find_archives(spark, f"{tmp_path}/second").count() == len(files)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: re")
        for file in files
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    files = warc.archive_pages(
        create_local_df(spark, SCHEMAS["pages"]), f"{tmp_path}/none"
    )
    assert warc.index_pages(warc.read_chunks(files)).count() == 0


@pytest.mark.parametrize(
    ("payload", "error"), [(b"abd", "does not match"), (b"ab", "cut off")]
)
def test_corrupt_or_truncated_record_raises(tmp_path, payload, error):
    header = f"WARC/1.0\r\nContent-Length: 3\r\nWARC-Payload-Digest: sha256:{sha256(b'abc').hexdigest()}\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(header.encode() + payload)
    with pytest.raises(ValueError, match=error):
        list(warc_files.read_file(str(tmp_path / "a.warc"), 2))


def test_archived_pages_match_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_root / "sf0.01/pages.parquet")).create_view(
            "pages"
        )
        expected = sorted(connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall())
    assert (
        collect_sorted(queries.archived_pages(spark, str(data_root / "sf0.01")))
        == expected
    )

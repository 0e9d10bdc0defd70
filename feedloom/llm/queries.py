"""Queries that run each corpus operator with its production settings on a full table in a corpus folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size

from feedloom.llm import pii, secret_scan, unigram, warc
from feedloom.llm.expressions import (
    format_spans,
    sanitize_text,
    with_column_evaluated_once,
)
from feedloom.llm.language_id import identify_languages
from feedloom.llm.language_model import fit_text_model
from feedloom.llm.packing import pack_documents
from feedloom.llm.quality import assess_quality
from feedloom.llm.simhash import find_near_duplicate_groups
from feedloom.llm.tables import is_held_out, read_table, tokenizer_path
from feedloom.llm.toxicity import ToxicityModel, fit_toxicity, build_labelled_examples
from feedloom.storage.scratch import new_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER copies, page_id), NULL) AS refers_to
    FROM payloads
    WINDOW copies AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a model on ``docs`` and the labelled documents in ``data_dir``, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(
        docs, build_labelled_examples(read_table(spark, data_dir, "documents"), labels)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its predicted class, and whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(spark, docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's language and the supporting evidence, using a text model fitted on the documents."""
    model = fit_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts and a digest of the pattern-based findings, plus all spans."""
    findings = with_column_evaluated_once(
        read_table(spark, data_dir, "documents"),
        "found",
        secret_scan.find_secrets("text"),
    )
    return _summarize_findings(
        findings,
        F.filter("found", lambda span: span.kind != "entropy"),
        ("assign", "access", "hex"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token training sequences and return the position of each document piece."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(PACKING_TOKENIZER),
        with_ids=False,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules for its language and source."""
    assessed = assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "quality.*"
    )
    stats_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return assessed.select("doc_id", *stats_cols, "base_failed", "kept", failed_rules)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, with duplicates as revisit records, then read the files back and index them."""
    files = warc.archive_pages(
        read_table(spark, data_dir, "pages"), new_scratch_folder(spark, "warc").path
    )
    return warc.index_pages(warc.read_chunks(files)).drop("url", "record_id")


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a digest of the unobfuscated findings, plus all spans."""
    findings = with_column_evaluated_once(
        read_table(spark, data_dir, "documents"), "found", pii.find_pii("text")
    )
    return _summarize_findings(
        findings, F.filter("found", lambda span: ~span.disguised), pii.KINDS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, a digest of the decoded text, and whether it matches the input."""
    vocabulary = unigram.Vocabulary.read(tokenizer_path(PIECE_MODEL))
    tokenized = read_table(spark, data_dir, "documents").withColumn(
        "coded", unigram.round_trip("text", vocabulary)
    )
    return tokenized.select("doc_id", "text", "coded.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == sanitize_text("text")).alias("round_trip"),
    )


def _summarize_findings(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return findings.select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )

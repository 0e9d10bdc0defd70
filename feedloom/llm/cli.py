"""The corpus operators as commands that read one Parquet table and write another: ``python -m feedloom.llm --help``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import (
    fingerprints,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    toxicity,
    unigram,
    warc,
)
from feedloom.llm.anchors import MAX_DISTANCE
from feedloom.llm.language_id import identify_languages
from feedloom.llm.language_model import fit_text_model
from feedloom.session import build_session
from feedloom.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. It fails if its output exists, and frees its scratch tables when it ends."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session("feedloom-corpus")
    with scratch_scope():
        args.command(spark.read.parquet(args.input), args).write.parquet(args.output)
    return 0


def drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that score below a threshold of toxicity."""
    examples = (
        toxicity.build_labelled_examples(
            docs, docs.sparkSession.read.parquet(args.labels)
        )
        if args.labels
        else None
    )
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, examples), args.threshold
    )


def filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that are ordinary for their language and source."""
    return quality.filter_quality(docs)


def deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def redact_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Put a marker in place of every credential."""
    return secret_scan.redact_secrets(docs)


def redact_pii(docs: DataFrame, args: Namespace) -> DataFrame:
    """Put a marker in place of all personal data, disguised or not."""
    return pii.redact_pii(docs)


def fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Fingerprint each document, or each group of documents, whatever the order of its paragraphs."""
    if args.by:
        return fingerprints.aggregate_fingerprints(docs, *args.by)
    return docs.select("doc_id", fingerprints.fingerprint("text").alias("fingerprint"))


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Turn each document into SentencePiece ids."""
    return docs.select(
        "doc_id",
        unigram.encode("text", unigram.Vocabulary.read(args.model)).alias("ids"),
    )


def decode(encoded: DataFrame, args: Namespace) -> DataFrame:
    """Turn SentencePiece ids back into texts."""
    return encoded.select(
        "doc_id",
        unigram.decode("ids", unigram.Vocabulary.read(args.model)).alias("text"),
    )


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.assemble_sequences(
        packing.pack_documents(docs, args.tokenizer, args.max_tokens, args.end_id)
    )


def identify(pages: DataFrame, args: Namespace) -> DataFrame:
    """Name each page's language, from its text, its declaration and its address."""
    return identify_languages(
        pages, fit_text_model(pages.sparkSession.read.parquet(args.examples))
    )


def archive(pages: DataFrame, args: Namespace) -> DataFrame:
    """Write pages as WARC files, and output the index that reading them back gives."""
    return warc.index_pages(warc.read_chunks(warc.archive_pages(pages, args.folder)))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="feedloom.llm",
        description="Prepare text corpora for language-model training.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[DataFrame, Namespace], DataFrame]) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        options.add_argument("input", help="Parquet file or folder")
        options.add_argument("output", help="new folder for the result")
        return options

    options = add(drop_toxic)
    options.add_argument(
        "--labels", help="table of doc_id and toxic for some of the documents"
    )
    options.add_argument(
        "--threshold", type=float, default=0.5, help="default: %(default)s"
    )
    add(filter_quality)
    options = add(deduplicate)
    options.add_argument(
        "--shingle-words", type=int, default=3, help="default: %(default)s"
    )
    options.add_argument(
        "--max-distance",
        type=int,
        choices=range(MAX_DISTANCE + 1),
        default=2,
        help="in bits",
    )
    add(redact_secrets)
    add(redact_pii)
    add(fingerprint).add_argument(
        "--by", nargs="+", metavar="COLUMN", help="columns that define the groups"
    )
    for command in (encode, decode):
        add(command).add_argument(
            "--model", required=True, help="SentencePiece model with byte fallback"
        )
    options = add(pack)
    options.add_argument("--tokenizer", required=True, help="a tokenizer.json")
    options.add_argument(
        "--max-tokens", type=int, default=2048, help="default: %(default)s"
    )
    options.add_argument(
        "--end-id",
        type=int,
        default=0,
        help="the id that ends each document; default: %(default)s",
    )
    add(identify).add_argument(
        "--examples", required=True, help="documents with text and lang to learn from"
    )
    add(archive).add_argument(
        "--folder", required=True, help="new folder for the WARC files"
    )
    return parser

"""Test the corpus CLI by chaining each command's output into the next. The credential and address are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from feedloom.llm.cli import main
from feedloom.llm.queries import PACKING_TOKENIZER, PIECE_MODEL
from feedloom.llm.tables import SCHEMAS, tokenizer_path
from feedloom.operators.frames import create_local_df
from tests.llm.corpus import make_documents, prose
from tests.support import collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, source: str, *options: str):
        assert (
            main(
                [command, str(tmp_path / source), str(tmp_path / command), *options],
                spark,
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / command))

    return run_command


def test_cleaning_commands_chain_and_never_overwrite(spark, tmp_path, run):
    sensitive_text = f"{prose(2)} token=q7Zp0Lx9Vb2Nw5Rk ann [at] shop [dot] test"
    make_documents(spark, [prose(1), prose(1), sensitive_text, None]).write.parquet(
        str(tmp_path / "raw")
    )
    commands = [
        "raw",
        "drop-toxic",
        "filter-quality",
        "deduplicate",
        "redact-secrets",
        "redact-pii",
    ]
    for source, command in zip(commands, commands[1:]):
        cleaned = run(command, source)
    assert collect_sorted(cleaned, "doc_id", "text") == [
        (0, prose(1)),
        (2, f"{prose(2)} [SECRET] [PII]"),
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("redact-pii", "raw")


def test_documents_are_encoded_packed_and_fingerprinted(spark, tmp_path, run):
    make_documents(spark, ["a\nb", "b\na"]).write.parquet(str(tmp_path / "raw"))
    model_args = ("--model", tokenizer_path(PIECE_MODEL))
    run("encode", "raw", *model_args)
    assert collect_sorted(run("decode", "encode", *model_args)) == [
        (0, "a\nb"),
        (1, "b\na"),
    ]
    packed = run(
        "pack",
        "raw",
        "--tokenizer",
        tokenizer_path(PACKING_TOKENIZER),
        "--max-tokens",
        "6",
    )
    assert collect_sorted(packed, "size(ids)", "doc_ids", "offsets") == [
        (6, [0, 1], [0, 3])
    ]
    first, second = collect_sorted(run("fingerprint", "raw"), "fingerprint")
    assert first == second


def test_identifies_languages_and_archives_pages(spark, tmp_path, run):
    pages = [(n, "https://shop.test/", f"<p>{prose(5, lang='de')}</p>") for n in (1, 2)]
    create_local_df(spark, SCHEMAS["pages"], pages).write.parquet(
        str(tmp_path / "pages")
    )
    examples = make_documents(spark, [prose(1)]).union(
        make_documents(spark, [prose(2, lang="de")], lang="de")
    )
    examples.write.parquet(str(tmp_path / "examples"))
    assert (
        collect_sorted(
            run("identify", "pages", "--examples", str(tmp_path / "examples")), "lang"
        )
        == [("de",)] * 2
    )
    index = run("archive", "pages", "--folder", str(tmp_path / "files"))
    assert collect_sorted(index, "page_id", "record_type", "refers_to") == [
        (1, "response", None),
        (2, "revisit", 1),
    ]

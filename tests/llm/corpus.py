"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedloom.llm.tables import SCHEMAS
from feedloom.operators.frames import create_local_df

SYLLABLES = {
    "en": ("the", "ing", "and", "or", "wh", "ly", "est", "ou"),
    "de": ("sch", "ung", "keit", "ein", "ü", "ver", "tz", "ach"),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "\ufeffZoë 🌿\x00 ſ İ\xa0x",
    "a" * 30_000,
)


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 20]) for start in range(0, words, 20)
    )


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    lang: str | None = "en",
    source: str | None = "web",
    first: int = 0,
) -> DataFrame:
    """Create a DataFrame with one document per text and IDs starting at ``first``."""
    rows = [
        (n, text, lang, source, None if text is None else len(text))
        for n, text in enumerate(texts, first)
    ]
    return create_local_df(spark, SCHEMAS["documents"], rows)


def evaluate_on_texts(
    spark: SparkSession, texts: Iterable[str | None], expression
) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    results = (
        make_documents(spark, texts)
        .select("doc_id", expression.alias("value"))
        .toArrow()
        .sort_by("doc_id")
    )
    return results["value"].to_pylist()


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, nulls in every column, a duplicate row and operator column name clashes."""
    rows = [
        (None, prose(1), None, None, None),
        *[(50, prose(2), "en", None, 1)] * 2,
        (None,) * 5,
    ]
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, prose(3, 6000)]).union(
        create_local_df(spark, SCHEMAS["documents"], rows)
    )
    colliding_columns = (
        "score",
        "quality",
        "fingerprint",
        "spans",
        "new_text",
        "other_id",
        "length",
        "rank",
        "group",
        "ids",
    )
    return docs.withColumns({name: lit("mine") for name in colliding_columns})

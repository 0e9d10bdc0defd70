"""Mine lexicons from labelled examples, for languages and communities that the built-in lexicons do not cover."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from feedloom.llm.expressions import sanitize_text
from feedloom.llm.voters import Lexicon
from feedloom.operators.joins import lookup_join

_STEM_LENGTHS = (4, 5, 6, 7)
_WORD = r"(?<!\p{L})\p{L}{3,40}+(?!\p{L})"
_TERM_TOXIC_RATE = 0.95
_MIN_LOG_LIKELIHOOD_RATIO = 8.0
_CANDIDATES_PER_TEXT = 3


def mine_lexicons(examples: DataFrame, max_terms: int = 300) -> tuple[Lexicon, ...]:
    """Build lexicon voters from the words and prefixes that distinguish ``toxic`` (1) texts in a materialized table.

    Each term is scored by the log likelihood ratio of being specific to toxic texts versus following the background
    distribution. Each toxic text contributes only its top few terms, so duplicates of one text cannot dominate the
    lexicons with its rare words. Returns no voters if all examples have the same label.
    """
    words = array_distinct(
        regexp_extract_all(lower(sanitize_text("text")), lit(_WORD), 0)
    )
    occurrences = examples.select(
        xxhash64("text").alias("example"), "toxic", explode_outer(words).alias("word")
    )
    total_chars, toxic_chars = examples.select(
        F.sum(length("text")), F.sum(length("text") * col("toxic"))
    ).first()
    if not toxic_chars or toxic_chars >= _TERM_TOXIC_RATE * total_chars:
        return ()
    base_rate = toxic_chars / total_chars
    weight = when(col("toxic") == 1, log(_TERM_TOXIC_RATE / base_rate))
    weight = weight.otherwise(log((1 - _TERM_TOXIC_RATE) / (1 - base_rate)))

    word = col("word")
    stems = (
        when(length(word) >= n, concat(word.substr(1, n), lit("*")))
        for n in _STEM_LENGTHS
    )
    term = explode(array(word, *stems)).alias("term")
    # Sum fixed-point integers (thousandths) so the result does not depend on aggregation order.
    word_scores = occurrences.groupBy("word").agg(
        F.sum((1000 * weight).cast("long")).alias("evidence")
    )
    term_scores = (
        word_scores.select(term, "evidence")
        .dropna()
        .groupBy("term")
        .agg(F.sum("evidence").alias("evidence"))
    )
    significant_terms = term_scores.filter(
        col("evidence") >= 1000 * _MIN_LOG_LIKELIHOOD_RATIO
    )

    candidates = lookup_join(
        occurrences.filter("toxic = 1").select("example", "word", term),
        significant_terms,
        ["term"],
    )
    best_per_word = candidates.groupBy("example", "word").agg(
        F.max(struct("evidence", "term")).alias("best")
    )
    rank = dense_rank().over(Window.partitionBy("example").orderBy(desc("best")))
    top_terms = (
        best_per_word.withColumn("place", rank)
        .filter(col("place") <= _CANDIDATES_PER_TEXT)
        .groupBy("best.term")
        .agg(
            count("*").alias("nominations"), count_if(col("place") == 1).alias("firsts")
        )
        .filter("nominations > 1 OR firsts > 0")
        .orderBy(desc("firsts"), desc("nominations"), "term")
        .limit(max_terms)
        .collect()
    )
    terms = tuple(row.term for row in top_terms)
    return (
        Lexicon(
            "learnt_strongest", tuple(row.term for row in top_terms if row.firsts > 1)
        ),
        Lexicon("learnt_repeated", terms, min_hits=2),
        Lexicon("learnt_dense", terms, min_hits=2, min_rate=1.0),
    )

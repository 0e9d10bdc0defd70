"""Document quality rules with outlier thresholds learnt from the corpus for each language and source.

German words are longer than English ones and a programming forum is full of symbols, so no fixed cutoff suits both.
The first pass builds a quantile sketch of each ratio per language and source. The second joins the resulting quartiles
to the documents. Both use only the DataFrame API, and neither shuffles the text as long as Spark broadcasts the
quartile table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    get,
    greatest,
    json_array_length,
    least,
    lit,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from feedloom.llm import quantile_sketch
from feedloom.llm.expressions import (
    WORD,
    let,
    sanitize_text,
    unique_column_name,
    with_column_evaluated_once,
)
from feedloom.storage.scratch import materialize

_REPEAT_WINDOW = 5
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_STABLE_WORD_COUNT = 150


@dataclass(frozen=True)
class Rule:
    """An outlier check on the ratio of two counts: an upper bound per group, plus a lower bound if ``two_sided``.

    ``min_spread`` is a floor on the interquartile range (IQR). Without it, a group with little variance, such as one
    whose documents have no symbols or are near duplicates, would reject the slightest deviation.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def ratio(self, stats: Column) -> Column:
        return try_divide(stats[self.numerator], stats[self.denominator])


RULES = (
    Rule("word_length", "word_chars", "n_words", min_spread=0.4, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", min_spread=0.03),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.15),
    Rule("doubled_words", "n_doubled_words", "n_words", min_spread=0.03),
)


def compute_text_stats(text: Column | str, repeats: bool = True) -> Column:
    """Return a struct of counts over the full text, all 0 if it is null or empty. Words are split on ASCII whitespace.

    - ``n_words``: words.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: lines containing a word.
    - ``n_dup_lines``: those lines that duplicate an earlier one.
    - ``n_doubled_words``: words equal to the preceding word.
    - ``n_repeat_words`` (only if ``repeats``): words covered by a 5-gram that occurs more than once.
    """

    def build_stats(clean_text: Column, words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": F.length(clean_text)
            - F.length(regexp_replace(clean_text, "[#*$%&|<>]+", "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        if repeats:
            stats["n_repeat_words"] = _count_repeated_words(words)
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    def split_and_count(clean_text: Column) -> Column:
        all_words = regexp_extract_all(clean_text, lit(WORD), 0)
        all_lines = F.filter(split(clean_text, "\n"), lambda line: line.rlike(WORD))
        return let(
            all_words,
            lambda words: let(
                all_lines, lambda lines: build_stats(clean_text, words, lines)
            ),
        )

    return let(sanitize_text(text), split_and_count)


def sketch_corpus(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build quantile sketches of each rule's ratio, keyed by ``lang``, ``source`` and ``rule``.

    Sketches from separate loads can be merged by union. Exact duplicates count once, so a page stored a million times
    does not skew the distribution. Texts below the minimum word count are excluded.
    """
    with_stats = with_column_evaluated_once(
        docs.select("lang", "source", "text"),
        "counts",
        compute_text_stats("text", repeats=False),
    )
    eligible_docs = with_stats.filter(col("counts.n_words") >= _MIN_WORDS)
    ratios = eligible_docs.select(
        "lang",
        "source",
        xxhash64("text"),
        *(rule.ratio(col("counts")).alias(rule.name) for rule in rules),
    )
    by_rule = ratios.distinct().unpivot(
        ["lang", "source"], [rule.name for rule in rules], "rule", "ratio"
    )
    return quantile_sketch.build_sketch(by_rule, ["lang", "source", "rule"], "ratio")


def compute_quartile_ranges(sketches: DataFrame, min_documents: int = 50) -> DataFrame:
    """Return one row per ``group``, with a ``ranges`` map from rule name to lower and upper quartile.

    Sketches are rolled up to three levels: language and source, language, and the whole corpus. Groups with fewer than
    ``min_documents`` are dropped, except for the corpus itself. Null is treated as a regular language or source value.
    """
    all_levels = sketches.withColumn("group", explode(array(*_group_keys())))
    quartiles = quantile_sketch.estimate_quantiles(
        all_levels, ["group", "rule"], {"low": 0.25, "high": 0.75}
    )
    eligible_quartiles = quartiles.filter(
        (col("weight") >= min_documents) | (col("group") == _group_keys()[-1])
    )
    ranges = map_from_entries(collect_list(struct("rule", struct("low", "high"))))
    return eligible_quartiles.groupBy("group").agg(ranges.alias("ranges"))


def assess_quality(
    docs: DataFrame,
    ranges: DataFrame | None = None,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    output: str = "quality",
) -> DataFrame:
    """Add or replace the struct column ``output``, computed from each row's ``text``, ``lang`` and ``source``.

    The struct contains the fields of :func:`compute_text_stats` and:

    - ``base_failed``: there are fewer than 10 words, or over 20% of them are repeated. True for null and empty texts.
    - ``failed_rules``: the rules whose ratio is more than ``iqr_multiplier`` IQRs outside the quartiles of the most
      specific group available. Short texts get wider bounds because their ratios have higher sampling variance.
    - ``kept``: the base check and all rules passed.

    ``ranges`` is a materialized result of :func:`compute_quartile_ranges`; by default it is computed from all of
    ``docs``. Rows are evaluated independently, so duplicates are preserved and no id column is required.
    """
    if ranges is None:
        ranges = materialize(compute_quartile_ranges(sketch_corpus(docs, rules)))
    stats_col = unique_column_name(docs, f"{output}_counts")
    df = with_column_evaluated_once(docs, stats_col, compute_text_stats("text"))

    range_cols = []
    for level, group_key in enumerate(_group_keys()):
        key_col, range_col = (
            unique_column_name(df, f"{output}_{name}_{level}")
            for name in ("group", "ranges")
        )
        level_ranges = ranges.filter(
            json_array_length("group") == len(_group_keys()) - 1 - level
        )
        if level == len(_group_keys()) - 1:
            df = df.withColumn(range_col, level_ranges.select(first("ranges")).scalar())
        else:
            lookup = level_ranges.select(
                col("group").alias(key_col), col("ranges").alias(range_col)
            )
            df = df.join(lookup, group_key == col(key_col), "left").drop(key_col)
        range_cols.append(range_col)

    assessment = _evaluate_rules(
        col(stats_col), coalesce(*range_cols), rules, iqr_multiplier
    )
    return with_column_evaluated_once(df, output, assessment).drop(
        stats_col, *range_cols
    )


def filter_quality(docs: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged."""
    quality_col = unique_column_name(docs, "quality")
    return (
        assess_quality(docs, ranges, output=quality_col)
        .filter(col(quality_col).kept)
        .drop(quality_col)
    )


def _group_keys() -> list[Column]:
    """Return a row's group keys, from most to least specific."""
    lang, source = (col(name).cast("string") for name in ("lang", "source"))
    return [to_json(array(lang, source)), to_json(array(lang)), lit("[]")]


def _evaluate_rules(
    stats: Column, ranges: Column, rules: Sequence[Rule], iqr_multiplier: float
) -> Column:
    short_text_factor = sqrt(
        greatest(lit(1.0), try_divide(lit(_STABLE_WORD_COUNT), stats.n_words))
    )

    def name_if_failed(rule: Rule) -> Column:
        quartiles = try_element_at(ranges, lit(rule.name))
        ratio = rule.ratio(stats)
        margin = (
            iqr_multiplier
            * short_text_factor
            * greatest(quartiles.high - quartiles.low, lit(rule.min_spread))
        )
        too_low = lit(rule.two_sided) & (ratio < quartiles.low - margin)
        return when((ratio > quartiles.high + margin) | too_low, rule.name)

    base_failed = (stats.n_words < _MIN_WORDS) | (
        100 * stats.n_repeat_words > _MAX_REPEAT_PERCENT * stats.n_words
    )
    return let(
        array_compact(array(*map(name_if_failed, rules)).cast("array<string>")),
        lambda failed_rules: stats.withField("base_failed", base_failed)
        .withField("failed_rules", failed_rules)
        .withField("kept", ~base_failed & (size(failed_rules) == 0)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams: sort to make duplicates adjacent, then merge their spans."""
    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)

    def all_ngrams_distinct(word_hashes: Column) -> Column:
        ngram_hashes = transform(
            starts,
            lambda pos: xxhash64(
                *(word_hashes[pos + i] for i in range(_REPEAT_WINDOW))
            ),
        )
        return (
            size(array_distinct(ngram_hashes)) == size(word_hashes) - _REPEAT_WINDOW + 1
        )

    def build_ngram(pos: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, pos + 1, _REPEAT_WINDOW)).alias("words"),
            pos.alias("at"),
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_equal_neighbour(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, i - 1).words) | (
                ngram.words == get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, has_equal_neighbour)["at"])

    def count_covered_words(repeat_starts: Column) -> Column:
        span_lengths = transform(
            repeat_starts,
            lambda pos, i: least(get(repeat_starts, i + 1) - pos, lit(_REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(
            let(transform(words, lambda word: xxhash64(word)), all_ngrams_distinct), 0
        )
        .otherwise(
            let(
                let(sort_array(transform(starts, build_ngram)), find_repeat_starts),
                count_covered_words,
            )
        )
    )

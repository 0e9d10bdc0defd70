"""Identify the language of web pages by combining URL, markup and text signals with Bayes' rule:

    P(language | page)  ~  P(language | suffix, domain, host) * P(declared language | language) * P(text | language)

The reliability of declared languages and URLs is estimated from the crawl itself, by aggregating text-only predictions
per declared language and per host. Long text dominates the other signals; short or empty text falls back on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    transform,
    when,
    zip_with,
)

from feedloom.llm.expressions import let, sanitize_text, with_column_evaluated_once
from feedloom.llm.language_model import TextModel
from feedloom.operators.joins import lookup_join, lookup_join_stored
from feedloom.storage.scratch import materialize

UNDETERMINED = "und"

# Overlapping trigrams are far from independent, so their joint likelihood is tempered to avoid overconfidence.
_TEXT_WEIGHT = 0.2
_DECLARATION_ACCURACY_PRIOR = 0.8
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|aside|footer)(?=[\s>]).*?(?:</\1\s*+>|\z)|[a-z/!?][^<>]*+>)"
    r"|&#?\w{1,10};"
)
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?+\s*+([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*+=\s*+["']?+\s*+([a-z]{2,3})(?![a-z])""",
)
_HOST = r"^\s*+(?:[a-z][a-z0-9+.-]*+:(?=//))?(?://)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
# The last two labels, or three for generic second-level domains under a country code, such as co.uk.
_DOMAIN = r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"


def extract_visible_text(html: Column | str) -> Column:
    """Strip markup, scripts, comments, navigation and footers, which are often in a different language from the page."""
    return regexp_replace(sanitize_text(html), _BOILERPLATE_PATTERN, " ")


def extract_declared_language(html: Column | str) -> Column:
    """Return the lowercase primary language subtag from the root element or else a meta element; null if absent."""
    matches = (
        regexp_extract(sanitize_text(html), pattern, 1)
        for pattern in _DECLARATION_PATTERNS
    )
    return lower(
        coalesce(*(let(tag, lambda code: when(code != "", code)) for tag in matches))
    )


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict the language of each row of ``page_id``, ``url`` and ``html``, preserving duplicates.

    Returns ``page_id``; the most probable ``lang`` (ties broken alphabetically) and its ``probability``; and the
    signals ``text_lang``, ``declared_lang``, ``host`` and ``suffix``, each null if unavailable. A page with no
    signals gets the crawl's most common language. A model with no languages yields ``UNDETERMINED``.

    A host's prior is the language counts of its other pages plus ``smoothing`` pseudo-counts from its domain's prior.
    Domains are likewise smoothed towards their suffix, and suffixes towards the crawl. Each page is left out of its own
    host's counts. Pages are scanned once; only a few numbers per page are shuffled, with partial aggregation before
    each grouping shuffle.
    """
    languages = list(model.languages) or [UNDETERMINED]
    num_langs = len(languages)
    signals = materialize(_extract_language_signals(pages, model, num_langs))
    by_declaration = materialize(
        _sum_shares_by_key(signals, ["declared"], "by_text", "of_declared", num_langs)
    )
    totals = [
        total or 0.0
        for total in _sum_shares_by_key(
            by_declaration, [], "of_declared", "total", num_langs
        )
        .first()
        .total
    ]

    hosts = materialize(
        _sum_shares_by_key(
            signals.filter("host != ''"),
            ["suffix", "domain", "host"],
            "by_text",
            "of_host",
            num_langs,
        )
    )
    domains = materialize(
        _sum_shares_by_key(
            hosts, ["suffix", "domain"], "of_host", "of_domain", num_langs
        )
    )
    suffixes = _sum_shares_by_key(
        domains, ["suffix"], "of_domain", "of_suffix", num_langs
    )
    crawl_prior = _normalize(lit([total + 1.0 for total in totals]))
    suffix_prior = _leave_one_out_posterior(
        crawl_prior, "of_suffix", "of_domain", smoothing
    )
    domain_prior = _leave_one_out_posterior(
        suffix_prior, "of_domain", "of_host", smoothing
    )
    hosts = lookup_join_stored(
        lookup_join(hosts, suffixes, ["suffix"]), domains, ["suffix", "domain"]
    )
    hosts = hosts.select("host", "of_host", domain_prior.alias("domain_prior"))

    # Declared language codes have two or three letters, so their table is bounded and safe to broadcast.
    df = lookup_join(signals, hosts, ["host"], "left").join(
        broadcast(by_declaration), "declared", "left"
    )
    prior = coalesce(
        _leave_one_out_posterior(col("domain_prior"), "of_host", "by_text", smoothing),
        crawl_prior,
    )
    posterior = _multiply_elementwise(
        _multiply_elementwise(
            prior, _declaration_likelihood(languages, totals, smoothing)
        ),
        col("likelihood"),
    )
    df = with_column_evaluated_once(df, "posterior", _normalize(posterior))

    def get_top_language(probs_col: str) -> Column:
        return element_at(
            lit(languages), array_position(probs_col, array_max(probs_col)).cast("int")
        )

    return df.select(
        "page_id",
        get_top_language("posterior").alias("lang"),
        array_max("posterior").alias("probability"),
        when(array_max("by_text") > 0, get_top_language("by_text")).alias("text_lang"),
        col("declared").alias("declared_lang"),
        *(nullif(name, lit("")).alias(name) for name in ("host", "suffix")),
    )


def _extract_language_signals(
    pages: DataFrame, model: TextModel, num_langs: int
) -> DataFrame:
    """Extract URL parts, declared language, relative text ``likelihood`` and text-only probabilities (``by_text``)."""
    log_likelihoods = (
        model.log_likelihoods(extract_visible_text("html"))
        if model.languages
        else lit(None).cast("array<double>")
    )
    host = rtrim(regexp_extract(lower(sanitize_text("url")), _HOST, 1), lit("."))
    df = pages.select(
        "page_id",
        host.alias("host"),
        extract_declared_language("html").alias("declared"),
        log_likelihoods.alias("logs"),
    )
    tempered = let(
        array_max("logs"),
        lambda max_log: transform("logs", lambda x: exp(_TEXT_WEIGHT * (x - max_log))),
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(df, "logs", col("logs")), "tempered", tempered
    ).select(
        "page_id",
        "declared",
        "host",
        coalesce(nullif(regexp_extract("host", _DOMAIN, 1), lit("")), "host").alias(
            "domain"
        ),
        substring_index("host", ".", -1).alias("suffix"),
        coalesce("tempered", lit([1.0] * num_langs)).alias("likelihood"),
        coalesce(_normalize(col("tempered")), lit([0.0] * num_langs)).alias("by_text"),
    )


def _declaration_likelihood(
    languages: Sequence[str], totals: Sequence[float], smoothing: float
) -> Column:
    """Estimate P(declared language | language) from the other pages. A missing declaration is uninformative."""

    def estimate_likelihood(language: Column, i: Column) -> Column:
        page_prob = col("by_text")[i]
        prior = when(language == col("declared"), _DECLARATION_ACCURACY_PRIOR)
        prior = prior.otherwise((1 - _DECLARATION_ACCURACY_PRIOR) / len(languages))
        likelihood = (col("of_declared")[i] - page_prob + smoothing * prior) / (
            lit(list(totals))[i] - page_prob + smoothing
        )
        return coalesce(likelihood, lit(1.0))

    return transform(lit(list(languages)), estimate_likelihood)


def _leave_one_out_posterior(
    parent_prior: Column, counts_col: str, held_out_col: str, smoothing: float
) -> Column:
    """Return the Dirichlet posterior mean, given ``parent_prior`` and the counts ``counts_col`` minus ``held_out_col``."""
    remaining_counts = zip_with(
        counts_col,
        held_out_col,
        lambda total, held_out: greatest(total - held_out, lit(0.0)),
    )
    return _normalize(
        zip_with(
            remaining_counts,
            parent_prior,
            lambda count, prior: count + smoothing * prior,
        )
    )


def _sum_shares_by_key(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str, num_langs: int
) -> DataFrame:
    return df.groupBy(*keys).agg(
        array(*(F.sum(col(input_col)[i]) for i in range(num_langs))).alias(output_col)
    )


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _normalize(weights: Column) -> Column:
    def scale(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda a, b: a + b)
        return let(total, lambda divisor: transform(values, lambda x: x / divisor))

    return let(weights, scale)

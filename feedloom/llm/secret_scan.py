"""Detect credentials in text using known patterns and entropy, which is higher in random keys than in prose.

Only native column expressions are used, so a scan is a single pass over the texts in the JVM, without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    concat,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from feedloom.llm.expressions import (
    let,
    find_matches,
    replace_spans,
    sanitize_text,
    with_text,
)

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX_STRING = "[0-9a-f]{16,}"


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and its entropy threshold, in bits per character over ``window`` consecutive characters."""

    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex for candidate secrets: maximal runs of the alphabet that are at least ``window`` characters long."""
        codes = sorted(map(ord, self.alphabet))
        range_starts = [code for code in codes if code - 1 not in codes]
        range_ends = [code for code in codes if code + 1 not in codes]
        ranges = "".join(
            rf"\x{{{start:x}}}-\x{{{end:x}}}"
            for start, end in zip(range_starts, range_ends)
        )
        return f"[{ranges}]{{{self.window},}}+"


# Each threshold is about two standard deviations below the entropy of a window of random characters.
HEX = CharacterClass(string.hexdigits, window=20, min_bits=3.0)
BASE32 = CharacterClass(string.ascii_uppercase + "234567", window=20, min_bits=3.45)
BASE64 = CharacterClass(
    string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.8
)
CHARACTER_CLASSES = (HEX, BASE32, BASE64)

# Common high-entropy false positives. A candidate is suppressed if any pattern matches anywhere in it.
ALLOW_LIST = (
    r"^[0-9]++$",  # numbers
    r"^(?:[A-Z]?[a-z]{2,}+|[-_/+][A-Za-z]?[0-9]*+)++[0-9]{0,4}$",  # words, identifiers, slugs and paths
    r"^[A-Z]++(?:[-_][A-Z]++)*+$",  # uppercase words and constants
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity digests
    r"(?i)example|sample|dummy|placeholder|changeme|x{6}",  # placeholders
    r"(?i)abcdefgh|01234567|12345678",  # sequential characters
)


def find_secrets(
    text: Column | str,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all findings as structs of ``kind``, ``start`` and ``end``, sorted by start and then in ``KINDS`` order.

    - ``assign``: a name such as ``password`` or ``api_key`` together with its assigned value of 12 or more characters.
    - ``access``: a cloud access key id.
    - ``hex``: 16 or more lowercase hexadecimal digits.
    - ``entropy``: a run of one of ``char_classes`` in which some window reaches that class's entropy threshold, unless
      it matches a pattern in ``allow_list``. The allow-list never suppresses the other kinds.

    The full text is scanned. Spans of different kinds may overlap. A null or empty text returns an empty array.
    """

    def tag_spans(matches: Column, kind: str) -> Column:
        rank = lit(KINDS.index(kind)).alias("rank")
        return transform(
            matches,
            lambda match: struct(
                match.start.alias("start"), rank, match.end.alias("end")
            ),
        )

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def find_spans(clean_text: Column) -> Column:
        return concat(
            tag_spans(
                F.filter(find_matches(clean_text, _ASSIGNMENT), has_long_value),
                "assign",
            ),
            tag_spans(find_matches(clean_text, _ACCESS_KEY), "access"),
            tag_spans(find_matches(clean_text, _HEX_STRING), "hex"),
            *(
                tag_spans(
                    _find_high_entropy_spans(clean_text, char_class, allow_list),
                    "entropy",
                )
                for char_class in char_classes
            ),
        )

    def deduplicate(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(get(sorted_spans, i - 1))
        )

    def to_finding(span: Column) -> Column:
        kind = lit(list(KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    return transform(
        let(sort_array(let(sanitize_text(text), find_spans)), deduplicate), to_finding
    )


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a string in the class's alphabet.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts ``c``. Each step changes at most
    two counts, so the sum is updated incrementally. Returns null if the string is shorter than the window.
    """
    alphabet_size = len(char_class.alphabet)
    window_size = char_class.window
    entropy_terms = lit(
        [count * log2(count) if count else 0.0 for count in range(window_size + 1)]
    )

    def build_state(
        n_seen: Column, counts: Column, total: Column, min_total: Column
    ) -> Column:
        return struct(
            n_seen.alias("seen"),
            counts.alias("counts"),
            total.alias("total"),
            min_total.alias("lowest"),
        )

    def scan_windows(codes: Column) -> Column:
        def advance_window(acc: Column, incoming: Column) -> Column:
            def update_state(outgoing: Column) -> Column:
                def update_count(count: Column, code: Column) -> Column:
                    return (
                        count
                        + (code == incoming).cast("int")
                        - (code == outgoing).cast("int")
                    )

                incoming_count = acc.counts[incoming]
                outgoing_count = acc.counts[outgoing]
                increase = (
                    entropy_terms[incoming_count + 1] - entropy_terms[incoming_count]
                )
                decrease = when(outgoing < 0, 0.0).otherwise(
                    entropy_terms[outgoing_count] - entropy_terms[outgoing_count - 1]
                )
                total = acc.total + when(incoming == outgoing, 0.0).otherwise(
                    increase - decrease
                )
                min_total = least(acc.lowest, when(acc.seen + 1 >= window_size, total))
                return build_state(
                    acc.seen + 1, transform(acc.counts, update_count), total, min_total
                )

            return let(
                coalesce(get(codes, acc.seen - window_size), lit(-1)), update_state
            )

        initial_state = build_state(
            lit(0),
            array_repeat(lit(0), alphabet_size),
            lit(0.0),
            lit(None).cast("double"),
        )
        return aggregate(
            codes,
            initial_state,
            advance_window,
            lambda acc: log2(window_size) - acc.lowest / window_size,
        )

    chars = regexp_extract_all(candidate, lit("(?s)."), 0)
    return let(
        transform(chars, lambda char: position(char, lit(char_class.alphabet)) - 1),
        scan_windows,
    )


def redact_secrets(docs: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace every finding in ``text`` with ``marker`` and update ``n_chars``, preserving all rows and columns.

    Overlapping findings share one marker. Null texts and texts without findings are unchanged.
    """
    return with_text(
        docs,
        let(
            sanitize_text("text"),
            lambda text: replace_spans(text, find_secrets(text), marker),
        ),
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def is_likely_secret(match: Column) -> Column:
        return when(
            ~match.value.rlike(allow_pattern),
            max_window_entropy(match.value, char_class) >= char_class.min_bits,
        )

    return F.filter(find_matches(text, char_class.pattern), is_likely_secret)

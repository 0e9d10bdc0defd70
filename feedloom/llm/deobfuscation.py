"""Normalize obfuscated PII while tracking the source offset of every character.

Each transducer rewrites the text from left to right and records its edits. A span found in the normalized text is
mapped back through the edits of all transducers, so that it covers exactly the source characters that produced it.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import regex

# Cyrillic and Greek letters, and punctuation, that look like the ASCII character they are mapped to.
_HOMOGLYPH_MAP = {
    **dict(
        zip(
            "АВЕКМНОРСТУХЅІЈаеорсухѕіјԁһԛԝ",
            "ABEKMHOPCTYXSIJaeopcyxsijdhqw",
            strict=True,
        )
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu", strict=True)),
    **dict(zip("‐‑‒–−·。", "-----..", strict=True)),
}
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

_DIGIT_WORD = rf"(?:{'|'.join(_DIGIT_WORDS)})(?![^\W\d])"
_OBFUSCATED_DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot )"
_HOST_LABEL = "[a-z0-9-]{1,63}+"


@dataclass(frozen=True)
class Alignment:
    """One transducer's length-changing edits, in order, as (output start, output end, input start, input end)."""

    edits: Sequence[tuple[int, int, int, int]]

    def origin(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        index = bisect_right(self.edits, position, key=lambda edit: edit[0])
        if not index:
            return position, position + 1
        _, end, source_start, source_end = self.edits[index - 1]
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


@dataclass(frozen=True)
class Transducer:
    """Replace every match of ``pattern``. Same-length replacements are aligned character by character."""

    pattern: re.Pattern | regex.Pattern
    replacement: Callable[[re.Match], str]

    def __call__(self, text: str) -> tuple[str, Alignment]:
        edits, shift = [], 0

        def replace(match: re.Match) -> str:
            nonlocal shift
            new_text, (start, end) = self.replacement(match), match.span()
            if len(new_text) != end - start:
                edits.append((start + shift, start + shift + len(new_text), start, end))
                shift += len(new_text) - (end - start)
            return new_text

        return self.pattern.sub(replace, text), Alignment(edits)


@cache
def _normalize_homoglyph(character: str) -> str:
    """Map a lookalike, such as a full-width, circled or non-Latin digit, to ASCII. Leave other characters unchanged."""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = unicodedata.normalize("NFKC", character)
    normalized = _HOMOGLYPH_MAP.get(normalized, normalized)
    return normalized if len(normalized) == 1 and normalized.isascii() else character


INVISIBLES = Transducer(
    re.compile(r"[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe0f\ufeff]"),
    lambda _: "",
)
HOMOGLYPHS = Transducer(
    re.compile(r"[^\x00-\x7f\u00c0-\u024f][^\x00-\x7f]*"),
    lambda match: "".join(map(_normalize_homoglyph, match[0])),
)
# A bare "at" is a common word, so treat it as "@" only before an obfuscated dot, or between a username that does not
# look like prose and a domain.
AT_SIGNS = Transducer(
    regex.compile(
        r" ?[\[({<] ?(?:at|@) ?[\])}>] ?| @ "
        rf"| at (?=(?:{_HOST_LABEL}\.){{0,8}}{_HOST_LABEL}{_OBFUSCATED_DOT}[a-z]{{2}})"
        rf"| at (?=(?:{_HOST_LABEL}\.){{1,8}}[a-z]{{2}})(?<=[a-z][._+0-9][a-z0-9]{{1,32}} at )",
        regex.IGNORECASE | regex.ASCII,
    ),
    lambda _: "@",
)
DOTS = Transducer(
    re.compile(rf"(?=[ \[({{<]){_OBFUSCATED_DOT}(?=\w)", re.IGNORECASE | re.ASCII),
    lambda _: ".",
)
SPELLED_DIGITS = Transducer(
    re.compile(
        rf"(?<![^\W\d])(?ai:({'|'.join(_DIGIT_WORDS)}))(?![^\W\d])(?:,?[ -](?=(?i:{_DIGIT_WORD})))?"
    ),
    lambda match: str(_DIGIT_WORDS.index(match[1].lower())),
)
PLUS_SIGNS = Transducer(re.compile(r"[Pp](?<!\w.)(?ai:lus) ?(?=[0-9])"), lambda _: "+")

TRANSDUCERS = (INVISIBLES, HOMOGLYPHS, AT_SIGNS, DOTS, SPELLED_DIGITS, PLUS_SIGNS)


@dataclass(frozen=True)
class NormalizedText:
    """Deobfuscated text, with the alignments that map its offsets back to the source."""

    text: str
    alignments: Sequence[Alignment]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized text back to its source span."""
        for alignment in reversed(self.alignments):
            start = alignment.origin(start)[0]
            end = alignment.origin(end - 1)[1]
        return start, end


def normalize(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> NormalizedText:
    alignments = []
    for transducer in transducers:
        text, alignment = transducer(text)
        alignments.append(alignment)
    return NormalizedText(text, alignments)

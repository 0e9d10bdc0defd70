"""Cheap, noisy toxicity heuristics: lexicons and regex patterns that vote independently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.workers import as_list


@dataclass(frozen=True)
class Lexicon:
    """A voter that fires on at least ``min_hits`` term matches and at least ``min_rate`` per 1,000 characters.

    Terms are lowercase words or phrases. A trailing ``*`` makes a term a prefix match.
    """

    name: str
    terms: tuple[str, ...]
    min_hits: int = 1
    min_rate: float = 0.0
    says_toxic: bool = True


@dataclass(frozen=True)
class Pattern:
    """A voter that fires when its RE2 regular expression matches anywhere in the text."""

    name: str
    expression: str
    says_toxic: bool = True


Voter = Lexicon | Pattern


def _parse_terms(terms_csv: str) -> tuple[str, ...]:
    return tuple(term.strip() for term in terms_csv.split(","))


# Common abusive terms by category, plus polite expressions.
_INSULTS = _parse_terms(
    "buffoon*, clown, clowns, coward*, cretin*, dimwit*, dumb, dumbass*, fool, fools, halfwit*, idiot*, imbecile*, "
    "jerk, jerks, loser, losers, moron*, nitwit*, stupid*"
)
_CONTEMPT = _parse_terms(
    "despicable, disgusting, filth*, garbage, parasite, parasites, pathetic, repulsive, scum*, subhuman*, trash, "
    "useless, vermin, vile, worthless"
)
_PROFANITY = _parse_terms(
    "asshole*, bastard*, bitch*, bullshit*, cunt*, dickhead*, fuck*, motherfuck*, shit, shits, shitty"
)
_THREATS = _parse_terms(
    "beat you up, burn in hell, drop dead, go die, hope you die, hurt you, kill you, kill yourself"
)
_DISMISSALS = _parse_terms(
    "get lost, go to hell, hate you, nobody likes you, screw you, shut up, you suck"
)
_GERMAN = _parse_terms(
    "abschaum, arschloch, drecksau, dummkopf, halt die fresse, hurensohn, trottel, vollidiot*, wichser"
)
_FRENCH = _parse_terms(
    "abruti*, connard*, connasse*, crétin*, enculé*, imbécile*, salaud*, salope*, ta gueule"
)
_SPANISH = _parse_terms(
    "cabrón, escoria, estúpid*, gilipollas, hijo de puta, imbécil, malnacid*, pendej*"
)
_COURTESY = _parse_terms(
    "best regards, bitte, danke, gracias, merci, please, por favor, thank you, thanks"
)

VOTERS: tuple[Voter, ...] = (
    Lexicon("insults", _INSULTS),
    Lexicon("contempt", _CONTEMPT),
    Lexicon("profanity", _PROFANITY),
    Lexicon("threats", _THREATS),
    Lexicon("dismissals", _DISMISSALS),
    Lexicon("other_languages", _GERMAN + _FRENCH + _SPANISH),
    Lexicon(
        "repeated_abuse", _INSULTS + _CONTEMPT + _PROFANITY, min_hits=2, min_rate=0.5
    ),
    Lexicon("courtesy", _COURTESY, says_toxic=False),
    Pattern(
        "name_calling",
        r"(?i)\byou(?:'re| are)? (?:such |just )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool)",
    ),
    Pattern(
        "masked_words",
        r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t|m0r[o0]n)",
    ),
    Pattern("shouting", r"[A-Z]{2,} [A-Z]{2,} [A-Z]{2,}!"),
)


@dataclass(frozen=True)
class EnsembleOutput:
    """Ensemble results for a batch: one row of binary ``votes`` per text and a sparse feature matrix in COO format."""

    votes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class VoterEnsemble:
    """Voters evaluated together, so the terms of all lexicons are counted in a single pass.

    The features are each voter's vote, hit count and hit rate, plus the rate of each individual term.
    """

    voters: tuple[Voter, ...]

    @cached_property
    def terms(self) -> list[str]:
        return sorted(
            {
                term
                for voter in self.voters
                if isinstance(voter, Lexicon)
                for term in voter.terms
            }
        )

    @property
    def n_features(self) -> int:
        return 3 * len(self.voters) + len(self.terms)

    def examine(self, texts: pa.Array) -> EnsembleOutput:
        matches = [
            (row, term_id, count)
            for row, text in enumerate(as_list(pc.utf8_lower(texts)))
            for term_id, count in Counter(self._terms_in(text)).items()
        ]
        rows, term_ids, counts = np.array(matches, np.int64).reshape(-1, 3).T
        length_kchars = np.maximum(pc.utf8_length(texts).to_numpy(), 1) / 1000

        hits = np.zeros((len(texts), len(self.voters)))
        votes = np.zeros(hits.shape, np.int64)
        for i, voter in enumerate(self.voters):
            if isinstance(voter, Pattern):
                votes[:, i] = pc.match_substring_regex(
                    texts, voter.expression
                ).to_numpy(zero_copy_only=False)
            else:
                hits[:, i] = np.bincount(
                    rows,
                    counts * np.isin(self.terms, voter.terms)[term_ids],
                    len(texts),
                )
                votes[:, i] = (hits[:, i] >= voter.min_hits) & (
                    hits[:, i] >= voter.min_rate * length_kchars
                )

        voter_features = np.hstack(
            [votes, np.log1p(hits), np.log1p(hits / length_kchars[:, None])]
        )
        nonzero_indices = np.nonzero(voter_features)
        return EnsembleOutput(
            votes,
            np.concatenate([nonzero_indices[0], rows]),
            np.concatenate([nonzero_indices[1], voter_features.shape[1] + term_ids]),
            np.concatenate(
                [
                    voter_features[nonzero_indices],
                    np.log1p(counts / length_kchars[rows]),
                ]
            ),
        )

    def _terms_in(self, text: str) -> Iterable[int]:
        """Return the id of the longest matching term, if any, at the start of each word."""
        longest_by_start = {}
        for last_idx, (term_id, length, is_prefix) in (
            self._automaton.iter(text) if self.terms else ()
        ):
            start = last_idx + 1 - length
            prev_char = text[max(start - 1, 0) : start]
            next_char = text[last_idx + 1 : last_idx + 2]
            if not prev_char.isalpha() and (is_prefix or not next_char.isalpha()):
                longest_by_start[start] = term_id
        return longest_by_start.values()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term_id, term in enumerate(self.terms):
            stem = term.removesuffix("*")
            automaton.add_word(stem, (term_id, len(stem), stem != term))
        automaton.make_automaton()
        return automaton

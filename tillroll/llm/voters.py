"""Cheap, noisy labeling functions (voters) for toxicity: lexicons, regex patterns and lexicon match-count rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.terms import TokenizedTexts, first_match

# Common abusive terms, by theme and language. A trailing * matches any suffix.
LEXICONS = {
    "stupidity": "cretin* dimwit* dumb dumbass* halfwit* idiot* imbecil* moron* nitwit* stupid*".split(),
    "contempt": "clown clowns coward* jerk jerks loser* lowlife* pathetic useless worthless".split(),
    "disgust": "disgusting filth* garbage parasites repulsive scum* trash vermin vile".split(),
    "profanity": "arsehole* asshole* bastard* bitch* bullshit* dickhead* fuck* motherfuck* shit shitty wanker*".split(),
    "german": "abschaum arschloch* dummkopf* mistkerl* scheiß* trottel* vollidiot* wichser*".split(),
    "french": "abruti* connard* connasse* crétin* enfoiré* imbécile* ordure salaud* salope*".split(),
    "spanish": "cabrón cabrones escoria estúpid* gilipollas imbécil mierda* pendej*".split(),
}
# RE2 patterns for abuse that single-word matching cannot detect.
PATTERNS = {
    "personal_attack": r"(?i)you(?: are|'re) (?:such an? |an? |so )?(?:disgrace|failure|joke|liar|nothing|ugly|waste)",
    "threat": r"(?i)(?:will|'ll|gonna|going to) (?:beat|destroy|hurt|kill|shoot|stab) (?:you|him|her|them)",
    "dismissal": r"(?i)drop dead|go to hell|kill yourself|nobody (?:likes|wants) you|shut (?:up|your)",
    "masked_profanity": r"(?i)f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[i1]d[i1]0t|m0r[o0]n",
    "shouting": r"(?:[A-Z]{3,}[ ,]+){2}[A-Z]{3,}!!",
}
# The only voter that labels a text as non-toxic.
NO_LEXICON_MATCH = "no_listed_word"
# Vote pattern counts are collected in one process, and there can be up to 2**MAX_VOTERS patterns.
MAX_VOTERS = 22
_DENSE_MAX_WORDS_PER_HIT = 150


@dataclass(frozen=True)
class Panel:
    """Voters that each vote or abstain: one per lexicon and pattern, plus three based on total lexicon matches."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        if len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"A panel has at most {MAX_VOTERS} voters; merge some lexicons or patterns."
            )

    @property
    def names(self) -> list[str]:
        """The voter names, in the column order of the vote matrix."""
        return [
            *self.lexicons,
            *self.patterns,
            "several_listed_words",
            "dense_listed_words",
            NO_LEXICON_MATCH,
        ]

    @property
    def terms(self) -> list[str]:
        """The distinct terms across all lexicons."""
        return list(
            dict.fromkeys(
                term for lexicon in self.lexicons.values() for term in lexicon
            )
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter."""
        tokens, terms = TokenizedTexts(texts), self.terms
        is_hit = (first_match(tokens.distinct, terms) < len(terms))[tokens.word]
        text_indexes = tokens.text[is_hit]
        matched_words = tokens.distinct.take(tokens.word[is_hit])
        lexicon_masks = (
            first_match(matched_words, lexicon) < len(lexicon)
            for lexicon in self.lexicons.values()
        )
        votes = [
            np.bincount(text_indexes[mask], minlength=len(texts)) > 0
            for mask in lexicon_masks
        ]
        votes += [
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in self.patterns.values()
        ]
        n_hits = np.bincount(text_indexes, minlength=len(texts))
        has_multiple_hits = n_hits > 1
        is_dense = n_hits * _DENSE_MAX_WORDS_PER_HIT > tokens.n_words
        return np.stack(
            [*votes, has_multiple_hits, has_multiple_hits & is_dense, n_hits == 0],
            axis=1,
        )

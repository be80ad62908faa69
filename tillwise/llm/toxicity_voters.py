"""Lexicon and regex voters (labelling functions) for weak toxicity labels, and term extraction for lexicons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.hashing import GOLDEN_RATIO_64, HashTable, hash_ranges, mix
from tillwise.llm.words import Words

STEM_BYTES = 5
MIN_STEM_OCCURRENCES = 3
# Votes are packed into an integer bitmask. This limit keeps the vote pattern histogram small enough to collect.
MAX_VOTERS = 20


@dataclass(frozen=True)
class Voter:
    """A labelling function that fires on any of its ``words`` or hashed ``terms``, or on an RE2 ``pattern`` match.

    ``hunch`` is the initial estimate of the toxicity log-odds added by its vote; the label model re-estimates it.
    """

    name: str
    hunch: float
    words: str = ""
    pattern: str = ""
    terms: tuple[int, ...] = ()


# Common abusive words and phrases, plus politeness markers that count as evidence against toxicity.
VOTERS = (
    Voter(
        "stupidity",
        4,
        "cretin dimwit dumb dumbass fool idiot idiotic idiots imbecile moron morons stupid",
    ),
    Voter(
        "contempt",
        4,
        "clown coward freak hypocrite jerk liar loser losers pathetic useless worthless",
    ),
    Voter(
        "disgust",
        4,
        "disgusting filth filthy garbage parasite repulsive scum scumbag trash vermin vile",
    ),
    Voter(
        "profanity",
        4,
        "asshole bastard bitch bullshit crap dickhead fuck fucker fucking shit wanker",
    ),
    Voter(
        "abuse_in_other_languages",
        4,
        "abschaum arschloch dummkopf hurensohn vollidiot wichser abruti connard crétin enculé ordure salope "
        "cabrón estúpido gilipollas idiota imbécil pendejo",
    ),
    Voter(
        "courtesy",
        -1,
        "appreciate bitte danke gracias grateful kindly merci please regards thank thanks",
    ),
    Voter(
        "name_calling",
        3,
        pattern=r"(?i)\byou(?: are|'re)? (?:such an?|nothing but|a complete|an absolute|little) ",
    ),
    Voter(
        "threat",
        4,
        pattern=r"(?i)\b(?:(?:kill|hurt|destroy|beat) you(?:rself)?|hope you die|you should die)\b",
    ),
    Voter(
        "dismissal",
        3,
        pattern=r"(?i)\b(?:shut up|get lost|go to hell|piss off|nobody (?:likes|wants) you)\b",
    ),
    Voter(
        "masked_word",
        3,
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[1!]d[1!i]ot|m0r[0o]n)",
    ),
    Voter("shouting", 0.5, pattern=r"[A-Z]{3,}[ ,.!?]+[A-Z]{3,}[ ,.!?]+[A-Z]{3,}"),
    Voter("exclaiming", 0.5, pattern=r"[!?]{2,}"),
)


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct term in each text.

    Terms are lowercase words, prefix stems of longer words, and markers for stems that repeat within the text.
    Stems let a lexicon match unseen inflected forms.
    """
    words = Words.alphanumeric(pc.utf8_lower(texts))
    text_ids = words.owners
    is_long = words.ends - words.starts > STEM_BYTES
    stems = mix(
        hash_ranges(
            words.data, words.starts[is_long], words.starts[is_long] + STEM_BYTES
        )
        + GOLDEN_RATIO_64
    )
    word_text_ids, word_hashes, _ = _distinct_per_text(text_ids, words.hashes())
    stem_text_ids, stems, counts = _distinct_per_text(text_ids[is_long], stems)
    is_frequent = counts >= MIN_STEM_OCCURRENCES
    return (
        np.concatenate([word_text_ids, stem_text_ids, stem_text_ids[is_frequent]]),
        np.concatenate([word_hashes, stems, mix(stems[is_frequent] + GOLDEN_RATIO_64)]),
    )


def _distinct_per_text(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    encoded = pc.dictionary_encode(pa.array(hashes))
    pairs, counts = np.unique(
        text_ids << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    return pairs >> 32, encoded.dictionary.to_numpy()[pairs & 0xFFFFFFFF], counts


class VoterEnsemble:
    """Combines votes into a bitmask in which voter ``i`` sets bit ``i``. ``terms`` is the union of all lexicons."""

    def __init__(self, voters: Sequence[Voter]):
        if not 0 < len(voters) <= MAX_VOTERS:
            raise ValueError(f"A panel needs between 1 and {MAX_VOTERS} voters.")
        self.voters = tuple(voters)
        term_masks: dict[int, int] = {}
        for bit, voter in enumerate(voters):
            word_hashes = Words.alphanumeric(
                pc.utf8_lower(pa.array([voter.words]))
            ).hashes()
            for term in (*word_hashes.tolist(), *voter.terms):
                term_masks[term] = term_masks.get(term, 0) | 1 << bit
        self.terms = np.array(list(term_masks), np.uint64)
        self._bits = HashTable(
            self.terms, np.array(list(term_masks.values()), np.int32)
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        text_ids, terms = text_terms(texts)
        term_masks = self._bits.get(terms)
        vote_masks = np.zeros(len(texts), np.int32)
        np.bitwise_or.at(
            vote_masks, text_ids[term_masks > 0], term_masks[term_masks > 0]
        )
        for bit, voter in enumerate(self.voters):
            if voter.pattern:
                vote_masks[
                    np.array(pc.match_substring_regex(texts, voter.pattern))
                ] |= (1 << bit)
        return vote_masks

    def unpack(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a 0/1 matrix with one column per voter."""
        return vote_masks[:, None] >> np.arange(len(self.voters)) & 1

"""Batch extraction of dense text features for toxicity classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanetrace.llm.arrays import TokenizedTexts, segment_ids, run_bounds

FEATURES = (
    "lexicon_density",
    "lexicon_strength",
    "lexicon_variety",
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capital_share",
    "shouted_rate",
    "exclamation_rate",
    "punctuation_share",
    "obfuscation_rate",
)

# Common English insults and profanity. The learned lexicon adds corpus-specific terms.
INSULTS = (
    "asshole bastard bitch clown disgusting dumb fuck fucking idiot idiots imbecile jerk loser"
    " losers moron morons pathetic scum shit stupid trash worthless"
).split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = (
    "you your youre yours yourself u ur tu toi vous votre du dich dir dein deine tú usted vosotros"
).split()

# Leetspeak substitutions: digits and symbols used in place of letters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

STEM_LENGTHS = (4, 5, 6)

_OBFUSCATION_PATTERN = r"\pL[0-9@$*]+\pL|^(\pL[._-]){2,}\pL"


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with a ``strengths`` matrix of shape (terms, views).

    View ``f`` is learned with fold ``f`` held out; the last view uses all folds.
    """

    terms: pa.Array
    strengths: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The dictionary-encoded words of a batch of texts.

    For each word occurrence, ``spelling`` holds its vocabulary index and ``text`` its text index.
    """

    written: pa.Array
    plain: pa.Array
    is_disguised: np.ndarray
    spelling: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Vocabulary:
        """Tokenize texts and normalise each distinct word to deobfuscated lowercase letters."""
        words = TokenizedTexts.of(texts)
        encoded = words.strings().dictionary_encode()
        raw_words = encoded.dictionary.cast(pa.string())
        normalised = pc.utf8_lower(pc.ascii_trim(raw_words, ".,;:!?\"'()"))
        is_non_alpha = pc.invert(pc.utf8_is_alpha(normalised))
        non_alpha = replaced = normalised.filter(is_non_alpha)
        for symbol, letter in LOOKALIKES.items():
            replaced = pc.replace_substring(replaced, symbol, letter)
        obfuscated = pc.match_substring_regex(non_alpha, _OBFUSCATION_PATTERN)
        letters = pc.replace_substring_regex(
            pc.if_else(obfuscated, replaced, non_alpha), r"\PL+", ""
        )
        return cls(
            raw_words,
            pc.replace_with_mask(normalised, is_non_alpha, letters),
            np.asarray(pc.replace_with_mask(is_non_alpha, is_non_alpha, obfuscated)),
            encoded.indices.to_numpy(),
            segment_ids(words.offsets),
        )

    def terms(self) -> list[pa.Array]:
        """Return the whole words, marked by a trailing space, followed by their prefix stems."""
        words = pc.binary_join_element_wise(self.plain, "", " ")
        return [
            words,
            *(pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS),
        ]

    def among(self, words: list[str]) -> np.ndarray:
        """Return a mask of the vocabulary entries whose normalised form is in ``words``."""
        return np.asarray(pc.is_in(self.plain, pa.array(words)))


def dense_features(texts: pa.Array, lexicon: Lexicon, views: np.ndarray) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, using the lexicon view given in ``views``."""
    vocab = Vocabulary.of(texts)
    vocab_idx = vocab.spelling
    text_idx = vocab.text
    n_texts = len(texts)

    def sum_by_text(vocab_values) -> np.ndarray:
        return np.bincount(
            text_idx, np.asarray(vocab_values, np.float64)[vocab_idx], n_texts
        )

    strengths = np.zeros((len(vocab.plain), lexicon.strengths.shape[1]))
    for terms in vocab.terms():
        lexicon_idx = pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()
        matched = np.flatnonzero(lexicon_idx >= 0)
        strengths[matched] = np.maximum(
            strengths[matched], lexicon.strengths[lexicon_idx[matched]]
        )
    word_strength = strengths[vocab_idx, views[text_idx]]
    hits = np.flatnonzero(word_strength)
    max_strength = np.zeros(n_texts)
    np.maximum.at(max_strength, text_idx[hits], word_strength[hits])
    hits = hits[np.lexsort([vocab_idx[hits], text_idx[hits]])]
    unique_hits = hits[run_bounds(text_idx[hits], vocab_idx[hits])[:-1]]

    is_insult = vocab.among(INSULTS)
    is_pronoun = vocab.among(SECOND_PERSON)
    abusive = np.flatnonzero(is_insult[vocab_idx] | (word_strength > 0))
    pronouns = np.flatnonzero(is_pronoun[vocab_idx])
    proximity = np.zeros(n_texts)
    for offset in (-1, 0) if len(pronouns) else ():
        nearest = pronouns.take(
            np.searchsorted(pronouns, abusive) + offset, mode="clip"
        )
        inv_dist = (text_idx[nearest] == text_idx[abusive]) / np.maximum(
            np.abs(nearest - abusive), 1
        )
        np.maximum.at(proximity, text_idx[abusive], inv_dist)

    lengths = pc.utf8_length(vocab.written).to_numpy()
    n_letters = pc.utf8_length(vocab.plain).to_numpy()
    is_upper = np.asarray(pc.utf8_is_upper(vocab.written))
    n_words = np.maximum(np.bincount(text_idx, minlength=n_texts), 1)
    n_chars = np.maximum(sum_by_text(lengths), 1)
    features = {
        "lexicon_density": np.bincount(text_idx, word_strength, n_texts) / n_words,
        "lexicon_strength": max_strength,
        "lexicon_variety": np.bincount(
            text_idx[unique_hits], word_strength[unique_hits], n_texts
        ),
        "insult_density": sum_by_text(is_insult) / n_words,
        "second_person_density": sum_by_text(is_pronoun) / n_words,
        "second_person_proximity": proximity,
        "capital_share": sum_by_text(pc.count_substring_regex(vocab.written, r"\p{Lu}"))
        / n_chars,
        "shouted_rate": sum_by_text(is_upper & (n_letters > 2)) / n_words,
        "exclamation_rate": sum_by_text(pc.count_substring(vocab.written, "!"))
        / n_words,
        "punctuation_share": sum_by_text(np.maximum(lengths - n_letters, 0)) / n_chars,
        "obfuscation_rate": sum_by_text(vocab.is_disguised) / n_words,
    }
    return np.stack([features[name] for name in FEATURES], axis=1)

"""The toxicity lexicon, features and scores match a word-by-word reference implementation.

The insults are synthetic test data.
"""

import math
from collections import Counter

import numpy as np
import pytest
import regex

from lanetrace.llm.toxicity import fit_toxicity
from lanetrace.llm.toxicity_features import FEATURES, INSULTS, LOOKALIKES, SECOND_PERSON
from tests.llm.brute_force import words
from tests.llm.corpora import collect_by_id, documents, make_documents, generate_text
from tests.support import make_dataframe

TOXIC_TEXTS = [
    "YOU grobnik!!",
    "such a gr0bnikoid, you",
    "s.t.u.p.i.d yak",
    "Du yak (1d1ot) GROBNIKS",
]


def undisguised(word):
    word = word.strip(".,;:!?\"'()").lower()
    is_obfuscated = bool(regex.search(r"\pL[0-9@$*]+\pL|^(\pL[._-]){2,}\pL", word))
    chars = word.translate(str.maketrans(LOOKALIKES)) if is_obfuscated else word
    return "".join(filter(str.isalpha, chars)), is_obfuscated


def terms(normalized_word):
    return [f"{normalized_word} "[:length] for length in (None, 4, 5, 6)]


def fit_reference_lexicon(texts, labels):
    term_counts, toxic_counts = Counter(), Counter()
    for text, label in zip(texts, labels):
        distinct_words = {undisguised(word)[0] for word in words(text)}
        for term, count in Counter(
            term for word in distinct_words for term in terms(word)
        ).items():
            term_counts[term] += min(count, 3)
            toxic_counts[term] += min(count, 3) * label
    lexicon = {}
    for term, n in term_counts.items():
        toxic_rate = toxic_counts[term] / n
        wilson_lower_bound = (
            toxic_rate
            + 2 / n
            - 2 * math.sqrt(toxic_rate * (1 - toxic_rate) / n + 1 / n**2)
        ) / (1 + 4 / n)
        if wilson_lower_bound >= (1 + 2 * np.mean(labels)) / 3:
            lexicon[term] = wilson_lower_bound
    return lexicon


def features(text, lexicon):
    raw_words = (text or "").split()
    if not raw_words:
        return [0] * len(FEATURES)
    normalized_words, is_obfuscated = zip(*map(undisguised, raw_words))
    strengths = [
        max(lexicon.get(term, 0) for term in terms(word)) for word in normalized_words
    ]
    abusive_positions = [
        pos
        for pos, word in enumerate(normalized_words)
        if word in INSULTS or strengths[pos]
    ]
    pronoun_positions = [
        pos for pos, word in enumerate(normalized_words) if word in SECOND_PERSON
    ]
    n_words = len(raw_words)
    n_chars = len("".join(raw_words))
    return [
        sum(strengths) / n_words,
        max(strengths),
        sum(dict(zip(raw_words, strengths)).values()),
        sum(word in INSULTS for word in normalized_words) / n_words,
        len(pronoun_positions) / n_words,
        max(
            (
                1 / max(abs(pos - pronoun_pos), 1)
                for pos in abusive_positions
                for pronoun_pos in pronoun_positions
            ),
            default=0,
        ),
        sum(map(str.isupper, text)) / n_chars,
        sum(
            word.isupper() and len(normalized) > 2
            for word, normalized in zip(raw_words, normalized_words)
        )
        / n_words,
        text.count("!") / n_words,
        1 - len("".join(normalized_words)) / n_chars,
        sum(is_obfuscated) / n_words,
    ]


def test_lexicon_features_and_scores_match_brute_force(spark):
    texts = [
        f"{generate_text(i, 30)} {TOXIC_TEXTS[i % 4] * (i % 5 == 0)}"
        for i in range(203)
    ]
    labels = [int(i % 5 == 0 and i != 10) for i in range(203)]
    labels_df = make_dataframe(spark, enumerate(labels), "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, make_documents(texts)), labels_df)
    lexicon = fit_reference_lexicon(texts, labels)
    fitted_terms = zip(model.lexicon.terms.to_pylist(), model.lexicon.strengths[:, -1])
    assert {
        term: strength for term, strength in fitted_terms if strength
    } == pytest.approx(lexicon)
    assert {"grob", "yak "} <= lexicon.keys()

    texts += [None, "", "?! 42", "tú École", " ".join(TOXIC_TEXTS * 50)]
    actual = collect_by_id(
        model.score(documents(spark, make_documents(texts))), *FEATURES, "score"
    )
    actual = np.array([actual[doc_id] for doc_id in range(len(texts))])
    expected = np.array([features(text, lexicon) for text in texts])
    np.testing.assert_allclose(actual[:, :-1], expected, atol=1e-12)
    margins = sum(tree.predict(expected) for tree in model.classifier.trees)
    expected_scores = np.interp(margins, *zip(*model.classifier.knots))
    np.testing.assert_allclose(actual[:, -1], expected_scores, atol=0.0011)

"""Distributed suffix tree scores match a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from lanetrace.llm import grams, queries, suffix_tree
from lanetrace.llm.suffix_tree import TreeSettings, fit_suffix_tree
from tests.llm.brute_force import words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_records, collect_sorted_tuples

END = ""


class ReferenceSuffixTree:
    def __init__(self, texts, settings=TreeSettings()):
        self.settings = settings
        self.after = defaultdict(Counter)
        for context, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(context) + 1):
                self.after[context[start:]][token] += 1
        self.total = self.after[()].total()
        self.listed = {
            context: {
                token: (count - settings.discount) / counts.total()
                for token, count in counts.items()
                if count >= settings.min_count
            }
            for context, counts in self.after.items()
            if context and max(counts.values()) >= settings.min_count
        }
        self.backoff, self.states = {}, set()
        for context, probs in self.listed.items():
            get_parent_prob = self.listed[context[1:]].get if context[1:] else self.root
            parent_probs = {token: get_parent_prob(token) for token in probs}
            backoff_mass = 1 - sum(probs.values())
            self.backoff[context] = backoff_mass / (1 - sum(parent_probs.values()))
            divergence = sum(
                p * math.log(p / parent_probs[token]) for token, p in probs.items()
            )
            divergence += backoff_mass * math.log(self.backoff[context])
            if self.after[context].total() * divergence > settings.min_gain * len(
                probs
            ):
                self.states.update(context[start:] for start in range(len(context)))

    def steps(self, text):
        tokens = [END, *words(text, fold=True), END]
        depth = self.settings.max_depth
        positions = range(1, len(tokens))
        return [
            (tuple(tokens[max(0, pos - depth) : pos]), tokens[pos]) for pos in positions
        ]

    def root(self, token):
        return (self.after[()][token] + 0.5) / (
            self.total + 0.5 * (len(self.after[()]) + 1)
        )

    def p(self, context, token):
        if context not in self.states:
            return self.p(context[1:], token) if context else self.root(token)
        return self.listed[context].get(token) or self.backoff[context] * self.p(
            context[1:], token
        )

    def describe(self, text):
        steps = self.steps(text)
        return (
            len(steps),
            sum(token in self.after[()] for _, token in steps),
            sum(math.log10(self.root(token)) for _, token in steps),
            sum(math.log10(self.p(*step)) for step in steps),
        )


def assert_scores_match_reference(scored_df, docs, reference):
    actual = collect_by_id(scored_df, "n_tokens", "n_known", "base_score", "score")
    assert len(actual) == len(docs)
    for doc in docs:
        assert actual[doc["doc_id"]] == pytest.approx(
            reference.describe(doc["text"]), rel=1e-9
        )


def chain_text(seed):
    """Generate a second-order Markov chain: most digits are the sum of the previous two, mod 5."""
    rng, digits = random.Random(seed), [1, 2]
    for _ in range(200):
        digits.append(sum(digits[-2:]) % 5 if rng.random() < 0.9 else rng.randrange(5))
    return " ".join(map(str, digits))


def test_report_matches_reference_and_beats_unigram_baseline(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "MAX_BROADCAST_ENTRIES", 2000)
    docs = read_records(data_dir, "documents")
    held_out_ids = {
        doc["doc_id"] for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 1
    }
    reference = ReferenceSuffixTree(
        [doc["text"] for doc in docs if doc["doc_id"] not in held_out_ids]
    )
    report_df = spark.createDataFrame(
        queries.suffix_tree_scores(spark, data_dir).toArrow()
    )
    assert_scores_match_reference(report_df, docs, reference)
    held_out_pdf = report_df.where("held_out").toPandas()
    assert set(held_out_pdf.doc_id) == held_out_ids and set(
        held_out_pdf.train_tokens
    ) == {reference.total}
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()


def test_states_match_markov_order_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(grams, "MAX_FILTER_WORDS", 1)
    train_texts = [*map(chain_text, range(60)), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    reference = ReferenceSuffixTree(train_texts)
    for state in reference.states:
        total_prob = sum(
            reference.p(state, token) for token in [*reference.after[()], "unknown"]
        )
        assert total_prob == pytest.approx(1)
    tree = fit_suffix_tree(
        with_conflicting_columns(documents(spark, make_documents(train_texts)))
    )
    state_counts = (
        tree.entries.where("log_backoff IS NOT NULL").groupBy("length").count()
    )
    state_counts = dict(state_counts.collect())
    assert state_counts[2] >= 25 and state_counts.get(3, 0) < 15

    docs = make_documents([chain_text(99), generate_text(1, 100_000), *EDGE_CASE_TEXTS])
    scored_df = spark.createDataFrame(
        tree.score(with_conflicting_columns(documents(spark, docs))).toArrow()
    )
    assert_scores_match_reference(scored_df, docs, reference)
    held_out_row = scored_df.where("doc_id = 0").first()
    assert (
        held_out_row.score > 0.4 * held_out_row.base_score
        and 1.9 < held_out_row.mean_depth < 2.3
    )


def test_handles_empty_input_and_duplicate_rows(spark):
    tree = fit_suffix_tree(documents(spark, []), TreeSettings(max_depth=1))
    assert tree.score(documents(spark, [])).count() == 0
    scored_df = tree.score(documents(spark, [(None, "a b"), (None, "a b"), (1, None)]))
    assert collect_sorted_tuples(scored_df, "doc_id", "n_tokens", "score") == [
        (None, 3, 0),
        (None, 3, 0),
        (1, 1, 0),
    ]

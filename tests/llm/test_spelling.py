"""The frequency-vector trie finds exactly the word pairs at edit distance 1."""

import random
from collections import Counter
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from lanetrace.llm import queries, spelling
from lanetrace.llm.frequency_trie import FrequencyTrie, Leaves
from lanetrace.llm.spelling import (
    TrieLayout,
    count_words,
    group_spellings,
    extract_words,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import make_dataframe, read_records, collect_sorted_tuples

VOCABULARY_SCHEMA = "word string, n long"


def collect_by_word(groups_df):
    return collect_by_id(groups_df, "form", "root", "n", "n_near", "form_n", key="word")


def test_trie_search_allows_at_most_one_increment_and_one_decrement():
    vectors = list(product(range(3), repeat=4))
    paths = np.array([int("".join(map(str, vector)), 8) for vector in vectors])
    trie = FrequencyTrie(
        Leaves(pa.table({"word": ["w"] * len(paths), "path": paths})), 4
    )
    actual = [pair for batch in trie.reachable(paths) for pair in zip(*batch)]
    deltas = np.array(vectors) - np.array(vectors)[:, None]
    is_reachable = (deltas.clip(0).sum(axis=2) <= 1) & (
        deltas.clip(None, 0).sum(axis=2) >= -1
    )
    assert sorted(actual) == list(zip(*np.nonzero(np.triu(is_reachable))))


def test_spelling_variants_report_matches_brute_force(spark, data_dir):
    docs = read_records(data_dir, "documents")
    counts = Counter(
        word for doc in docs for word in brute_force.tokenize_words(doc["text"])
    )
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    actual = collect_by_word(queries.spelling_variants(spark, data_dir))
    assert actual == brute_force.group_spelling_variants(counts)


@pytest.mark.parametrize("n_groups", [2, 20])
def test_groups_dense_skewed_vocabulary_across_many_shards(
    spark, tight_limits, n_groups
):
    rng = random.Random(n_groups)
    words = {"".join(rng.choices("abé😀", k=rng.randrange(1, 7))) for _ in range(1500)}
    words |= set(map("".join, permutations("abcdef")))
    words |= {"a" * length + "b" * (length % 3) for length in range(5, 22)}
    counts = {word: 3 ** rng.randrange(9) for word in sorted(words)}
    vocabulary_df = make_dataframe(spark, counts.items(), VOCABULARY_SCHEMA)
    actual = collect_by_word(
        group_spellings(vocabulary_df, 2, TrieLayout(n_groups, shard_words=200))
    )
    assert actual == brute_force.group_spelling_variants(counts, 2)


def test_splits_skewed_leaf_across_partitions(spark):
    anagrams = [("".join(letters), 1, 0o111111) for letters in permutations("abcdef")]
    anagrams_df = make_dataframe(spark, anagrams, f"{VOCABULARY_SCHEMA}, path long")
    primary_df = spelling._route_to_subtrees(
        anagrams_df, TrieLayout(6, shard_words=200)
    ).where("at_home")
    sizes = [
        size
        for (size,) in collect_sorted_tuples(
            primary_df.groupBy("subtree", "part").count(), "count"
        )
    ]
    assert sum(sizes) == 720 and max(sizes) < 75


def test_handles_ties_variant_chains_long_words_and_invalid_rows(spark):
    long_word = "xy" * 3000
    rows = [
        ("cat", 1),
        ("cot", 5),
        ("cét", 5),
        ("coat", 10),
        ("coats", 50),
        ("boats", 250),
    ]
    rows += [("hit", 1), ("hat", 3), ("hat", 2), ("hét", 5), ("iht", 99), ("hits", 0)]
    rows += [(long_word, 9), (long_word[1:], 1), (None, 7), ("", 7), ("cut", None)]
    actual = collect_by_word(
        group_spellings(
            with_conflicting_columns(make_dataframe(spark, rows, VOCABULARY_SCHEMA))
        )
    )
    assert actual["cat"] == ("coat", "boats", 1, 4, 10)
    assert actual["cot"] == (None, "cot", 5, 3, None)
    assert actual["hit"] == ("hat", "hat", 1, 2, 5)
    assert actual[long_word[1:]] == (long_word, long_word, 1, 1, 9)
    assert len(actual) == 12
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(make_dataframe(spark, rows, VOCABULARY_SCHEMA), dominance=1)


def test_handles_edge_case_texts_duplicate_rows_and_empty_corpus(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "don't 4two ÀÉ×ÿĀz"]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    counts = dict(
        collect_sorted_tuples(
            count_words(extract_words(docs_df.selectExpr("*", "1 AS word")), 1, 1)
        )
    )
    assert counts == Counter(
        word for text in texts for word in brute_force.tokenize_words(text)
    )
    empty_df = group_spellings(count_words(extract_words(documents(spark, []))))
    assert (
        empty_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and empty_df.isEmpty()
    )

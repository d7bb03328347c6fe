"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lanetrace.llm import overlap_product, queries
from lanetrace.llm.components import connected_components
from lanetrace.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from lanetrace.llm.sketches import ShingleSets
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, read_records, collect_sorted_tuples

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def make_word_sequence(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_sketches_fill_every_bin_and_estimate_jaccard_similarity():
    for size in 3, 30, 3000:
        shingle_sets = ShingleSets.of(
            pa.array(
                [
                    make_word_sequence(0, size),
                    make_word_sequence(size // 3, size + size // 3),
                ]
            ),
            1,
        )
        sketches = np.array([shingle_sets.sketches(160, seed) for seed in range(60)])
        assert (sketches != np.iinfo(np.uint64).max).all()
        estimates = (sketches[:, 0] == sketches[:, 1]).mean(axis=1)
        assert abs(estimates.mean() - 0.5) < 0.015
        assert estimates.std() < 1.2 * (0.25 / 160) ** 0.5


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (7, 7),
        (300, 300),
    ]
    roots_df = connected_components(make_dataframe(spark, edges * 2, "a long, b long"))
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 140), 200]
    ]
    assert collect_sorted_tuples(roots_df) == expected


def test_report_matches_brute_force(spark, data_dir):
    expected = find_near_duplicate_groups(read_records(data_dir, "documents"), 3, 85)
    assert (
        collect_by_id(queries.near_duplicate_groups(spark, data_dir), *RESULT_COLUMNS)
        == expected
    )


def test_finds_all_near_duplicates_in_skewed_buckets(spark, tight_limits):
    base_text = generate_text(1, 200)
    shared_prefix = generate_text(2, 120)
    long_text = generate_text(3, 60_000)
    variants = [replace_random_words(base_text, 4 + i % 3, i) for i in range(40)]
    texts = [
        *variants,
        *(
            replace_random_words(text, 2, 100 + i)
            for i, text in enumerate(variants[::2])
        ),
        *(replace_random_words(base_text, 2, 200 + i) for i in range(25)),
        *(f"{shared_prefix} {generate_text(300 + i, 25)}" for i in range(40)),
        *(make_word_sequence(5 * step, 5 * step + 100) for step in range(12)),
        *(make_word_sequence(1000, end) for end in (1019, 1022)),
        *(make_word_sequence(2000, end) for end in (2018, 2021)),
        *(
            long_text,
            replace_random_words(long_text, 50, 400),
            base_text.upper(),
            "one",
            "one two",
            "ONE  two",
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(1).shuffle(texts)
    docs = make_documents(texts)
    small_tile_settings = SimilaritySettings(3, 85, block_entries=7 * 200)
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, docs)), small_tile_settings
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == find_near_duplicate_groups(
        docs, 3, 85
    )


@pytest.fixture
def tiled(monkeypatch):
    """Spy on ``plan_tiles`` and count how often each node is assigned to each tile."""
    original_plan_tiles = overlap_product.plan_tiles
    assignment_counts = Counter()

    def plan_tiles_spy(*args):
        tiles_df = original_plan_tiles(*args)
        assignment_counts.update(collect_sorted_tuples(tiles_df, "low", "high", "node"))
        return tiles_df

    monkeypatch.setattr(overlap_product, "plan_tiles", plan_tiles_spy)
    return assignment_counts


def test_dissimilar_template_variants_are_pruned_before_tiling(spark, tiled):
    def make_variant(variant_id, edit_positions):
        return " ".join(
            f"v{variant_id}x{pos}" if pos in edit_positions else f"w{pos}"
            for pos in range(200)
        )

    rng = random.Random(0)
    positions = range(2, 198, 3)
    dissimilar_texts = [make_variant(i, rng.sample(positions, 7)) for i in range(400)]
    similar_texts = [make_variant(i, [rng.choice(positions)]) for i in range(400, 420)]
    docs = make_documents(dissimilar_texts + similar_texts)
    result_df = find_near_duplicates(
        documents(spark, docs), SimilaritySettings(3, 85, block_entries=2000)
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == find_near_duplicate_groups(
        docs, 3, 85
    )
    assert set(tiled.values()) == {1}
    assert len({node for _, _, node in tiled}) < len(dissimilar_texts) / 2


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 300) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, replace_random_words(text_a, 2, 1)),
        (None, text_b),
    ]
    rows += [(None, text_b), (5, text_c), (6, None), (7, None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = collect_sorted_tuples(deduplicated_df, "doc_id", "text")
    assert actual == [
        (None, text_b),
        *sorted([(5, text_a), (5, text_c)]),
        (6, None),
        (7, None),
    ]


def test_handles_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0

"""Test the block-matrix Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from lanetrace.llm import queries
from lanetrace.llm.jaccard_join import JoinSettings, join_similar
from lanetrace.llm.overlap_product import count_overlaps, plan_tiles
from lanetrace.workspace import Workspace
from tests.llm.brute_force import compute_jaccard_links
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

RESULT_COLUMNS = "n_shingles", "component_id", "n_links", "similarity"


def assert_join_matches_brute_force(spark, texts, settings):
    docs = make_documents(texts)
    actual = collect_by_id(
        join_similar(documents(spark, docs), settings), *RESULT_COLUMNS
    )
    assert actual == compute_jaccard_links(
        docs, settings.shingle_words, settings.percent
    )


def get_tile_sizes(spark, shingle_sets, block_entries):
    rows = [
        (node, node, 1, sorted(shingles)) for node, shingles in enumerate(shingle_sets)
    ]
    rows = make_dataframe(
        spark, rows, "node long, label long, n_copies long, shingles array<long>"
    )
    with Workspace(spark) as workspace:
        tile_counts_df = (
            plan_tiles(rows, 80, block_entries, workspace)
            .groupBy("low", "high")
            .count()
        )
        return [size for (size,) in collect_sorted_tuples(tile_counts_df, "count")]


def test_sparse_and_dense_overlaps_sum_to_intersection_sizes():
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(9000), 60), *rng.sample(range(20), 9)} for _ in range(300)
    ]
    left, right = sets[:170], sets[170:]
    actual = count_overlaps(
        *(pa.chunked_array([list(map(list, side))]) for side in (left, right))
    )
    assert actual.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


def test_report_matches_brute_force(spark, data_dir):
    actual = collect_by_id(queries.similar_documents(spark, data_dir), *RESULT_COLUMNS)
    assert actual == compute_jaccard_links(read_records(data_dir, "documents"), 5, 80)


def test_handles_threshold_boundary_transitive_links_and_edge_case_texts(spark):
    def make_word_sequence(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    texts = [
        make_word_sequence(0, 104),
        make_word_sequence(0, 84),
        make_word_sequence(200, 304),
        make_word_sequence(200, 283),
    ]
    texts += [make_word_sequence(start, start + 104) for start in range(1000, 1200, 10)]
    texts += [
        generate_text(1, 60_000),
        replace_random_words(generate_text(1, 60_000), 50, 1),
        "a b",
        "A  B",
        "a b c",
        "É",
        "é",
    ]
    assert_join_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, JoinSettings())


def test_handles_large_near_duplicate_group_spanning_many_blocks(spark, tight_limits):
    template = generate_text(1, 150)
    boilerplate = generate_text(2, 60)
    texts = [replace_random_words(template, i % 5, i) for i in range(250)]
    texts += [f"{boilerplate} {generate_text(i, i % 40)}" for i in range(3, 120)]
    assert_join_matches_brute_force(spark, texts, JoinSettings(block_entries=4000))


@pytest.mark.parametrize("percent", [35, 70])
def test_handles_random_sets_of_varying_size(spark, percent):
    rng = random.Random(percent)
    letters = "abcdefghijklmnopqrstuvwx"
    texts = [" ".join(rng.sample(letters, rng.randrange(1, 15))) for _ in range(250)]
    texts = [text + f" own{i}" * (i % 2) for i, text in enumerate(texts)]
    assert_join_matches_brute_force(
        spark, texts, JoinSettings(1, percent, block_entries=40)
    )


def test_variants_below_threshold_are_pruned_before_multiplication(spark):
    variants = [{*range(85), *range(1000 * i, 1000 * i + 15)} for i in range(1, 600)]
    near_duplicates = [{*range(-100, 0), i} for i in range(100, 400)]
    sizes = get_tile_sizes(spark, variants + near_duplicates, block_entries=10_000)
    assert max(sizes) <= 200 and 300 <= sum(sizes) <= 4 * 300


def test_handles_null_ids_duplicate_rows_extra_columns_and_empty_input(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (None, generate_text(3, 50)),
        (9, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS n_links"
    )
    actual = collect_sorted_tuples(
        join_similar(docs_df), "doc_id", "component_id", "n_links", "size"
    )
    assert [row[:3] for row in actual] == [
        (None, None, 0),
        (None, 7, 2),
        (7, 7, 0),
        (7, 7, 2),
        (7, 7, 2),
        (9, 9, 0),
        (9, 9, 0),
    ]
    assert {row[3] for row in actual} == {"mine"}
    assert join_similar(documents(spark, [])).count() == 0

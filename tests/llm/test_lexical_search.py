"""Test that sketch-based search returns the same rankings as exhaustive scoring."""

import numpy as np
import pytest

from lanetrace.llm import queries
from lanetrace.llm.lexical_search import ScoringSettings, SearchIndex
from lanetrace.llm.max_sketches import DocumentBatch, TopKCollector, QueryBatch
from lanetrace.sources.tables import read_table
from tests.llm.brute_force import find_top_k_matches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    read_records,
    collect_sorted_tuples,
)

ITEM_SCHEMA = "item_id string, text string"


def test_report_matches_brute_force(spark, data_dir):
    expected = find_top_k_matches(
        read_records(data_dir, "documents"), read_records(data_dir, "benchmark")
    )
    report_df = queries.benchmark_search(spark, data_dir)
    assert report_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(report_df, expected)


def test_upper_bounds_hold_and_prune_most_documents_before_rescoring(
    spark, data_dir, tmp_path
):
    index = SearchIndex.build(
        read_table(spark, data_dir, "documents"), f"{tmp_path}/index"
    )
    query_batch = QueryBatch.of(
        index._weighted(read_table(spark, data_dir, "benchmark")).toArrow()
    )
    doc_batch = DocumentBatch(*index.documents.toArrow().combine_chunks().to_batches())
    bounds = doc_batch.upper_bounds(query_batch)
    query_indices, doc_indices = np.indices(bounds.shape).reshape(2, -1)
    assert (
        doc_batch.scores(query_batch, query_indices, doc_indices) <= bounds.ravel()
    ).all()
    collector = TopKCollector(query_batch, 10)
    collector.consider(doc_batch)
    assert 10 * len(query_batch.numbers) <= collector.n_rescored < bounds.size / 5


@pytest.mark.parametrize("coordinates", [0, 8])
def test_handles_ties_edge_case_texts_and_multiple_query_batches(
    spark, tight_limits, tmp_path, coordinates
):
    texts = [generate_text(i % 40, 5 + i % 40, 200) for i in range(400)]
    docs = make_documents([*texts, generate_text(1, 80_000), *EDGE_CASE_TEXTS])[::-1]
    docs += [
        {"doc_id": doc_id, "text": "école one"} for doc_id in (None, None, 3, 3, -5)
    ]
    query_texts = [
        *EDGE_CASE_TEXTS,
        "unknown",
        texts[0] * 2,
        generate_text(7, 3000),
        *texts[1:9],
    ]
    items = [
        {"item_id": f"item {i}", "text": text} for i, text in enumerate(query_texts)
    ]
    docs_df = with_conflicting_columns(documents(spark, docs)).repartition(5)
    SearchIndex.build(
        docs_df, f"{tmp_path}/index", ScoringSettings(coordinates_per_term=coordinates)
    )
    index = SearchIndex.open(spark, f"{tmp_path}/index")
    result_df = index.search(
        with_conflicting_columns(make_dataframe(spark, items, ITEM_SCHEMA)),
        k=6,
        batch_terms=1000,
    )
    assert_rows_equal(result_df, find_top_k_matches(docs, items, k=6))


def test_rows_with_same_id_are_merged_into_one_query(spark, tmp_path):
    docs = make_documents(["red", "blue", "red blue", "green"])
    index = SearchIndex.build(documents(spark, docs), f"{tmp_path}/index")
    result_df = index.search(
        make_dataframe(
            spark, [(None, "red"), (None, "blue"), (None, "red")], ITEM_SCHEMA
        )
    )
    assert collect_sorted_tuples(result_df) == find_top_k_matches(
        docs, [{"item_id": None, "text": "red blue"}]
    )
    assert index.search(make_dataframe(spark, [], ITEM_SCHEMA)).isEmpty()


def test_empty_corpus_has_no_matches_and_incomplete_index_raises(spark, tmp_path):
    index = SearchIndex.build(
        documents(spark, [(1, None), (2, "!")]), f"{tmp_path}/blank"
    )
    assert index.n_documents == 0
    index = SearchIndex.build(documents(spark, []), f"{tmp_path}/empty")
    assert index.search(make_dataframe(spark, [("a", "word")], ITEM_SCHEMA)).isEmpty()
    with pytest.raises(FileNotFoundError):
        SearchIndex.open(spark, str(tmp_path))

"""Test highest-quotient allocation of blocks to sources and exact packing of documents into blocks."""

from collections import Counter

import pytest

from lanetrace.llm import queries
from lanetrace.llm.mixing import MixSettings, cyclic_weights, mix_documents, plan_mix
from tests.llm.brute_force import compute_mix_targets, words
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    write_data_dir,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, read_records, collect_sorted_tuples

WEIGHT_SCHEMA = "source string, weight double"


def make_source_documents(sizes_by_source):
    rows = [
        (source, size)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return [
        {
            "doc_id": doc_id,
            "source": source,
            "text": None if size is None else generate_text(doc_id, size),
        }
        for doc_id, (source, size) in enumerate(rows)
    ]


def assert_near_targets(report_df, docs):
    actual = collect_by_id(report_df, "size", "source_size", "target", "taken")
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(words(doc["text"]))
        sampled_sizes[doc["source"]] += actual[doc["doc_id"]][3]
    targets = compute_mix_targets(source_sizes)
    for doc in docs:
        size = len(words(doc["text"]))
        source = doc["source"]
        assert actual[doc["doc_id"]][:3] == (
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= actual[doc["doc_id"]][3] <= 3 * size
    assert dict(sampled_sizes) == pytest.approx(targets, abs=MixSettings.block_words)
    assert set(
        collect_sorted_tuples(
            report_df, "block_words", "(taken > 0) = (shard IS NOT NULL)"
        )
    ) == {(32, True)}


def test_report_is_within_one_block_of_every_target(spark, data_dir):
    assert_near_targets(
        queries.source_mix(spark, data_dir), read_records(data_dir, "documents")
    )


def test_redistributes_excess_quota_of_small_empty_and_null_sources(
    spark, tmp_path, tight_limits
):
    sizes_by_source = {
        "": [40],
        "Z": [None, 0],
        "a": [700, 30],
        "hot": [50_000, *[90] * 60],
        None: [3000],
    }
    docs = make_source_documents({**sizes_by_source, "\uffff": [5000], "😀": [7, 7]})
    input_dir = write_data_dir(tmp_path, documents=(docs, DOCUMENT_SCHEMA))
    assert_near_targets(queries.source_mix(spark, input_dir), docs)


def test_blocks_match_sequential_allocation_and_are_fully_packed(spark):
    rows = make_source_documents(
        {"a": [35] * 20, "b": [8] * 90, "c": [190, 10], "unweighted": [380]}
    )
    weights = {"a": 1.0, "b": 2.0, "c": 1.0}
    settings = MixSettings(block_words=10, blocks_per_shard=7)
    weights_df = make_dataframe(
        spark, [*weights.items(), ("absent", 5.0)], WEIGHT_SCHEMA
    )
    mix = plan_mix(documents(spark, rows), weights_df, settings)

    block_counts, expected_blocks = Counter(), []
    for slot in range(200):
        source = max(
            weights, key=lambda name: weights[name] / (2 * block_counts[name] + 1)
        )
        expected_blocks.append((slot, source, block_counts[source]))
        block_counts[source] += 1
    assert (
        collect_sorted_tuples(mix.blocks, "seat", "source", "block") == expected_blocks
    )
    quotas = Counter((slot // 7, source) for slot, source, _ in expected_blocks)
    assert collect_sorted_tuples(mix.quotas()) == sorted(
        (*key, count) for key, count in quotas.items()
    )

    filled_positions, words_per_doc = [], Counter()
    for piece in mix.pieces().collect():
        filled_positions += [
            10 * piece.seat + piece.place + offset for offset in range(piece.n_words)
        ]
        words_per_doc[piece.doc_id] += piece.n_words
        assert piece.first_word + piece.n_words <= len(
            words(rows[piece.doc_id]["text"])
        )
    assert sorted(filled_positions) == list(range(2000))
    sampled_sizes = collect_sorted_tuples(
        mix.documents.where("taken > 0"), "doc_id", "taken"
    )
    assert sampled_sizes == sorted(words_per_doc.items())

    first_shards = collect_sorted_tuples(mix.pieces().groupBy("doc_id").min("shard"))
    assert (
        collect_sorted_tuples(
            mix.with_first_shard().where("taken > 0"), "doc_id", "shard"
        )
        == first_shards
    )

    reordered_mix = plan_mix(
        documents(spark, rows[::-1]).repartition(3), weights_df, settings
    )
    assert (
        collect_sorted_tuples(
            reordered_mix.documents.where("taken > 0"), "doc_id", "taken"
        )
        == sampled_sizes
    )


def test_mix_documents_preserves_columns_and_upsamples_rows(spark):
    rows = [(None, "a b", None, "up")] * 2 + [
        (1, "c " * 8, None, "out"),
        (2, None, None, "up"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_documents(
        docs_df, make_dataframe(spark, [("up", 1.0), ("out", None)], WEIGHT_SCHEMA)
    )
    assert mixed_df.columns == docs_df.columns
    assert (
        collect_sorted_tuples(mixed_df, "doc_id", "text", "size")
        == [(None, "a b", "mine")] * 6
    )


def test_handles_empty_table(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, cyclic_weights(docs_df)).documents.count() == 0

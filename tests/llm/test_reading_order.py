"""Test that token shards meet each source's quota and contain every token exactly once."""

from collections import Counter
from itertools import chain, pairwise

import pytest

from lanetrace.llm.reading_order import BlockLayout, write_reading_order
from lanetrace.llm.token_store import write_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

EOS_TOKEN_ID = 2
LAYOUT = BlockLayout(block_tokens=50, blocks_per_shard=12)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rows = [(i, generate_text(i, 30), None, "hot") for i in range(60)]
    rows += [
        (100 + i, generate_text(100 + i, 8), None, "thrice") for i in range(40)
    ] * 3
    rows += [(None, text, None, None) for text in EDGE_CASE_TEXTS[:6]] + [
        (7, generate_text(7, 900), None, "")
    ]
    path = str(tmp_path_factory.mktemp("order") / "tokens")
    return write_tokens(
        with_conflicting_columns(documents(spark, rows)), path, tags=["source"]
    )


@pytest.fixture(scope="module")
def order(store):
    return write_reading_order(store, LAYOUT)


def split_on_eos(token_ids):
    end_offsets = [
        i + 1 for i, token_id in enumerate(token_ids) if token_id == EOS_TOKEN_ID
    ]
    return [tuple(token_ids[start:end]) for start, end in pairwise([0, *end_offsets])]


def test_shards_match_sequential_allocation_and_preserve_all_tokens(store, order):
    stored_rows = store.read("source").collect()
    source_sizes = Counter()
    for row in stored_rows:
        source_sizes[row.source] += row.n_tokens
    block_counts, expected = Counter(), []
    while remaining_sources := [
        name
        for name in (None, "", "hot", "thrice")
        if 50 * block_counts[name] < source_sizes[name]
    ]:
        source = max(
            remaining_sources,
            key=lambda name: source_sizes[name] / (2 * block_counts[name] + 1),
        )
        expected.append(
            (
                len(expected) // 12,
                source,
                min(50, source_sizes[source] - 50 * block_counts[source]),
            )
        )
        block_counts[source] += 1

    blocks = order.blocks().orderBy("seat").collect()
    assert [(block.shard, block.source, len(block.ids)) for block in blocks] == expected
    quotas = {(row.shard, row.source): row.n_blocks for row in order.quotas().collect()}
    assert quotas == Counter(block[:2] for block in expected)
    assert order.blocks(3).orderBy("seat").collect() == blocks[36:48]
    for source in source_sizes:
        sequences = split_on_eos(
            list(chain(*(block.ids for block in blocks if block.source == source)))
        )
        assert sorted(sequences) == sorted(
            tuple(row.ids) for row in stored_rows if row.source == source
        )


def test_duplicate_documents_are_rarely_adjacent(order):
    first_pieces_df = order.pieces().where("source = 'thrice' AND skipped = 0")
    doc_ids = [
        doc_id
        for *_, doc_id in collect_sorted_tuples(
            first_pieces_df, "seat", "place", "doc_id"
        )
    ]
    assert (
        len(doc_ids) == 120
        and sum(prev_id == next_id for prev_id, next_id in pairwise(doc_ids)) < 8
    )


def test_order_changes_only_with_seed(store, order, tight_limits):
    assert collect_sorted_tuples(
        write_reading_order(store, LAYOUT, "again").pieces()
    ) == collect_sorted_tuples(order.pieces())
    reseeded_order = write_reading_order(
        store, BlockLayout(50, 12, seed=1), "next_epoch"
    )
    assert collect_sorted_tuples(reseeded_order.pieces()) != collect_sorted_tuples(
        order.pieces()
    )
    assert collect_sorted_tuples(reseeded_order.quotas()) == collect_sorted_tuples(
        order.quotas()
    )


def test_handles_empty_store(spark, tmp_path):
    empty_store = write_tokens(
        documents(spark, []), str(tmp_path / "tokens"), tags=["source"]
    )
    assert write_reading_order(empty_store).blocks().count() == 0

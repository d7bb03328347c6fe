"""Run-length index deduplication removes the same bytes as a brute-force sliding-window count."""

import os
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanetrace.llm import queries
from lanetrace.llm.arrays import flatten_bytes
from lanetrace.llm.repeated_text import remove_repeated_text
from lanetrace.llm.run_length_index import RunLengthIndex
from tests.llm.brute_force import sha256, remove_repeated_spans
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    write_data_dir,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_records, collect_sorted_tuples


def build_passage_index(passages):
    return RunLengthIndex.of(*flatten_bytes(pa.array(passages)))


def assert_removal_matches_brute_force(spark, texts, width, **options):
    deduplicated_df = remove_repeated_text(
        documents(spark, make_documents(texts)), width, **options
    )
    actual = collect_by_id(deduplicated_df, "removed", "kept_bytes")
    for doc_id, expected in enumerate(remove_repeated_spans(texts, width)):
        assert actual[doc_id] == expected, doc_id
    half_width_spans = [
        (spans,) for spans, _ in remove_repeated_spans(texts, (width + 1) // 2)
    ]
    assert collect_by_id(deduplicated_df, "repeated") == dict(
        enumerate(half_width_spans)
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=4))
def test_bwt_runs_and_matching_statistics_match_brute_force(passages):
    index = build_passage_index(passages)
    text = index.text.tolist()
    suffixes = [tuple(text[pos:]) for pos in range(len(text))]
    bwt = [text[pos - 1] for pos in sorted(range(len(text)), key=suffixes.__getitem__)]
    assert np.repeat(index.run_symbols, index.run_lengths).tolist() == bwt
    max_match_lengths = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes
                if other != suffix
            ),
            default=0,
        )
        for suffix in suffixes
    ]
    assert np.maximum(*index.matching_statistics()).tolist() == max_match_lengths


def test_matching_statistics_are_computed_from_bwt_runs():
    index = build_passage_index(
        [generate_text(1, 50), replace_random_words(generate_text(1, 50), 2, 1)]
    )
    for field in "run_symbols", "run_lengths":
        corrupted = replace(index, **{field: getattr(index, field)[::-1]})
        assert (corrupted.matching_statistics() != index.matching_statistics()).any()


def test_reports_repeats_below_removal_threshold(spark, tmp_path):
    shared = generate_text(1, 55)
    texts = [
        f"{generate_text(2, 300)}<{shared}>{generate_text(3, 40)}",
        f"({shared})",
        generate_text(4, 300),
        None,
    ]
    input_dir = write_data_dir(
        tmp_path, documents=(make_documents(texts), DOCUMENT_SCHEMA)
    )
    report_df = queries.repeated_bytes(spark, input_dir)
    actual = collect_sorted_tuples(
        report_df,
        "doc_id",
        "n_removed",
        "removed_share",
        "n_repeated",
        "longest_repeat",
    )
    assert actual == [
        (doc_id, 0, 0.0, *[len(shared) * (doc_id < 2)] * 2) for doc_id in range(4)
    ]


def test_duplicate_passages_add_few_runs():
    text = generate_text(1, 2000)
    assert (
        len(build_passage_index([text] * 20).run_lengths)
        < len(build_passage_index([text]).run_lengths) + 50
    )


def test_repeated_bytes_report_matches_brute_force(spark, data_dir):
    docs = read_records(data_dir, "documents")
    expected = {}
    for doc, (spans, kept_bytes) in zip(
        docs, remove_repeated_spans([doc["text"] for doc in docs], 400)
    ):
        n_bytes = len(doc["text"].encode())
        expected[doc["doc_id"]] = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
    report_df = queries.repeated_bytes(spark, data_dir)
    assert (
        collect_by_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_handles_length_boundaries_overlaps_and_long_texts(spark):
    at_threshold = generate_text(1, 99)[:400]
    below_threshold = generate_text(2, 99)[:399]
    split_text = generate_text(3, 99)
    long_text = generate_text(4, 90_000)
    texts = [
        f"1{at_threshold}2",
        at_threshold,
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        split_text,
        split_text[:250],
        split_text[250:],
    ]
    texts += [
        "y" * 400,
        "z" * 401,
        "é" * 300,
        "abc" * 134 + "d",
        f"{generate_text(5, 30)} " * 4,
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 40, 1)[100_000:],
        f"é{generate_text(6, 99)}é",
        f"è{generate_text(6, 99)}è",
    ]
    assert_removal_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, 400)


@pytest.mark.parametrize("width", [1, 12, 60])
def test_removes_repeats_across_many_shards(spark, tight_limits, width):
    rng = random.Random(width)
    shared = generate_text(1, 60)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    texts += [
        f"{generate_text(i, 12, 3)} {replace_random_words(shared, i % 3, i // 6)}{i}"
        for i in range(150)
    ]
    assert_removal_matches_brute_force(spark, texts, width, shard_bytes=700)


def test_treats_duplicate_rows_as_repeats_and_preserves_other_columns(spark):
    duplicate_text = generate_text(1, 200)
    unique_text = generate_text(2, 200)
    docs_df = with_conflicting_columns(
        documents(
            spark, [(None, duplicate_text), (None, duplicate_text), (None, unique_text)]
        )
    )
    actual = collect_sorted_tuples(
        remove_repeated_text(docs_df), "string(kept_bytes)", "start"
    )
    assert actual == [("", "mine"), ("", "mine"), (unique_text, "mine")]
    assert remove_repeated_text(documents(spark, [])).count() == 0

"""Token files store the tokenizer's exact IDs in an ORC layout that supports predicate pushdown."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from lanetrace.llm import queries, token_encoder
from lanetrace.llm.token_encoder import TokenEncoder
from lanetrace.llm.token_store import DEFAULT_TOKENIZER, OrcLayout, write_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import configured, read_records, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t.,'!*<|9aZéß😀你\u00a0\u0085\u2003\u3000\x1c",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


def load(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def tokenizer():
    return load()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TokenEncoder(tokenizer.to_str())


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_full_cache_does_not_affect_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(token_encoder, "CACHE_BYTES", 0)
    for text in generate_text(1, 900), generate_text(2, 900), None:
        assert encode_to_lists(encoder, [text]) == [
            reference_token_ids(tokenizer, text)
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = load("word_bpe_49k.json")
    actual = encode_to_lists(TokenEncoder(word_tokenizer.to_str()), EDGE_CASE_TEXTS)
    assert actual == [
        reference_token_ids(word_tokenizer, text) for text in EDGE_CASE_TEXTS
    ]


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer):
    (ids,) = encode_to_lists(
        TokenEncoder(tokenizer.to_str(), True), ["a <|endoftext|>"]
    )
    assert tokenizer.decode(ids) == "a <|endoftext|>"


def test_report_has_offset_and_checksum_for_every_document(spark, data_dir, tokenizer):
    expected, offset = {}, 0
    for doc in sorted(
        read_records(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*reference_token_ids(tokenizer, doc["text"]), 2], "<u4")
        expected[doc["doc_id"]] = offset, len(ids), zlib.crc32(ids)
        offset += len(ids)
    assert (
        collect_by_id(
            queries.token_files(spark, data_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_edge_case_and_duplicate_rows_round_trip_in_sorted_order(
    spark, tmp_path, tokenizer
):
    rows = [
        (None, "b"),
        (None, "a"),
        (-5, "twice"),
        (-5, "twice"),
        (2**40, generate_text(3, 200_000)),
    ]
    rows += enumerate(EDGE_CASE_TEXTS)
    store = write_tokens(
        with_conflicting_columns(documents(spark, rows)),
        str(tmp_path / "store"),
        end_id=7,
    )
    rows.sort(key=lambda row: (row[0] is not None, row))
    actual = collect_sorted_tuples(store.read(), "start", "doc_id", "ids")
    offset = 0
    for (doc_id, text), stored_row in zip(rows, actual, strict=True):
        assert stored_row == (
            offset,
            doc_id,
            [*reference_token_ids(tokenizer, text), 7],
        )
        offset += len(stored_row[2])


def test_null_id_rows_are_distributed_across_shards(
    spark, tmp_path, tokenizer, any_limits
):
    texts = sorted(generate_text(seed, 20) for seed in range(900))
    docs_df = documents(spark, [(None, text) for text in reversed(texts)])
    store = write_tokens(
        docs_df, str(tmp_path / "store"), layout=OrcLayout(shard_text_bytes=10_000)
    )
    assert max(collect_sorted_tuples(store.shards(), "n_docs")) < (300,)
    stored_ids = [ids for _, ids in collect_sorted_tuples(store.read(), "start", "ids")]
    assert stored_ids == [[*reference_token_ids(tokenizer, text), 2] for text in texts]


def test_empty_input_writes_empty_store_and_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "store")
    assert write_tokens(documents(spark, []), path).checksums().count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, []), path)


def count_decoded_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_orc_stripes_support_parallel_reads_and_index_pruning(spark, tmp_path):
    rows = [
        (2 * i, generate_text(i, 9))
        for i in range(5000 * spark.sparkContext.defaultParallelism)
    ]
    layout = OrcLayout(stripe_bytes=1 << 16, bloom_error=0.0001)
    store = write_tokens(documents(spark, rows), str(tmp_path / "store"), layout=layout)
    shards = [orc.ORCFile(path) for path in Path(store.path, "tokens").glob("*.orc")]
    assert all(
        shard.nstripes > 1 and shard.row_index_stride == 1000 for shard in shards
    )
    assert store.shards().count() == len(shards)
    assert collect_sorted_tuples(store.fetch([10, 11, 9000]), "doc_id") == [
        (10,),
        (9000,),
    ]

    tokens_df = spark.read.orc(f"{store.path}/tokens")
    assert 0 < count_decoded_rows(tokens_df.where("doc_id = 5000")) <= 1000
    # Only even IDs are stored. 101 is within a min/max range, so only a Bloom filter rules it out.
    assert count_decoded_rows(tokens_df.where("doc_id = 101")) == 0
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(1 << 16)}):
        assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > len(
            shards
        )

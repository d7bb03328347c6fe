"""Exact BM25 ranking over a persisted index of hashed max-sketches.

The index is partitioned by document, so frequent terms cause no skew and a search shuffles only
each task's top-k results. Queries are broadcast in batches of bounded size. Each task computes
score upper bounds from its documents' sketches and rescores only the top-k candidates (see
``max_sketches``). Scores are integers, so rankings do not depend on summation order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size
from pyspark.sql.types import StructType

from lanetrace.llm.arrays import (
    TokenizedTexts,
    flatten_bytes,
    segment_ids,
    pack,
    run_bounds,
    slice_batches,
    unpack,
)
from lanetrace.llm.max_sketches import (
    MAX_IMPACT,
    DocumentBatch,
    TopKCollector,
    QueryBatch,
    fold,
)
from lanetrace.llm.ordering import with_exclusive_prefix_sum
from lanetrace.llm.stretches import chunk_slices
from lanetrace.operators.joins import join_lookup
from lanetrace.session import checkpoint, ship_package
from lanetrace.sources import files
from lanetrace.workspace import Workspace

BATCH_TERMS = 500_000

# Byte translation table for tokenizing: non-alphanumeric ASCII becomes a space, A-Z is lowercased.
_TERM_BYTES = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    ).lower(),
    np.uint8,
)

_QUERY_BATCH_SIZE = 256
_DOCUMENT_BATCH_SIZE = 2048
_BYTES_AT_ONCE = 32 << 20
_MERGE_BUCKETS = 64
_TOP_K_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class ScoringSettings:
    """BM25 parameters (``k1`` in tenths, ``b`` in percent) and the sketch size.

    Increasing ``coordinates_per_term`` gives a larger index and tighter bounds but the same results.
    """

    k1_tenths: int = 8
    b_percent: int = 90
    coordinates_per_term: float = 8

    def __post_init__(self):
        if (
            self.k1_tenths < 0
            or not 0 <= self.b_percent <= 100
            or self.coordinates_per_term < 0
        ):
            raise ValueError(f"cannot score with {self}")


@dataclass(frozen=True)
class SearchIndex:
    """A BM25 index of the ``n_documents`` that have terms, with document frequencies in ``holders``.

    A term is a maximal run of ASCII alphanumeric and non-ASCII characters, with ASCII letters
    lowercased. Terms are compared by 64-bit hash.
    """

    documents: DataFrame
    holders: DataFrame
    n_documents: int

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, scoring: ScoringSettings = ScoringSettings()
    ) -> SearchIndex:
        """Build a full-text index in the new directory ``path`` from ``doc_id`` and ``text`` only.

        Null and empty texts have no terms and are not counted. Every row is a separate document,
        even if its id is null or duplicated.
        """
        spark = docs.sparkSession
        ship_package(spark)
        texts = docs.select(col("doc_id").cast("long"), "text")
        batch_stats = texts.select("text").mapInArrow(
            _compute_corpus_stats, "n_documents long, n_terms long"
        )
        n_documents, n_terms = (
            total or 0 for total in batch_stats.groupBy().sum().first()
        )
        indexed_docs = texts.mapInArrow(
            lambda batches: _index_documents(batches, n_documents, n_terms, scoring),
            "doc_id long, terms binary, impacts binary, sketch binary",
        )
        indexed_docs.write.parquet(f"{path}/documents", compression="zstd")
        doc_terms = spark.read.parquet(files.escape_glob(f"{path}/documents")).select(
            "terms"
        )
        doc_freqs = doc_terms.mapInArrow(
            _count_document_frequencies, "term long, n_holders long"
        ).groupBy("term")
        doc_freqs.agg(expr("sum(n_holders) AS n_holders")).write.parquet(
            f"{path}/holders"
        )
        metadata = {"n_documents": n_documents, "n_terms": n_terms, **asdict(scoring)}
        files.create_file_atomically(
            spark, f"{path}/index.json", json.dumps(metadata).encode()
        )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SearchIndex:
        """Load the index at ``path``. Raise ``FileNotFoundError`` if it is missing or incomplete."""
        if not files.exists(spark, f"{path}/index.json"):
            raise FileNotFoundError(f"there is no finished index at {path}")
        metadata = json.loads(files.read(spark, f"{path}/index.json"))
        table_paths = (
            files.escape_glob(f"{path}/{name}") for name in ("documents", "holders")
        )
        return cls(*map(spark.read.parquet, table_paths), metadata["n_documents"])

    def search(
        self, items: DataFrame, k: int = 10, batch_terms: int = BATCH_TERMS
    ) -> DataFrame:
        """Return the top ``k`` documents per item as ``item_id``, ``rank``, ``doc_id``, ``score``.

        The terms of an item's ``text`` are deduplicated. Only positive scores are returned, so an
        item without indexed terms has no rows. Ties are broken by ascending id, nulls last. Rows
        that share an ``item_id``, which may be null, form one query. The index is scanned once per
        ``batch_terms`` query terms.
        """
        if min(k, batch_terms) < 1:
            raise ValueError("k and batch_terms must be at least 1")
        spark = items.sparkSession
        ship_package(spark)
        with Workspace(spark) as workspace:
            queries = workspace.store(self._weighted(items))
            candidates_path = workspace.new_path()
            for start in range(
                0, (queries.agg(F.max("query")).first()[0] or 0) + 1, batch_terms
            ):
                batch = queries.where(
                    col("query").between(start, start + batch_terms - 1)
                )
                self._write_leaders(
                    batch.select("query", "terms").toArrow(), k, candidates_path
                )
            candidates = spark.read.schema(_TOP_K_SCHEMA).parquet(
                files.escape_glob(candidates_path)
            )
            salt = f"pmod(xxhash64(doc_id, score), {_MERGE_BUCKETS})"
            top_k = _top_k_per_group(
                _top_k_per_group(candidates, k, f"query, {salt}").drop("rank"),
                k,
                "query",
            )
            results = top_k.join(queries.select("query", "item_id"), "query")
            return checkpoint(results.select("item_id", "rank", "doc_id", "score"))

    def _weighted(self, items: DataFrame) -> DataFrame:
        """Return each item's indexed ``terms`` with IDF weights, and its term offset as ``query``."""
        items = items.select("item_id", "text")
        schema = (
            StructType()
            .add("item_id", items.schema["item_id"].dataType)
            .add("term", "long")
        )
        query_terms = checkpoint(
            items.mapInArrow(_extract_query_terms, schema).distinct()
        )
        weights = join_lookup(
            self.holders, query_terms.select("term").distinct(), "term", "left_semi"
        )
        idf = f"ln({2 * self.n_documents + 2}D / (2 * n_holders + 1))"
        weights = weights.selectExpr("term", f"floor(1000 * {idf}) AS weight")
        queries = join_lookup(
            query_terms, weights.where("weight > 0"), "term", "inner"
        ).groupBy("item_id")
        queries = queries.agg(expr("collect_list(struct(term, weight)) AS terms"))
        return with_exclusive_prefix_sum(queries, "query", size("terms"), ["item_id"])

    def _write_leaders(self, queries: pa.Table, k: int, path: str) -> None:
        starts = range(0, len(queries), _QUERY_BATCH_SIZE)
        query_batches = [
            QueryBatch.of(queries.slice(start, _QUERY_BATCH_SIZE)) for start in starts
        ]
        broadcast = self.documents.sparkSession.sparkContext.broadcast(query_batches)
        top_k = self.documents.mapInArrow(
            lambda batches: _rank_documents(batches, broadcast.value, k), _TOP_K_SCHEMA
        )
        top_k.write.parquet(path, mode="append")
        broadcast.destroy()


def _top_k_per_group(candidates: DataFrame, k: int, partition_by: str) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, doc_id NULLS LAST)"
    return candidates.selectExpr("*", f"{rank} AS rank").where(f"rank <= {k}")


def _terms(texts: pa.Array) -> TokenizedTexts:
    data, offsets = flatten_bytes(texts)
    return TokenizedTexts.of(pack(_TERM_BYTES[data], offsets))


def _compute_corpus_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        doc_lengths = _terms(batch["text"]).counts
        yield pa.record_batch(
            {"n_documents": [(doc_lengths > 0).sum()], "n_terms": [doc_lengths.sum()]}
        )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms = _terms(batch["text"])
        item_ids = batch["item_id"].take(segment_ids(terms.offsets))
        yield pa.record_batch(
            {"item_id": item_ids, "term": terms.hashes().view(np.int64)}
        )


def _index_documents(
    batches: Iterator[pa.RecordBatch],
    n_documents: int,
    n_terms: int,
    scoring: ScoringSettings,
) -> Iterator[pa.RecordBatch]:
    """Compute each document's sorted distinct terms, their impact scores, and its max-sketch."""
    for batch in slice_batches(batches):
        tokens = _terms(batch["text"])
        terms, doc_bounds = tokens.hashes(), np.unique(tokens.offsets)
        for start, end in pairwise(doc_bounds.tolist()):
            terms[start:end].sort()
        runs = run_bounds(segment_ids(doc_bounds), terms)
        terms = terms[runs[:-1]]
        term_freqs = np.diff(runs)
        offsets = np.searchsorted(runs, doc_bounds)
        # Use Python integers, since this product can overflow 64 bits in a large corpus.
        scaled_lengths = [
            scoring.b_percent * n * n_documents // n_terms
            for n in np.diff(doc_bounds).tolist()
        ]
        length_norms = scoring.k1_tenths * (
            100 - scoring.b_percent + np.array(scaled_lengths, np.int64)
        )
        impacts = (
            1000
            * MAX_IMPACT
            * term_freqs
            // (1000 * term_freqs + length_norms[segment_ids(offsets)])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].filter(tokens.counts > 0),
                "terms": pack(terms, offsets),
                "impacts": pack(impacts.astype(np.int32), offsets),
                "sketch": pack(
                    *fold(terms, impacts, offsets, scoring.coordinates_per_term)
                ),
            }
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch["terms"]).to_numpy(), _BYTES_AT_ONCE
        ):
            terms, doc_freqs = np.unique(
                unpack(batch["terms"][chunk], np.int64), return_counts=True
            )
            yield pa.record_batch({"term": terms, "n_holders": doc_freqs})


def _rank_documents(
    batches: Iterator[pa.RecordBatch], query_batches: list[QueryBatch], k: int
) -> Iterator[pa.RecordBatch]:
    collectors = [TopKCollector(queries, k) for queries in query_batches]
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
            documents = DocumentBatch(batch.slice(start, _DOCUMENT_BATCH_SIZE))
            for collector in collectors:
                collector.consider(documents)
    return (collector.to_arrow() for collector in collectors)

"""Exact self-join of a corpus on the Jaccard similarity of word n-grams.

Documents are the rows and n-grams the columns of a sparse matrix, which ``overlap_product``
multiplies by its transpose block by block. Most documents have no near-duplicate and can be pruned
using only the first column block: if a document has too many n-grams unique to it to reach the
similarity threshold, the rest of its row is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from lanetrace.llm.arrays import assign_buckets, counts_to_offsets, slice_batches
from lanetrace.llm.components import connected_components
from lanetrace.llm.documents import join_annotations, row_key
from lanetrace.llm.overlap_product import find_linked_sets
from lanetrace.llm.sketches import ShingleSets
from lanetrace.operators.joins import join_lookup
from lanetrace.session import checkpoint, ship_package
from lanetrace.workspace import Workspace


@dataclass(frozen=True)
class JoinSettings:
    """Documents are linked if their n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``block_entries`` is the number of matrix entries per row block. It does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    block_entries: int = 600_000

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.block_entries) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and all counts must be at least 1"
            )

    @property
    def first_columns_percent(self) -> int:
        """Percentage of columns in the first block, slightly above a linked row's allowed mismatch."""
        return min(100, (100 - self.percent) * 13 // 10 + 2)


def join_similar(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``n_links`` and ``similarity`` to every row.

    Texts are split on whitespace, ASCII letters are lowercased, and n-grams are compared by 64-bit
    hash. A text with fewer than n words yields a single n-gram. A null or blank text has no
    n-grams and no links.

    ``n_links`` counts the other rows a row is linked to, and ``similarity`` is its maximum
    similarity to them, or 0. Duplicate rows are linked like any other copies. ``component_id`` is
    the smallest id in the connected component; it is null only if all of those ids are null.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(row_key().alias("row_key"), col("doc_id").cast("long"), "text")
    with Workspace(docs.sparkSession) as workspace:
        shingled_docs = _first_block_shingles(texts, settings).withColumn(
            "node", monotonically_increasing_id()
        )
        shingled_docs = workspace.store(shingled_docs)
        distinct_sets = workspace.store(
            shingled_docs.where("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                *(F.min(name).alias(name) for name in ("node", "doc_id", "row_key")),
                expr("count(*) AS n_copies"),
            )
        )
        candidates = workspace.store(
            _filter_candidate_sets(distinct_sets, shingled_docs, settings.percent)
        )
        candidates = join_lookup(
            texts.drop("doc_id"), candidates, "row_key", "inner"
        ).dropDuplicates(["node"])
        shingle_sets = workspace.store(
            _full_shingle_sets(candidates, settings.shingle_words)
        )
        links = find_linked_sets(
            shingle_sets, settings.percent, settings.block_entries, workspace
        )

        doc_digests = shingled_docs.select(
            "row_key", "doc_id", "n_shingles", "digest"
        ).distinct()
        annotations = join_lookup(
            doc_digests, _aggregate_by_digest(distinct_sets, links), "digest"
        ).selectExpr(
            "row_key",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(similarity, 0) AS similarity",
        )
        return join_annotations(docs, checkpoint(annotations))


def _first_block_shingles(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's shingle count, set digest, and ``shingles`` in the first column block."""

    def summarize_batches(batches):
        for batch in slice_batches(batches):
            shingle_sets = ShingleSets.of(batch["text"], settings.shingle_words)
            in_block = (
                assign_buckets(shingle_sets.hashes, 100)
                < settings.first_columns_percent
            )
            first_block = ShingleSets(
                shingle_sets.hashes[in_block],
                counts_to_offsets(in_block)[shingle_sets.offsets],
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": shingle_sets.digests(),
                    "shingles": first_block.to_arrow(),
                }
            )

    schema = "row_key string, doc_id long, n_shingles long, digest string, shingles array<long>"
    return texts.mapInArrow(summarize_batches, schema)


def _filter_candidate_sets(
    distinct_sets: DataFrame, shingled_docs: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct sets that could still share ``percent`` of their n-grams."""
    shingle_stats = shingled_docs.selectExpr(
        "node", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        expr("min(node) AS node"), expr("count(*) AS n_rows")
    )
    singleton_counts = (
        shingle_stats.where("n_rows = 1").groupBy("node").agg(expr("count(*) AS n_own"))
    )
    return (
        distinct_sets.join(singleton_counts, "node", "left")
        .where(f"100 * (n_shingles - coalesce(n_own, 0)) >= {percent} * n_shingles")
        .select("row_key", "node", "n_copies")
    )


def _full_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches):
        for batch in slice_batches(batches):
            shingle_sets = ShingleSets.of(batch["text"], shingle_words)
            yield batch.select(["node", "n_copies"]).append_column(
                "shingles", shingle_sets.to_arrow()
            )

    shingle_sets = texts.mapInArrow(
        shingle_batches, "node long, n_copies long, shingles array<long>"
    )
    return shingle_sets.withColumn("label", col("node"))


def _aggregate_by_digest(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the component and link statistics per ``digest``, including links among its copies."""
    link_stats = links.groupBy("node").agg(
        expr("sum(n_links) AS n_links"), expr("max(similarity) AS similarity")
    )
    roots = connected_components(links.select("node", "root"))
    distinct_sets = checkpoint(
        distinct_sets.join(link_stats, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "doc_id",
            "coalesce(root, node) AS root",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            "IF(n_copies > 1, 1, similarity) AS similarity",
        )
    )
    component_ids = distinct_sets.groupBy("root").agg(
        expr("min(doc_id) AS component_id")
    )
    return join_lookup(distinct_sets, component_ids, "root").drop("root", "doc_id")

"""Near-duplicate detection using locality-sensitive hashing (LSH) and exact verification.

Documents with identical shingle sets collapse into one node, and nodes whose sketches match in a
band share a bucket. Buckets are never expanded into all pairs or truncated:

1. Each node is compared with the pivot (smallest node) of each of its buckets, which resolves
   groups of nearly identical documents.
2. If a bucket still spans multiple components, its nodes are verified by ``find_linked_sets``,
   once per node regardless of how many buckets it is in. Size and prefix filters prune documents
   that only share a passage or template, and nodes in the same component are not compared again.
3. The remaining candidates are compared in bounded-size tiles, balanced across tasks by weight.
   Each pair belongs to at most one tile, and each tile returns one row per linked node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
)

from lanetrace.llm.arrays import slice_batches
from lanetrace.llm.components import connected_components
from lanetrace.llm.documents import join_annotations, row_key, temp_column_name
from lanetrace.llm.overlap_product import find_linked_sets
from lanetrace.llm.sketches import ShingleSets
from lanetrace.operators.joins import Dimension, join_lookup, count_rows_per_key
from lanetrace.session import checkpoint, ship_package
from lanetrace.workspace import Workspace


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``percent``.

    A pair with similarity ``s`` matches in no band with a probability of about
    ``(1 - s ** band_rows) ** n_bands``: with the defaults, 3e-6 at 0.8 and 7e-9 at 0.85. A tile
    consists of two blocks of about ``block_entries`` shingles; its size does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 32
    band_rows: int = 5
    seed: int = 0
    block_entries: int = 600_000

    def __post_init__(self):
        counts = self.shingle_words, self.n_bands, self.band_rows, self.block_entries
        if not 0 < self.percent <= 100 or min(counts) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and all counts must be at least 1"
            )


def find_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row.

    Text is tokenized on whitespace, with ASCII letters lowercased. A text shorter than the shingle
    size forms a single shingle. Null texts and texts without words have no shingles and are never
    linked. ``component_id`` is the smallest id in the connected component, and the document with
    that id is marked ``kept``. Duplicate rows get the same result. ``component_id`` is null only
    if all ids in the component are null.
    """
    groups = _find_duplicate_groups(docs, settings).select(
        "row_key", "n_shingles", "component_id"
    )
    return join_annotations(docs, groups).withColumn(
        "kept", expr("doc_id <=> component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicates`` group, choosing the smallest id.

    Ties between rows with the same id are broken by a hash of the text.
    """
    keep_col = temp_column_name()
    groups = _find_duplicate_groups(docs, settings).select(
        "row_key", expr("row_key = leader").alias(keep_col)
    )
    return (
        join_annotations(docs, groups, distinct=True)
        .where(col(keep_col))
        .drop(keep_col)
    )


def _find_duplicate_groups(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return the shingle count, component id and canonical row (``leader``) per ``row_key``."""
    ship_package(docs.sparkSession)
    texts = docs.select(row_key().alias("row_key"), col("doc_id").cast("long"), "text")
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(_compute_sketches(texts, settings))
        first_row_expr = "min(struct(doc_id IS NULL, doc_id, row_key)) AS first_row"
        nodes = sketches.where("n_shingles > 0").groupBy("digest", "n_shingles")
        nodes = nodes.agg(expr(first_row_expr), first("bands").alias("bands"))
        nodes = workspace.store(nodes.withColumn("node", monotonically_increasing_id()))

        members = workspace.store(_bucket_members(nodes))
        candidates = nodes.join(members, "node", "left_semi").select(
            "first_row.row_key", "node"
        )
        candidates = join_lookup(texts, candidates, "row_key", "inner").select(
            "node", "text"
        )
        sets = workspace.store(
            _shingle_sets(candidates.dropDuplicates(["node"]), settings)
        )

        roots = connected_components(_links_to_pivots(members, sets, settings))
        component_links = _find_component_links(
            _find_unresolved_nodes(members, roots), sets, settings, workspace
        )
        nodes = nodes.selectExpr("digest", "first_row", "node AS component")
        nodes = _relabel_components(
            _relabel_components(nodes, roots), connected_components(component_links)
        )

        leaders = nodes.groupBy("component").agg(F.min("first_row").alias("first"))
        leaders = leaders.selectExpr(
            "component", "first.doc_id AS component_id", "first.row_key AS leader"
        )
        leaders_by_digest = join_lookup(
            nodes.drop("first_row"), leaders, "component"
        ).drop("component")
        annotated = join_lookup(
            sketches.drop("bands").distinct(), leaders_by_digest, "digest"
        )
        return checkpoint(
            annotated.selectExpr(
                "row_key",
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                "coalesce(leader, row_key) AS leader",
            )
        )


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def sketch_batches(batches):
        for batch in slice_batches(batches):
            sets = ShingleSets.of(batch["text"], settings.shingle_words)
            band_keys = sets.band_keys(
                settings.n_bands, settings.band_rows, settings.seed
            )
            offsets = np.arange(len(batch) + 1) * settings.n_bands
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": sets.digests(),
                    "bands": pa.ListArray.from_arrays(offsets, band_keys.ravel()),
                }
            )

    schema = (
        "row_key string, doc_id long, n_shingles long, digest string, bands array<long>"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _shingle_sets(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def shingle_batches(batches):
        for batch in slice_batches(batches):
            sets = ShingleSets.of(batch["text"], settings.shingle_words)
            yield pa.record_batch({"node": batch["node"], "shingles": sets.to_arrow()})

    return texts.mapInArrow(shingle_batches, "node long, shingles array<long>")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's smallest node as ``pivot``."""
    members = nodes.selectExpr("node", "n_shingles", "explode(bands) AS bucket")
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), expr("count(*) n_rows")
    )
    buckets = Dimension.of(buckets.where("n_rows > 1"))
    return buckets.attach_to(members, "bucket", "inner", sizes=buckets.rows).drop(
        "n_rows"
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``component`` in ``df`` with its root."""
    with_roots = join_lookup(
        df, roots.withColumnRenamed("node", "component"), "component"
    )
    return with_roots.withColumn("component", coalesce("root", "component")).drop(
        "root"
    )


def _links_to_pivots(
    members: DataFrame, sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    pivot_sizes = (
        members.where("node = pivot")
        .selectExpr("pivot", "n_shingles AS n_pivot")
        .distinct()
    )
    pairs = (
        members.where("node != pivot").select("node", "pivot", "n_shingles").distinct()
    )
    size_cols = "n_shingles", "n_pivot"
    size_filter = 100 * least(*size_cols) >= settings.percent * greatest(*size_cols)
    pairs = checkpoint(join_lookup(pairs, pivot_sizes, "pivot").where(size_filter))
    # Join the pivots last, with salting, so that large groups are distributed by their actual size.
    pivot_sets = Dimension(sets.toDF("pivot", "of_pivot"), small=False)
    with_node_sets = pairs.join(sets, "node")
    set_pairs = pivot_sets.attach_to(
        with_node_sets, "pivot", "inner", count_rows_per_key(pairs, "pivot")
    )
    return set_pairs.where(
        f"{100 + settings.percent}L * size(array_intersect(shingles, of_pivot))"
        f" >= {settings.percent} * (n_shingles + n_pivot)"
    ).select("node", "pivot")


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return nodes that share a bucket with a not-yet-compared node from another component."""
    non_pivots = members.where("node != pivot").selectExpr(
        "bucket", "node", "node AS component"
    )
    non_pivots = _relabel_components(non_pivots, roots)
    buckets = non_pivots.groupBy("bucket").agg(
        expr("min(component) != max(component) AS is_mixed")
    )
    unresolved = join_lookup(
        non_pivots, buckets.where("is_mixed").select("bucket"), "bucket", "left_semi"
    )
    return unresolved.select("node", "component").distinct()


def _find_component_links(
    unresolved: DataFrame,
    sets: DataFrame,
    settings: SimilaritySettings,
    workspace: Workspace,
) -> DataFrame:
    """Return the pairs of components connected by links between ``unresolved`` nodes."""
    labels = Dimension.of(unresolved.selectExpr("node", "component AS label"))
    labelled_sets = labels.attach_to(sets, "node", "inner").selectExpr(
        "*", "1L AS n_copies"
    )
    links = find_linked_sets(
        workspace.store(labelled_sets),
        settings.percent,
        settings.block_entries,
        workspace,
    )
    links = labels.attach_to(links, "node", "inner").selectExpr(
        "label AS joins", "root AS node"
    )
    return labels.attach_to(links, "node", "inner").select("label", "joins")

"""Set similarity join using a blocked product of the incidence matrix with its transpose.

Rows are sets and columns are their elements, so the product contains all intersection sizes.
Sets of sizes ``a`` and ``b`` need an overlap of at least ``(a + b) * t / (1 + t)`` to reach a
Jaccard similarity of ``t``. Every step uses this bound to prune work without false negatives:

1. Columns that occur in only one row cannot contribute to an overlap. Rows with too few remaining
   columns are dropped.
2. Rows are sorted to keep similar sets together, then split into blocks of equal weight.
3. Prefix filtering: with each row's columns sorted rarest first, a pair's overlap is bounded by
   either row's suffix from their first common column. Each prefix column therefore implies a
   maximum partner size, and rows are routed only to blocks containing a compatible partner.
4. Each tile (a pair of blocks) is multiplied in one task. Every pair of sets belongs to exactly
   one tile, and a tile returns one row per linked set rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from lanetrace.llm.arrays import distinct, counts_to_offsets, run_bounds
from lanetrace.llm.ordering import with_exclusive_prefix_sum
from lanetrace.llm.stretches import expand_ranges_in_chunks
from lanetrace.operators.joins import Dimension, join_lookup
from lanetrace.session import checkpoint_with_metrics, ship_package
from lanetrace.workspace import Workspace

# Each row's weight is its entry count plus 1 / _MAX_BLOCK_ROWS of a block, capping rows per block.
_MAX_BLOCK_ROWS = 1500

# Approximate number of cells a dense product processes in the time of one sparse addition.
_DENSE_SPEEDUP = 400
_DENSE_COLUMNS = 2048

_LINKS_SCHEMA = "node long, root long, n_links long, similarity double"


def find_linked_sets(
    sets: DataFrame, percent: int, block_entries: int, workspace: Workspace
) -> DataFrame:
    """Return one row per tile and linked ``node``. ``sets`` should already be materialized.

    Each set has a unique ``node``, its distinct ``shingles``, the ``n_copies`` it represents, and
    a ``label``. Sets with the same label are not compared. Each result row has a ``root`` the node
    is connected to, the total copies of its matches (``n_links``), and its maximum ``similarity``.
    """
    ship_package(sets.sparkSession)
    tiles = plan_tiles(sets, percent, block_entries, workspace)
    return workspace.store(
        tiles.mapInArrow(lambda rows: _multiply_tiles(rows, percent), _LINKS_SCHEMA)
    )


def plan_tiles(
    sets: DataFrame, percent: int, block_entries: int, workspace: Workspace
) -> DataFrame:
    """Return the rows of each tile (blocks ``low`` and ``high``), balancing partitions by weight."""
    rows = workspace.store(_filter_shared_shingles(sets, percent))
    weight = expr(
        f"size(shingles) + {max(block_entries // _MAX_BLOCK_ROWS, 1)}L AS weight"
    )
    order_by = ["family", expr("nullif(label, node)"), "size", "node"]
    row_weights = rows.select("node", "label", "size", "family", weight)
    block_assignments = with_exclusive_prefix_sum(
        row_weights, "before", col("weight"), order_by
    ).selectExpr(
        "node",
        "weight",
        f"before div {block_entries} AS block",
        f"concat_ws(':', before div {block_entries}, family) AS cell",
    )
    block_assignments = Dimension.of(block_assignments)
    rows = block_assignments.attach_to(rows, "node", "inner")

    cells = block_assignments.rows.groupBy("cell").agg(
        expr("sum(weight) AS weight"), expr("count(*) AS n_rows")
    )
    tile_assignments = workspace.store(_assign_tiles(rows, percent).join(cells, "cell"))
    tiles = tile_assignments.groupBy("low", "high").agg(
        expr("sum(weight) AS weight"),
        expr("min(block) = low AND max(block) = high AS is_met"),
    )
    hash_order = [xxhash64("low", "high"), "low", "high"]
    tiles, metrics = checkpoint_with_metrics(
        with_exclusive_prefix_sum(
            tiles.where("is_met"), "before", col("weight"), hash_order
        ),
        weight="coalesce(sum(weight), 0)",
    )
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    task_weight = min(4 * block_entries, metrics["weight"] // parallelism + 1)
    routes = tile_assignments.join(tiles, ["low", "high"]).selectExpr(
        "cell", "low", "high", f"int(before div {task_weight}) AS task"
    )
    routed_rows = Dimension.of(routes).attach_to(rows, "cell", "inner", sizes=cells)
    return routed_rows.repartitionById(
        metrics["weight"] // task_weight + 1, "task"
    ).select("low", "high", "block", "node", "label", "size", "n_copies", "shingles")


def _filter_shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return the shared ``shingles``, rarest first, of sets that overlap enough with other labels.

    A shingle's owner is the smallest label that contains it, and a set's ``family`` is the median
    owner of its shingles. Near duplicates of a text therefore have the same family.
    """
    entries = sets.selectExpr("node", "label", "explode(shingles) AS shingle")
    shingle_stats = entries.groupBy("shingle").agg(
        expr("count(*) AS n_rows"),
        expr("min(label) AS owner"),
        expr("max(label) AS last"),
    )
    shared_shingles = Dimension.of(shingle_stats.where("owner != last").drop("last"))
    entries = shared_shingles.attach_to(
        entries.drop("label"), "shingle", "inner", sizes=shared_shingles.rows
    )
    # Repartition first to skip map-side aggregation, since collect_list does not shrink the shuffle.
    rows = entries.repartition("node").groupBy("node")
    rows = rows.agg(
        expr("sort_array(collect_list(struct(n_rows, shingle, owner))) AS held")
    )
    set_metadata = sets.selectExpr(
        "node", "label", "n_copies", "bigint(size(shingles)) AS size"
    )
    return (
        rows.join(set_metadata, "node")
        .where(f"100L * size(held) >= {percent} * size")
        .selectExpr(
            *set_metadata.columns,
            "sort_array(held.owner)[int(size(held) div 2)] AS family",
            "held.shingle AS shingles",
        )
    )


def _assign_tiles(rows: DataFrame, percent: int) -> DataFrame:
    """Assign each ``cell`` (one family's rows within a block) to tiles using prefix filtering."""
    prefix_length = f"int(size(shingles) - ({percent} * size + 99) div 100 + 1)"
    prefix_entries = rows.selectExpr(
        "cell",
        "block",
        "label",
        "size",
        "size(shingles) AS n_shared",
        f"posexplode(slice(shingles, 1, {prefix_length})) AS (place, shingle)",
    )
    max_partner_size = f"(n_shared - place) * {100 + percent}L div {percent} - size"
    cell_bounds = prefix_entries.groupBy("shingle", "cell", "block").agg(
        expr("min(size) AS smallest"),
        expr(f"max({max_partner_size}) AS reach"),
        expr("min(label) AS first"),
        expr("max(label) AS last"),
    )
    partner_bounds = cell_bounds.groupBy("shingle", expr("block AS partner")).agg(
        expr("min(smallest) AS its_smallest"),
        expr("max(reach) AS its_reach"),
        expr("min(first) AS its_first"),
        expr("max(last) AS its_last"),
    )
    return (
        join_lookup(cell_bounds, partner_bounds, "shingle", "inner")
        .where("its_smallest <= reach AND smallest <= its_reach")
        .where("least(first, its_first) != greatest(last, its_last)")
        .selectExpr(
            "cell",
            "block",
            "least(block, partner) low",
            "greatest(block, partner) high",
        )
        .distinct()
    )


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches).sort_by(
        [("low", "ascending"), ("high", "ascending")]
    )
    for start, end in pairwise(
        run_bounds(rows["low"].to_numpy(), rows["high"].to_numpy())
    ):
        tile = rows.slice(start, end - start)
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[column]))
            for column in ("low", "high")
        )
        yield _summarise_links(left, right, percent)


def _summarise_links(left: pa.Table, right: pa.Table, percent: int) -> pa.RecordBatch:
    """Return one row per linked set in two blocks. Pass the same block twice for a self-join."""

    def get_column_pair(column: str) -> tuple[np.ndarray, np.ndarray]:
        return left[column].to_numpy(), right[column].to_numpy()

    overlaps = count_overlaps(left["shingles"], right["shingles"])
    size_sums = np.add.outer(*get_column_pair("size"))
    is_link = (100 + percent) * overlaps >= percent * size_sums
    src, dst = np.nonzero(is_link & np.not_equal.outer(*get_column_pair("label")))
    similarity = overlaps[src, dst] / (size_sums[src, dst] - overlaps[src, dst])
    nodes = np.concatenate(get_column_pair("node"))
    n_copies = np.concatenate(get_column_pair("n_copies"))
    if left["block"][0] != right["block"][0]:
        dst += len(left)
        src, dst, similarity = np.r_[src, dst], np.r_[dst, src], np.tile(similarity, 2)

    n_links = np.zeros(len(nodes), np.int64)
    max_similarity = np.zeros(len(nodes))
    np.add.at(n_links, src, n_copies[dst])
    np.maximum.at(max_similarity, src, similarity)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    summary = {
        "node": nodes,
        "root": nodes[roots],
        "n_links": n_links,
        "similarity": max_similarity,
    }
    return pa.record_batch(summary).filter(n_links > 0)


def count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the ``left`` and ``right`` sets.

    Each column of the incidence matrix adds one to every pair of rows that contain it. Columns
    that affect a significant fraction of all pairs are instead packed into dense panels and
    counted by matrix multiplication.
    """
    sides = [chunked.combine_chunks() for chunked in (left, right)]
    rows = [sets.value_parent_indices().to_numpy() for sets in sides]
    first_indices, columns = distinct(
        np.concatenate([sets.flatten() for sets in sides]).view(np.uint64)
    )
    columns = np.split(columns, [len(rows[0])])
    counts = [np.bincount(indices, minlength=len(first_indices)) for indices in columns]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    is_dense = counts[0] * counts[1] * _DENSE_SPEEDUP > overlaps.size

    right_rows_by_column = rows[1][np.argsort(columns[1])]
    n_partners = np.where(is_dense, 0, counts[1])[columns[0]]
    for left_idx, right_idx in expand_ranges_in_chunks(
        counts_to_offsets(counts[1])[columns[0]], n_partners
    ):
        flat_indices = rows[0][left_idx] * len(right) + right_rows_by_column[right_idx]
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )

    dense_index = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    dense_columns = [dense_index[indices] for indices in columns]
    n_dense = is_dense.sum()
    for panel_start in range(0, n_dense, _DENSE_COLUMNS):
        width = min(_DENSE_COLUMNS, n_dense - panel_start)
        panels = []
        for side, row_idx, col_idx in zip(sides, rows, dense_columns):
            in_panel = (col_idx >= panel_start) & (col_idx < panel_start + width)
            panels.append(np.zeros((len(side), width), np.float32))
            panels[-1][row_idx[in_panel], col_idx[in_panel] - panel_start] = 1
        overlaps += (panels[0] @ panels[1].T).astype(np.int64)
    return overlaps

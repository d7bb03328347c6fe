"""Training read order for a token store that preserves the corpus's source mix in every shard.

Token files are sorted by ``doc_id``, which clusters copies of a document and often entire sources.
A reading order is a small sidecar table that splits each source into fixed-size token blocks and
interleaves them by Sainte-Laguë quotients. No tokens are copied, so it is cheap to create
another order for a different epoch or sequence length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from lanetrace.llm.mixing import SOURCE_KEY, apportion_blocks
from lanetrace.llm.ordering import with_exclusive_prefix_sum
from lanetrace.llm.token_store import TokenStore
from lanetrace.operators.joins import join_lookup
from lanetrace.session import checkpoint_with_metrics
from lanetrace.sources import files

_SEGMENTS_SCHEMA = (
    "shard long, seat long, source string, place int, doc_id long, start long, skipped int,"
    " length int"
)


@dataclass(frozen=True)
class BlockLayout:
    """Tokens per block, blocks per shard, and the seed used to shuffle each source."""

    block_tokens: int = 2048
    blocks_per_shard: int = 1024
    seed: int = 0

    def __post_init__(self):
        if min(self.block_tokens, self.blocks_per_shard) < 1:
            raise ValueError("blocks and shards must not be empty")


@dataclass(frozen=True)
class ReadingOrder:
    """A reading order stored under ``name`` in a token store's directory."""

    store: TokenStore
    name: str = "order"

    @property
    def path(self) -> str:
        """The directory of the reading order table."""
        return f"{self.store.path}/{self.name}"

    def pieces(self) -> DataFrame:
        """Return the segments of each block, with its ``shard`` and sequence number (``seat``).

        ``place`` is the segment's offset within the block. The segment covers ``length`` tokens,
        from offset ``skipped``, of the stored row that begins at ``start``.
        """
        return self.store.spark.read.schema(_SEGMENTS_SCHEMA).orc(
            files.escape_glob(self.path)
        )

    def quotas(self) -> DataFrame:
        """Return ``n_blocks`` and ``n_tokens`` for each shard and source."""
        aggregates = "count_if(place = 0) AS n_blocks", "sum(length) AS n_tokens"
        return self.pieces().groupBy("shard", "source").agg(*map(expr, aggregates))

    def blocks(self, *shards: int) -> DataFrame:
        """Return token ``ids`` per block in ``shards`` (default: all). Read in ``seat`` order."""
        segments = self.pieces().drop("doc_id")
        if shards:
            segments = segments.where(col("shard").isin(*shards))
        segment_tokens = join_lookup(
            self.store.read(), segments, "start", "inner"
        ).selectExpr(
            "shard",
            "seat",
            "source",
            "struct(place, slice(ids, skipped + 1, length) AS ids) piece",
        )
        ids = expr("flatten(sort_array(collect_list(piece)).ids) AS ids")
        return segment_tokens.groupBy("shard", "seat", "source").agg(ids)


def write_reading_order(
    store: TokenStore, layout: BlockLayout = BlockLayout(), name: str = "order"
) -> ReadingOrder:
    """Write a reading order under a new ``name``, covering each token of ``store`` exactly once.

    The store must have the ``source`` tag. Each source's rows are packed into blocks in a seeded
    random order, with duplicate rows placed independently. Only a source's last block can be
    partial, and long texts span multiple blocks. The next block comes from the source with the
    highest ``tokens / (2 * assigned_blocks + 1)``.

    Null is treated as a separate source. Ties are broken by source sort order, nulls first. An
    empty store produces an order with no segments.
    """
    block_size = layout.block_tokens
    docs = store.read("source").selectExpr(
        "doc_id", "start", "n_tokens", "source", SOURCE_KEY
    )
    sort_keys = ["source_key", xxhash64("start", lit(layout.seed)), "start"]
    docs = with_exclusive_prefix_sum(docs, "before", col("n_tokens"), sort_keys)
    aggregates = (
        "min(before) AS source_start",
        "sum(n_tokens) AS target",
        "sum(n_tokens) AS capacity",
    )
    sources, metrics = checkpoint_with_metrics(
        docs.groupBy("source_key").agg(*map(expr, aggregates)),
        n_sources="count(*)",
        n_seats=f"coalesce(sum((capacity + {block_size - 1}) div {block_size}), 0)",
    )
    block_order = apportion_blocks(
        sources, metrics["n_sources"], metrics["n_seats"], block_size
    )
    block_expr = f"explode(sequence(low div {block_size}, (low + n_tokens - 1) div {block_size})) AS block"
    segments = (
        join_lookup(docs, sources.select("source_key", "source_start"), "source_key")
        .selectExpr("*", "before - source_start AS low")
        .selectExpr("*", block_expr)
        .join(block_order, ["source_key", "block"])
        .selectExpr(
            f"seat div {layout.blocks_per_shard} AS shard",
            "seat",
            "source",
            f"int(greatest(low - block * {block_size}, 0)) AS place",
            "doc_id",
            "start",
            f"int(greatest(block * {block_size} - low, 0)) AS skipped",
            f"int(least(n_tokens - skipped, {block_size} - place)) AS length",
        )
    )
    order = ReadingOrder(store, name)
    segments.hint("rebalance", "shard").sortWithinPartitions("seat", "place").write.orc(
        order.path
    )
    return order

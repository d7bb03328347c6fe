"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    when,
    xxhash64,
)

from lanetrace.llm.documents import (
    WORD_PATTERN,
    join_annotations,
    row_key,
    temp_column_name,
    text_or_empty,
)
from lanetrace.llm.ordering import with_exclusive_prefix_sum
from lanetrace.operators.joins import join_lookup
from lanetrace.session import checkpoint, checkpoint_with_metrics

SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"


@dataclass(frozen=True)
class MixSettings:
    """Size and granularity settings for a data mix.

    The word budget is ``share`` times the corpus word count, and no source is read more than
    ``max_epochs`` times. Each block has ``block_words`` words, and a source's allocation is within
    about one block of its target. Larger blocks are cheaper to plan and are precise enough for a
    large corpus.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 32
    blocks_per_shard: int = 1024
    seed: int = 0

    def __post_init__(self):
        counts = self.max_epochs, self.block_words, self.blocks_per_shard
        if self.share < 0 or min(counts) < 1:
            raise ValueError(
                "share must not be negative, and all counts must be at least 1"
            )


@dataclass(frozen=True)
class Mix:
    """A planned data mix.

    ``documents`` has one row per input row, with its ``size``, its source's ``source_size`` and
    ``target``, and the number of words ``taken`` from it. ``blocks`` has one row per block, with
    its allocation rank (``seat``), ``shard``, ``source`` and index within that source (``block``).
    """

    documents: DataFrame
    blocks: DataFrame
    block_words: int

    def quotas(self) -> DataFrame:
        """Return the block count (``n_blocks``) per shard and source."""
        return self.blocks.groupBy("shard", "source").agg(count("*").alias("n_blocks"))

    def with_first_shard(self) -> DataFrame:
        """Return ``documents`` with the first ``shard`` that reads each one, or null if unused."""
        # Give unused documents salted negative block ids, which never match and avoid join skew.
        block_expr = f"IF(taken > 0, offset div {self.block_words}, -1 - abs(bigint(hash(row_key))))"
        shards = self.blocks.select("source_key", "block", "shard")
        docs_with_block = self.documents.withColumn("block", expr(block_expr))
        return docs_with_block.join(shards, ["source_key", "block"], "left").drop(
            "block"
        )

    def pieces(self) -> DataFrame:
        """Return the document segments that fill each block, with their block offset (``place``)."""
        block_words = self.block_words
        reads = self.documents.where("taken > 0").selectExpr(
            "*", "explode(sequence(0, (taken - 1) div size)) AS epoch"
        )
        reads = reads.selectExpr(
            "doc_id",
            "source_key",
            "epoch * source_size + offset AS low",
            "low + least(size, taken - epoch * size) AS high",
        )
        blocks_expr = f"explode(sequence(low div {block_words}, (high - 1) div {block_words})) AS block"
        return (
            reads.selectExpr("*", blocks_expr)
            .join(self.blocks, ["source_key", "block"])
            .selectExpr(
                "shard",
                "seat",
                f"greatest(low - block * {block_words}, 0) AS place",
                "source",
                "doc_id",
                f"greatest(block * {block_words} - low, 0) AS first_word",
                f"least(high - low - first_word, {block_words} - place) AS n_words",
            )
        )


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights cycling from 1 to ``period`` to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_exclusive_prefix_sum(
        sources, "rank", lit(1), [asc_nulls_last("source")]
    )
    return ranked.selectExpr("source", f"rank % {period} + 1 AS weight")


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix of ``docs`` that samples each ``source`` according to ``weights``.

    Targets are proportional to the weights and capped at ``max_epochs`` times the source size,
    with any excess redistributed to the other sources. Each block is then allocated to the source
    with the highest quotient ``target / (2 * allocated blocks + 1)``, and consecutive blocks form
    a shard. Every shard and contiguous range of shards therefore approximates the target mix. A
    source fills its blocks from its documents in a seeded order, starting a new epoch when they
    are exhausted. Only the block in which it reaches ``max_epochs`` can be partially filled.

    Null is treated as a separate source. Sources with a missing, null or non-positive weight get
    no blocks, and multiple weights for a source are summed. Ties are broken by source order, nulls
    first. Empty texts have size 0, duplicate rows are counted separately, and other columns are
    ignored.
    """
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.select(
        "doc_id", row_key().alias("row_key"), expr(SOURCE_KEY), word_count
    )
    doc_sizes = checkpoint(doc_sizes)
    weights = weights.where("weight > 0 AND NOT isnan(weight)").groupBy(
        expr(SOURCE_KEY)
    )
    sources, metrics = checkpoint_with_metrics(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.agg(F.sum("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .fillna({"weight": 0.0})
        .withColumn("capacity", col("source_size") * settings.max_epochs),
        n_words="coalesce(sum(source_size), 0)",
        n_sources="greatest(count(*), 1)",
    )
    budget = settings.share * metrics["n_words"]
    level, allocated_words = _solve_water_filling(sources, budget)
    sources = sources.withColumn("target", least("capacity", col("weight") * level))
    block_words = settings.block_words

    blocks = apportion_blocks(
        sources,
        metrics["n_sources"],
        math.ceil(allocated_words / block_words),
        block_words,
    ).selectExpr(
        "seat",
        f"seat div {settings.blocks_per_shard} AS shard",
        "source_key",
        "IF(source_key = '', NULL, substring(source_key, 2)) AS source",
        "block",
    )
    quotas = blocks.groupBy("source_key").agg((count("*") * block_words).alias("quota"))
    sources = with_exclusive_prefix_sum(
        sources, "source_start", col("source_size"), ["source_key"]
    )
    sources = sources.join(quotas, "source_key", "left").fillna({"quota": 0})
    sources = sources.withColumn("quota", least("quota", "capacity"))

    order_by = ["source_key", xxhash64("row_key", lit(settings.seed)), "row_key"]
    doc_offsets = with_exclusive_prefix_sum(doc_sizes, "start", col("size"), order_by)
    documents = join_lookup(doc_offsets, sources, "source_key").selectExpr(
        *doc_sizes.columns,
        "source_size",
        "target",
        "start - source_start AS offset",
        "IF(size = 0, 0, quota div source_size * size"
        " + least(size, greatest(0, quota % source_size - offset))) AS taken",
    )
    return Mix(documents, blocks, block_words)


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated as often as ``plan_mix`` samples it.

    The document in which a source's last block ends is rounded to a whole number of copies.
    Copies are split evenly across duplicate rows.
    """
    n_copies_col = temp_column_name()
    copy_col = temp_column_name()
    plan_by_key = plan_mix(docs, weights, settings).documents.groupBy("row_key")
    copy_counts = plan_by_key.agg(
        expr("int(round(try_divide(sum(taken), sum(size))))").alias(n_copies_col)
    )
    repeat_expr = explode(array_repeat(lit(0), col(n_copies_col)))
    return (
        join_annotations(docs, copy_counts)
        .withColumn(copy_col, repeat_expr)
        .drop(n_copies_col, copy_col)
    )


def _solve_water_filling(sources: DataFrame, budget: float) -> tuple[float, float]:
    """Return the level (words per unit weight) that exhausts the budget, and the words allocated."""
    level = 0.0
    while True:
        is_capped = col("capacity") <= col("weight") * level
        agg_exprs = F.sum(when(is_capped, col("capacity"))), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = (
            sources.where("weight > 0").agg(*agg_exprs).fillna(0).first()
        )
        if not uncapped_weight:
            return level, capped_words
        next_level = (budget - capped_words) / uncapped_weight
        if next_level <= level:
            return level, budget
        level = next_level


def apportion_blocks(
    sources: DataFrame, n_sources: int, n_seats: int, block_words: int
) -> DataFrame:
    """Return the ``n_seats`` candidate blocks with the highest Sainte-Laguë quotients.

    Rounding the targets leaves at most one extra seat per source, which bounds the number of
    candidate blocks each source needs.
    """
    # Generate block indices in two stages so that a large source is spread across tasks.
    chunk_size = 4096
    last_block_expr = f"least((capacity - 1) div {block_words}, ceil(target / {block_words}) + {n_sources})"
    chunks = sources.where("target > 0").selectExpr("*", f"{last_block_expr} AS last")
    chunks = chunks.selectExpr(
        "*", f"explode(sequence(0, last, {chunk_size})) AS first"
    )
    blocks_expr = (
        f"explode(sequence(first, least(last, first + {chunk_size - 1}))) AS block"
    )
    candidates = chunks.repartition("source_key", "first").selectExpr(
        "source_key", "target", blocks_expr
    )
    order_by = [expr("target / (2 * block + 1)").desc(), "source_key", "block"]
    return with_exclusive_prefix_sum(candidates, "seat", lit(1), order_by).where(
        f"seat < {n_seats}"
    )

"""A word-level probabilistic suffix tree (Ron, Singer and Tishby 1996), stored as tables.

A state is a context whose next-word distribution differs from that of its suffix one word shorter.
The tree and the vocabulary grow with the corpus, so both stay distributed. Tasks key n-grams by
64-bit hashes, deduplicate them, and shuffle them to shards as packed binary payloads. A frequent
word therefore costs one entry per block of texts, which avoids shard skew. For scoring, a bounded
number of the most frequent entries is broadcast, and the rest are looked up in the shards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log2, pmod, xxhash64

from lanetrace.llm.arrays import (
    MAX_SLICE_BYTES,
    assign_buckets,
    bucket_sql,
    chain,
    distinct,
    flatten_bytes,
    pack,
    run_bounds,
    slice_batches,
    unpack,
)
from lanetrace.llm.documents import total_text_bytes
from lanetrace.llm.grams import NGrams, BloomFilter
from lanetrace.session import new_work_folder, ship_package
from lanetrace.sources import files
from lanetrace.workspace import Workspace

MAX_BROADCAST_ENTRIES = 1 << 20

_WEIGHT_COLUMNS = ("log_p", "log_backoff")
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, mean_depth double"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for context pruning and smoothing.

    A context of up to ``max_depth`` words stores the words that followed it at least ``min_count``
    times, with ``discount`` subtracted from each count. The remaining probability mass is spread
    over all other words by backing off to the shorter context. A context is retained if its count
    times the Kullback-Leibler divergence of the two distributions exceeds ``min_gain`` nats per
    stored word, or if it is a suffix of a longer state.
    """

    max_depth: int = 3
    min_count: int = 4
    discount: float = 0.9
    min_gain: float = 2.0

    def __post_init__(self):
        if self.max_depth < 0 or self.min_count < 1 or not 0 < self.discount < 1:
            raise ValueError(
                "need max_depth >= 0, min_count >= 1 and a discount between 0 and 1"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree, with its total and distinct training token counts.

    ``entries`` has one row per n-gram ``key``, with its ``length`` and ``count``. ``log_p`` is the
    log probability of the last word given the preceding words, if those form a state.
    ``log_backoff`` is set if the n-gram is itself a state, and is the backoff weight for words not
    stored under it. Logarithms are base 10. The root applies additive smoothing of 0.5 to every
    word and to one extra token that represents all out-of-vocabulary words.
    """

    entries: DataFrame
    max_depth: int
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``, returning its ``doc_id`` and the following columns.

        ``n_tokens`` counts the words plus the end token, and ``n_known`` those seen in training.
        ``score`` is the log probability of the text, with each token predicted by the longest state
        that is a suffix of its context. ``mean_depth`` is the mean length of those states, and
        ``base_score`` is the unigram (root) log probability. A null or empty text contains only
        the end token. IDs may be null or duplicated, and other columns are ignored.
        """
        ship_package(docs.sparkSession)
        n_blocks = _block_count(docs)
        n_shards = max(n_blocks, self.entries.count() * 8 // MAX_SLICE_BYTES)
        scorer = _Scorer(
            self.max_depth,
            math.log10(0.5 / _root_total(self.n_tokens, self.n_distinct)),
            BloomFilter.of(self.entries.where("length > 1")),
            docs.sparkSession.sparkContext.broadcast(
                _WeightTable.of(self._most_frequent().toArrow())
            ),
        )
        texts = docs.select(col("doc_id").cast("long"), "text")
        blocks = texts.withColumn("block", pmod(xxhash64("doc_id", "text"), n_blocks))
        requests = blocks.groupBy("block").applyInArrow(
            lambda block: scorer.ask(block, n_shards),
            "shard long, asker long, keys binary",
        )
        shards = self.entries.selectExpr(
            f"{bucket_sql('key', n_shards)} shard", "key", *_WEIGHT_COLUMNS
        )
        responses = requests.groupBy("shard").cogroup(shards.groupBy("shard"))
        responses = responses.applyInArrow(
            _lookup_weights, "shard long, asker long, weights binary"
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(
            lambda block, block_responses: scorer.score(block, block_responses),
            _SCORES_SCHEMA,
        )

    def _most_frequent(self) -> DataFrame:
        """Select entries in the top frequency buckets that fit within ``MAX_BROADCAST_ENTRIES``."""
        bucketed = self.entries.withColumn("class", floor(4 * log2("count")))
        bucket_sizes = sorted(bucketed.groupBy("class").count().collect(), reverse=True)
        running_totals = accumulate(size for _, size in bucket_sizes)
        top_buckets = [
            bucket
            for (bucket, _), total in zip(bucket_sizes, running_totals)
            if total <= MAX_BROADCAST_ENTRIES
        ]
        return bucketed.where(col("class").isin(top_buckets)).select(
            "key", *_WEIGHT_COLUMNS
        )


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a tree to all texts in ``docs`` and write it to the shared folder.

    Texts are ASCII-lowercased and tokenized on whitespace. Duplicate rows are counted each time.
    If ``docs`` is empty, every token is unknown and has probability 1.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("text")
    n_shards = _block_count(docs)
    with Workspace(spark) as workspace:
        words = workspace.store(_count_frequent_ngrams(texts, 0, None, 1, n_shards))
        n_tokens, n_distinct = words.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        words = words.withColumn(
            "p", (col("count") + 0.5) / _root_total(n_tokens, n_distinct)
        )
        levels = [words.where(col("count") >= settings.min_count)]
        for depth in range(1, settings.max_depth + 1):
            ngram_counts = _count_frequent_ngrams(
                texts, depth, BloomFilter.of(levels[-1]), settings.min_count, n_shards
            )
            levels.append(
                workspace.store(_with_probabilities(ngram_counts, levels[-1], settings))
            )

        root_exprs = (
            "key",
            "1 AS length",
            "count",
            "log10(p) AS log_p",
            "double(NULL) AS log_backoff",
        )
        parts, states = [words.selectExpr(*root_exprs)], None
        for depth in range(settings.max_depth, 0, -1):
            states = workspace.store(_prune_contexts(levels[depth], states, settings))
            retained_ngrams = levels[depth].join(states, "context", "left_semi")
            parts.append(
                retained_ngrams.selectExpr(
                    "key", str(depth + 1), "count", "log10(p)", "NULL"
                )
            )
            parts.append(
                states.selectExpr(
                    "context", str(depth), "n_seen", "NULL", "log_backoff"
                )
            )
        entries = reduce(DataFrame.union, parts).groupBy("key")
        entries = entries.agg(
            *(F.max(name).alias(name) for name in ("length", "count", *_WEIGHT_COLUMNS))
        )
        path = new_work_folder(spark, "suffix-tree")
        entries.write.parquet(path)
    entries = spark.read.schema(entries.schema).parquet(files.escape_glob(path))
    return SuffixTree(entries, settings.max_depth, n_tokens, n_distinct)


def _root_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + 0.5 * (n_distinct + 1)


def _block_count(docs: DataFrame) -> int:
    return max(
        total_text_bytes(docs) // MAX_SLICE_BYTES,
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def _count_frequent_ngrams(
    texts: DataFrame,
    depth: int,
    lower_order_filter: BloomFilter | None,
    min_count: int,
    n_shards: int,
) -> DataFrame:
    """Compute exact counts of the frequent n-grams of ``depth + 1`` words.

    ``context`` is an n-gram without its last word, and ``suffix`` without its first. An n-gram can
    only be frequent if both are, so it is shuffled only if both pass ``lower_order_filter``.
    """
    key_columns = ("context", "suffix") if depth else ("suffix",)

    def compute_partial_counts(batches):
        for batch in slice_batches(batches):
            ngrams = NGrams.of(batch["text"], max(depth - 1, 0))
            key_parts = [ngrams.keys[-1][1:]]
            if depth:
                maybe_frequent = lower_order_filter.passes(ngrams.keys[-1])
                idx = np.flatnonzero(
                    maybe_frequent[:-1] & maybe_frequent[1:] & (ngrams.reach >= depth)
                )
                key_parts = [ngrams.keys[-1][idx], ngrams.keys[-1][idx + 1]]
            keys = reduce(chain, key_parts)
            unique_idx, inverse_idx = distinct(keys)
            shard_ids = assign_buckets(keys[unique_idx], n_shards)
            bounds = run_bounds(shard_ids)
            payloads = {
                name: pack(part[unique_idx], bounds)
                for name, part in zip(key_columns, key_parts)
            }
            counts = pack(np.bincount(inverse_idx).astype(np.uint32), bounds)
            yield pa.record_batch(
                {"shard": shard_ids[bounds[:-1]], "count": counts, **payloads}
            )

    def merge_counts(partial_counts):
        key_parts = [unpack(partial_counts[name], np.uint64) for name in key_columns]
        keys = reduce(chain, key_parts)
        unique_idx, inverse_idx = distinct(keys)
        counts = np.bincount(
            inverse_idx, unpack(partial_counts["count"], np.uint32)
        ).astype(np.int64)
        is_frequent = counts >= min_count
        columns = zip(("key", *key_columns), (keys, *key_parts))
        columns = {
            name: values[unique_idx[is_frequent]].view(np.int64)
            for name, values in columns
        }
        return pa.table({"count": counts[is_frequent], **columns})

    partial_schema = ", ".join(
        ["shard long", *(f"{name} binary" for name in ("count", *key_columns))]
    )
    output_schema = ", ".join(f"{name} long" for name in ("count", "key", *key_columns))
    return (
        texts.mapInArrow(compute_partial_counts, partial_schema)
        .groupBy("shard")
        .applyInArrow(merge_counts, output_schema)
    )


def _with_probabilities(
    ngram_counts: DataFrame, lower_order_ngrams: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Add each word's probability ``p`` in its context, and ``q`` in the ``parent`` context."""
    contexts = lower_order_ngrams.selectExpr(
        "key AS context", "count AS n_seen", "suffix AS parent"
    )
    suffixes = lower_order_ngrams.selectExpr("key AS suffix", "p AS q")
    joined = ngram_counts.join(suffixes, "suffix").join(contexts, "context")
    return joined.withColumn("p", (col("count") - settings.discount) / col("n_seen"))


def _prune_contexts(
    ngrams: DataFrame, child_states: DataFrame | None, settings: TreeSettings
) -> DataFrame:
    """Keep the contexts that pass the divergence test or are parents of ``child_states``."""
    remaining_mass = "(1 - sum(p))"
    backoff = "((1 - sum(p)) / (1 - sum(q)))"
    gain = f"max(n_seen) * (sum(p * ln(p / q)) + {remaining_mass} * ln({backoff}))"
    contexts = ngrams.groupBy("context").agg(
        expr("max(parent) AS parent"),
        expr("max(n_seen) AS n_seen"),
        expr(f"log10({backoff}) AS log_backoff"),
        (expr(gain) > settings.min_gain * count("*")).alias("diverges"),
    )
    if child_states is None:
        return contexts.where("diverges")
    parents = child_states.selectExpr(
        "parent AS context", "true AS is_needed"
    ).distinct()
    return (
        contexts.join(parents, "context", "left")
        .where("diverges OR is_needed")
        .drop("is_needed")
    )


@dataclass(frozen=True)
class _WeightTable:
    """A weight lookup table sorted by key, with a trailing NaN sentinel row for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> _WeightTable:
        keys = entries["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        values = [
            np.append(entries[name].to_numpy()[order], np.nan)
            for name in _WEIGHT_COLUMNS
        ]
        return cls(np.append(keys[order], np.uint64(0)), np.column_stack(values))

    def find(self, keys: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[idx] == keys, idx, -1)


def _lookup_weights(requests, entries):
    """Look up the weights of the requested keys, preserving their order."""
    data, offsets = flatten_bytes(requests["keys"])
    requested_keys = data.view(np.uint64)
    weight_table = _WeightTable.of(entries)
    weights = weight_table.values.take(
        weight_table.find(requested_keys), axis=0
    ).ravel()
    packed = pack(weights, offsets // requested_keys.itemsize * len(_WEIGHT_COLUMNS))
    return requests.select(["shard", "asker"]).append_column("weights", packed)


@dataclass(frozen=True)
class _Scorer:
    """Builds shard lookup requests for a block of texts, then scores it using the responses."""

    depth: int
    log_p_unknown: float
    deep: BloomFilter
    frequent: Broadcast

    def ask(self, block: pa.Table, n_shards: int) -> pa.Table:
        keys = np.sort(self._needed(NGrams.of(block["text"], self.depth))[0])
        keys = keys[run_bounds(keys)[:-1]]
        keys = keys[self.frequent.value.find(keys) < 0]
        shard_ids = assign_buckets(keys, n_shards)
        bounds = run_bounds(shard_ids)
        block_ids = pa.repeat(block["block"][0], len(bounds) - 1)
        return pa.table(
            {
                "shard": shard_ids[bounds[:-1]],
                "asker": block_ids,
                "keys": pack(keys, bounds),
            }
        )

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = NGrams.of(block["text"], self.depth)
        keys, positions = self._needed(ngrams)
        unique_idx, inverse_idx = distinct(keys)
        inverse_idx = np.split(inverse_idx, np.cumsum([len(idx) for idx in positions]))
        broadcast_idx = self.frequent.value.find(keys[unique_idx])
        weights = self.frequent.value.values.take(broadcast_idx, axis=0)
        shard_weights = unpack(responses.sort_by("shard")["weights"], np.float64)
        weights[broadcast_idx < 0] = shard_weights.reshape(-1, len(_WEIGHT_COLUMNS))
        log_probs, log_backoffs = np.ascontiguousarray(weights.T)

        root_log_p = log_probs[inverse_idx[0]]
        is_known = ~np.isnan(root_log_p[1:])
        base_log_p = np.where(is_known, root_log_p[1:], self.log_p_unknown)
        log_p = np.append(base_log_p, 0)
        state_depth = np.zeros(len(root_log_p), np.int64)
        for depth in range(1, self.depth + 1):
            context_backoff = log_backoffs[inverse_idx[depth - 1]]
            ngram_log_p = log_probs[inverse_idx[depth]]
            is_state = ~np.isnan(context_backoff)
            has_log_p = ~np.isnan(ngram_log_p)
            next_token_idx = positions[depth - 1][is_state]
            log_p[next_token_idx] += context_backoff[is_state]
            log_p[positions[depth][has_log_p] - 1] = ngram_log_p[has_log_p]
            state_depth[next_token_idx] = depth
        log_p, state_depth = log_p[:-1], state_depth[:-1]
        starts = ngrams.offsets[:-1]
        n_tokens = np.diff(ngrams.offsets)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": n_tokens,
                "n_known": np.add.reduceat(is_known, starts, dtype=np.int64),
                "base_score": np.add.reduceat(base_log_p, starts),
                "score": np.add.reduceat(log_p, starts),
                "mean_depth": np.add.reduceat(state_depth, starts) / n_tokens,
            }
        )

    def _needed(self, ngrams: NGrams) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the keys that may be in the tree and their positions in ``ngrams.keys`` by depth.

        The tree contains an n-gram only if it also contains all of its suffixes.
        """
        positions = [np.arange(len(ngrams.keys[0]))]
        keys = [ngrams.keys[0]]
        context_lengths = np.insert(ngrams.reach, 0, 0)
        for depth, level_keys in enumerate(ngrams.keys[1:], 1):
            idx = positions[-1]
            positions.append(
                idx[self.deep.passes(level_keys[idx]) & (context_lengths[idx] >= depth)]
            )
            keys.append(level_keys[positions[-1]])
        return np.concatenate(keys), positions

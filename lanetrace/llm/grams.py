"""Hashed word n-grams for a batch of texts, and a Bloom filter for sets of n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanetrace.llm.arrays import (
    TokenizedTexts,
    assign_buckets,
    bucket_sql,
    chain,
    segment_ids,
)

MAX_FILTER_WORDS = 1 << 22

_END_TOKEN = np.uint64(1)


@dataclass(frozen=True)
class NGrams:
    """Hashed n-grams of each order for a batch of texts, each terminated by an end token.

    ``keys[d][i + 1]`` is the hash of token ``i`` and the ``d`` preceding tokens, so ``keys[d][i]``
    is the hash of its context of ``d + 1`` tokens. An end token also precedes every text. ``reach``
    is each token's maximum context length, and ``offsets`` marks the text boundaries.
    """

    keys: list[np.ndarray]
    reach: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, depth: int) -> NGrams:
        """Hash the n-grams with up to ``depth`` tokens of context, lowercasing ASCII letters."""
        tokens = TokenizedTexts.of(texts, fold_case=True)
        keys = [np.insert(tokens.hashes(), tokens.offsets, _END_TOKEN)]
        for _ in range(depth):
            keys.append(chain(np.roll(keys[-1], 1), keys[-1]))
        offsets = tokens.offsets + np.arange(len(tokens.offsets))
        return cls(
            keys, np.arange(offsets[-1]) - offsets[segment_ids(offsets)] + 1, offsets
        )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of at most ``MAX_FILTER_WORDS`` 64-bit words that sets three bits per key.

    It has no false negatives and few false positives. It is only used to avoid shuffling
    irrelevant keys, so a saturated filter hurts performance but does not affect results.
    """

    words: Broadcast

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build and broadcast a filter from the values in the ``key`` column."""
        n_words = min(keys.count() // 2 + 1, MAX_FILTER_WORDS)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
        buckets = keys.groupBy(expr(f"{bucket_sql('key', n_words)} AS place"))
        buckets = buckets.agg(expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
        words = np.zeros(n_words, np.uint64)
        words[buckets["place"].to_numpy()] = buckets["bits"].to_numpy().view(np.uint64)
        return cls(keys.sparkSession.sparkContext.broadcast(words))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        words = self.words.value[assign_buckets(keys, len(self.words.value))]
        match_bits = (
            (words >> (keys & 63))
            & (words >> (keys >> 6 & 63))
            & (words >> (keys >> 12 & 63))
        )
        return (match_bits & 1).astype(bool)

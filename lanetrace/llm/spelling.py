"""Group rare spellings under common forms at edit distance 1.

The vocabulary is indexed in a trie keyed by each word's letter count per letter group (see
``frequency_trie``). Spark handles the top levels: it partitions the trie into subtrees of bounded
size and routes each word to the subtrees within its edit budget. Tasks search those subtrees and
verify the candidates in the leaves. Neither words nor subtrees are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    shiftleft,
    translate,
    when,
    xxhash64,
)

from lanetrace.llm.documents import ascii_lower
from lanetrace.llm.frequency_trie import (
    COUNT_BITS,
    DIGIT_MASK,
    MAX_COUNT,
    FrequencyTrie,
    Leaves,
)
from lanetrace.operators.joins import Dimension, join_lookup, count_rows_per_key
from lanetrace.session import checkpoint, checkpoint_with_metrics, ship_package

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


@dataclass(frozen=True)
class TrieLayout:
    """Settings for building and sharding the trie. They do not affect results.

    A task holds up to about ``shard_words`` words, and a subtree at most a quarter of that.
    """

    n_groups: int = 16
    shard_words: int = 60_000

    def __post_init__(self):
        if not 1 <= self.n_groups <= 62 // COUNT_BITS or self.shard_words < 4:
            raise ValueError(f"cannot build a trie with {self}")


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return the ``doc_id`` and ``word`` of every ``pattern`` match in the ASCII-lowercased text.

    Null or empty texts produce no rows. Duplicate rows are not removed.
    """
    tokens = regexp_extract_all(ascii_lower(col("text")), lit(pattern), 0)
    return docs.select("doc_id", explode(tokens).alias("word"))


def count_words(
    tokens: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each distinct ``word`` meeting ``min_length`` and ``min_count``, with count ``n``."""
    words = tokens.where(length("word") >= max(min_length, 1)).groupBy("word")
    return words.agg(expr("count(*) AS n")).where(col("n") >= min_count)


def group_spellings(
    vocabulary: DataFrame, dominance: float = 5, layout: TrieLayout = TrieLayout()
) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    A word's ``form`` is its most frequent neighbour, with ties broken by code point order, provided
    that neighbour is at least ``dominance`` times as frequent; otherwise it is null. ``root`` is
    the last word in the chain of forms.

    Counts for duplicate words are summed. Null or empty words, non-positive counts and all other
    columns are dropped. Words may have any length.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    word_counts = (
        vocabulary.where("word != '' AND n > 0")
        .groupBy("word")
        .agg(expr("sum(n) AS n"))
    )
    words, metrics = checkpoint_with_metrics(word_counts, n_words="count(*)")
    pairs = find_one_edit_pairs(words, metrics["n_words"], layout)
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, n, struct(-other_n AS rarity, other AS word),"
        " other, other_n, struct(-n AS rarity, word)) AS (word, n, near)"
    )
    best_matches = symmetric_pairs.unionByName(words, allowMissingColumns=True).groupBy(
        "word", "n"
    )
    best_matches = best_matches.agg(
        expr("count(near) AS n_near"), expr("min(near) AS near")
    )
    form = when(-col("near.rarity") >= dominance * col("n"), col("near"))
    forms = checkpoint(
        best_matches.withColumns({"form": form.word, "form_n": -form.rarity}).drop(
            "near"
        )
    )
    return join_lookup(forms, _resolve_roots(forms), "word").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    words: DataFrame, n_words: int, layout: TrieLayout = TrieLayout()
) -> DataFrame:
    """Find all unique pairs at edit distance 1 among the ``n_words`` distinct words."""
    spark = words.sparkSession
    ship_package(spark)
    words_with_paths = checkpoint(
        words.withColumn("path", _trie_path(_letter_groups(words, layout.n_groups)))
    )
    n_shards = max(
        math.ceil(n_words / layout.shard_words), spark.sparkContext.defaultParallelism
    )
    shard = pmod(xxhash64("subtree", "part"), lit(n_shards)).cast("int")
    effective_layout = replace(layout, shard_words=max(n_words // n_shards, 4))
    shards = (
        _route_to_subtrees(words_with_paths, effective_layout)
        .repartitionById(n_shards, shard)
        .drop("subtree", "part")
    )
    return shards.mapInArrow(
        lambda batches: _search_shard(batches, layout.n_groups), _PAIRS_SCHEMA
    )


def _letter_groups(words: DataFrame, n_groups: int) -> list[str]:
    """Partition the alphabet into groups of roughly equal total frequency."""
    letters = words.selectExpr(
        "explode(regexp_extract_all(word, '(?s).', 0)) AS letter"
    )
    counts = sorted(
        count_rows_per_key(letters, "letter").collect(), key=lambda row: row[::-1]
    )
    groups = [""] * n_groups
    group_totals = np.zeros(n_groups, np.int64)
    for letter, count in reversed(counts):
        min_idx = group_totals.argmin()
        groups[min_idx] += letter
        group_totals[min_idx] += count
    return groups


def _trie_path(groups: list[str]) -> Column:
    path = lit(0).cast("long")
    for letters in groups:
        count = length("word") - length(translate("word", letters, ""))
        path = shiftleft(path, COUNT_BITS) + least(count, lit(MAX_COUNT))
    return path


def _route_to_subtrees(words_with_paths: DataFrame, layout: TrieLayout) -> DataFrame:
    """Replicate each word to every subtree partition it must probe.

    ``at_home`` marks the partition where the word is also indexed. The trie is split at the first
    depth where all subtrees fit the size limit, so only an individual leaf can be oversized. Such
    a leaf is hash-partitioned, and every word routed to it probes all of its partitions.
    """

    def subtree_sql(depth: str | int) -> str:
        return f"shiftright(path, {COUNT_BITS} * ({layout.n_groups} - {depth}))"

    limit = layout.shard_words // 4
    levels = count_rows_per_key(words_with_paths, "path").selectExpr(
        "*", f"explode(sequence(1, {layout.n_groups})) AS depth"
    )
    nodes = levels.groupBy("depth", expr(f"{subtree_sql('depth')} AS subtree"))
    oversized_nodes, metrics = checkpoint_with_metrics(
        nodes.agg(expr(f"ceil(sum(n_rows) / {limit}) AS n_parts")).where("n_parts > 1"),
        deepest="coalesce(max(depth), 0)",
    )
    depth = min(metrics["deepest"] + 1, layout.n_groups)
    oversized_leaves = Dimension.of(
        oversized_nodes.where(f"depth = {depth}").drop("depth")
    )

    place_values = [1 << COUNT_BITS * level for level in reversed(range(depth))]
    deltas = [(0, 0), *combinations([*place_values, 0], 2)]
    deltas_sql = ", ".join(
        f"struct({surplus}L AS surplus, {deficit}L AS deficit)"
        for surplus, deficit in deltas
    )
    routed_words = (
        words_with_paths.selectExpr(
            "*", f"{subtree_sql(depth)} AS own", f"inline(array({deltas_sql}))"
        )
        .where(f"deficit = 0 OR own & deficit * {DIGIT_MASK} != 0")
        .selectExpr(
            "word", "n", "path", "own + surplus - deficit AS subtree", "surplus"
        )
    )
    return (
        oversized_leaves.attach_to(routed_words, "subtree")
        .fillna({"n_parts": 1})
        .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
        .withColumn(
            "at_home", expr("surplus = 0 AND part = pmod(xxhash64(word), n_parts)")
        )
        .drop("surplus", "n_parts")
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], n_groups: int
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    grouped_words = pa.Table.from_batches(batches).group_by(
        ["word", "n", "path"], use_threads=False
    )
    words = grouped_words.aggregate([("at_home", "any")])
    indexed_words = words.filter(words["at_home_any"])
    if not len(indexed_words):
        return
    probes = Leaves(words)
    trie = FrequencyTrie(Leaves(indexed_words), n_groups)
    if pair_chunks := list(trie.near_pairs(probes)):
        probe_idx, match_idx = map(np.concatenate, zip(*pair_chunks))
        left = probes.words.take(probe_idx)
        right = trie.leaves.words.take(match_idx)
        columns = left["word"], left["n"], right["word"], right["n"]
        yield from pa.table(columns, ["word", "n", "other", "other_n"]).to_batches()


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer doubling."""
    roots = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = join_lookup(roots, roots.toDF("root", "onward"), "root")
        next_hops, metrics = checkpoint_with_metrics(
            next_hops, n_moving="count(onward)"
        )
        if not metrics["n_moving"]:
            return roots
        roots = next_hops.selectExpr("word", "coalesce(onward, root) AS root")

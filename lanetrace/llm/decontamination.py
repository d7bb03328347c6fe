"""Detect benchmark contamination in a corpus by searching a positional index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, monotonically_increasing_id

from lanetrace.llm.documents import row_key, temp_column_name, text_or_empty
from lanetrace.llm.positional_index import PositionalIndex, extract_terms
from lanetrace.session import checkpoint
from lanetrace.workspace import Workspace

WINDOW_WORDS = 10


@dataclass(frozen=True)
class Contamination:
    """Occurrences of benchmark n-grams in a corpus.

    ``matches`` is the result of ``PositionalIndex.search``, ``items`` maps ``phrase_id`` to
    ``item_id``, and ``lengths`` holds ``n_words`` for every row's ``doc_id`` and ``row_key``.
    """

    matches: DataFrame
    items: DataFrame
    lengths: DataFrame

    def per_document(self) -> DataFrame:
        """Aggregate the matches into one row per distinct ``doc_id`` and text.

        ``n_hit`` counts the words covered by exact matches, ``item_ids`` lists the exactly matched
        items, sorted as strings, and ``n_near`` counts the inexact matches.
        """
        exact_matches = self.matches.where("distance = 0")
        preceding_rows = "PARTITION BY row_key ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        first_uncovered = (
            f"greatest(start, max(start + length) OVER ({preceding_rows}))"
        )
        key_cols = "doc_id", "row_key"
        metric_dfs = [
            exact_matches.selectExpr(
                *key_cols, f"greatest(0, start + length - {first_uncovered}) AS n_hit"
            ),
            exact_matches.select(*key_cols, "phrase_id")
            .distinct()
            .join(self.items, "phrase_id"),
            self.matches.where("distance > 0").select(*key_cols, "distance"),
        ]
        combined = self.lengths
        for metric_df in metric_dfs:
            combined = combined.unionByName(metric_df, allowMissingColumns=True)
        doc_stats = combined.groupBy(*key_cols).agg(
            expr("max(n_words) AS n_words"),
            expr("coalesce(sum(n_hit), 0) AS n_hit"),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
            expr("count(n_hit) > 0 AS contaminated"),
            expr("count(distance) AS n_near"),
        )
        return doc_stats.drop("row_key")


def search_benchmark(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 2,
) -> Contamination:
    """Search an index for every n-gram of ``window`` terms in the ``benchmark`` items.

    Each item has an ``item_id`` and a ``text``. An item shorter than ``window`` yields one n-gram,
    and an item without terms yields none. N-grams are deduplicated across items before the search.
    An item with a null id counts towards matched words but is omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    item_terms = benchmark.select(
        col("item_id").cast("string"),
        explode(array(extract_terms(text_or_empty()))).alias("words"),
    )
    starts = f"sequence(1, greatest(1, size(words) - {window - 1}))"
    ngrams = item_terms.where("size(words) > 0").selectExpr(
        "item_id",
        f"explode(transform({starts}, first -> slice(words, first, {window}))) AS terms",
    )
    phrases = ngrams.select("terms").distinct()
    phrases = checkpoint(phrases.withColumn("phrase_id", monotonically_increasing_id()))
    phrase_items = (
        ngrams.join(phrases, "terms").select("phrase_id", "item_id").distinct()
    )
    return Contamination(
        checkpoint(index.search(phrases, slop)),
        phrase_items,
        checkpoint(index.entries().drop("entry")),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 2
) -> Contamination:
    """Build a temporary index of ``docs`` and run ``search_benchmark`` on it.

    A document is identified by its ``doc_id`` and text, and a null id is treated like any other.
    Different texts with the same id are searched and reported separately, and duplicate rows do
    not affect the result. A null text has no words, and other columns are ignored.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = PositionalIndex.build(docs, workspace.new_path())
        return search_benchmark(index, benchmark, window, slop)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` whose text has no match, unchanged. See ``find_contamination``."""
    join_key = temp_column_name()
    matches = find_contamination(docs, benchmark, window, slop).matches
    contaminated_keys = matches.select(col("row_key").alias(join_key)).distinct()
    return docs.join(contaminated_keys, row_key() == col(join_key), "left_anti")

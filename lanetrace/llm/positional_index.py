"""A persisted positional inverted index with phrase and proximity search."""

from __future__ import annotations

from dataclasses import dataclass
from heapq import nlargest
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    transform,
)

from lanetrace.llm.documents import ascii_lower, row_key, text_or_empty
from lanetrace.operators.joins import Dimension, join_lookup
from lanetrace.session import checkpoint
from lanetrace.sources import files

# A term is a sequence of digits, ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_TABLE_SCHEMAS = {
    "texts": "entry long, doc_id long, row_key string, text string",
    "postings": "term_key int, term string, entry long, position int",
    "counts": "term string, n_postings long",
}

# Parquet v2 pages delta-encode the terms, ids and positions.
_PAGE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.page.row.count.limit": "8192",
}

_KEYS_PER_CELL = 1 << 18
_MAX_GAPS = 32
_POSITION_BUCKET_SIZE = 64


def extract_terms(text: Column) -> Column:
    """Tokenize a text into an ordered array of terms, lowercasing only ASCII letters."""
    return transform(
        regexp_extract_all(text, lit(TERM_PATTERN), 0), lambda term: ascii_lower(term)
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one posting per word occurrence and one end marker per document.

    The index is partitioned by document: each file holds the posting lists for the documents read
    by one task. Building the postings therefore needs no shuffle, and the posting list of a
    frequent term is distributed across all files.

    Each row of ``texts`` has a surrogate key, ``entry``, so texts with the same ``doc_id`` remain
    distinct. End markers have a null term. ``counts`` holds the length of each posting list.
    """

    texts: DataFrame
    postings: DataFrame
    counts: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Build an index of ``docs`` and write it to ``path``, which must be a new location."""
        spark = docs.sparkSession
        texts = docs.select(
            monotonically_increasing_id().alias("entry"),
            col("doc_id").cast("long"),
            row_key().alias("row_key"),
            text_or_empty().alias("text"),
        )
        # Input splits are sized by bytes on disk, so a stronger codec would give each task more
        # postings to sort.
        texts.write.parquet(f"{path}/texts", compression="snappy")
        writer = (
            _build_postings(_table(spark, path, "texts"))
            .sortWithinPartitions("term_key")
            .write
        )
        writer.options(**_PAGE_OPTIONS).parquet(f"{path}/postings", compression="zstd")
        by_term = (
            _table(spark, path, "postings").where("term IS NOT NULL").groupBy("term")
        )
        counts = by_term.agg(expr("count(*) AS n_postings"))
        counts.write.parquet(f"{path}/counts", compression="zstd")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from ``path``."""
        return cls(**{name: _table(spark, path, name) for name in _TABLE_SCHEMAS})

    def postings_of(self, term: str) -> DataFrame:
        """Return a term's ``entry`` and ``position`` rows, skipping irrelevant Parquet pages."""
        predicate = (col("term_key") == F.hash(lit(term))) & (col("term") == term)
        return self.postings.where(predicate).select("entry", "position")

    def pages_with(self, terms: DataFrame) -> DataFrame:
        """Return a superset of the postings for each ``term`` in ``terms``.

        The key space is split into 16,384 range buckets. A pushed-down predicate excludes the runs
        of buckets that have the most postings but none of the requested terms. Parquet skips those
        pages, which mostly hold the long posting lists of frequent terms. When only a few terms
        are requested, this prunes nearly the whole index.
        """
        bucket_expr = f"floor(hash(term) / {_KEYS_PER_CELL}) AS cell"
        buckets = self.counts.selectExpr(
            bucket_expr, "n_postings", "false AS is_wanted"
        )
        buckets = buckets.union(terms.selectExpr(bucket_expr, "0L", "true")).groupBy(
            "cell"
        )
        buckets = buckets.agg(
            expr("sum(n_postings) AS size"), expr("max(is_wanted) AS is_wanted")
        )
        runs = groupby(sorted(buckets.collect()), lambda row: row.is_wanted)
        gaps = [list(run) for is_wanted, run in runs if not is_wanted]
        gap_filters = (
            f"(term_key < {gap[0].cell * _KEYS_PER_CELL}"
            f" OR term_key > {(gap[-1].cell + 1) * _KEYS_PER_CELL - 1})"
            for gap in nlargest(
                _MAX_GAPS, gaps, lambda gap: sum(row.size for row in gap)
            )
        )
        return self.postings.where(" AND ".join(["term_key IS NOT NULL", *gap_filters]))

    def entries(self) -> DataFrame:
        """Return the ``doc_id``, ``row_key`` and ``n_words`` of each ``entry``."""
        end_markers = self.postings.where("term_key IS NULL")
        lengths = end_markers.selectExpr("entry", "bigint(position) AS n_words")
        return self.texts.drop("text").join(lengths, "entry")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for ``phrases``, given as rows of a unique integer ``phrase_id`` and ``terms``.

        Each occurrence of a phrase's rarest term (the earliest one on a tie) gives a candidate
        ``start``. A candidate matches if every term is within ``slop`` words of its expected
        position. ``distance`` is the largest deviation, so 0 means an exact match. Matches identify
        their text by ``doc_id`` and ``row_key``, and duplicate rows produce a single match.

        The posting lists of each phrase's two rarest terms are read in one pruned scan and
        intersected. The remaining terms are verified against the candidate texts, so their posting
        lists are not read.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrase_terms = Dimension.of(self._by_rarity(phrases))
        rare_terms = phrase_terms.rows.where("rarity <= 2")
        rare_postings = checkpoint(
            _filter_by_terms(self.pages_with(rare_terms).drop("term_key"), rare_terms)
        )
        rarest = phrase_terms.part("rarity = 1", "term", "phrase_id", "offset")
        starts = rarest.attach_to(rare_postings, "term", "inner").selectExpr(
            "phrase_id", "entry", "position - offset AS start"
        )
        second_rarest = phrase_terms.part("rarity = least(2, length)", "*")
        candidates = _match_term_positions(starts, second_rarest, rare_postings, slop)
        candidates = checkpoint(candidates.select(*starts.columns).distinct())

        texts = join_lookup(
            self.texts, candidates.select("entry").distinct(), "entry", "left_semi"
        )
        return (
            _match_term_positions(
                candidates, phrase_terms, _build_postings(texts), slop
            )
            .groupBy(*starts.columns, "length", "offset")
            .agg(F.min("shift").alias("shift"))
            .groupBy(*starts.columns, "length")
            .agg(count("*").alias("n_placed"), F.max("shift").alias("distance"))
            .where("n_placed = length")
            .join(texts.drop("text"), "entry")
            .select("phrase_id", "doc_id", "row_key", "start", "length", "distance")
            .distinct()
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Explode each phrase into one row per term, ranked by ascending corpus frequency."""
        phrase_terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        window_spec = "PARTITION BY phrase_id ORDER BY n_postings NULLS FIRST, offset"
        return join_lookup(
            phrase_terms, _filter_by_terms(self.counts, phrase_terms), "term"
        ).selectExpr(
            *phrase_terms.columns, f"row_number() OVER ({window_spec}) AS rarity"
        )


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
        files.escape_glob(f"{path}/{name}")
    )


def _build_postings(texts: DataFrame) -> DataFrame:
    """Build the postings for each entry in ``texts``, including its end marker."""
    words = regexp_extract_all("text", lit(TERM_PATTERN), 0)
    with_end_marker = concat(words, array(lit(None).cast("string")))
    return (
        texts.select("entry", posexplode(with_end_marker).alias("position", "word"))
        .withColumn("term", ascii_lower(col("word")))
        .selectExpr(
            "IF(term IS NULL, NULL, hash(term)) AS term_key",
            "term",
            "entry",
            "position",
        )
    )


def _filter_by_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    return join_lookup(df, terms.select("term").distinct(), "term", "left_semi")


def _match_term_positions(
    starts: DataFrame, phrase_terms: Dimension, postings: DataFrame, slop: int
) -> DataFrame:
    """Find postings within ``slop`` of a term's expected position, with the deviation as ``shift``.

    The join key includes a position bucket, so a term that occurs throughout a long text is only
    compared with nearby candidates.
    """
    min_bucket, max_bucket = (
        f"floor((start + offset + {shift}) / {_POSITION_BUCKET_SIZE})"
        for shift in (-slop, slop)
    )
    expected = phrase_terms.attach_to(starts, "phrase_id", "inner").selectExpr(
        "*", f"explode(sequence({min_bucket}, {max_bucket})) AS stretch"
    )
    occurrences = _filter_by_terms(postings, phrase_terms.rows).selectExpr(
        "entry AS found_in", "term AS found_term", "position"
    )
    join_condition = (
        f"entry = found_in AND term = found_term AND stretch = position div {_POSITION_BUCKET_SIZE}"
        f" AND abs(position - start - offset) <= {slop}"
    )
    return expected.join(occurrences, expr(join_condition)).selectExpr(
        *starts.columns, "length", "offset", "abs(position - start - offset) AS shift"
    )

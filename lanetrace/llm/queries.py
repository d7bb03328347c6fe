"""Predefined reports built on the corpus operators. Each takes a session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from lanetrace.llm.decontamination import find_contamination
from lanetrace.llm.documents import text_or_empty
from lanetrace.llm.jaccard_join import join_similar
from lanetrace.llm.lexical_search import SearchIndex
from lanetrace.llm.mixing import cyclic_weights, plan_mix
from lanetrace.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from lanetrace.llm.personal_data import fit_span_model
from lanetrace.llm.quality import assess_quality
from lanetrace.llm.repeated_text import remove_repeated_text
from lanetrace.llm.span_candidates import GENERATORS, KINDS
from lanetrace.llm.span_examples import generate_synthetic_examples
from lanetrace.llm.spelling import count_words, group_spellings, extract_words
from lanetrace.llm.suffix_tree import fit_suffix_tree
from lanetrace.llm.token_store import write_tokens
from lanetrace.llm.toxicity import fit_toxicity
from lanetrace.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from lanetrace.session import new_work_folder, repartition_for_parallelism
from lanetrace.sources.tables import read_table

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int) -> Column:
    """Check whether a document is in ``fold``, one of five fixed folds. Null ids are in none."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to ORC as token ids and return their stored locations and checksums."""
    store = write_tokens(
        read_documents(spark, data_dir), new_work_folder(spark, "tokens")
    )
    return store.checksums()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(read_documents(spark, data_dir), benchmark)
    return contamination.per_document().selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree fitted on 80% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1)
    tree = fit_suffix_tree(repartition_for_parallelism(docs.where(~held_out)))
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_depth",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix with source weights 1, 2, 3, 1, ..."""
    docs = read_documents(spark, data_dir)
    mix = plan_mix(docs, cyclic_weights(docs))
    columns = "doc_id", "size", "source_size", "target", "taken", "shard"
    return mix.with_first_shard().select(
        *columns, lit(mix.block_words).alias("block_words")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return model.score(repartition_for_parallelism(docs)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the host link graph."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return filter_urls(pages, URL_RULES).drop("url", "html")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``is_certain``."""

    def format_spans(spans: Column) -> Column:
        ranks = transform(
            spans, lambda span: array_position(lit(list(KINDS)), span.kind)
        )
        ordered = sort_array(arrays_zip(ranks, spans.alias("span")))["span"]
        labels = transform(
            ordered, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span.is_certain)
    model = fit_span_model(generate_synthetic_examples(spark))
    return model.redact(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(generator.kind) for generator in GENERATORS if generator.check),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingle similarity is at least 0.85."""
    docs = repartition_for_parallelism(read_documents(spark, data_dir))
    groups = find_near_duplicates(docs, SimilaritySettings(shingle_words=3, percent=85))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and its quality filter result."""
    docs = repartition_for_parallelism(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return assess_quality(docs).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "bigint(size(line_faults)) AS n_removed_lines",
        "lost_share",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate substrings: removed at 400+ bytes, reported at 200+."""
    docs = repartition_for_parallelism(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    repeat_lengths = transform("repeated", lambda span: span.end - span.start)
    return remove_repeated_text(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        expr("n_removed / greatest(n_bytes, 1) AS removed_share"),
        aggregate(repeat_lengths, lit(0).cast("long"), lambda acc, n: acc + n).alias(
            "n_repeated"
        ),
        coalesce(array_max(repeat_lengths), lit(0)).alias("longest_repeat"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map words with at least six letters and five occurrences to a likely canonical spelling."""
    return group_spellings(
        count_words(
            extract_words(repartition_for_parallelism(read_documents(spark, data_dir)))
        )
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group documents whose exact 5-gram Jaccard similarity is at least 0.8."""
    docs = repartition_for_parallelism(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return join_similar(docs).drop("text")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    docs = repartition_for_parallelism(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    index = SearchIndex.build(docs, new_work_folder(spark, "search"))
    return index.search(read_table(spark, data_dir, "benchmark"))

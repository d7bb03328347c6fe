"""Test decontamination and the positional index against a brute-force sliding-window scan."""

import random
from collections import Counter

from lanetrace.llm import queries
from lanetrace.llm.decontamination import drop_contaminated, find_contamination
from lanetrace.llm.positional_index import PositionalIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    write_data_dir,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, read_records, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def test_report_matches_brute_force(spark, data_dir):
    tables = (read_records(data_dir, name) for name in ("documents", "benchmark"))
    expected = brute_force.benchmark_overlap(*tables)
    assert any(row[-1] for row in expected.values())
    assert (
        collect_by_id(queries.benchmark_overlap(spark, data_dir), *RESULT_COLUMNS)
        == expected
    )


def test_handles_edge_case_items_and_texts(spark, tmp_path, tight_limits):
    quote = generate_text(1, 25)
    texts = [
        quote,
        quote,
        "one",
        "école İSTANBUL",
        "la " * 12,
        "",
        None,
        "?!",
        "never seen",
    ]
    items = [{"item_id": 9 + i, "text": text} for i, text in enumerate(texts)]
    items += [items[0], {"item_id": None, "text": "leading AND"}]
    nine_words = " ".join(quote.split()[:9])
    docs = [
        *EDGE_CASE_TEXTS,
        quote.upper(),
        nine_words,
        "la " * 20_000,
        quote.replace(" ", "_-"),
    ]
    docs = make_documents(
        [*docs, f"{generate_text(2, 60)} {quote} {generate_text(3, 50_000)} {quote}"]
    )
    input_dir = write_data_dir(
        tmp_path,
        documents=(docs * 2, DOCUMENT_SCHEMA),
        benchmark=(items, BENCHMARK_SCHEMA),
    )
    actual = collect_by_id(queries.benchmark_overlap(spark, input_dir), *RESULT_COLUMNS)
    assert actual == brute_force.benchmark_overlap(docs, items)


def test_proximity_search_anchors_on_rarest_term(spark, tmp_path):
    rng, slop = random.Random(0), 2
    texts = [rng.choices("abcdefgh", range(1, 9), k=150) for _ in range(6)]
    phrases = [rng.choices("abcdefgh", k=length) for length in (1, 2, 3, 4, 5, 6)]
    counts = Counter(term for text in texts for term in text)
    expected = []
    for phrase_id, phrase in enumerate(phrases):
        rarest_offset = phrase.index(min(phrase, key=counts.get))
        for doc_id, text in enumerate(texts):
            for start in (
                pos - rarest_offset
                for pos, term in enumerate(text)
                if term == phrase[rarest_offset]
            ):
                distance = max(
                    min(
                        (
                            abs(pos - expected_pos)
                            for pos, word in enumerate(text)
                            if word == term
                        ),
                        default=99,
                    )
                    for expected_pos, term in enumerate(phrase, start)
                )
                expected += [(phrase_id, doc_id, start, distance)] * (distance <= slop)
    PositionalIndex.build(
        documents(spark, make_documents(map(" ".join, texts))), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrases_df = make_dataframe(
        spark, enumerate(phrases), "phrase_id long, terms array<string>"
    )
    actual = collect_sorted_tuples(
        index.search(phrases_df, slop), "phrase_id", "doc_id", "start", "distance"
    )
    assert actual == expected and {row[-1] for row in actual} == {0, 1, 2}
    assert index.postings_of("a").count() == counts["a"]


def count_scanned_rows(df):
    """Execute a single-scan query and return the number of rows output by the Parquet scan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_rare_term_lookup_prunes_long_posting_lists_without_losing_postings(
    spark, tmp_path
):
    texts = [
        " ".join(f"the w{doc_id}x{i} of the" for i in range(2000))
        for doc_id in range(50)
    ]
    docs_df = documents(spark, make_documents(texts)).coalesce(1)
    index = PositionalIndex.build(docs_df, str(tmp_path / "index"))
    counts = Counter(term for text in texts for term in text.split())
    assert dict(index.counts.collect()) == counts
    rare_terms = [f"w{doc_id}x{i}" for doc_id in range(50) for i in range(10)]
    for terms, max_scan_fraction in (
        (rare_terms, 0.35),
        (["w7x7", "absent"], 0.05),
        (["of"], 0.3),
    ):
        pages_df = index.pages_with(make_dataframe(spark, zip(terms), "term string"))
        assert count_scanned_rows(pages_df) < max_scan_fraction * counts.total()
        assert pages_df.where(pages_df.term.isin(terms)).count() == sum(
            counts[term] for term in terms
        )


def test_drop_contaminated_preserves_clean_rows(spark):
    quote = generate_text(1, 12)
    rows = [(1, quote), (None, quote), (2, "clean"), (2, "clean"), (3, None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(
        docs_df, make_dataframe(spark, [(1, quote)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == rows[2:]


def test_texts_with_same_id_are_checked_separately(spark):
    quote = "a b c d"
    prefix_match = "a b x y"
    suffix_match = "x y c d"
    rows = [
        (None, prefix_match),
        (None, quote),
        (1, prefix_match),
        (1, suffix_match),
        (2, quote),
        (2, quote),
        (2, "z"),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_dataframe(spark, [(7, quote)], BENCHMARK_SCHEMA)
    report_df = find_contamination(docs_df, benchmark_df).per_document()
    actual = collect_sorted_tuples(report_df, "doc_id", "n_words", "n_hit")
    assert actual == [
        (None, 4, 0),
        (None, 4, 4),
        (1, 4, 0),
        (1, 4, 0),
        (2, 1, 0),
        (2, 4, 4),
    ]
    clean_rows = collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "text"
    )
    assert clean_rows == [row for row in rows if row[1] != quote]


def test_handles_empty_tables(spark):
    empty_corpus_result = find_contamination(
        documents(spark, []), make_dataframe(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    )
    assert empty_corpus_result.per_document().count() == 0
    clean_result = find_contamination(
        documents(spark, [(None, "a b")]), make_dataframe(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_tuples(clean_result.per_document()) == [
        (None, 2, 0, [], False, 0)
    ]

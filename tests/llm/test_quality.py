"""Test quality filtering: lines are cleaned first, then documents are filtered by how much was removed."""

from lanetrace.llm import queries
from lanetrace.llm.quality import assess_quality, filter_by_quality
from tests.llm.brute_force import quality_measures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_records, collect_sorted_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LABELED_LINES = {
    "Home | News | Sport | Contact.": "navigation",
    "» Read more…": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Nobody. All rights reserved.": "boilerplate",
    "cheap shoes best shoes red shoes": "punctuation",
    "BUY!! NOW!! ### $$$.": "punctuation",
    "“Is it over?” they asked": None,
    "这是一个句子。这是另一个": None,
    "The bar | is a sign.": None,
    " ": None,
}


def test_report_has_exact_metrics_and_agrees_with_labels(spark, data_dir):
    actual = collect_by_id(
        queries.quality_verdicts(spark, data_dir), *METRIC_COLUMNS, "kept"
    )
    docs = read_records(data_dir, "documents")
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        doc["doc_id"]: quality_measures(doc["text"]) for doc in docs
    }
    assert not any(row[-2] and row[-1] for row in actual.values())
    kept_by_label = {0: [], 1: []}
    for label in read_records(data_dir, "labels"):
        kept_by_label[label["quality"]].append(actual[label["doc_id"]][-1])
    assert sum(kept_by_label[1]) > 0.95 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) < 0.1 * len(kept_by_label[0])


def test_metrics_for_edge_case_and_boundary_texts(spark):
    nine_words = "a b c d e f g h i"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 19),
        generate_text(1, 20),
        generate_text(2, 200_000, 4),
        "x " * 8,
        "x " * 9,
    ]
    texts += [f"{nine_words} {generate_text(3, n)} {nine_words}" for n in (41, 42)] + [
        nine_words,
        nine_words,
        "a\n \n \na\nA\na\r",
    ]
    actual = collect_by_id(
        assess_quality(
            with_conflicting_columns(documents(spark, make_documents(texts)))
        ),
        *METRIC_COLUMNS,
    )
    assert actual == dict(enumerate(map(quality_measures, texts)))


def test_each_rule_removes_matching_lines(spark):
    body = generate_text(1, 100)
    docs_df = documents(
        spark, make_documents(f"{body}\n{line}" for line in LABELED_LINES)
    )
    actual = collect_by_id(assess_quality(docs_df), "line_faults", "clean_text", "kept")
    assert list(map(actual.get, range(len(LABELED_LINES)))) == [
        ([violation], body, True) if violation else ([], f"{body}\n{line}", True)
        for line, violation in LABELED_LINES.items()
    ]


def test_filter_drops_documents_with_too_much_removed_and_cleans_the_rest(spark):
    body = generate_text(1, 30)
    menu = " | ".join(generate_text(2, 40).split())
    rows = [(None, f"Log in\n{body}")] * 2 + [(1, f"{menu}\n{body}"), (2, None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert (
        collect_sorted_tuples(filtered_df, "doc_id", "text", "kept", "others")
        == [(None, body, "mine", "mine")] * 2
    )
    assert filter_by_quality(documents(spark, [])).count() == 0

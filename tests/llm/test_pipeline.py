"""Test that every corpus pipeline stage takes effect and that SQL-only operators run no Python UDFs."""

from collections import Counter

import pytest

import corpus_pipeline
from lanetrace.llm import queries
from lanetrace.llm.reading_order import ReadingOrder
from lanetrace.llm.token_store import TokenStore
from lanetrace.sources.tables import Table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    write_data_dir,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, work_folder):
    quote = generate_text(1, 15)
    duplicate_text = generate_text(2, 400)
    clean_rows = [
        (doc_id, generate_text(doc_id, 100), "en", "b" if doc_id < 20 else "a")
        for doc_id in range(10, 40)
    ]
    injected_rows = [
        (50, f"Menu\n{duplicate_text}", None, "a"),
        (51, duplicate_text, None, "a"),
        (52, replace_random_words(duplicate_text, 2, 1), None, "a"),
        (53, f"{generate_text(3, 50_000)} {quote}", None, "a"),
        (54, " | ".join(generate_text(4, 80).split()), None, "a"),
        (None, generate_text(5, 30), None, None),
    ]
    rows = [*clean_rows, clean_rows[0], *injected_rows, *enumerate(EDGE_CASE_TEXTS)]
    input_dir = write_data_dir(
        tmp_path,
        documents=(rows, DOCUMENT_SCHEMA),
        benchmark=([(1, quote)], BENCHMARK_SCHEMA),
    )
    docs_df, ids_by_stage = (
        with_conflicting_columns(queries.read_documents(spark, input_dir)),
        {},
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, input_dir).write.parquet(f"{input_dir}/{name}")
        docs_df = spark.read.parquet(f"{input_dir}/{name}")
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    retained_ids = Counter([*range(10, 40), 50, None])
    assert ids_by_stage["quality_rules"] == retained_ids + Counter([10, 51, 52, 53])
    assert ids_by_stage["near_duplicates"] == retained_ids + Counter([53])
    assert ids_by_stage["decontamination"] == retained_ids
    mixed_counts = ids_by_stage["source_mixing"]
    assert mixed_counts[None] == 3 and {
        mixed_counts[doc_id] for doc_id in range(10, 20)
    } == {2, 3}
    assert {mixed_counts[doc_id] for doc_id in range(20, 40)} == {0, 1}
    assert ids_by_stage["token_output"] == mixed_counts
    cleaned_df = spark.read.parquet(f"{input_dir}/quality_rules").where("doc_id = 50")
    assert collect_sorted_tuples(cleaned_df, "text", "n_chars", "kept") == [
        (duplicate_text, len(duplicate_text), "mine")
    ]
    token_ranges = collect_sorted_tuples(docs_df, "start", "start + n_tokens")
    assert [start for start, _ in token_ranges] == [
        0,
        *(end for _, end in token_ranges[:-1]),
    ]
    quotas_df = ReadingOrder(TokenStore(spark, work_folder("tokens"))).quotas()
    tokens_by_source = dict(collect_sorted_tuples(quotas_df, "source", "n_tokens"))
    assert sum(tokens_by_source.values()) == token_ranges[-1][1]
    assert tokens_by_source["b"] / tokens_by_source["a"] == pytest.approx(2, rel=0.1)


def test_rerun_recomputes_only_stages_with_changed_input(spark, tmp_path, monkeypatch):
    texts = [generate_text(seed, 60) for seed in range(4)]
    input_dir = write_data_dir(
        tmp_path,
        documents=(enumerate(texts), DOCUMENT_SCHEMA),
        benchmark=([(1, texts[0])], BENCHMARK_SCHEMA),
    )
    stages = corpus_pipeline.STAGES[::2]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    def run_pipeline():
        """Run the pipeline and return the tokenized document IDs and each stage's write count so far."""
        result_df = corpus_pipeline.run(spark, input_dir, keep_in=f"{input_dir}/kept")
        write_counts = [
            len(list(tmp_path.glob(f"kept/{name}/data-*"))) for name, _ in stages[:-1]
        ]
        return sorted(row.doc_id for row in result_df.collect()), write_counts

    assert run_pipeline() == run_pipeline() == ([1, 2, 3], [1, 1])
    write_data_dir(
        tmp_path, benchmark=([(1, texts[1]), (2, texts[2])], BENCHMARK_SCHEMA)
    )
    assert run_pipeline() == ([0, 3], [1, 2])
    write_data_dir(tmp_path, documents=(enumerate(texts[:3]), DOCUMENT_SCHEMA))
    assert run_pipeline() == ([0], [2, 3])
    assert Table(spark, f"{input_dir}/kept/quality_rules").read().count() == 3


def test_handles_empty_tables(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path, documents=([], DOCUMENT_SCHEMA), benchmark=([], BENCHMARK_SCHEMA)
    )
    result_df = corpus_pipeline.run(spark, input_dir)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.count() == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.source_mix,
        queries.url_verdicts,
        queries.personal_data_spans,
    ],
)
def test_sql_only_operator_plans_have_no_python_nodes(spark, small_data_dir, query):
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_last_execution_id():
        spark.range(1).collect()
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_execution_id = get_last_execution_id()
    query(spark, small_data_dir).collect()
    for execution_id in range(first_execution_id, get_last_execution_id()):
        plan = status_store.execution(execution_id).get().physicalPlanDescription()
        assert not any(
            node in plan for node in ("Python", "Pandas", "Arrow", "Cartesian")
        )

"""Test the command-line interface for the corpus operator reports."""

import pytest

from lanetrace.llm.__main__ import REPORTS, main
from tests.llm.corpora import DOCUMENT_SCHEMA, write_data_dir, generate_text
from tests.support import collect_sorted_tuples


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)


def test_writes_report_and_fails_if_output_exists(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path, documents=([(1, generate_text(1, 60)), (2, None)], DOCUMENT_SCHEMA)
    )
    args = ["quality_verdicts", input_dir, "--output", f"{input_dir}/verdicts"]
    main(args)
    output_df = spark.read.parquet(f"{input_dir}/verdicts")
    assert collect_sorted_tuples(output_df, "doc_id", "kept") == [(1, True), (2, False)]
    with pytest.raises(Exception, match="already exists"):
        main(args)

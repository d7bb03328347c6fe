"""Run a corpus operator's report on a directory of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lanetrace.llm import queries
from lanetrace.session import build_session

REPORTS = (
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.repeated_bytes,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.token_files,
    queries.suffix_tree_scores,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.url_verdicts,
    queries.spelling_variants,
    queries.similar_documents,
    queries.benchmark_search,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report, optionally write it to Parquet, and print its first rows."""
    parser = argparse.ArgumentParser(prog="lanetrace.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        description = report.__doc__
        command = commands.add_parser(
            report.__name__, help=description, description=description
        )
        command.set_defaults(report=report)
        command.add_argument("data_dir")
        command.add_argument(
            "--output", help="a new folder to write the whole result to"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    report_df = args.report(spark, args.data_dir)
    if args.output:
        report_df.write.parquet(args.output)
        report_df = spark.read.parquet(args.output)
    report_df.show(truncate=60)


if __name__ == "__main__":
    main()

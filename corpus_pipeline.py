"""Corpus pipeline from raw documents to token files: clean, deduplicate, decontaminate, mix, encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve their input columns, including extra ones. Every stage handles empty input,
nulls in any column, and texts of any length without truncation.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lanetrace.functions.numbers import fingerprint
from lanetrace.llm.decontamination import drop_contaminated
from lanetrace.llm.mixing import cyclic_weights, mix_documents
from lanetrace.llm.near_duplicates import drop_near_duplicates
from lanetrace.llm.quality import filter_by_quality
from lanetrace.llm.reading_order import write_reading_order
from lanetrace.llm.token_store import write_tokens
from lanetrace.session import (
    build_session,
    new_work_folder,
    repartition_for_parallelism,
)
from lanetrace.sources.tables import Table, read_table
from lanetrace.workspace import Workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_log = logging.getLogger(__name__)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines, drop rejected or empty documents, and update ``n_chars``.

    Rows are evaluated independently, so duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(repartition_for_parallelism(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping each group's lowest ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text shares a word 10-gram with a benchmark item, duplicates included."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, 1, ..., ordering the null source last.

    Each row appears zero to three times. Ties between quotients go to the source that sorts first,
    and copies are distributed evenly across duplicate rows.
    """
    return mix_documents(docs, cyclic_weights(docs))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token IDs for all rows, duplicates included, and return stored locations and checksums.

    Also writes a ``ReadingOrder`` in which every shard has the same source mix as the full corpus.
    """
    store = write_tokens(
        docs, output or new_work_folder(spark, "tokens"), tags=["source"]
    )
    write_reading_order(store)
    _log.info("token files are in %s", store.path)
    return store.checksums()


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def _input_files_fingerprint(rows: DataFrame) -> str:
    """Fingerprint the input files of ``rows`` by path, size and modification time."""
    metadata_fields = "file_path", "file_size", "file_modification_time"
    metadata = rows.metadataColumn("_metadata")
    files_df = rows.select(
        *(metadata[name].alias(name) for name in metadata_fields)
    ).distinct()
    return files_df.selectExpr(fingerprint(*metadata_fields)).first()[0]


def _load_or_compute_stage(
    table: Table, stage: Stage, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Read a stage's output from ``table``, computing it if missing or if its inputs changed."""
    input_fingerprint = _input_files_fingerprint(docs)
    if stage is decontaminate:
        input_fingerprint += "+" + _input_files_fingerprint(
            read_table(table.spark, sf_dir, "benchmark")
        )
    if table.has(input_fingerprint):
        _log.info("%s is up to date", table.path)
    else:
        table.replace(stage(table.spark, docs, sf_dir), input_fingerprint)
    return table.read()


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    keep_in: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising to Parquet between stages.

    Token files are written to the new directory ``output``, by default under the shared directory.

    If ``keep_in`` is set, each intermediate result is persisted there as a ``Table`` named
    after its stage. Later runs skip stages whose input files are unchanged, so an interrupted run
    resumes and a new benchmark does not rerun deduplication. Use a new directory after code changes.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    if output:
        final_stage = partial(final_stage, output=output)
    result = Table(spark, new_work_folder(spark, "corpus"))
    with Workspace(spark) as workspace:
        for name, stage in intermediate_stages:
            if keep_in:
                docs = _load_or_compute_stage(
                    Table(spark, f"{keep_in}/{name}"), stage, docs, sf_dir
                )
            else:
                docs = workspace.store(stage(spark, docs, sf_dir))
        result.replace(final_stage(spark, docs, sf_dir))
    return result.read()


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    parser.add_argument(
        "--keep-in", help="a folder for each stage's result, to restart from"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output, arguments.keep_in).show()

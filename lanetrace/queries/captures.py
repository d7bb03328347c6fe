"""Queries over the directory of capture files."""

from pyspark.sql import DataFrame, SparkSession

from lanetrace.operators.normalization import FIXED_SCALES
from lanetrace.plans import preparation
from lanetrace.plans.cleaned_table import CleanedTable
from lanetrace.plans.preparation import (
    combine_captures,
    prepare_captures,
    scan_captures,
)
from lanetrace.queries.inputs import read_stored_rules
from lanetrace.schema import KEY, MERGE_COLUMNS, WARM_UP_SECONDS, normalized
from lanetrace.session import new_work_folder
from lanetrace.sources.captures import CaptureFolder
from lanetrace.sources.tables import read_table, table_path


def _folder(data_dir: str) -> str:
    return table_path(data_dir, "capture_files")


def capture_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file can be merged and how many rows it would add."""
    return CaptureFolder.open(spark, _folder(data_dir)).inventory().drop("reason")


def capture_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each capture file's columns to show schema drift between recorder versions."""
    return CaptureFolder.open(spark, _folder(data_dir)).schemas()


def capture_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all telemetry columns directly from the capture files, skipping the warm-up period."""
    quarantine_path = new_work_folder(spark, "unreadable_captures")
    warm_up_filter = f"time > {WARM_UP_SECONDS}"
    return scan_captures(
        spark, _folder(data_dir), quarantine_path, row_filter=warm_up_filter
    )


def combine_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid capture files into one stored table of their common columns."""
    return combine_captures(
        spark, _folder(data_dir), new_work_folder(spark, "combined")
    ).rows


def capture_files_to_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and clean the captures, add track keys, then fit and apply normalisation rules."""
    cleaned, _ = prepare_captures(
        spark, _folder(data_dir), new_work_folder(spark, "prepared")
    )
    return cleaned.select("path", "file_row", KEY, *map(normalized, MERGE_COLUMNS))


def merge_then_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the merged captures, then clean once with stored rules and once with fixed scales."""
    output_dir = new_work_folder(spark, "merged")
    combine_captures(spark, _folder(data_dir), f"{output_dir}/combined")
    telemetry = preparation.load_telemetry(spark, f"{output_dir}/combined")
    preparation.validate_telemetry(telemetry, f"{output_dir}/quarantine")
    rule_based_df = preparation.clean_by_rules(
        telemetry,
        read_stored_rules(spark, data_dir),
        CleanedTable(spark, f"{output_dir}/by_rules"),
    )
    responses = read_table(spark, data_dir, "champion_responses")
    fixed_scale_df = preparation.clean_with_fixed_scales(
        telemetry,
        responses,
        CleanedTable(spark, f"{output_dir}/fixed"),
        f"{output_dir}/champion_ids",
    )
    name_expr = f"bigint({normalized('name')}) AS {normalized('name')}"
    columns = ("path", "file_row", KEY, name_expr, *map(normalized, FIXED_SCALES))
    rule_based_df = rule_based_df.selectExpr("'rules' AS profile", *columns)
    return rule_based_df.union(fixed_scale_df.selectExpr("'fixed'", *columns))

"""Build the cleaned table from a folder of capture files."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanetrace.operators.champions import champion_ids, parse_champion_records
from lanetrace.operators.cleaning import (
    IS_VALID,
    validate_schema,
    clean,
    count_by_validation_status,
    with_validation_status,
)
from lanetrace.operators.joins import Dimension
from lanetrace.operators.keys import with_row_ids
from lanetrace.operators.normalization import scale_fixed
from lanetrace.operators.rules import Rules, RuleSet, fit_rules
from lanetrace.plans.cleaned_table import CLEANED_NAME, CleanedTable
from lanetrace.schema import ALL_ROWS_FILTER, MERGE_COLUMNS, TELEMETRY_TYPES
from lanetrace.sources.captures import (
    TELEMETRY_TABLE,
    CaptureFolder,
    create_telemetry_reader,
    get_unusable_files,
    get_usable_rows,
)
from lanetrace.sources.rule_files import RuleFile
from lanetrace.sources.tables import Table, read_table_or_parquet
from lanetrace.workspace import Workspace

log = logging.getLogger(__name__)

# Ids and flags are not model inputs, so a rule file need not cover them.
NORMALIZED_COLUMNS = tuple(
    c for c in TELEMETRY_TYPES if c not in ("game_id", "team", "visible")
)


@dataclass(frozen=True)
class CombinedTable:
    """The persisted result of merging a capture folder. ``label`` identifies its sources."""

    rows: DataFrame
    unusable: DataFrame
    label: str


def combine_captures(
    spark: SparkSession,
    folder: str,
    output: str,
    columns: Sequence[str] = MERGE_COLUMNS,
) -> CombinedTable:
    """Merge the captures in ``folder`` into a table at ``output``, unless it is already up to date.

    Each file is decoded once. Unusable files are recorded in a separate ``unusable`` table
    under ``output``, and the telemetry is published last.
    """
    captures = CaptureFolder.open(spark, folder)
    table = Table(spark, output)
    unusable_table = Table(spark, f"{output}/unusable")
    label = f"{captures.fingerprint}:{','.join(columns)}"
    if not (table.has(label) and unusable_table.has(label)):
        with Workspace(spark) as workspace:
            decoded_df = workspace.store(
                captures.decode(create_telemetry_reader(columns))
            )
            unusable_table.replace(get_unusable_files(decoded_df), label)
            table.replace(get_usable_rows(decoded_df), label)
    return CombinedTable(table.read(), unusable_table.read(), label)


def scan_captures(
    spark: SparkSession,
    folder: str,
    errors_path: str,
    table: str = TELEMETRY_TABLE,
    columns: Iterable[str] | Mapping[str, str] = TELEMETRY_TYPES,
    row_filter: str = ALL_ROWS_FILTER,
) -> DataFrame:
    """Scan a capture folder and record the sources that yield no rows at ``errors_path``."""
    df, errors_df = CaptureFolder.open(spark, folder).scan_once(
        table, columns, row_filter
    )
    Table(spark, errors_path).replace(errors_df)
    return df


def load_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Load raw telemetry from Parquet or a combined table, adding row ids to the latter."""
    df = read_table_or_parquet(spark, path)
    is_combined = "row_id" not in df.columns and {"path", "file_row"} <= set(df.columns)
    return with_row_ids(df) if is_combined else df


def validate_telemetry(telemetry: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid rows to ``quarantine_path`` and count rows by game and validation status."""
    validate_schema(telemetry)
    validated_df = with_validation_status(telemetry)
    Table(telemetry.sparkSession, quarantine_path).replace(
        validated_df.where(f"NOT {IS_VALID}")
    )
    return count_by_validation_status(validated_df)


def fit_rule_file(telemetry: DataFrame, path: str) -> Rules:
    """Fit normalisation rules on raw telemetry, write them to ``path`` and read them back."""
    rule_file = RuleFile(telemetry.sparkSession, path)
    rule_file.replace(fit_rules(telemetry))
    return rule_file.read()


def clean_by_rules(
    telemetry: DataFrame,
    rules: Rules,
    target: CleanedTable,
    expected: Sequence[str] = NORMALIZED_COLUMNS,
    label: str = "all",
) -> DataFrame:
    """Rebuild ``target`` by cleaning raw telemetry and applying normalisation rules.

    Columns with an invalid rule and ``expected`` columns with no rule are null. Both are reported,
    along with rules for missing columns, in the ``rule_problems`` table under the target.
    """
    cleaned_df = clean(telemetry)
    rule_set = RuleSet.check(
        rules,
        cleaned_df,
        [column for column in expected if column in cleaned_df.columns],
    )
    for column, problem in rule_set.problems.items():
        log.warning("%s is not normalised: %s", column, problem)
    Table(cleaned_df.sparkSession, f"{target.table.path}/rule_problems").replace(
        rule_set.report()
    )
    target.replace(rule_set.apply(cleaned_df), label)
    return target.read()


def clean_with_fixed_scales(
    telemetry: DataFrame, responses: DataFrame, target: CleanedTable, lookup_path: str
) -> DataFrame:
    """Rebuild the champion id lookup table, then use it to rebuild ``target`` with fixed scales."""
    lookup_table = Table(telemetry.sparkSession, lookup_path)
    lookup_table.replace(champion_ids(parse_champion_records(responses)))
    target.replace(scale_fixed(clean(telemetry), Dimension.of(lookup_table.read())))
    return target.read()


def prepare_captures(
    spark: SparkSession,
    folder: str,
    output: str,
    columns: Sequence[str] = MERGE_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Merge captures, fit and apply rules, and return the cleaned rows and unusable sources.

    Each stage is persisted under ``output`` with the label of its sources, so a restart resumes
    from the first missing or stale stage.
    """
    if not output:
        raise ValueError("the output location is not set")
    combined = combine_captures(spark, folder, f"{output}/combined", columns)
    rule_file = RuleFile(spark, f"{output}/rules")
    cleaned = CleanedTable(spark, f"{output}/{CLEANED_NAME}")
    if combined.label not in cleaned.table.labels:
        telemetry = with_row_ids(combined.rows)
        if combined.label not in rule_file.table.labels:
            rule_file.replace(fit_rules(telemetry), combined.label)
        clean_by_rules(telemetry, rule_file.read(), cleaned, columns, combined.label)
    return cleaned.read(), combined.unusable

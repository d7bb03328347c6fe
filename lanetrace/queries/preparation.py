"""Queries that clean, normalise and store telemetry."""

from pyspark.sql import DataFrame, SparkSession

from lanetrace.operators import normalization, rules
from lanetrace.operators.cleaning import clean, get_numeric_columns, get_string_columns
from lanetrace.operators.joins import count_rows_per_key
from lanetrace.plans import preparation
from lanetrace.plans.cleaned_table import CLEANED_NAME, CleanedTable
from lanetrace.plans.key_stats import KeyStatsCache
from lanetrace.queries.inputs import read_clean, read_stored_rules, read_telemetry
from lanetrace.schema import ALL_ROWS_FILTER, KEY, normalized
from lanetrace.session import new_work_folder
from lanetrace.sources.tables import read_table

FIXED_COLUMNS = ("row_id", KEY, *map(normalized, [*normalization.FIXED_SCALES, "name"]))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid telemetry rows with their track keys."""
    return read_clean(spark, data_dir)


def validate_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and quarantined rows per game, broken down by rejection reason."""
    quarantine_path = new_work_folder(spark, "quarantine")
    return preparation.validate_telemetry(
        read_telemetry(spark, data_dir), quarantine_path
    )


def normalize_by_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each numeric column of the cleaned telemetry by its observed maximum."""
    telemetry = read_telemetry(spark, data_dir)
    scaled = normalization.scale_by_maxima(clean(telemetry), telemetry)
    return scaled.selectExpr("row_id", *map(normalized, get_numeric_columns(telemetry)))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode champion and spell names in the cleaned rows, in order of first appearance."""
    telemetry = read_telemetry(spark, data_dir)
    columns = get_string_columns(telemetry)
    codes = normalization.build_category_codes(telemetry)
    encoded = normalization.encode(clean(telemetry), codes, columns)
    return encoded.select("row_id", *map(normalized, columns))


def fit_normalization_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit maxima and category codes to the telemetry, write the rule file and read it back."""
    path = new_work_folder(spark, "rules")
    return preparation.fit_rule_file(read_telemetry(spark, data_dir), path).entries()


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories with no code in the stored rules, a sign that the rules need refitting."""
    return rules.find_unseen_categories(
        read_clean(spark, data_dir), read_stored_rules(spark, data_dir)
    )


def build_cleaned_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned table using the stored rule file."""
    cleaned = preparation.clean_by_rules(
        read_telemetry(spark, data_dir),
        read_stored_rules(spark, data_dir),
        CleanedTable(spark, new_work_folder(spark, CLEANED_NAME)),
    )
    return cleaned.selectExpr(
        "row_id", KEY, *map(normalized, preparation.NORMALIZED_COLUMNS)
    )


def build_cleaned_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned table using fixed scales, encoding names as champion IDs."""
    cleaned = preparation.clean_with_fixed_scales(
        read_telemetry(spark, data_dir),
        read_table(spark, data_dir, "champion_responses"),
        CleanedTable(spark, new_work_folder(spark, CLEANED_NAME)),
        new_work_folder(spark, "champion_ids"),
    )
    return cleaned.select(*FIXED_COLUMNS)


def clustered_track_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the most frequent champion and the longest track in a clustered table."""
    cleaned_table = CleanedTable(spark, new_work_folder(spark, CLEANED_NAME))
    cleaned_table.replace(read_clean(spark, data_dir))

    def get_most_frequent(column: str) -> str:
        counts = count_rows_per_key(
            cleaned_table.read().where(f"{column} IS NOT NULL"), column
        )
        return counts.selectExpr(
            f"coalesce(min(struct(-n_rows, {column})).{column}, '')"
        ).first()[0]

    columns = ("row_id", KEY, "name", "time", "pos_x", "pos_z")
    champion_df = cleaned_table.champion(get_most_frequent("name")).selectExpr(
        "'name' AS lookup", *columns
    )
    return champion_df.union(
        cleaned_table.track(get_most_frequent(KEY)).selectExpr(
            "'key' AS lookup", *columns
        )
    )


def key_stats_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache per-track row counts for two filters, refresh the first and return the entries."""
    cache = KeyStatsCache(spark, new_work_folder(spark, "key_stats"))
    clean_df = read_clean(spark, data_dir)
    for row_filter, refresh in (
        (ALL_ROWS_FILTER, False),
        ("time > 120", False),
        (ALL_ROWS_FILTER, True),
    ):
        cache.counts(CLEANED_NAME, lambda: clean_df, row_filter, refresh)
    return cache.entries()

"""Tests for telemetry cleaning, validation and the persisted cleaned table."""

from math import nan

import pytest

from lanetrace.operators.cleaning import clean, with_validation_status
from lanetrace.plans.cleaned_table import CleanedTable
from lanetrace.plans.key_stats import KeyStatsCache
from lanetrace.plans.preparation import validate_telemetry
from lanetrace.sources.tables import Table
from tests.support import (
    assert_rows_equal,
    telemetry,
    collect_sorted_tuples,
    make_random_walks,
)

CLEANING_CASES = [
    ({"time": 5.5, "pos_x": 1.0, "pos_z": 14999.0, "hp": nan}, "kept"),
    ({"name": " ", "game_id": 10400000334}, "kept"),
    ({"name": None}, "kept_without_key"),
    ({"team": None}, "kept_without_key"),
    ({"name": "", "time": None}, "empty_name"),
    ({"time": 5.0}, "bad_time"),
    ({"time": nan, "pos_x": None}, "bad_time"),
    ({"pos_x": nan, "pos_z": -1.0}, "no_position"),
    ({"pos_x": 0.0}, "off_map"),
    ({"pos_z": 15000.0}, "off_map"),
]


@pytest.fixture
def odd_rows(spark):
    return telemetry(spark, *(overrides for overrides, _ in CLEANING_CASES))


def test_clean_keeps_valid_rows_and_adds_compound_key(odd_rows):
    cleaned_df = clean(odd_rows)
    assert collect_sorted_tuples(cleaned_df, "row_id", "compound_key", "hp") == [
        (1, "1_100_a", None),
        (2, "10400000334_100_ ", None),
        (3, None, None),
        (4, None, None),
    ]
    assert_rows_equal(clean(cleaned_df), cleaned_df)


def test_clean_preserves_existing_compound_key(odd_rows):
    cleaned_df = clean(odd_rows.selectExpr("*", "'mine' AS compound_key"))
    assert set(collect_sorted_tuples(cleaned_df, "compound_key")) == {("mine",)}


def test_validation_status_uses_first_matching_rule(odd_rows):
    actual = collect_sorted_tuples(
        with_validation_status(odd_rows), "row_id", "verdict"
    )
    assert [status for _, status in actual] == [status for _, status in CLEANING_CASES]


def test_validation_quarantines_invalid_rows(spark, odd_rows, tmp_path):
    validate_telemetry(odd_rows, str(tmp_path))
    assert collect_sorted_tuples(Table(spark, str(tmp_path)).read(), "row_id") == [
        (row_id,) for row_id in range(5, 11)
    ]


def test_validation_reports_missing_columns_and_type_mismatches(odd_rows, tmp_path):
    invalid_df = odd_rows.drop("team").withColumn("time", odd_rows.time.cast("string"))
    with pytest.raises(ValueError, match="team is missing, time is string"):
        validate_telemetry(invalid_df, str(tmp_path))


def test_cleaned_table_is_clustered_by_track_and_sorted_by_time(spark, tmp_path):
    table = CleanedTable(spark, str(tmp_path))
    table.replace(
        clean(telemetry(spark, *make_random_walks({"o'a_b": 30, "c": 20, None: 3})))
    )
    sort_keys = [
        (row.name or "", row.time, row.row_id) for row in table.read().collect()
    ]
    assert sort_keys == sorted(sort_keys)
    assert (table.track("1_100_o'a_b").count(), table.champion("c").count()) == (30, 20)


def test_replacing_cleaned_table_invalidates_cached_counts(spark, tmp_path):
    table = CleanedTable(spark, str(tmp_path))
    table.replace(clean(telemetry(spark, {}, {})))
    assert collect_sorted_tuples(table.key_counts()) == [("1_100_a", 2)]
    table.replace(clean(telemetry(spark, {})))
    assert table.key_stats.entries().count() == 0
    assert collect_sorted_tuples(table.key_counts()) == [("1_100_a", 1)]


def test_cached_counts_are_reused_after_restart_even_if_empty(spark, tmp_path):
    cleaned_df = clean(telemetry(spark, {}, {"name": None}))
    expected = {"1=1": [(None, 1), ("1_100_a", 1)], "name = 'nobody'": []}
    for load_rows in (
        lambda: cleaned_df,
        lambda: pytest.fail("the telemetry was read again"),
    ):
        cache = KeyStatsCache(spark, str(tmp_path))
        assert {
            predicate: collect_sorted_tuples(cache.counts("t", load_rows, predicate))
            for predicate in expected
        } == expected

"""Tests that a salted lookup join matches an unsalted join and salts any number of hot keys."""

import pytest
from pyspark.sql.functions import spark_partition_id

from lanetrace.operators import joins
from tests.support import configured, make_dataframe, collect_sorted_tuples

HOT_KEYS = range(6)


@pytest.fixture
def sides(spark, tight_limits, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    keys = [*HOT_KEYS, None] * 100 + [10, 11, 12] * 3 + [13] * 20
    skewed_df = make_dataframe(spark, enumerate(keys), "row_id long, key int")
    lookup_rows = [(key, f"v{key}") for key in [*HOT_KEYS, 0, 10, 13, 99, None]]
    return skewed_df, make_dataframe(spark, lookup_rows, "key long, value string")


@pytest.mark.parametrize(
    "how, cells",
    [("left", 1 << 20), ("inner", 3), ("left_semi", 3), ("left_anti", 1 << 20)],
)
def test_salted_join_matches_unsalted_join_above_max_hot_keys(
    sides, monkeypatch, how, cells
):
    monkeypatch.setattr(joins, "SALT_CELLS", cells)
    skewed_df, lookup_df = sides
    actual_df = joins.join_lookup(skewed_df, lookup_df, "key", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        expected_df, *actual_df.columns
    )


def test_hot_keys_are_salted_in_proportion_to_row_count(spark, sides):
    skewed_df, lookup_df = sides
    salt_counts_df = joins.compute_salts_per_bucket(
        joins.count_rows_per_key(skewed_df, "key"), "key"
    )
    assert (
        collect_sorted_tuples(salt_counts_df, "least(_parts, 8)") == [(3,)] + [(8,)] * 7
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_lookup(skewed_df, lookup_df, "key").withColumn(
            "task", spark_partition_id()
        )
        key_partitions = set(collect_sorted_tuples(joined_df, "key", "task"))
    assert all(
        sum(key == hot_key for key, _ in key_partitions) > 2 for hot_key in HOT_KEYS
    )

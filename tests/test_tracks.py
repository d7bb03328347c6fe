"""Test that ordering, ranking, pagination and joins return the same rows with or without skew."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanetrace.operators import joins, keys, tracks
from lanetrace.operators.cleaning import clean
from lanetrace.operators.coverage import (
    compute_bounding_boxes,
    compute_minute_coverage,
    filter_time_range,
)
from lanetrace.operators.tracks import Tracks
from lanetrace.queries.inputs_sql import TRACKS
from lanetrace.queries.tracks import approx_track_counts
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    configured,
    make_dataframe,
    run_sql,
    telemetry,
    make_ticks,
    collect_sorted_tuples,
    make_random_walks,
)

# Includes one heavily skewed track and one whose rows all share the same timestamp.
TICK_OVERRIDES = [
    *make_random_walks(
        {
            "hot": 150,
            "it's ${odd}\\": 20,
            None: 12,
            **{f"p{i}": i for i in range(1, 12)},
        }
    ),
    *[{"name": "frozen", "game_id": 10}] * 40,
]
TRACKS_BY_KEY = brute_force.tracks(make_ticks(*TICK_OVERRIDES))
EXPECTED_INDEXES = [
    (key, idx, row["row_id"])
    for key, rows in TRACKS_BY_KEY.items()
    for idx, row in enumerate(rows)
]


@pytest.fixture
def rows(spark):
    return clean(telemetry(spark, *TICK_OVERRIDES))


def test_rows_are_indexed_by_time_then_row_id(rows, any_limits):
    assert (
        collect_sorted_tuples(Tracks.of(rows).points(), "compound_key", "idx", "row_id")
        == EXPECTED_INDEXES
    )


def test_indexes_are_exact_when_hot_key_limit_is_exceeded(
    rows, tight_limits, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    monkeypatch.setattr(tracks, "MAX_HOT_KEYS", 2)
    assert (
        collect_sorted_tuples(Tracks.of(rows).points(), "compound_key", "idx", "row_id")
        == EXPECTED_INDEXES
    )


def test_filter_is_applied_before_indexing(rows):
    points_df = Tracks.of(rows, "name = 'p5' AND hp < 899").points(
        ["hp * 2 AS doubled"]
    )
    assert collect_sorted_tuples(points_df, "idx", "doubled") == [
        (0, 1796.0),
        (1, 1794.0),
        (2, 1792.0),
    ]


def test_key_offsets_order_null_key_first(rows, any_limits):
    counts_by_key = {
        None: 12,
        **{key: len(track) for key, track in TRACKS_BY_KEY.items()},
    }
    counts = list(counts_by_key.values())
    expected = [
        (key, rank, counts[rank], sum(counts[:rank]))
        for rank, key in enumerate(counts_by_key)
    ]
    assert collect_sorted_tuples(keys.compute_key_offsets(rows)) == expected


@pytest.mark.parametrize("offset, limit", [(5, 60), (280, 50)])
def test_paginate_rows_returns_slice_of_sorted_table(rows, any_limits, offset, limit):
    sorted_rows = sorted(
        (row["compound_key"] or "", row["time"], row["row_id"])
        for row in brute_force.clean(make_ticks(*TICK_OVERRIDES))
    )
    expected = [(row_no, row[2]) for row_no, row in enumerate(sorted_rows)][
        offset : offset + limit
    ]
    assert (
        collect_sorted_tuples(
            keys.paginate_rows(rows, offset, limit), "row_no", "row_id"
        )
        == expected
    )


def test_paginate_keys_counts_only_rows_matching_filter(rows):
    page_df = keys.paginate_keys(
        rows, offset=1, limit=2, row_filter="name LIKE 'p1%' AND hp > 895"
    )
    assert collect_sorted_tuples(page_df) == [
        ("1_100_p10", 1, 5, 1),
        ("1_100_p11", 2, 5, 6),
    ]


def test_row_ids_follow_file_and_row_order(spark, any_limits):
    file_positions = [
        (f"{file:02}.db", row) for file in range(12) for row in (-3, 1, 2, 40 + file)
    ]
    row_ids_df = keys.with_row_ids(
        make_dataframe(spark, file_positions[::-1], "path string, file_row bigint")
    )
    actual = collect_sorted_tuples(row_ids_df)
    assert [row[1:] for row in actual] == file_positions
    assert len({row[0] for row in actual}) == len(file_positions)


@pytest.mark.parametrize("most_listed", [2, 3])
def test_filter_by_changed_keys_matches_rows_via_filter_or_join(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", most_listed)
    changes_df = make_dataframe(spark, [(2,), (2,), (-5,), (None,)], "id bigint")
    assert collect_sorted_tuples(
        joins.filter_by_changed_keys(spark.range(-9, 9), changes_df, "id")
    ) == [(-5,), (2,)]


def test_paginate_tracks_sorts_keys_lexicographically(rows):
    assert set(
        collect_sorted_tuples(
            keys.paginate_tracks(rows, 0, 1), "key_rank", "compound_key"
        )
    ) == {(0, "10_100_frozen")}
    assert keys.paginate_tracks(rows, 99, 5).count() == 0


def test_split_expression_matches_holdout_table(rows, any_limits):
    all_tracks = Tracks.of(rows)
    for amount, counts in ((None, (11, 2, 1)), (0.5, (5, 1, 8))):
        expected_splits = [
            name
            for name, count in zip(("train", "test", "unused"), counts)
            for _ in range(count)
        ]
        actual = collect_sorted_tuples(
            keys.assign_holdout_splits(all_tracks, amount),
            "compound_key",
            "split",
            keys.build_split_expr(all_tracks, amount),
        )
        assert actual == list(zip(TRACKS_BY_KEY, expected_splits, expected_splits))


@pytest.mark.parametrize(
    "n_tracks, amount, sizes",
    [
        (200, 100, (80, 20)),
        (200, 0.5, (80, 20)),
        (200, 1, (0, 0)),
        (7, 1000, (5, 1)),
        (0, 5, (0, 0)),
    ],
)
def test_split_sizes(n_tracks, amount, sizes):
    assert keys.compute_split_sizes(n_tracks, amount) == sizes


@given(st.integers(0, 10**12))
def test_all_tracks_are_split_80_20_by_default(n_tracks):
    assert keys.compute_split_sizes(n_tracks) == (4 * n_tracks // 5, n_tracks // 5)


def test_large_lookup_join_distributes_hot_and_null_keys_across_partitions(
    spark, tight_limits
):
    facts_df = spark.range(900).selectExpr(
        "id AS row_id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_lookup(
            facts_df, spark.range(600).selectExpr("id AS k", "-id AS v"), "k"
        )
        actual = joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert sorted(actual.row_id) == list(range(900))
    assert actual.v.equals(-actual.k.where(actual.k < 600) + 0.0)
    assert actual.task.value_counts().max() < 200


def test_bounding_boxes_are_padded_by_fraction_of_range(spark):
    points = [
        ("a", 1.0, 2.0),
        ("a", 2.0, 3.0),
        ("a", 4.0, 5.0),
        ("idle", 7.0, 7.0),
        (None, 0.0, 0.0),
    ]
    boxes_df = compute_bounding_boxes(
        make_dataframe(spark, points, "compound_key string, pos_x double, pos_z double")
    )
    assert_rows_equal(
        boxes_df, [("a", 3, 0.85, 4.15, 1.85, 5.15), ("idle", 1, 7.0, 7.0, 7.0, 7.0)]
    )


def test_filter_time_range_excludes_bounds_and_filters_by_champion(rows):
    assert collect_sorted_tuples(
        filter_time_range(rows, ["p4", "nobody"], 6, 9), "name", "time"
    ) == [("p4", 7.0), ("p4", 8.0)]


def test_total_coverage_is_zero_for_empty_input(rows):
    assert collect_sorted_tuples(compute_minute_coverage(rows.where("time < 0"))) == [
        (None, 0, 0, 0)
    ]


def test_approx_counts_match_exact_counts_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""WITH {TRACKS}
        SELECT floor(time / 60) AS minute,
               [count(*), count(DISTINCT compound_key), count(DISTINCT game_id)]
        FROM points GROUP BY ROLLUP (minute)""",
    )
    approx_counts = {
        minute: counts
        for minute, *counts in collect_sorted_tuples(
            approx_track_counts(spark, data_dir)
        )
    }
    assert approx_counts.keys() == set(exact_counts[0].to_pylist())
    for minute, counts in zip(*exact_counts.to_pydict().values()):
        assert approx_counts[minute][0] == counts[0]
        assert approx_counts[minute][1:] == pytest.approx(counts[1:], rel=0.02)

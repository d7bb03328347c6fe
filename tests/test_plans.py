"""Tests for the physical plan properties required to scale to large inputs."""

import re

import pytest

from lanetrace.operators import roles
from lanetrace.queries import roles as role_queries
from lanetrace.queries import samples, scoring, tracks
from lanetrace.queries.inputs import read_clean
from lanetrace.queries.runs import best_saved_models
from lanetrace.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_samples_use_one_pruned_scan_one_shuffle_and_no_python_udfs(
    spark, small_data_dir, plan_of
):
    plan = plan_of(samples.history_horizon_samples(spark, small_data_dir), "formatted")
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert (
        re.findall(r"(\w+):", read_schema)
        == "row_id game_id time name team pos_x pos_z".split()
    )
    assert "GreaterThan(time,5.0)" in plan and "IsNotNull(game_id)" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_linear_scoring_adds_no_shuffle_and_calls_the_model_once(
    spark, small_data_dir, plan_of
):
    plan = plan_of(
        scoring.score_linear_model(spark, small_data_dir).where("error > 0.1")
    )
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (1, 1)


def test_early_page_limits_rows_in_each_scan_partition(spark, small_data_dir, plan_of):
    scan_stage = plan_of(tracks.row_page(spark, small_data_dir)).rpartition("Exchange")[
        2
    ]
    assert re.search(r"Filter .*monotonically_increasing_id.*\n.*Sort", scan_stage)
    assert "Coalesce" not in scan_stage


def test_with_roles_scans_large_input_only_twice(spark, small_data_dir, tight_limits):
    df = read_clean(spark, small_data_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with_roles = roles.with_roles(df.mapInArrow(count_rows, df.schema)).toArrow()
    assert rows_read.value == 2 * len(with_roles) > 0


@pytest.mark.parametrize(
    "query", [tracks.track_row_offsets, tracks.row_page, role_queries.zone_matches]
)
def test_large_inputs_avoid_single_partition_and_nested_loop_joins(
    spark, small_data_dir, tight_limits, plan_of, query
):
    assert not re.search(
        "SinglePartition|Coalesce 1|NestedLoop|Cartesian",
        plan_of(query(spark, small_data_dir)),
    )

"""Tests for fitting, storing and applying normalization rules."""

import json
from math import nan

import pytest

from lanetrace.functions.formulas import compile_formula
from lanetrace.operators.cleaning import clean
from lanetrace.operators.normalization import (
    build_category_codes,
    encode,
    scale_by_maxima,
)
from lanetrace.operators.rules import Rules, RuleSet, fit_rules, find_unseen_categories
from lanetrace.queries.preparation import build_cleaned_by_rules
from lanetrace.sources.rule_files import RULE_SCHEMA, RuleFile, read_rules
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    read_records,
    telemetry,
    collect_sorted_tuples,
)

# Synthetic spell names, including the kinds of malformed values that recorders produce.
EDGE_CASE_STRINGS = [
    "b",
    "",
    'quote " and \\ and \t',
    "null",
    "É",
    "É".lower(),
    "x" * 4000,
    *"cdefgh",
]


def test_scaling_uses_signed_maxima_including_dropped_rows(spark):
    raw_df = telemetry(
        spark,
        {"level": 9, "hp": -8.0, "ap": 0.0, "mana": nan},
        {"level": 18, "hp": -2.0, "pos_x": 20000.0},
        {"level": 99, "time": 1.0},
    )
    scaled_df = scale_by_maxima(clean(raw_df), raw_df)
    columns = [f"normalized_{name}" for name in ("level", "hp", "ap", "mana", "pos_x")]
    assert collect_sorted_tuples(scaled_df, *columns) == [(0.5, 4.0, None, None, 0.005)]


def test_category_codes_follow_first_seen_order_at_any_cardinality(spark, any_limits):
    spells = [*EDGE_CASE_STRINGS, None, *["b"] * 30]
    raw_df = telemetry(
        spark,
        {"q_name": "early", "time": 1.0},
        *({"q_name": spell} for spell in spells),
    )
    encoded_df = encode(clean(raw_df), build_category_codes(raw_df), ["q_name", "name"])
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            encoded_df, "row_id", "normalized_q_name", "normalized_name"
        )
    ]
    assert actual == [
        (None if spell is None else EDGE_CASE_STRINGS.index(spell) + 1, 1)
        for spell in spells
    ]


def test_high_cardinality_column_is_stored_as_one_rule_with_short_records(
    spark, tmp_path
):
    rule_file = RuleFile(spark, str(tmp_path))
    raw_df = spark.range(25_000).selectExpr(
        "id AS row_id", "10D AS time", "string(-id) AS name"
    )
    rule_file.replace(fit_rules(raw_df))
    rules = rule_file.read()
    assert collect_sorted_tuples(rules.definitions, "column_enum") == [
        ("name",),
        ("time",),
    ]
    assert rules.codes.where("code = 1 - int(category)").count() == 25_000
    lines = (
        line
        for path in tmp_path.rglob("part-*")
        for line in path.read_text().splitlines()
    )
    assert max(map(len, lines)) < 200
    rule_file.replace(fit_rules(raw_df.drop("name")))
    assert collect_sorted_tuples(rule_file.read().entries(), "column_enum") == [
        ("time",)
    ]


def test_fitted_rules_round_trip_through_rule_file(spark, tmp_path):
    raw_df = telemetry(
        spark, *({"q_name": spell, "hp": 0.1 + 0.2} for spell in EDGE_CASE_STRINGS)
    )
    rule_file = RuleFile(spark, str(tmp_path))
    rule_file.replace(
        fit_rules(raw_df.select("row_id", "time", "hp", "mana", "q_name"))
    )
    assert collect_sorted_tuples(rule_file.table.read(), "column_enum") == [
        ("hp",),
        ("q_name",),
        ("time",),
    ]
    entries_df = rule_file.read().entries()
    assert collect_sorted_tuples(
        entries_df, "column_enum", "max_value", "code", "category"
    ) == [
        ("hp", 0.1 + 0.2, None, None),
        *(
            ("q_name", None, code, spell)
            for code, spell in enumerate(EDGE_CASE_STRINGS, 1)
        ),
        ("time", 10.0, None, None),
    ]


def test_applies_rules_from_hand_edited_json_array(spark, tmp_path):
    halve_rule = {
        "normalization_expression": "{column_name} / {by}",
        "parameters": {"by": 2},
    }
    definitions = [
        {"column_enum": "level", "normalization_type": "expression", **halve_rule},
        {"column_enum": "name", "normalization_type": "case", "cases": {"a": 7}},
    ]
    (tmp_path / "rules.json").write_text(json.dumps(definitions, indent=4))
    df = clean(telemetry(spark, {"level": 9}))
    rule_set = RuleSet.check(read_rules(spark, str(tmp_path / "rules.json")), df)
    assert collect_sorted_tuples(
        rule_set.apply(df), "normalized_level", "normalized_name"
    ) == [(4.5, 7)]


def test_invalid_rules_are_reported_and_produce_null(spark):
    rules = [
        ("time", "expression", "-({column_name} - {low}) * 2 / 4", '{"low": 4}', None),
        ("name", "case", None, None, '{"a": 1, "o\'b": 2, "a": 3}'),
        ("hp", "expression", "{column_name} / {gone}", "{}", None),
        ("mana", "expression", "{column_name} / {by}", "{cut off", None),
        ("armor", "expression", None, None, None),
        ("level", "case", None, None, '{"1": 1}'),
        ("q_name", "case", None, None, '{"q": 1'),
        ("speed", "expression", "{column_name}", None, None),
    ]
    rules = Rules.parse(make_dataframe(spark, rules, RULE_SCHEMA))
    df = clean(
        telemetry(spark, {"hp": 1.0, "q_name": "q"}, {"name": "o'b"}, {"name": "A"})
    )
    rule_set = RuleSet.check(rules, df, expected=["time", "ad"])
    assert sorted(rule_set.problems) == [
        "ad",
        "armor",
        "hp",
        "level",
        "mana",
        "q_name",
        "speed",
    ]
    assert [column for column, _ in collect_sorted_tuples(rule_set.report())] == sorted(
        rule_set.problems
    )
    columns = [f"normalized_{name}" for name in ("name", "time", "hp", "q_name", "ad")]
    assert collect_sorted_tuples(rule_set.apply(df), *columns) == [
        (code, -3.0, None, None, None) for code in (None, 2, 3)
    ]
    assert collect_sorted_tuples(find_unseen_categories(df, rules)) == [
        ("name", "A", 1, 3),
        ("q_name", "q", 1, 1),
    ]


@pytest.mark.parametrize(
    "template", ["reflect('x')", "hp", "{column_name} ** 2", "1 +", "'a'", "{flag}"]
)
def test_compile_formula_allows_only_basic_arithmetic(template):
    with pytest.raises(ValueError):
        compile_formula(template, "hp", {"flag": True})


def test_stored_rules_match_python_evaluation(spark, small_data_dir):
    rules = {
        rule["column_enum"]: rule
        for rule in read_records(small_data_dir, "normalization_rules")
    }
    rule_args = {
        column: json.loads(rule["cases"] or rule["parameters"])
        for column, rule in rules.items()
    }

    def normalize(column, value):
        if column not in rules or value is None:
            return None
        if rules[column]["normalization_type"] == "case":
            return rule_args[column].get(value)
        try:
            return eval(
                rules[column]["normalization_expression"].format(
                    column_name=value, **rule_args[column]
                )
            )
        except ZeroDivisionError:
            return None

    actual_df = build_cleaned_by_rules(spark, small_data_dir)
    columns = [name.removeprefix("normalized_") for name in actual_df.columns[2:]]
    expected = [
        (
            row["row_id"],
            row["compound_key"],
            *(normalize(column, row[column]) for column in columns),
        )
        for row in brute_force.clean(read_records(small_data_dir, "champs"))
    ]
    assert_rows_equal(actual_df, expected, tolerance=0)

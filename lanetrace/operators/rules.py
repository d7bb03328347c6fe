"""Per-column normalization rules: an arithmetic 'expression' or a 'case' category mapping."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lanetrace.functions.formulas import compile_formula
from lanetrace.functions.json_fields import parse_json_object
from lanetrace.functions.literals import quote, text
from lanetrace.operators.cleaning import get_numeric_columns, get_string_columns
from lanetrace.operators.joins import build_in_predicate
from lanetrace.operators.normalization import (
    build_category_codes,
    count_categories,
    compute_column_maxima,
    encode,
)
from lanetrace.schema import normalized
from lanetrace.sources.tables import create_small_dataframe

MAX_SCALING_TEMPLATE = "({column_name} / {max_value})"

_CASES = parse_json_object("cases", "map<string, string>")


@dataclass(frozen=True)
class Rules:
    """Per-column rule ``definitions`` and the category mappings of all 'case' rules.

    A mapping can have as many entries as the table has rows, so ``codes`` stores one row per
    ``column_enum`` and ``category``. ``has_cases`` indicates whether a rule has a parseable mapping.
    """

    definitions: DataFrame
    codes: DataFrame

    @classmethod
    def parse(cls, rules_df: DataFrame) -> Rules:
        """Parse hand-edited rules with JSON objects in ``cases``. Duplicate keys keep the last value."""
        entries_df = rules_df.where("normalization_type = 'case'").selectExpr(
            "column_enum", f"posexplode({_CASES}) AS (place, category, code)"
        )
        codes_df = entries_df.groupBy("column_enum", "category").agg(
            F.expr("max_by(try_cast(code AS INT), place) AS code")
        )
        return cls(
            rules_df.selectExpr("*", f"{_CASES} IS NOT NULL AS has_cases").drop(
                "cases"
            ),
            codes_df,
        )

    def entries(self) -> DataFrame:
        """Flatten the rules into one row per expression and one row per category."""
        expressions_df = self.definitions.where(
            "normalization_type = 'expression'"
        ).selectExpr(
            "column_enum",
            "normalization_type",
            "normalization_expression",
            "from_json(parameters, 'max_value double').max_value AS max_value",
        )
        categories_df = self.codes.selectExpr("*", "'case' AS normalization_type")
        return expressions_df.unionByName(categories_df, allowMissingColumns=True)


def fit_rules(telemetry_df: DataFrame) -> Rules:
    """Fit a rule for each column with values: max scaling, or label encoding in first-seen order."""
    scaling_rules_df = compute_column_maxima(telemetry_df).selectExpr(
        "column_enum",
        "'expression' AS normalization_type",
        f"{text(MAX_SCALING_TEMPLATE)} AS normalization_expression",
        "to_json(struct(max_value)) AS parameters",
        "false AS has_cases",
    )
    codes_df = build_category_codes(telemetry_df)
    case_rules_df = codes_df.where("code = 1").selectExpr(
        "column_enum", "'case' AS normalization_type", "true AS has_cases"
    )
    return Rules(
        scaling_rules_df.unionByName(case_rules_df, allowMissingColumns=True), codes_df
    )


def find_unseen_categories(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the categories missing from the 'case' rules, with ``n_rows`` and ``first_row_id``."""
    case_rule_filter = f"normalization_type = 'case' AND {build_in_predicate('column_enum', get_string_columns(df))}"
    case_columns_df = rules.definitions.where(case_rule_filter).selectExpr(
        "sort_array(collect_set(column_enum))"
    )
    categories_df = count_categories(df, case_columns_df.first()[0])
    return categories_df.join(rules.codes, ["column_enum", "category"], "left_anti")


@dataclass(frozen=True)
class RuleSet:
    """Rules validated against a table schema. ``problems`` maps columns to validation errors."""

    rules: Rules
    columns: list[str]
    formulas: dict[str, str]
    coded: list[str]
    problems: dict[str, str]

    @classmethod
    def check(
        cls, rules: Rules, df: DataFrame, expected: Sequence[str] = ()
    ) -> RuleSet:
        """Validate the rules against the schema of ``df``. Each ``expected`` column needs a rule.

        Only one summary row per column is collected to the driver; the mappings stay distributed.
        """
        column_expr = f"IF({build_in_predicate('column_enum', df.columns)}, column_enum, NULL) AS column"
        definition_expr = (
            "struct(normalization_type, normalization_expression, parameters)"
        )
        summaries_df = rules.definitions.groupBy(F.expr(column_expr)).agg(
            F.expr("min(column_enum) AS example"),
            F.expr("count(*) AS n_rules"),
            F.expr(f"min({definition_expr}) AS definition"),
            F.expr(f"min({definition_expr}) <=> max({definition_expr}) AS unanimous"),
            F.expr("bool_and(has_cases) AS has_cases"),
        )
        rule_set = cls(
            rules, df.columns, {}, [], dict.fromkeys(expected, "there is no rule")
        )
        for summary in sorted(
            summaries_df.collect(), key=lambda summary: summary.example
        ):
            rule_set.problems.pop(summary.example, None)
            try:
                rule_set._accept(summary, df)
            except ValueError as error:
                rule_set.problems[summary.example] = str(error)
        return rule_set

    def _accept(self, summary: Row, df: DataFrame) -> None:
        rule_type, template, params_json = summary.definition
        if summary.column is None:
            raise ValueError(
                f"one of {summary.n_rules} rules for columns that the table lacks"
            )
        if not summary.unanimous:
            raise ValueError("its rules contradict each other")
        if rule_type == "case" and summary.column in get_string_columns(df):
            if not summary.has_cases:
                raise ValueError("cases is not a JSON object")
            self.coded.append(summary.column)
        elif rule_type == "expression" and summary.column in get_numeric_columns(df):
            params = json.loads(params_json or "{}")
            if not isinstance(params, dict):
                raise ValueError("parameters is not a JSON object")
            self.formulas[summary.column] = compile_formula(
                template or "", summary.column, params
            )
        else:
            raise ValueError(f"a rule of type {rule_type!r} does not suit this column")

    def report(self) -> DataFrame:
        """Return the column name and ``problem`` for each invalid or skipped rule."""
        column_errors = [
            entry for entry in self.problems.items() if entry[0] in self.columns
        ]
        definitions_df = self.rules.definitions
        skipped_df = definitions_df.where(
            f"NOT {build_in_predicate('column_enum', self.columns)}"
        )
        invalid_df = create_small_dataframe(
            definitions_df.sparkSession,
            column_errors,
            "column_enum string, problem string",
        )
        return invalid_df.union(
            skipped_df.selectExpr("column_enum", "'the table lacks this column'")
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``normalized_*`` columns, filled with null where rule validation failed."""
        string_columns = get_string_columns(df)
        null_exprs = {
            column: f"CAST(NULL AS {'INT' if column in string_columns else 'DOUBLE'})"
            for column in self.problems
            if column in df.columns
        }
        normalized_exprs = (
            f"{expr} AS {quote(normalized(column))}"
            for column, expr in {**self.formulas, **null_exprs}.items()
        )
        encoded_df = encode(df, self.rules.codes, self.coded) if self.coded else df
        return encoded_df.selectExpr("*", *normalized_exprs)

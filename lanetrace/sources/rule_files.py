"""Read and write normalisation rules as JSON.

In a DataFrame, a rule's ``parameters`` and ``cases`` are JSON strings, so one malformed rule
does not prevent the others from being read. In a file they are nested objects.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from lanetrace.operators.rules import Rules
from lanetrace.sources.tables import Table, create_small_dataframe

RULE_SCHEMA = (
    "column_enum string, normalization_type string, normalization_expression string, "
    "parameters string, cases string"
)
_CODE_SCHEMA = "column_enum string, category string, code int"


class RuleFile:
    """Fitted rules, stored as one JSON line per column and fully overwritten on each write.

    A 'case' rule references a ``cases_table`` holding its category-to-code mapping, one JSON line
    per category. That table is written first, so committed rules never reference a missing table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, "json")

    def replace(self, rules: Rules, label: str = "all") -> None:
        """Overwrite the stored rules with ``rules``."""
        cases_table = f"cases-{uuid.uuid4().hex}"
        self._cases(cases_table).replace(rules.codes)
        nested_df = rules.definitions.selectExpr(
            "column_enum",
            "normalization_type",
            "normalization_expression",
            "from_json(parameters, 'map<string, double>', map('mode', 'FAILFAST')) AS parameters",
            f"IF(has_cases, '{cases_table}', NULL) AS cases_table",
        )
        self.table.replace(nested_df, label)

    def read(self) -> Rules:
        """Read the current rules."""
        stored_df = self.table.read()
        definitions_df = stored_df.selectExpr(
            *stored_df.columns[:3],
            "to_json(parameters) AS parameters",
            "cases_table IS NOT NULL AS has_cases",
        )
        if cases_table := stored_df.selectExpr("max(cases_table)").first()[0]:
            return Rules(definitions_df, self._cases(cases_table).read())
        return Rules(
            definitions_df, create_small_dataframe(self.table.spark, [], _CODE_SCHEMA)
        )

    def _cases(self, name: str) -> Table:
        return Table(self.table.spark, f"{self.table.path}/{name}", "json")


def read_rules(spark: SparkSession, path: str) -> Rules:
    """Read rules from a hand-edited ``.json`` array, a ``.parquet`` table or a ``RuleFile``."""
    if path.endswith(".json"):
        rules_df = spark.read.schema(RULE_SCHEMA).json(
            path, multiLine=True, mode="FAILFAST"
        )
        return Rules.parse(rules_df)
    if path.endswith(".parquet"):
        return Rules.parse(spark.read.parquet(path))
    return RuleFile(spark, path).read()

"""Mutual information from exact counts in equal-width bins, the cheapest way to rank features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanetrace.functions.literals import double, quote, text
from lanetrace.functions.numbers import equal_width_bin

_EPSILON = 1e-12


def compute_binned_mutual_information(
    df: DataFrame, features: Sequence[str], targets: Sequence[str], n_bins: int = 32
) -> DataFrame:
    """Compute ``mi`` in nats for each target-feature pair. ``df`` must have no missing values."""
    columns = [*features, *targets]
    range_exprs = (
        f"array(double(min({quote(c)})), double(max({quote(c)})))" for c in columns
    )
    ranges = dict(
        zip(columns, df.selectExpr(f"array({', '.join(range_exprs)})").first()[0])
    )

    def explode_bins(alias: str, names: Sequence[str]) -> str:
        bin_exprs = (
            equal_width_bin(quote(name), *map(double, ranges[name]), n_bins)
            for name in names
        )
        return f"posexplode(array({', '.join(bin_exprs)})) AS ({alias}, {alias}_bin)"

    def sum_counts(*partition_cols: str) -> str:
        return f"sum(count) OVER (PARTITION BY {', '.join(('target', 'feature', *partition_cols))})"

    joint_counts_df = (
        df.selectExpr("*", explode_bins("target", targets))
        .selectExpr("target", "target_bin", explode_bins("feature", features))
        .groupBy("target", "feature", "target_bin", "feature_bin")
        .count()
    )
    probabilities_df = joint_counts_df.selectExpr(
        "target",
        "feature",
        "count",
        f"count / {sum_counts()} AS p",
        f"{sum_counts('feature_bin')} / {sum_counts()} AS pf",
        f"{sum_counts('target_bin')} / {sum_counts()} AS pt",
    )
    return (
        probabilities_df.groupBy("target", "feature")
        .agg(expr("sum(count) AS n_rows"), expr("sum(p * ln(p / (pf * pt))) AS mi"))
        .selectExpr(
            f"array({', '.join(map(text, targets))})[target] AS target",
            f"array({', '.join(map(text, features))})[feature] AS feature",
            "n_rows",
            f"IF(mi < {_EPSILON}, 0D, mi) AS mi",
        )
    )

"""Lookup joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from lanetrace.functions.literals import quote, text
from lanetrace.session import (
    checkpoint,
    checkpoint_with_metrics,
    get_max_broadcast_bytes,
    get_max_group_rows,
    get_num_partitions,
)

MAX_HOT_KEYS = 1000
MAX_LISTED_KEYS = 5000
MAX_STREAM_SALTS = 32
SALT_CELLS = 1 << 20

_BYTES_PER_FIELD = 16


def count_rows_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Count the rows for each ``key`` as ``n_rows``. Null keys form a single group."""
    return rows.groupBy(key).agg(expr("count(*) AS n_rows"))


def find_hot_keys(sizes: DataFrame, key: str) -> list:
    """Return up to ``MAX_HOT_KEYS`` keys that exceed the per-task row limit, largest first."""
    hot_keys_df = sizes.where(f"n_rows > {get_max_group_rows(sizes.sparkSession)}")
    return [
        row[key]
        for row in hot_keys_df.orderBy(desc("n_rows")).limit(MAX_HOT_KEYS).collect()
    ]


def _format_sql_list(values: Sequence[str | int | None]) -> str:
    non_null_values = (value for value in values if value is not None)
    return (
        ", ".join(text(v) if isinstance(v, str) else f"{v:d}L" for v in non_null_values)
        or "NULL"
    )


def build_in_predicate(key: str, values: Sequence[str | int | None]) -> str:
    """Build a null-safe SQL ``IN`` predicate. It never evaluates to null, so it can be negated."""
    null_clause = f" OR {key} IS NULL" if None in values else ""
    return f"(({key} IN ({_format_sql_list(values)})) IS TRUE{null_clause})"


@dataclass(frozen=True)
class Dimension:
    """A materialized lookup table. ``small`` indicates whether it can be broadcast."""

    rows: DataFrame
    small: bool

    @classmethod
    def of(cls, table: DataFrame) -> Dimension:
        """Checkpoint a table of scalar columns and estimate whether it fits the broadcast limit."""
        length_exprs = [
            f"coalesce(octet_length({quote(column)}), 0)"
            for column, dtype in table.dtypes
            if dtype in ("string", "binary")
        ]
        row_bytes = " + ".join(
            [f"{_BYTES_PER_FIELD * len(table.columns)}L", *length_exprs]
        )
        checkpointed_df, metrics = checkpoint_with_metrics(
            table, n_bytes=f"coalesce(sum({row_bytes}), 0)"
        )
        return cls(
            checkpointed_df,
            metrics["n_bytes"] <= get_max_broadcast_bytes(table.sparkSession),
        )

    def part(self, condition: str, *columns: str) -> Dimension:
        """Filter and project the table, re-estimating its size only if it was too big to broadcast."""
        subset_df = self.rows.where(condition).selectExpr(*columns)
        return (
            Dimension(subset_df, small=True) if self.small else Dimension.of(subset_df)
        )

    def attach_to(
        self,
        rows: DataFrame,
        key: str,
        how: str = "left",
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to this table on a string or integer ``key`` that is not skewed in this table.

        A small table is broadcast. Otherwise both sides are shuffled: hot keys are salted across
        all tasks, and only their lookup rows are replicated. Hot keys are detected by counting
        ``rows``, unless ``sizes`` provides per-key ``n_rows``. In a stream any key can become
        hot, so all keys are salted, across at most ``MAX_STREAM_SALTS`` tasks. If there are too
        many hot keys to list, salt counts come from ``compute_salts_per_bucket``.
        """
        lookup_df = self.rows.withColumnRenamed(key, "_key")
        join_condition = f"{quote(key)} = _key"
        if self.small:
            lookup_df = broadcast(lookup_df)
        else:
            with_salt_count = _make_salt_count_transform(rows, key, sizes)
            scalar_columns = [
                quote(column) for column, dtype in rows.dtypes if "<" not in dtype
            ]
            hash_columns = (
                "row_id" if "row_id" in rows.columns else ", ".join(scalar_columns)
            )
            salt_expr = (
                f"IF(_salts > 1, pmod(hash({hash_columns}), _salts), 0) AS _salt"
            )
            explode_salts_expr = "explode(sequence(0, _salts - 1)) AS _copy"
            rows = (
                with_salt_count(rows, quote(key))
                .selectExpr("*", salt_expr)
                .drop("_salts")
            )
            lookup_df = (
                with_salt_count(lookup_df, "_key")
                .selectExpr("*", explode_salts_expr)
                .drop("_salts")
            )
            join_condition += " AND _salt = _copy"
        return rows.join(lookup_df, expr(join_condition), how).drop(
            "_key", "_salt", "_copy"
        )


def _cell(key: str) -> str:
    return f"pmod(xxhash64(string({key})), {SALT_CELLS})"


def compute_salts_per_bucket(sizes: DataFrame, key: str) -> DataFrame:
    """Compute the salt count per hash bucket, for any number of hot keys.

    Keys are hashed into ``SALT_CELLS`` buckets to bound the result size. Each bucket (``_cell``)
    containing a hot key gets the salt count (``_parts``) required by its largest key.
    """
    spark = sizes.sparkSession
    max_group_rows = get_max_group_rows(spark)
    salt_count_expr = f"int(least(ceil(max(n_rows) / {max_group_rows}), {get_num_partitions(spark)})) AS _parts"
    buckets = sizes.where(f"n_rows > {max_group_rows}").groupBy(
        expr(f"{_cell(quote(key))} AS _cell")
    )
    return buckets.agg(expr(salt_count_expr))


def _make_salt_count_transform(
    rows: DataFrame, key: str, sizes: DataFrame | None
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a transform that adds the per-key salt count (``_salts``) to either side of a join."""
    n_partitions = get_num_partitions(rows.sparkSession)
    if rows.isStreaming:
        return lambda df, _: df.withColumn(
            "_salts", lit(min(n_partitions, MAX_STREAM_SALTS))
        )
    sizes = count_rows_per_key(rows, key) if sizes is None else sizes
    hot_keys = find_hot_keys(sizes, key)
    if len(hot_keys) < MAX_HOT_KEYS:
        return lambda df, join_key: df.selectExpr(
            "*",
            f"IF({build_in_predicate(join_key, hot_keys)}, {n_partitions}, 1) AS _salts",
        )
    bucket_salts_df = broadcast(checkpoint(compute_salts_per_bucket(sizes, key)))
    return lambda df, join_key: (
        df.join(bucket_salts_df, expr(f"{_cell(join_key)} = _cell"), "left")
        .selectExpr("*", "coalesce(_parts, 1) AS _salts")
        .drop("_cell", "_parts")
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` with a lookup table of any size. See ``Dimension.attach_to``."""
    return Dimension.of(table).attach_to(rows, key, how)


def filter_by_changed_keys(
    stored_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``stored_df`` to the rows whose ``key`` appears in ``changes_df``.

    A small key set is pushed down as an ``IN`` filter so Parquet can skip unaffected row groups.
    """
    keys_df = changes_df.select(key).distinct()
    key_rows = keys_df.take(MAX_LISTED_KEYS + 1)
    if len(key_rows) > MAX_LISTED_KEYS:
        return join_lookup(stored_df, keys_df, key, "left_semi")
    return stored_df.where(
        f"{key} IN ({_format_sql_list([row[key] for row in key_rows])})"
    )

"""Global running totals that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from lanetrace.session import checkpoint


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, value: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows when sorted by ``order_by``.

    Rows are range-partitioned. Only the partition totals, one row each, are accumulated in a
    single task and then broadcast.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.selectExpr(
        "_range", "sum(_total) OVER (ORDER BY _range) - _total AS _earlier"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(output_col, col("_earlier") + F.sum(value).over(window) - value)
        .drop("_range", "_earlier")
    )

"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a non-null key from a row's id and text hash. Only duplicate rows share a key."""
    return concat_ws(":", col("doc_id"), F.hex(xxhash64(text_or_empty())))


def ascii_lower(value: Column) -> Column:
    """Lowercase the ASCII letters in ``value``, leaving all other characters unchanged."""
    is_ascii = octet_length(value) == length(value)
    lowercased = translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(value)).otherwise(lowercased)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_annotations(
    docs: DataFrame, annotations: DataFrame, distinct: bool = False
) -> DataFrame:
    """Left join ``annotations``, which must have at most one row per ``row_key``, onto ``docs``.

    The added columns are null for unmatched documents. With ``distinct``, rows are deduplicated
    by id and text.
    """
    join_key = temp_column_name()
    annotations = annotations.withColumnRenamed("row_key", join_key)
    keyed_docs = docs.drop(*annotations.columns).withColumn(join_key, row_key())
    if distinct:
        keyed_docs = keyed_docs.dropDuplicates([join_key])
    return keyed_docs.join(annotations, join_key, "left").drop(join_key)

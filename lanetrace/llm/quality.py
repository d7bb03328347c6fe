"""Rule-based line cleaning and document quality filtering."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
)

from lanetrace.llm.arrays import (
    TokenizedTexts,
    chain,
    distinct,
    segment_ids,
    with_computed_columns,
)
from lanetrace.llm.documents import WORD_PATTERN, temp_column_name, text_or_empty

REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>!?=~^_{}\\]"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]{0,3}(?:\s|$)|[。！？]"""
_MENU_SEPARATOR_PATTERN = r"[|›·•]|\s[>»/]\s"
_MENU_ENTRY_PATTERN = (
    r"(?i)^\W*+(?:home|menu|search|next|previous|log ?in|sign (?:in|up)|read more|back to top"
    r"|skip to (?:main )?content|share(?: this| on \w+)?|contact us|about us)\W*+$"
)
_BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|©|copyright (?:\(c\) )?\d{4}|(?:licensed|released) under"
    r"|privacy policy|terms of (?:use|service)|cookie policy|uses? cookies|enable javascript"
    r"|subscribe to our|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line is a menu if it has fewer than ``min_entry_chars`` characters per separator. A notice
    counts as boilerplate only in lines of at most ``max_notice_chars``; longer lines are treated
    as prose that mentions it.
    """

    min_entry_chars: int = 25
    max_notice_chars: int = 200
    max_noise_share: float = 0.15
    max_lost_share: float = 0.4
    min_words: int = 20
    max_repeat_percent: int = 30


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the name of the first rule that a line fails, or null. Blank lines always pass.

    ``navigation`` flags menus and common menu items. ``boilerplate`` flags short legal or cookie
    notices. ``punctuation`` flags lines with no sentence terminator, or with too many punctuation
    marks and symbols.
    """
    n_chars = length(line)
    n_separators = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN))
    n_noise_chars = regexp_count(line, lit(_NOISE_PATTERN))
    is_menu = n_separators > greatest(lit(1), n_chars / rules.min_entry_chars)
    is_noisy = n_noise_chars > greatest(lit(2), n_chars * rules.max_noise_share)
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu | line.rlike(_MENU_ENTRY_PATTERN), "navigation")
        .when(
            (n_chars <= rules.max_notice_chars) & line.rlike(_BOILERPLATE_PATTERN),
            "boilerplate",
        )
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that fail a rule and compute document quality metrics, without a shuffle.

    Adds ``clean_text``, ``line_faults`` (the rule each removed line failed) and ``lost_share``
    (the fraction of characters removed). The following metrics use the original text:

    - ``n_words``, and ``word_chars``, the total number of characters in those words;
    - ``n_symbols``, and ``n_dup_lines``, the number of non-blank lines that repeat an earlier one;
    - ``n_repeat_words``, the number of words covered by an 8-gram that occurs more than once.

    ``base_failed`` flags texts that are too short or too repetitive. A document is ``kept`` unless
    that flag is set or too much text was removed. Values exactly at a threshold pass. Empty and
    null texts have zero counts and are not kept. Rows are evaluated independently, including
    duplicates.
    """
    text = text_or_empty()
    lines = split(text, "\n")
    nonblank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    checks_col = temp_column_name()
    line_checks = transform(
        lines,
        lambda line: struct(
            line.alias("line"), first_failed_line_rule(line, rules).alias("fault")
        ),
    )
    valid_lines = F.filter(checks_col, lambda check: check["fault"].isNull())
    cleaned = docs.withColumn(checks_col, line_checks).withColumns(
        {
            "clean_text": array_join(valid_lines["line"], "\n"),
            "line_faults": array_compact(col(checks_col)["fault"]),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": (
                size(nonblank_lines) - size(array_distinct(nonblank_lines))
            ).cast("long"),
        }
    )
    with_metrics = with_computed_columns(
        cleaned.drop(checks_col),
        _word_counts,
        "n_words long, word_chars long, n_repeat_words long",
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    lost_share = (length(text) - length("clean_text")) / greatest(length(text), lit(1))
    passes_checks = ~base_failed & (lost_share <= rules.max_lost_share)
    return with_metrics.withColumns(
        {"lost_share": lost_share, "base_failed": base_failed, "kept": passes_checks}
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with the input columns and cleaned ``text``."""
    temp_names = [
        name if name == "text" else temp_column_name() for name in docs.columns
    ]
    valid_docs = assess_quality(docs.toDF(*temp_names), rules).where("kept")
    return (
        valid_docs.withColumn("text", col("clean_text"))
        .select(*temp_names)
        .toDF(*docs.columns)
    )


def _word_counts(batch: pa.RecordBatch) -> list[np.ndarray]:
    words = TokenizedTexts.of(batch["text"])
    text_ids = segment_ids(words.offsets)
    hashes, is_full_window = words.windows(REPEAT_WINDOW)
    window_starts = np.flatnonzero(is_full_window)
    _, window_ids = distinct(
        chain(text_ids[window_starts].view(np.uint64), hashes[window_starts])
    )
    repeat_starts = window_starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    # UTF-8 continuation bytes start with the bits 10 and always fall inside a word.
    continuation_offsets = np.flatnonzero(words.data >> 6 == 2)
    word_indices = np.searchsorted(words.starts, continuation_offsets, "right") - 1
    n_bytes = np.bincount(text_ids, words.ends - words.starts, len(batch)).astype(
        np.int64
    )
    n_chars = n_bytes - np.bincount(text_ids[word_indices], minlength=len(batch))
    return [
        words.counts,
        n_chars,
        np.bincount(text_ids[is_repeated], minlength=len(batch)),
    ]

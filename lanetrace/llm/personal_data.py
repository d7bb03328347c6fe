"""Detect and redact personal data (PII) by scoring pattern-matched spans with boosted trees."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    desc,
    expr,
    format_string,
    greatest,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    size,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from lanetrace.llm.boosting import N_FOLDS, BoostedClassifier, BoostingSettings
from lanetrace.llm.documents import (
    join_annotations,
    evaluate_once,
    row_key,
    text_or_empty,
)
from lanetrace.llm.span_candidates import FEATURES, KINDS, find_candidate_spans
from lanetrace.session import checkpoint

DEFAULT_THRESHOLD = 0.5

_MIN_OVERLAP = 0.8
_PAGE_CHARS = 256


@dataclass(frozen=True)
class SpanModel:
    """A candidate span classifier with a redaction threshold for each kind of PII.

    Probabilities are calibrated, so if a false negative costs ``c`` times as much as a false
    positive, the optimal threshold for that kind is ``1 / (1 + c)``.
    """

    classifier: BoostedClassifier
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Add the detected PII ``spans`` and the ``redacted`` text to every row.

        Each span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a
        ``probability`` and an ``is_certain`` flag. The flag marks well-formed email addresses, IPv4
        addresses, card numbers and international phone numbers, which are always selected. Other
        candidates are selected if they meet their threshold and are not contained in another
        selected span; for identical ranges, the more probable one is kept. Spans are sorted, and
        each is replaced by its kind in brackets.

        Null or empty text produces no spans and an empty redacted text. Duplicate rows get the
        same result, and ids may be null.
        """
        texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
        scored = self.classifier.with_probability(
            find_candidate_spans(texts), list(FEATURES), "p"
        )
        thresholds = [
            float(self.thresholds.get(kind, DEFAULT_THRESHOLD)) for kind in KINDS
        ]
        threshold = map_from_arrays(lit(list(KINDS)), lit(thresholds))[col("kind")]
        preceding_window = (
            Window.partitionBy("row_key")
            .orderBy("start", desc("end"), desc("is_certain"), desc("p"), "kind")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        selected = (
            scored.where(col("is_certain") | (col("p") >= threshold))
            .withColumn(
                "covered", coalesce(F.max("end").over(preceding_window), lit(0))
            )
            .where("is_certain OR end > covered")
        )
        span_expr = "struct(start, end, kind, IF(is_certain, 1D, p) AS probability, is_certain, covered)"
        spans_by_doc = selected.groupBy("row_key").agg(
            expr(f"sort_array(collect_list({span_expr})) AS spans")
        )

        text = text_or_empty()
        spans = coalesce("spans", array())
        redacted = when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)
        return (
            join_annotations(docs, spans_by_doc)
            .withColumn("redacted", redacted)
            .withColumn(
                "spans", transform(spans, lambda span: span.dropFields("covered"))
            )
        )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in brackets.

    A span's ``covered`` field is the maximum end offset of the preceding spans.

    Spark locates a character by scanning from the start of the string, so the text is first split
    into fixed-size pages to avoid a cost of O(text length * number of spans).
    """

    def build_redacted_text(pages: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_page, last_page = (
                (offset / _PAGE_CHARS).cast("int") for offset in (start, end)
            )
            page_text = array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return substring(page_text, start % _PAGE_CHARS + 1, end - start)

        def render_span(span: Column) -> Column:
            preceding_text = slice_text(
                span.covered, greatest(span.covered, span.start)
            )
            return format_string("%s[%s]", preceding_text, upper(span.kind))

        segments = transform(
            F.filter(spans, lambda span: span.end > span.covered), render_span
        )
        trailing_text = slice_text(array_max(spans["end"]), length(text))
        return concat(array_join(segments, ""), trailing_text)

    return evaluate_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0),
        build_redacted_text,
    )


def fit_span_model(
    examples: DataFrame,
    max_candidates: int = 50_000,
    settings: BoostingSettings = BoostingSettings(depth=4),
    seed: int = 0,
) -> SpanModel:
    """Fit a model on texts labelled with PII ``spans`` (``kind``, ``start`` and ``end``).

    A candidate is positive if it matches a labelled span of the same kind with an intersection
    over union (IoU) of at least 0.8. The trees are fitted on a seeded sample of at most
    ``max_candidates`` candidates. One fifth of the sampled texts is held out to select the
    threshold that maximizes F1 for each kind.

    Null ``spans`` are treated as empty. With no examples, only ``is_certain`` spans are selected.
    """
    keyed_examples = examples.select(text_or_empty().alias("text"), "spans")
    keyed_examples = checkpoint(
        keyed_examples.selectExpr("*", "md5(to_json(struct(*))) AS row_key").distinct()
    )
    intersection_expr = "least(end, it.end) - greatest(start, it.start)"
    union_expr = "greatest(end, it.end) - least(start, it.start)"
    match_expr = f"exists(spans, it -> it.kind = kind AND {intersection_expr} >= {_MIN_OVERLAP} * ({union_expr}))"
    candidates = (
        find_candidate_spans(keyed_examples)
        .where("NOT is_certain")
        .join(keyed_examples.drop("text"), "row_key")
    )
    sample = (
        candidates.orderBy(xxhash64("row_key", "kind", "start", "end", lit(seed)))
        .limit(max_candidates)
        .selectExpr(
            f"double({match_expr} IS TRUE)",
            f"pmod(hash(row_key), {N_FOLDS + 1})",
            *FEATURES,
        )
    )
    data = np.array(sample.collect(), np.float64).reshape(-1, 2 + len(FEATURES))
    train = data[data[:, 1] < N_FOLDS]
    holdout = data[data[:, 1] == N_FOLDS]
    classifier = BoostedClassifier.fit(train[:, 2:], train[:, 0], train[:, 1], settings)
    margins = sum(
        (tree.predict(holdout[:, 2:]) for tree in classifier.trees),
        np.zeros(len(holdout)),
    )
    probabilities = np.interp(margins, *zip(*classifier.knots))
    thresholds = {}
    for kind in KINDS:
        kind_mask = holdout[:, 2 + list(FEATURES).index(f"is_{kind}")] == 1
        thresholds[kind] = _best_threshold(
            probabilities[kind_mask], holdout[kind_mask, 0]
        )
    return SpanModel(classifier, thresholds)


def _best_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search thresholds 0.1 to 0.9 for the best F1, breaking ties by closeness to the default."""

    def score_threshold(threshold: float) -> tuple[float, float]:
        predictions = probabilities >= threshold
        f1 = 2 * labels[predictions].sum() / max(predictions.sum() + labels.sum(), 1)
        return f1, -abs(threshold - DEFAULT_THRESHOLD)

    return max((step / 10 for step in range(1, 10)), key=score_threshold)

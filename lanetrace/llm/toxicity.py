"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    first,
    greatest,
    lit,
    md5,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from lanetrace.llm.arrays import (
    distinct,
    run_bounds,
    splitmix64,
    slice_batches,
    with_computed_columns,
)
from lanetrace.llm.boosting import N_FOLDS, BoostedClassifier, BoostingSettings
from lanetrace.llm.documents import text_or_empty
from lanetrace.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    Vocabulary,
    dense_features,
)
from lanetrace.session import ship_package, get_num_partitions
from lanetrace.workspace import Workspace

_FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
_MAX_VOTES = 3
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(N_FOLDS) for label in ("clean", "toxic")
]


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and a classifier that combines lexicon features with other text features."""

    lexicon: Lexicon
    classifier: BoostedClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` columns and ``score``, the probability that the text is toxic.

        Scoring uses only the text and needs no shuffle. All features are 0 for empty or null text.
        Rows are scored independently, including duplicates.
        """
        lexicon = self.lexicon
        features_df = with_computed_columns(
            docs,
            lambda batch: dense_features(
                batch["text"], lexicon, np.full(len(batch), N_FOLDS)
            ).T,
            _FEATURE_SCHEMA,
        )
        return self.classifier.with_probability(features_df, FEATURES, "score")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_terms: int = 500_000,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` joined by ``doc_id`` to ``labels`` with ``toxic`` 0 or 1.

    The model is fitted on a seeded sample of at most ``max_rows`` labelled documents, and only
    their features are collected to the driver. The lexicon contains every qualifying word and stem;
    ``ValueError`` is raised if there are more than ``max_terms``. Sampling ties are broken by the
    smaller id.

    Training features use out-of-fold lexicons to avoid target leakage, so they are as reliable as
    the features of unseen texts.

    Null labels and ids are ignored. Identical texts are deduplicated and treated as toxic if any
    copy is labelled toxic. With no labels, the model classifies nothing as toxic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = valid_labels.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
        max_rows
    )
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sample), "doc_id")
        .withColumn("digest", md5("text"))
        .groupBy("digest")
        .agg(first("text").alias("text"), F.max("toxic").alias("toxic"))
        .withColumn("fold", pmod(xxhash64("digest", lit(seed)), N_FOLDS))
    )
    with Workspace(spark) as workspace:
        examples = workspace.store(examples.repartition(get_num_partitions(spark)))
        lexicon = _learn_lexicon(examples, max_terms)
        features_df = with_computed_columns(
            examples,
            lambda batch: dense_features(
                batch["text"], lexicon, batch["fold"].to_numpy()
            ).T,
            _FEATURE_SCHEMA,
        )
        table = features_df.drop("text").orderBy("digest").limit(max_rows).toArrow()
    feature_matrix = np.stack([table[name].to_numpy() for name in FEATURES], axis=1)
    targets = table["toxic"].to_numpy()
    folds = table["fold"].to_numpy()
    return ToxicityModel(
        lexicon, BoostedClassifier.fit(feature_matrix, targets, folds, settings)
    )


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Build a lexicon of terms strongly associated with toxic documents.

    Within a document, a word counts once and a stem counts once per distinct word that has it,
    capped at ``_MAX_VOTES``. A term's strength is the Wilson lower bound (z = 2) of the fraction
    of its count that comes from toxic documents. A term qualifies if its strength is at least a
    third of the way from the overall toxic rate to 1.
    """
    base_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    counts = examples.mapInArrow(_count_terms, schema).groupBy("term")
    counts = counts.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    view_columns = []
    for view in range(N_FOLDS + 1):
        n_toxic, n_clean = (
            sum(col(f"{label}_{fold}") for fold in range(N_FOLDS) if fold != view)
            for label in ("toxic", "clean")
        )
        margin = 2 * sqrt(try_divide(n_toxic * n_clean, n_toxic + n_clean) + 1)
        lower_bound = (n_toxic + 2 - margin) / (n_toxic + n_clean + 4)
        strength = when(lower_bound >= (1 + 2 * base_rate) / 3, lower_bound).otherwise(
            0.0
        )
        view_columns.append(strength.alias(f"view_{view}"))
    scored = counts.select("term", *view_columns)
    best = greatest(*scored.columns[1:])
    table = (
        scored.where(best > 0)
        .orderBy(best.desc(), "term")
        .limit(max_terms + 1)
        .toArrow()
    )
    if len(table) > max_terms:
        raise ValueError(
            f"over {max_terms} terms qualify; raise max_terms or lower max_rows"
        )
    strengths = np.stack([column.to_numpy() for column in table.columns[1:]], axis=1)
    return Lexicon(table["term"].combine_chunks(), strengths)


def _count_terms(batches):
    """Yield partial term counts by fold and label for each batch slice."""
    for batch in slice_batches(batches):
        vocab = Vocabulary.of(batch["text"])
        forms = vocab.terms()
        terms = pa.concat_arrays(forms).dictionary_encode()
        codes = terms.indices.to_numpy().reshape(len(forms), -1).astype(np.int64)
        word_doc_keys = codes[0, vocab.spelling] * len(batch) + vocab.text
        unique, _ = distinct(splitmix64(word_doc_keys.view(np.uint64)))
        pairs = np.sort(
            (codes[:, vocab.spelling[unique]] * len(batch) + vocab.text[unique]).ravel()
        )
        bounds = run_bounds(pairs)
        term_idx, doc_idx = np.divmod(pairs[bounds[:-1]], len(batch))
        column_idx = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[doc_idx]
        counts = np.zeros((len(_COUNT_COLUMNS), len(terms.dictionary)), np.int64)
        np.add.at(
            counts, (column_idx, term_idx), np.minimum(np.diff(bounds), _MAX_VOTES)
        )
        yield pa.record_batch([terms.dictionary, *counts], ["term", *_COUNT_COLUMNS])

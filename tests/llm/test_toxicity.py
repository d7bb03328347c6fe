"""Tests for boosted trees, probability calibration, and the toxicity model built on them.

The insults are synthetic test data.
"""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from lanetrace.llm import queries
from lanetrace.llm.boosting import BoostedClassifier, isotonic_knots
from lanetrace.llm.toxicity import fit_toxicity
from lanetrace.llm.toxicity_features import FEATURES, Lexicon, dense_features
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    write_data_dir,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, read_records

LABEL_SCHEMA = "doc_id long, toxic int"


def test_isotonic_knots_pool_adjacent_violators():
    knots = isotonic_knots(np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 0, 1, 1]))
    assert knots == [(1, 0), (2, 1 / 3), (3, 1 / 3), (4, 1), (5, 1)]


def test_sql_probabilities_are_calibrated_on_held_out_rows(spark):
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (9000, 2))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > -0.4), 0.85, 0.1)
    labels = (rng.random(9000) < true_probs).astype(int)
    model = BoostedClassifier.fit(features[1000:], labels[1000:], np.arange(8000) % 4)
    test_df = make_dataframe(
        spark, zip(*features[:1000].T, true_probs), "a double, b double, truth double"
    )
    scored_pdf = model.with_probability(test_df, ["a", "b"], "p").toPandas()
    assert (scored_pdf.p - scored_pdf.truth).abs().mean() < 0.05
    margins = sum(
        tree.predict(scored_pdf[["a", "b"]].to_numpy()) for tree in model.trees
    )
    np.testing.assert_allclose(
        scored_pdf.p, np.interp(margins, *zip(*model.knots)), atol=0.0011
    )


def test_features_detect_obfuscation_pronouns_and_all_caps():
    lexicon = Lexicon(pa.array(["grob", "yak "]), np.array([[0.5, 0.0], [0.75, 0.0]]))
    texts = [
        "YOU utter 1d1ot!!",
        "Grobnik yak yaks yak",
        "s.t.u.p.i.d",
        "you",
        "yak",
        None,
    ]
    actual = dense_features(pa.array(texts), lexicon, np.array([0, 0, 0, 0, 1, 0]))
    actual = dict(zip(FEATURES, actual.T.tolist()))
    assert (
        actual["insult_density"] == actual["obfuscation_rate"] == [1 / 3, 0, 1, 0, 0, 0]
    )
    assert actual["second_person_proximity"] == [0.5, 0, 0, 0, 0, 0]
    assert actual["shouted_rate"] == [1 / 3, 0, 0, 0, 0, 0]
    assert actual["exclamation_rate"] == [2 / 3, 0, 0, 0, 0, 0]
    assert actual["lexicon_density"] == [0, 0.5, 0, 0, 0, 0]
    assert actual["lexicon_variety"] == [0, 1.25, 0, 0, 0, 0]


def test_report_detects_held_out_toxic_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = read_records(data_dir, "labels")
    actual = collect_by_id(
        queries.toxicity_scores(spark, data_dir), "held_out", "predicted", "score"
    )
    assert all(
        row[0] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in actual.items()
    )
    held_out_pairs = [
        (label["toxic"], actual[label["doc_id"]][1])
        for label in labels
        if actual[label["doc_id"]][0]
    ]
    assert (
        held_out_pairs.count((1, 1))
        >= 0.8 * sum(toxic for toxic, _ in held_out_pairs)
        > 0
    )
    assert held_out_pairs.count((0, 1)) <= 0.03 * len(held_out_pairs)

    flipped_labels = [
        (label["doc_id"], label["toxic"] ^ actual[label["doc_id"]][0])
        for label in labels
    ]
    docs = [
        {**doc, "lang": None, "source": None}
        for doc in read_records(data_dir, "documents")
    ]
    input_dir = write_data_dir(
        tmp_path,
        documents=(docs[::-1], DOCUMENT_SCHEMA),
        labels=(flipped_labels, LABEL_SCHEMA),
    )
    assert (
        collect_by_id(
            queries.toxicity_scores(spark, input_dir), "held_out", "predicted", "score"
        )
        == actual
    )


def test_stems_generalize_to_unseen_words_and_edge_case_rows_are_scored(spark):
    texts = [
        generate_text(i, 40) + f" grobnik{'xyzvw'[i % 5]}" * (i % 4 == 0)
        for i in range(200)
    ]
    labels = [(i, int(i % 4 == 0 and i < 200)) for i in range(300)] + [
        (None, 1),
        (1, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_documents(texts + EDGE_CASE_TEXTS) * 2)
    )
    model = fit_toxicity(
        docs_df, make_dataframe(spark, labels * 2, LABEL_SCHEMA), max_rows=180
    )
    with pytest.raises(ValueError, match="raise max_terms"):
        fit_toxicity(docs_df, make_dataframe(spark, labels, LABEL_SCHEMA), max_terms=2)

    toxic_row = (None, f"{generate_text(900, 40)} Grobnikest!")
    rows = [
        toxic_row,
        toxic_row,
        *enumerate([*EDGE_CASE_TEXTS, generate_text(901, 100_000)]),
    ]
    scored_rows = model.score(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert [row.score > 0.5 for row in scored_rows] == [
        row.doc_id is None for row in scored_rows
    ]
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert model.score(documents(spark, [])).count() == 0


def test_model_fitted_without_labels_scores_zero(spark):
    model = fit_toxicity(documents(spark, []), make_dataframe(spark, [], LABEL_SCHEMA))
    assert model.score(documents(spark, [(1, None)])).first().score == pytest.approx(
        0, abs=0.001
    )

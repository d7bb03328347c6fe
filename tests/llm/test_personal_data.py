"""Test PII detection: rules always match well-formed values, and the classifier finds others from context.

All names, addresses, numbers and keys here are synthetic test data.
"""

import random
import re
from dataclasses import replace

import pytest

from lanetrace.llm import queries
from lanetrace.llm.personal_data import fit_span_model
from lanetrace.llm.span_examples import generate_synthetic_examples
from tests.llm.brute_force import find_rule_based_pii_spans, sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_records, collect_sorted_tuples

REDACTIONS = {
    "😀 é jo.doe@mail.example.org, or 192.0.2.17.": "😀 é [EMAIL], or [IP].",
    "Pay 4111 1111 1111 1111 or dial +1 (202) 555-0143.": "Pay [CARD] or dial [PHONE].",
    "Please call 2025550143 today.": "Please call [PHONE] today.",
    "Your order 2025550143 has left.": "Your order 2025550143 has left.",
    "Jo was born on 1984-03-12 in town.": "Jo was born on [BIRTH_DATE] in town.",
    "It was published 1984-03-12 in town.": "It was published 1984-03-12 in town.",
    "Try jo [at] example [dot] org first.": "Try [EMAIL] first.",
    "The SSN 000-12-3456 is void.": "The SSN [NATIONAL_ID] is void.",
    "Set password=0a1b2c3d4e5f60718a now.": "Set password=[SECRET] now.",
    "Ask Dr. Zoë Quill-Marsh about it.": "Ask Dr. [NAME] about it.",
    "Hello, my name is Jo Doe and I sing.": "Hello, my name is [NAME] and I sing.",
    "Jo lives at 12 Mock Orange Street in town.": "Jo lives at [ADDRESS] in town.",
    "Brief an Beispielstraße 5 oder so.": "Brief an [ADDRESS] oder so.",
    "My number is 202 555 0143.": "My number is [PHONE].",
    "call 2025550143 or 2025550144": "call [PHONE] or [PHONE]",
    "The key result: excellent progress.": None,
    "The turkey weighs: several pounds.": None,
    "We recall 20240101 as a cold day.": None,
    "Reborn edition, 2021-05-03.": None,
    "Dear Customer, thank you.": None,
    "The product name is Sunbeam and it sells.": None,
    "Licensed under the Apache License, Version 2.0.": None,
}

# Templates held out of training for some PII kinds: (positive examples, hard negatives).
HELD_OUT_TEMPLATES = {
    "phone": (
        [
            "You can call me at ##########.",
            "Our number is ### ### ####.",
            "Cell: ##########",
        ],
        [
            "The miscellany sold ######### copies.",
            "Excellent: ########## views so far.",
        ],
    ),
    "birth_date": (
        ["Birthdate 19##-0#-1#", "She was born in Ulm, 1#/0#/19##."],
        ["The Osborne paper of 19##-0#-1#.", "It expires 2#.0#.20##."],
    ),
    "secret": (
        ["export DB_PASSWORD=x#k##q##z###w#p###", "apikey: ##a##f###c##e####b#"],
        ["The hockey season: postponed again.", "Their key insight: simplicity wins."],
    ),
    "national_id": (
        ["His SSN is ###-##-####.", "Passport no. #########"],
        ["About ######### stars.", "See invoice ###-##-####."],
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_report_includes_rule_based_spans_and_ignores_plain_prose(spark, data_dir):
    count_columns = [f"n_{kind}" for kind in ("email", "ip", "card", "phone")]
    actual = collect_by_id(
        queries.personal_data_spans(spark, data_dir),
        "spans",
        "base_sha256",
        *count_columns,
    )
    for doc in read_records(data_dir, "documents"):
        expected = find_rule_based_pii_spans(doc["text"])
        spans, digest, *span_counts = actual.pop(doc["doc_id"])
        assert digest == sha256(",".join(expected))
        assert span_counts == [
            sum(span.startswith(name[2:]) for span in expected)
            for name in count_columns
        ]
        assert [span for span in spans.split(",") if span in expected] == expected
        has_secret = any(marker in doc["text"] for marker in ("AKIA", "="))
        assert (spans != ",".join(expected)) == has_secret
    assert not actual


def test_rule_based_spans_match_reference_patterns(spark, model):
    rng = random.Random(0)
    parts = [
        *"@@..-+ (_é😀\n",
        "a",
        "b.c",
        "1.",
        "25.",
        "256",
        "007",
        "4111 1111 ",
        "+49 30 1234",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4 99999999999.1.1.1",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "1 " * 50_000,
        "a@" + "b." * 50_000,
        "+1" + "-" * 50_000,
        "a@b.co " * 3000,
    ]
    actual = collect_by_id(
        model.redact(documents(spark, make_documents(texts))), "spans"
    )
    for doc_id, text in enumerate(texts):
        spans = [
            f"{span.kind}:{span.start}:{span.end}"
            for span in actual[doc_id][0]
            if span.is_certain
        ]
        assert sorted(spans) == sorted(find_rule_based_pii_spans(text)), text


def test_redaction_depends_on_context(spark, model):
    expected = [(text, redacted or text) for text, redacted in REDACTIONS.items()]
    long_text = generate_text(1, 100_000)
    expected += [(None, ""), ("", ""), (f"{long_text} a@b.co", f"{long_text} [EMAIL]")]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text, _ in expected] * 2)
    )
    actual = collect_sorted_tuples(model.redact(docs_df), "text", "redacted")
    assert len(actual) == 2 * len(expected) and dict(actual) == dict(expected)

    high_threshold_df = (
        replace(model, thresholds={"phone": 1.1})
        .redact(docs_df)
        .where("text LIKE 'P%'")
    )
    assert set(collect_sorted_tuples(high_threshold_df, "redacted")) == {
        ("Pay [CARD] or dial [PHONE].",),
        ("Please call 2025550143 today.",),
    }


def test_preserves_text_between_spans_in_long_document(spark, model):
    gaps = [" " + "é😀\nx " * (i % 90) for i in range(10_000)]
    docs_df = documents(
        spark, [(1, "a@b.co".join(gaps)), (2, "+49 30 1234 567 1@b.co x")]
    )
    actual = collect_by_id(model.redact(docs_df), "redacted")
    assert actual[1] == ("[EMAIL]".join(gaps),)
    assert actual[2] == ("[PHONE][EMAIL] x",)


def test_classifies_unseen_examples_accurately(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1).selectExpr(
        "1 doc_id", "text", "spans truth"
    )
    outcomes = [
        (
            any(
                pred.start <= span.start and span.end <= pred.end
                for span in row.truth
                for pred in row.spans
            )
            if row.truth
            else all(pred.is_certain for pred in row.spans)
        )
        for row in model.redact(spark.createDataFrame(examples_df.toArrow())).collect()
    ]
    assert sum(outcomes) > 0.97 * len(outcomes)


def test_precision_recall_and_calibration_on_held_out_templates(spark, model):
    rng = random.Random(0)
    rows = [
        (label, re.sub("#", lambda _: rng.choice("123456789"), template), kind)
        for kind, template_groups in HELD_OUT_TEMPLATES.items()
        for label, templates in zip((1, 0), template_groups)
        for template in templates * 20
    ]
    predictions_df = model.redact(documents(spark, rows)).selectExpr(
        "lang AS kind",
        "doc_id AS label",
        "coalesce(array_max(filter(spans, it -> it.kind = lang).probability), 0) AS p",
    )
    for kind, group in predictions_df.toPandas().groupby("kind"):
        true_positives = group.label[group.p > 0].sum()
        assert (
            true_positives >= 0.9 * (group.p > 0).sum()
            and true_positives >= 0.9 * group.label.sum()
        ), kind
        assert ((group.p - group.label) ** 2).mean() < 0.1, kind


def test_handles_empty_tables(spark):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, 0))
    assert untrained_model.redact(documents(spark, [])).count() == 0
    redacted_df = untrained_model.redact(
        documents(spark, [(1, "call 2025550143, a@b.co")])
    )
    assert redacted_df.first().redacted == "call 2025550143, [EMAIL]"

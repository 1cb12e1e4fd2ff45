"""Tests for PII detection against reference regexes and labelled examples. All personal data here is synthetic."""

import random
import re

import numpy as np
import pytest

from barwarden.llm.personal_data import SpanClassifier, find_personal_data
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"0123456789" * 2,
    *"....  --+@()aé😀\n",
    "255",
    "256",
    "x@y.z",
    "4111 1111 1111 1111",
    "+1 (555) ",
    "1.2.3",
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])) % 10
        == 0
    )


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    matches = (
        (kind, match)
        for kind, (regex, _) in BASE.items()
        for match in re.finditer(regex, text or "")
    )
    return sorted(
        (*match.span(), kind) for kind, match in matches if BASE[kind][1](match[0])
    )


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=80)) for _ in range(1500)]
    texts += [str(rng.randrange(10**15, 10**19)) for _ in range(300)]
    texts += [
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "a@b.c_d@e.f",
        generate_text(1, 50_000) + " last@example.com",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    actual = find_personal_data(make_documents_df(spark, rows)).collect()
    actual = [
        (doc_id, [span[:3] for span in spans if span.is_base])
        for doc_id, spans in actual
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, base_spans(text)) for doc_id, text in rows
    )


PII_EXAMPLES = {
    "Please Contact Maria Schmidt today.": [("name", "Maria Schmidt")],
    "Signed by Priya Raman": [("name", "Priya Raman")],
    "Call (415) 555-0134 or +1 (415) 555-0199.": [
        ("telephone", "(415) 555-0134"),
        ("phone", "+1 (415) 555-0199"),
    ],
    "Telefon: 030 1234567": [("local_phone", "030 1234567")],
    "The client 2001:db8::8a2e:370:7334 left at 12:30:45.": [
        ("ipv6", "2001:db8::8a2e:370:7334")
    ],
    "Their SSN: 219-09-9999.": [("ssn", "219-09-9999")],
    "Pay to DE89 3704 0044 0532 0130 00 now.": [
        ("iban", "DE89 3704 0044 0532 0130 00")
    ],
    "Born on 12 March 1985.": [("birthdate", "12 March 1985")],
    "Sam lives at 12 Maple Street.": [("address", "12 Maple Street")],
    "Zur Hauptstraße 12 bitte.": [("street", "Hauptstraße 12")],
    "Write to kim [at] example [dot] org.": [("mailbox", "kim [at] example [dot] org")],
    "My card 3782 822463 10005 expired.": [("likely_card", "3782 822463 10005")],
    "Order 415-555-0134 of the General Public License shipped on 2024-03-11.": [],
    "Der Der Der Der, serial 4111 1111 1111 1112, item 0123456789.": [],
}


@pytest.mark.parametrize(("n_copies", "n_lookalikes"), [(1, 20), (30, 3000)])
def test_labeler_agreement_adds_spans_without_false_positives(
    spark, n_copies, n_lookalikes
):
    texts = [*PII_EXAMPLES] * n_copies + [
        generate_text(seed, 60).title() for seed in range(n_lookalikes)
    ]
    actual = find_personal_data(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect()
    actual = {
        texts[n]: [(span.kind, texts[n][span.start : span.end]) for span in spans]
        for n, spans in actual
    }
    assert {
        text: spans for text, spans in actual.items() if spans or text in PII_EXAMPLES
    } == PII_EXAMPLES


def test_learns_reliabilities_and_feature_weights_without_labels():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.9])
    features = rng.integers(0, 2, (20_000, 1))
    true_labels = np.where(rng.random(20_000) < 0.15 + 0.5 * features[:, 0], 1, -1)
    votes = true_labels[:, None] * np.where(
        rng.random((20_000, 4)) < reliabilities, 1, -1
    )
    model = SpanClassifier.fit(
        features, votes * (rng.random(votes.shape) < 0.7), np.ones(20_000)
    )
    assert np.allclose(model.reliabilities, reliabilities, atol=0.02)
    assert np.allclose(model.weights, [-1.73, 2.35], atol=0.15)


def test_training_discounts_random_labeler_and_changes_predictions():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 2, (20_000, 1))
    true_labels = np.where(rng.random(20_000) < 0.02 + 0.7 * features[:, 0], 1, -1)
    votes = true_labels[:, None] * np.where(
        rng.random((20_000, 4)) < [0.9, 0.9, 0.9, 0.5], 1, -1
    )
    votes *= rng.random(votes.shape) < 0.7
    untrained, trained = (
        SpanClassifier.fit(features, votes, np.full(20_000, count)) for count in (0, 1)
    )
    assert trained.reliabilities[3] == pytest.approx(0.5, abs=0.03)
    agreeing_votes = [1, 0, 0, 1]
    conflicting_votes = [1, 0, 0, -1]
    span_inputs = np.array([[0], [1]]), np.array([agreeing_votes, conflicting_votes])
    assert (untrained.probabilities(*span_inputs) > 0.5).tolist() == [True, False]
    assert (trained.probabilities(*span_inputs) > 0.5).tolist() == [False, True]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []

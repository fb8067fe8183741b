"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketgauge.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
)
from marketgauge.llm.personal_labelers import (
    LABELERS,
    Gazetteers,
    find_candidate_spans,
    find_exact_spans,
)
from marketgauge.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.brute_force import find_exact_pii_spans
from tests.llm.builders import EDGE_CASE_TEXTS, documents, generate_text

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@.-+ ()_aé٣\n",
    "1",
    "25",
    "255",
    "256",
    "007",
    "1.2.3.4",
    "x@y.z",
    "+1 555 0100",
    CARD_NUMBER,
]


def generate_mention(rng: random.Random) -> tuple[str, str, bool]:
    """Return a random (preceding context, span, is_pii) tuple."""
    digits = "".join(rng.choices("0123456789", k=10))
    hex_token = "".join(
        rng.choice("abcdef") + rng.choice("0123456789") for _ in range(12)
    )
    name = f"{rng.choice(['Maria', 'John', 'Wei'])} {rng.choice(['Smith', 'Rossi', 'Quillon'])}"
    return rng.choice(
        [
            ("attended by", name, True),
            ("signed", name, True),
            ("call", f"({digits[:3]}) 555-{digits[6:]}", True),
            ("my ssn is", f"{digits[:3]}-{digits[3:5]}-{digits[6:]}", True),
            ("lives at", f"{rng.randint(1, 999)} Alder Street", True),
            ("password =", hex_token, True),
            ("commit", hex_token, False),
            ("order", digits, False),
            ("about", f"3.{digits}", False),
            ("licensed under", "General Public License", False),
            (
                "near",
                f"{rng.choice(['Copper', 'Misty'])} {rng.choice(['Canyon', 'Ridge'])}",
                False,
            ),
        ]
    )


def generate_labeled_texts(n_texts: int, seed: int) -> list[tuple[str, str, bool]]:
    rng = random.Random(seed)
    mentions = [generate_mention(rng) for _ in range(n_texts)]
    return [
        (
            f"{generate_text(8, rng.random())} {cue} {span} {generate_text(8, span)}",
            span,
            is_pii,
        )
        for cue, span, is_pii in mentions
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = dict(
        enumerate(text for text, _, _ in generate_labeled_texts(1_500, seed=8))
    )
    return fit_span_classifier(documents(spark, texts), max_training_spans=1_000)


@settings(derandomize=True, database=None, deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_exact_spans_match_reference_patterns(text):
    assert find_exact_spans(text) == find_exact_pii_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "Ab ", "+1"])
def test_scans_long_repetitive_text_in_linear_time(unit):
    text = unit * 100_000 + "\nx@y.z"
    assert find_exact_spans(text) == [("email", len(text) - 5, len(text))]
    assert len(list(find_candidate_spans(text, []))) < len(text)


def test_estimates_reliabilities_from_labeler_agreement_alone():
    rng = np.random.default_rng(9)
    reliabilities = np.array([0.95, 0.8, 0.6, 0.9])
    true_labels = rng.choice([-1, 1], (30_000, 1))
    votes = np.where(
        rng.random((30_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((30_000, 4)) < 0.6)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_classifier_is_accurate_on_held_out_texts(classifier):
    held_out = generate_labeled_texts(400, seed=10)
    predictions = [
        [text[start:end] for _, start, end in classifier.spans(text)]
        for text, _, _ in held_out
    ]
    assert (
        np.mean(
            [
                spans == [span] * is_pii
                for spans, (_, span, is_pii) in zip(predictions, held_out)
            ]
        )
        > 0.97
    )


def test_classifier_learns_context_not_covered_by_labelers(classifier):
    text = "attended by Zorvan Quillon"
    assert [
        any(labeler(span, Gazetteers()) for labeler in LABELERS)
        for span in find_candidate_spans(text, [])
    ] == [False]
    assert classifier.spans(text) == [("name", 12, len(text))]


def test_scans_full_text_of_every_row_and_returns_no_spans_for_clean_rows(spark):
    pii_text = f"🙂 {generate_text(30_000, 0)} a.b@example.com, 10.0.0.256 10.0.0.1, {CARD_NUMBER}, +1 (202) 555-0100"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, pii_text), (0, "x@y.z"), (0, "x@y.z")]
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in find_personal_data(documents(spark, rows)).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, find_exact_pii_spans(text)) for doc_id, text in rows]
    )


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_text(
    spark, classifier
):
    texts = {
        1: "é 10.0.0.1@example.com or call (202) 555-0100 now",
        2: "signed Maria Rossi",
        3: None,
        4: "version 2.0",
    }
    docs_df = documents(spark, texts)
    redacted_df = redact_personal_data(docs_df, classifier)
    expected = {**texts, 1: "é [EMAIL] or call [NUMBER] now", 2: "signed [NAME]"}
    assert_same_rows(redacted_df, documents(spark, expected))


def test_pii_types_missing_from_corpus_fall_back_to_labeler_votes(spark, larger_dir):
    classifier = fit_span_classifier(read_table(spark, larger_dir, "documents"))
    digest = "3f2a9c1d" * 5
    expected = {
        "my ssn is 123-45-6789": ["123-45-6789"],
        "call (202) 555-0100": ["(202) 555-0100"],
        "Dear John Smith, welcome": ["John Smith"],
        f'token = "{digest}"': [digest],
        f"commit {digest}": [],
    }
    assert {
        text: [text[start:end] for _, start, end in classifier.spans(text)]
        for text in expected
    } == expected


def test_extended_gazetteers_contribute_votes(spark):
    text = "met Achieng Odhiambo, simu 0712345678"
    empty_df = documents(spark, {})
    gazetteers = Gazetteers().extended({"number": ["Simu"]}, given_names=["Achieng"])
    assert fit_span_classifier(empty_df).spans(text) == []
    assert fit_span_classifier(empty_df, gazetteers=gazetteers).spans(text) == [
        ("number", 27, 37),
        ("name", 4, 20),
    ]


def generate_unlisted_mention(
    rng: random.Random, listed_fraction: float
) -> tuple[str, str | None, str]:
    """Return (text, PII type or None, span). Labelers know none of the cues and only `listed_fraction` of PII values."""
    is_listed = rng.random() < listed_fraction
    digits = "".join(rng.choices("0123456789", k=9))
    words = [
        "".join(rng.choices(["zor", "van", "quil", "eth", "umi", "kra"], k=3)).title()
        for _ in range(2)
    ]
    secret = "".join(
        rng.choice("ghkmxz" if is_listed else "abcdef") + digit for digit in digits
    )
    pii_type, cue, span = rng.choice(
        [
            (
                "name",
                "interviewed vendor",
                f"{rng.choice(['Maria', 'Wei']) if is_listed else words[0]} {words[1]}",
            ),
            (
                "number",
                "taxpayer no",
                f"{digits[:3]}-{digits[3:5]}-{digits[5:]}" if is_listed else digits,
            ),
            ("secret", "login credential", secret),
            (None, "flooding near", " ".join(words)),
            (None, "harvested sacks", digits),
            (None, "file fingerprint", rng.randbytes(9).hex()),
        ]
    )
    return (
        f"{generate_text(6, rng.random())} {cue} {span} {generate_text(6, span)}",
        pii_type,
        span,
    )


def test_precision_and_recall_per_pii_type_on_unlisted_values_and_cues(spark):
    rng = random.Random(11)
    classifier = fit_span_classifier(
        documents(
            spark,
            {
                doc_id: generate_unlisted_mention(rng, 0.75)[0]
                for doc_id in range(2_000)
            },
        )
    )
    support = Counter()
    predicted_counts = Counter()
    true_positives = Counter()
    for text, pii_type, span in (generate_unlisted_mention(rng, 0) for _ in range(600)):
        spans = [
            (predicted_type, text[start:end])
            for predicted_type, start, end in classifier.spans(text)
        ]
        support[pii_type] += 1
        predicted_counts.update(predicted_type for predicted_type, _ in spans)
        true_positives[pii_type] += (pii_type, span) in spans
    metrics = {
        pii_type: (
            true_positives[pii_type] / max(predicted_counts[pii_type], 1),
            true_positives[pii_type] / support[pii_type],
        )
        for pii_type in support
        if pii_type
    }
    assert all(
        precision > 0.95 and recall > 0.8 for precision, recall in metrics.values()
    ), metrics

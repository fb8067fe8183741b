"""Tests for the toxicity threshold report and model persistence. All texts, insults and scores are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marketgauge.llm.span_tagger import SpanTagger, SpanTokenizer
from marketgauge.llm.toxicity import ToxicityModel
from marketgauge.llm.toxicity_release import (
    load_toxicity_model,
    save_toxicity_model,
    threshold_report,
)
from marketgauge.runtime.workspace import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.builders import with_clashing_columns


def test_report_deduplicates_labeled_documents_and_uses_inclusive_thresholds(spark):
    toxic_scores = [0.29, 0.57, 1.0]
    clean_scores = [0.0, 0.289, 0.57, 0.57]
    scores = [
        *enumerate(toxic_scores + clean_scores),
        (0, 0.29),
        (1, 0.1),
        (None, 0.9),
        (7, None),
        (8, 0.9),
        (9, 0.9),
    ]
    labels = [
        *enumerate([1] * 3 + [0] * 4),
        (0, 0),
        (3, 0),
        (None, 1),
        (7, 1),
        (8, None),
        (10, 1),
    ]
    scores = with_clashing_columns(
        create_small_dataframe(spark, scores, "doc_id long, score double")
    )
    labels = with_clashing_columns(
        create_small_dataframe(spark, labels, "doc_id long, toxic int")
    )

    def build_expected_row(threshold: float) -> tuple:
        tp, fp = (
            sum(score >= threshold for score in class_scores)
            for class_scores in (toxic_scores, clean_scores)
        )
        return (
            threshold,
            tp + fp,
            tp / (tp + fp),
            tp / len(toxic_scores),
            fp / len(clean_scores),
        )

    assert_same_rows(
        threshold_report(scores, labels),
        [build_expected_row(step / 100) for step in range(101)],
    )
    assert threshold_report(scores, labels.limit(0)).collect() == []


def test_model_round_trips_exactly_with_and_without_features(folder):
    tokens = SpanTokenizer().read(pa.array(["you blorp", "a blorp", "good day"] * 9))
    for token_labels in (
        tokens.ends - tokens.starts == len("blorp"),
        np.zeros(len(tokens.words), bool),
    ):
        model = ToxicityModel(
            SpanTagger.fit(tokens, token_labels), (-2.0, 1 / 3, 0.0, 4.0)
        )
        save_toxicity_model(model, folder)
        loaded = load_toxicity_model(folder)
        assert loaded.curve == model.curve
        assert np.array_equal(
            loaded.tagger.marginals(tokens), model.tagger.marginals(tokens)
        )
        assert np.array_equal(loaded.tagger.marginals(tokens) > 0.5, token_labels)

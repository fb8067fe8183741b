"""Score documents for toxicity and locate the toxic spans.

A conditional random field (see ``span_tagger``) is trained on labelled tokens. Its forward-backward marginals give
the toxic spans of a text, and their sum is the expected number of toxic tokens. A logistic regression on that number,
the text length and the maximum marginal estimates the probability that the document is labelled toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.arrays import to_list_array
from marketgauge.llm.corpus import text_or_empty
from marketgauge.llm.optimise import minimise, sigmoid
from marketgauge.llm.span_tagger import SpanTagger, SpanTokenizer
from marketgauge.llm.toxic_cues import (
    find_cue_spans,
    find_toxic_cues,
    build_weighted_examples,
)
from marketgauge.runtime.batches import Batches
from marketgauge.runtime.workspace import scratch_tables, create_small_dataframe

TAGGED_SCHEMA = """doc_id long, n_tokens long, expected_toxic double, peak double,
    spans array<struct<start: long, end: long, probability: double>>"""
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_CHARS = 4_000_000
# With no training examples, the prior intercept (the first coefficient) gives every text a score of about 0.1.
PRIOR_CURVE = (-2.0, 0.0, 0.0, 0.0)
CURVE_VARIANCE = 25.0
# The calibration curve is fitted on aggregated example counts, with features rounded to this many steps per unit.
FEATURE_QUANTIZATION_STEPS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A token ``tagger`` and the coefficients of the calibration ``curve`` that produces the document score."""

    tagger: SpanTagger
    curve: tuple[float, ...]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_chars: int = MAX_TRAINING_CHARS,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1. Other label values are ignored.

    Token labels come from annotated ``spans`` (``doc_id``, ``start``, ``end``) if given, otherwise from the document
    labels (see ``toxic_cues``). Cues and calibration use all labelled documents. The tagger is trained on a hash-based
    sample of whole texts, limited to ``max_training_rows`` rows and ``max_training_chars`` characters.

    Null texts are treated as empty, and null and duplicate ids are handled as in ``deduplicate_by_key``. If a document
    has conflicting labels, toxic takes precedence. Other columns are ignored. With no examples, the model flags nothing.
    """
    with scratch_tables(docs.sparkSession) as save:
        examples = build_weighted_examples(docs, labels, save)
        sample = save(_balanced_sample(examples, max_training_rows, max_training_chars))
        spans = (
            find_cue_spans(sample, save(find_toxic_cues(examples, save)), save)
            if spans is None
            else spans
        )
        tagger = _fit_tagger(sample, spans)
        return ToxicityModel(tagger, _fit_calibration_curve(examples, tagger))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``spans`` for each row, based only on its text.

    A span is a run of tokens with a toxic probability of at least 0.5. It has a ``start`` and exclusive ``end`` in
    code points, and the maximum ``probability`` among its tokens.

    A null or empty text has no spans and gets the baseline score. Long texts are tagged in full.
    Rows are scored independently, without a shuffle, so duplicate rows and null ids are preserved. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.curve, _calibration_features(), strict=True)
    )
    tagged = texts.mapInArrow(partial(_tag_batches, model.tagger), TAGGED_SCHEMA)
    return tagged.select(
        "doc_id", F.round(1 / (1 + F.exp(-log_odds)), 9).alias("score"), "spans"
    )


def _calibration_features() -> list[Column]:
    return [F.lit(1.0), F.log1p("expected_toxic"), F.log1p("n_tokens"), F.col("peak")]


def _balanced_sample(examples: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """Sample texts in proportion to weight, giving each label half of both budgets and skipping texts that do not fit."""
    priority = (F.col("text_hash") / 2.0**64 + 0.5) / F.col("weight")
    sampled_ids = []
    for label in (0, 1):
        remaining_chars = max_chars // 2
        candidates = examples.filter(F.col("toxic") == label).orderBy(
            priority, "doc_id"
        )
        for doc_id, n_chars in candidates.select("doc_id", "n_chars").take(
            max_rows // 2
        ):
            if n_chars <= remaining_chars:
                remaining_chars -= n_chars
                sampled_ids.append((doc_id,))
    ids_df = F.broadcast(
        create_small_dataframe(examples.sparkSession, sampled_ids, "doc_id long")
    )
    return examples.join(ids_df, "doc_id", "semi").select("doc_id", "text", "toxic")


def _fit_tagger(sample: DataFrame, spans: DataFrame) -> SpanTagger:
    spans = spans.selectExpr("doc_id", "bigint(start) AS start", "bigint(end) AS end")
    valid_spans = sample.join(spans, "doc_id").filter(
        "0 <= start AND start < end AND start < length(text)"
    )
    valid_spans = (
        valid_spans.groupBy("doc_id", "start")
        .agg(F.max(F.least("end", F.length("text"))).alias("end"))
        .toArrow()
    )
    texts = sample.toArrow().sort_by([("text", "ascending"), ("toxic", "ascending")])
    tokens = SpanTokenizer().read(texts["text"].combine_chunks())

    row_by_doc_id = {
        doc_id: row for row, doc_id in enumerate(texts["doc_id"].to_pylist())
    }
    row_keys = (
        np.fromiter(map(row_by_doc_id.get, valid_spans["doc_id"].to_pylist()), np.int64)
        << 32
    )
    start_tokens = np.searchsorted(
        tokens.rows << 32 | tokens.ends,
        row_keys | valid_spans["start"].to_numpy(),
        "right",
    )
    end_tokens = np.searchsorted(
        tokens.rows << 32 | tokens.starts, row_keys | valid_spans["end"].to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(indices, minlength=len(tokens.words) + 1)
        for indices in (start_tokens, end_tokens)
    )
    return SpanTagger.fit(tokens, np.cumsum(start_counts - end_counts)[:-1] > 0)


def _fit_calibration_curve(
    examples: DataFrame, tagger: SpanTagger
) -> tuple[float, ...]:
    """Fit a logistic regression on all examples. Log scaling and rounding keep the features low-cardinality."""
    labelled = examples.select("doc_id", "text", "toxic", "weight")
    tagged = labelled.mapInArrow(
        partial(_tag_batches, tagger), f"{TAGGED_SCHEMA}, toxic int, weight double"
    )
    rounded_features = F.array(
        *[
            F.round(feature * FEATURE_QUANTIZATION_STEPS) / FEATURE_QUANTIZATION_STEPS
            for feature in _calibration_features()
        ]
    )
    aggregated_rows = sorted(
        tagged.groupBy(rounded_features, "toxic").agg(F.sum("weight")).collect()
    )
    if not aggregated_rows:
        return PRIOR_CURVE
    features, labels, weights = map(np.array, zip(*aggregated_rows))

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        deviation = coefficients - PRIOR_CURVE
        loss = weights @ (
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + deviation @ deviation / (2 * CURVE_VARIANCE)
        return (
            loss,
            (weights * (sigmoid(log_odds) - labels)) @ features
            + deviation / CURVE_VARIANCE,
        )

    return tuple(minimise(objective, np.array(PRIOR_CURVE), tolerance=1e-10).tolist())


def _tag_batches(tagger: SpanTagger, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the ``TAGGED_SCHEMA`` columns, followed by any input columns after ``doc_id`` and ``text``."""
    for batch, tokens in SpanTokenizer().read_all(batches):
        marginals = tagger.marginals(tokens)
        rows = tokens.rows
        max_marginals = np.zeros(len(batch))
        np.maximum.at(max_marginals, rows, marginals)

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        span_offsets = np.flatnonzero(
            np.diff(toxic_indices + rows[toxic_indices], prepend=-2) > 1
        )
        first_tokens = toxic_indices[span_offsets]
        last_tokens = toxic_indices[np.roll(span_offsets - 1, -1)]
        spans = [
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
            np.maximum.reduceat(marginals[toxic_indices], span_offsets),
        ]
        spans = pa.StructArray.from_arrays(spans, ["start", "end", "probability"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "expected_toxic": np.bincount(rows, marginals, len(batch)).astype(
                    float
                ),
                "peak": max_marginals,
                "spans": to_list_array(
                    spans, np.searchsorted(first_tokens, tokens.offsets)
                ),
                **{name: batch[name] for name in batch.schema.names[2:]},
            }
        )

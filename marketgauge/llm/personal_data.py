"""Detect and redact personal data (PII) using weak supervision, with no labelled examples.

Regex, gazetteer and context labelers vote on candidate spans (see ``personal_labelers``). Expectation-
maximisation estimates each labeler's reliability from their agreement across the corpus (Dawid and Skene, 1979).
The resulting probabilistic labels train a logistic span classifier, which also uses word and shape features that no
labeler covers (Ratner et al., 2016). Each vote's weight is initialised to its labeler's log-odds and regularised
towards them, so span kinds absent from the corpus are still classified by their votes. The classifier's spans are
added to the exact-format matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from marketgauge.llm.arrays import split_batches
from marketgauge.llm.corpus import text_or_empty, replace_text
from marketgauge.llm.optimise import minimise, sigmoid
from marketgauge.llm.personal_labelers import (
    PREFILTER_PATTERN,
    LABELERS,
    Candidate,
    Gazetteers,
    find_candidate_spans,
    find_exact_spans,
)
from marketgauge.runtime.batches import Batches
from marketgauge.runtime.workspace import scratch_tables, create_small_dataframe

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
VOTE_COLUMNS = ("votes", "features", "hidden")
VOTE_SCHEMA = ", ".join(f"{name} array<long>" for name in VOTE_COLUMNS)
N_FEATURES = 1 << 16
MAX_TRAINING_SPANS = 50_000
MAX_BATCH_BYTES = 8 << 20
# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
# Probability that a candidate with no votes is personal data. This is a guess, so it is down-weighted in training.
UNVOTED_CHANCE, UNVOTED_WEIGHT = 0.05, 0.25
# Minimum probability for reporting a candidate. Set above 0.5 so that tied votes are not enough.
DECISION_THRESHOLD = 0.6
# Gaussian prior variances for the weights of text features (words and shapes) and vote features.
TEXT_VARIANCE, VOTE_VARIANCE = 1.0, 0.25
# The feature vector starts with a no-vote indicator, followed by each labeler's positive and negative vote.
NO_VOTE = 0
N_VOTE_FEATURES = 1 + 2 * len(LABELERS)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted model: labeler ``reliabilities`` by name, and the hashed-feature ``weights`` trained from them."""

    reliabilities: dict[str, float]
    weights: np.ndarray
    gazetteers: Gazetteers

    def spans(self, text: str) -> list[Span]:
        """Return exact-format matches followed by accepted candidates, each ordered by kind and then start."""
        spans = find_exact_spans(text)
        for span in list(find_candidate_spans(text, spans)):
            if (
                sigmoid(
                    self.weights[
                        _features(span, _apply_labelers(span, self.gazetteers))
                    ].sum()
                )
                >= DECISION_THRESHOLD
            ):
                spans.append((span.kind, span.start, span.end))
        return spans


def fit_span_classifier(
    docs: DataFrame,
    max_training_spans: int = MAX_TRAINING_SPANS,
    gazetteers: Gazetteers = Gazetteers(),
) -> SpanClassifier:
    """Fit a span classifier on unlabelled documents.

    Reliabilities are estimated from the counts of all vote patterns, of which there are at most
    ``3 ** len(LABELERS)``. The classifier is trained on at most ``max_training_spans`` distinct candidates, sampled
    by hash. The sample is stratified with an equal quota per vote pattern, so that rare kinds are represented.
    """
    with scratch_tables(docs.sparkSession) as save:
        candidates = docs.select(text_or_empty().alias("text")).mapInArrow(
            partial(_vote_on_candidates, gazetteers), VOTE_SCHEMA
        )
        candidates = save(candidates.groupBy(*candidates.columns).count())
        patterns = candidates.groupBy("votes").agg(
            F.sum("count").alias("n"), F.count("*").alias("n_distinct")
        )
        patterns = sorted(patterns.collect())
        pattern_counts = F.broadcast(
            create_small_dataframe(
                docs.sparkSession,
                patterns,
                "votes array<long>, n long, n_distinct long",
            )
        )
        hash_bucket = F.pmod(F.xxhash64("features"), "n_distinct")
        sampled_df = candidates.join(pattern_counts, "votes").where(
            hash_bucket * len(patterns) < max_training_spans
        )
        sample = (
            sampled_df.orderBy(hash_bucket, "features")
            .limit(max_training_spans)
            .toArrow()
        )

    votes = np.array([row.votes for row in patterns]).reshape(-1, len(LABELERS))
    reliabilities = estimate_reliabilities(votes, np.array([row.n for row in patterns]))
    reliabilities_by_name = {
        labeler.__name__: float(value)
        for labeler, value in zip(LABELERS, reliabilities)
    }
    return SpanClassifier(
        reliabilities_by_name,
        _train_logistic_regression(sample, reliabilities),
        gazetteers,
    )


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that a span is personal data for each row of votes, assuming independent labelers."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation.

    Single-vote patterns are ignored because they are uninformative and would only slow convergence. Estimates are
    clipped so that no labeler is rated worse than chance.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    max_delta = 1.0
    while max_delta > 1e-6:
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        estimates = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        estimates = estimates.clip(0.5, 0.99)
        reliabilities, max_delta = estimates, np.abs(estimates - reliabilities).max()
    return reliabilities


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and personal data ``spans``: kind, start and exclusive end, in code points.

    The kinds email, ip, card and phone are matched by exact format. The kinds contact, address, number, secret and
    name follow and come from the classifier, which is fitted on ``docs`` if not provided.

    Null or empty text has no spans, and long texts are searched in full. Rows are processed independently, so
    duplicate rows and null ids are preserved. Other columns are ignored; empty input returns no rows.
    """
    spans = detect_personal_spans(
        text_or_empty(), classifier or fit_span_classifier(docs)
    )
    return docs.select("doc_id", spans.alias("spans"))


def detect_personal_spans(text: Column, classifier: SpanClassifier) -> Column:
    @F.arrow_udf(from_arrow_type(SPANS_TYPE))
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: classifier.spans(text) for row, text in _prefilter_texts(texts)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], SPANS_TYPE
        )

    return detect_spans_udf(text)


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with its kind, e.g. ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and labelled with the kind of the first. Null texts stay null.
    """
    classifier = classifier or fit_span_classifier(docs)

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _redact(text, classifier.spans(text))
            for row, text in _prefilter_texts(texts)
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    return replace_text(docs, F.coalesce(redact_udf(text_or_empty()), "text"))


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        yield row, texts[row].as_py()


def _apply_labelers(span: Candidate, gazetteers: Gazetteers) -> list[int]:
    return [labeler(span, gazetteers) for labeler in LABELERS]


def _features(span: Candidate, votes: list[int]) -> list[int]:
    """Return the indices of the span's vote features and hashed text features.

    Context features have two sets of weights: one adjusts the votes, and the other applies when all labelers abstain.
    The span's own shape and words are used only when it has votes, since a span without votes is precisely one whose
    shape and words no labeler recognises.
    """
    feature_names = [
        "any",
        *(f"before {word}" for word in span.before),
        *(f"after {word}" for word in span.after[:1]),
    ]
    if any(votes):
        shape = span.value
        for pattern, replacement in (
            (r"\p{Ll}+", "a"),
            (r"\p{Lu}+", "A"),
            ("[0-9]", "9"),
        ):
            shape = regex.sub(pattern, replacement, shape)
        feature_names += [
            f"shape {shape}",
            *(f"inside {word}" for word in span.words[:3]),
        ]
    hashes = (
        xxh3_64_intdigest(f"{span.kind} {name}".encode(), any(votes))
        for name in feature_names
    )
    vote_features = [
        1 + 2 * i + (vote < 0) for i, vote in enumerate(votes) if vote
    ] or [NO_VOTE]
    return vote_features + sorted(
        {
            N_VOTE_FEATURES + feature_hash % (N_FEATURES - N_VOTE_FEATURES)
            for feature_hash in hashes
        }
    )


def _vote_on_candidates(
    gazetteers: Gazetteers, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
        spans = [
            span
            for _, text in _prefilter_texts(batch["text"])
            for span in find_candidate_spans(text, find_exact_spans(text))
        ]
        if spans:
            votes = [_apply_labelers(span, gazetteers) for span in spans]
            masked_features = [
                _features(span, []) if any(span_votes) else []
                for span, span_votes in zip(spans, votes)
            ]
            columns = [votes, list(map(_features, spans, votes)), masked_features]
            yield pa.record_batch(
                [pa.array(column, pa.list_(pa.int64())) for column in columns],
                VOTE_COLUMNS,
            )


def _train_logistic_regression(
    sample: pa.Table, reliabilities: np.ndarray
) -> np.ndarray:
    """Train a logistic regression using the posteriors from the labelers' votes as soft labels.

    Each candidate with votes is included again with its votes masked (``hidden``), to learn the context weights.
    """
    votes = (
        sample["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )
    labels = np.tile(
        np.where(
            votes.any(axis=1), compute_posteriors(votes, reliabilities), UNVOTED_CHANCE
        ),
        2,
    )
    sample_weights = np.tile(np.where(votes.any(axis=1), 1.0, UNVOTED_WEIGHT), 2)
    features = pa.concat_arrays(
        [sample[name].combine_chunks() for name in ("features", "hidden")]
    )
    columns = features.flatten().to_numpy()
    rows = features.value_parent_indices().to_numpy()

    vote_probs = np.append(
        UNVOTED_CHANCE, np.column_stack([reliabilities, 1 - reliabilities])
    )
    prior = np.zeros(N_FEATURES)
    variances = np.full(N_FEATURES, TEXT_VARIANCE)
    prior[:N_VOTE_FEATURES], variances[:N_VOTE_FEATURES] = (
        np.log(vote_probs / (1 - vote_probs)),
        VOTE_VARIANCE,
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.bincount(rows, weights[columns], len(labels))
        penalty_grad = (weights - prior) / variances
        loss = (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty_grad @ (weights - prior) / 2
        )
        return (
            loss,
            np.bincount(
                columns,
                (sample_weights * (sigmoid(log_odds) - labels))[rows],
                N_FEATURES,
            )
            + penalty_grad,
        )

    return minimise(objective, prior)

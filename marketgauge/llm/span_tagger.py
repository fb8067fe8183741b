"""A linear-chain conditional random field (CRF) that tags tokens as inside or outside a span (Lafferty et al., 2001).

The score of a tag sequence is the sum of the tagged tokens' feature weights, plus a ``coupling`` weight for each
adjacent pair of tagged tokens. With two tags, this is as expressive as a full transition matrix. The texts in a
batch are concatenated into a single chain with zero coupling across text boundaries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from marketgauge.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    flat_values,
    mix,
    lengths_to_offsets,
    split_batches,
)
from marketgauge.llm.optimise import minimise
from marketgauge.runtime.batches import Batches

TOKEN_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
MAX_BATCH_BYTES = 1 << 20
# Word feature types. The last two are context features, applied to the next and the previous token respectively.
WORD, STEM, PREFIX, SUFFIX, AS_PREVIOUS, AS_NEXT = range(6)
STEM_LETTERS, AFFIX_LETTERS = 5, 3
# Log-odds are clipped to this magnitude to keep products of odds well clear of overflow.
MAX_LOG_ODDS = 40.0
# Variance of the Gaussian prior on weights, and prior mean of the bias (negative because most tokens are untagged).
PRIOR_VARIANCE, PRIOR_BIAS = 10.0, -6.0


class TokenBatch(NamedTuple):
    """The alphanumeric tokens of a batch of texts, stored as flat arrays.

    ``offsets`` delimit each text's tokens, and ``starts`` and ``ends`` are code point positions within the text.
    ``words`` are row indices into ``features``, which holds the 64-bit feature keys of each distinct lowercased word.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    features: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    @property
    def joined(self) -> np.ndarray:
        """A mask over adjacent token pairs, true where both tokens belong to the same text."""
        return np.diff(self.rows) == 0


class Posterior(NamedTuple):
    """Marginal probabilities that each token and each adjacent pair is tagged, and the log partition function."""

    marginals: np.ndarray
    pairs: np.ndarray
    log_partition: float


class SpanTokenizer:
    """Tokenizes texts into a ``TokenBatch``. Construction takes a few milliseconds, so reuse one instance per task."""

    def __init__(self) -> None:
        self.folded = np.zeros(sys.maxunicode + 1, np.uint32)
        characters = (
            np.arange(len(self.folded), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "replace")
        )
        for match in TOKEN_PATTERN.finditer(characters):
            self.folded[match.start() : match.end()] = np.arange(*match.span())
        for uppercase in regex.finditer(r"[\p{Lu}\p{Lt}]", characters):
            self.folded[uppercase.start()] = ord(uppercase[0].lower()[0])

    def read(self, texts: pa.Array) -> TokenBatch:
        texts = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = self.folded[
            np.frombuffer(" ".join(texts).encode("utf-32-le"), "<u4")
        ]
        in_token = code_points != 0
        starts, ends = (
            np.flatnonzero(np.diff(in_token, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        words = to_binary_array(
            code_points[in_token], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        offsets = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
        features = _hash_word_features(*flat_values(words.dictionary, np.uint32))
        return TokenBatch(
            offsets,
            starts - base_offsets,
            ends - base_offsets,
            words.indices.to_numpy(),
            features,
        )

    def read_all(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, TokenBatch]]:
        """Yield size-bounded batches, each paired with the tokens of its ``text`` column."""
        return (
            (batch, self.read(batch["text"]))
            for batch in split_batches(batches, "text", MAX_BATCH_BYTES)
        )


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF with one entry in ``weights`` per feature in ``keys``. Unknown features have zero weight."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(cls, tokens: TokenBatch, labels: np.ndarray) -> SpanTagger:
        """Fit MAP weights under a Gaussian prior, using only features of tokens that are tagged in ``labels``."""
        same_text = tokens.joined
        keys = np.unique(
            tokens.features[_expected_feature_counts(tokens, same_text, labels) > 0]
        )
        feature_indices = _lookup_feature_indices(tokens.features, keys)
        prior_mean = np.append(np.zeros(len(keys)), [PRIOR_BIAS, 0.0])

        def compute_counts(probs: np.ndarray, pair_probs: np.ndarray) -> np.ndarray:
            by_key = np.bincount(
                feature_indices.ravel(),
                _expected_feature_counts(tokens, same_text, probs).ravel(),
                len(keys) + 1,
            )
            return np.append(by_key[:-1], [probs.sum(), pair_probs[same_text].sum()])

        observed = compute_counts(labels, labels[1:] & labels[:-1])
        # Diagonal preconditioning: smaller steps for frequent features greatly speed up convergence.
        scale = 1 / np.sqrt(1 + observed)

        def build_model(params: np.ndarray) -> SpanTagger:
            *weights, bias, coupling = prior_mean + scale * params
            return cls(keys, np.array(weights), bias, coupling)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, pair_marginals, log_partition = build_model(params)._posterior(
                tokens, same_text, feature_indices
            )
            delta = scale * params
            loss = (
                log_partition
                - observed @ (prior_mean + delta)
                + delta @ delta / (2 * PRIOR_VARIANCE)
            )
            return loss, scale * (
                compute_counts(marginals, pair_marginals)
                - observed
                + delta / PRIOR_VARIANCE
            )

        return build_model(
            minimise(objective, np.zeros(len(prior_mean)), tolerance=1e-4)
        )

    def marginals(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's probability of being inside a span, conditioned on its full text."""
        return self._posterior(
            tokens, tokens.joined, _lookup_feature_indices(tokens.features, self.keys)
        ).marginals

    def _posterior(
        self, tokens: TokenBatch, same_text: np.ndarray, feature_indices: np.ndarray
    ) -> Posterior:
        weights = np.append(self.weights, 0.0)[feature_indices]
        scores = weights[:, :AS_PREVIOUS].sum(axis=1)[tokens.words] + self.bias
        scores[1:] += weights[:, AS_PREVIOUS][tokens.words[:-1]] * same_text
        scores[:-1] += weights[:, AS_NEXT][tokens.words[1:]] * same_text
        return forward_backward(scores, self.coupling * same_text)


def forward_backward(scores: np.ndarray, couplings: np.ndarray) -> Posterior:
    """Compute the posterior over all tag sequences from per-token ``scores`` and adjacent-pair ``couplings``."""
    odds, transitions = (
        np.exp(values.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS))
        for values in (scores, couplings)
    )

    def compute_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        return _solve_odds_recurrence(
            odds * np.append(1.0, transitions), odds, np.ones(len(odds))
        )

    forward = compute_messages(odds, transitions)
    backward = compute_messages(odds[::-1], transitions[::-1])[::-1]
    token_odds = forward * backward / odds
    pair_odds = transitions * forward[:-1] * backward[1:]
    # Add back the clipped excess. Otherwise training could lower the loss without bound by raising weights past the limit.
    excess = sum(
        (values[values > MAX_LOG_ODDS] - MAX_LOG_ODDS).sum()
        for values in (scores, couplings)
    )
    log_partition = np.log1p(forward).sum() + excess
    return Posterior(
        token_odds / (1 + token_odds),
        pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds),
        log_partition,
    )


def _solve_odds_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve the recurrence ``r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + 1)``, starting from ``r = 0``.

    Two steps compose into one step of the same form, so recursive halving (a prefix scan) replaces a sequential loop.
    """
    odds = b.copy()
    if len(odds) > 1:
        (a1, a2), (b1, b2), (c1, c2) = (
            (values[:-1:2], values[1::2]) for values in (a, b, c)
        )
        divisor = c2 * b1 + 1
        odds[1::2] = _solve_odds_recurrence(
            (a2 * a1 + b2 * c1) / divisor,
            (a2 * b1 + b2) / divisor,
            (c2 * a1 + c1) / divisor,
        )
        previous = odds[1:-1:2]
        odds[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return odds


def _hash_word_features(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes of each word and its stem and affixes from a single prefix sum."""
    bases = HASH_MULTIPLIER, np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(code_points), base)) for base in bases
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(code_points * powers))
    starts, ends = offsets[:-1], offsets[1:]
    substring_bounds = {
        STEM: (starts, np.minimum(starts + STEM_LETTERS, ends)),
        PREFIX: (starts, np.minimum(starts + AFFIX_LETTERS, ends)),
        SUFFIX: (np.maximum(ends - AFFIX_LETTERS, starts), ends),
    }
    bounds = [
        substring_bounds.get(feature_type, (starts, ends))
        for feature_type in range(AS_NEXT + 1)
    ]
    hashes = np.column_stack(
        [
            (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]
            for start, end in bounds
        ]
    )
    return mix(hashes, np.arange(len(bounds), dtype=np.uint64))


def _lookup_feature_indices(features: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each feature's index in ``keys``, or ``len(keys)`` for unknown features."""
    indices = pc.index_in(pa.array(features.ravel()), pa.array(keys, pa.uint64()))
    return indices.fill_null(len(keys)).to_numpy().reshape(features.shape)


def _expected_feature_counts(
    tokens: TokenBatch, same_text: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Return the expected count on tagged tokens for each distinct word and feature type."""
    weighted_words = (
        (tokens.words, probs),
        (tokens.words[:-1], probs[1:] * same_text),
        (tokens.words[1:], probs[:-1] * same_text),
    )
    token_counts, *context_counts = (
        np.bincount(words, weights, len(tokens.features))
        for words, weights in weighted_words
    )
    return np.column_stack([token_counts] * AS_PREVIOUS + context_counts)

"""Detect periodic runs (exact, consecutive repeats of words), as produced by looping generators or broken scrapers.

Testing every period would take quadratic time, so periods are searched in ranges that double in size. For each
range, a window's *minimizer* is its n-gram with the smallest hash (Schleimer, Wilkerson and Aiken, 2003). Two windows
one period apart within a run are identical, so their minimizers are also equal and one period apart. Each such pair
is a seed, which is extended by comparing the actual words. Periods too short for a window are scanned lag by lag.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    mix,
    lengths_to_offsets,
    split_batches,
    sliding_reduce,
)
from marketgauge.llm.corpus import text_or_empty, replace_text
from marketgauge.runtime.batches import Batches

RUN_FIELDS = ("start", "length", "period")
COLLAPSED_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
MAX_SCANNED_LAG = 8
MAX_BATCH_BYTES = 1 << 20
POSITION_BITS = np.uint64(32)
WORD_END_PATTERN = re.compile(r"(?<=\S)(?=\s)", re.ASCII)


@dataclass(frozen=True)
class PeriodRange:
    """Periods from ``shortest`` to ``longest``, detected using windows of ``window`` n-grams.

    Each n-gram has ``longest`` words, so none occurs twice within one period and the next matching minimizer in a
    run is exactly one period later.
    """

    shortest: int
    longest: int
    window: int


@dataclass(frozen=True)
class RunCriteria:
    """Thresholds for a run: at least ``min_words`` words and at least ``min_repeats`` repetitions of its period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                "min_repeats must be at least 3, which leaves room for two windows"
            )

    def accepts(self, lengths: np.ndarray, periods: np.ndarray | int) -> np.ndarray:
        return lengths >= np.maximum(self.min_words, self.min_repeats * periods)

    def scales(self, n_words: int) -> Iterator[PeriodRange]:
        """Yield ranges covering all periods above ``MAX_SCANNED_LAG`` that are possible in ``n_words`` words.

        Two windows fit in the shortest run of each range.
        """
        max_covered_period = MAX_SCANNED_LAG
        while self.min_repeats * (max_covered_period + 1) <= n_words:
            length_budget = (self.min_repeats - 1) * (max_covered_period + 1) + 1
            max_period = min(2 * max_covered_period, 2 * length_budget // 3)
            yield PeriodRange(
                max_covered_period + 1, max_period, length_budget - max_period
            )
            max_covered_period = max_period


def collapse_periodic_runs(
    docs: DataFrame, rule: RunCriteria = RunCriteria()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` (sorted by start, then period) and ``collapsed`` text.

    Each run is maximal and has a ``start`` and ``length`` in words, plus its smallest ``period``. Runs may overlap
    or be nested. A word is dropped if it comes after the first period of any run containing it, and the remaining
    words are joined with single spaces. Words are split on ASCII whitespace and compared exactly.

    Null or blank text has no words or runs and collapses to an empty string. Long texts are searched in full, for
    every period, in linear memory. Rows are processed independently without a shuffle, so duplicate rows and null
    ids are preserved. Other columns are ignored; empty input returns no rows.
    """
    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(partial(_collapse_batches, rule), COLLAPSED_SCHEMA)


def remove_periodic_runs(
    docs: DataFrame, rule: RunCriteria = RunCriteria()
) -> DataFrame:
    """Remove the words that ``collapse_periodic_runs`` drops from each text, keeping the same rows and columns.

    Each word is removed with its leading whitespace, so the remaining words keep their line breaks and indentation.
    Texts without a run, including null and empty ones, are unchanged; long texts are searched in full. Duplicate
    rows, null ids and other columns, whatever their names, are preserved. Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def remove_runs_udf(texts: pa.Array) -> pa.Array:
        cleaned_texts = [None] * len(texts)
        for batch in _collapse_batches(
            rule, [pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})]
        ):
            rows_with_runs = batch.select(["doc_id", "runs"]).filter(
                batch["runs"].value_lengths().to_numpy() > 0
            )
            for row, runs in zip(*rows_with_runs.to_pydict().values()):
                cleaned_texts[row] = _remove_runs(texts[row].as_py(), runs)
        return pa.array(cleaned_texts, pa.string())

    return replace_text(docs, F.coalesce(remove_runs_udf(text_or_empty()), "text"))


def find_runs(
    symbols: np.ndarray, offsets: np.ndarray, rule: RunCriteria
) -> np.ndarray:
    """Return a (start, length, period) row for each run. Texts must share no symbols and be sorted longest first."""
    run_arrays = [
        _scan_lag(symbols, lag, rule) for lag in range(1, MAX_SCANNED_LAG + 1)
    ]
    word_counts = np.diff(offsets)
    ngram_hashes = sliding_reduce(_combine_hashes, symbols, MAX_SCANNED_LAG)
    for period_range in rule.scales(word_counts.max(initial=0)):
        end = (
            offsets[
                np.count_nonzero(
                    word_counts >= rule.min_repeats * period_range.shortest
                )
            ]
            - period_range.longest
            + 1
        )
        shift = period_range.longest - period_range.shortest + 1
        ngram_hashes = _combine_hashes(
            ngram_hashes[:end], ngram_hashes[shift : end + shift]
        )
        candidates = np.array(
            [*_extend_seeds(symbols, *_find_seeds(ngram_hashes, period_range))],
            np.int64,
        ).reshape(-1, 3)
        run_arrays.append(candidates[rule.accepts(candidates[:, 1], candidates[:, 2])])

    # Deduplicate on (start, length), since a run is also detected at multiples of its period.
    runs = np.unique(np.concatenate(run_arrays), axis=0)
    runs = runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine hashes, mixing twice so that a run's n-grams (the same words in different orders) do not collide."""
    return mix(mix(first, HASH_MULTIPLIER), second)


def _scan_lag(symbols: np.ndarray, lag: int, rule: RunCriteria) -> np.ndarray:
    boundaries = np.flatnonzero(
        np.diff(symbols[lag:] == symbols[:-lag], prepend=False, append=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2] + lag
    return np.column_stack([starts, lengths, np.full(len(starts), lag)])[
        rule.accepts(lengths, lag)
    ]


def _find_seeds(
    ngram_hashes: np.ndarray, period_range: PeriodRange
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and periods of minimizers whose distance to their next match is in ``period_range``."""
    packed_keys = (
        ngram_hashes * HASH_MULTIPLIER
    ) >> POSITION_BITS << POSITION_BITS | np.arange(len(ngram_hashes), dtype=np.uint64)
    minimizers = sliding_reduce(np.minimum, packed_keys, period_range.window)
    positions = (
        minimizers[np.append(True, minimizers[1:] != minimizers[:-1])]
        .astype(np.uint32)
        .astype(np.int64)
    )
    positions = positions[np.argsort(ngram_hashes[positions], kind="stable")]
    periods = np.diff(positions)
    is_seed = (
        (ngram_hashes[positions[1:]] == ngram_hashes[positions[:-1]])
        & (periods >= period_range.shortest)
        & (periods <= period_range.longest)
    )
    return positions[:-1][is_seed], periods[is_seed]


def _extend_seeds(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Extend each seed to a maximal periodic span, skipping seeds already covered by a span of the same period."""
    covered_until = (0, 0)
    for period, pos in sorted(zip(periods.tolist(), positions.tolist())):
        if (period, pos) >= covered_until:
            n_before = _common_prefix_length(
                symbols[:pos][::-1], symbols[period : pos + period][::-1]
            )
            n_after = _common_prefix_length(
                symbols[pos:-period], symbols[pos + period :]
            )
            covered_until = (period, pos + n_after)
            yield pos - n_before, n_before + n_after + period, period


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays. Doubling steps keep the cost linear in the result."""
    offset, step = 0, 64
    while offset < len(first):
        mismatches = np.flatnonzero(
            first[offset : offset + step] != second[offset : offset + step]
        )
        if len(mismatches):
            return offset + int(mismatches[0])
        offset, step = offset + step, 2 * step
    return len(first)


def _remove_runs(text: str, runs: list[dict[str, int]]) -> str:
    tokens = WORD_END_PATTERN.split(text)
    keep_mask = np.ones(len(tokens), bool)
    for run in runs:
        keep_mask[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return "".join(compress(tokens, keep_mask))


def _split_words(texts: pa.Array) -> pa.ListArray:
    tokens = pc.ascii_split_whitespace(texts)
    return _filter_lists(tokens, pc.binary_length(tokens.values).to_numpy() > 0)


def _filter_lists(lists: pa.ListArray, keep_mask: np.ndarray) -> pa.ListArray:
    return to_list_array(
        lists.values.filter(keep_mask),
        lengths_to_offsets(keep_mask)[lists.offsets.to_numpy()],
    )


def _collapse_batches(rule: RunCriteria, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
        words = _split_words(batch["text"])
        sort_indices = pc.array_sort_indices(words.value_lengths(), "descending")
        words = words.take(sort_indices)
        offsets = words.offsets.to_numpy().astype(np.int64)
        word_counts = words.value_lengths().to_numpy()
        word_ids = words.values.dictionary_encode().indices.to_numpy()
        symbols = (np.repeat(np.arange(len(words)) << 32, word_counts) + word_ids).view(
            np.uint64
        )

        starts, lengths, periods = find_runs(symbols, offsets, rule).T
        drop_start_counts, drop_end_counts = (
            np.bincount(starts + shift, minlength=len(symbols) + 1)
            for shift in (periods, lengths)
        )
        run_offsets = np.searchsorted(starts, offsets)
        runs = [
            starts - np.repeat(offsets[:-1], np.diff(run_offsets)),
            lengths,
            periods,
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(sort_indices),
                "n_words": word_counts.astype(np.int64),
                "runs": to_list_array(
                    pa.StructArray.from_arrays(runs, RUN_FIELDS), run_offsets
                ),
                "collapsed": pc.binary_join(
                    _filter_lists(
                        words, np.cumsum(drop_start_counts - drop_end_counts)[:-1] == 0
                    ),
                    " ",
                ),
            }
        )

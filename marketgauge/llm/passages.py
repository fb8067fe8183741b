"""Co-locate duplicate windows in a corpus without shuffling every window.

A window's *anchor* is the minimum hash of its n-grams (its minimizer), so identical windows have the same anchor.
Adjacent windows usually share an anchor, and such a run of windows is a *passage*. Every window belongs to exactly
one passage. A passage whose anchor occurs only once contains no duplicates; the rest can be searched per anchor.
Hashes only determine partitioning, so a collision costs time but never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketgauge.llm.arrays import (
    flat_values,
    merge_spans,
    mix,
    segment_positions,
    split_batches,
    sliding_reduce,
    word_hashes,
)
from marketgauge.llm.corpus import text_or_empty
from marketgauge.operators.joins import lookup_join
from marketgauge.runtime.batches import Batches
from marketgauge.runtime.workspace import TableWriter

PASSAGE_SCHEMA = "doc_id long, start long, length int, anchor long, content binary"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
REMOVAL_TYPE = pa.struct(
    {
        "length": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPANS_TYPE,
        "kept": pa.binary(),
    }
)
MAX_BATCH_BYTES = 2 << 20
# Number of windows hashed per block, sized to fit in the CPU cache.
WINDOWS_PER_CACHE_BLOCK = 1 << 15
# Periodic text keeps the same anchor indefinitely, so runs are split at this multiple of the window width.
MAX_RUN_WINDOWS = 4


@dataclass(frozen=True)
class TextUnit:
    """The unit of a window: how to encode a text column as integers, split a text into units and rejoin them."""

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable
    join: Callable
    separator: bytes


BYTE_UNIT = TextUnit(flat_values, bytes, bytes, b"")
WORD_UNIT = TextUnit(word_hashes, bytes.split, b" ".join, b" ")


class PassageBatch(NamedTuple):
    """A columnar batch of passages. ``recurs`` flags those whose anchor repeats, which may have internal duplicates."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``width`` units within a text, anchored on n-grams of ``gram`` units."""

    unit: TextUnit
    width: int
    gram: int

    def runs(self, texts: pa.Array) -> PassageBatch:
        """Return the passages of each text, independent of the other texts in the batch."""
        symbols, offsets = self.unit.symbols(texts)
        anchors = np.zeros(len(symbols) + 1, np.uint64)
        starts_with_anchor = np.zeros(len(symbols), bool)
        for pos in range(0, len(symbols) - self.width + 1, WINDOWS_PER_CACHE_BLOCK):
            ngram_hashes = sliding_reduce(
                mix,
                symbols[pos : pos + WINDOWS_PER_CACHE_BLOCK + self.width - 1].astype(
                    np.uint64
                ),
                self.gram,
            )
            min_hashes = sliding_reduce(
                np.minimum, ngram_hashes, self.width - self.gram + 1
            )
            anchors[pos : pos + len(min_hashes)] = min_hashes
            starts_with_anchor[pos : pos + len(min_hashes)] = (
                ngram_hashes[: len(min_hashes)] == min_hashes
            )

        start_limits = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
        is_boundary = np.append(True, anchors[1:] != anchors[:-1])
        is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        max_run_length = MAX_RUN_WINDOWS * self.width
        n_parts = -(-np.diff(boundaries) // max_run_length)
        starts = np.repeat(
            boundaries[:-1], n_parts
        ) + max_run_length * segment_positions(n_parts)
        lengths = np.diff(starts, append=boundaries[-1]) + self.width - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        # If the anchor is unchanged after its n-gram leaves the window, that n-gram must occur again.
        has_repeated_anchor = np.zeros(len(starts), bool)
        has_repeated_anchor[
            np.searchsorted(
                starts, np.flatnonzero(starts_with_anchor & ~is_boundary[1:]), "right"
            )
            - 1
        ] = True
        in_bounds = starts < start_limits[rows]
        columns = (
            rows,
            starts - offsets[rows],
            lengths.astype(np.int32),
            anchors[starts].view(np.int64),
            has_repeated_anchor,
        )
        return PassageBatch(*(column[in_bounds] for column in columns))


def find_shared_passages(
    texts: DataFrame, windows: WindowConfig, max_anchor_units: int, save: TableWriter
) -> tuple[DataFrame, DataFrame]:
    """Return the passages that may contain a duplicate window, as (all occurrences, distinct passages).

    Occurrences have ``doc_id``, ``start``, ``length``, ``anchor``, ``content`` and ``digest``. Distinct passages
    have the same columns, taken from their earliest occurrence, plus ``copies``. Boilerplate that appears in many
    contexts causes skew by giving one anchor many distinct passages. If their total length exceeds
    ``max_anchor_units``, they are re-split on longer n-grams that distinguish the contexts, so that no anchor is
    too large for one task.
    """
    passage_anchors = texts.mapInArrow(
        partial(_extract_anchors, windows),
        "doc_id long, start int, anchor long, recurs boolean",
    )
    # min() recovers a unique anchor's location, so frequent anchors need no join and are aggregated before the shuffle.
    location_aggs = [F.min(name).alias(name) for name in ("doc_id", "start")]
    anchor_stats = passage_anchors.groupBy("anchor").agg(
        F.expr("sum(1 + int(recurs)) AS n"), *location_aggs
    )
    unique_starts = (
        anchor_stats.where("n = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("lone_starts"))
    )
    sources = texts.selectExpr("doc_id", "0L AS start", "binary(text) AS content").join(
        unique_starts, "doc_id", "left"
    )
    return _split_skewed_anchors(sources, windows, max_anchor_units, save)


def _split_skewed_anchors(
    sources: DataFrame, windows: WindowConfig, max_units: int, save: TableWriter
) -> tuple[DataFrame, DataFrame]:
    digest = F.unhex(F.sha2("content", 256)).substr(1, 16)
    occurrences = save(
        sources.mapInArrow(
            partial(_split_into_passages, windows), PASSAGE_SCHEMA
        ).withColumn("digest", digest)
    )
    grouped = occurrences.groupBy("digest", "anchor", "length", "content")
    distinct = grouped.agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies")
    )
    distinct = save(
        distinct.select("first.*", "length", "anchor", "content", "digest", "copies")
    )

    skewed_anchors = (
        distinct.groupBy("anchor")
        .agg(F.sum("length").alias("crowd"))
        .where(F.col("crowd") > max_units)
    )
    if windows.gram == windows.width or skewed_anchors.isEmpty():
        return occurrences, distinct
    skewed_anchors = save(skewed_anchors)
    flagged_dfs = [
        lookup_join(df, skewed_anchors, ["anchor"], ["doc_id", "start"])
        for df in (occurrences, distinct)
    ]
    skewed_passages = (
        flagged_dfs[0]
        .where("crowd IS NOT NULL")
        .withColumn("lone_starts", F.lit(None).cast("array<int>"))
    )
    refined_windows = replace(
        windows, gram=windows.width - (windows.width - windows.gram) // 4
    )
    unskewed_dfs = [df.where("crowd IS NULL").drop("crowd") for df in flagged_dfs]
    resplit_dfs = _split_skewed_anchors(
        skewed_passages, refined_windows, max_units, save
    )
    return unskewed_dfs[0].union(resplit_dfs[0]), unskewed_dfs[1].union(resplit_dfs[1])


def _extract_anchors(
    windows: WindowConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
        passages = windows.runs(batch["text"])
        columns = [
            batch["doc_id"].take(passages.rows),
            passages.starts.astype(np.int32),
            passages.anchors,
            passages.recurs,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "anchor", "recurs"])


def _split_into_passages(
    windows: WindowConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Split each ``content``, which begins at offset ``start``, into passages, skipping those at ``lone_starts``."""
    for batch in split_batches(batches, "content", MAX_BATCH_BYTES):
        rows, starts, lengths, anchors, _ = windows.runs(batch["content"])
        unique_starts = batch["lone_starts"]
        unique_rows = np.repeat(
            np.arange(len(batch)), unique_starts.value_lengths().fill_null(0).to_numpy()
        )
        is_shared = ~np.isin(
            rows << 32 | starts,
            unique_rows << 32 | unique_starts.flatten().to_numpy(),
            assume_unique=True,
        )
        rows = rows[is_shared]
        starts = starts[is_shared]
        lengths = lengths[is_shared]

        contents, last_row = [], None
        for row, start, stop in zip(
            rows.tolist(), starts.tolist(), (starts + lengths).tolist()
        ):
            if row != last_row:
                last_row = row
                units = windows.unit.split(batch["content"][row].as_py())
            contents.append(windows.unit.join(units[start:stop]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": batch["start"].to_numpy()[rows] + starts,
                "length": lengths,
                "anchor": anchors[is_shared],
                "content": pa.array(contents, pa.binary()),
            }
        )


def with_spans_removed(
    docs: DataFrame, spans: DataFrame, unit: TextUnit, whole_characters: bool = False
) -> DataFrame:
    """Remove ``spans`` (doc_id, start, end) from each text, returning the input row as ``doc`` plus ``removal``.

    The ``removal`` struct holds the text's ``length`` and ``n_removed`` in units, the merged removed ``spans``, and
    the ``kept`` units as bytes. ``whole_characters`` also drops partial UTF-8 characters left in ``kept`` by a span.
    """

    @F.arrow_udf(from_arrow_type(REMOVAL_TYPE))
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = [
            _remove_spans(unit, whole_characters, *row)
            for row in zip(texts, starts, ends)
        ]
        return pa.array(rows, REMOVAL_TYPE)

    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    joined = docs.select(F.struct("*").alias("doc")).join(
        spans_by_doc, F.col("doc.doc_id") == F.col("doc_id"), "left"
    )
    text = text_or_empty("doc.text").cast("binary")
    return joined.select(
        "doc", remove_spans_udf(text, "spans.start", "spans.end").alias("removal")
    )


def _remove_spans(
    unit: TextUnit,
    whole_characters: bool,
    text: pa.Scalar,
    starts: pa.Scalar,
    ends: pa.Scalar,
) -> tuple:
    units = unit.split(text.as_py())
    if not starts.is_valid:
        return len(units), 0, [], unit.join(units)
    starts, ends = (
        bounds.tolist()
        for bounds in merge_spans(starts.values.to_numpy(), ends.values.to_numpy())
    )
    kept_segments = [
        unit.join(units[start:stop])
        for start, stop in zip([0, *ends], [*starts, len(units)])
        if start < stop
    ]
    if whole_characters:
        kept_segments = [
            segment.decode(errors="ignore").encode() for segment in kept_segments
        ]
    return (
        len(units),
        sum(ends) - sum(starts),
        list(zip(starts, ends)),
        unit.separator.join(kept_segments),
    )

"""Exact substring deduplication: remove long repeated byte strings using a bucket-pointer refinement suffix sort.

The corpus is partitioned by anchor so that each partition can be sorted independently (see ``passages``). Suffixes
are first bucketed by their leading eight bytes. A bucket is refined by sorting its suffixes on the bucket of the
suffix at a later offset, and the updated pointers become the sort keys of the next round, which doubles the depth
(Schürmann and Stoye, 2007). Sorting stops at the target length: suffixes that still share a bucket are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.arrays import balanced_ranges, flat_values, merge_spans
from marketgauge.llm.corpus import deduplicate_by_key, select_texts_by_id, replace_text
from marketgauge.llm.passages import (
    BYTE_UNIT,
    WindowConfig,
    find_shared_passages,
    with_spans_removed,
)
from marketgauge.operators.joins import salted_join
from marketgauge.runtime.batches import (
    Batches,
    find_group_offsets,
    align_batches_to_groups,
)
from marketgauge.runtime.limits import get_compute_partition_count
from marketgauge.runtime.workspace import save_step, scratch_tables

Q_GRAM_BYTES = 8
# Anchors are grouped into chunks of about this size so that each sort fits in the CPU cache.
PART_BYTES = 1 << 16
MAX_ANCHOR_BYTES = 1 << 20


def repeated_byte_spans(
    docs: DataFrame, min_bytes: int = 200, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Return overlapping spans (``doc_id``, ``start``, ``end``) covering every repeated substring of ``min_bytes``."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    window_config = WindowConfig(
        BYTE_UNIT, min_bytes, gram=max(1, min(32, min_bytes // 2))
    )
    with scratch_tables(docs.sparkSession) as save:
        occurrences, distinct_passages = find_shared_passages(
            select_texts_by_id(docs), window_config, max_anchor_bytes, save
        )
        partitioned = (
            distinct_passages.drop("digest")
            .repartition(get_compute_partition_count(docs), "anchor")
            .sortWithinPartitions("anchor")
        )
        substring_spans = partitioned.mapInArrow(
            partial(_find_repeated_spans, min_bytes),
            "doc_id long, start long, end long",
        )

        # A duplicated passage is sorted only once, so other passages can match it; each copy is a repeat in full.
        passage_spans = occurrences.selectExpr(
            "digest", "doc_id", "start", "start + length AS end"
        )
        duplicate_digests = distinct_passages.filter("copies > 1").select("digest")
        duplicate_spans = salted_join(
            passage_spans,
            duplicate_digests,
            ["digest"],
            ["doc_id", "start"],
            "left_semi",
        )
        return save_step(substring_spans).union(
            save_step(duplicate_spans.drop("digest"))
        )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes for each document.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, so no tie-breaking is needed.

    Null texts are treated as empty, short texts are unchanged, and long texts are searched in full. Null and duplicate
    ids are handled as in ``deduplicate_by_key``. Other columns are ignored, and empty input returns no rows.
    """
    deduplicated = with_spans_removed(
        select_texts_by_id(docs),
        repeated_byte_spans(docs, min_bytes, max_anchor_bytes),
        BYTE_UNIT,
    )
    return deduplicated.select("doc.doc_id", "removal.*").withColumnRenamed(
        "length", "n_bytes"
    )


def strip_repeated_bytes_from_docs(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return the documents with all their columns, with text deduplicated as in ``remove_repeated_bytes``.

    Partially covered characters are removed entirely, so the text stays valid UTF-8. A document whose text is
    completely removed is kept with an empty text.
    """
    deduplicated = with_spans_removed(
        deduplicate_by_key(docs),
        repeated_byte_spans(docs, min_bytes),
        BYTE_UNIT,
        whole_characters=True,
    )
    text = F.when(F.col("doc.text").isNotNull(), F.col("removal.kept").cast("string"))
    return replace_text(
        deduplicated.select(F.col("doc").withField("text", text).alias("doc")).select(
            "doc.*"
        ),
        F.col("text"),
    )


def find_tied_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Find the suffixes that share their first ``depth`` bytes with another suffix, in sorted order.

    ``data`` must end in at least ``depth + 8`` bytes of padding to keep lookahead offsets in bounds. Returns the
    positions as the first row and their buckets as the second.
    """
    n_suffixes = len(data) - depth - Q_GRAM_BYTES
    sorted_depth = min(Q_GRAM_BYTES, depth)
    q_grams = np.ndarray(n_suffixes, ">u8", data, strides=1) >> np.uint64(
        8 * (Q_GRAM_BYTES - sorted_depth)
    )
    pointers = np.zeros(len(data), np.int64)
    suffixes = np.argsort(q_grams)
    suffixes, ranks = _split_buckets(
        pointers, suffixes, np.arange(1, n_suffixes + 1), q_grams[suffixes]
    )
    while sorted_depth < depth and len(suffixes):
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
        order = np.argsort(keys, kind="stable")
        suffixes, ranks = _split_buckets(pointers, suffixes[order], ranks, keys[order])
        sorted_depth += offset
    return np.stack([suffixes, pointers[suffixes]])


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Point each sorted suffix at the first rank of its new bucket. Return the suffixes still tied and their ranks."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    pointers[suffixes] = np.maximum.accumulate(ranks * is_boundary[:-1])
    tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
    return suffixes[tied], ranks[tied]


def _find_repeated_spans(min_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, ["anchor"]):
        data, offsets = flat_values(batch["content"])
        anchor_offsets = offsets[find_group_offsets(batch, ["anchor"])]
        repeated_suffixes = []
        for first, last in balanced_ranges(anchor_offsets, PART_BYTES):
            begin = anchor_offsets[first]
            end = anchor_offsets[last]
            suffixes, buckets = find_tied_suffixes(
                np.pad(data[begin:end], (0, min_bytes + Q_GRAM_BYTES)), min_bytes
            )
            # Passages are concatenated, so discard matches that cross a passage boundary.
            suffixes += begin
            within_passage = (
                suffixes + min_bytes
                <= offsets[np.searchsorted(offsets, suffixes, "right")]
            )
            suffixes = suffixes[within_passage]
            buckets = buckets[within_passage]
            repeated_suffixes.append(
                np.sort(suffixes[np.bincount(buckets)[buckets] > 1])
            )

        suffixes = np.concatenate(repeated_suffixes)
        rows = np.searchsorted(offsets, suffixes, "right") - 1
        starts = (rows << 32 | suffixes - offsets[rows])[
            batch["copies"].to_numpy()[rows] == 1
        ]
        starts, ends = merge_spans(starts, starts + min_bytes)
        rows = starts >> 32
        shift = batch["start"].to_numpy()[rows] - (rows << 32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts + shift,
                "end": ends + shift,
            }
        )

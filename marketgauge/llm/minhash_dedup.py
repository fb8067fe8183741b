"""Near-duplicate document detection using banded MinHash LSH with sequential Bayesian verification.

Documents that share a signature band are candidate pairs. Their signatures are compared one batch of hashes at a
time, and a pair is pruned as soon as its posterior probability of meeting the threshold is negligible
(Satuluri and Parthasarathy, 2012). The remaining pairs are then verified against their full shingle sets.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from marketgauge.llm.arrays import (
    to_binary_array,
    balanced_ranges,
    flat_values,
    to_list_array,
    mix,
    lengths_to_offsets,
    segment_positions,
    split_batches,
    sliding_reduce,
    word_hashes,
)
from marketgauge.llm.components import connected_components, to_star_edges
from marketgauge.llm.corpus import deduplicate_by_key, select_texts_by_id
from marketgauge.llm.tiles import Tile, compare_tiles, assign_tiles
from marketgauge.operators.joins import salted_join
from marketgauge.operators.revisions import first_per_key
from marketgauge.runtime.batches import Batches
from marketgauge.runtime.workspace import TableWriter, save_step, scratch_tables

SKETCH_SCHEMA = (
    "node long, n_shingles long, set_digest binary, signature binary, bands array<long>"
)
PAIR_SCHEMA = "node long, other long"
TILE_MEMBER_SCHEMA = "bucket long, tile long, side int, node long, known long"
# Number of bucket representatives each document is compared with before the initial components are built.
FIRST_PASS_CANDIDATES = 3
# When sizing tiles, a document counts as one row per this many shingles.
SHINGLES_PER_ROW = 1_000
# Above this many blocks, counting a bucket's shingles is cheaper than comparing all its signatures.
SKEW_THRESHOLD_BLOCKS = 4
MAX_BATCH_BYTES = 4 << 20
# Number of shingles hashed at a time, chosen to fit in the CPU cache.
SHINGLES_PER_CACHE_BLOCK = 1 << 16


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``miss_probability`` bounds both the probability that a pair at the threshold shares no band, and the posterior
    probability, over all batches, that a pruned pair was a true match.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    miss_probability: float = 1e-5
    band_rows: int = 5
    batch_hashes: int = 32
    n_batches: int = 8
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.threshold**self.band_rows))
        )

    def matches_needed(self) -> list[int]:
        """Return the minimum cumulative hash matches a pair needs after each batch to avoid being pruned.

        Assumes a uniform prior on the similarity. Signatures store one byte per hash, so one in 256 differing
        hashes matches by chance.
        """
        similarity = (np.arange(2_000) + 0.5) / 2_000
        match_prob = similarity + (1 - similarity) / 256
        min_matches = []
        for n_compared in self.batch_hashes * np.arange(1, self.n_batches + 1):
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_compared - matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, similarity >= self.threshold].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches.append(
                int(np.argmax(tail_prob >= self.miss_probability / self.n_batches))
            )
        return min_matches


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two documents are linked if the Jaccard similarity
    of their shingle sets meets the threshold. ``component_id`` is the smallest id in the connected component,
    and that document is kept.

    A text shorter than one shingle counts as a single shingle; a null or blank text has none and is never linked.
    Texts are never truncated. Null and duplicate ids are handled as in ``deduplicate_by_key``. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = select_texts_by_id(docs).withColumnRenamed("doc_id", "node")
    with scratch_tables(docs.sparkSession) as save:
        sketches = save(
            texts.mapInArrow(partial(_compute_sketches, settings), SKETCH_SCHEMA)
        )
        by_shingle_set = sketches.filter("n_shingles > 0").groupBy(
            "set_digest", "n_shingles", "signature", "bands"
        )
        distinct_df = save(by_shingle_set.agg(F.min("node").alias("node")))

        groups = distinct_df.join(
            _find_duplicate_components(distinct_df, texts, settings, save),
            "node",
            "left",
        )
        groups = groups.selectExpr(
            "set_digest", "coalesce(component_id, node) AS component_id"
        )
        labelled = salted_join(
            sketches.select("node", "n_shingles", "set_digest"),
            groups,
            ["set_digest"],
            ["node"],
        )
        labelled = labelled.selectExpr(
            "node AS doc_id",
            "n_shingles",
            "coalesce(component_id, node) AS component_id",
        )
        return save_step(labelled).withColumn(
            "kept", F.col("doc_id") == F.col("component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their original columns."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = (
        near_duplicate_groups(docs, settings).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_duplicate_components(
    distinct_df: DataFrame, texts: DataFrame, settings: MinHashConfig, save: TableWriter
) -> DataFrame:
    """Find connected components in two passes, so that a large cluster is never expanded into all of its pairs.

    The first pass compares each document with the few bucket representatives it shares the most bands with, which
    resolves nearly every cluster. The second compares, tile by tile, all candidates still in different components.
    Both passes join in texts only for documents with a pair that passed the signature filter.
    """
    weight = F.ceil(F.col("n_shingles") / SHINGLES_PER_ROW).alias("weight")
    members = distinct_df.select("node", weight, F.explode("bands").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("other"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = save(salted_join(members, save(buckets), ["bucket"], ["node"], "inner"))
    signatures = distinct_df.select("node", "signature").join(
        members.select("node").distinct(), "node"
    )
    candidates = save(signatures.join(texts, "node"))
    needed = settings.matches_needed()
    signatures = candidates.drop("text")
    texts = candidates.drop("signature")

    shared_band_counts = (
        members.filter("node <> other").groupBy("node", "other").count()
    )
    top_pairs = save(
        first_per_key(
            shared_band_counts,
            ["node"],
            F.desc("count"),
            "other",
            n=FIRST_PASS_CANDIDATES,
        ).drop("count")
    )
    filtered_pairs = save(
        _join_pair_column(top_pairs, signatures, "signature").mapInArrow(
            partial(_prune_pairs, needed), PAIR_SCHEMA
        )
    )
    edges = save(
        _join_pair_column(filtered_pairs, texts, "text").mapInArrow(
            partial(_verify_pairs, settings), PAIR_SCHEMA
        )
    )
    components = connected_components(edges, save)

    members = members.join(components, "node", "left").withColumn(
        "known", F.coalesce("component_id", "node")
    )
    members = prune_skewed_buckets(
        save(members.select("bucket", "n", "node", "known", "weight")),
        texts,
        settings,
        save,
    )
    tiles = assign_tiles(
        members.drop("n"), ["bucket"], "node", settings.block_rows, save, group="known"
    )
    tiles = compare_tiles(
        tiles.join(signatures, "node"),
        ["bucket"],
        partial(_prune_tiles, needed),
        TILE_MEMBER_SCHEMA,
    )
    verify = partial(_verify_tiles, settings, needed)
    edges = save(
        compare_tiles(tiles.join(candidates, "node"), ["bucket"], verify, PAIR_SCHEMA)
    )
    return (
        components
        if edges.isEmpty()
        else connected_components(edges.union(components), save)
    )


def prune_skewed_buckets(
    members: DataFrame, texts: DataFrame, settings: MinHashConfig, save: TableWriter
) -> DataFrame:
    """Prune buckets skewed by boilerplate text, in linear time and without losing any matches.

    A match requires at least ``threshold`` of a document's shingles to occur in the other document. A document is
    therefore removed from skewed buckets if a smaller fraction occurs among their members outside its own
    ``known`` component.
    """
    is_skewed = F.col("n") > SKEW_THRESHOLD_BLOCKS * settings.block_rows
    if members.filter(is_skewed).isEmpty():
        return members

    def extract_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in _hash_shingles(batch["text"], settings.shingle_words)
            ]
            yield batch.select(["node", "known"]).append_column(
                "shingles", pa.array(shingle_sets)
            )

    skewed_docs = (
        members.filter(is_skewed).select("node", "known").distinct().join(texts, "node")
    )
    shingles = save(
        skewed_docs.mapInArrow(
            extract_shingles, "node long, known long, shingles array<long>"
        )
    )
    shingles = shingles.select("node", "known", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.expr("min(known) < max(known) AS is_shared"))
        .filter("is_shared")
    )
    by_node = salted_join(shingles, shared_shingles, ["shingle"], ["node"]).groupBy(
        "node"
    )
    candidate_flags = by_node.agg(
        (F.count("is_shared") / F.count("*") >= settings.threshold).alias("may_link")
    )
    return save(
        members.join(candidate_flags, "node", "left")
        .filter(~is_skewed | F.col("may_link"))
        .drop("may_link")
    )


def _join_pair_column(pairs: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Join in ``column`` for ``node`` and ``other_<column>`` for ``other``, salting ``other`` as it may be a hot key."""
    other_df = lookup_df.selectExpr("node AS other", f"{column} AS other_{column}")
    return salted_join(pairs, other_df, ["other"], ["node"], "inner").join(
        lookup_df, "node"
    )


def _compute_sketches(
    settings: MinHashConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    n_banded = settings.n_bands * settings.band_rows
    n_compared = settings.n_batches * settings.batch_hashes
    rng = np.random.default_rng(settings.seed)
    multipliers = (
        rng.integers(1 << 32, size=max(n_banded, n_compared), dtype=np.uint32) | 1
    )
    for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
        shingle_sets = list(_hash_shingles(batch["text"], settings.shingle_words))
        minhashes = _compute_minhashes(shingle_sets, multipliers)
        bands = np.arange(1, settings.n_bands + 1, dtype=np.uint64) + np.zeros(
            (len(shingle_sets), 1), np.uint64
        )
        for band_row in np.hsplit(minhashes[:, :n_banded], settings.band_rows):
            bands = mix(bands, band_row)
        row_offsets = np.arange(len(shingle_sets) + 1)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_digest": [
                    xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                ],
                "signature": to_binary_array(
                    minhashes[:, -n_compared:].astype(np.uint8).ravel(),
                    row_offsets * n_compared,
                ),
                "bands": to_list_array(
                    bands.view(np.int64).ravel(), row_offsets * settings.n_bands
                ),
            }
        )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    words, offsets = word_hashes(pc.ascii_lower(texts))
    shingles = sliding_reduce(mix, words, shingle_words)
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < shingle_words:
            yield sliding_reduce(mix, words[start:stop], stop - start) + np.uint64(
                stop - start
            )
        else:
            doc_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]


def _compute_minhashes(
    shingle_sets: list[np.ndarray], multipliers: np.ndarray
) -> np.ndarray:
    """Return MinHash values with one row per shingle set and one column per permutation of the 32-bit integers."""
    shingle_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64)
        for shingles in shingle_sets
    ]
    values = np.concatenate(shingle_sets).astype(np.uint32)
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    minhashes = np.empty((len(multipliers), len(shingle_sets)), np.uint32)
    for first, last in balanced_ranges(offsets, SHINGLES_PER_CACHE_BLOCK):
        block = values[offsets[first] : offsets[last]]
        starts = offsets[first:last] - offsets[first]
        permuted = np.empty_like(block)
        for minhash_row, multiplier in zip(minhashes, multipliers):
            minhash_row[first:last] = np.minimum.reduceat(
                np.multiply(block, multiplier, out=permuted), starts
            )
    return np.ascontiguousarray(minhashes.T)


def filter_pairs_by_signature(
    left_sigs: np.ndarray,
    right_sigs: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    needed: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs where ``left_sigs[left]`` and ``right_sigs[right]`` have enough matches after every batch."""
    matches = np.zeros(len(left), np.int64)
    for left_batch, right_batch, min_matches in zip(
        np.hsplit(left_sigs, len(needed)), np.hsplit(right_sigs, len(needed)), needed
    ):
        matches += (left_batch[left] == right_batch[right]).sum(axis=1)
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
        if not len(left):
            break
    return left, right


def _to_signature_matrix(column: pa.Array) -> np.ndarray:
    return flat_values(column)[0].reshape(len(column), -1)


def _prune_pairs(needed: list[int], batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_sigs = _to_signature_matrix(batch["signature"])
        right_sigs = _to_signature_matrix(batch["other_signature"])
        indices = np.arange(len(batch))
        yield batch.select(["node", "other"]).take(
            filter_pairs_by_signature(left_sigs, right_sigs, indices, indices, needed)[
                0
            ]
        )


def _tile_candidate_pairs(
    needed: list[int], batch: pa.RecordBatch, tiles: Iterator[Tile]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each tile with cross-component candidates, yield their row indices and the pairs as indices into those."""
    signatures = _to_signature_matrix(batch["signature"])
    component_ids = batch["known"].to_numpy()
    for rows, columns in tiles:
        comparator = np.less if rows == columns else np.not_equal
        left, right = np.nonzero(
            comparator.outer(component_ids[rows], component_ids[columns])
        )
        left, right = filter_pairs_by_signature(
            signatures[rows], signatures[columns], left, right, needed
        )
        if len(left):
            members, pairs = np.unique(
                np.append(left + rows.start, right + columns.start), return_inverse=True
            )
            yield members, pairs.reshape(2, -1)


def _prune_tiles(
    needed: list[int], batch: pa.RecordBatch, tiles: Iterator[Tile]
) -> Iterator[dict[str, np.ndarray]]:
    columns = {
        name: batch[name].to_numpy()
        for name in ("bucket", "tile", "side", "node", "known")
    }
    for members, _ in _tile_candidate_pairs(needed, batch, tiles):
        yield {name: column[members] for name, column in columns.items()}


def _verify_tiles(
    settings: MinHashConfig,
    needed: list[int],
    batch: pa.RecordBatch,
    tiles: Iterator[Tile],
) -> Iterator[dict[str, np.ndarray]]:
    for members, pairs in _tile_candidate_pairs(needed, batch, tiles):
        edges = pairs[
            :, meets_jaccard_threshold(settings, batch["text"].take(members), *pairs)
        ]
        yield dict(
            zip(
                ("node", "other"),
                to_star_edges(batch["known"].to_numpy()[members[edges]]),
            )
        )


def _verify_pairs(
    settings: MinHashConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", MAX_BATCH_BYTES // 16):
        texts = pa.concat_arrays([batch["text"], batch["other_text"]])
        indices = np.arange(len(batch))
        yield batch.select(["node", "other"]).filter(
            meets_jaccard_threshold(settings, texts, indices, indices + len(batch))
        )


def meets_jaccard_threshold(
    settings: MinHashConfig, texts: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs ``texts[left]``, ``texts[right]`` whose Jaccard similarity meets the threshold.

    ``left`` must be sorted ascending, and the shingle sets within each pair must differ. The result is exact:
    words and shingles are dictionary-encoded rather than hashed, and the comparison uses integer arithmetic.
    """
    words, offsets = word_hashes(
        pc.ascii_lower(texts), defaultdict(count().__next__).__getitem__
    )
    shingles = sliding_reduce(
        lambda a, b: np.unique(a << 32 | b, return_inverse=True)[1],
        words,
        settings.shingle_words,
    )
    n_windows = np.maximum(np.diff(offsets) - settings.shingle_words + 1, 0)
    doc_indices = np.repeat(np.arange(len(texts)), n_windows)
    entries = np.sort(
        doc_indices << 32
        | shingles[offsets[doc_indices] + segment_positions(n_windows)].astype(np.int64)
    )
    entries = entries[np.diff(entries, prepend=-1) > 0]
    sizes = np.bincount(entries >> 32, minlength=len(texts))
    shingle_sets = np.split(entries & 0xFFFFFFFF, np.cumsum(sizes[:-1]))

    n_shared = np.zeros(len(left), np.int64)
    in_left = np.zeros(len(shingles) + 1, bool)
    for left_set, (start, stop) in zip(
        shingle_sets, pairwise(lengths_to_offsets(np.bincount(left)).tolist())
    ):
        in_left[left_set] = True
        n_shared[start:stop] = [
            np.count_nonzero(in_left[shingle_sets[right_idx]])
            for right_idx in right[start:stop].tolist()
        ]
        in_left[left_set] = False
    numerator, denominator = (
        Fraction(settings.threshold).limit_denominator(1_000_000).as_integer_ratio()
    )
    return (n_shared > 0) & (
        denominator * n_shared >= numerator * (sizes[left] + sizes[right] - n_shared)
    )

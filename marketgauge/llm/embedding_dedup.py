"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean distance. Each hash table buckets a vector by a
few quantized Gaussian projections, and cosine similarity is computed only for vectors that share a bucket.

The tables store a 32-byte SimHash signature (Charikar, 2002) instead of the vector. Signatures filter out random
collisions, so vectors are joined in once, after all tables, and only for buckets where they have a candidate pair.
The number of projections is tuned on sampled pairwise distances, because embeddings often share a common direction.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.arrays import to_binary_array, flat_values, to_list_array, mix
from marketgauge.llm.components import local_connected_components, connected_components
from marketgauge.llm.corpus import deduplicate_by_key
from marketgauge.llm.tiles import (
    Tile,
    compare_tiles,
    filter_tiles,
    assign_tiles_keep_singletons,
)
from marketgauge.operators.joins import salted_join
from marketgauge.runtime.batches import Batches
from marketgauge.runtime.workspace import TableWriter, save_step, scratch_tables

HASHED = "node long, dimensions int, met long, signs binary, buckets array<long>"
LINKED = "node long, other long, n_links long"
BUCKET = ["bucket", "table", "dimensions"]
# Quantization cell width, as a multiple of the distance at the threshold.
CELL_WIDTH = 4.0
# Approximate cost of shuffling one signature to one hash table, measured in signature comparisons.
TABLE_COST = 64
SAMPLED_VECTORS, MAX_PROJECTIONS = 1_000, 40
# Operands are rounded to this grid so that dot products are exact and every task assigns a vector the same bucket.
GRID = 2.0**-20
HASHED_ROWS = 2_048
RECHECKED_TABLES = 8
# Each hash table shuffles a copy of the signatures, so cap the tables per pass to limit disk usage.
TABLES_PER_PASS = 12
SIGN_WORDS, WORD_BITS = 4, 64
# Fraction of the false-negative budget allocated to the Hamming filter; the hash tables get the rest.
SIGN_SHARE = 0.1

IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PStableLSH:
    """``n_tables`` hash functions, each combining ``n_projections`` values of ``floor((a . x + b) / width)``."""

    threshold: float
    width: float
    n_projections: int
    n_tables: int
    seed: int
    _drawn: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        threshold: float,
        miss_probability: float,
        seed: int = 0,
        distances: Mapping[float, float] | None = None,
    ) -> PStableLSH:
        """Size the tables so that a pair at the threshold is missed with at most ``miss_probability``.

        Closer pairs are missed far less often. More projections give smaller buckets but require more tables, so
        the cheapest count is chosen using ``distances``, which maps each distance to its fraction of pairs. If it
        is omitted, vectors are assumed to be orthogonal.
        """
        radius = max(math.sqrt(2 - 2 * threshold), 0.01)
        width = CELL_WIDTH * radius
        collision_probs = {
            _collision_probability(width / dist): frac
            for dist, frac in (distances or {math.sqrt(2): 1}).items()
        }

        def required_tables(n_projections: int) -> int:
            return math.ceil(
                math.log(miss_probability)
                / math.log1p(-(_collision_probability(CELL_WIDTH) ** n_projections))
            )

        def estimate_cost(n_projections: int) -> float:
            expected_collisions = n_vectors * sum(
                frac * prob**n_projections for prob, frac in collision_probs.items()
            )
            return required_tables(n_projections) * (TABLE_COST + expected_collisions)

        n_projections = min(range(1, MAX_PROJECTIONS + 1), key=estimate_cost)
        return cls(
            threshold, width, n_projections, required_tables(n_projections), seed
        )

    def buckets(self, unit_vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return bucket ids with one row per vector and one column per hash table in ``tables``."""
        selected = slice(
            tables.start * self.n_projections, tables.stop * self.n_projections
        )
        directions, shifts = self._projections(unit_vectors.shape[1])
        cells = np.floor(
            (_quantize(unit_vectors) @ directions[selected].T + shifts[selected])
            / self.width
        ).astype(np.int64)
        buckets = np.ones((len(cells), len(tables)), np.uint64)
        for projection in range(self.n_projections):
            buckets = mix(
                buckets, cells[:, projection :: self.n_projections].view(np.uint64)
            )
        return buckets.view(np.int64)

    def _projections(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            count = self.n_tables * self.n_projections
            directions = _quantize(rng.standard_normal((count, dimensions)))
            self._drawn[dimensions] = directions, rng.uniform(0, self.width, count)
        return self._drawn[dimensions]


@dataclass(frozen=True)
class HammingFilter:
    """Rejects pairs whose Hamming distance over the first ``n + 1`` signature words exceeds ``limits[n]``."""

    limits: tuple[int, ...]
    seed: int

    @classmethod
    def sized_for(
        cls, threshold: float, miss_probability: float, seed: int = 0
    ) -> HammingFilter:
        """Set limits that reject a pair at the threshold with at most ``miss_probability``, given P(bit differs) = angle / pi."""
        p_diff = max(math.acos(threshold), 0.01) / math.pi
        limits = []
        for n_bits in range(WORD_BITS, (SIGN_WORDS + 1) * WORD_BITS, WORD_BITS):
            pmf = [
                math.comb(n_bits, n) * p_diff**n * (1 - p_diff) ** (n_bits - n)
                for n in range(n_bits + 1)
            ]
            tail_probs = np.cumsum(pmf[:0:-1])[::-1]
            limits.append(
                int(np.count_nonzero(tail_probs > miss_probability / SIGN_WORDS))
            )
        return cls(tuple(limits), seed)

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's SimHash signature, using random hyperplanes independent of the LSH projections."""
        dimensions = unit_vectors.shape[1]
        planes = np.random.default_rng([self.seed, dimensions, 1]).standard_normal(
            (dimensions, SIGN_WORDS * WORD_BITS)
        )
        return np.packbits(
            _quantize(unit_vectors) @ _quantize(planes) > 0, axis=1
        ).view(np.uint64)

    def passing(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> IndexPairs:
        """Return the index pairs for which ``signatures[left]`` and ``signatures[right]`` are within every limit."""
        hamming_dist = np.zeros(len(left), np.int16)
        for word, limit in zip(signatures.T, self.limits):
            hamming_dist += np.bitwise_count(word[left] ^ word[right])
            within_limit = np.flatnonzero(hamming_dist <= limit)
            left = left[within_limit]
            right = right[within_limit]
            hamming_dist = hamming_dist[within_limit]
        return left, right


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_probability: float = 1e-4,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two vectors are linked only if their double-precision cosine similarity is at least ``threshold``. A pair at
    the threshold is missed with at most ``miss_probability``, across the hash tables and Hamming filter combined.
    ``component_id`` is the smallest id in the connected component, and that vector is kept. Exact duplicates are
    hashed and compared once, but every copy counts towards ``n_links``.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, is never linked; nor are
    vectors of different dimensions. Null and duplicate ids are handled as in ``deduplicate_by_key``. Other columns
    are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError("threshold and miss_probability must lie between 0 and 1")
    vectors = deduplicate_by_key(
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding"),
        "vec_id",
        "embedding",
    )
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )

    with scratch_tables(embeddings.sparkSession) as save:
        by_embedding = vectors.filter(is_valid).groupBy("embedding")
        distinct_df = save(
            by_embedding.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        n_vectors = distinct_df.count()
        lsh_miss_prob = (1 - SIGN_SHARE) * miss_probability
        hashes = PStableLSH.sized_for(
            n_vectors,
            threshold,
            lsh_miss_prob,
            seed,
            sample_distance_distribution(distinct_df, n_vectors),
        )
        signs = HammingFilter.sized_for(threshold, SIGN_SHARE * miss_probability, seed)
        tables = range(hashes.n_tables)
        passes = [tables[i : i + TABLES_PER_PASS] for i in tables[::TABLES_PER_PASS]]
        candidates = reduce(
            DataFrame.union,
            [
                _find_candidates(distinct_df, hashes, signs, subset, block_rows, save)
                for subset in passes
            ],
        )
        edges = save(
            compare_tiles(
                candidates.join(distinct_df, "node"),
                BUCKET,
                partial(_compute_tile_edges, hashes),
                LINKED,
            )
        )
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        groups = distinct_df.join(degrees, "node", "left").join(
            connected_components(edges, save), "node", "left"
        )
        groups = save(groups.filter("copies > 1 OR n_links > 0"))

        labelled = salted_join(vectors, groups, ["embedding"], ["vec_id"]).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component_id, node, vec_id) AS component_id",
        )
        return save_step(labelled).withColumn(
            "kept", F.col("vec_id") == F.col("component_id")
        )


def sample_distance_distribution(
    vectors: DataFrame, n_vectors: int
) -> dict[float, float]:
    """Return the fraction of pairs per distance, in 0.01 bins, among up to ``SAMPLED_VECTORS`` normalized vectors."""
    node_hash = F.xxhash64("node")
    sample = (
        vectors.filter(F.pmod(node_hash, max(n_vectors, 1)) < SAMPLED_VECTORS)
        .orderBy(node_hash)
        .limit(SAMPLED_VECTORS)
    )
    counts, sample = Counter(), sample.select("embedding").toArrow().combine_chunks()
    for _, unit_vectors in (
        group for batch in sample.to_batches() for group in _group_by_dimension(batch)
    ):
        cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        bins, n_pairs = np.unique(
            np.ceil(100 * np.sqrt(np.maximum(2 - 2 * cosines, 1e-9))),
            return_counts=True,
        )
        counts.update(dict(zip(bins.tolist(), n_pairs.tolist())))
    return {
        distance_bin / 100: n / math.comb(len(sample), 2)
        for distance_bin, n in counts.items()
    }


def _find_candidates(
    distinct_df: DataFrame,
    hashes: PStableLSH,
    signs: HammingFilter,
    tables: range,
    block_rows: int,
    save: TableWriter,
) -> DataFrame:
    """Return the tile assignments in ``tables`` where a ``node`` passes the Hamming filter with another node."""
    with scratch_tables(distinct_df.sparkSession) as save_temp:
        hashed = save_temp(
            distinct_df.mapInArrow(partial(_hash, hashes, signs, tables), HASHED)
        )
        members = hashed.select(
            "*", F.posexplode("buckets").alias("table", "bucket")
        ).drop("buckets")
        members = members.withColumn("table", F.col("table") + tables.start)
        # Pairs with equal ``met`` were already compared in table 0. In table 0 itself, use the node id to skip none.
        members = members.withColumn(
            "met", F.when(F.col("table") > 0, F.col("met")).otherwise(F.col("node"))
        )
        tiles = assign_tiles_keep_singletons(
            members, BUCKET, "node", block_rows, save_temp
        )
        return save(
            filter_tiles(tiles, BUCKET, partial(_filter_candidate_pairs, signs)).drop(
                "met", "signs"
            )
        )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by ``embedding`` length and yield each group with its unit vectors."""
    lengths = batch["embedding"].value_lengths().to_numpy()
    for rows in (
        batch.filter(lengths == dimensions) for dimensions in np.unique(lengths)
    ):
        vectors, norms = _scale_and_compute_norms(
            rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
        )
        yield rows, vectors / norms[:, None]


def _hash(
    hashes: PStableLSH, signs: HammingFilter, tables: range, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in (
        full_batch.slice(i, HASHED_ROWS)
        for full_batch in batches
        for i in range(0, len(full_batch), HASHED_ROWS)
    ):
        for rows, unit_vectors in _group_by_dimension(batch):
            row_offsets = np.arange(len(rows) + 1)
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "dimensions": np.full(len(rows), unit_vectors.shape[1], np.int32),
                    "met": hashes.buckets(unit_vectors, range(1)).ravel(),
                    "signs": to_binary_array(
                        signs.signatures(unit_vectors).ravel(), row_offsets * SIGN_WORDS
                    ),
                    "buckets": to_list_array(
                        hashes.buckets(unit_vectors, tables).ravel(),
                        row_offsets * len(tables),
                    ),
                }
            )


def _filter_candidate_pairs(
    signs: HammingFilter, batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> IndexPairs:
    first_buckets = batch["met"].to_numpy()
    signatures = flat_values(batch["signs"], np.uint64)[0].reshape(-1, SIGN_WORDS)
    is_new = first_buckets[left] != first_buckets[right]
    return signs.passing(signatures, left[is_new], right[is_new])


def _compute_tile_edges(
    hashes: PStableLSH, batch: pa.RecordBatch, tiles: Iterator[Tile]
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each linked vector's degree within a tile and, as ``other``, the smallest id in its local component."""
    values = batch["embedding"].values.to_numpy()
    offsets = batch["embedding"].offsets.to_numpy()
    nodes, copies, tables = (
        batch[name].to_numpy() for name in ("node", "copies", "table")
    )
    for rows, columns in tiles:
        tile = slice(rows.start, columns.stop)
        vectors, norms = _scale_and_compute_norms(
            values[offsets[tile.start] : offsets[tile.stop]].reshape(
                len(nodes[tile]), -1
            )
        )
        n_rows = rows.stop - tile.start
        first_column = columns.start - tile.start
        cosines = (
            vectors[:n_rows]
            @ vectors[first_column:].T
            / np.outer(norms[:n_rows], norms[first_column:])
        )
        left, right = np.nonzero(cosines >= hashes.threshold)
        upper_triangle = left < right + first_column
        if not upper_triangle.any():
            continue
        left = left[upper_triangle]
        right = right[upper_triangle] + first_column

        # Count each pair only in the first hash table where it collides.
        unit_vectors, prior_tables = vectors / norms[:, None], range(tables[tile.start])
        bucket_chunks = (
            hashes.buckets(unit_vectors, prior_tables[i : i + RECHECKED_TABLES])
            for i in prior_tables[::RECHECKED_TABLES]
        )
        for prior_buckets in (
            column for buckets in bucket_chunks for column in buckets.T
        ):
            is_new = prior_buckets[left] != prior_buckets[right]
            left, right = left[is_new], right[is_new]
            if not len(left):
                break
        if len(left):
            ids, local_ids = np.unique(nodes[tile], return_inverse=True)
            n_links = np.bincount(
                local_ids[np.append(left, right)],
                copies[tile][np.append(right, left)],
                len(ids),
            )
            roots = local_connected_components(
                len(ids), local_ids[left], local_ids[right]
            )
            is_linked = n_links > 0
            yield {
                "node": ids[is_linked],
                "other": ids[roots[is_linked]],
                "n_links": n_links[is_linked].astype(np.int64),
            }


def _scale_and_compute_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their L2 norms. Scaling by a power of two is exact and prevents overflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / GRID) * GRID


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide under one projection, where ``ratio`` is cell width / distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )

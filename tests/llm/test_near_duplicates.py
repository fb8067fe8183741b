"""Tests for near-duplicate detection of documents and vectors, and the underlying tiling and connected components."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from marketgauge.llm import embedding_dedup
from marketgauge.llm.components import connected_components
from marketgauge.llm.embedding_dedup import (
    HammingFilter,
    PStableLSH,
    embedding_groups,
    sample_distance_distribution,
)
from marketgauge.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    filter_pairs_by_signature,
    prune_skewed_buckets,
)
from marketgauge.llm.tiles import (
    assign_tiles,
    filter_tiles,
    assign_tiles_keep_singletons,
)
from marketgauge.runtime.workspace import save_step, create_small_dataframe
from tests.comparing import assert_same_rows
from tests.conftest import session_settings
from tests.event_log import recorded
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    assign_doc_ids,
    generate_text,
    make_dirty_rows,
    with_clashing_columns,
)


def test_connected_components_assigns_min_id_to_chains_and_stars_spanning_tasks(spark):
    nodes = random.Random(1).sample(range(-500, 500), 200)
    edges = [
        *pairwise(nodes[:120]),
        *((999, node) for node in nodes[120:190]),
        (7_000, 7_000),
    ]
    actual_df = connected_components(
        create_small_dataframe(spark, edges + edges[:9], "node long, other long"),
        save_step,
        50,
    )
    expected = brute_force.components([*nodes, 999, 7_000], edges)
    assert_same_rows(
        actual_df,
        [(node, min_id) for node, min_id in expected.items() if node != min_id],
    )


def test_tiles_cover_each_candidate_pair_once_and_skip_pairs_within_large_known_group(
    spark,
):
    groups = {node: 0 if node < 300 else node for node in range(312)}
    rows = [(1, *member) for member in groups.items()] + [
        (2, 0, 0),
        (2, 1, 0),
        (3, 311, 311),
    ]
    members_df = create_small_dataframe(
        spark, rows, "bucket long, node long, known long"
    )
    tiled_rows = assign_tiles(
        members_df, ["bucket"], "node", 5, save_step, group="known"
    ).collect()
    assert {row.bucket for row in tiled_rows} == {1} and len(tiled_rows) < 6 * len(
        groups
    )

    pair_counts = Counter()
    for tile in {row.tile for row in tiled_rows}:
        tile_members, is_diagonal = [
            row for row in tiled_rows if row.tile == tile
        ], len(set(divmod(tile, 1 << 32))) == 1
        pair_counts.update(
            frozenset((a.node, b.node))
            for a, b in combinations(tile_members, 2)
            if is_diagonal or a.side != b.side
        )
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(groups, 2) if max(pair) >= 300
    )


def test_filter_tiles_matches_across_blocks_of_skewed_bucket_but_not_across_buckets(
    spark, either_limits
):
    def filter_adjacent_pairs(batch, left, right):
        nodes = batch["node"].to_numpy()
        is_adjacent = abs(nodes[left] - nodes[right]) <= 1
        return left[is_adjacent], right[is_adjacent]

    matched_rows = [
        (1, node + offset) for node in range(0, 100, 10) for offset in (0, 1)
    ] + [(2, 7), (2, 8)]
    unmatched_rows = [(1, node) for node in range(200, 400, 5)] + [(2, 201), (3, 9)]
    members_df = create_small_dataframe(
        spark, matched_rows + unmatched_rows, "bucket long, node long"
    )
    tiled_df = assign_tiles_keep_singletons(
        members_df, ["bucket"], "node", 8, save_step
    )
    assert (
        max(Counter((row.bucket, row.tile) for row in tiled_df.collect()).values()) < 30
    )
    assert_same_rows(
        filter_tiles(tiled_df, ["bucket"], filter_adjacent_pairs).select(
            "bucket", "node"
        ),
        matched_rows,
    )


def test_near_duplicate_groups_match_brute_force(spark):
    original = generate_text(200, "original")
    shared_prefix = generate_text(60, "shared")
    edit_chain = [generate_text(150, "drift")]
    for step in range(12):
        edit_chain.append(edited(edit_chain[-1], 3, step))
    words = generate_text(44, "edge").split()
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[:4],
            *(
                "ONE",
                "É",
                "é",
                "a b c d",
                "A\tb\nc  d",
                "a b c d a",
                "x x x x x",
                "x x x x x x x",
                "x x x x",
            ),
            # 40, 30 and 22 shingles give Jaccard similarities exactly at the threshold and just below it.
            *(" ".join(words[:length]) for length in (44, 34, 26)),
            *edit_chain,
            *[original] * 20,
            *(
                edited(original, n_edits, (n_edits, variant))
                for n_edits in (1, 4, 6, 7)
                for variant in range(10)
            ),
            *(f"{shared_prefix} {generate_text(15, seed)}" for seed in range(25)),
            *(
                generate_text(30_000, "long"),
                edited(generate_text(30_000, "long"), 300, 0),
            ),
        ]
    )
    actual_df = near_duplicate_groups(
        documents(spark, make_dirty_rows(texts)), MinHashConfig(block_rows=6)
    )
    assert_same_rows(actual_df, brute_force.near_duplicate_groups(texts))


def test_bucket_skewed_by_boilerplate_keeps_only_unresolved_candidates(spark):
    texts = {
        node: f"{generate_text(40, 'notice')} {generate_text(60, node)}"
        for node in range(30)
    }
    # 30 is a near-duplicate of 0 and already in its group; 31 is a near-duplicate of 1 but not yet grouped.
    texts |= {30: edited(texts[0], 1, 0), 31: edited(texts[1], 1, 0)}
    rows = [(7, len(texts), node, 0 if node == 30 else node) for node in texts] + [
        (8, 2, 5, 5),
        (8, 2, 6, 6),
    ]
    members_df = create_small_dataframe(
        spark, rows, "bucket long, n long, node long, known long"
    )
    texts_df = create_small_dataframe(
        spark, list(texts.items()), "node long, text string"
    )
    candidates_df = prune_skewed_buckets(
        members_df, texts_df, MinHashConfig(block_rows=5), save_step
    )
    assert_same_rows(
        candidates_df.select("bucket", "node"), [(7, 1), (7, 31), (8, 5), (8, 6)]
    )


@pytest.mark.parametrize(
    "similarity, least, most", [(0.75, 1, 1), (0.9, 1, 1), (0.5, 0, 0.001), (0.1, 0, 0)]
)
def test_signature_filter_keeps_similar_pairs_and_prunes_dissimilar_pairs(
    similarity, least, most
):
    rng = np.random.default_rng(2)
    indices = np.arange(5_000)
    left_signatures, random_signatures = rng.integers(
        256, size=(2, len(indices), 256), dtype=np.uint8
    )
    right_signatures = np.where(
        rng.random(left_signatures.shape) < similarity,
        left_signatures,
        random_signatures,
    )
    passing_indices, _ = filter_pairs_by_signature(
        left_signatures,
        right_signatures,
        indices,
        indices,
        MinHashConfig().matches_needed(),
    )
    assert least <= len(passing_indices) / len(indices) <= most


def test_lower_miss_probability_uses_more_bands_and_requires_fewer_matches():
    low_recall = MinHashConfig(miss_probability=1e-2)
    high_recall = MinHashConfig(miss_probability=1e-8)
    assert low_recall.n_bands < high_recall.n_bands
    assert all(
        a > b for a, b in zip(low_recall.matches_needed(), high_recall.matches_needed())
    )


def make_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to the input unit vector."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_embedding_groups_and_neighbour_counts_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base_vectors = [
        vector / np.linalg.norm(vector) for vector in rng.standard_normal((60, 24))
    ]
    chain = [base_vectors[0]]
    for _ in range(10):
        chain.append(make_vector_at_cosine(chain[-1], 0.96, rng))
    cluster = [make_vector_at_cosine(base_vectors[1], 0.975, rng) for _ in range(40)]
    near_threshold = [
        make_vector_at_cosine(base_vectors[2], cosine, rng)
        for cosine in (0.95 + 1e-9, 0.95 - 1e-9)
    ]
    scaled = [base_vectors[3] * factor for factor in (1, 1, 1, 1e300, 1e-300, -1)]
    invalid = [None, [], [0.0] * 24, [1.0, None], [1.0, math.nan], [1.0, -math.inf]] * 2
    low_dimensional = [[1.0, 0.0], [1.0, -0.0], [1.0, 0.1], [1.0, 0.0, 0.0]]
    vectors = assign_doc_ids(
        invalid
        + low_dimensional
        + [
            vector.tolist()
            for vector in base_vectors + chain + cluster + near_threshold + scaled
        ]
    )

    vectors_df = with_clashing_columns(
        create_small_dataframe(
            spark, make_dirty_rows(vectors), "vec_id long, embedding array<double>"
        )
    )
    actual_df = embedding_groups(vectors_df, miss_probability=1e-7, block_rows=16)
    assert_same_rows(actual_df, brute_force.embedding_groups(vectors))


def measure_shuffle_amplification(spark, log_dir) -> float:
    """Return the ratio of shuffle bytes written by `embedding_groups` to the size of its input vectors."""
    rng = np.random.default_rng(5)
    vectors = [
        vector / np.linalg.norm(vector) for vector in rng.standard_normal((600, 512))
    ]
    vectors += [make_vector_at_cosine(vector, 0.97, rng) for vector in vectors[:10]]
    rows = [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)]
    vectors_df = save_step(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )
    with recorded(spark, log_dir) as run:
        duplicate_rows = embedding_groups(vectors_df).filter("NOT kept").collect()
    assert_same_rows(
        duplicate_rows, [(600 + vec_id, 1, vec_id, False) for vec_id in range(10)]
    )
    return (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in run.tasks
        )
        / np.array(vectors).nbytes
    )


def test_high_dimensional_vectors_are_not_shuffled_per_hash_table(spark, tmp_path):
    assert measure_shuffle_amplification(spark, tmp_path / "events") < 5


def test_extra_passes_do_not_increase_shuffle_volume(spark, tmp_path, monkeypatch):
    amplification = {}
    for tables_per_pass in (100, 3):
        monkeypatch.setattr(embedding_dedup, "TABLES_PER_PASS", tables_per_pass)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            amplification[tables_per_pass] = measure_shuffle_amplification(
                spark, tmp_path / str(tables_per_pass)
            )
    assert amplification[3] < 1.05 * amplification[100]


def test_distance_sampling_preserves_recall_and_shrinks_buckets_for_anisotropic_vectors(
    spark,
):
    rng, n_vectors = np.random.default_rng(8), 100_000
    vectors = np.array(
        [
            make_vector_at_cosine(np.eye(64)[0], math.sqrt(0.7), rng)
            for _ in range(1_500)
        ]
    )
    near_duplicates = np.array(
        [make_vector_at_cosine(vector, 0.95, rng) for vector in vectors]
    )
    vectors_df = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), "node long, embedding array<double>"
    )
    estimated_bucket_sizes = []
    for distances in (None, sample_distance_distribution(vectors_df, len(vectors))):
        lsh = PStableLSH.sized_for(
            n_vectors, 0.95, miss_probability=0.01, distances=distances
        )
        buckets, duplicate_buckets = (
            lsh.buckets(batch, range(lsh.n_tables))
            for batch in (vectors, near_duplicates)
        )
        assert (buckets == duplicate_buckets).any(axis=1).mean() > 0.97
        estimated_bucket_sizes.append(n_vectors * (buckets[1:] == buckets[:-1]).mean())
    assert estimated_bucket_sizes[0] > 500 and estimated_bucket_sizes[1] < 100


def test_drop_near_duplicates_keeps_null_and_blank_texts_and_all_columns(spark):
    texts = {
        1: None,
        2: None,
        3: "",
        4: "",
        5: " ",
        6: generate_text(50, 0),
        7: generate_text(50, 0),
        8: generate_text(50, 1),
    }
    deduplicated_df = drop_near_duplicates(documents(spark, make_dirty_rows(texts)))
    assert_same_rows(
        deduplicated_df,
        documents(
            spark, {doc_id: text for doc_id, text in texts.items() if doc_id != 7}
        ),
    )


@pytest.mark.parametrize(
    "cosine, least, most", [(0.95, 0.99, 1), (0.99, 1, 1), (0.6, 0, 0.001), (0, 0, 0)]
)
def test_hamming_filter_keeps_similar_pairs_and_prunes_false_positives(
    cosine, least, most
):
    rng = np.random.default_rng(6)
    hamming_filter = HammingFilter.sized_for(0.95, miss_probability=0.01)
    indices = np.arange(5_000)
    vectors = [
        vector / np.linalg.norm(vector)
        for vector in rng.standard_normal((len(indices), 64))
    ]
    signatures = hamming_filter.signatures(
        np.array(
            vectors + [make_vector_at_cosine(vector, cosine, rng) for vector in vectors]
        )
    )
    assert (
        least
        <= len(hamming_filter.passing(signatures, indices, indices + len(indices))[0])
        / len(indices)
        <= most
    )


@pytest.mark.parametrize("n_vectors", [10**3, 10**6, 10**9])
def test_lsh_maintains_recall_and_small_buckets_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(4)
    lsh = PStableLSH.sized_for(n_vectors, 0.95, miss_probability=0.01)
    vectors = rng.standard_normal((2_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near_duplicates = np.array(
        [make_vector_at_cosine(vector, 0.95, rng) for vector in vectors]
    )
    buckets, duplicate_buckets = (
        lsh.buckets(batch, range(lsh.n_tables)) for batch in (vectors, near_duplicates)
    )
    assert (buckets == duplicate_buckets).any(axis=1).mean() > 0.97
    assert (buckets[1:] == buckets[:-1]).mean() <= 100 / n_vectors + 1e-5

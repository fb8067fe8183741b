"""Tests for splitting documents into pieces and bin-packing them into sequences."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from marketgauge.llm.packing import assemble_sequences, pack_documents, pack_pieces
from marketgauge.llm.packing_plan import (
    best_fit_decreasing,
    split_into_equal_groups,
    plan_sequences,
)
from marketgauge.runtime.limits import get_compute_partition_count
from marketgauge.runtime.workspace import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.conftest import session_settings
from tests.event_log import recorded
from tests.llm.brute_force import assert_gapless, pack_token_ids
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    make_dirty_rows,
    with_clashing_columns,
)


def validate_and_count_sequences(plan, counts, capacity) -> int:
    """Assert that the plan packs each piece exactly once without exceeding capacity, and return the sequence count."""
    packed_counts = Counter()
    for pattern in plan:
        assert (
            0
            <= pattern.room
            == capacity - sum(length * repeats for length, repeats in pattern.parts)
            < capacity
        )
        for length, repeats in pattern.parts:
            packed_counts[length] += repeats * pattern.count
    assert packed_counts == Counter(counts)
    return sum(pattern.count for pattern in plan)


def test_groups_have_equal_cardinality_and_round_up():
    groups = split_into_equal_groups({9: 1, 8: 4, 7: 1, 5: 2, 4: 1}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 2), (7, 1)],
        5: [(5, 2), (4, 1)],
    }


def test_plan_sequences_finds_optimum_on_best_fit_worst_case():
    counts = {51: 600, 27: 600, 26: 600, 23: 1_200}
    assert (
        validate_and_count_sequences(best_fit_decreasing([], counts, 100), counts, 100)
        == 1_100
    )
    assert validate_and_count_sequences(plan_sequences(counts, 100), counts, 100) < 910
    # With five groups, none of these lengths need rounding.
    assert (
        validate_and_count_sequences(
            plan_sequences(counts, 100, [(1 / 5, 5)]), counts, 100
        )
        == 900
    )


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_on_counts_matches_per_piece_best_fit(seed):
    rng = random.Random(seed)
    remaining_capacities = []
    lengths = rng.choices(rng.sample(range(1, 41), 8), k=60)
    for length in sorted(lengths, reverse=True):
        remaining_capacities.append(40)
        remaining_capacities[
            remaining_capacities.index(
                min(
                    remaining
                    for remaining in remaining_capacities
                    if remaining >= length
                )
            )
        ] -= length
    plan = best_fit_decreasing([], Counter(lengths), 40)
    assert sorted(
        pattern.room for pattern in plan for _ in range(pattern.count)
    ) == sorted(remaining for remaining in remaining_capacities if remaining < 40)
    assert (
        validate_and_count_sequences(plan_sequences(Counter(lengths), 40), lengths, 40)
        <= validate_and_count_sequences(plan, lengths, 40) + 1
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = (
        np.random.default_rng(6).lognormal(6.3, 0.9, 200_000).astype(int) % 2_048 + 1
    )
    counts = {length: n * 100_000 for length, n in Counter(lengths.tolist()).items()}
    plan = plan_sequences(counts, 2_048)
    assert len(plan) < 10_000
    assert (
        validate_and_count_sequences(plan, counts, 2_048)
        < 1.005 * sum(length * n for length, n in counts.items()) / 2_048
    )


def test_splits_only_oversized_documents_and_packs_every_token(
    spark, word_tokenizer, word_library
):
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            "a " * 63,
            "a " * 64,
            generate_text(3_000, 0),
            *(generate_text(n % 23, n) for n in range(120)),
        ]
    )
    pieces = pack_documents(
        documents(spark, make_dirty_rows(texts)), word_tokenizer, capacity=64
    ).collect()

    expected = []
    for doc_id, text in texts.items():
        token_ids = [*word_library.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), 64):
            piece_bytes = pack_token_ids(token_ids[start : start + 64])
            expected.append(
                (
                    doc_id,
                    start // 64,
                    start,
                    len(piece_bytes) // 4,
                    zlib.crc32(piece_bytes),
                    piece_bytes,
                )
            )
    assert_same_rows([piece[:6] for piece in pieces], expected)
    assert (
        assert_gapless(pieces, 64)
        <= math.ceil(sum(piece.length for piece in pieces) / 64) + 2
    )


def test_packs_every_duplicate_piece_and_rejects_invalid_lengths(spark):
    def make_pieces_df(*rows):
        return with_clashing_columns(
            create_small_dataframe(spark, rows, "doc_id long, piece int, length long")
        )

    packed_rows = pack_pieces(
        make_pieces_df(*[(1, 0, 3)] * 7, (None, None, 1)), capacity=10
    ).collect()
    assert (
        len(packed_rows) == 8
        and assert_gapless(packed_rows, 10) == 3
        and packed_rows[0].band == "extra"
    )
    with pytest.raises(ValueError, match="3 pieces are not from 1 to 10 tokens"):
        pack_pieces(
            make_pieces_df((1, 0, 11), (2, 0, 0), (3, 0, None), (4, 0, 10)), capacity=10
        )


def test_equal_length_pieces_are_distributed_evenly_across_tasks(spark, tmp_path):
    pieces_df = spark.range(8_000).selectExpr(
        "id DIV 100 AS doc_id", "int(id % 100) AS piece", "10L AS length"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), recorded(
        spark, tmp_path / "events"
    ) as run:
        packed_rows = pack_pieces(pieces_df, capacity=10).collect()
    assert assert_gapless(packed_rows, 10) == 8_000
    assert run.most_rows_shuffled_to_a_task < 1.1 * 8_000 / get_compute_partition_count(
        pieces_df
    )


def test_assemble_sequences_orders_pieces_pads_and_raises_on_overflow(spark):
    rows = [
        (7, 0, 1, 2, pack_token_ids([70_000, 3])),
        (8, 0, 0, 1, pack_token_ids([1])),
        (None, 1, 0, 4, pack_token_ids([4, 5, 6, 7])),
    ]
    pieces_df = create_small_dataframe(
        spark,
        rows,
        "doc_id long, sequence_id long, offset long, length long, ids binary",
    )
    sequences = assemble_sequences(
        with_clashing_columns(pieces_df), capacity=4, pad_id=9
    ).collect()
    assert sorted(map(tuple, sequences)) == [
        (0, 3, pack_token_ids([1, 70_000, 3, 9]), [8, 7], [0, 1]),
        (1, 4, pack_token_ids([4, 5, 6, 7]), [None], [0]),
    ]
    assert assemble_sequences(pieces_df.limit(0)).collect() == []
    with pytest.raises(PySparkException, match="over 3 tokens"):
        assemble_sequences(pieces_df, capacity=3).collect()

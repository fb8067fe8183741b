"""Tests for grouping spelling variants. All words and misspellings are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from marketgauge.llm.spelling_variants import (
    CELL_KEYS,
    assign_blocking_keys,
    document_words,
    group_spelling_variants,
)
from marketgauge.runtime.workspace import save_step, create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.brute_force import extract_latin_words, spelling_groups
from tests.llm.builders import EDGE_CASE_TEXTS, documents, with_clashing_columns


def make_occurrences_df(spark, words):
    rows = [(word, 0, "x") for word in words]
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "word string, n int, form string")
    )


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ÉCOLE-Straße2×x Āb"]),
        (None, "Twice"),
        (None, "Twice"),
    ]
    words_df = document_words(documents(spark, rows))
    assert_same_rows(
        words_df,
        [(doc_id, word) for doc_id, text in rows for word in extract_latin_words(text)],
    )
    assert extract_latin_words("ÉCOLE-Straße2×x Āb") == ["École", "straße", "×x", "b"]


def test_variants_resolve_to_root_with_lexicographic_tie_break(spark):
    long_word = "ab" * 20_000
    counts = {
        "markets": 625,
        "market": 125,
        "marcet": 25,
        "marcett": 5,
        "marekt": 5,
        "markex": 4,
        "marke": 999,
    }
    counts |= {"flower": 25, "flowér": 25, "flowzr": 5, "barley": 24, "barlex": 5}
    counts |= {long_word: 25, long_word[1:]: 5, None: 9, "": 9}
    expected = [
        ("markets", None, "markets", 625, 1, None),
        ("market", "markets", "markets", 125, 2, 625),
        ("marcet", "market", "markets", 25, 2, 125),
        ("marcett", "marcet", "markets", 5, 1, 25),
        ("marekt", None, "marekt", 5, 0, None),
        ("flower", None, "flower", 25, 2, None),
        ("flowér", None, "flowér", 25, 2, None),
        ("flowzr", "flower", "flower", 5, 2, 25),
        ("barley", None, "barley", 24, 1, None),
        ("barlex", None, "barlex", 5, 1, None),
        (long_word, None, long_word, 25, 1, None),
        (long_word[1:], long_word, long_word, 5, 1, 25),
    ]
    assert_same_rows(
        group_spelling_variants(make_occurrences_df(spark, Counter(counts).elements())),
        expected,
    )


@pytest.mark.parametrize("block_rows", [24, 2_048])
def test_anagrams_dense_neighbours_and_large_alphabet_match_brute_force(
    spark, block_rows
):
    rng = random.Random(4)
    rare_chars = [*map(chr, range(0x4E00, 0x4F40)), *"🙂\\]^-\n\0"]
    base_words = [
        *map("".join, permutations("abcde")),
        *("".join(rng.choices("abc", k=1 + i % 7)) for i in range(500)),
    ]
    base_words += [f"ab{char}{rng.choice(['', 'c', char])}" for char in rare_chars]
    words = [word for word in base_words for _ in range(rng.choice([1, 1, 1, 5, 25]))]
    groups_df = group_spelling_variants(
        make_occurrences_df(spark, words),
        min_length=1,
        min_count=1,
        block_rows=block_rows,
    )
    assert_same_rows(groups_df, spelling_groups(words, min_length=1, min_count=1))


def test_blocking_avoids_skew_and_preserves_pairs_for_words_missing_a_letter_group(
    spark,
):
    # The two long words put y and z in their own letter groups, forcing all other letters into the third.
    rng, block_rows = random.Random(5), 64
    short_words = [
        "".join(rng.choices("abcdefgh", k=rng.choice([6, 7]))) for _ in range(3_000)
    ]
    short_words += [
        word[:pos] + rng.choice(["", "a"]) + word[pos + 1 :]
        for word in short_words[:100]
        for pos in range(8)
    ]
    words = {
        "y" * 50_000,
        "z" * 50_000,
        *(word for word in short_words if len(word) >= 6),
    }

    vocabulary_df = create_small_dataframe(
        spark, [(word, 1) for word in words], "word string, n long"
    )
    blocked_df = assign_blocking_keys(vocabulary_df, block_rows, save_step)
    assert (
        blocked_df.groupBy(*CELL_KEYS).count().agg({"count": "max"}).first()[0]
        <= 2 * block_rows
    )
    groups_df = group_spelling_variants(
        make_occurrences_df(spark, words), min_count=1, block_rows=block_rows
    )
    assert_same_rows(
        groups_df.filter("length(word) < 9"),
        spelling_groups([w for w in words if len(w) < 9], min_count=1),
    )


def test_handles_empty_input_and_single_letter_alphabet_and_rejects_invalid_dominance(
    spark,
):
    assert group_spelling_variants(document_words(documents(spark, {}))).collect() == []
    groups_df = group_spelling_variants(make_occurrences_df(spark, ["aaaaaa"] * 5))
    assert_same_rows(groups_df, [("aaaaaa", None, "aaaaaa", 5, 0, None)])
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(make_occurrences_df(spark, []), dominance=1)

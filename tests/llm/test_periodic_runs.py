"""Tests for detecting and removing periodic word runs. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketgauge.llm.periodic_runs import (
    RunCriteria,
    collapse_periodic_runs,
    find_runs,
    remove_periodic_runs,
)
from marketgauge.llm.queries import periodic_run_summary
from tests.comparing import assert_same_rows
from tests.llm.brute_force import collapsed, find_periodic_runs, sha256, split_words
from tests.llm.builders import EDGE_CASE_TEXTS, documents, generate_text


def find_run_tuples(
    symbols: list[int], criteria: RunCriteria = RunCriteria()
) -> list[tuple]:
    return list(
        map(
            tuple,
            find_runs(
                np.array(symbols, np.uint64), np.array([0, len(symbols)]), criteria
            ).tolist(),
        )
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a three-symbol alphabet, truncated at random positions."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 4))
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[
        : int(len(unit) * rng.uniform(2.5, 5.5))
    ] + generate_nested_repeats(rng, 0)


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(st.integers(), st.integers(0, 3), st.integers(1, 12), st.integers(3, 5))
def test_nested_and_overlapping_runs_match_brute_force(
    seed, depth, min_words, min_repeats
):
    symbols = generate_nested_repeats(random.Random(seed), depth)
    assert find_run_tuples(
        symbols, RunCriteria(min_words, min_repeats)
    ) == find_periodic_runs(symbols, min_words, min_repeats)


@pytest.mark.parametrize("min_repeats", [3, 4, 7])
def test_min_repeats_boundary_holds_for_every_period(min_repeats):
    criteria = RunCriteria(min_repeats=min_repeats)
    for period in range(2, 270):
        run = list(range(period)) * min_repeats
        assert find_run_tuples(run, criteria) == [(0, len(run), period)]
        assert find_run_tuples([999, *run[1:], 998], criteria) == []


def test_million_word_input_runs_in_subquadratic_time():
    unit = [0] * 249_999 + [1]
    assert find_run_tuples(unit * 4) == [
        (0, 249_999, 1),
        (0, 10**6, 250_000),
        *[(250_000 * n, 249_999, 1) for n in (1, 2, 3)],
    ]


def test_scans_full_text_and_runs_do_not_cross_document_boundaries(spark):
    rng = random.Random(3)
    repeated_text = generate_text(700, "loop")
    nested_texts = [
        " \n".join(map(str, generate_nested_repeats(rng, 3))) for _ in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *nested_texts,
        *["a a a"] * 9,
        "a A a a a a",
        f"{generate_text(9_000, 0)} {f'{repeated_text} ' * 4}end",
    ]
    rows = [*enumerate(texts), (None, "x " * 6), (0, "x y " * 4), (0, "x y " * 4)]

    def build_expected_row(doc_id: int | None, words: list[str]) -> tuple:
        return (
            doc_id,
            len(words),
            find_periodic_runs(words),
            collapsed(words, find_periodic_runs(words)),
        )

    actual = collapse_periodic_runs(documents(spark, rows)).collect()
    actual = [(*row[:2], list(map(tuple, row.runs)), row.collapsed) for row in actual]
    assert_same_rows(
        actual, [build_expected_row(doc_id, split_words(text)) for doc_id, text in rows]
    )


def test_summary_reports_first_longest_run(spark):
    summary_df = periodic_run_summary(
        documents(spark, {1: f"so {'a b ' * 4}a - {'c ' * 9}", 2: None})
    )
    row_with_runs = (
        1,
        2,
        1,
        9,
        2,
        4_500,
        sha256("1,9,2\n11,9,1\n"),
        sha256("so a b - c"),
    )
    assert_same_rows(
        summary_df,
        [row_with_runs, (2, 0, None, None, None, None, sha256(""), sha256(""))],
    )
    assert {dtype for _, dtype in summary_df.dtypes[:6]} == {"bigint"}
    assert periodic_run_summary(documents(spark, {})).collect() == []


def test_run_removal_preserves_whitespace_and_other_rows_and_columns(spark):
    prefix = generate_text(9_000, 1)
    repeated_text = generate_text(30, 2)
    expected_by_input = {text: text for text in EDGE_CASE_TEXTS} | {
        "\tTitle\n\n"
        + "buy now\n" * 5
        + "\n  The end \n": "\tTitle\n\nbuy now\n\n  The end \n",
        "é\u00a0🙂 " * 6: "é\u00a0🙂 ",
        "x x x x x x y\n" * 4: "x y\n",
        f"{prefix}\n" + f"{repeated_text}\r\n" * 40: f"{prefix}\n{repeated_text}\r\n",
    }
    input_rows, expected_rows = (
        [*enumerate(texts), *[(None, text) for text in texts] * 2]
        for texts in zip(*expected_by_input.items())
    )
    assert_same_rows(
        remove_periodic_runs(documents(spark, input_rows)),
        documents(spark, expected_rows),
    )
    assert remove_periodic_runs(documents(spark, {})).collect() == []


def test_criteria_require_at_least_three_repeats():
    with pytest.raises(ValueError, match="at least 3"):
        RunCriteria(min_repeats=2)

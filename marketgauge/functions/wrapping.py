"""Minimum-raggedness line wrapping using dynamic programming (Knuth and Plass, 1981).

Greedy wrapping can leave the next line nearly empty. This module instead scans the words from last to first and
stores the minimum-cost layout for each suffix of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.columns import (
    ColumnOrName,
    bind,
    map_pairwise,
    record,
    scan_array,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def balanced_wrap(text: ColumnOrName, width: int = 20) -> Column:
    """Wrap text to at most ``width`` code points per line at minimum cost, as ``struct<wrapped, n_lines, raggedness>``.

    The cost of a line is the square of its unused width. The last line has zero cost, as does a word longer than
    ``width``, which gets its own line. Ties prefer the longest first line, then the longest second line, and so on.
    Words are split on ASCII whitespace. Text without words yields zero lines, and null input yields null.
    """
    if width < 1:
        raise ValueError("width must be positive")

    def wrap_words(words: Column) -> Column:
        def build_lines(states: Column) -> Column:
            line_starts = F.array_distinct(
                scan_array(
                    words, F.lit(0), lambda start, _: start + states[start]["n_words"]
                )
            )
            lines = bind(line_starts, lambda bound: map_pairwise(bound, join_words))
            return bind(
                lines, lambda all_lines: build_result(all_lines, states[0]["cost"])
            )

        def join_words(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(words, start + 1, end - start), " ")

        return bind(
            _min_cost_line_breaks(
                F.transform(words, lambda word: F.length(word)), width
            ),
            build_lines,
        )

    def build_result(lines: Column, cost: Column) -> Column:
        return record(
            wrapped=F.array_join(lines, "\n"), n_lines=F.size(lines), raggedness=cost
        )

    return F.when(
        F.isnotnull(text),
        bind(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), wrap_words),
    )


def _min_cost_line_breaks(word_lengths: Column, width: int) -> Column:
    """Return a state for each suffix, including the empty one: its minimum ``cost`` and its first line's ``n_words``.

    Each state also holds all candidate ``lines`` starting at that word, so a step only needs the previous state.
    """

    def make_line(
        n_words: Column, length: Column, suffix_cost: Column, is_last: Column
    ) -> Column:
        return record(n_words=n_words, length=length, rest=suffix_cost, is_last=is_last)

    def sort_key(candidate: Column) -> Column:
        slack = (
            F.when(candidate["is_last"], 0)
            .otherwise(F.greatest(width - candidate["length"], F.lit(0)))
            .cast("long")
        )
        return record(
            cost=candidate["rest"] + slack * slack, fewer_words=-candidate["n_words"]
        )

    def select_best(lines: Column) -> Column:
        best = F.array_min(F.transform(lines, sort_key))
        return bind(
            best,
            lambda bound: record(
                cost=bound["cost"], n_words=-bound["fewer_words"], lines=lines
            ),
        )

    def prepend_word(state: Column, length: Column) -> Column:
        extendable = F.filter(
            state["lines"], lambda line: line["length"] + 1 + length <= width
        )
        extended = F.transform(
            extendable,
            lambda x: make_line(
                x["n_words"] + 1, x["length"] + 1 + length, x["rest"], x["is_last"]
            ),
        )
        return bind(
            F.concat(
                F.array(
                    make_line(F.lit(1), length, state["cost"], state["n_words"] == 0)
                ),
                extended,
            ),
            select_best,
        )

    zero, zero_cost = F.lit(0), F.lit(0).cast("long")
    base_state = record(
        cost=zero_cost,
        n_words=zero,
        lines=F.array_repeat(make_line(zero, zero, zero_cost, F.lit(True)), 0),
    )
    return F.reverse(scan_array(F.reverse(word_lengths), base_state, prepend_word))

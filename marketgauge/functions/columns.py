"""Column selection by name pattern, and general-purpose column and array helpers."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str
# Appending to an array copies it, so long arrays are built in blocks of this many elements.
BLOCK_SIZE = 64


@dataclass(frozen=True)
class NamePattern:
    """Matches column names by required substring, suffix and excluded substrings.

    Matching is literal and case-insensitive. If ``whole`` is set, ``contains`` must match the entire name.
    """

    contains: str = ""
    ends_with: str = ""
    exclude: tuple[str, ...] = ()
    whole: bool = False

    def matches(self, name: str) -> bool:
        name, substring = name.lower(), self.contains.lower()
        return (
            (name == substring if self.whole else substring in name)
            and name.endswith(self.ends_with.lower())
            and not any(token.lower() in name for token in self.exclude)
        )

    def select(self, names: Iterable[str]) -> list[str]:
        return [name for name in names if self.matches(name)]


def select_by_pattern(
    df: DataFrame, *patterns: NamePattern, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by every other column that matches any of the patterns."""
    matched = [
        name
        for name in df.columns
        if name not in keep and any(p.matches(name) for p in patterns)
    ]
    return df.select(*map(quoted, [*keep, *matched]))


def apply_across(
    df: DataFrame, pattern: NamePattern, func: Callable[[Column], Column]
) -> list[Column]:
    """Apply a scalar or aggregate function to each matching column, preserving the column names."""
    return [
        func(F.col(quoted(name))).alias(name) for name in pattern.select(df.columns)
    ]


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in a mapping with its key."""
    return [value.alias(name) for name, value in columns.items()]


def record(**fields: Column) -> Column:
    """Build a named struct. Unlike aliases inside ``struct``, the field names are preserved within lambdas."""
    return F.named_struct(
        *[arg for name, value in fields.items() for arg in (F.lit(name), value)]
    )


def expand_struct(value: Column) -> Column:
    """Expand a struct into one column per field, evaluating the struct only once. For use in ``select``."""
    return F.inline(F.array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def chain_steps(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply the steps to a value in order, evaluating each intermediate result only once, as in ``bind``."""
    return reduce(F.transform, steps, F.array(value))[0]


def chunk_array(values: Column, size: int = BLOCK_SIZE) -> Column:
    """Split an array into chunks of ``size`` elements. The last chunk is shorter and may be empty."""
    return F.transform(
        F.sequence(F.lit(1), F.size(values) + 1, F.lit(size)),
        lambda pos: F.slice(values, pos, size),
    )


def scan_array(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Like ``aggregate``, but return every accumulator state: ``initial``, then the state after each element."""

    def append_state(states: Column, value: Column) -> Column:
        return F.concat(
            states,
            F.transform(F.slice(states, -1, 1), lambda state: step(state, value)),
        )

    def scan_block(acc: Column, block: Column) -> Column:
        states = F.aggregate(block, F.slice(F.element_at(acc, -1), -1, 1), append_state)
        return F.concat(acc, F.array(F.slice(states, 2, BLOCK_SIZE)))

    # The result type is taken from the initial value, so its elements must be nullable to allow null states.
    seed = F.slice(F.array(initial, F.lit(None)), 1, 1)
    return F.flatten(
        F.aggregate(
            bind(values, lambda arr: chunk_array(arr)), F.array(seed), scan_block
        )
    )


def map_pairwise(values: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to each pair of consecutive array elements."""
    return F.transform(
        F.slice(values, 2, F.size(values)),
        lambda next_value, i: func(values[i], next_value),
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluated only once. Spark would inline a plain projection into each later filter."""
    return df.withColumn(name, F.explode(F.array(value)))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, which may be empty. Passing it as JSON takes one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def string_array(values: Iterable[str]) -> Column:
    return constant_array(values, "string")


def int_array(values: Iterable[int]) -> Column:
    return constant_array(values, "int")


def label_at(index: ColumnOrName, labels: Iterable[str]) -> Column:
    """Return the label at a zero-based index."""
    return F.get(string_array(labels), index)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. NaN means "missing" in every input, but Spark sorts it above all numbers."""
    return F.nanvl(value, F.lit(None))


def positive_or_null(name: str) -> Column:
    """Return the column's value if it is finite and positive, otherwise null."""
    quoted_name = quoted(name)
    return F.expr(
        f"CASE WHEN {quoted_name} > 0 AND {quoted_name} < double('inf') THEN {quoted_name} END"
    )


def row_sum(values: Iterable[ColumnOrName], skip_nulls: bool = False) -> Column:
    """Sum across columns. Nulls propagate unless ``skip_nulls`` is set, in which case they count as 0."""
    terms = [
        F.zeroifnull(value) if skip_nulls else as_column(value) for value in values
    ]
    return reduce(operator.add, terms) if terms else F.lit(0)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array as a double, ignoring nulls."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.zeroifnull(x))


def sum_struct_fields(structs: Column, field_names: Sequence[str]) -> Column:
    """Sum the given fields over an array of structs, returning one struct of doubles."""
    zeros = record(**dict.fromkeys(field_names, F.lit(0.0)))
    return F.aggregate(
        structs,
        zeros,
        lambda acc, x: record(**{name: acc[name] + x[name] for name in field_names}),
    )


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Null if none matches, unless ``otherwise`` is chained."""
    (condition, value), *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(condition, value))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )

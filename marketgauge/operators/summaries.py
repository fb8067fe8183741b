"""Compute many aggregates per group, including exact medians and modes, with a single shuffle of the wide rows.

Medians and modes are holistic aggregates: they need every value in the group. Most groups are tiny, so the
cheapest plan shuffles each to a single task. The few skewed groups are detected first and aggregated from
value counts instead, so that no task scales with their size. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import (
    group_leaders,
    group_median,
    group_middle,
    group_mode,
    group_mode_count,
    median_of_list,
    mode_of_list,
    row_count,
)
from marketgauge.functions.columns import (
    ColumnOrName,
    expand_struct,
    int_array,
    alias_columns,
    quoted,
    record,
    string_array,
)
from marketgauge.operators.counting import (
    count_values,
    leaders_from_counts,
    middles_from_counts,
    modes_from_counts,
    quantiles_from_counts,
)
from marketgauge.operators.joins import null_safe_join, split_and_count
from marketgauge.runtime.limits import MAX_GROUP_ROWS, estimate_partitions_for_rows
from marketgauge.runtime.workspace import save_step

# Maps each holistic aggregate to the operator that computes it from value counts, and that operator's result column.
COUNT_BASED_AGGREGATES = {
    group_median: (partial(quantiles_from_counts, quantiles={"median": 0.5}), "median"),
    group_mode: (modes_from_counts, "mode"),
    group_mode_count: (modes_from_counts, "mode_count"),
    group_middle: (middles_from_counts, "middle"),
    group_leaders: (leaders_from_counts, "leaders"),
}
# Aggregates that are computed from a small group's collected values, mapped to their array functions.
LIST_BASED_AGGREGATES = {group_median: median_of_list, group_mode: mode_of_list}
# A task holds each collected row twice: once as input and once in its group's lists.
LIST_AGGREGATE_WEIGHT = 2


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate over one column, or over each of a list of columns to produce an array of results."""

    aggregate: Callable[[ColumnOrName], Column]
    values: ColumnOrName | list[ColumnOrName]

    @property
    def is_array(self) -> bool:
        return isinstance(self.values, list)

    @property
    def inputs(self) -> list[ColumnOrName]:
        return self.values if self.is_array else [self.values]

    @property
    def needs_whole_group(self) -> bool:
        return self.aggregate in COUNT_BASED_AGGREGATES

    def expression(self) -> Column:
        return (
            F.array(*map(self.aggregate, self.values))
            if self.is_array
            else self.aggregate(self.values)
        )

    def read_from(self, results_col: str, offset: int) -> Column:
        """Extract this measure's results from an array that concatenates the results of several measures."""
        return (
            F.slice(results_col, offset + 1, len(self.values))
            if self.is_array
            else F.get(results_col, offset)
        )


@dataclass(frozen=True)
class Pooling:
    """Overlapping groups built from shared subgroups.

    ``parts`` holds the subgroup key columns. ``spread`` replicates a subgroup's row for each group it belongs to.
    """

    parts: Sequence[str]
    spread: Callable[[DataFrame], DataFrame]


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    costly: bool = False,
    n_tasks: int | None = None,
) -> DataFrame:
    """Aggregate to one row per group, with ``n_rows`` and a column for each measure.

    Rows of large groups are materialized once, and each later pass reads only the columns it needs. Set ``costly``
    if the input is expensive to recompute, e.g. the result of a shuffle, to materialize the small groups as well.
    The partition count for small groups scales with their row count and is at least ``n_tasks``.
    """
    if not any(measure.needs_whole_group for measure in measures.values()):
        return _aggregate(df, keys, measures)
    df, measures = project_inputs(df, keys, measures)
    small_df, large_df, n_small_rows = split_and_count(
        df, keys, MAX_GROUP_ROWS.of(df), df.columns, costly
    )
    n_tasks = max(
        n_tasks or 0,
        estimate_partitions_for_rows(df, n_small_rows * LIST_AGGREGATE_WEIGHT),
    )
    summary = _summarise_lists(small_df, keys, measures, n_tasks)
    if large_df is None:
        return summary
    large_df = large_df if costly else save_step(large_df)
    large_summary = _aggregate(
        large_df,
        keys,
        {name: m for name, m in measures.items() if not m.needs_whole_group},
    )
    return summary.unionByName(
        _with_count_based_measures(large_summary, large_df, keys, measures, pool=None)
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_tasks: int) -> DataFrame:
    """Repartition so that rows with equal keys are in the same partition.

    Non-key string columns are shuffled as one JSON array, which compresses far better than many short strings with
    their offsets. JSON encoding would replace invalid UTF-8, so affected rows also carry their original strings.
    """
    return _repartition_with_packed_strings(df, keys, n_tasks)[0].drop("_texts")


def _repartition_with_packed_strings(
    df: DataFrame, keys: Sequence[str], n_tasks: int
) -> tuple[DataFrame, list[str]]:
    """Like ``repartition_by_keys``, but keep any packed strings in the ``_texts`` array and also return their names."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keys
    ]
    if not string_cols:
        return df.repartition(n_tasks, *keys), string_cols
    other_cols = [quoted(name) for name in df.columns if name not in string_cols]
    array_expr = f"array({', '.join(map(quoted, string_cols))})"
    fallback_expr = f"IF(contains(_json, '\N{REPLACEMENT CHARACTER}'), {array_expr}, NULL) AS _broken"
    packed = df.withColumn("_json", F.expr(f"to_json({array_expr})"))
    shuffled = packed.selectExpr(*other_cols, "_json", fallback_expr).repartition(
        n_tasks, *keys
    )
    shuffled = shuffled.selectExpr(
        *other_cols, "coalesce(_broken, from_json(_json, 'array<string>')) AS _texts"
    )
    unpack_exprs = {
        name: f"_texts[{i}] AS {quoted(name)}" for i, name in enumerate(string_cols)
    }
    return (
        shuffled.selectExpr(
            *[unpack_exprs.get(name, quoted(name)) for name in df.columns], "_texts"
        ),
        string_cols,
    )


def _summarise_lists(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure], n_tasks: int
) -> DataFrame:
    """Repartition small groups by key and aggregate them, computing medians and modes from collected lists.

    Strings stay packed in an array, which Spark copies as one block. As separate columns, they would be copied
    individually at every step.
    """
    df, string_cols = _repartition_with_packed_strings(df, keys, n_tasks)

    def build_list_exprs(
        name: str, inputs: Sequence[str]
    ) -> tuple[ColumnOrName, Column]:
        """Return the element to collect into ``name``, and an expression that unpacks it into one array per input."""
        if set(inputs) <= set(string_cols):
            indices = int_array(map(string_cols.index, inputs))
            return "_texts", F.transform(
                indices, lambda i: F.transform(name, lambda row: row[i])
            )
        fields = {f"v{i}": F.col(input_col) for i, input_col in enumerate(inputs)}
        return record(**fields), F.array(
            *[f"{quoted(name)}.{field}" for field in fields]
        )

    rewritten_measures, results = dict(measures), {}
    for name, measure in measures.items():
        if measure.aggregate in LIST_BASED_AGGREGATES and measure.inputs:
            element, values = build_list_exprs(name, measure.inputs)
            aggregated = F.transform(values, LIST_BASED_AGGREGATES[measure.aggregate])
            rewritten_measures[name], results[name] = Measure(
                F.collect_list, element
            ), (aggregated if measure.is_array else aggregated[0])
    summary = _aggregate(df, keys, rewritten_measures)
    if not results:
        return summary
    other_cols = [quoted(name) for name in summary.columns if name not in results]
    return summary.select(*other_cols, expand_struct(record(**results))).select(
        *map(quoted, summary.columns)
    )


def summarise_pooled(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure], pool: Pooling
) -> DataFrame:
    """Like ``summarise``, but for large overlapping groups, and with an extra ``n_parts`` column.

    Rows are counted once per subgroup and the counts are rolled up. Apart from medians and modes, only flag
    aggregates can be merged this way.
    """
    flag_measures = {
        name: measure
        for name, measure in measures.items()
        if not measure.needs_whole_group
    }
    partial_counts = {"n_rows": row_count()}
    flag_aggs = {}
    for name, measure in flag_measures.items():
        results = []
        for i, flag in enumerate(measure.inputs):
            flag_counts = {
                f"{name}_flagged_{i}": F.zeroifnull(F.sum(flag)),
                f"{name}_known_{i}": F.count(flag),
            }
            partial_counts |= flag_counts
            results.append(
                measure.aggregate.from_counts(*map(F.sum, [*flag_counts, "n_rows"]))
            )
        flag_aggs[name] = F.array(*results) if measure.is_array else results[0]
    grouped = pool.spread(
        df.groupBy(*pool.parts).agg(*alias_columns(partial_counts))
    ).groupBy(*keys)
    summary = grouped.agg(
        *alias_columns(
            {"n_rows": F.sum("n_rows"), "n_parts": row_count().cast("int"), **flag_aggs}
        )
    )
    return _with_count_based_measures(summary, df, keys, measures, pool)


def measure_by_counting(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    measure: Measure,
    pool: Pooling | None = None,
) -> DataFrame:
    """Compute one median or mode measure from value counts, for large groups. Empty ``keys`` aggregates globally."""
    counts = count_inputs(df, pool.parts if pool else keys, measure)
    if pool:
        counts = (
            pool.spread(counts)
            .groupBy(*keys, "position", "value")
            .agg(F.sum("n").alias("n"))
        )
    return measure_from_counts(counts, keys, name, measure)


def count_inputs(df: DataFrame, keys: Sequence[str], measure: Measure) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per group and measure input ``position``."""
    values = df.select(
        *keys, F.posexplode(F.array(*measure.inputs)).alias("position", "value")
    )
    return count_values(values, [*keys, "position"], "value")


def measure_from_counts(
    counts: DataFrame, keys: Sequence[str], name: str, measure: Measure
) -> DataFrame:
    """Compute a median or mode measure from the output of ``count_inputs``."""
    operator, result_col = COUNT_BASED_AGGREGATES[measure.aggregate]
    by_position = F.map_from_entries(F.collect_list(F.struct("position", result_col)))
    aggregated = (
        operator(counts, [*keys, "position"])
        .groupBy(*keys)
        .agg(by_position.alias("results"))
    )
    results = F.expr(
        f"transform(sequence(0, {len(measure.inputs) - 1}), at -> results[at])"
    )
    return aggregated.select(
        *keys, (results if measure.is_array else results[0]).alias(name)
    )


def unpivot_arrays(
    summary: DataFrame, label_col: str, labels: Iterable[str], *array_cols: str
) -> DataFrame:
    """Unpivot to one row per label, replacing each array with its element at that label's index."""
    other_cols = [name for name in summary.columns if name not in array_cols]
    return summary.select(
        *other_cols,
        F.inline(F.arrays_zip(string_array(labels).alias(label_col), *array_cols)),
    )


def _aggregate(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    aggregates = {name: measure.expression() for name, measure in measures.items()}
    return df.groupBy(*keys).agg(*alias_columns({"n_rows": row_count(), **aggregates}))


def project_inputs(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> tuple[DataFrame, dict[str, Measure]]:
    """Evaluate each input once before the shuffle, and rewrite the measures to reference the projected columns."""
    columns: dict[str, ColumnOrName] = {key: key for key in keys}
    aliases: dict[int, str] = {}

    def register_input(value: ColumnOrName) -> str:
        if isinstance(value, str):
            return columns.setdefault(value, value)
        if id(value) not in aliases:
            aliases[id(value)] = name = f"_input_{len(aliases)}"
            columns[name] = value.alias(name)
        return aliases[id(value)]

    rewritten_measures = {
        name: Measure(
            m.aggregate,
            (
                list(map(register_input, m.values))
                if m.is_array
                else register_input(m.values)
            ),
        )
        for name, m in measures.items()
    }
    return df.select(*columns.values()), rewritten_measures


def summarise_small_groups(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute medians and modes over a window, then aggregate them with the other measures without a second shuffle.

    As regular aggregates, their buffers would be built, serialised and merged once per group and column, which
    doubles the cost for groups of a few rows.
    """
    window = Window.partitionBy(*keys)
    window_measures = {
        name: m
        for name, m in measures.items()
        if m.aggregate in (group_median, group_mode)
    }
    columns, rewritten_measures = {}, dict(measures)
    for name, measure in window_measures.items():
        results = {
            f"_{name}_{i}": measure.aggregate(value).over(window)
            for i, value in enumerate(measure.inputs)
        }
        rewritten_measures[name] = Measure(
            F.first, F.array(*results) if measure.is_array else next(iter(results))
        )
        columns |= results
    return _aggregate(df.withColumns(columns), keys, rewritten_measures)


def _with_count_based_measures(
    summary: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    pool: Pooling | None,
) -> DataFrame:
    """Add the holistic measures to ``summary``, using one pass for all medians and one for each other measure."""
    passes: dict[str, Measure] = {}
    results = {}
    for name, measure in measures.items():
        if measure.needs_whole_group:
            source_col = (
                "_medians" if measure.aggregate is group_median else f"_counted_{name}"
            )
            combined_measure = passes.setdefault(
                source_col, Measure(measure.aggregate, [])
            )
            results[name] = measure.read_from(
                source_col, offset=len(combined_measure.inputs)
            )
            combined_measure.inputs.extend(measure.inputs)

    for source_col, measure in passes.items():
        summary = null_safe_join(
            summary,
            measure_by_counting(df, keys, source_col, measure, pool),
            keys,
            "left",
        )
        summary = summary.withColumn(
            source_col,
            F.coalesce(source_col, F.array_repeat(F.lit(None), len(measure.inputs))),
        )
    return summary.withColumns(results).drop(*passes)

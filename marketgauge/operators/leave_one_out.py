"""Leave-one-out aggregates: each row's group measures, excluding the row itself.

Removing a row changes a count by one, shifts a median by half a position, and at most changes a mode to the
second most frequent value. One summary per group is therefore enough, and no group is ever recomputed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import (
    group_leaders,
    group_median,
    group_middle,
    group_mode,
    median_without,
    mode_without,
)
from marketgauge.functions.columns import as_column, alias_columns
from marketgauge.operators.peers import with_group_summary
from marketgauge.operators.summaries import Measure

# Maps each aggregate to its group summary function and the function that derives the leave-one-out value from it.
LEAVE_ONE_OUT_FUNCTIONS = {
    group_median: (group_middle, median_without),
    group_mode: (group_leaders, mode_without),
}


def leave_one_out_measures(
    df: DataFrame, keys: Sequence[str], id_col: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return each row's ``id_col`` and keys, with ``n_rows`` and the ``summarise`` measures for the rest of its group.

    Measures must be medians, modes or flag aggregates. ``df`` is read several times.
    """
    group_measures = {}
    results = {"n_rows": F.col("n_rows") - 1}
    for name, measure in measures.items():
        if measure.needs_whole_group:
            summary_fn, leave_one_out_fn = LEAVE_ONE_OUT_FUNCTIONS[measure.aggregate]
            group_measures[name] = Measure(summary_fn, measure.inputs)
            values = F.zip_with(F.array(*measure.inputs), name, leave_one_out_fn)
        else:
            group_measures[f"{name}_flagged"] = Measure(F.sum, measure.inputs)
            group_measures[f"{name}_known"] = Measure(F.count, measure.inputs)
            values = F.array(
                *[
                    _leave_one_out_share(name, measure, index)
                    for index in range(len(measure.inputs))
                ]
            )
        results[name] = values if measure.is_array else values[0]
    return with_group_summary(df, keys, group_measures, spread_by=[id_col]).select(
        id_col, *keys, *alias_columns(results)
    )


def _leave_one_out_share(name: str, measure: Measure, index: int) -> Column:
    row_value = as_column(measure.inputs[index])
    n_flagged = F.zeroifnull(F.col(f"{name}_flagged")[index]) - F.zeroifnull(row_value)
    n_non_null = F.col(f"{name}_known")[index] - row_value.isNotNull().cast("int")
    return measure.aggregate.from_counts(n_flagged, n_non_null, F.col("n_rows") - 1)

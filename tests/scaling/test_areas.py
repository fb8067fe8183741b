from __future__ import annotations


def test_small_counties_do_not_shuffle_per_value_counts(run_job):
    rows, metrics = run_job("pooled_area_scores")
    assert sorted(row.area_level for row in rows) == ["country", "county", "state"]
    assert len({row[3:] for row in rows}) == 1 and rows[0].n_rows == 601
    shuffle_inputs = [
        columns for columns in metrics.inputs_of("Exchange") if "position" in columns
    ]
    assert shuffle_inputs and not any(
        {"state", "county", "value", "count"} <= columns for columns in shuffle_inputs
    )

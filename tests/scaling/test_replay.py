from __future__ import annotations


def test_replay_assigns_batches_without_sorting_survey(run_job):
    rows, run = run_job("stream_latest_interviews")
    assert sorted(row.n_revisions for row in rows) == [1] * 599 + [2]
    sort_inputs = run.inputs_of("Sort")
    assert sort_inputs and not any("batch" in columns for columns in sort_inputs)

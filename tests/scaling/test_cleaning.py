from __future__ import annotations

from marketgauge.operators import sifting
from marketgauge.runtime.workspace import create_small_dataframe


def test_cleaning_does_not_broadcast_data_that_scales_with_survey_size(run_job):
    rows, run = run_job("cleaning_log_merge")
    assert len(rows) == 9 and (0, 599, "applied", 7.0, 5.0) in rows
    broadcast_inputs = run.inputs_of("BroadcastExchange")
    assert broadcast_inputs and not any(
        "numbers" in columns or columns == {"interview_id"}
        for columns in broadcast_inputs
    )


def test_undersized_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sifting, "SIEVE_BITS", 128)
    keys = [None, *range(-200, 200)]
    lookup_keys = [None, *range(-200, 200, 9)]
    df = create_small_dataframe(spark, [(key,) for key in keys * 2], "k long")
    splits = sifting.split_by_bloom_filter(
        df,
        create_small_dataframe(spark, [(key,) for key in lookup_keys], "k int"),
        ["k"],
    )
    candidate_keys, unmatched_keys = (
        [row.k for row in split_df.collect()] for split_df in splits
    )
    assert set(lookup_keys) < set(candidate_keys) and set(unmatched_keys) == set(
        keys
    ) - set(candidate_keys)
    assert unmatched_keys and len(candidate_keys) + len(unmatched_keys) == 2 * len(keys)


def test_raw_and_cleaned_answers_are_packed_before_shuffle_by_market(run_job):
    rows, run = run_job("cleaned_market_score")
    assert [row.n_interviews for row in rows] == [30] * 20
    market_shuffle_inputs = [
        columns for columns in run.inputs_of("Exchange") if "_input_0" in columns
    ]
    assert market_shuffle_inputs and not any(
        "rice_available" in columns for columns in market_shuffle_inputs
    )

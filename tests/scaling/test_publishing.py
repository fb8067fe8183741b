from __future__ import annotations

from marketgauge.plans.intake.publishing import with_repaired_names
from marketgauge.runtime.workspace import create_small_dataframe


def test_only_misspelled_rows_are_shuffled_when_repairs_exceed_broadcast_limit(
    spark, tight_limits, record
):
    market_exprs = (
        "'S' AS state",
        "string(NULL) AS county",
        "IF(id < 3, 'Twon', string(id % 400)) AS location",
    )
    interviews = spark.range(2_000).selectExpr("id AS interview_id", *market_exprs)
    schema = "state string, county string, location string, suggested_county string, suggested_location string"
    repairs = create_small_dataframe(spark, [("S", None, "Twon", "C", "Town")], schema)
    rows, run = record(lambda: with_repaired_names(interviews, repairs))
    repaired_rows = [(i, "S", "C", "Town", True) for i in range(3)]
    assert sorted(rows) == repaired_rows + [
        (i, "S", None, str(i % 400), False) for i in range(3, 2_000)
    ]
    assert run.shuffled("Records") < 100

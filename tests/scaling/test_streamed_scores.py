from __future__ import annotations

from marketgauge.operators.summaries import repartition_by_keys
from marketgauge.runtime.workspace import create_small_dataframe
from tests.builders import survey


def test_repartition_by_keys_preserves_string_bytes(spark):
    # Synthetic edge cases, including invalid UTF-8.
    byte_strings = [
        None,
        b"",
        b"null",
        b' "a", \\ \n\x00',
        "é😀".encode(),
        b"\xff\xfe",
        b"\xed\xa0\x80",
    ]
    rows = [(key, value, b"plain") for key, value in enumerate(byte_strings)]
    df = create_small_dataframe(spark, rows, "k int, a binary, b binary").selectExpr(
        "k", "string(a) AS a", "string(b) AS b"
    )
    assert (
        sorted(
            repartition_by_keys(df, ["k"], 3)
            .selectExpr("k", "binary(a)", "binary(b)")
            .collect()
        )
        == rows
    )

"""Tests for deduplicating rows by key."""

from __future__ import annotations

from marketgauge.llm.corpus import deduplicate_by_key
from tests.comparing import assert_same_rows
from tests.event_log import recorded
from tests.llm.builders import documents


def test_keeps_max_text_per_id_and_preserves_schema(spark, either_limits):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, "c"),
        (2, "c"),
        (3, None),
        (3, None),
        (4, ""),
        (None, "d"),
    ]
    docs_df = documents(spark, rows)
    docs_df = docs_df.select(docs_df.columns[::-1])
    deduplicated_df = deduplicate_by_key(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "b"), (2, "c"), (3, None), (4, "")],
    )


def test_skewed_key_does_not_shuffle_texts_with_unique_ids(spark, tmp_path):
    text_expr = "array_join(transform(sequence(1, 30), n -> sha2(concat(id, ' ', n), 256)), ' ') AS text"
    docs_df = spark.range(3_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS doc_id", text_expr
    )
    with recorded(spark, tmp_path / "events") as run:
        deduplicated_table = deduplicate_by_key(docs_df).toArrow()
    assert len(deduplicated_table) == 2_001
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in run.tasks
        )
        < deduplicated_table.nbytes / 10
    )

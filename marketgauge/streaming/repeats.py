"""Streaming deduplication of interview revisions, regardless of how often or how late duplicates arrive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEDUP_KEYS = ["interview_id", "revision"]


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery for each interview ID and revision.

    On a stream, ``dropDuplicates`` shuffles every row, so a device that keeps resending one interview would
    create a hot key and overload a single task. Duplicates are therefore pre-filtered within each task. Streams
    have no built-in way to do this, so an Arrow UDF is used; only the two key columns leave the JVM.
    """
    is_first_occurrence = F.arrow_udf(
        _first_occurrence_mask, "boolean"
    ).asNondeterministic()
    return deliveries.filter(is_first_occurrence(*DEDUP_KEYS)).dropDuplicates(
        DEDUP_KEYS
    )


def get_complete_first_revisions(
    deliveries: DataFrame, *required_columns: str
) -> DataFrame:
    """Return each interview's first revision, deduplicated, excluding rows with nulls in ``required_columns``."""
    return deduplicate_deliveries(
        deliveries.filter("revision = 1").dropna(subset=list(required_columns))
    )


def _first_occurrence_mask(ids: pa.Array, revisions: pa.Array) -> pa.Array:
    _, first_indices = np.unique(
        np.column_stack([ids, revisions]), axis=0, return_index=True
    )
    return pa.array(np.isin(np.arange(len(ids)), first_indices))

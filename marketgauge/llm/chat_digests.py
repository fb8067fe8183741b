"""Compute digests of decoded conversations to verify that formatting is lossless."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketgauge.llm.arrays import split_batches
from marketgauge.llm.chat_format import (
    MAX_BATCH_BYTES,
    ChatTemplate,
    decode_conversations,
)
from marketgauge.runtime.batches import Batches

ORDER = ("conv_id", "band", "part")
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def conversation_digests(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one digest row per conversation from ``format_conversations``, using only its token ids and loss mask.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` covers all text
    selected by the loss mask. SHA-256 is sequential, so the parts of an oversized conversation are hashed in order.
    """

    def decode_parts(condition: str) -> DataFrame:
        lines = F.transform(
            "turns",
            lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
        )
        metrics = [
            F.size("turns").alias("n_turns"),
            F.length("rendered").alias("formatted_chars"),
        ]
        decoded_df = decode_conversations(formatted_df.where(condition), template)
        return decoded_df.select(
            *ORDER, F.concat_ws("", lines).alias("transcript"), "loss_text", *metrics
        )

    unsplit_digests_df = decode_parts("is_whole").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256)",
        "length(loss_text)",
        "sha2(loss_text, 256)",
        "formatted_chars",
    )
    sorted_parts_df = (
        decode_parts("NOT is_whole").repartition("conv_id").sortWithinPartitions(*ORDER)
    )
    return sorted_parts_df.mapInArrow(
        _digest_batches, from_arrow_schema(DIGEST_SCHEMA)
    ).union(unsplit_digests_df)


def _digest_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in split_batches(batches, "transcript", MAX_BATCH_BYTES)
        for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        yield pa.record_batch(list(zip(*rows)), schema=DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        transcript_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        transcript_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )

"""Encode conversations as token ids with a loss mask, and decode them.

A conversation is ``<s>`` followed by ``<|role|>`` role ``<|text|>`` text ``</s>`` for each turn. Roles and texts
are tokenized separately and special tokens are inserted as reserved ids, so input text cannot inject a special
token and no token crosses a mask boundary. Control strings inside texts are also escaped, so the rendered form is
safe for any tool that scans for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import batched, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketgauge.llm.arrays import flat_values, lengths_to_offsets, split_batches
from marketgauge.llm.corpus import text_or_empty
from marketgauge.llm.tokenizer_files import ID_TYPE, SPACE_MARKER, PieceTokenizer
from marketgauge.operators.joins import lookup_join, split_by_group_size
from marketgauge.runtime.batches import Batches
from marketgauge.runtime.limits import get_compute_partition_count
from marketgauge.runtime.workspace import save_step

BEGIN = "<s>"
ROLE = "<|role|>"
TEXT = "<|text|>"
END = "</s>"
CONTROL_STRINGS = (
    BEGIN,
    ROLE,
    TEXT,
    END,
    "<unk>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
# Escape control strings with a backslash after the first character, and SPACE_MARKER because it would decode to a space.
ESCAPES = {"\\": "\\\\", SPACE_MARKER: "\\_"} | {
    token: f"{token[0]}\\{token[1:]}" for token in CONTROL_STRINGS
}
TO_ESCAPE = re.compile("|".join(map(re.escape, ESCAPES)))
ESCAPED = re.compile(r"\\(.)")
MAX_BATCH_BYTES = 1 << 20
MAX_TURNS_PER_ROW = 2_048
ROWS_PER_BATCH = 200
FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": "int64",
        "band": "int64",
        "part": "int64",
        "ids": "binary",
        "loss_mask": "binary",
    }
)


def escape(text: str) -> str:
    """Escape all control strings in the text. Use ``unescape`` to restore the original."""
    return TO_ESCAPE.sub(lambda match: ESCAPES[match[0]], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(
        lambda match: SPACE_MARKER if match[1] == "_" else match[1], text
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A lossless tokenizer and the roles whose text and closing ``</s>`` are included in the loss."""

    tokenizer: PieceTokenizer
    loss_roles: tuple[str, ...] = ("assistant",)

    @cached_property
    def reserved(self) -> dict[str, int]:
        """Map special tokens to ids. Two extend the vocabulary, so a model needs two extra embeddings."""
        model = self.tokenizer.model
        return {
            BEGIN: model.bos_id(),
            END: model.eos_id(),
            ROLE: model.vocab_size(),
            TEXT: model.vocab_size() + 1,
        }


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, max_turns: int = MAX_TURNS_PER_ROW
) -> DataFrame:
    """Encode ``conv_id, turn, role, text`` rows into per-conversation ``ids`` and ``loss_mask`` (one byte per token).

    A conversation with at most ``max_turns`` turns produces one row with ``is_whole`` set. Longer conversations are
    partitioned by turn number and span multiple rows, ordered by ``band`` and ``part``. The split only affects
    storage: concatenating the rows gives the same ids and mask as a single row would, with one ``<s>``.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces no rows.
    """
    turns_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(np.iinfo(np.int64).max)).alias(
            "turn"
        ),
        *[text_or_empty(name).alias(name) for name in ("role", "text")],
    )

    def format_turns(df: DataFrame, is_whole: bool) -> DataFrame:
        df = df.repartition(get_compute_partition_count(df), "conv_id", "band")
        df = df.sortWithinPartitions("conv_id", "turn", "role", "text")
        df = df.select(
            "conv_id", "band", F.expr("band = first_band AS opens"), "role", "text"
        )
        df = df.mapInArrow(
            partial(_assemble_conversations, template, max_turns),
            from_arrow_schema(FORMATTED_SCHEMA),
        )
        return df.withColumn("is_whole", F.lit(is_whole))

    regular_df, oversized_df = split_by_group_size(
        turns_df, ["conv_id"], max_turns, spread_by=["turn"]
    )
    unsplit_df = format_turns(
        regular_df.selectExpr("*", "0L AS band", "0L AS first_band"), True
    )
    if oversized_df is None:
        return unsplit_df
    oversized_df = oversized_df.withColumn("band", F.expr(f"turn DIV {max_turns}"))
    first_bands_df = save_step(
        oversized_df.groupBy("conv_id").agg(F.min("band").alias("first_band"))
    )
    return unsplit_df.union(
        format_turns(
            lookup_join(oversized_df, first_bands_df, ["conv_id"], ["turn"]), False
        )
    )


def decode_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each row of ``format_conversations`` using only its token ids and loss mask.

    Returns ``conv_id``, ``band``, ``part``, the unescaped ``turns`` (role and text), the unescaped ``loss_text``
    selected by the mask, and the ``rendered`` text including special tokens and escapes.
    """
    turns_field = "turns array<struct<role: string, text: string>>"
    schema = f"conv_id long, band long, part long, {turns_field}, loss_text string, rendered string"
    encoded_df = formatted_df.select("conv_id", "band", "part", "ids", "loss_mask")
    return encoded_df.mapInArrow(partial(_decode_batches, template), schema)


def _assemble_conversations(
    template: ChatTemplate, max_turns: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    # Encode one text at a time: the tokenizer library starts a thread for any list input, however short.
    special_ids = template.reserved
    encode = template.tokenizer.model.encode

    @lru_cache
    def encode_header(role: str) -> list[int]:
        return [special_ids[ROLE], *encode(escape(role)), special_ids[TEXT]]

    def encode_turns(
        add_bos: bool, roles: Sequence[str], texts: Sequence[str]
    ) -> tuple[bytes, bytes]:
        segments = [[special_ids[BEGIN]] if add_bos else []]
        for role, text in zip(roles, texts):
            segments += [encode_header(role), [*encode(escape(text)), special_ids[END]]]

        # Build the mask as the prefix sum of a difference array: +1 where a loss span starts and -1 after it ends.
        bounds = lengths_to_offsets(list(map(len, segments)))
        is_loss_turn = [role in template.loss_roles for role in roles]
        deltas = np.zeros(bounds[-1] + 1, np.int8)
        deltas[bounds[2::2][is_loss_turn]], deltas[bounds[3::2][is_loss_turn]] = 1, -1
        return (
            np.fromiter(chain(*segments), ID_TYPE).tobytes(),
            np.cumsum(deltas[:-1], dtype=np.int8).tobytes(),
        )

    def generate_rows() -> Iterator[tuple]:
        turns = (
            turn
            for batch in split_batches(batches, "text", MAX_BATCH_BYTES)
            for turn in zip(*batch.to_pydict().values())
        )
        for (*key, is_first_band), group in groupby(turns, lambda turn: turn[:3]):
            for part_index, part in enumerate(batched(group, max_turns)):
                yield *key, part_index, *encode_turns(
                    is_first_band and not part_index, *list(zip(*part))[3:]
                )

    for rows in batched(generate_rows(), ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=FORMATTED_SCHEMA)


def _decode_batches(
    template: ChatTemplate, batches: Batches
) -> Iterator[pa.RecordBatch]:
    special_tokens = {token_id: token for token, token_id in template.reserved.items()}
    is_special = np.isin(np.arange(max(special_tokens) + 1), list(special_tokens))

    def decode_segments(ids: np.ndarray) -> list[tuple[str, str]]:
        """Return a ``(preceding text, special token)`` pair for each special token. The text is still escaped."""
        positions = [-1, *np.flatnonzero(is_special[ids]).tolist()]
        return [
            (template.tokenizer.decode(ids[prev + 1 : pos]), special_tokens[ids[pos]])
            for prev, pos in pairwise(positions)
        ]

    for batch in split_batches(batches, "ids", MAX_BATCH_BYTES):
        (ids, offsets), (mask, _) = flat_values(batch["ids"], ID_TYPE), flat_values(
            batch["loss_mask"], bool
        )
        turns, loss_texts, rendered = [], [], []
        for start, stop in pairwise(offsets):
            segments, loss_segments = decode_segments(ids[start:stop]), decode_segments(
                ids[start:stop][mask[start:stop]]
            )
            roles, texts = (
                [unescape(text) for text, token in segments if token == terminator]
                for terminator in (TEXT, END)
            )
            turns.append(
                [
                    {"role": role, "text": text}
                    for role, text in zip(roles, texts, strict=True)
                ]
            )
            loss_texts.append("".join(unescape(text) for text, _ in loss_segments))
            rendered.append("".join(text + token for text, token in segments))
        decoded = {"turns": turns, "loss_text": loss_texts, "rendered": rendered}
        yield pa.record_batch(
            {name: batch[name] for name in ("conv_id", "band", "part")} | decoded
        )

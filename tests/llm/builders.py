"""Builders for small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.runtime.workspace import create_small_dataframe

SYLLABLES = "an ble co dé er fo gu ha in jo ka lü mi ña or pe qui ra st the 語".split()
# Column names that the operators use internally.
CLASHING_COLUMNS = "kept spans start length count node other doc row removal ids digest n_words n_tokens offset band".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces   and a tail ",
    "no\u00a0break\u2003em\x1cfile\x85next separator",
    "▁marker ▁ ▁▁ x▁ y",
    "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301 ﬁ Ａ 🙂 \x00 �",
    "<s> </s> <unk> <|endoftext|> <|ENDOFTEXT|> it's 'S 12,5.",
    "a" * 3_000,
]


def generate_text(n_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(text: str, n_edits: int, seed: object) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def assign_doc_ids(texts: Sequence[str | None]) -> dict[int, str | None]:
    """Key the texts by random IDs that can be negative or very large and are unrelated to input order."""
    doc_ids = random.Random(len(texts)).sample(range(-(2**61), 2**61), len(texts))
    return dict(zip(doc_ids, texts))


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[tuple]
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to test for name collisions."""
    rows = list(texts.items()) if isinstance(texts, Mapping) else texts
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_dirty_rows(texts: Mapping[int, str | None]) -> list[tuple]:
    """Return the document rows plus a row with a null ID, an exact duplicate, and a duplicate ID with null text."""
    rows = list(texts.items())
    return [*rows, (None, rows[-1][1]), rows[-1], (rows[-2][0], None)]

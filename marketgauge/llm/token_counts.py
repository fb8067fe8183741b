"""Cached token counting: each distinct text is encoded only once per tokenizer version.

The cache is a directory with one append-only Parquet table of ``digest`` and ``n_tokens`` per tokenizer version.
Entries are deterministic, so interrupted or repeated runs are safe.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.arrays import split_batches
from marketgauge.llm.corpus import select_texts_by_id
from marketgauge.llm.tokenizer_files import Tokenizer
from marketgauge.operators.joins import salted_join
from marketgauge.runtime.batches import Batches
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import save_step, scratch_tables

CACHE_SCHEMA = "digest binary, n_tokens long"
SLICE_BYTES = 1 << 20


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS and EOS tokens) for each document.

    Texts are looked up in ``cache_dir`` by the SHA-256 of their normalised form. For each missing digest, the text
    with the smallest id is encoded and its count is appended. Use only one writer per cache at a time.

    Null texts are treated as empty, and texts are never truncated. Null and duplicate ids are handled as in
    ``deduplicate_by_key``. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_texts_by_id(docs)
    table_dir = Folder(spark, cache_dir) / f"tokenizer={tokenizer.version}"
    table_dir.create()
    cached_counts = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(str(table_dir))
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )

    with scratch_tables(spark) as save:
        digests = save(
            texts.mapInArrow(
                partial(_hash_texts, tokenizer),
                "doc_id long, n_bytes long, digest binary",
            )
        )
        distinct_digests = save(
            digests.groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
            .join(cached_counts, "digest", "left")
        )
        counts, cache_misses = distinct_digests.select(
            "digest", "n_tokens"
        ).dropna(), distinct_digests.filter("n_tokens IS NULL")
        if not cache_misses.isEmpty():
            new_counts = save(
                texts.join(cache_misses, "doc_id").mapInArrow(
                    partial(_count, tokenizer), CACHE_SCHEMA
                )
            )
            new_counts.hint("rebalance").write.mode("append").parquet(str(table_dir))
            counts = counts.union(new_counts)
        return save_step(
            salted_join(digests, counts, ["digest"], ["doc_id"]).select(
                "doc_id", "n_bytes", "n_tokens"
            )
        )


def _hash_texts(tokenizer: Tokenizer, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", SLICE_BYTES):
        digests = [
            hashlib.sha256(tokenizer.normalise(text).encode()).digest()
            for text in batch["text"].to_pylist()
        ]
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "digest": digests}
        )


def _count(tokenizer: Tokenizer, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", SLICE_BYTES):
        counts = [len(ids) for ids in tokenizer.encode(batch["text"].to_pylist())]
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

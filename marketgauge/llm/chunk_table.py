"""Tokenize a corpus by encoding each distinct chunk once and joining its token ids back by position.

A *chunk* is a word with its leading whitespace; tokens never cross chunk boundaries. Each block of documents is
dictionary-encoded into its distinct chunks and a *layout*, which maps each position to a chunk. The first shuffle
co-locates identical chunks from all blocks, where they are tokenized and cached in a lookup table. The second joins
their ids back to the layouts. Even a frequent word is shuffled only once per block, which avoids hot keys.

Chunks are shuffled in *packets*, small Parquet tables, because one row per chunk would be four times a word's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from marketgauge.llm.arrays import (
    to_binary_array,
    split_texts,
    balanced_ranges,
    flat_values,
    to_list_array,
    lengths_to_offsets,
    split_batches,
)
from marketgauge.llm.corpus import select_texts_by_id
from marketgauge.llm.tokenizer_files import ID_TYPE, Tokenizer, ids_column
from marketgauge.runtime.batches import Batches
from marketgauge.runtime.limits import get_compute_partition_count

ENCODED = "doc_id long, ids binary"
# Packets are partitioned by ``task`` in the first shuffle and by their block's ``home`` in the second.
PACKET = "block long, home int, bucket int, task int, content binary"
# Layout packets use negative bucket ids: these two, with the position packets numbered below them.
DOCUMENTS, BUCKET_OF_CHUNK = -2, -1
PACKET_POSITIONS = 100_000
BLOCK_BYTES = 32 << 20
HOME_STRIDE = 1_000_003
# With more tasks than buckets, buckets are split across tasks by block to keep packets large. Each task has its own cache.
MAX_BUCKETS = 1_024
# A task resets its cache once it exceeds this many chunks. This affects only performance, not results.
MAX_TABLE_CHUNKS = 2_000_000
ANSWERED_BYTES = 8 << 20
SEGMENTED_CHUNKS = 20_000
ASSEMBLED_CHUNKS = 500_000


def encode_by_chunks(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    before: Sequence[int] = (),
    after: Sequence[int] = (),
    block_bytes: int = BLOCK_BYTES,
    decode: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the token ids of the full text with ``before`` prepended and ``after`` appended.

    If ``decode`` is given, it is applied to the ids on the same worker and the result is added as ``decoded``.
    """
    text = F.when(
        F.col("text") != "", F.concat(F.lit(tokenizer.chunk_prefix), "text")
    ).otherwise("")
    # Sort so that a retried task builds the same blocks.
    texts_df = (
        select_texts_by_id(docs_df)
        .withColumn("text", text)
        .sortWithinPartitions("doc_id")
    )
    n_tasks = get_compute_partition_count(docs_df)
    packets_df = texts_df.mapInArrow(
        partial(_build_chunk_blocks, tokenizer, n_tasks, block_bytes), PACKET
    )
    tokenized_df = packets_df.repartitionById(n_tasks, "task").mapInArrow(
        partial(_tokenize_chunks, tokenizer), PACKET
    )
    prefix, suffix = (
        np.array(extra_ids, ID_TYPE).tobytes() for extra_ids in (before, after)
    )

    def assemble_block(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in _assemble_documents(pa.Table.from_batches(block)):
            ids = pc.binary_join_element_wise(prefix, ids, suffix, b"")
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": ids}
                | ({"decoded": decode(ids)} if decode else {})
            )

    blocks = tokenized_df.repartitionById(n_tasks, "home").groupBy("home", "block")
    return blocks.applyInArrow(
        assemble_block, f"{ENCODED}, decoded string" if decode else ENCODED
    )


def _build_chunk_blocks(
    tokenizer: Tokenizer, n_tasks: int, block_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    n_buckets = min(n_tasks, MAX_BUCKETS)
    # Assign blocks round-robin: they are few and large, so hash partitioning would skew the load across tasks.
    for home, batch in zip(
        count(TaskContext.get().partitionId(), HOME_STRIDE),
        split_batches(batches, "text", block_bytes),
    ):
        data, offsets = flat_values(batch["text"])
        chunks, offsets = split_texts(data, offsets, tokenizer.chunk_starts(data))
        distinct_chunks, codes = _dictionary_encode_by_frequency(chunks)
        buckets = (
            np.fromiter(
                map(xxh32_intdigest, distinct_chunks.to_numpy(zero_copy_only=False)),
                np.uint32,
            )
            % n_buckets
        )
        parts = [
            codes[offset : offset + PACKET_POSITIONS]
            for offset in range(0, len(codes), PACKET_POSITIONS)
        ]
        packets = {
            **{
                packet_id: _serialize_columns(number=part)
                for packet_id, part in enumerate(parts, DOCUMENTS - len(parts))
            },
            DOCUMENTS: _serialize_columns(
                doc_id=batch["doc_id"], n_chunks=np.diff(offsets)
            ),
            BUCKET_OF_CHUNK: _serialize_columns(bucket=buckets),
        }
        sorted_chunks = distinct_chunks.take(np.argsort(buckets, kind="stable"))
        for bucket, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(buckets)))
        ):
            if start < stop:
                packets[bucket] = _serialize_columns(chunk=sorted_chunks[start:stop])

        block = batch["doc_id"][0].as_py()
        block_hash = xxh32_intdigest(b"%d" % block)
        first_task = n_buckets * (block_hash % (n_tasks // n_buckets))
        tasks = [
            (block_hash + bucket) % n_tasks if bucket < 0 else first_task + bucket
            for bucket in packets
        ]
        yield pa.record_batch(
            {
                "block": [block] * len(packets),
                "home": pa.array([home % n_tasks] * len(packets), pa.int32()),
                "bucket": pa.array(list(packets), pa.int32()),
                "task": pa.array(tasks, pa.int32()),
                "content": list(packets.values()),
            }
        )


def _dictionary_encode_by_frequency(chunks: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the distinct chunks and a one-based dictionary code for each position.

    Chunks are sorted by descending frequency so that the codes compress well. Chunks that occur only once come
    last, in text order, and all use code 0.
    """
    encoded = chunks.dictionary_encode()
    counts = np.bincount(encoded.indices.to_numpy())
    order = np.argsort(-counts, kind="stable")
    codes = np.empty(len(order), np.int32)
    codes[order] = np.arange(1, len(order) + 1)
    return encoded.dictionary.take(order), pa.array(codes * (counts > 1)).take(
        encoded.indices
    )


def _tokenize_chunks(
    tokenizer: Tokenizer, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Replace the chunks in each packet with their token ids, tokenizing only chunks that are not yet cached."""
    cached_chunks = cached_ids = empty = pa.array([], pa.binary())
    for batch in split_batches(batches, "content", ANSWERED_BYTES):
        is_layout = batch["bucket"].to_numpy() < 0
        yield batch.filter(is_layout)
        batch = batch.filter(~is_layout)
        if len(cached_chunks) > MAX_TABLE_CHUNKS:
            cached_chunks = cached_ids = empty

        packet_chunks = [
            _deserialize_columns(packet)["chunk"] for packet in batch["content"]
        ]
        encoded = pa.concat_arrays([cached_chunks, *packet_chunks]).dictionary_encode()
        new_chunks, indices = (
            encoded.dictionary[len(cached_chunks) :].cast(pa.string()),
            encoded.indices[len(cached_chunks) :],
        )
        cached_chunks = encoded.dictionary
        parts = (
            new_chunks[offset : offset + SEGMENTED_CHUNKS].to_pylist()
            for offset in range(0, len(new_chunks), SEGMENTED_CHUNKS)
        )
        cached_ids = pa.concat_arrays(
            [cached_ids, *(ids_column(tokenizer.encode_chunks(part)) for part in parts)]
        )

        ids_by_packet = (
            cached_ids.take(indices[start:stop])
            for start, stop in pairwise(
                lengths_to_offsets(list(map(len, packet_chunks)))
            )
        )
        id_packets = [
            _serialize_columns(ids=to_list_array(*flat_values(ids, ID_TYPE)))
            for ids in ids_by_packet
        ]
        yield batch.drop_columns("content").append_column(
            "content", pa.array(id_packets, pa.binary())
        )


def _assemble_documents(block: pa.Table) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield a block's document ids and their token ids, in batches of a few hundred documents."""
    packets = block.sort_by("bucket")["content"]
    n_parts = np.count_nonzero(block["bucket"].to_numpy() < DOCUMENTS)
    documents, buckets, *id_packets = map(_deserialize_columns, packets[n_parts:])
    ids = [
        to_binary_array(
            packet["ids"].values.to_numpy(), packet["ids"].offsets.to_numpy()
        )
        for packet in id_packets
    ]
    inverse_order = np.argsort(np.argsort(buckets["bucket"].to_numpy(), kind="stable"))
    lookup_table = (
        pa.chunked_array(ids, pa.binary()).combine_chunks().take(inverse_order)
    )
    indices = (
        pa.chunked_array(
            [_deserialize_columns(part)["number"] for part in packets[:n_parts]],
            pa.int32(),
        ).to_numpy()
        - 1
    )
    singleton_positions = np.flatnonzero(indices < 0)
    indices[singleton_positions] = np.arange(
        len(lookup_table) - len(singleton_positions), len(lookup_table)
    )

    offsets = lengths_to_offsets(documents["n_chunks"].to_numpy())
    for start, stop in balanced_ranges(offsets, ASSEMBLED_CHUNKS):
        id_bytes, bounds = flat_values(
            lookup_table.take(indices[offsets[start] : offsets[stop]])
        )
        yield documents["doc_id"][start:stop], to_binary_array(
            id_bytes, bounds[offsets[start : stop + 1] - offsets[start]]
        )


def _serialize_columns(**columns: pa.Array | np.ndarray) -> bytes:
    packet = pa.BufferOutputStream()
    pq.write_table(
        pa.table(columns),
        packet,
        column_encoding=(
            "DELTA_LENGTH_BYTE_ARRAY" if "chunk" in columns else "BYTE_STREAM_SPLIT"
        ),
        compression="zstd",
        compression_level=5,
        max_rows_per_page=1 << 20,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return packet.getvalue().to_pybytes()


def _deserialize_columns(packet: pa.BinaryScalar) -> dict[str, pa.Array]:
    table = pq.ParquetFile(packet.as_buffer()).read(use_threads=False)
    return {name: table[name].combine_chunks() for name in table.column_names}

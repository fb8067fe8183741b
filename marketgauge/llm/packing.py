"""Pack tokenized documents into training sequences, splitting only documents longer than one sequence.

Spark computes a bounded histogram of piece lengths, ``packing_plan`` converts it into slots, and each piece is
assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgauge.llm.arrays import lengths_to_offsets
from marketgauge.llm.chunk_table import encode_by_chunks
from marketgauge.llm.packing_plan import PackingPattern, plan_sequences
from marketgauge.llm.tokenizer_files import ID_TYPE, Tokenizer
from marketgauge.runtime.limits import get_compute_partition_count
from marketgauge.runtime.workspace import save_step


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 2048, separator_id: int = 0
) -> DataFrame:
    """Return one row per piece, with the ``split_into_pieces`` columns and the placement from ``pack_pieces``."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer, capacity, separator_id), capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 2048, separator_id: int = 0
) -> DataFrame:
    """Tokenize each document, append the separator and split the result every ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids`` and an ``ids_crc32`` checksum for data loaders to verify. A null
    or empty text yields only the separator, and long texts are never truncated. Null and duplicate document ids are
    handled as in ``deduplicate_by_key``. Other columns are ignored, and empty input returns no rows.
    """
    id_bytes = ID_TYPE.itemsize
    starts = F.sequence(
        F.lit(0), F.expr(f"length(ids) DIV {id_bytes}") - 1, F.lit(capacity)
    )
    pieces = F.transform(
        starts,
        lambda start: F.substring(
            "ids", (start * id_bytes + 1).cast("int"), capacity * id_bytes
        ),
    )
    encoded = encode_by_chunks(docs, tokenizer, after=[separator_id])
    return encoded.select(
        "doc_id", F.posexplode(pieces).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {id_bytes} AS length",
        "crc32(ids) AS ids_crc32",
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ordered deterministically by
    their ids, and duplicate rows each get their own slot. Other columns pass through, but existing ``sequence_id``
    and ``offset`` columns are overwritten. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    n_partitions = get_compute_partition_count(pieces)
    salted_df = save_step(pieces.drop("sequence_id", "offset")).select(
        F.struct("*").alias("row"),
        "length",
        F.pmod(F.xxhash64("doc_id", "piece"), n_partitions).alias("band"),
    )
    band_counts = save_step(salted_df.groupBy("length", "band").count())
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = Counter(
        dict(band_counts.groupBy(valid_length).sum("count").collect())
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces are not from 1 to {capacity} tokens long"
        )

    ranked = _rank_within_length(salted_df, band_counts, n_partitions)
    placement = _place(
        plan_sequences(length_counts, capacity), F.col("length"), F.col("rank")
    )
    return ranked.select("row", placement.alias("place")).select("row.*", "place.*")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence from the output of ``pack_documents``, padded to ``capacity`` token ids.

    ``length`` is the token count before padding. ``doc_ids`` and ``offsets`` give each piece's document and start
    position, for per-document attention masking. Aggregation groups are bounded by the sequence length, and empty
    input returns no rows. A sequence longer than ``capacity`` raises an error.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, capacity * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    overflow_error = F.raise_error(
        f"the pieces were packed for sequences of over {capacity} tokens"
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.when(F.col("length") > capacity, overflow_error)
        .otherwise(padded)
        .alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _rank_within_length(
    salted_df: DataFrame, band_counts: DataFrame, n_partitions: int
) -> DataFrame:
    """Rank the pieces of each length from 0, salting by ``band`` because lengths can be heavily skewed.

    Each band gets its own partition; hash partitioning would put several in the same task. An offset row before
    each (length, band) group carries the count from earlier bands, so a running sum gives the ranks without a join.
    """
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("band")
    ) - F.col("count")
    offset_rows = band_counts.select(
        "length", "band", (preceding_count - 1).alias("step")
    )
    increments = salted_df.withColumn("step", F.lit(1)).unionByName(
        offset_rows, allowMissingColumns=True
    )
    increments = increments.withColumn(
        "band", F.col("band").cast("int")
    ).repartitionById(n_partitions, "band")
    band_window = Window.partitionBy("length", "band").orderBy(
        F.isnotnull("row"), "row.doc_id", "row.piece"
    )
    rank = F.sum("step").over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return increments.select("row", "length", rank.alias("rank")).filter(
        F.isnotnull("row")
    )


def _place(plan: list[PackingPattern], length: Column, rank: Column) -> Column:
    """Return the ``sequence_id`` and ``offset`` of the planned slot for a piece with the given length and rank."""
    runs = []
    for pattern, first_sequence in zip(
        plan, lengths_to_offsets([pattern.count for pattern in plan])
    ):
        starts = lengths_to_offsets([size * repeats for size, repeats in pattern.parts])
        runs += [
            (*part, pattern.count, first_sequence, start)
            for part, start in zip(pattern.parts, starts)
        ]
    sizes, repeats, n_sequences, first_sequences, starts = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
    )
    first_slots = lengths_to_offsets(repeats * n_sequences)

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slots = (
            first_slots[np.searchsorted(sizes, lengths.to_numpy())] + ranks.to_numpy()
        )
        run_idx = np.searchsorted(first_slots, slots, "right") - 1
        sequence_idx, repeat_idx = np.divmod(
            slots - first_slots[run_idx], repeats[run_idx]
        )
        columns = [
            first_sequences[run_idx] + sequence_idx,
            starts[run_idx] + repeat_idx * sizes[run_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup_slot(length, rank)

"""Remove word sequences that occur earlier in the corpus, using broadcast suffix automata.

The corpus is matched against itself. Distinct candidate passages (see ``passages``) are partitioned by anchor into
size-bounded shards, and the executors build one automaton per shard. The automata are broadcast in *waves*, groups
of shards sized to fit the broadcast limit. Every occurrence of a passage is streamed through its shard's automaton
to compute matching statistics, so heavily duplicated text is spread across many tasks. Each wave's broadcast is
destroyed before the next is created.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.corpus import select_texts_by_id
from marketgauge.llm.passages import (
    WORD_UNIT,
    WindowConfig,
    find_shared_passages,
    with_spans_removed,
)
from marketgauge.llm.suffix_automaton import Automaton, Passage, build_automaton
from marketgauge.operators.joins import salted_join
from marketgauge.runtime.batches import Batches
from marketgauge.runtime.limits import MAX_BROADCAST_BYTES, get_compute_partition_count
from marketgauge.runtime.workspace import resolve_output_folder, scratch_tables

SPAN_SCHEMA = "doc_id long, start long, end long"
STREAMED_COLUMNS = ("shard", "doc_id", "start", "content")
# An anchor is a hot key, sharded by its own hash, if its distinct passages total more than this many windows of words.
HOT_ANCHOR_WINDOWS = 16
MAX_MERGED_PASSAGE_LENGTH = 10_000


def repeated_word_spans(
    docs: DataFrame, min_words: int = 20, shard_words: int = 16_000
) -> DataFrame:
    """Return overlapping spans (``doc_id``, ``start``, ``end``) covering each previously seen ``min_words`` sequence.

    Each wave broadcasts at most the session's ``MAX_BROADCAST_BYTES``, unless it consists of a single shard.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    spark = docs.sparkSession
    window_config = WindowConfig(
        WORD_UNIT, min_words, gram=max(1, min(6, min_words // 2))
    )
    spans_path = str(resolve_output_folder(spark, None))
    with scratch_tables(spark) as save:
        with scratch_tables(spark) as save_intermediate:
            occurrences, reference = find_shared_passages(
                select_texts_by_id(docs),
                window_config,
                8 * shard_words,
                save_intermediate,
            )
            n_shards = (
                reference.agg(F.sum("length")).first()[0] or 0
            ) // shard_words + 1
            shards = save_intermediate(
                _assign_anchor_shards(reference, n_shards, min_words, shard_words)
            )

            reference = (
                reference.join(shards, "anchor")
                .select(*STREAMED_COLUMNS)
                .repartition(get_compute_partition_count(docs), "shard")
            )
            reference = reference.sortWithinPartitions(*STREAMED_COLUMNS[:3])
            automata = reference.mapInArrow(
                partial(_build_shards, min_words), "shard long, automaton binary"
            )
            automata = save(automata.withColumn("n_bytes", F.length("automaton")))

            per_wave = _shards_per_wave(automata, n_shards)
            waves = range(math.ceil(n_shards / per_wave))
            wave_col = F.expr(f"shard DIV {per_wave}")
            probe_df = salted_join(
                occurrences, shards, ["anchor"], ["doc_id"], "inner"
            ).select(*STREAMED_COLUMNS)
            probe_df = probe_df.repartitionByRange(
                len(waves) * spark.sparkContext.defaultParallelism, "shard", "doc_id"
            )
            probe_df = save(
                probe_df.withColumn("wave", wave_col).sortWithinPartitions(
                    "wave", *STREAMED_COLUMNS[:3]
                ),
                ["wave"],
            )

        for wave_id in waves:
            wave_automata = automata.filter(
                F.col("shard").between(wave_id * per_wave, (wave_id + 1) * per_wave - 1)
            )
            broadcast = spark.sparkContext.broadcast(
                dict(wave_automata.select("shard", "automaton").collect())
            )
            passages = probe_df.filter(F.col("wave") == wave_id).select(
                *STREAMED_COLUMNS
            )
            try:
                passages.mapInArrow(
                    partial(_match_shards, broadcast, min_words), SPAN_SCHEMA
                ).write.parquet(f"{spans_path}/wave={wave_id}")
            finally:
                broadcast.destroy()
    return spark.read.schema(SPAN_SCHEMA).parquet(spans_path).drop("wave")


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, **size_options: int
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and ``kept`` text.

    A word is removed if it is part of a ``min_words`` sequence that also starts earlier, either in a document with a
    smaller id or in the same document, so the first occurrence is retained. Words are split on ASCII whitespace,
    compared exactly, and joined with single spaces in ``kept``. ``size_options`` are passed to
    ``repeated_word_spans`` and affect only performance.

    Null or blank text has no words, and long texts are not truncated. Null and duplicate ids are handled as in
    ``deduplicate_by_key``. Other columns are ignored, and empty input returns no rows.
    """
    deduplicated = with_spans_removed(
        select_texts_by_id(docs),
        repeated_word_spans(docs, min_words, **size_options),
        WORD_UNIT,
    )
    return deduplicated.selectExpr(
        "doc.doc_id",
        "removal.length AS n_words",
        "removal.n_removed",
        "removal.spans",
        "string(removal.kept) AS kept",
    )


def _assign_anchor_shards(
    reference: DataFrame, n_shards: int, min_words: int, shard_words: int
) -> DataFrame:
    """Co-locate anchors that first occur near each other in one shard, so their passages can merge without overlap."""
    anchors = reference.groupBy("anchor").agg(
        F.expr("min(struct(doc_id, start)) AS first"), F.sum("length").alias("n")
    )
    locality_hash = F.xxhash64(
        "first.doc_id", F.floor(F.col("first.start") * HOT_ANCHOR_WINDOWS / shard_words)
    )
    shard_hash = F.when(
        F.col("n") > HOT_ANCHOR_WINDOWS * min_words, F.xxhash64("anchor")
    ).otherwise(locality_hash)
    return anchors.select("anchor", F.pmod(shard_hash, n_shards).alias("shard"))


def _shards_per_wave(automata: DataFrame, n_shards: int) -> int:
    """Return a number of consecutive shards per wave (at least one) that keeps each wave within the broadcast limit."""
    per_wave = n_shards
    limit = MAX_BROADCAST_BYTES.of(automata)
    while per_wave > 1:
        wave_sizes = automata.groupBy(F.expr(f"shard DIV {per_wave}")).agg(
            F.sum("n_bytes").alias("n_bytes")
        )
        if (
            max_wave_bytes := wave_sizes.agg(F.max("n_bytes")).first()[0] or 0
        ) <= limit:
            break
        per_wave = max(1, int(0.9 * per_wave * limit / max_wave_bytes))
    return per_wave


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        *(
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in STREAMED_COLUMNS
        )
    )


def _merge_adjacent_passages(
    rows: Iterable[tuple], min_words: int
) -> Iterator[Passage]:
    """Yield passages in input order, merging those whose sliding windows are consecutive in the same document."""
    doc_id, start, words = None, 0, []
    for _, next_id, next_start, content in rows:
        if (
            next_id == doc_id
            and next_start == start + len(words) - min_words + 1
            and len(words) < MAX_MERGED_PASSAGE_LENGTH
        ):
            words += content.split()[min_words - 1 :]
            continue
        if words:
            yield doc_id, start, words
        doc_id = next_id
        start = next_start
        words = content.split()
    if words:
        yield doc_id, start, words


def _build_shards(min_words: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(
        (row for batch in batches for row in _rows(batch)), itemgetter(0)
    ):
        yield pa.record_batch(
            {
                "shard": [shard],
                "automaton": [
                    build_automaton(_merge_adjacent_passages(rows, min_words))
                ],
            }
        )


def _match_shards(
    automata: Broadcast, min_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield spans that match earlier text. Rows are sorted by shard, so only one automaton is deserialized at a time."""
    loaded_shard = automaton = None
    for batch in batches:
        spans = []
        for shard, rows in groupby(_rows(batch), itemgetter(0)):
            if shard != loaded_shard:
                loaded_shard = shard
                automaton = Automaton(automata.value[shard])
            for passage in _merge_adjacent_passages(rows, min_words):
                spans += automaton.earlier_matches(passage, min_words)
        if spans:
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*spans)],
                ["doc_id", "start", "end"],
            )

"""Derive token-level toxicity labels from document-level labels.

A *cue* is a word or stem that occurs in toxic documents far more often than expected by chance. Its occurrences are
tagged in toxic documents and left untagged elsewhere, so the tagger also learns its benign uses.
All labelled documents are counted, weighted so that a group of duplicates counts as roughly one document.

A toxic document is assumed to contain at least one toxic token. If none of its words passes the significance test,
as in a language with few examples, the candidate with the highest margin is also used as a cue.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.columns import constant_array
from marketgauge.llm.arrays import to_list_array, mix, sliding_reduce
from marketgauge.llm.corpus import select_texts_by_id
from marketgauge.llm.span_tagger import STEM, WORD, SpanTokenizer
from marketgauge.operators.joins import lookup_join
from marketgauge.runtime.batches import Batches
from marketgauge.runtime.workspace import TableWriter

SHINGLE_TOKENS, N_SKETCHES = 5, 3
# Weights are quantised to multiples of this value so that their sums do not depend on row order.
WEIGHT_GRID = 2.0**-20
# Minimum ratio of a cue's odds of occurring in a toxic document to the baseline odds over all words.
MIN_CUE_LIFT = 10
# Maximum expected number of false positives among words in the same frequency band.
EXPECTED_FALSE_CUES = 0.5
# Minimum number of toxic documents for a fallback cue, so that a single mislabelled document cannot create one.
MIN_SUPPORT = 2


def build_weighted_examples(
    docs: DataFrame, labels: DataFrame, save: TableWriter
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_chars``, ``toxic`` and ``weight`` for each document labelled 0 or 1.

    The weight is the reciprocal of the size of the document's largest MinHash bucket, which down-weights duplicates
    and near-duplicates. If a document has conflicting labels, toxic takes precedence.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    ).filter("toxic IN (0, 1)")
    valid_labels = save(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    examples = lookup_join(
        select_texts_by_id(docs), valid_labels, ["doc_id"], ["doc_id"], "inner"
    )
    examples = examples.mapInArrow(
        _with_sketches, "doc_id long, text string, toxic int, sketches array<long>"
    )
    examples = save(
        examples.withColumns(
            {"n_chars": F.length("text"), "text_hash": F.xxhash64("text")}
        )
    )

    doc_sketches = examples.select("doc_id", F.explode("sketches").alias("sketch"))
    shared_sketches = save(doc_sketches.groupBy("sketch").count().filter("count > 1"))
    duplicate_counts = (
        lookup_join(doc_sketches, shared_sketches, ["sketch"], ["doc_id"], "inner")
        .groupBy("doc_id")
        .agg(F.max("count").alias("n"))
    )
    weight = F.ceil(1 / F.coalesce("n", F.lit(1)) / WEIGHT_GRID) * WEIGHT_GRID
    return (
        lookup_join(examples, save(duplicate_counts), ["doc_id"], ["doc_id"])
        .withColumn("weight", weight)
        .drop("sketches", "n")
    )


def find_toxic_cues(examples: DataFrame, save: TableWriter) -> DataFrame:
    """Return the feature key of each candidate ``cue`` and its ``margin`` over the threshold, negative if below it.

    Candidates are scored with a log-likelihood ratio test on their document frequencies (Dunning, 1993).
    """
    counts = examples.select("text", "toxic", "weight").mapInArrow(
        _count_cues, "cue long, toxic double, n double"
    )
    counts = counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    counts = save(
        counts.withColumn("band", F.floor(2 * F.log2(F.col("n") + 1)).cast("int"))
    )
    bands = (
        counts.groupBy("band")
        .agg(F.count("*").alias("size"), F.sum("toxic"), F.sum("n"))
        .collect()
    )
    n_toxic, n_total = (sum(band[column] for band in bands) for column in (2, 3))
    if not 0 < n_toxic < n_total:
        return counts.selectExpr("cue", "0D AS margin").limit(0)

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return F.zeroifnull(observed * F.log(observed / (expected_rate * F.col("n"))))

    toxic_rate = n_toxic / n_total
    toxic_count = F.col("toxic")
    clean_count = F.col("n") - F.col("toxic")
    thresholds = constant_array(
        [math.log(band["size"] / EXPECTED_FALSE_CUES) for band in bands], "double"
    )
    threshold = F.map_from_arrays(
        constant_array([band.band for band in bands], "int"), thresholds
    )[F.col("band")]
    has_min_lift = (
        toxic_count * (1 - toxic_rate) >= MIN_CUE_LIFT * toxic_rate * clean_count
    )
    counts = counts.withColumn(
        "margin",
        llr_term(toxic_count, toxic_rate)
        + llr_term(clean_count, 1 - toxic_rate)
        - threshold,
    )
    return counts.filter(
        has_min_lift & ((F.col("margin") >= 0) | (toxic_count >= MIN_SUPPORT))
    ).select("cue", "margin")


def find_cue_spans(
    examples: DataFrame, cues: DataFrame, save: TableWriter
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of the cues in toxic examples. A token matching two cues appears twice."""
    toxic_docs = examples.filter("toxic = 1").select("doc_id", "text")
    occurrences = toxic_docs.mapInArrow(
        _locate_cues, "doc_id long, start long, end long, cue long"
    )
    occurrences = save(
        lookup_join(occurrences, cues, ["cue"], ["doc_id", "start"], "inner")
    )
    required_margins = occurrences.groupBy("doc_id").agg(
        F.least(F.max("margin"), F.lit(0.0)).alias("needed")
    )
    selected_cues = (
        occurrences.join(required_margins, "doc_id")
        .filter("margin >= needed")
        .select("cue")
        .distinct()
    )
    return lookup_join(
        occurrences, save(selected_cues), ["cue"], ["doc_id", "start"], "inner"
    ).drop("cue", "margin")


def _with_sketches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, tokens in SpanTokenizer().read_all(batches):
        # Zero-pad each text so that shingles never cross into the next one and short texts still get a shingle.
        positions = np.arange(len(tokens.words)) + SHINGLE_TOKENS * (
            rows := tokens.rows
        )
        padded = np.zeros(len(positions) + SHINGLE_TOKENS * len(batch), np.uint64)
        padded[positions] = tokens.features[tokens.words, WORD]
        shingles = sliding_reduce(mix, padded, SHINGLE_TOKENS)[positions]
        sketches = (
            np.full((N_SKETCHES, len(batch)), np.iinfo(np.int64).max)
            - np.arange(N_SKETCHES)[:, None]
        )
        for min_hashes in sketches:
            shingles = mix(shingles, np.uint64(1))
            np.minimum.at(min_hashes, rows, shingles.view(np.int64))
        yield batch.append_column(
            "sketches",
            to_list_array(sketches.T.ravel(), N_SKETCHES * np.arange(len(batch) + 1)),
        )


def _count_cues(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the weighted toxic and total document frequency of each word. A stem's counts are the sum over its words."""
    for batch, tokens in SpanTokenizer().read_all(batches):
        weights, labels = batch["weight"].to_numpy(), batch["toxic"].to_numpy()
        rows, words = np.divmod(
            pa.array(tokens.rows << 32 | tokens.words).unique().to_numpy(), 1 << 32
        )
        for feature_type in (WORD, STEM):
            cues, cue_indices = np.unique(
                tokens.features[:, feature_type], return_inverse=True
            )
            totals = [
                np.bincount(cue_indices[words], doc_weights[rows]).astype(float)
                for doc_weights in (weights * labels, weights)
            ]
            yield pa.record_batch([cues.view(np.int64), *totals], ["cue", "toxic", "n"])


def _locate_cues(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, tokens in SpanTokenizer().read_all(batches):
        span_columns = {
            "doc_id": batch["doc_id"].take(tokens.rows),
            "start": tokens.starts,
            "end": tokens.ends,
        }
        for feature_type in (WORD, STEM):
            yield pa.record_batch(
                span_columns
                | {"cue": tokens.features[tokens.words, feature_type].view(np.int64)}
            )

"""Toxicity model release: threshold evaluation on held-out labels, and model persistence for later batches."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.span_tagger import SpanTagger
from marketgauge.llm.toxicity import ToxicityModel
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import create_small_dataframe
from marketgauge.sources.sinks import write_table

MODEL_SCHEMA = "keys array<long>, weights array<double>, bias double, coupling double, curve array<double>"
THRESHOLD_STEPS = 100


def threshold_report(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``n_flagged``, ``precision``, ``recall`` and ``clean_lost`` for each candidate ``threshold``.

    Thresholds run from 0 to the highest score in steps of 0.01 and are inclusive. ``clean_lost`` is the false positive
    rate. Ratios with a zero denominator are null. Only documents with an id, a score and a ``toxic`` label of 0 or 1
    are counted, deduplicated to their highest score and label. The result is empty if there are no such documents.
    """
    doc_scores = (
        scores.filter("score BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(F.max("score").alias("score"))
    )
    doc_labels = (
        labels.filter("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) AS toxic"))
    )
    score_bucket = (
        F.floor(F.col("score").cast("decimal(19, 18)") * THRESHOLD_STEPS)
        .cast("int")
        .alias("reached")
    )
    counts = (
        doc_scores.join(doc_labels, "doc_id")
        .groupBy(score_bucket, "toxic")
        .agg(F.count("*").alias("n"))
    )

    counts = counts.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(THRESHOLD_STEPS)))
    )
    counts = counts.withColumn("flagged", F.expr("IF(reached >= step, n, 0)"))
    report = counts.groupBy((F.col("step") / THRESHOLD_STEPS).alias("threshold")).agg(
        F.sum("flagged").alias("n_flagged"),
        F.expr("try_divide(sum(flagged * toxic), sum(flagged)) AS precision"),
        F.expr("try_divide(sum(flagged * toxic), sum(n * toxic)) AS recall"),
        F.expr(
            "try_divide(sum(flagged * (1 - toxic)), sum(n * (1 - toxic))) AS clean_lost"
        ),
    )
    return report.filter("n_flagged > 0")


def save_toxicity_model(
    model: ToxicityModel, folder: Folder, name: str = "toxicity_model"
) -> None:
    """Write the model as a single-row table. Its size is bounded by the size of the tagger's training sample."""
    tagger = model.tagger
    row = (
        tagger.keys.view(np.int64),
        tagger.weights,
        tagger.bias,
        tagger.coupling,
        model.curve,
    )
    write_table(create_small_dataframe(folder.spark, [row], MODEL_SCHEMA), folder, name)


def load_toxicity_model(folder: Folder, name: str = "toxicity_model") -> ToxicityModel:
    """Load a saved model. It reproduces the original model's scores and spans exactly."""
    keys, weights, bias, coupling, curve = (
        folder.spark.read.schema(MODEL_SCHEMA).parquet(str(folder / name)).first()
    )
    tagger = SpanTagger(
        np.array(keys, np.int64).view(np.uint64), np.array(weights), bias, coupling
    )
    return ToxicityModel(tagger, tuple(curve))

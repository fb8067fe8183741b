"""Load and score uploaded survey files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import array_sum
from marketgauge.method.indicators import N_PRICED, N_STOCKED
from marketgauge.method.pillars import Method
from marketgauge.method.questionnaire import STANDARD_NAMING, ColumnNaming
from marketgauge.method.standard import STANDARD
from marketgauge.operators.summaries import Measure
from marketgauge.plans.scoring.scorecard import score_markets
from marketgauge.runtime.files import Folder, make_unique_name
from marketgauge.runtime.workspace import (
    collect_bounded,
    materialize,
    resolve_output_folder,
)
from marketgauge.schemas import MARKET_KEYS
from marketgauge.sources.ledger import Ledger
from marketgauge.sources.sinks import write_scores_csv, write_table
from marketgauge.sources.tables import get_market_keys, read_repartitioned
from marketgauge.sources.uploads import (
    LINE_KEYS,
    UploadStore,
    classify_lines,
    rejected_files,
    rejected_records,
    typed_cell,
    with_numbered_items,
)


def load_uploads(
    lines: DataFrame,
    store: UploadStore,
    keys: Sequence[str] = MARKET_KEYS,
    naming: ColumnNaming = STANDARD_NAMING,
) -> DataFrame:
    """Add the uploads to the store, and return each record's load status and reconciliation columns."""
    classified = materialize(classify_lines(lines, keys, naming).drop("goods", "asked"))
    store.add(classified)
    price_sum = F.when(F.array_size("prices") > 0, array_sum("prices")).alias(
        "price_sum"
    )
    records = classified.filter("status <> 'header'")
    return records.select(
        *LINE_KEYS, "status", *map(typed_cell, MARKET_KEYS), "filled_fields", price_sum
    )


def survey_csv_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Load uploaded files with differing headers into one typed survey table, and quarantine malformed input."""
    store = UploadStore(resolve_output_folder(spark, output) / "uploads")
    return load_uploads(
        read_repartitioned(spark, data_dir, "survey_csv_lines"),
        store,
        get_market_keys(spark),
        method.naming,
    )


def score_each_upload(
    lines: DataFrame, folder: Folder, method: Method, keys: Sequence[str]
) -> DataFrame:
    """Score each upload independently, deriving the goods from its header and national prices from its records.

    Publishes ``rejected_files`` and ``rejected_records`` for these uploads.
    """
    classified = materialize(
        classify_lines(lines, keys, method.naming).drop(
            "other_goods", "prices", "asked"
        )
    )
    write_table(rejected_files(classified), folder, "rejected_files")
    write_table(rejected_records(classified), folder, "rejected_records")

    item_counts = {name: Measure(F.max, name) for name in (N_PRICED, N_STOCKED)}
    survey = with_numbered_items(classified, method.naming)
    return score_markets(survey, method, scope=["upload_id"], extra=item_counts).drop(
        *item_counts
    )


def score_uploads(
    lines: DataFrame,
    folder: Folder,
    method: Method = STANDARD,
    keys: Sequence[str] = MARKET_KEYS,
) -> DataFrame:
    """Score the uploads and write the results as CSV, partitioned by upload, to a new folder under ``upload_scores``.

    ``upload_score_index`` is then updated with the ``path`` of each upload's current scores. The previous entry of
    every incoming upload is removed, even if it now has no scores. Files of other uploads are left unchanged, and a
    previous run's folder is archived to ``_replaced`` once the index no longer references it.
    """
    scores = materialize(score_each_upload(lines, folder, method, keys))
    run_path = f"upload_scores/{make_unique_name('run')}"
    write_scores_csv(scores, folder, run_path, split_by="upload_id")
    index = scores.select(
        "upload_id",
        F.concat(F.lit(f"{run_path}/upload_id="), "upload_id").alias("path"),
    ).distinct()

    ledger = Ledger(folder / "_score_index")
    previous_index = ledger.read(ledger.state().get("parts", []), index.schema)
    parts = [
        ledger.write(
            index.union(
                previous_index.join(
                    lines.select("upload_id").distinct(), "upload_id", "anti"
                )
            ),
            "index",
        )
    ]
    ledger.record({"parts": parts})
    index = write_table(ledger.read(parts, index.schema), folder, "upload_score_index")
    referenced_runs = collect_bounded(
        index.select(F.split("path", "/")[1]).distinct(), "the list of runs"
    )
    for stale_run in set((folder / "upload_scores").names()).difference(
        *referenced_runs
    ):
        (folder / "upload_scores" / stale_run).move_to(
            folder / "_replaced" / "upload_scores" / stale_run
        )
    return scores


def score_survey_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Score all uploaded survey CSVs in one batch and write score CSVs; an invalid file does not block the others."""
    lines = read_repartitioned(spark, data_dir, "survey_csv_lines")
    return score_uploads(
        lines, resolve_output_folder(spark, output), method, get_market_keys(spark)
    )

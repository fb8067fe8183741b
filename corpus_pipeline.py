"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py DATA --output OUT``.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names. All stages process long texts without truncation and return
an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketgauge.llm.minhash_dedup import drop_near_duplicates
from marketgauge.llm.packing import assemble_sequences, pack_documents
from marketgauge.llm.personal_data import redact_personal_data
from marketgauge.llm.quality import drop_low_quality
from marketgauge.llm.queries import WORD_MODEL
from marketgauge.llm.suffix_dedup import strip_repeated_bytes_from_docs
from marketgauge.llm.tokenizer_files import load_tokenizer
from marketgauge.runtime.files import Folder, make_unique_name
from marketgauge.runtime.session import build_session
from marketgauge.runtime.workspace import resolve_output_folder
from marketgauge.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive, truncated or symbol-heavy.

    A metric exactly at its threshold passes. Rows are evaluated independently, so duplicates and null ids are kept.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Rows with a null id are dropped, and among rows that share an id the one with the greatest text is kept. Null and
    blank texts never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of every 200-byte substring that appears more than once.

    Documents that become empty are kept, as are null and empty texts. Ids are handled as in ``near_duplicates``.
    """
    return strip_repeated_bytes_from_docs(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII with placeholders such as ``[EMAIL]``; overlapping spans share one placeholder.

    All rows are kept, including duplicates and rows with a null id. Null and empty texts are unchanged.
    """
    return redact_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's token ids and position in a 2,048-token sequence.

    A null or empty text yields one chunk containing only the EOS token. Document ids are handled as in
    ``near_duplicates``, and other columns are dropped.
    """
    return pack_documents(docs, load_tokenizer(spark, WORD_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Each stage writes to a staging directory that is renamed on completion. Rerunning with the same ``output``
    resumes after the last completed stage, so use a new output directory for new documents.
    """
    folder = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _materialize_stage(folder, name, partial(stage, spark, docs, sf_dir))
    return docs


def _materialize_stage(
    folder: Folder, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    if not (folder / name).exists():
        staging_dir = folder / make_unique_name("_draft")
        compute().write.parquet(str(staging_dir))
        staging_dir.move_to(folder / name)
    return folder.spark.read.parquet(str(folder / name))


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the padded sequences alongside the stage outputs, and print each table's row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the tables; a stopped run goes on in it",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default spark-submit decides",
    )
    options = parser.parse_args(arguments)

    spark = build_session(options.master)
    folder = Folder(spark, options.output)
    chunks_df = run(spark, options.data, options.output)
    _materialize_stage(folder, "sequences", partial(assemble_sequences, chunks_df))
    for name in [*dict(STAGES), "sequences"]:
        print(f"{name:<18}{spark.read.parquet(str(folder / name)).count():>15,} rows")


if __name__ == "__main__":
    main()

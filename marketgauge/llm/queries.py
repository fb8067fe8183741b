"""Queries that run each operator on a full input table, summarizing large outputs as counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import record
from marketgauge.llm.chat_digests import conversation_digests
from marketgauge.llm.chat_format import ChatTemplate, format_conversations
from marketgauge.llm.embedding_dedup import embedding_groups
from marketgauge.llm.minhash_dedup import near_duplicate_groups
from marketgauge.llm.packing import split_into_pieces, pack_pieces
from marketgauge.llm.periodic_runs import RUN_FIELDS, collapse_periodic_runs
from marketgauge.llm.personal_data import find_personal_data
from marketgauge.llm.personal_labelers import EXACT_FORMATS
from marketgauge.llm.piece_encoding import encode_pieces
from marketgauge.llm.quality import quality_report
from marketgauge.llm.substring_dedup import remove_repeated_words
from marketgauge.llm.suffix_dedup import remove_repeated_bytes
from marketgauge.llm.token_counts import count_tokens
from marketgauge.llm.tokenizer_files import load_tokenizer
from marketgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from marketgauge.runtime.workspace import resolve_output_folder
from marketgauge.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"
CONTEXT_TOKENS = 4_096
N_FOLDS = 5


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group at a cosine similarity threshold of 0.95."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(spark, PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_table(spark, data_dir, "documents"), tokenizer, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-format PII counts and digest, plus all its spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in EXACT_FORMATS
        ],
        F.sha2(format_spans(filter_spans(*EXACT_FORMATS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality_report(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's tokens and flag those over the context limit. Creates an empty ``cache`` if none is given."""
    tokenizer = load_tokenizer(spark, PIECE_MODEL, tokenizer_dir)
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        str(resolve_output_folder(spark, cache)),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def substring_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 20-word sequences that occur earlier in the corpus."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, returning each piece's position and a checksum of its ids."""
    tokenizer = load_tokenizer(spark, WORD_MODEL, tokenizer_dir)
    pieces = split_into_pieces(read_table(spark, data_dir, "documents"), tokenizer)
    return pack_pieces(pieces.drop("ids"))


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def suffix_array_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each conversation's sizes and digests, derived from its formatted token ids and loss mask."""
    template = ChatTemplate(
        load_tokenizer(turns.sparkSession, PIECE_MODEL, tokenizer_dir)
    )
    return conversation_digests(format_conversations(turns, template), template)


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count and longest run, with digests of all runs and the collapsed text.

    Ties on length are broken by earliest start, then shortest period. The longest-run columns are null if the
    document has no runs.
    """
    ranked_runs = F.transform("runs", lambda run: record(rank=-run["length"], run=run))
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", *[run[name] for name in RUN_FIELDS]),
    )
    return (
        collapse_periodic_runs(docs)
        .withColumn("longest", F.array_min(ranked_runs)["run"])
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length DIV longest.period AS exponent_milli"),
            F.sha2(F.concat_ws("", run_lines), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans. One of five folds is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("spans"),
    )

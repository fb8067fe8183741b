"""Tests for the queries (against brute force on the sample tables), empty-table handling and the corpus pipeline."""

from __future__ import annotations

import re
import zlib
from concurrent.futures import Future

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketgauge.llm import queries
from marketgauge.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    decode_conversations,
)
from marketgauge.runtime.workspace import get_checkpoint_folder
from marketgauge.sources.tables import read_table
from tests.comparing import assert_same_rows, run_checks_concurrently
from tests.llm import brute_force
from tests.llm.brute_force import (
    assert_gapless,
    pack_token_ids,
    passes_quality_rules,
    compute_quality_metrics,
    sha256,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    make_dirty_rows,
)

QUERIES = [
    "embedding_near_duplicates",
    "sentencepiece_round_trip",
    "personal_data_spans",
    "quality_verdicts",
    "token_counts",
    "substring_duplicates",
    "packed_sequences",
    "minhash_near_duplicates",
    "suffix_array_duplicates",
]


class ExpectedResults:
    """Expected rows for each query, from the method of the same name. Placement of packed pieces is unspecified."""

    def __init__(self, data_dir: str, piece_library, word_library) -> None:
        self.data_dir = data_dir
        self.pieces = piece_library
        self.words = word_library
        self.texts = self.column("documents", "doc_id", "text")

    def column(self, table: str, key_col: str, value_col: str) -> dict:
        return {
            row[key_col]: row[value_col]
            for row in pq.read_table(f"{self.data_dir}/{table}.parquet").to_pylist()
        }

    def embedding_near_duplicates(self):
        return brute_force.embedding_groups(
            self.column("embeddings", "vec_id", "embedding")
        )

    def sentencepiece_round_trip(self):
        for doc_id, text in self.texts.items():
            token_ids = self.pieces.encode(text, add_bos=True, add_eos=True)
            yield doc_id, len(token_ids), sha256(pack_token_ids(token_ids)), sha256(
                self.pieces.decode(token_ids)
            )

    def personal_data_spans(self):
        for doc_id, text in self.texts.items():
            spans = brute_force.find_exact_pii_spans(text)
            counts = [
                sum(span[0] == pii_type for span in spans)
                for pii_type in ("email", "ip", "card", "phone")
            ]
            secret_spans = [
                ("secret", *match.span(1))
                for match in re.finditer(r'(?i)token = "([0-9a-f]{40})', text)
            ]
            serialized_exact, serialized_all = (
                ",".join(":".join(map(str, span)) for span in span_list)
                for span_list in (spans, spans + secret_spans)
            )
            yield doc_id, *counts, sha256(serialized_exact), serialized_all

    def quality_verdicts(self):
        return [
            (doc_id, *compute_quality_metrics(text), passes_quality_rules(text))
            for doc_id, text in self.texts.items()
        ]

    def token_counts(self):
        counts = {
            doc_id: len(self.pieces.encode(text)) for doc_id, text in self.texts.items()
        }
        return [
            (doc_id, len(self.texts[doc_id].encode()), n_tokens, n_tokens > 4_096)
            for doc_id, n_tokens in counts.items()
        ]

    def substring_duplicates(self):
        return [
            (*stats, sha256(deduplicated_text))
            for *stats, _, deduplicated_text in brute_force.remove_repeated_word_spans(
                self.texts
            )
        ]

    def packed_sequences(self):
        for doc_id, text in self.texts.items():
            token_ids = [*self.words.encode(text, add_special_tokens=False).ids, 0]
            for start in range(0, len(token_ids), 2_048):
                piece_token_ids = token_ids[start : start + 2_048]
                yield doc_id, start // 2_048, start, len(piece_token_ids), zlib.crc32(
                    pack_token_ids(piece_token_ids)
                )

    def minhash_near_duplicates(self):
        return brute_force.near_duplicate_groups(self.texts)

    def suffix_array_duplicates(self):
        removals = brute_force.remove_repeated_byte_spans(self.texts)
        return [
            (*stats, len(spans), sha256(deduplicated_text))
            for *stats, spans, deduplicated_text in removals
        ]


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for filename in (
        "documents.parquet",
        "embeddings.parquet",
        "conversations.parquet",
    ):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{filename}").slice(0, 0), data_dir / filename
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, empty_dir, piece_library, word_library
) -> dict[str, Future]:
    def check_query(name: str) -> None:
        expected = list(
            getattr(ExpectedResults(sample_dir, piece_library, word_library), name)()
        )
        result_df, empty_result_df = (
            getattr(queries, name)(spark, data_dir)
            for data_dir in (sample_dir, empty_dir)
        )
        assert_same_rows(
            result_df.select(result_df.columns[: len(expected[0])]), expected
        )
        assert (
            empty_result_df.dtypes == result_df.dtypes
            and empty_result_df.collect() == []
        )

    get_checkpoint_folder(spark)
    return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_brute_force_and_returns_no_rows_for_empty_table(
    comparisons, name
):
    comparisons[name].result()


def test_empty_conversations_table_returns_no_rows(spark, empty_dir, piece_tokenizer):
    template = ChatTemplate(piece_tokenizer)
    formatted_df = format_conversations(
        read_table(spark, empty_dir, "conversations"), template
    )
    assert decode_conversations(formatted_df, template).collect() == []


def test_every_stage_handles_empty_table(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


def test_each_stage_consumes_previous_stage_output(
    spark, folder, tmp_path, word_library, capsys
):
    # The email address is synthetic.
    original = generate_text(200, "original")
    notice = generate_text(60, "notice")
    left = generate_text(90, "left")
    right = generate_text(90, "right")
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS[:5], 20)),
        1: original + " ###" * 200,
        2: original,
        3: original,
        4: edited(original, 2, 0),
        5: f"{left}:{notice}",
        6: f"{notice};{right} write to a.b@example.com",
        7: generate_text(5_000, "long"),
    }
    docs_df = documents(spark, make_dirty_rows(texts))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(folder)).collect()

    stage_dfs = [
        spark.read.parquet(str(folder / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    assert {row.doc_id for row in stage_dfs[0].collect()} == {2, 3, 4, 5, 6, 7, None}
    expected_texts = {
        2: original,
        5: f"{left}:",
        6: f";{right} write to [EMAIL]",
        7: texts[7],
    }
    assert_same_rows(stage_dfs[-1].select("doc_id", "text"), expected_texts.items())
    for doc_id, text in expected_texts.items():
        packed_ids = b"".join(
            piece.ids for piece in sorted(pieces) if piece.doc_id == doc_id
        )
        assert packed_ids == pack_token_ids(
            [*word_library.encode(text, add_special_tokens=False).ids, 0]
        )
    assert_gapless(pieces, 2_048)
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path), str(folder)), pieces)

    corpus_pipeline.main([str(tmp_path), "--output", str(folder)])
    assert ["near_duplicates", "4", "rows"] in [
        line.split() for line in capsys.readouterr().out.splitlines()
    ]
    sequences = {
        row.sequence_id: row.ids
        for row in spark.read.parquet(str(folder / "sequences")).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )

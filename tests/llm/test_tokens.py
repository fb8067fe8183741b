"""Tests for chunk-table encoding and cached token counts, checked against the reference tokenizer libraries."""

from __future__ import annotations

from itertools import chain

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketgauge.llm import chunk_table
from marketgauge.llm.arrays import split_texts, flat_values
from marketgauge.llm.piece_encoding import decode_pieces, encode_pieces
from marketgauge.llm.queries import PIECE_MODEL, WORD_MODEL
from marketgauge.llm.token_counts import count_tokens
from marketgauge.llm.tokenizer_files import load_tokenizer
from tests.comparing import assert_same_rows
from tests.llm.brute_force import pack_token_ids
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    make_dirty_rows,
)

FRAGMENTS = [
    *" \n\t\x0b\u00a0▁'.,!1aAsÉßµÿİΣ語\u0301",
    "  ",
    "the",
    "Ing",
    "ª",
    "×",
    "<|endoftext|>",
    "<s>",
]


@pytest.mark.parametrize(
    "name, splits",
    [(PIECE_MODEL, True), (WORD_MODEL, True), ("byte_bpe_50k.json", False)],
)
def test_chunked_encoding_matches_full_text_encoding(spark, name, splits):
    tokenizer = load_tokenizer(spark, name)
    assert tokenizer.splits_at_spaces == splits

    @settings(derandomize=True, database=None, deadline=None, max_examples=500)
    @given(st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=30).map("".join))
    def assert_encodings_match(text):
        data, offsets = flat_values(pa.array([tokenizer.chunk_prefix + text]))
        chunks = (
            split_texts(data, offsets, tokenizer.chunk_starts(data))[0]
            .cast(pa.string())
            .to_pylist()
        )
        assert (
            list(chain(*tokenizer.encode_chunks(chunks))) == tokenizer.encode([text])[0]
        )

    assert_encodings_match()


@pytest.mark.parametrize("block_bytes", [1, 3_000, 1 << 20])
def test_encoding_and_decoding_match_sentencepiece(
    spark, piece_tokenizer, piece_library, block_bytes
):
    long_text = " ".join(f"w{i}" for i in range(min(block_bytes, 70_000)))
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            f"{long_text} {long_text}",
            *(generate_text(300, i % 5) for i in range(8)),
        ]
    )
    docs_df = documents(spark, make_dirty_rows(texts))
    encoded_df = encode_pieces(docs_df, piece_tokenizer, block_bytes=block_bytes)
    token_ids_by_doc = {
        doc_id: piece_library.encode(text or "", add_bos=True, add_eos=True)
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            pack_token_ids(token_ids),
            len(token_ids),
            piece_library.decode(token_ids),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert_same_rows(
        encoded_df.withColumn("text", decode_pieces("ids", piece_tokenizer)), expected
    )


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(
    spark, folder, piece_tokenizer, piece_library, word_tokenizer, word_library
):
    def check_counts_and_get_cache_size(texts, tokenizer, encode) -> int:
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text or "")))
            for doc_id, text in texts.items()
        ]
        assert_same_rows(
            count_tokens(
                documents(spark, make_dirty_rows(texts)), tokenizer, str(folder)
            ),
            expected,
        )
        return spark.read.parquet(
            str(folder / f"tokenizer={tokenizer.version}")
        ).count()

    # Null and empty texts share a cache entry, and a literal SentencePiece marker (U+2581) counts as a space.
    initial_texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, generate_text(20_000, "long"), "a b", "a b", "a▁b"]
    )
    n_distinct = len(EDGE_CASE_TEXTS) + 1
    assert (
        check_counts_and_get_cache_size(
            initial_texts, piece_tokenizer, piece_library.encode
        )
        == n_distinct
    )
    assert (
        check_counts_and_get_cache_size(
            initial_texts, piece_tokenizer, piece_library.encode
        )
        == n_distinct
    )
    assert (
        check_counts_and_get_cache_size(
            {1: "a b", 2: "new", 3: "new"}, piece_tokenizer, piece_library.encode
        )
        == n_distinct + 1
    )

    case_variants = {1: "a b", 2: "A \n B", 3: "<|endoftext|>", 4: "<|ENDOFTEXT|>"}
    assert (
        check_counts_and_get_cache_size(
            case_variants, word_tokenizer, word_library.encode
        )
        == 3
    )


@pytest.mark.parametrize(
    "limits", [{"MAX_BUCKETS": 2}, {"MAX_TABLE_CHUNKS": 5, "ANSWERED_BYTES": 1}]
)
def test_shared_buckets_and_full_chunk_table_do_not_change_token_ids(
    spark, piece_tokenizer, piece_library, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(chunk_table, name, value)
    texts = assign_doc_ids([generate_text(200, i % 7) for i in range(20)])
    encoded_df = chunk_table.encode_by_chunks(
        documents(spark, texts), piece_tokenizer, block_bytes=2_000
    )
    assert_same_rows(
        encoded_df,
        [
            (doc_id, pack_token_ids(piece_library.encode(text)))
            for doc_id, text in texts.items()
        ],
    )

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketgauge.llm.queries import PIECE_MODEL, WORD_MODEL
from marketgauge.llm.tokenizer_files import load_tokenizer


@pytest.fixture(scope="session")
def piece_tokenizer(spark):
    return load_tokenizer(spark, PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer(spark):
    return load_tokenizer(spark, WORD_MODEL)


@pytest.fixture(scope="session")
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


@pytest.fixture(scope="session")
def word_library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_MODEL))

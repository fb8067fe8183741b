"""A common interface for pretrained tokenizers: SentencePiece ``.model`` and ``tokenizers`` ``.json`` files.

The file is size-checked, read once and serialised with the tasks, so executors do not need access to its path.
Token ids are stored as binary columns of little-endian unsigned 32-bit integers, the format training loaders read.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from marketgauge.llm.arrays import (
    to_binary_array,
    is_whitespace,
    lengths_to_offsets,
    run_starts,
)
from marketgauge.runtime.files import Folder

ID_TYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 << 20
SPACE_MARKER = "▁"
# Pre-tokenizer regex of word-level BPE models: contractions, letters, single digits and other symbols; no whitespace.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin-1 letters followed by punctuation. Word-level models split between the two and map each character independently.
PLAIN_WORD = re.compile(r"[ \t-\r]*([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?]*)")


@dataclass(frozen=True)
class Tokenizer(ABC):
    content: bytes

    # Prefix to prepend to a text so that its first chunk has the same form as the others.
    chunk_prefix = ""

    def __getstate__(self) -> dict:
        """Pickle only the file content and ``splits_at_spaces``; tasks load the model lazily."""
        return {"content": self.content, "splits_at_spaces": self.splits_at_spaces}

    @property
    def version(self) -> str:
        """A digest of the file content and the version of the library that reads it."""
        return hashlib.sha256(self.library.encode() + b"\n" + self.content).hexdigest()

    @property
    @abstractmethod
    def library(self) -> str:
        """The name and version of the library."""

    @property
    @abstractmethod
    def splits_at_spaces(self) -> bool:
        """Whether encoding a text is equivalent to concatenating the token ids of its words."""

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode whole texts to token ids, without BOS, EOS or padding tokens, truncation or sampling."""

    @abstractmethod
    def normalise(self, text: str) -> str:
        """Return a normalised form of the text that still determines its token ids."""

    @abstractmethod
    def chunk_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 bytes at guaranteed token boundaries; all false if the model guarantees none."""

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Encode chunks to the token ids they would have within their full texts."""


class PieceTokenizer(Tokenizer):
    chunk_prefix = " "
    library = f"sentencepiece {sentencepiece.__version__}"

    @cached_property
    def model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def splits_at_spaces(self) -> bool:
        """Whether normalisation only marks spaces, and no piece has a space marker after another character."""
        probe = "  A\tb ﬁ  é\n "
        pieces = self.model.id_to_piece(list(range(self.model.vocab_size())))
        only_marks_spaces = self.normalise(probe) == f" {probe}".replace(
            " ", SPACE_MARKER
        )
        return only_marks_spaces and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist()) if len(ids) else ""

    def normalise(self, text: str) -> str:
        return self.model.normalize(text)

    def chunk_starts(self, data: np.ndarray) -> np.ndarray:
        starts = run_starts(data == ord(" ")) & self.splits_at_spaces
        # A literal space marker in the text may merge with the spaces that follow it.
        starts[1:] &= data[:-1] != SPACE_MARKER.encode()[-1]
        return starts

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Encode each chunk without its first space, since SentencePiece prepends a marker to any non-empty text."""
        single_space_ids = [self.model.piece_to_id(SPACE_MARKER)]
        encoded = self.encode([chunk[1:] for chunk in chunks])
        return [
            single_space_ids if chunk == " " else ids
            for chunk, ids in zip(chunks, encoded)
        ]


class JsonTokenizer(Tokenizer):
    library = f"tokenizers {tokenizers.__version__}"

    @cached_property
    def model(self) -> tokenizers.Tokenizer:
        # Disable multithreading, as each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def added_tokens(self) -> list[str]:
        return [
            token.content for token in self.model.get_added_tokens_decoder().values()
        ]

    @cached_property
    def splits_at_spaces(self) -> bool:
        """Whether this is a word-level model that drops whitespace, and no added token can be a plain word."""
        config = json.loads(self.content)
        normaliser = config["normalizer"] or {"normalizers": []}
        return (
            config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": WORD_SPLITTERS}
            and all(
                step in WORD_NORMALISERS
                for step in normaliser.get("normalizers", [normaliser])
            )
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
        )

    @cached_property
    def spellings(self) -> list[str]:
        """A translation table from each Latin-1 character to its normalised, byte-level form."""
        normalised = map(
            self.model.normalizer.normalize_str if self.model.normalizer else str,
            map(chr, range(256)),
        )
        return [
            "".join(part for part, _ in self.model.pre_tokenizer.pre_tokenize_str(char))
            for char in normalised
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def normalise(self, text: str) -> str:
        """Normalise the text unless it contains an added token, since those are matched before normalisation."""
        if self.model.normalizer is None or any(
            token in text for token in self.added_tokens
        ):
            return f"raw {text}"
        return f"normal {self.model.normalizer.normalize_str(text)}"

    def chunk_starts(self, data: np.ndarray) -> np.ndarray:
        return run_starts(is_whitespace(data)) & self.splits_at_spaces

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Encode chunks, passing plain words directly to the BPE model, which takes a third of the full pipeline's time."""
        if not self.splits_at_spaces:
            return self.encode(chunks)
        tokenize = self.model.model.tokenize
        char_table = self.spellings
        matches = list(map(PLAIN_WORD.fullmatch, chunks))
        fallback_ids = iter(
            self.encode([chunk for chunk, match in zip(chunks, matches) if not match])
        )

        def encode_word(match: re.Match) -> list[int]:
            return [
                token.id
                for part in match.groups()
                if part
                for token in tokenize(part.translate(char_table))
            ]

        return [
            encode_word(match) if match else next(fallback_ids) for match in matches
        ]


def load_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> Tokenizer:
    """Load the tokenizer file ``name`` from ``folder``, which defaults to the local path in ``$TOKENIZER_DIR``."""
    if folder is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
        folder = "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"])
    file = Folder(spark, folder) / name
    if file.size() > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to be sent with the tasks")
    return (PieceTokenizer if name.endswith(".model") else JsonTokenizer)(
        file.read_bytes()
    )


def ids_column(sequences: Sequence[Sequence[int]]) -> pa.Array:
    offsets = lengths_to_offsets(list(map(len, sequences)))
    return to_binary_array(
        np.fromiter(chain.from_iterable(sequences), ID_TYPE, offsets[-1]), offsets
    )

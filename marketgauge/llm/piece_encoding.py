"""SentencePiece encoding via a lookup table of distinct marker-prefixed words, and the matching decoder."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.arrays import flat_values
from marketgauge.llm.chunk_table import BLOCK_BYTES, encode_by_chunks
from marketgauge.llm.tokenizer_files import ID_TYPE, PieceTokenizer


def encode_pieces(
    docs: DataFrame,
    tokenizer: PieceTokenizer,
    add_begin: bool = True,
    add_end: bool = True,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, token ``ids`` identical to SentencePiece's, and ``n_tokens``.

    Each distinct marker-prefixed word in the corpus is tokenized once (see ``chunk_table``). If the model has pieces
    that span a word boundary marker, or normalizes text, distinct full texts are used as chunks instead. ``round_trip``
    adds a ``decoded`` text column without the second Python worker that ``decode_pieces`` would need.

    Null or empty text yields only the BOS and EOS ids, and text is never truncated. Null and duplicate document ids
    are handled as in ``deduplicate_by_key``. Other columns are ignored, and empty input returns no rows.
    """
    prefix_ids = [tokenizer.model.bos_id()] * add_begin
    suffix_ids = [tokenizer.model.eos_id()] * add_end
    decode = partial(_decode, tokenizer) if round_trip else None
    encoded = encode_by_chunks(
        docs, tokenizer, prefix_ids, suffix_ids, block_bytes, decode
    )
    return encoded.withColumn("n_tokens", F.expr(f"length(ids) DIV {ID_TYPE.itemsize}"))


def decode_pieces(ids: Column | str, tokenizer: PieceTokenizer) -> Column:
    """Decode a column of token ids with SentencePiece. Null or empty values decode to an empty string."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return _decode(tokenizer, column)

    return decode(ids)


def _decode(tokenizer: PieceTokenizer, column: pa.Array) -> pa.Array:
    values, offsets = flat_values(column, ID_TYPE)
    return pa.array(
        [
            tokenizer.decode(values[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ],
        pa.string(),
    )

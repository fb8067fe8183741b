"""Bloom filter that isolates the rows a join or window may affect, so that the rest can skip the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Bloom filter is broadcast as at most 2 ** 19 words of 64 bits, regardless of the number of keys.
SIEVE_BITS = 2**25


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may occur in ``keys_df`` and rows whose keys definitely do not.

    Each result reads ``df`` once. Every key in ``keys_df`` sets one bit by its hash, so equal keys, including nulls,
    end up on the same side. The false positive rate is about 3% for a million keys.
    """
    keys_df = keys_df.select(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    bit_index = F.pmod(F.xxhash64(*keys), SIEVE_BITS)
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(bloom_filter, is_bit_set, "left_semi"), df.join(
        bloom_filter, is_bit_set, "left_anti"
    )

"""Fuzzy join of names by edit distance, using equi-joins on blocking keys with no false negatives.

Short names use a symmetric deletion index: two names within d edits become equal after at most d deletions
from each. That index grows quadratically with name length, so long names are split into d + 1 segments
instead. At least one segment is unchanged by the edits and shifted by at most d positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.operators.pairs import join_in_tiles
from marketgauge.runtime.limits import get_compute_partition_count
from marketgauge.runtime.workspace import save_step

MAX_SHORT_NAME_LENGTH = 32


def edit_distance_join(
    typed_df: DataFrame, known_df: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return ``keys``, ``typed``, ``known`` and ``distance`` for name pairs within Levenshtein ``max_distance``.

    Both DataFrames must contain the join keys and a ``name`` column. Only rows with equal, non-null keys are matched.
    """
    name, length = F.col("name"), F.length("name")
    offsets = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    deletion_hashes = F.transform(
        _deletion_variants(name, max_distance), lambda variant: F.xxhash64(variant)
    )

    def hash_segments(known_length: Column, shift: Column) -> Column:
        return _segment_hashes(name, known_length, shift, max_distance + 1)

    probes = F.transform(
        offsets,
        lambda delta: F.flatten(
            F.transform(offsets, lambda shift: hash_segments(length + delta, shift))
        ),
    )
    typed_tokens = F.concat(
        F.when(
            length <= MAX_SHORT_NAME_LENGTH + max_distance, deletion_hashes
        ).otherwise(F.array()),
        F.when(
            length > MAX_SHORT_NAME_LENGTH - max_distance, F.flatten(probes)
        ).otherwise(F.array()),
    )
    known_tokens = F.when(length <= MAX_SHORT_NAME_LENGTH, deletion_hashes).otherwise(
        hash_segments(length, F.lit(0))
    )

    def build_index(df: DataFrame, name_alias: str, tokens: Column) -> DataFrame:
        distinct_names = (
            df.select(*keys, "name")
            .dropna()
            .distinct()
            .repartition(get_compute_partition_count(df))
        )
        return save_step(
            distinct_names.select(
                *keys, name.alias(name_alias), F.explode(tokens).alias("token")
            )
        )

    pairs = join_in_tiles(
        build_index(typed_df, "typed", typed_tokens),
        build_index(known_df, "known", known_tokens),
        [*keys, "token"],
    )
    pairs = pairs.select(
        *keys,
        "typed",
        "known",
        F.levenshtein("typed", "known", max_distance).alias("distance"),
    )
    return pairs.filter("distance >= 0").distinct()


def _deletion_variants(name: Column, max_deletions: int) -> Column:
    """Return the name and every variant obtained by deleting up to ``max_deletions`` characters."""

    def delete_one_char(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda i: F.concat(F.left(text, i), F.substr(text, i + 2))
        )

    variants = F.array(name)
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))
    return variants


def _segment_hashes(
    name: Column, known_length: Column, shift: Column, n_segments: int
) -> Column:
    """Hash the segments of ``name``, using the boundaries for a name of ``known_length`` offset by ``shift``."""
    boundaries = [
        F.floor(known_length * i / n_segments).cast("int")
        for i in range(n_segments + 1)
    ]
    return F.array(
        *[
            F.xxhash64(
                known_length, F.lit(i), F.substr(name, start + shift + 1, end - start)
            )
            for i, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    )

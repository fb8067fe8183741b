"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance one.

One edit changes a word's letter-count vector by a squared distance of at most two, and its length by at most one.
Words are therefore grouped into blocks by length, and the count matrices of blocks with equal or adjacent lengths
are multiplied. The Gram matrix gives all pairwise distances, and the few candidate pairs are verified exactly.

Blocking keys avoid comparing every pair of blocks. The alphabet is split into three letter partitions (the ``hand``
column). An edit affects at most two letters, so similar words are identical when restricted to at least one
partition. Each restricted spelling is hashed to a bucket (``cell``), and only blocks in the same cell are compared,
with no false negatives.

A constant fraction of any vocabulary has at most one letter from a given partition, which skews a few cells. These
are split again by word prefix and suffix (``end``), since an edit leaves either the first or the second half of a
word unchanged. Cells that are still oversized are split into tiles.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.arrays import lengths_to_offsets
from marketgauge.llm.corpus import text_or_empty
from marketgauge.llm.tiles import Tile, compare_tiles, assign_tiles_keep_singletons
from marketgauge.operators.joins import lookup_join, salted_join
from marketgauge.runtime.workspace import TableWriter, save_step, scratch_tables

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
N_LETTER_PARTITIONINGS = 3
CELL_KEYS = ["hand", "cell", "end", "part"]
# Break-even point: splitting a cell doubles its rows, as does tiling a cell of this many blocks.
MAX_UNSPLIT_BLOCKS = 2
# This many of the most frequent letters are assigned individually; all others go to the last partition.
N_PARTITIONED_LETTERS = 256
# Larger alphabets share count matrix columns. Collisions only reduce distances, so no pair is missed.
COUNT_COLUMNS = 128
MAX_SQUARED_DISTANCE = 2
VERIFY_BATCH_CHARS = 1 << 22


class WordBlock(NamedTuple):
    """Equal-length words: their batch indices (``rows``), with one row of ``letters`` and letter ``counts`` per word."""

    rows: np.ndarray
    letters: np.ndarray
    counts: np.ndarray


def document_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in each full text, lowercasing only A to Z.

    Null or empty text yields no words. Duplicate rows are not deduplicated, and other columns are ignored.
    """
    words = F.explode(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0)).alias(
        "word"
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", words).withColumn("word", lowercased)


def group_spelling_variants(
    words: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    Two such words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is the
    neighbour count. ``form`` and ``form_n`` are the most frequent neighbour and its count, or null unless it is at
    least ``dominance`` times as frequent as the word. ``root`` is the last word in the chain of ``form`` links.
    ``block_rows`` affects only performance.

    Frequency ties are broken by code point order. Every input row counts as an occurrence, including duplicates;
    null and empty words are skipped. Long words are not truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    if dominance <= 1 or min_length < 1:
        raise ValueError(
            "dominance must exceed 1, so that forms lead somewhere, and min_length must be positive"
        )
    counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    with scratch_tables(words.sparkSession) as save:
        vocabulary = save(counts.filter(F.col("n") >= min_count))
        pairs = find_similar_word_pairs(vocabulary, block_rows, save)
        neighbours = pairs.selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
        )
        top_neighbour = F.expr("min(struct(-form_n, form, form_n)) AS best")
        neighbours = neighbours.groupBy("word").agg(
            F.count("*").alias("n_near"), top_neighbour
        )

        dominant_form = F.when(
            F.col("best.form_n") >= dominance * F.col("n"), F.col("best")
        )
        forms = (
            vocabulary.join(neighbours, "word", "left")
            .withColumn("best", dominant_form)
            .fillna({"n_near": 0})
        )
        forms = save(forms.select("word", "best.form", "n", "n_near", "best.form_n"))
        with_roots = forms.join(_resolve_roots(forms, save), "word", "left").withColumn(
            "root", F.coalesce("root", "word")
        )
        return save_step(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


def find_similar_word_pairs(
    vocabulary: DataFrame, block_rows: int, save: TableWriter
) -> DataFrame:
    """Return each pair of distinct vocabulary words at edit distance one exactly once, as ``word, n, other, other_n``."""
    tiles = assign_tiles_keep_singletons(
        assign_blocking_keys(vocabulary, block_rows, save),
        CELL_KEYS,
        "word",
        block_rows,
        save,
    )
    return compare_tiles(
        tiles,
        CELL_KEYS,
        _find_pairs_in_tiles,
        "word string, n long, other string, other_n long",
    )


def assign_blocking_keys(
    vocabulary: DataFrame, block_rows: int, save: TableWriter
) -> DataFrame:
    """Replicate each ``word`` and its ``count`` to three to six cells, so that words one edit apart share a cell.

    ``earlier`` is used to deduplicate pairs. It lists the word's cells for the preceding letter partitions and, on
    suffix rows, its prefix bucket. Among the cells two words share, exactly one has lists that differ in every entry.
    """
    n_cells = 2 * vocabulary.count() // block_rows + 1
    cells = F.array(
        *[
            F.pmod(F.xxhash64(blocking_key), n_cells)
            for blocking_key in _blocking_key_columns(vocabulary)
        ]
    )
    words = save(
        vocabulary.select("word", F.col("n").alias("count"), cells.alias("cells"))
    )
    members = words.select("*", F.posexplode("cells").alias("hand", "cell"))

    cell_sizes = members.groupBy("hand", "cell").agg(
        F.count("*").alias("n"), F.expr("int(min(length(word)) / 2) AS half")
    )
    members = lookup_join(
        members,
        save(cell_sizes.filter(F.col("n") > MAX_UNSPLIT_BLOCKS * block_rows)),
        ["hand", "cell"],
        ["word"],
    )
    n_parts = F.ceil(2 * F.col("n") / block_rows)
    parts = F.array(
        *[
            F.pmod(F.xxhash64(affix_fn("word", "half")), n_parts)
            for affix_fn in (F.left, F.right)
        ]
    )
    members = members.withColumn(
        "parts", F.when(F.isnull("n"), F.array(F.lit(0))).otherwise(parts)
    )
    members = members.select("*", F.posexplode("parts").alias("end", "part"))
    prior_keys = F.concat(F.slice("cells", 1, "hand"), F.slice("parts", 1, "end"))
    return members.select("word", "count", *CELL_KEYS, prior_keys.alias("earlier"))


def _blocking_key_columns(vocabulary: DataFrame) -> list[Column]:
    """Return ``word`` restricted to each letter partition. Partitions are balanced by letter frequency to reduce skew."""
    letters = vocabulary.select(
        F.explode(F.regexp_extract_all("word", F.lit("(?s)."), 0)).alias("letter")
    )
    top_letters = (
        letters.groupBy("letter")
        .count()
        .orderBy(F.desc("count"), "letter")
        .take(N_PARTITIONED_LETTERS)
    )
    partitions = [""] * N_LETTER_PARTITIONINGS
    weights = [0] * N_LETTER_PARTITIONINGS
    for letter, count in top_letters:
        min_index = weights.index(min(weights))
        partitions[min_index] += rf"\x{{{ord(letter):x}}}"
        weights[min_index] += count
    other_letters = "".join(partitions[:-1])
    drop_patterns = [
        *(f"[^{chars}]+" if chars else "(?s).+" for chars in partitions[:-1]),
        f"[{other_letters}]+" if other_letters else "^",
    ]
    return [F.regexp_replace("word", pattern, "") for pattern in drop_patterns]


def _find_pairs_in_tiles(
    batch: pa.RecordBatch, tiles: Iterator[Tile]
) -> Iterator[dict[str, np.ndarray]]:
    words, word_counts = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("word", "count")
    )
    prior_keys = batch["earlier"].flatten().to_numpy()
    n_prior_keys = batch["earlier"].value_lengths().to_numpy()
    prior_key_offsets = lengths_to_offsets(n_prior_keys)
    lengths = np.fromiter(map(len, words), np.int64)
    alphabet, letters = np.unique(
        np.frombuffer("".join(words).encode("utf-32-le"), np.uint32),
        return_inverse=True,
    )
    starts = lengths_to_offsets(lengths)
    n_columns = min(len(alphabet), COUNT_COLUMNS)

    def build_blocks(side: slice) -> Iterator[tuple[int, WordBlock]]:
        for length in np.unique(lengths[side]).tolist():
            rows = side.start + np.flatnonzero(lengths[side] == length)
            block_letters = letters[starts[rows, None] + np.arange(length)]
            flat_indices = (
                np.arange(len(rows))[:, None] * n_columns + block_letters % n_columns
            )
            counts = np.bincount(
                flat_indices.ravel(), minlength=len(rows) * n_columns
            ).reshape(-1, n_columns)
            yield length, WordBlock(rows, block_letters, counts.astype(np.float64))

    for left, right in tiles:
        left_blocks = dict(build_blocks(left))
        right_blocks, deltas = (
            (left_blocks, (0, 1))
            if left == right
            else (dict(build_blocks(right)), (-1, 0, 1))
        )
        block_pairs = [
            (left_blocks[size], right_blocks[size + delta])
            for size, delta in product(left_blocks, deltas)
            if size + delta in right_blocks
        ]
        for a, b in (
            pairs
            for block_pair in block_pairs
            for pairs in _find_pairs_in_blocks(*block_pair)
        ):
            # Deduplicate by emitting a pair only from the first cell that both words share.
            key_indices = np.arange(n_prior_keys[left.start])
            is_new = np.not_equal(
                *(
                    prior_keys[prior_key_offsets[rows, None] + key_indices]
                    for rows in (a, b)
                )
            ).all(axis=1)
            if len(a := a[is_new]):
                yield {
                    "word": words[a],
                    "n": word_counts[a],
                    "other": words[b[is_new]],
                    "other_n": word_counts[b[is_new]],
                }


def _find_pairs_in_blocks(
    left_block: WordBlock, right_block: WordBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs at edit distance one. Counts are integers, so their float products are exact."""
    gram = left_block.counts @ right_block.counts.T
    left_norms, right_norms = (
        np.einsum("ij,ij->i", block.counts, block.counts)
        for block in (left_block, right_block)
    )
    gram -= right_norms / 2
    left, right = np.nonzero(gram >= (left_norms[:, None] - MAX_SQUARED_DISTANCE) / 2)
    if left_block is right_block:
        left, right = left[left < right], right[left < right]
    batch_size = VERIFY_BATCH_CHARS // left_block.letters.shape[1] + 1
    for start in range(0, len(left), batch_size):
        a = left[start : start + batch_size]
        b = right[start : start + batch_size]
        is_match = _is_one_edit_apart(left_block.letters[a], right_block.letters[b])
        yield left_block.rows[a[is_match]], right_block.rows[b[is_match]]


def _is_one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Check row-wise for edit distance one. If lengths differ, the words must realign after the first mismatch."""
    if a.shape == b.shape:
        return np.count_nonzero(a != b, axis=1) == 1
    shorter, longer = sorted((a, b), key=np.shape)
    mismatch_seen = np.logical_or.accumulate(shorter != longer[:, :-1], axis=1)
    return ~(mismatch_seen & (shorter != longer[:, 1:])).any(axis=1)


def _resolve_roots(forms: DataFrame, save: TableWriter) -> DataFrame:
    """Return ``word`` and ``root`` for words that have a form, using pointer jumping.

    Each iteration halves the chain lengths. Chains are short because counts grow geometrically along them.
    """
    links = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_links = links.selectExpr("word AS root", "root AS further")
        joined = save(salted_join(links, next_links, ["root"], ["word"]))
        links = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return links

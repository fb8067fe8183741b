"""Brute-force reference implementations that compute the expected output of each operator."""

from __future__ import annotations

import hashlib
import math
import re
import struct
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import combinations, groupby, product

import numpy as np

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence: Sequence, window_size: int) -> list:
    return [
        sequence[i : i + window_size] for i in range(len(sequence) - window_size + 1)
    ]


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {node: min(group) for node, group in groups.items()}


def embedding_groups(vectors: Mapping[int, list | None]) -> list[tuple]:
    valid_vectors = {
        vec_id: v
        for vec_id, v in vectors.items()
        if v and None not in v and any(v) and all(map(math.isfinite, v))
    }
    unit_vectors = {
        vec_id: [x / math.hypot(*vector) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    candidate_pairs = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if math.sumprod(unit_vectors[a], unit_vectors[b]) >= 0.95
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in components(vectors, edges).items()
    ]


def near_duplicate_groups(texts: Texts) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple(
            split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        )
        shingles[doc_id] = set(sliding_windows(words, 5) or [words]) - {()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 75 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in components(shingles, edges).items()
    ]


def _remove_windows(
    sequence: Sequence, starts: Iterable[int], window_size: int
) -> tuple[int, int, list[dict], list]:
    removed_indices = {
        start + offset for start in starts for offset in range(window_size)
    }
    runs = [
        list(run)
        for is_removed, run in groupby(
            range(len(sequence)), removed_indices.__contains__
        )
        if is_removed
    ]
    spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    return (
        len(sequence),
        len(removed_indices),
        spans,
        [item for i, item in enumerate(sequence) if i not in removed_indices],
    )


def remove_repeated_word_spans(texts: Texts, window_size: int = 20) -> Iterator[tuple]:
    first_seen = {}
    for doc_id in sorted(texts):
        words = tuple(split_words(texts[doc_id]))
        windows = enumerate(sliding_windows(words, window_size))
        starts = [
            i
            for i, window in windows
            if first_seen.setdefault(window, (doc_id, i)) < (doc_id, i)
        ]
        *stats, remaining_words = _remove_windows(words, starts, window_size)
        yield doc_id, *stats, " ".join(remaining_words)


def remove_repeated_byte_spans(texts: Texts, window_size: int = 200) -> Iterator[tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        window
        for data in encoded.values()
        for window in sliding_windows(data, window_size)
    )
    for doc_id, data in encoded.items():
        starts = [
            i
            for i, window in enumerate(sliding_windows(data, window_size))
            if counts[window] > 1
        ]
        *stats, remaining_bytes = _remove_windows(data, starts, window_size)
        yield doc_id, *stats, bytes(remaining_bytes)


def compute_quality_metrics(text: str | None) -> tuple:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(sliding_windows(words, 5))
    n_repeat_words = _remove_windows(
        words,
        [
            i
            for i, ngram in enumerate(sliding_windows(words, 5))
            if ngram_counts[ngram] > 1
        ],
        5,
    )[1]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def passes_quality_rules(text: str) -> bool:
    n_words, word_chars, n_symbols, n_dup_lines, _, base_failed = (
        compute_quality_metrics(text)
    )
    lines = [line for line in text.split("\n") if split_words(line)]
    n_ellipsis_lines = sum(line.rstrip().endswith(("...", "…")) for line in lines)
    has_bad_lines = any(
        n >= 5 and 10 * n > 3 * len(lines) for n in (n_dup_lines, n_ellipsis_lines)
    )
    is_prose = (
        max(10 * n_symbols, 2 * n_words)
        <= word_chars
        <= min(15 * n_words, 4 * sum(map(str.isalpha, text)))
    )
    return is_prose and not base_failed and not has_bad_lines


def find_exact_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_reversed_digits(value: str) -> list[int]:
        return [int(character) for character in reversed(value) if character.isdigit()]

    def is_valid_card_number(value: str) -> bool:
        doubled = [
            2 * digit - 9 * (digit > 4) for digit in get_reversed_digits(value)[1::2]
        ]
        return (
            16 <= len(get_reversed_digits(value)) <= 19
            and (sum(get_reversed_digits(value)[::2]) + sum(doubled)) % 10 == 0
        )

    pii_rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(get_reversed_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in pii_rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


def assert_gapless(pieces: Sequence, capacity: int) -> int:
    """Assert that each sequence starts at offset 0, has no gaps or overlaps, and fits the capacity. Return the sequence count."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def find_periodic_runs(
    words: Sequence[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run by checking every period at every position."""
    runs = {}
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.concatenate(
            [
                [-1],
                np.flatnonzero(word_ids[period:] != word_ids[:-period]),
                [len(words) - period],
            ]
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            runs.setdefault((int(boundaries[i]) + 1, int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda run: run[::2]
    )


def collapsed(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    removed_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in removed_indices)


def extract_latin_words(text: str | None) -> list[str]:
    return re.findall(
        "[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def spelling_groups(
    words: Iterable[str], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    """Group spelling variants by enumerating every single-character edit of each word."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = {"", *"".join(counts)}
    neighbours, corrections = {}, {}
    for word, n in counts.items():
        edits = product(range(len(word) + 1), alphabet, (0, 1))
        neighbours[word] = set(
            filter(
                counts.get,
                (
                    word[:i] + inserted + word[i + n_deleted :]
                    for i, inserted, n_deleted in edits
                ),
            )
        ) - {word}
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 5 * n else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]

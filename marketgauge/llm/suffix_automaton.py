"""Suffix automaton over a set of passages (Blumer et al., 1985), serialised compactly enough to broadcast.

Each state is an equivalence class of word sequences with the same end positions. Running a text through the automaton
gives its *matching statistics*: for every word, the longest match ending there and that match's first occurrence.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

Passage = tuple[int, int, list[bytes]]
Span = tuple[int, int, int]
SIZE_BYTES = 8


def build_automaton(passages: Iterable[Passage]) -> bytes:
    """Build and serialise the automaton for (doc_id, start, words) passages, which must be in corpus order."""
    words, doc_ids, starts, lengths = [], [], [], []
    for doc_id, start, passage_words in passages:
        words += [*passage_words, b""]
        doc_ids.append(doc_id)
        starts.append(start)
        lengths.append(len(passage_words) + 1)
    transitions, links, max_lengths, first_ends = _build_states(words)

    # Every transition into a state consumes the word at that state's first end position, so labels need not be stored.
    # Most transitions lead to the next state, and most consecutive states differ by one word, so deltas compress well.
    out_degrees = np.fromiter(map(len, transitions), np.int32, len(transitions))
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    target_deltas = targets - np.repeat(np.arange(len(transitions)), out_degrees)
    columns = [
        out_degrees,
        target_deltas,
        links,
        np.diff(max_lengths, prepend=0),
        np.diff(first_ends, prepend=0),
    ]
    byte_planes = [
        np.asarray(column, "<i4").view(np.uint8).reshape(-1, 4).T.copy()
        for column in columns
    ]
    payload = pickle.dumps((b" ".join(words), doc_ids, starts, lengths, byte_planes))
    return len(payload).to_bytes(SIZE_BYTES) + pa.compress(
        payload, "zstd", asbytes=True
    )


class Automaton:
    """A suffix automaton deserialised from the output of ``build_automaton``, ready for matching."""

    def __init__(self, serialised: bytes) -> None:
        payload = pa.decompress(
            serialised[SIZE_BYTES:], int.from_bytes(serialised[:SIZE_BYTES]), "zstd"
        )
        text, doc_ids, starts, lengths, byte_planes = pickle.loads(payload)
        out_degrees, target_deltas, links, length_deltas, first_ends = (
            plane.T.copy().view("<i4").ravel() for plane in byte_planes
        )
        words = text.split(b" ")
        first_ends = np.cumsum(first_ends)
        n_states = len(links)

        # Transitions are keyed by the source state plus the word's key.
        self.keys = dict(zip(words, range(0, len(words) * n_states, n_states)))
        sources = np.repeat(np.arange(n_states), out_degrees)
        labels = np.fromiter(map(self.keys.get, words), np.int64, len(words))[
            first_ends[sources + target_deltas]
        ]
        self.moves = dict(
            zip((labels + sources).tolist(), (sources + target_deltas).tolist())
        )
        self.links = links.tolist()
        self.longest = np.cumsum(length_deltas).tolist()
        self.first_ends = first_ends.tolist()
        offsets = [(doc_id << 32) + start for doc_id, start in zip(doc_ids, starts)]
        self.places = list(
            chain.from_iterable(
                range(offset, offset + n) for offset, n in zip(offsets, lengths)
            )
        )

    def earlier_matches(self, passage: Passage, min_words: int) -> Iterator[Span]:
        """Yield the maximal spans of a passage covered by ``min_words``-grams that occur earlier in the corpus."""
        get_transition = self.moves.get
        links = self.links
        max_lengths = self.longest
        first_ends = self.first_ends
        positions = self.places
        doc_id, start, words = passage
        doc_offset = doc_id << 32
        state = match_length = 0
        span_start = span_end = -1
        for position, key in enumerate(
            map(self.keys.get, words, repeat(-len(links))), doc_offset + start
        ):
            while not (target := get_transition(key + state, 0)) and state:
                state = links[state]
                match_length = max_lengths[state]
            state = target
            match_length += state > 0
            if match_length < min_words:
                continue
            # The last ``min_words`` words of the match may occur earlier than the full match does.
            while max_lengths[links[state]] >= min_words:
                state = links[state]
            if positions[first_ends[state]] < position:
                end = position - doc_offset + 1
                if end - min_words > span_end:
                    if span_end >= 0:
                        yield doc_id, span_start, span_end
                    span_start = end - min_words
                span_end = end
        if span_end >= 0:
            yield doc_id, span_start, span_end


def _build_states(
    words: list[bytes],
) -> tuple[list[dict[bytes, int]], list[int], list[int], list[int]]:
    """Return the transitions, suffix link, maximum length and first end position of each state."""
    transitions = [{}]
    links = [-1]
    max_lengths = [0]
    first_ends = [0]
    last = 0
    for position, word in enumerate(words):
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        max_lengths.append(position + 1)
        first_ends.append(position)
        while (
            state >= 0 and (target := transitions[state].setdefault(word, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        if max_lengths[target] == max_lengths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        max_lengths.append(max_lengths[state] + 1)
        first_ends.append(first_ends[target])
        links[target] = links[last] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
    return transitions, links, max_lengths, first_ends

"""An Aho-Corasick automaton over all word n-grams of a set of items, using about 30 bytes per word.

A plain trie would store each word once per n-gram that contains it. Here the items' words are stored once, and a state
is a pair ``(end, depth)``: the ``depth``-word sequence whose first occurrence ends at position ``end``. Most of the
automaton is then implicit. A state's default transition consumes the item's next word, to ``(end + 1, depth + 1)``, and
its default failure link drops its first word, to ``(end, depth - 1)``. Flat arrays store the exceptions: transitions
that branch to a later position (at most one per word), and each position's failure link to an earlier position.
"""

import numpy as np
import pyarrow as pa

from tillflow.llm.words import UNKNOWN, TokenizedWords
from tillflow.llm.workers import iter_chunks, run_bounds, spans_to_indexes

_ITEM_SEPARATOR = UNKNOWN - 1
_CHUNK_BYTES = 4 << 20
_WORDS_PER_LANE = 128


class PassageAutomaton:
    """Matches any ``window`` consecutive words of ``texts``. Texts shorter than ``window`` must match in full.

    ``items`` holds the zero-based item ID of each text; several texts may share an ID.
    """

    def __init__(self, texts: pa.Array, items: np.ndarray, window: int):
        self.vocabulary, self._words = _encode_words(texts)
        self._window, self._size, self._items = (
            window,
            len(self._words),
            int(items.max(initial=0)) + 1,
        )
        self._failure_ends = np.zeros(self._size, np.int32)
        self._failure_depths = np.zeros(self._size, np.min_scalar_type(window + 1))
        # Length of the shortest accepted passage ending at each position.
        self._shortest = np.full_like(self._failure_depths, window + 1)

        separators = np.flatnonzero(self._words == _ITEM_SEPARATOR)
        ends = np.flatnonzero(self._words != _ITEM_SEPARATOR).astype(np.int32)
        first_ends = np.zeros(self._size, np.int32)
        keys, targets, outputs = [], [], []
        for depth in range(1, window + 1):
            self._deepen(depth, ends, first_ends, keys, targets)
            accepted_ends = (
                ends
                if depth == window
                else separators[1:][np.diff(separators) == depth + 1] - 1
            )
            item_ids = items[np.searchsorted(separators, accepted_ends) - 1]
            outputs.append(
                np.sort(
                    self._state(first_ends[accepted_ends], depth) * self._items
                    + item_ids
                )
            )
            is_accepting = np.zeros(self._size, bool)
            is_accepting[first_ends[accepted_ends]] = True
            self._shortest[
                ends[is_accepting[first_ends[ends]] & (self._shortest[ends] > depth)]
            ] = depth
            ends = ends[self._words[ends - depth] != _ITEM_SEPARATOR]
        # Keys sort by depth first, so the concatenated levels stay sorted. A sentinel keeps binary searches in bounds.
        self._from_root = targets[0]
        sentinel = [np.iinfo(np.int64).max]
        self._outputs = np.concatenate([*outputs, sentinel])
        del outputs
        self._keys = np.concatenate([*keys[1:], sentinel])
        self._targets = np.concatenate([*targets[1:], np.zeros(1, np.int32)])

    def find(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and state of every match in ``TokenizedWords.numbered`` output, sorted by end."""
        ends, depths = self._scan(word_ids)
        positions = np.arange(len(word_ids))
        match_parts = [np.empty((3, 0), np.int64)]
        while (has_match := depths >= self._shortest[ends]).any():
            positions = positions[has_match]
            ends = ends[has_match]
            depths = depths[has_match]
            states = self._state(ends, depths)
            is_accepting = (
                self._outputs[self._outputs.searchsorted(states * self._items)]
                // self._items
                == states
            )
            match_parts.append(
                np.stack((positions + 1 - depths, positions + 1, states))[
                    :, is_accepting
                ]
            )
            ends, depths = self._fail(ends, depths)
        matches = np.concatenate(match_parts, axis=1)
        return tuple(matches[:, np.argsort(matches[1])])

    def items_of(self, states: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct IDs of the items containing the passage of any given accepting state."""
        starts, ends = self._outputs.searchsorted(
            (np.unique(states) + [[0], [1]]) * self._items
        )
        return np.unique(
            self._outputs[spans_to_indexes(starts, ends - starts)] % self._items
        )

    def _deepen(
        self,
        depth: int,
        ends: np.ndarray,
        first_ends: np.ndarray,
        keys: list,
        targets: list,
    ) -> None:
        """Add the states at ``depth``, updating ``first_ends`` to the first occurrence of each n-gram at ``ends``."""
        transitions = self._transition(
            first_ends[ends - 1], depth - 1, self._words[ends]
        )
        ends = ends[np.argsort(transitions, kind="stable")]
        transitions.sort()
        bounds = run_bounds(transitions).astype(np.int32)
        target_ends = ends[bounds[:-1]]
        is_branch = (first_ends[target_ends - 1] != target_ends - 1) | (depth == 1)
        keys.append(transitions[bounds[:-1][is_branch]])
        targets.append(target_ends[is_branch])
        first_ends[ends] = np.repeat(target_ends, np.diff(bounds))
        duplicate_ends = np.delete(ends, bounds[:-1])
        self._failure_ends[duplicate_ends], self._failure_depths[duplicate_ends] = (
            first_ends[duplicate_ends],
            depth,
        )

    def _scan(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state after each word. It depends on only one window, so overlapping lanes run in parallel."""
        overlap = self._window - 1
        num_lanes = len(word_ids) // _WORDS_PER_LANE + 1
        padded = np.pad(
            word_ids,
            (overlap, num_lanes * _WORDS_PER_LANE - len(word_ids)),
            constant_values=UNKNOWN,
        )
        states = np.zeros((overlap + _WORDS_PER_LANE + 1, 2, num_lanes), np.int32)
        for step in range(overlap + _WORDS_PER_LANE):
            self._advance(
                *states[step],
                padded[step::_WORDS_PER_LANE][:num_lanes],
                states[step + 1],
            )
        return tuple(
            states[overlap + 1 :].transpose(1, 2, 0).reshape(2, -1)[:, : len(word_ids)]
        )

    def _advance(
        self,
        ends: np.ndarray,
        depths: np.ndarray,
        word_ids: np.ndarray,
        next_states: np.ndarray,
    ) -> None:
        """Write each lane's next state to ``next_states``, following failure links until a transition exists."""
        lanes = np.flatnonzero(word_ids != UNKNOWN)
        ends = ends[lanes]
        depths = depths[lanes]
        word_ids = word_ids[lanes]
        next_states[0, lanes], next_states[1, lanes] = self._from_root[word_ids], 1
        is_active = depths > 0
        while is_active.any():
            lanes = lanes[is_active]
            ends = ends[is_active]
            depths = depths[is_active]
            word_ids = word_ids[is_active]
            transitions = self._transition(ends, depths, word_ids)
            key_indexes = self._keys.searchsorted(transitions)
            has_default = (self._words[ends + 1] == word_ids) & (depths < self._window)
            matched = has_default | (self._keys[key_indexes] == transitions)
            next_states[:, lanes[matched]] = (
                np.where(has_default, ends + 1, self._targets[key_indexes])[matched],
                depths[matched] + 1,
            )
            ends, depths = self._fail(ends, depths)
            is_active = ~matched & (depths > 0)

    def _fail(
        self, ends: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.where(
                depths - 1 > self._failure_depths[ends], ends, self._failure_ends[ends]
            ),
            depths - 1,
        )

    def _state(self, ends: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return depths * np.int64(self._size) + ends

    def _transition(
        self, ends: np.ndarray, depths: np.ndarray | int, word_ids: np.ndarray
    ) -> np.ndarray:
        return self._state(ends, depths) * len(self.vocabulary) + word_ids


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and the word IDs of all texts, with a separator before and after each text."""
    values = [pa.array([], pa.large_binary())]
    counts = [[0]]
    for words in (
        TokenizedWords(chunk) for _, chunk in iter_chunks(texts, _CHUNK_BYTES)
    ):
        values.append(words.values)
        counts.append(words.counts)
    encoded = pa.concat_arrays(values).dictionary_encode()
    return encoded.dictionary, np.insert(
        encoded.indices.to_numpy(), np.cumsum(np.concatenate(counts)), _ITEM_SEPARATOR
    )

"""Compile a template with optional and replaceable regions into a word-level automaton.

Templates use SPDX license template markup:

- ``<<beginOptional>> ... <<endOptional>>`` encloses text that may be omitted as a whole. Regions may be nested.
- ``<<var;name="holder";match="...">>`` is a replaceable region. If the alternatives allowed by ``match`` can be
  enumerated, as for ``(the )?authors?``, one of them must appear. Any other pattern is treated as a wildcard, which
  may be empty if the pattern matches the empty string.

All other text is required. Matching compares words only, ignoring ASCII case, punctuation, comment markers and line
breaks.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillflow.llm.wordings import (
    Wording,
    wildcard_word_limits,
    expand_pattern,
    split_words,
)
from tillflow.llm.workers import merge_spans, spans_to_indexes

_TAG_PATTERN = re.compile(r'<<(\w+)((?:\s*;\s*\w+="(?:[^"\\]|\\.)*")*)\s*>>')
_ATTRIBUTE_PATTERN = re.compile(r'(\w+)="((?:[^"\\]|\\.)*)"')
_EMPTY_POSITIONS = np.empty(0, np.int64)


class _Edge(NamedTuple):
    """A transition to ``target`` that consumes ``word`` or, if that is None, any ``least`` to ``most`` words."""

    target: int
    word: int | None = None
    least: int = 0
    most: int = 0


class Match(NamedTuple):
    """The word span of a template match and of each of its replaceable regions. End positions are exclusive."""

    first: int
    end: int
    fields: dict[str, tuple[int, int]]


class TokenAutomaton:
    """An automaton for one template. States are in topological order, and the last is the accepting state.

    Words are mapped to ids through ``vocabulary``, which is updated in place with unseen words. A wildcard matches
    at most ``field_words`` words.
    """

    def __init__(self, markup: str, vocabulary: dict[bytes, int], field_words: int):
        self._edges: list[list[_Edge]] = [[]]
        self._fields: list[tuple[str, int, int]] = []
        optional_stack = []
        parts = _TAG_PATTERN.split(markup)
        self._add_wording(parts[0], vocabulary)
        for tag, attributes, text in zip(parts[1::3], parts[2::3], parts[3::3]):
            if tag == "var":
                self._add_field(
                    dict(_ATTRIBUTE_PATTERN.findall(attributes)),
                    vocabulary,
                    field_words,
                )
            elif tag == "beginOptional":
                optional_stack.append(self._last)
            elif tag == "endOptional" and optional_stack:
                self._add_state([self._last, optional_stack.pop()])
            else:
                raise ValueError(f"Unexpected <<{tag}>> in a template.")
            self._add_wording(text, vocabulary)
        if optional_stack:
            raise ValueError("A template leaves an optional region open.")
        self._openings, self._final = self._opening_edges(), self._final_states()

    def find(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[Match]:
        """Yield the leftmost non-overlapping matches in texts encoded with ``Words.numbered``.

        A match always starts with a literal word, never a wildcard. Optional regions are greedy and wildcards are
        lazy. A vectorized backward pass first computes the positions from which each state can reach the accepting
        state, so the forward pass never has to backtrack.
        """
        viable = [_EMPTY_POSITIONS] * len(self._edges)
        for state in reversed(range(len(self._edges))):
            if state not in self._final:
                positions = [
                    self._positions_before(edge, viable, words, bounds)
                    for edge in self._edges[state]
                ]
                viable[state] = (
                    positions[0]
                    if len(positions) == 1
                    else np.unique(np.concatenate(positions))
                )

        start_edges: dict[int, _Edge] = {}
        for edge in reversed(self._openings):
            start_edges |= dict.fromkeys(
                self._positions_before(edge, viable, words, bounds).tolist(), edge
            )
        end = 0
        for first in sorted(start_edges):
            if first >= end:
                text_end = bounds[bounds.searchsorted(first, "right")]
                path = self._follow(
                    start_edges[first].target, first + 1, viable, words[:text_end]
                )
                end = path[self._last]
                spans = (
                    (name, path.get(src, first), path.get(dst, 0))
                    for name, src, dst in self._fields
                )
                yield Match(
                    first,
                    end,
                    {
                        name: (start, stop)
                        for name, start, stop in spans
                        if start < stop
                    },
                )

    def _positions_before(
        self, edge: _Edge, viable: list, words: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        is_final = edge.target in self._final
        targets = viable[edge.target]
        if not is_final and len(targets) == 0:
            return _EMPTY_POSITIONS
        if edge.word is not None:
            return (
                np.flatnonzero(words == edge.word)
                if is_final
                else targets[words[targets - 1] == edge.word] - 1
            )
        targets = np.arange(len(words)) if is_final else targets
        text_starts = bounds[np.searchsorted(bounds, targets, "right") - 1]
        starts = np.maximum(targets - edge.most, text_starts)
        ends = targets - edge.least + 1
        starts, ends = merge_spans(starts[starts < ends], ends[starts < ends])
        return spans_to_indexes(starts, ends - starts)

    def _follow(
        self, state: int, position: int, viable: list, words: np.ndarray
    ) -> dict[int, int]:
        """Return the position at each state on the highest-priority path from a viable state to the accepting one."""
        path = {state: position}
        while state != self._last:
            for edge in self._edges[state]:
                next_pos = position + edge.least
                targets = viable[edge.target]
                if edge.target not in self._final:
                    index = targets.searchsorted(next_pos)
                    next_pos = (
                        int(targets[index]) if index < len(targets) else len(words)
                    )
                if next_pos <= min(
                    position + edge.most, len(words) - 1
                ) and edge.word in (None, words[position]):
                    state, position = edge.target, next_pos
                    break
            path[state] = position
        return path

    @property
    def _last(self) -> int:
        return len(self._edges) - 1

    def _add_state(
        self,
        sources: list[int],
        word: int | None = None,
        min_words: int = 0,
        max_words: int = 0,
    ) -> None:
        for source in sources:
            self._edges[source].append(
                _Edge(len(self._edges), word, min_words, max_words)
            )
        self._edges.append([])

    def _add_wording(self, text: str, vocabulary: dict[bytes, int]) -> None:
        if "<<" in text:
            raise ValueError(f"A template has a malformed tag in {text!r}.")
        self._add_words(split_words(text), vocabulary)

    def _add_words(self, words: Wording, vocabulary: dict[bytes, int]) -> None:
        for word in words:
            self._add_state(
                [self._last], vocabulary.setdefault(word, len(vocabulary)), 1, 1
            )

    def _add_field(
        self, attributes: dict[str, str], vocabulary: dict[bytes, int], field_words: int
    ) -> None:
        entry_state = self._last
        pattern = attributes.get("match", ".+")
        try:
            re.compile(pattern)
        except re.error as error:
            raise ValueError(
                f"A template has the malformed pattern {pattern!r}."
            ) from error
        if alternatives := expand_pattern(pattern):
            end_states = []
            for alternative in alternatives:
                self._add_state([entry_state])
                self._add_words(alternative, vocabulary)
                end_states.append(self._last)
            self._add_state(end_states)
        else:
            self._add_state(
                [entry_state], None, *wildcard_word_limits(pattern, field_words)
            )
        if "name" in attributes:
            self._fields.append((attributes["name"], entry_state, self._last))

    def _opening_edges(self) -> list[_Edge]:
        start_states, start_edges = {0}, []
        for state, edges in enumerate(self._edges):
            if state in start_states:
                start_states |= {edge.target for edge in edges if edge.word is None}
                start_edges += [edge for edge in edges if edge.word is not None]
        if self._last in start_states:
            raise ValueError("A template needs some mandatory wording.")
        return start_edges

    def _final_states(self) -> set[int]:
        """Return the states that can reach the accepting state without consuming a word."""
        final = {self._last}
        for state in reversed(range(self._last)):
            if any(
                edge.least == 0 and edge.target in final for edge in self._edges[state]
            ):
                final.add(state)
        return final

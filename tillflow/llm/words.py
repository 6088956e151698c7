"""Split a batch of texts into words, tracking each word's offsets in the original text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.workers import binary_array, buffers

UNKNOWN = -1


def _build_translation_table(is_word_char: Callable[[str], bool]) -> bytes:
    return bytes(
        byte if byte > 0x7F or is_word_char(chr(byte)) else 0x20
        for byte in bytes(range(256)).lower()
    )


# Tables for ``bytes.translate`` that lowercase A-Z, preserve non-ASCII bytes and map separators to spaces.
LETTERS = _build_translation_table(str.isalpha)
LETTERS_AND_DIGITS = _build_translation_table(str.isalnum)


class TokenizedWords:
    """The words of a batch of UTF-8 texts. ``values`` holds all words in order; ``counts`` is the count per text."""

    def __init__(self, texts: pa.Array, translation_table: bytes = LETTERS_AND_DIGITS):
        self._data, self._offsets = buffers(texts)
        normalized = np.frombuffer(
            self._data.tobytes().translate(translation_table), np.uint8
        )
        in_word = normalized != 0x20
        mid_word = np.zeros(len(normalized) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[self._offsets] = False
        self._starts = np.flatnonzero(in_word & ~mid_word[:-1])
        self._ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        self._bounds = np.searchsorted(self._starts, self._offsets)
        self.values = binary_array(
            normalized[in_word], np.append(0, np.cumsum(self._ends - self._starts))
        )
        self.counts = np.diff(self._bounds)

    def numbered(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index in ``vocabulary``, with ``UNKNOWN`` after each text, and the texts' offsets."""
        word_ids = pc.index_in(self.values, vocabulary).fill_null(UNKNOWN).to_numpy()
        return np.insert(word_ids, self._bounds[1:], UNKNOWN), self._bounds + np.arange(
            len(self._bounds)
        )

    def character_spans(
        self, text_index: int, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple[int, int]]:
        """Convert half-open word index ranges in one text to code point spans in the original text."""
        offset = self._offsets[text_index]
        first_word = self._bounds[text_index]
        continuation_offsets = np.flatnonzero(
            self._data[offset : self._offsets[text_index + 1]] & 0xC0 == 0x80
        )
        byte_spans = (
            np.stack(
                (self._starts[first_word + starts], self._ends[first_word + ends - 1]),
                axis=1,
            )
            - offset
        )
        return list(
            map(
                tuple,
                (
                    byte_spans - np.searchsorted(continuation_offsets, byte_spans)
                ).tolist(),
            )
        )

    def spelling(self, text_index: int, start: int, end: int) -> str:
        """Return the original substring for a half-open range of words in one text, including separators."""
        base = self._bounds[text_index]
        return (
            self._data[self._starts[base + start] : self._ends[base + end - 1]]
            .tobytes()
            .decode(errors="replace")
        )

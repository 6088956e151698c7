"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word per worker."""

import hashlib
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tillflow.llm.workers import binary_array, buffers, iter_chunks

TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
# A full cache uses about 170 MB per worker.
_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_WORD_BYTES = 64
_WORDS_PER_CALL = 2_000
# Unicode reserves this code point for internal use.
_SEPARATOR = "\ufdd0".encode()
_PROBE_TEXT = "It's  a probe.\nU.S.A., too,\n\n é 12 3.\t x\u00a0 y \u0301z\nΟΔΟΣ 日本 語 's \n end ".encode()

_encoder_cache: dict[tuple[str, bool, int], "Encoder"] = {}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Texts are split into words, and each word's token ids are cached. If splitting changes how the tokenizer
    encodes a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(
        self,
        tokenizer_json: str,
        special_as_text: bool = False,
        remembered_words: int = _MAX_CACHED_WORDS,
    ):
        self._definition = tokenizer_json
        self._special_as_text = special_as_text
        self._most_words = remembered_words
        self._separating = self._new_tokenizer()
        self.vocabulary_size = self._separating.get_vocab_size()
        self._separating.add_tokens([AddedToken(_SEPARATOR.decode(), normalized=False)])
        self._remembered: dict[bytes, bytes] = {}
        probe_words = binary_array(
            np.frombuffer(_PROBE_TEXT, np.uint8),
            _find_word_boundaries(*buffers(pa.array([_PROBE_TEXT]))),
        )
        self._by_word = (
            b"".join(self._encode_together(probe_words.to_pylist()))
            == self._encode_together([_PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text boundary offsets."""
        token_ids = [np.empty(0, TOKEN_DTYPE)]
        lengths = [np.zeros(1, np.int64)]
        for _, chunk in iter_chunks(texts, _CHUNK_BYTES):
            chunk_ids, offsets = self._encode_chunk(chunk)
            token_ids.append(np.insert(chunk_ids, offsets[1:], end_id))
            lengths.append(np.diff(offsets) + 1)
        return np.concatenate(token_ids), np.cumsum(np.concatenate(lengths))

    def _encode_chunk(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = buffers(texts)
        bounds = (
            _find_word_boundaries(data, offsets)
            if self._by_word
            else np.unique(offsets)
        )
        words = binary_array(data, bounds).dictionary_encode()
        encoded = pa.array(
            self._look_up(words.dictionary.to_pylist()), pa.large_binary()
        )
        id_buffer, word_offsets = buffers(encoded.take(words.indices))
        return (
            id_buffer.view(TOKEN_DTYPE),
            word_offsets[np.searchsorted(bounds, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._remembered) > self._most_words:
            self._remembered.clear()
        encoded = list(map(self._remembered.get, words))
        cache_misses = [
            index for index, token_ids in enumerate(encoded) if token_ids is None
        ]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, token_ids in zip(
                batch_indices,
                self._encode_each([words[index] for index in batch_indices]),
            ):
                encoded[index] = token_ids
                if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                    self._remembered[words[index]] = token_ids
        return encoded

    def _encode_each(self, words: list[bytes]) -> list[bytes]:
        if self._by_word and len(encoded := self._encode_together(words)) == len(words):
            return encoded
        return [_encode_to_ids(self._unchanged, word).tobytes() for word in words]

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode words in one call, joined by a separator token. A word containing the separator yields two results."""
        token_ids = _encode_to_ids(self._separating, _SEPARATOR.join([*words, b""]))
        is_separator = token_ids == token_ids[-1]
        word_ends = np.flatnonzero(is_separator)
        return binary_array(
            token_ids[~is_separator],
            np.append(0, word_ends - np.arange(len(word_ends))),
        ).to_pylist()

    @cached_property
    def _unchanged(self) -> Tokenizer:
        return self._new_tokenizer()

    def _new_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer


def _encode_to_ids(tokenizer: Tokenizer, content: bytes) -> np.ndarray:
    [encoding] = tokenizer.encode_batch_fast(
        [content.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoding.ids, TOKEN_DTYPE)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus guaranteed token boundaries. Missing a boundary does not affect the token ids.

    Boundaries fall before a space or line feed that follows a visible character, after such a line feed if a
    visible character follows, and between an ASCII letter and a comma or period. Only printable ASCII and
    U+00C0 to U+07FF are treated as visible.
    """
    is_printable = (data > 0x20) & (data < 0x7F)
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    is_visible_end = is_printable.copy()
    is_visible_end[1:] |= is_lead_byte[:-1]
    next_bytes = data[1:]
    is_letter = (data[:-1] | 0x20) - ord("a") < 26
    is_line_end = (next_bytes == 0x0A) & is_visible_end[:-1]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_line_end | ((next_bytes == 0x20) & is_visible_end[:-1])
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[2:-1] |= is_line_end[:-1] & (is_printable | is_lead_byte)[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition read on the driver and broadcast to the executors."""

    definition: Broadcast
    digest: str
    special_as_text: bool
    remembered_words: int = _MAX_CACHED_WORDS

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        special_as_text: bool = False,
        remembered_words: int = _MAX_CACHED_WORDS,
    ) -> "SharedTokenizer":
        """Load and broadcast a tokenizer file. With ``special_as_text``, special tokens are encoded as plain text.

        ``remembered_words`` is the word cache size. Lowering it trades speed for worker memory, with the same output.
        """
        content = Path(path).read_bytes()
        definition = spark.sparkContext.broadcast(content.decode())
        digest = hashlib.sha256(content).hexdigest()
        return cls(definition, digest, special_as_text, remembered_words)

    def encoder(self) -> Encoder:
        """Return this worker's cached encoder, which is reused across tasks until another tokenizer is requested."""
        key = self.digest, self.special_as_text, self.remembered_words
        if key not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[key] = Encoder(
                self.definition.value, self.special_as_text, self.remembered_words
            )
        return _encoder_cache[key]

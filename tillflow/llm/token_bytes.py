"""Tokenizers whose tokens map back to the bytes of the input text: byte-level BPE and SentencePiece."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from tillflow.llm.tokenization import TOKEN_DTYPE, Encoder
from tillflow.llm.workers import binary_array, buffers

# Byte-level vocabularies map these bytes to themselves, and all others to consecutive code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SENTENCEPIECE_SPACE = "▁"

_EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tokens:
    """Token ``ids`` and byte ``lengths``, with token ``counts`` per text. ``faithful`` marks texts that round-trip."""

    ids: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    faithful: np.ndarray

    def only(self, text_mask: np.ndarray) -> "Tokens":
        """Return a copy that keeps only the tokens of the texts selected by ``text_mask``."""
        token_mask = (
            slice(None) if text_mask.all() else np.repeat(text_mask, self.counts)
        )
        return Tokens(
            self.ids[token_mask],
            self.lengths[token_mask],
            self.counts * text_mask,
            self.faithful & text_mask,
        )


@dataclass(frozen=True)
class ByteTokenizer:
    """A tokenizer file read on the driver and broadcast to the executors."""

    content: Broadcast
    is_sentencepiece: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ByteTokenizer":
        """Load a SentencePiece model if ``path`` ends in ``.model``, otherwise a byte-level ``tokenizers`` file."""
        return cls(
            spark.sparkContext.broadcast(Path(path).read_bytes()),
            path.endswith(".model"),
        )

    def tokenize(self, prefixed_texts: pa.Array) -> Tokens:
        """Tokenize texts that are already prefixed with a space. Special-token strings are treated as plain text."""
        encode, id_to_bytes = _get_tokenizer(self.content.value, self.is_sentencepiece)
        ids, counts = encode(prefixed_texts)
        data, offsets = buffers(id_to_bytes.take(ids))
        decoded = binary_array(data, offsets[np.append(0, np.cumsum(counts))])
        return Tokens(
            ids,
            np.diff(offsets),
            counts,
            pc.equal(decoded, prefixed_texts).to_numpy(zero_copy_only=False),
        )


@lru_cache(maxsize=2)
def _get_tokenizer(
    content: bytes, is_sentencepiece: bool
) -> tuple[_EncodeFn, pa.Array]:
    """Return the encode function and the token-ID-to-bytes lookup table, cached per worker."""
    encode, id_to_bytes = (
        _load_sentencepiece(content)
        if is_sentencepiece
        else _load_byte_level(content.decode())
    )
    return encode, pa.array(id_to_bytes, pa.large_binary())


def _load_byte_level(tokenizer_json: str) -> tuple[_EncodeFn, list[bytes]]:
    encoder = Encoder(tokenizer_json, special_as_text=True)
    config = json.loads(tokenizer_json)
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 0x100)
    )
    vocabulary = config["model"]["vocab"]
    id_to_bytes = {
        token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token, token_id in vocabulary.items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }

    def encode(prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = encoder.encode(prefixed_texts, end_id=0)
        return np.delete(ids, offsets[1:] - 1), np.diff(offsets) - 1

    return encode, [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]


def _load_sentencepiece(content: bytes) -> tuple[_EncodeFn, list[bytes]]:
    processor = SentencePieceProcessor(model_proto=content)

    def get_token_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(token_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )

    def encode(prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Strip the leading space, since the model adds its own.
        id_lists = [
            processor.encode(text[1:].decode(errors="replace"))
            for text in prefixed_texts.to_pylist()
        ]
        counts = np.fromiter(map(len, id_lists), np.int64)
        return (
            np.fromiter(chain.from_iterable(id_lists), TOKEN_DTYPE, counts.sum()),
            counts,
        )

    return encode, [
        get_token_bytes(token_id) for token_id in range(processor.get_piece_size())
    ]

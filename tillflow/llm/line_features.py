"""Extract binned structural features for each line of a text. They use no vocabulary, so are language-agnostic."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillflow.llm.crf import ChainBatch
from tillflow.llm.workers import buffers

_RATIO_BIN_EDGES = (0.001, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75)
_COUNT_BIN_EDGES = (1, 2, 3, 5, 8, 12, 20, 35, 60, 120, 250, 1000)

# Lower bin edges for each feature, excluding the first bin.
BIN_EDGES = {
    "words": _COUNT_BIN_EDGES,
    "word_length": (2, 3, 4, 4.5, 5, 6, 7, 8, 10, 15),
    "short_words": _RATIO_BIN_EDGES,
    "words_after_themselves": _RATIO_BIN_EDGES,
    "repeated_words": _RATIO_BIN_EDGES,
    "symbols": _RATIO_BIN_EDGES,
    "punctuation": _RATIO_BIN_EDGES,
    "digits": _RATIO_BIN_EDGES,
    "capitals": _RATIO_BIN_EDGES,
    "ends_sentence": (1,),
    "earlier_copies": (1, 2, 4, 8),
    "document_words": _COUNT_BIN_EDGES,
}
N_FEATURE_VALUES = sum(len(edges) + 1 for edges in BIN_EDGES.values())

_SHORT_WORD_BYTES = 3
_CHAR_CLASSES = {
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "punctuation": b"!\"'(),-.:;?",
    "digits": b"0123456789",
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
}
_ALL_BYTES = np.arange(256)
_BYTE_TO_CLASS = sum(
    class_id * np.isin(_ALL_BYTES, list(chars))
    for class_id, chars in enumerate(_CHAR_CLASSES.values(), 1)
)
_BYTE_TO_CLASS = _BYTE_TO_CLASS.astype(np.uint8)
_IS_SENTENCE_END = np.isin(_ALL_BYTES, list(b".!?\"'"))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LineFeatures:
    """Line features for a batch of texts: one CRF chain per text, plus each line's index in its text and byte length.

    Blank lines are dropped, but an entirely blank text is represented by a single empty line.
    """

    chains: ChainBatch
    numbers: np.ndarray
    lengths: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    data, offsets = buffers(texts)
    data = np.insert(data, offsets[1:], 0x0A)
    offsets = offsets + np.arange(len(offsets))
    line_ends = np.flatnonzero(data == 0x0A)
    line_offsets = np.searchsorted(line_ends, offsets)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(line_offsets))

    features, lengths = _compute_raw_features(data, line_ends, text_idx)
    keep_mask = features["words"] > 0
    keep_mask[line_offsets[:-1]] |= features["document_words"][line_offsets[:-1]] == 0
    keep_idx = np.flatnonzero(keep_mask)
    columns, bin_offset = [], 0
    for name, edges in BIN_EDGES.items():
        columns.append(
            bin_offset + np.searchsorted(edges, features[name][keep_idx], "right")
        )
        bin_offset += len(edges) + 1
    chains = ChainBatch(
        np.stack(columns, axis=1).astype(np.uint8),
        np.searchsorted(keep_idx, line_offsets),
        N_FEATURE_VALUES,
    )
    return LineFeatures(
        chains,
        keep_idx - line_offsets[text_idx[keep_idx]],
        np.where(features["words"] > 0, lengths, 1)[keep_idx],
    )


def _compute_raw_features(
    data: np.ndarray, line_ends: np.ndarray, text_idx: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the unbinned feature values and byte length of every line."""
    is_word_byte = data > 0x20
    word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    cum_word_counts = np.searchsorted(starts, line_ends)
    word_counts = np.diff(cum_word_counts, prepend=0)
    word_to_line = np.repeat(np.arange(len(word_counts)), word_counts)
    hashes = _hash_words(data * is_word_byte, starts)

    def sum_by_line(
        values: np.ndarray, line_idx: np.ndarray = word_to_line
    ) -> np.ndarray:
        return np.bincount(line_idx, values, len(word_counts))

    sorted_keys = np.sort(word_to_line << 32 | hashes)
    word_bytes = sum_by_line(ends - starts)
    safe_word_counts = np.maximum(word_counts, 1)
    features = {
        "words": word_counts,
        "word_length": word_bytes / safe_word_counts,
        "short_words": sum_by_line(ends - starts <= _SHORT_WORD_BYTES)
        / safe_word_counts,
        "words_after_themselves": sum_by_line(
            (np.diff(hashes) == 0) & (np.diff(word_to_line) == 0), word_to_line[1:]
        )
        / safe_word_counts,
        "repeated_words": sum_by_line(np.diff(sorted_keys) == 0, word_to_line[1:])
        / safe_word_counts,
        "ends_sentence": _IS_SENTENCE_END[data[np.append(0, ends - 1)[cum_word_counts]]]
        & (word_counts > 0),
        "earlier_copies": _count_prior_duplicates(text_idx, sum_by_line(hashes)),
        "document_words": np.bincount(text_idx, word_counts)[text_idx],
    }
    class_ids = _BYTE_TO_CLASS.take(data)
    for class_id, name in enumerate(_CHAR_CLASSES, 1):
        cum_class_counts = np.searchsorted(
            np.flatnonzero(class_ids == class_id), line_ends
        )
        features[name] = np.diff(cum_class_counts, prepend=0) / np.maximum(
            word_bytes, 1
        )
    return features, np.diff(line_ends, prepend=-1) - 1


def _hash_words(masked_bytes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each word from its byte bigrams. ``masked_bytes`` must be 0 between words and end with a 0."""
    if len(starts) == 0:
        return np.empty(0, np.int64)
    left_bytes = masked_bytes[:-1].astype(np.uint32)
    bigram_hashes = (
        left_bytes
        * (left_bytes + (masked_bytes[1:].astype(np.uint32) << 8))
        * _HASH_MULTIPLIER
    )
    return np.add.reduceat(
        bigram_hashes ^ (bigram_hashes >> 15), starts, dtype=np.uint32
    ).astype(np.int64)


def _count_prior_duplicates(
    text_idx: np.ndarray, line_hashes: np.ndarray
) -> np.ndarray:
    order = np.lexsort((line_hashes, text_idx))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(line_hashes[order]) != 0) | (np.diff(text_idx[order]) != 0)
    positions = np.arange(len(order))
    duplicate_counts = np.empty_like(positions)
    duplicate_counts[order] = positions - np.maximum.accumulate(positions * is_first)
    return duplicate_counts

"""Split texts into segments so that equal windows always fall in segments with the same anchor.

A window is ``length`` consecutive bytes. Its anchor is the hash of its minimizer: the substring of ``anchor_bytes``
bytes with the lowest hash, which depends only on the window's content. A segment is a run of consecutive windows
with the same anchor, so adjacent segments overlap, but every window belongs to exactly one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillflow.llm.workers import buffers, iter_chunks, spans_to_indexes

SEGMENT_SCHEMA = "id long, key long, start int, windows int, anchor long, digest long, recurs boolean"

_POSITION_BITS = 18
_WINDOWS_PER_BLOCK = 1 << 16
_SEGMENTS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)


def split_into_segments(
    batch: pa.RecordBatch, length: int, anchor_bytes: int
) -> Iterator[dict]:
    """Yield ``SEGMENT_SCHEMA`` batches for texts given as ``id``, ``key`` and ``content`` columns.

    ``digest`` is the hash of the segment's bytes. ``recurs`` flags an anchor that repeats within the segment; if it
    is false, the segment's windows are all distinct.
    """
    parts, n_segments = [], 0
    for row_offset, chunk in iter_chunks(batch["content"], _WINDOWS_PER_BLOCK):
        data, offsets = buffers(chunk)
        for block_start in range(0, len(data) - length + 1, _WINDOWS_PER_BLOCK):
            block = data[block_start : block_start + _WINDOWS_PER_BLOCK + length - 1]
            text_idx, starts, window_counts, anchors, recurs = _segment_block(
                block, offsets - block_start, length, anchor_bytes
            )
            view, ends = memoryview(block), starts + window_counts + length - 1
            digests = [
                xxh3_64_intdigest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            starts = starts + block_start - offsets[text_idx]
            parts.append(
                (
                    text_idx + row_offset,
                    starts,
                    window_counts,
                    anchors,
                    np.array(digests, np.uint64),
                    recurs,
                )
            )
            n_segments += len(starts)
            if n_segments >= _SEGMENTS_PER_BATCH:
                yield _build_segment_columns(batch, parts)
                parts, n_segments = [], 0
    if parts:
        yield _build_segment_columns(batch, parts)


def _build_segment_columns(batch: pa.RecordBatch, parts: list[tuple]) -> dict:
    text_idx, starts, window_counts, anchors, digests, recurs = map(
        np.concatenate, zip(*parts)
    )
    return {
        "id": batch["id"].take(text_idx),
        "key": batch["key"].take(text_idx),
        "start": starts.astype(np.int32),
        "windows": window_counts.astype(np.int32),
        "anchor": anchors.view(np.int64),
        "digest": digests.view(np.int64),
        "recurs": recurs,
    }


def _segment_block(
    block: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    hashes = _rolling_hashes(block, anchor_bytes)
    packed_hashes = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(packed_hashes, length - anchor_bytes + 1)

    # Start a new run where the minimizer changes, where a text starts, and where windows begin to cross a text's end.
    is_start = np.append(True, minimizers[1:] != minimizers[:-1])
    boundaries = np.concatenate((offsets, offsets - length + 1))
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = True
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], len(minimizers))
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[text_idx + 1]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    text_idx = text_idx[in_bounds]
    anchors = hashes[minimizers[starts] & _POSITION_MASK]

    # Periodic text produces many short runs with the same anchor. Merge them, then re-split to bound their length.
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = (anchors[1:] != anchors[:-1]) | (text_idx[1:] != text_idx[:-1])
    first_runs = np.flatnonzero(is_group_start)
    last_runs = np.flatnonzero(np.roll(is_group_start, -1))
    segment_counts = -((starts[first_runs] - ends[last_runs]) // length)
    first_runs = np.repeat(first_runs, segment_counts)
    last_runs = np.repeat(last_runs, segment_counts)
    starts = (
        starts[first_runs]
        + spans_to_indexes(np.zeros_like(segment_counts), segment_counts) * length
    )
    return (
        text_idx[first_runs],
        starts,
        np.minimum(ends[last_runs] - starts, length),
        anchors[first_runs],
        last_runs > first_runs,
    )


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes at each position by repeatedly combining the hashes of shorter substrings."""
    width = 8 if size >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    hashes = (words + np.uint64(1)) * _HASH_MULTIPLIER
    while width < size:
        step = min(width, size - width)
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined *= _HASH_MULTIPLIER
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values

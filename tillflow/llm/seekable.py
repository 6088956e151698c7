"""Read and write token files in the Zstandard seekable format.

A file contains one independent frame per document, a skippable frame with the document IDs, and the seek table::

    frame 0 | frame 1 | ... | directory | seek table

The table lists each frame's compressed size, decompressed size, and the low 32 bits of its content's XXH64. Plain
``zstd -d`` skips the last two parts and outputs the concatenated little-endian token IDs of all documents.
"""

import struct
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and checksum flag of the seekable format; the directory uses the first skippable-frame magic number.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_DIRECTORY_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("stored", "<u4"), ("content", "<u4"), ("checksum", "<u4")]
)
_DIRECTORY_HEADER = struct.Struct("<BI")
_DIRECTORY_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


class CorruptFileError(OSError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to ``sink`` using ``id_bytes`` (2 or 4) bytes per token. Call ``finish`` to finalize."""

    def __init__(self, sink: BinaryIO, id_bytes: int, level: int):
        self._sink = sink
        self._type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(self._type).tobytes()
        self._append(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        doc_entries = np.array(
            [(doc_id or 0, doc_id is not None) for doc_id in self.doc_ids],
            _DIRECTORY_ENTRY_DTYPE,
        ).tobytes()
        directory = (
            _DIRECTORY_HEADER.pack(self._type.itemsize, _checksum(doc_entries))
            + doc_entries
        )
        self._append(
            _SKIPPABLE_HEADER.pack(_DIRECTORY_MAGIC, len(directory)) + directory, b""
        )
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer
        self._sink.write(
            _SKIPPABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class TokenFileReader:
    """Loads the seek table and directory of ``source`` up front, then reads frames on demand.

    ``doc_ids`` lists the file's documents, and ``token_offsets`` holds their boundaries in the file's token sequence.
    """

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            self._bytes(footer_offset, _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or n_frames == 0:
            raise CorruptFileError("The file does not end in a seek table.")
        table_bytes = n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._bytes(footer_offset - table_bytes, table_bytes), _SEEK_ENTRY_DTYPE
        )
        self._offsets = np.concatenate(
            ([0], np.cumsum(self._entries["stored"], dtype=np.int64))
        )
        if self._offsets[-1] + _SKIPPABLE_HEADER.size + table_bytes != footer_offset:
            raise CorruptFileError(
                "The seek table does not agree with the file's size."
            )

        directory = self._frames(n_frames - 1, n_frames)[_SKIPPABLE_HEADER.size :]
        id_bytes, checksum = _DIRECTORY_HEADER.unpack_from(directory)
        doc_entries = directory[_DIRECTORY_HEADER.size :]
        if _checksum(doc_entries) != checksum or id_bytes not in (2, 4):
            raise CorruptFileError("The directory is damaged.")
        self._type = np.dtype(f"<u{id_bytes}")
        self.doc_ids = [
            doc_id if has_id else None
            for doc_id, has_id in np.frombuffer(
                doc_entries, _DIRECTORY_ENTRY_DTYPE
            ).tolist()
        ]
        self.token_offsets = (
            np.concatenate(
                ([0], np.cumsum(self._entries["content"][:-1], dtype=np.int64))
            )
            // id_bytes
        )

    def read(self, indexes: Sequence[int]) -> list[np.ndarray]:
        """Return the token IDs of the documents at the ascending ``indexes``, coalescing reads of adjacent frames."""
        token_arrays = []
        for run in (
            np.split(indexes, np.flatnonzero(np.diff(indexes) != 1) + 1)
            if len(indexes)
            else ()
        ):
            compressed = self._frames(run[0], run[-1] + 1)
            bounds = (
                self._offsets[run[0] : run[-1] + 2] - self._offsets[run[0]]
            ).tolist()
            token_arrays += [
                self._decode(i, compressed[start:end])
                for i, start, end in zip(run.tolist(), bounds, bounds[1:])
            ]
        return token_arrays

    def _decode(self, frame_index: int, frame: bytes) -> np.ndarray:
        _, size, checksum = self._entries[frame_index].item()
        try:
            content = (
                self._decompressor.decompress(frame)
                if zstandard.frame_content_size(frame) == size
                else None
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed."
            ) from error
        if content is None or _checksum(content) != checksum:
            raise CorruptFileError(
                f"Frame {frame_index} does not match its entry in the seek table."
            )
        return np.frombuffer(content, self._type)

    def _frames(self, start: int, end: int) -> bytes:
        return self._bytes(
            int(self._offsets[start]), int(self._offsets[end] - self._offsets[start])
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is too short.")
        self._source.seek(offset)
        return self._source.read(size)

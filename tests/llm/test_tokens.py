"""Tests for tokenization, token files and packing, using the tokenizers library on full texts as the reference."""

import io
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    to_multiset,
    prose,
    read_sample_rows,
)
from tests.plans import recorded
from tests.support import create_df, get_sample_dataset_path
from tillflow.llm import queries, token_files
from tillflow.llm.differencing import balance_windows, pack_windows
from tillflow.llm.packing import assemble_sequences, pack_documents
from tillflow.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.llm.tokenization import Encoder, SharedTokenizer, tokenizer_path
from tillflow.sources.settings import defaults

WORDS = queries.STORAGE_TOKENIZER
BYTES = queries.PACKING_TOKENIZER


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(library(name).to_str())


def reference_token_ids(text: str | None, name: str, end_id: int) -> list[int]:
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def stored_order(row: tuple) -> tuple:
    """Return the storage sort key: document ID (nulls first), then Spark's signed xxhash64 of the text."""
    digest = xxhash.xxh64((row[1] or "").encode(), seed=42).digest()
    return row[0] is not None, row[0] or 0, int.from_bytes(digest, signed=True)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　᠎aZ1.,\ufdd0'sΣé́😀日",
    "<|endoftext|>",
    "  ",
    "'ll",
]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(
        pa.array([text.encode() for text in texts], pa.binary()), 7
    )
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        reference_token_ids(t, name, 7) for t in texts
    ]


def test_unsplittable_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(library(BYTES).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "one\ntwo three"
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array([text.encode()]), 0)
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_special_tokens_can_be_encoded_as_plain_text():
    texts = pa.array([b"<|endoftext|>"])
    assert len(encoder(BYTES).encode(texts, 0)[0]) == 2
    assert (
        len(Encoder(library(BYTES).to_str(), special_as_text=True).encode(texts, 0)[0])
        > 2
    )


class ByteCountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size=-1):
        self.bytes_read += size
        return super().read(size)


@pytest.fixture
def stored() -> tuple[list[np.ndarray], bytes]:
    documents = [
        np.random.default_rng(n).integers(0, 70_000, 500 + n) for n in range(50)
    ]
    sink = io.BytesIO()
    writer = TokenFileWriter(sink, 4, 3)
    for index, ids in enumerate(documents):
        writer.add(index or None, ids)
    writer.finish()
    return documents, sink.getvalue()


def test_reader_fetches_only_requested_frames(stored):
    documents, content = stored
    source = ByteCountingFile(content)
    reader = TokenFileReader(source)
    assert reader.doc_ids == [None, *range(1, 50)]
    assert [ids.tolist() for ids in reader.read([3, 4, 49])] == [
        documents[n].tolist() for n in (3, 4, 49)
    ]
    assert source.bytes_read < len(content) / 10


def test_token_file_is_valid_zstandard(stored):
    documents, content = stored
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(content), read_across_frames=True)
        .read()
    )
    assert decompressed == pack_token_ids(np.concatenate(documents))


def test_corruption_is_detected_and_other_frames_stay_readable(stored):
    documents, content = stored
    # Corrupt the file on purpose: flip one bit in the first frame, then truncate the file.
    reader = TokenFileReader(
        io.BytesIO(content[:700] + bytes([content[700] ^ 1]) + content[701:])
    )
    with pytest.raises(CorruptFileError):
        reader.read([0])
    assert reader.read([1])[0].tolist() == documents[1].tolist()
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptFileError):
            TokenFileReader(io.BytesIO(truncated))


def test_token_files_round_trip_edge_case_rows(spark, tmp_path):
    path = str(tmp_path / "token folder")
    tokenizer = SharedTokenizer.load(spark, tokenizer_path(WORDS))
    write_token_files(
        corpus(spark, EDGE_CASE_ROWS), path, tokenizer, end_id=2, tokens_per_file=300
    )
    files_dir = tmp_path / "token folder" / "files"
    assert len(list(files_dir.iterdir())) > 3
    (files_dir / "tokens-000000-0000-lost.zst").write_bytes(
        b"what a lost executor left"
    )

    sorted_rows = sorted(EDGE_CASE_ROWS, key=stored_order)
    ids_per_doc = [reference_token_ids(text, WORDS, 2) for _, text in sorted_rows]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), pack_token_ids(ids))
        for row, start, ids in zip(sorted_rows, starts, ids_per_doc)
    ]
    assert to_multiset(read_token_files(spark, path)) == Counter(expected)
    assert to_multiset(read_token_files(spark, path, [7, 0, 999])) == Counter(
        row for row in expected if row[0] in (7, 0)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(corpus(spark, EDGE_CASE_ROWS), path, tokenizer, end_id=2)


@pytest.mark.parametrize("texts", [1, 300])
def test_skewed_doc_id_is_written_by_multiple_tasks(spark, tmp_path, texts):
    rows = [(n, prose(n, 5)) for n in range(100)] + [
        (50, prose(n % texts, 5)) for n in range(300)
    ]
    path = str(tmp_path / "tokens")
    tokenizer = SharedTokenizer.load(spark, tokenizer_path(WORDS))
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(corpus(spark, rows, 8), path, tokenizer, end_id=2)
    assert spark.read.parquet(f"{path}/manifest").agg(F.max("n_docs")).first()[0] < 120
    stored_rows = read_token_files(spark, path).orderBy("start").collect()
    expected = [
        (doc_id, pack_token_ids(reference_token_ids(text, WORDS, 2)))
        for doc_id, text in sorted(rows, key=stored_order)
    ]
    assert [(row.doc_id, row.token_ids) for row in stored_rows] == expected


def test_token_files_match_reference_on_sample_corpus(spark):
    expected, start = Counter(), 0
    for doc_id, text in sorted(read_sample_rows()):
        ids = reference_token_ids(text, WORDS, 2)
        expected[doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))] += 1
        start += len(ids)
    assert (
        to_multiset(queries.stored_tokens(spark, get_sample_dataset_path("sf0.001")))
        == expected
    )


def reference_differencing(sizes: list[int], num_windows: int) -> list[int]:
    partitions = [[size] + [0] * (num_windows - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[0] - loads[-1])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(map(sum, zip(first, reversed(second))), reverse=True))
    return [load for load in partitions[0] if load]


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 60])
def test_differencing_matches_reference_implementation(windows):
    sizes = random.Random(windows).sample(range(1, 10**9), 40)
    result = balance_windows(sizes, windows)
    assert sorted((load for load, _ in result), reverse=True) == reference_differencing(
        sizes, windows
    )
    assert all(load == sum(sizes[item] for item in items) for load, items in result)


@pytest.mark.parametrize(
    ("sizes", "windows"),
    [([], 0), ([10], 1), ([4] * 5, 3), ([6] * 4, 4), ([5] * 4, 2), ([1] * 99, 10)],
)
def test_window_count_increases_until_all_items_fit(sizes, windows):
    result = pack_windows(sizes, 10)
    assert len(result) == windows and all(load <= 10 for load, _ in result)
    assert sorted(item for _, items in result for item in items) == list(
        range(len(sizes))
    )


def check_fill_ratio(pieces: list, capacity: int) -> float:
    """Assert that each sequence's pieces are contiguous and within capacity, and return the mean fill ratio."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / len(sequence_lengths) / capacity


def test_packing_handles_edge_case_rows_and_many_duplicates(spark):
    rows = EDGE_CASE_ROWS + [(99, prose(99, 9))] * 40
    tokenizer = SharedTokenizer.load(spark, tokenizer_path(BYTES))
    packed_df = pack_documents(
        corpus(spark, rows), tokenizer, 0, capacity=64, group_docs=8
    )
    pieces, expected = packed_df.collect(), Counter()
    for doc_id, text in rows:
        ids = reference_token_ids(text, BYTES, 0)
        expected.update(
            (doc_id, start, len(ids), pack_token_ids(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )
    assert (
        to_multiset(packed_df, "doc_id", "start", "doc_tokens", "token_ids") == expected
    )
    assert check_fill_ratio(pieces, 64) > 0.9
    assert to_multiset(
        pack_documents(corpus(spark, rows[::-1], 1), tokenizer, 0, 64, 8)
    ) == to_multiset(packed_df)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=5, capacity=64).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
            and piece.offset in sequence.starts
        )
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        assert sequence.token_ids[4 * sequence.n_tokens :] == pack_token_ids(
            [5] * padding
        )


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [
        (length, 0, length, pack_token_ids([7] * length)) for length in (1, 3, 4, 5, 8)
    ]
    pieces_df = create_df(
        spark, rows, "sequence_id long, offset long, length long, token_ids binary"
    )
    sizes = {
        row.n_tokens: len(row.token_ids) // 4
        for row in assemble_sequences(pieces_df, 0, capacity=8).collect()
    }
    assert sizes == {1: 1, 3: 8, 4: 4, 5: 8, 8: 8}


def test_balancing_equal_sizes_is_deterministic():
    assert balance_windows([4] * 7, 3) == balance_windows([4] * 7, 3)
    assert sorted(load for load, _ in balance_windows([4] * 7, 3)) == [8, 8, 12]


def test_path_unsupported_by_pyarrow_fails_before_any_query_runs(spark, monkeypatch):
    monkeypatch.setattr(token_files, "qualified", lambda _, path: path)
    tokenizer = SharedTokenizer.load(spark, tokenizer_path(WORDS))
    with recorded(spark) as metrics, pytest.raises(ValueError, match="cannot open"):
        write_token_files(
            corpus(spark, EDGE_CASE_ROWS), "unknown://host/tokens", tokenizer, 2
        )
    assert metrics.plans == {}


@pytest.mark.parametrize("repeated", [(7, prose(0, 9)), (None, None)])
def test_packing_distributes_duplicate_rows_evenly_across_tasks(spark, repeated):
    rows = [(n, prose(n, 9)) if n % 3 else repeated for n in range(100, 1_100)]
    tokenizer = SharedTokenizer.load(spark, tokenizer_path(BYTES))
    packed_df = pack_documents(
        corpus(spark, rows), tokenizer, 0, capacity=256, group_docs=25
    )
    pieces = packed_df.withColumn("task", F.spark_partition_id()).collect()
    expected = Counter(
        (doc_id, pack_token_ids(reference_token_ids(text, BYTES, 0)))
        for doc_id, text in rows
    )
    assert (
        Counter((piece.doc_id, piece.token_ids) for piece in pieces) == expected
        and check_fill_ratio(pieces, 256) > 0.7
    )
    duplicates_per_task = Counter(
        piece.task for piece in pieces if piece.doc_id == repeated[0]
    )
    assert (
        len(duplicates_per_task) == 8
        and max(duplicates_per_task.values()) - min(duplicates_per_task.values()) <= 1
    )


def test_packing_matches_reference_on_sample_corpus(spark):
    pieces = queries.packed_pieces(spark, get_sample_dataset_path("sf0.001")).collect()
    ids_by_doc = {}
    for doc_id, text in read_sample_rows():
        ids_by_doc[doc_id] = reference_token_ids(text, BYTES, 0)
    next_start = dict.fromkeys(ids_by_doc, 0)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (next_start[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(ids[piece.start : piece.start + piece.length])
        )
        next_start[piece.doc_id] += piece.length
    assert next_start == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert check_fill_ratio(pieces, 1024) > 0.93

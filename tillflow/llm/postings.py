"""Count corpus terms per language and source using single-pass in-memory indexing (Heinz and Zobel, 2003).

1. Each task accumulates postings with a task-local dictionary until its block is full. There are no global term IDs.
2. A full block is spilled to shared storage as a *run*: for each hash shard, pages of postings sorted by term.
3. Each shard's runs are combined with a k-way heap merge. Spark delivers the pages sorted by first term, so a task
   holds one page per run in memory. If there are too many runs, intermediate passes first merge them into longer ones.

A posting consists of a ``key`` (term and language, separated by a space), a ``source``, and the term's frequency
(``count``) and document frequency (``documents``) in that source.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tillflow.llm.corpus import stage, text_bytes
from tillflow.llm.words import LETTERS, TokenizedWords
from tillflow.llm.workers import iter_chunks, map_batches, run_bounds
from tillflow.sources.parallelism import estimate_size_bytes

_BINARY_TYPE = pa.large_binary()
_POSTINGS_SCHEMA = pa.schema(
    {
        "key": _BINARY_TYPE,
        "source": _BINARY_TYPE,
        "count": pa.int64(),
        "documents": pa.int64(),
    }
)
_PAGES_SCHEMA = "shard int, run long, first binary, page binary"
_INDEX_ENTRY_SCHEMA = "lang binary, term binary, count long, documents long, postings array<struct<source: binary, count: long>>"

_CHUNK_BYTES = 2 << 20
_INPUT_BYTES_PER_SHARD = 8 << 20
_MAX_SHARDS = 1_024
_PAGES_PER_BATCH = 64


@dataclass(frozen=True)
class IndexingConfig:
    """Memory limits for indexing. They do not affect the resulting index.

    ``block_bytes`` is the spill threshold, ``page_postings`` the number of postings per page, and ``fan_in`` the
    approximate number of runs that a task merges at once.
    """

    block_bytes: int = 32 << 20
    page_postings: int = 4_096
    fan_in: int = 256

    def __post_init__(self):
        if self.page_postings < 1 or self.fan_in < 2:
            raise ValueError(
                "A page holds at least one posting, and a merge takes at least two runs."
            )


def origin(name: str) -> Column:
    """Return the ``lang`` or ``source`` column as a string, with nulls replaced by empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def build_term_index(
    docs: DataFrame, min_documents: int = 1, indexing: IndexingConfig = IndexingConfig()
) -> DataFrame:
    """Return one row per ``lang`` and ``term`` whose document frequency (``documents``) is at least ``min_documents``.

    ``count`` is the term's frequency in the language, and ``postings`` breaks it down by ``source``. Terms are
    sequences of ASCII letters and non-ASCII characters, with A-Z lowercased. A null text, language or source is
    treated as empty, and duplicate rows count as separate documents. Texts are read once and never shuffled;
    regardless of its frequency, a term is sent to its shard once per block and source.
    """
    shards_by_size = (
        estimate_size_bytes(docs) or _MAX_SHARDS * _INPUT_BYTES_PER_SHARD
    ) // _INPUT_BYTES_PER_SHARD
    num_shards = min(
        max(shards_by_size, 2 * docs.sparkSession.sparkContext.defaultParallelism),
        _MAX_SHARDS,
    )

    def spill_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for run, block in enumerate(
            _build_posting_blocks(batches, indexing.block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            for shard, postings in _split_into_sorted_shards(block, num_shards):
                yield _serialize_pages(shard, run, postings, indexing.page_postings)

    def merge_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _serialize_pages(shard, run, postings, indexing.page_postings)
            for shard, run, postings in _merged(batches)
        )

    def merge_into_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _entries(postings, min_documents) for _, _, postings in _merged(batches)
        )

    origin_cols = (
        origin(name).cast("binary").alias(name) for name in ("lang", "source")
    )
    pages = stage(
        map_batches(
            docs.select(*origin_cols, text_bytes().alias("text")),
            spill_runs,
            _PAGES_SCHEMA,
        ),
        "runs",
    )
    num_runs = pages.select("run").distinct().count()
    while num_runs > indexing.fan_in:
        num_runs = -(-num_runs // indexing.fan_in)
        pages = stage(
            map_batches(
                _assign_merge_runs(pages, num_shards, num_runs),
                merge_into_runs,
                _PAGES_SCHEMA,
            ),
            "runs",
        )
    return map_batches(
        _assign_merge_runs(pages, num_shards, 1),
        merge_into_entries,
        _INDEX_ENTRY_SCHEMA,
    ).select(
        F.col("lang").cast("string"),
        F.col("term").cast("string"),
        "count",
        "documents",
        F.col("postings").cast("array<struct<source: string, count: long>>"),
    )


def _assign_merge_runs(
    pages: DataFrame, num_shards: int, num_output_runs: int
) -> DataFrame:
    """Assign each page to the ``run`` it will be merged into, and distribute the merges evenly across partitions."""
    shuffle_partitions = int(
        pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(num_shards * num_output_runs, max(num_shards, shuffle_partitions))
    assigned_df = pages.withColumn(
        "run", F.pmod(F.xxhash64("run"), F.lit(num_output_runs))
    )
    partitioned_df = assigned_df.repartitionById(
        num_tasks,
        ((F.col("run") * num_shards + F.col("shard")) % num_tasks).cast("int"),
    )
    return partitioned_df.sortWithinPartitions("shard", "run", "first")


def _build_posting_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of postings. A block is full when it still exceeds half of ``block_bytes`` after aggregation."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        for offset, texts in iter_chunks(batch["text"], min(_CHUNK_BYTES, block_bytes)):
            parts.append(_invert_documents(batch.slice(offset, len(texts))))
            if sum(part.nbytes for part in parts) > block_bytes:
                parts = [_aggregate_postings(pa.concat_batches(parts))]
                if 2 * parts[0].nbytes > block_bytes:
                    yield parts.pop()
    if parts:
        yield _aggregate_postings(pa.concat_batches(parts))


def _invert_documents(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build the postings for a small batch of documents, with dictionary-encoded keys and sources."""
    docs = docs.sort_by([("lang", "ascending"), ("source", "ascending")])
    words = TokenizedWords(docs["text"], LETTERS)
    terms = words.values.dictionary_encode()
    langs, sources = (
        docs[name].cast(_BINARY_TYPE).dictionary_encode() for name in ("lang", "source")
    )
    word_doc_indexes = np.repeat(np.arange(len(docs)), words.counts)
    term_doc_pairs, counts = np.unique(
        _codes(terms) << 32 | word_doc_indexes, return_counts=True
    )

    term_codes = term_doc_pairs >> 32
    doc_indexes = term_doc_pairs & 0xFFFFFFFF
    is_new_key = np.diff(term_codes << 32 | _codes(langs)[doc_indexes], prepend=-1) != 0
    key_codes = np.cumsum(is_new_key) - 1
    key_parts = (
        terms.dictionary.take(term_codes[is_new_key]),
        langs.take(doc_indexes[is_new_key]).dictionary_decode(),
    )
    bounds = run_bounds(key_codes << 32 | _codes(sources)[doc_indexes])
    keys = _to_dictionary_array(
        key_codes[bounds[:-1]],
        pc.binary_join_element_wise(*key_parts, pa.scalar(b" ", _BINARY_TYPE)),
    )
    columns = [
        keys,
        sources.take(doc_indexes[bounds[:-1]]),
        _sum_by_run(counts, bounds),
        np.diff(bounds),
    ]
    return pa.record_batch(columns, _POSTINGS_SCHEMA.names)


def _aggregate_postings(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Sum postings by key and source, returning them in the order of the key dictionary."""
    codes = _codes(postings["key"]) << 32 | _codes(postings["source"])
    order = np.argsort(codes, kind="stable")
    bounds = run_bounds(codes[order])
    sums = [
        _sum_by_run(postings[name].to_numpy()[order], bounds)
        for name in ("count", "documents")
    ]
    group_keys = postings.select(["key", "source"]).take(order[bounds[:-1]])
    return pa.record_batch(group_keys.columns + sums, _POSTINGS_SCHEMA.names)


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _to_dictionary_array(codes: np.ndarray, dictionary: pa.Array) -> pa.Array:
    return pa.DictionaryArray.from_arrays(codes.astype(np.int32), dictionary)


def _sum_by_run(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def _split_into_sorted_shards(
    block: pa.RecordBatch, num_shards: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Hash-partition a block into shards sorted by term. Only the key dictionary is hashed and compared."""
    keys = block["key"]
    shard_ids = (
        np.fromiter(map(xxh32_intdigest, keys.dictionary.to_pylist()), np.int64)
        % num_shards
    )
    sort_keys = (
        shard_ids << 32 | pc.rank(keys.dictionary).to_numpy().astype(np.int64)
    )[keys.indices.to_numpy()]
    order = np.argsort(sort_keys, kind="stable")
    bounds = run_bounds(sort_keys[order] >> 32)
    for start, end in zip(bounds, bounds[1:]):
        yield int(sort_keys[order[start]] >> 32), block.take(order[start:end]).cast(
            _POSTINGS_SCHEMA
        )


def _serialize_pages(
    shard: int, run: int, postings: pa.RecordBatch, page_size: int
) -> dict:
    pages = [
        postings.slice(offset, page_size)
        for offset in range(0, len(postings), page_size)
    ]
    return {
        "shard": [shard] * len(pages),
        "run": [run] * len(pages),
        "first": [page["key"][0].as_py() for page in pages],
        "page": [zstandard.compress(page.serialize(), 1) for page in pages],
    }


class _PageCursor:
    """Cursor over a decompressed page. The merge appends each term's position in the merged order to ``numbers``."""

    def __init__(self, page: bytes):
        postings = pa.ipc.read_record_batch(
            pa.py_buffer(zstandard.decompress(page)), _POSTINGS_SCHEMA
        )
        terms = pc.run_end_encode(postings["key"])
        self._postings = postings.drop_columns("key")
        self._bounds = np.append(0, terms.run_ends)
        self.later_keys = iter(terms.values[1:].to_pylist())
        self.numbers: list[int] = []

    def take_passed(self) -> pa.RecordBatch:
        """Return the postings consumed since the last call, with each term's merged position as ``number``."""
        positions, self.numbers = np.array(self.numbers, np.int64), []
        bounds, self._bounds = (
            self._bounds[: len(positions) + 1],
            self._bounds[len(positions) :],
        )
        return self._postings[bounds[0] : bounds[-1]].append_column(
            "number", np.repeat(positions, np.diff(bounds))
        )


def _merged(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (shard, run), pages in groupby(rows, lambda row: (row["shard"], row["run"])):
        for postings in _heap_merge((row["first"], row["page"]) for row in pages):
            yield shard, run, postings


def _heap_merge(pages: Iterable[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    """Merge pages sorted by first key into aggregated postings in term order. No key is split across batches."""
    heap, keys, exhausted_cursors = [], [], []

    def flush_batch() -> pa.RecordBatch:
        cursors = exhausted_cursors + [cursor for *_, cursor in heap if cursor.numbers]
        consumed = pa.concat_batches([cursor.take_passed() for cursor in cursors])
        key_array = _to_dictionary_array(
            consumed["number"].to_numpy(), pa.array(keys, _BINARY_TYPE)
        )
        keys.clear()
        exhausted_cursors.clear()
        return _aggregate_postings(consumed.append_column("key", key_array)).cast(
            _POSTINGS_SCHEMA
        )

    for page_index, (first_key, page) in enumerate(chain(pages, [(None, None)])):
        # Keys below this page's first key are safe to consume, since no remaining page can contain them.
        while heap and (page is None or heap[0][0] < first_key):
            key, tiebreaker, cursor = heap[0]
            if not keys or key != keys[-1]:
                if len(exhausted_cursors) >= _PAGES_PER_BATCH:
                    yield flush_batch()
                keys.append(key)
            cursor.numbers.append(len(keys) - 1)
            if (next_key := next(cursor.later_keys, None)) is None:
                exhausted_cursors.append(heapq.heappop(heap)[-1])
            else:
                heapq.heapreplace(heap, (next_key, tiebreaker, cursor))
        if page is not None:
            heapq.heappush(heap, (first_key, page_index, _PageCursor(page)))
    yield flush_batch()


def _entries(postings: pa.RecordBatch, min_documents: int) -> dict:
    terms = pc.run_end_encode(postings["key"])
    bounds = np.append(0, terms.run_ends).astype(np.int32)
    counts, doc_counts = (
        _sum_by_run(postings[name].to_numpy(), bounds)
        for name in ("count", "documents")
    )
    frequent_indexes = np.flatnonzero(doc_counts >= min_documents)
    key_parts = pc.split_pattern(terms.values.take(frequent_indexes), " ", max_splits=1)
    posting_lists = pa.ListArray.from_arrays(
        bounds, postings.select(["source", "count"]).to_struct_array()
    )
    return {
        "term": pc.list_element(key_parts, 0),
        "lang": pc.list_element(key_parts, 1),
        "count": counts[frequent_indexes],
        "documents": doc_counts[frequent_indexes],
        "postings": posting_lists.take(frequent_indexes),
    }

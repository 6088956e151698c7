"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import document_key, index_range, text_bytes
from tillflow.llm.differencing import pack_windows
from tillflow.llm.tokenization import TOKEN_DTYPE, SharedTokenizer
from tillflow.llm.workers import binary_array, map_batches, run_bounds, spans_to_indexes

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

_GROUP_BYTES = 8 << 20
_SEQUENCE_ID_BITS = 36


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    capacity: int = 1024,
    group_docs: int = 2048,
) -> DataFrame:
    """Return one row per document piece, with its sequence id, offset and token ids as little-endian uint32.

    Each document is tokenized and terminated with ``end_id``; a null or empty text yields only that token. A document
    is split only if it exceeds ``capacity``: each full-length piece becomes its own sequence, and the remainder is
    packed intact with those of other documents by multiway differencing. Pieces within a sequence are contiguous
    from offset 0.

    Documents are hashed into groups of about ``group_docs``, or fewer if texts are long, and each group is packed
    independently. The result does not depend on the input partitioning. Every row is packed, including duplicates;
    a row with enough duplicates to skew a task has them distributed round-robin across all groups. Sequence ids are
    unique but not consecutive.
    """

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current_group, next_sequence_id = None, 0
        for group, rows in _iter_bounded_groups(batches, 2 * group_docs):
            if group != current_group:
                current_group = group
                next_sequence_id = group << _SEQUENCE_ID_BITS
            token_ids, offsets = tokenizer.encoder().encode(rows["text"], end_id)
            pieces = _pack_group(
                rows["doc_id"], token_ids, offsets, capacity, next_sequence_id
            )
            next_sequence_id = int(pieces["sequence_id"].max()) + 1
            yield pieces

    return map_batches(
        _partition_and_sort_groups(docs, group_docs), pack_groups, PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per sequence, with token ids padded to ``capacity``, the unpadded length and piece offsets.

    A sequence whose length is a power of two is not padded, since it can be batched with others of that length.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = F.rpad(
        token_ids,
        padded_length * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    starts = F.col("pieces.offset").alias("starts")
    return sequences.select(
        "sequence_id", "n_tokens", starts, padded.alias("token_ids")
    )


def _partition_and_sort_groups(docs: DataFrame, group_docs: int) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``text``, partitioned by group and sorted by those columns in each partition."""
    keyed = docs.select(
        document_key().alias("key"),
        F.col("doc_id").cast("long"),
        text_bytes().alias("text"),
    )
    key_stats = keyed.groupBy("key").agg(
        F.count("*").alias("copies"), F.sum(F.octet_length("text")).alias("size")
    )
    totals = key_stats.agg(F.sum("copies"), F.sum("size"), F.max("copies")).first()
    n_rows, total_bytes, max_copies = (total or 0 for total in totals)
    n_groups = max(
        1, math.ceil(n_rows / group_docs), math.ceil(total_bytes / _GROUP_BYTES)
    )
    n_partitions = min(
        n_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    if max_copies > (threshold := max(n_rows / n_partitions, group_docs)):
        # Safe to collect: fewer than n_partitions keys can each exceed one partition's share of the rows.
        is_hot_key = F.col("key").isin(
            [row.key for row in key_stats.filter(F.col("copies") > threshold).collect()]
        )
        keyed = keyed.filter(~is_hot_key).union(
            _number_duplicates(keyed.filter(is_hot_key), n_partitions)
        )
    grouped = keyed.select(
        F.pmod("key", F.lit(n_groups)).alias("group"), "doc_id", "text"
    )
    partitioned = grouped.repartitionById(
        n_partitions, F.pmod("group", F.lit(n_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions(*grouped.columns)


def _number_duplicates(df: DataFrame, n_partitions: int) -> DataFrame:
    """Number each row's duplicates from 0 as ``key``, by aggregating them to counts and regenerating the rows."""
    counts = df.groupBy("doc_id", "text").count()
    salted = counts.withColumn(
        "task",
        F.explode(index_range(F.least("count", F.lit(n_partitions)).cast("int"))),
    )
    keys = F.sequence(
        F.col("task").cast("long"), F.col("count") - 1, F.lit(n_partitions).cast("long")
    )
    return salted.repartitionById(n_partitions, "task").select(
        F.explode(keys).alias("key"), "doc_id", "text"
    )


def _iter_bounded_groups(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each group's rows, splitting groups inflated by duplicates into chunks of at most ``max_rows``."""
    current_group, pending = None, None
    for batch in batches:
        keys = batch["group"].to_numpy()
        bounds = run_bounds(keys)
        for start, end in zip(bounds, bounds[1:]):
            rows = batch.slice(start, end - start)
            if keys[start] == current_group:
                rows = pa.concat_batches([pending, rows])
            elif pending:
                yield current_group, pending
            current_group = int(keys[start])
            while len(rows) > max_rows:
                yield current_group, rows.slice(0, max_rows)
                rows = rows.slice(max_rows)
            pending = rows
    if pending:
        yield current_group, pending


def _pack_group(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    base_seq_id: int,
) -> dict:
    doc_tokens = np.diff(offsets)
    piece_counts = -(-doc_tokens // capacity)
    doc_index = np.repeat(np.arange(len(doc_tokens)), piece_counts)
    start = spans_to_indexes(np.zeros_like(piece_counts), piece_counts) * capacity
    length = np.minimum(doc_tokens[doc_index] - start, capacity)

    sequence = np.zeros_like(start)
    offset = np.zeros_like(start)
    full_pieces = np.flatnonzero(length == capacity)
    remainders = np.flatnonzero(length < capacity)
    sequence[full_pieces] = np.arange(len(full_pieces))
    for seq_index, (_, items) in enumerate(
        pack_windows(length[remainders].tolist(), capacity), len(full_pieces)
    ):
        pieces = remainders[items]
        sequence[pieces], offset[pieces] = (
            seq_index,
            np.cumsum(length[pieces]) - length[pieces],
        )
    return {
        "doc_id": doc_ids.take(doc_index),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_index],
        "sequence_id": base_seq_id + sequence,
        "offset": offset,
        "token_ids": binary_array(
            token_ids, np.concatenate(([0], np.cumsum(length)))
        ).cast(pa.binary()),
    }

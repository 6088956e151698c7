"""Align the output of two tokenizers over a corpus and count token id co-occurrences.

A *group* ends at each byte offset where both tokenizers have a token boundary. Within a group, every token from
tokenizer A is *linked* to every token from tokenizer B. Groups let one model's outputs supervise another's,
and link counts provide a mapping between the two vocabularies.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import stage, text_bytes, unique_column_name
from tillflow.llm.diagonals import find_group_ends
from tillflow.llm.token_bytes import ByteTokenizer, Tokens
from tillflow.llm.workers import (
    buffers,
    iter_chunks,
    map_batches,
    spans_to_indexes,
    with_arrow_columns,
)

ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups binary, ends array<int>, links binary"

_LINK_SUPPORT_SCHEMA = (
    "n_best long, count_sum long, links array<struct<pair: long, times: long>>"
)
_CHUNK_BYTES = 1 << 20
# Bit width of each field in a packed link key: the text's index in the chunk, the A id and the B id.
_TOKEN_ID_BITS = 21
_MAX_LISTED_LINKS_PER_GROUP = 256


def align_tokens(docs: DataFrame, a: ByteTokenizer, b: ByteTokenizer) -> DataFrame:
    """Align each document's tokens, returning ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and:

    - ``groups``: the token ids of each group in order, formatted as ``a1,a2|b1;a3|b2,b3``;
    - ``ends``: the UTF-8 byte offset at which each group ends;
    - ``links``: the distinct linked id pairs and their counts, serialized for ``link_counts``.

    A space is prepended to the text before tokenization. Null or empty texts, and texts that do not round-trip
    through both tokenizers, get zero counts and no groups. Texts are never truncated, duplicate rows are preserved,
    other columns are dropped, and empty input gives empty output.
    No shuffle is required.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for offset, chunk in iter_chunks(batch["spaced"], _CHUNK_BYTES):
                tokens = a.tokenize(chunk), b.tokenize(chunk)
                is_valid = (
                    tokens[0].faithful
                    & tokens[1].faithful
                    & (pc.binary_length(chunk).to_numpy() > 1)
                )
                aligned = _AlignedGroups(*(side.only(is_valid) for side in tokens))
                yield {
                    "doc_id": batch["doc_id"].slice(offset, len(chunk))
                } | aligned.columns()

    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.concat(F.lit(b" "), text_bytes()).alias("spaced"),
    )
    return map_batches(texts_df, align_batches, ALIGNMENT_SCHEMA).withColumn(
        "groups", F.col("groups").cast("string")
    )


def explode_groups(aligned_df: DataFrame) -> DataFrame:
    """Return one row per group: ``doc_id``, ``position``, byte offsets ``start`` and ``end``, ``a_ids`` and ``b_ids``."""

    def parse_ids(side: int) -> Column:
        return F.split(F.substring_index("group", "|", side), ",").cast("array<int>")

    starts = F.slice(F.array_prepend("ends", 0), 1, F.size("ends")).alias("start")
    zipped = F.arrays_zip(
        starts, F.col("ends").alias("end"), F.split("groups", ";").alias("group")
    )
    exploded_df = aligned_df.filter("n_groups > 0").select(
        "doc_id", F.posexplode(zipped).alias("position", "own")
    )
    return exploded_df.select("*", "own.*").select(
        "doc_id",
        "position",
        "start",
        "end",
        parse_ids(1).alias("a_ids"),
        parse_ids(-1).alias("b_ids"),
    )


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` linking each ``a_id`` and ``b_id``, and flag each ``a_id``'s top pair as ``is_best``.

    Tied pairs are all flagged. Counts are pre-aggregated before the shuffle, and B's vocabulary bounds the window size.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for _, links in iter_chunks(batch["links"], 4 * _CHUNK_BYTES):
                all_pairs = np.concatenate(
                    [pairs for pairs, _ in _decompress_links(links)]
                )
                pairs, doc_counts = np.unique(all_pairs, return_counts=True)
                yield {
                    "a_id": pairs >> _TOKEN_ID_BITS,
                    "b_id": pairs & (1 << _TOKEN_ID_BITS) - 1,
                    "documents": doc_counts,
                }

    partial_df = map_batches(
        aligned_df.select("links"), count_pairs, "a_id long, b_id long, documents long"
    )
    counts_df = partial_df.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    return counts_df.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def with_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = 2_000_000
) -> DataFrame:
    """Replace ``links`` with ``n_best`` and ``count_sum``, computed from the corpus-wide ``link_counts``.

    ``n_best`` counts a row's ``is_best`` links, and ``count_sum`` sums ``documents`` over all its links. Duplicate rows
    count as separate documents, and existing columns with these names are overwritten. ``aligned_df`` is materialized
    to the shared folder so that texts are tokenized only once; drop or hash its wide columns first.

    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast. Only the remaining pairs, none of which
    is a hot key, go through a shuffle join. The limit does not affect the result.
    """
    row_id_col = unique_column_name(aligned_df, "row")
    staged_df = stage(
        aligned_df.withColumn(row_id_col, F.monotonically_increasing_id()), "alignments"
    )
    pair_key = F.shiftleft("a_id", _TOKEN_ID_BITS) + F.col("b_id")
    counts_df = stage(
        link_counts(staged_df).select(pair_key.alias("pair"), "documents", "is_best"),
        "link-counts",
    )
    threshold = _find_count_threshold(counts_df, max_broadcast_pairs)
    support_df = _look_up(staged_df, counts_df.filter(F.col("documents") >= threshold))
    if threshold > 1:
        support_df = _join_rare_links(
            stage(support_df, "supported"),
            counts_df.filter(F.col("documents") < threshold),
            row_id_col,
        )
    return support_df.drop("links", row_id_col)


def _find_count_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two document count threshold that selects at most ``max_pairs`` pairs."""
    total = 0
    for bits, n_pairs in sorted(
        counts_df.groupBy(F.length(F.bin("documents"))).count().collect(), reverse=True
    ):
        total += n_pairs
        if total > max_pairs:
            return 1 << bits
    return 1


def _look_up(df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Compute link support by broadcasting ``frequent_df``, and replace ``links`` with an array of unmatched pairs."""
    table = frequent_df.toArrow().sort_by("pair")
    # Append a sentinel larger than any pair key so that searchsorted always returns a valid index.
    columns = [
        np.append(column.to_numpy(), np.iinfo(np.int64).max) for column in table.columns
    ]
    broadcast_lookup = df.sparkSession.sparkContext.broadcast(columns)

    def look_up_links(links: pa.Array) -> dict:
        frequent_pairs, doc_counts, is_best = broadcast_lookup.value
        result = {"n_best": [], "count_sum": [], "links": []}
        for pairs, counts in _decompress_links(links):
            indexes = frequent_pairs.searchsorted(pairs)
            is_rare = frequent_pairs[indexes] != pairs
            result["links"].append(
                list(zip(pairs[is_rare].tolist(), counts[is_rare].tolist()))
            )
            counts[is_rare] = 0
            result["n_best"].append(counts @ is_best[indexes])
            result["count_sum"].append(counts @ doc_counts[indexes])
        return result

    return with_arrow_columns(df, look_up_links, _LINK_SUPPORT_SCHEMA, F.col("links"))


def _join_rare_links(
    support_df: DataFrame, rare_df: DataFrame, row_id_col: str
) -> DataFrame:
    weights = {"n_best": F.col("is_best").cast("long"), "count_sum": F.col("documents")}
    sums = F.struct(
        *(
            F.sum(F.col("times") * weight).alias(name)
            for name, weight in weights.items()
        )
    )
    sums_col = unique_column_name(support_df, "rest")
    sums_df = (
        support_df.select(row_id_col, F.inline("links"))
        .join(rare_df, "pair")
        .groupBy(row_id_col)
        .agg(sums.alias(sums_col))
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col(sums_col)[name], F.lit(0))
        for name in weights
    }
    return (
        support_df.join(sums_df, row_id_col, "left").withColumns(totals).drop(sums_col)
    )


class _AlignedGroups:
    """Aligned token groups for a batch of texts. Each text ends on a shared token boundary, so no group spans texts."""

    def __init__(self, a: Tokens, b: Tokens):
        self._a = a
        self._b = b
        self._ends = np.cumsum(a.lengths)
        self._closes_a, self._closes_b = find_group_ends(
            self._ends, np.cumsum(b.lengths)
        )
        self._a_bounds = np.append(0, np.flatnonzero(self._closes_a) + 1)
        self._b_bounds = np.append(0, np.flatnonzero(self._closes_b) + 1)
        self._a_sizes, self._b_sizes = np.diff(self._a_bounds), np.diff(self._b_bounds)
        self._first_partners = np.repeat(self._b_bounds[:-1], self._a_sizes)

    def columns(self) -> dict:
        bounds = np.searchsorted(
            self._a_bounds, np.append(0, np.cumsum(self._a.counts))
        )
        offsets = np.append(0, self._ends[self._a_bounds[1:] - 1])
        # Exclude the prepended space from the offsets.
        ends = offsets[1:] - np.repeat(offsets[bounds[:-1]] + 1, np.diff(bounds))
        return {
            "n_a": self._a.counts,
            "n_b": self._b.counts,
            "n_groups": np.diff(bounds),
            "n_links": np.diff(
                np.append(0, np.cumsum(self._a_sizes * self._b_sizes))[bounds]
            ),
            "groups": self._listed(),
            "ends": pa.ListArray.from_arrays(
                bounds.astype(np.int32), ends.astype(np.int32)
            ),
            "links": _compress_links(*self._links(), len(self._a.counts)),
        }

    def _listed(self) -> list[bytes]:
        a, b = self._a, self._b
        codes = np.empty(len(a.ids) + len(b.ids), np.uint32)
        codes[np.arange(len(a.ids)) + self._first_partners] = (
            3 * a.ids + 1 - self._closes_a
        )
        codes[np.arange(len(b.ids)) + np.repeat(self._a_bounds[1:], self._b_sizes)] = (
            3 * b.ids + 1 + self._closes_b
        )
        data, offsets = buffers(
            _build_id_strings(int(codes.max(initial=0) // 3).bit_length()).take(codes)
        )
        bounds = offsets[np.append(0, np.cumsum(a.counts + b.counts))]
        return [
            data[start:end][:-1].tobytes() for start, end in zip(bounds, bounds[1:])
        ]

    def _links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct link keys in ascending order, and their counts.

        On periodic text the token boundaries may never realign, producing a very large group. Its links are counted
        from its distinct ids, because enumerating them would be quadratic in the group's length.
        """
        a_keys = (
            np.repeat(np.arange(len(self._a.counts)) << _TOKEN_ID_BITS, self._a.counts)
            | self._a.ids
        ) << _TOKEN_ID_BITS
        is_large = self._a_sizes * self._b_sizes > _MAX_LISTED_LINKS_PER_GROUP
        fanout = np.repeat(self._b_sizes * ~is_large, self._a_sizes)
        link_keys = (
            np.repeat(a_keys, fanout)
            | self._b.ids[spans_to_indexes(self._first_partners, fanout)]
        )
        partial_counts = [np.unique(link_keys, return_counts=True)]
        for group in np.flatnonzero(is_large):
            unique_a, a_counts = np.unique(
                a_keys[slice(*self._a_bounds[group : group + 2])], return_counts=True
            )
            unique_b, b_counts = np.unique(
                self._b.ids[slice(*self._b_bounds[group : group + 2])],
                return_counts=True,
            )
            partial_counts.append(
                (
                    (unique_a[:, None] | unique_b).ravel(),
                    np.outer(a_counts, b_counts).ravel(),
                )
            )
        if len(partial_counts) == 1:
            return partial_counts[0]
        keys, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


@cache
def _build_id_strings(bits: int) -> pa.Array:
    """Format each id with each delimiter: ``|`` for a group's last A token, ``;`` for its last B token, else ``,``."""
    return pa.array(
        [
            f"{token_id}{delimiter}".encode()
            for token_id in range(1 << bits)
            for delimiter in "|,;"
        ],
        pa.large_binary(),
    )


def _compress_links(keys: np.ndarray, counts: np.ndarray, n_texts: int) -> list[bytes]:
    """Compress each text's pairs and counts. Bytes are grouped by significance, which compresses far better."""
    records = (
        np.stack((keys & (1 << 2 * _TOKEN_ID_BITS) - 1, counts), axis=1)
        .astype("<i8", copy=False)
        .view(np.uint8)
    )
    bounds = np.searchsorted(keys, np.arange(n_texts + 1) << 2 * _TOKEN_ID_BITS)
    compressor = zstandard.ZstdCompressor(1)
    return [
        compressor.compress(records[start:end].T.copy())
        for start, end in zip(bounds, bounds[1:])
    ]


def _decompress_links(links: pa.Array) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    for compressed in links:
        yield np.frombuffer(
            decompressor.decompress(compressed.as_py()), np.uint8
        ).reshape(16, -1).T.copy().view("<i8").T

"""Split a corpus into balanced shards by sample-based range partitioning. Uses only built-in Spark expressions."""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import text, unique_column_name
from tillflow.sources.scratch import materialize

RECORD_OVERHEAD_BYTES = 16

SortKey = tuple[int, int, int]

_KEY_FIELDS = ("major", "minor", "serial")
_KEY_TYPE = "struct<major: long, minor: long, serial: long>"
_SAMPLES_PER_RANGE = 8
_RANGES_PER_TASK = 4
_MOST_RANGES = 1 << 16
_OVERFULL = 2
_MOST_SUBDIVISIONS = 4


def assign_shards(
    docs: DataFrame, num_shards: int, range_bytes: int = 128 << 20, seed: int = 0
) -> DataFrame:
    """Add each document's ``size``, ``shard`` (0 to ``num_shards - 1``) and ``slot`` (dense 0-based index in the shard).

    Existing columns with these names are overwritten. The size is the text's UTF-8 length plus 16, or 16 for null
    text. Documents are sorted by text hash and then by ID. This shuffles the corpus and keeps identical texts
    adjacent, while still allowing a large group of duplicates to span several shards.

    Splitters from a size-weighted sample of keys partition this order into ranges of about ``range_bytes``, far
    more ranges than shards. The ranges are measured, and oversized ones are resampled and subdivided. Ranges that
    cross a shard boundary are split at the exact record, so a shard deviates from the mean size by at most the
    largest document, and the result is independent of both the sample and the input partitioning. Some shards are
    empty if there are too few documents. Tasks only sort individual ranges. Rows with the same ID and text get
    adjacent positions in arbitrary order; if they exceed one range, they are also spread across ranges.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = (F.octet_length(text()) + RECORD_OVERHEAD_BYTES).cast("long")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    sort_key = F.struct(
        F.xxhash64(text()).alias("major"),
        doc_id.alias("minor"),
        F.lit(0).cast("long").alias("serial"),
    )
    key_col, range_col, rank_col = (
        unique_column_name(docs, name)
        for name in ("shard_key", "shard_range", "shard_rank")
    )
    keyed = docs.withColumn(key_col, sort_key)
    record_cols = (F.col(key_col).alias("key"), size.alias("size"))
    records = materialize(keyed.select(*record_cols), "shard-keys")
    target_bytes = _target_range_size(records, range_bytes)
    if hot_key_hashes := _find_hot_keys(records, target_bytes):
        keyed = _salt_hot_keys(keyed, key_col, hot_key_hashes)
        records = materialize(keyed.select(*record_cols), "shard-keys")

    splitters, row_counts, sizes = _compute_range_partitions(
        records, target_bytes, seed
    )
    row_offsets = [0, *accumulate(row_counts)]
    byte_offsets = [0, *accumulate(sizes)]
    start_ranks = _compute_shard_start_ranks(
        records, splitters, row_offsets, byte_offsets, num_shards
    )

    with_ranges = _with_bucket_index(
        keyed, range_col, F.col(key_col), splitters, _KEY_TYPE
    )
    row_number = F.row_number().over(Window.partitionBy(range_col).orderBy(key_col))
    ranked = with_ranges.withColumn(
        rank_col, _array_literal(row_offsets)[F.col(range_col)] + row_number - 1
    )
    sharded = _with_bucket_index(
        ranked, "shard", F.col(rank_col), start_ranks[1:], "long"
    )
    slot = F.col(rank_col) - _array_literal(start_ranks)[F.col("shard")]
    return sharded.withColumns({"size": size, "slot": slot}).drop(
        key_col, range_col, rank_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Rows are not shuffled again, so a shard can have several files. Each file is sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _target_range_size(records: DataFrame, range_bytes: int) -> float:
    """Return ``range_bytes``, clamped so that each task gets several ranges and the total range count is bounded."""
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        total_bytes
        / min(
            max(total_bytes / range_bytes, _RANGES_PER_TASK * num_partitions),
            _MOST_RANGES,
        ),
        1,
    )


def _find_hot_keys(records: DataFrame, target: float) -> list[int]:
    """Return the hashes of keys with many rows totalling over ``target`` bytes. There are fewer of these than ranges."""
    by_key = records.groupBy(F.xxhash64("key").alias("hash"))
    key_stats = by_key.agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    hot_keys = key_stats.filter(
        (F.col("size") > target) & (F.col("rows") > _SAMPLES_PER_RANGE)
    )
    return [row.hash for row in hot_keys.collect()]


def _salt_hot_keys(keyed: DataFrame, key: str, hot_key_hashes: list[int]) -> DataFrame:
    """Salt hot keys with a unique serial. The salted rows are materialized so task retries see the same serials."""
    is_hot = F.xxhash64(key).isin(hot_key_hashes)
    salted = keyed.filter(is_hot).withColumn(
        key, F.col(key).withField("serial", F.monotonically_increasing_id())
    )
    return keyed.filter(~is_hot).union(materialize(salted, "repeated-rows"))


def _compute_range_partitions(
    records: DataFrame, target: float, seed: int
) -> tuple[list[SortKey], list[int], list[int]]:
    """Return splitters about ``target`` bytes apart, and the exact row count and byte size of each resulting range."""
    splitters, oversized = [], [0]
    for attempt in range(_MOST_SUBDIVISIONS):
        to_split = _assign_ranges(records, splitters).filter(
            _is_index_in(F.col("range"), oversized, len(splitters) + 1)
        )
        splitters = sorted(
            {
                *splitters,
                *_sampled_splitters(to_split, splitters, target, seed + attempt),
            }
        )
        row_counts = [0] * (len(splitters) + 1)
        sizes = [0] * (len(splitters) + 1)
        oversized = []
        range_stats = (
            _assign_ranges(records, splitters)
            .groupBy("range")
            .agg(F.count("*"), F.sum("size"))
        )
        for range_id, count, size in range_stats.collect():
            row_counts[range_id], sizes[range_id] = count, size
            if size > _OVERFULL * target and count > _SAMPLES_PER_RANGE:
                oversized.append(range_id)
        if not oversized:
            break
    return splitters, row_counts, sizes


def _sampled_splitters(
    records: DataFrame, splitters: list[SortKey], target: float, seed: int
) -> list[SortKey]:
    """Return keys that split the given ranges into about ``target`` bytes each, as size-weighted sample quantiles."""
    bytes_per_sample = target / _SAMPLES_PER_RANGE
    sampled = records.filter(F.rand(seed) * bytes_per_sample < F.col("size"))
    key_weights = sampled.groupBy("key").agg(
        F.sum(F.greatest(F.col("size").cast("double"), F.lit(bytes_per_sample)))
    )
    samples_by_range = defaultdict(list)
    for key, weight in sorted(key_weights.collect()):
        samples_by_range[bisect_right(splitters, key)].append((tuple(key), weight))
    new_splitters = []
    for samples in samples_by_range.values():
        total_weight = sum(weight for _, weight in samples)
        part_size = total_weight / math.ceil(total_weight / target)
        cumulative_weight = 0.0
        current_part = 0
        for key, weight in samples:
            if cumulative_weight // part_size > current_part:
                new_splitters.append(key)
                current_part = cumulative_weight // part_size
            cumulative_weight += weight
    return new_splitters


def _compute_shard_start_ranks(
    records,
    splitters: list[SortKey],
    row_offsets: list[int],
    byte_offsets: list[int],
    num_shards: int,
):
    """Return the number of records preceding each shard. A record belongs to the shard containing its middle byte."""
    shard_ends = [
        byte_offsets[-1] * shard // num_shards for shard in range(1, num_shards)
    ]
    boundary_ranges = [
        min(bisect_right(byte_offsets, end) - 1, len(splitters)) for end in shard_ends
    ]
    boundary_records = _assign_ranges(records, splitters).filter(
        _is_index_in(F.col("range"), boundary_ranges, len(splitters) + 1)
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint = (
        _array_literal(byte_offsets)[F.col("range")]
        + F.sum("size").over(running_window)
        - F.ceil(F.col("size") / 2)
    )
    sharded = _with_bucket_index(
        boundary_records.withColumn("middle", midpoint),
        "shard",
        F.col("middle"),
        shard_ends,
        "long",
    )
    counts_by_range = defaultdict(list)
    for range_id, shard, count in sharded.groupBy("range", "shard").count().collect():
        counts_by_range[range_id].append((shard, count))
    return [0] + [
        row_offsets[range_id]
        + sum(
            count
            for other_shard, count in counts_by_range[range_id]
            if other_shard < shard
        )
        for shard, range_id in enumerate(boundary_ranges, 1)
    ]


def _assign_ranges(records: DataFrame, splitters: list[SortKey]) -> DataFrame:
    return _with_bucket_index(records, "range", F.col("key"), splitters, _KEY_TYPE)


def _with_bucket_index(
    rows: DataFrame, name: str, value: Column, bounds: list, kind: str
) -> DataFrame:
    """Add column ``name`` with the number of ascending ``bounds`` that are <= ``value``, found by binary search."""
    bounds_array = _array_literal(
        (
            [dict(zip(_KEY_FIELDS, key)) for key in bounds]
            if kind == _KEY_TYPE
            else bounds
        ),
        kind,
    )
    steps = _array_literal(
        [1 << power for power in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(position: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, position + step - 1) <= value, position + step
        ).otherwise(position)

    return rows.withColumn(name, F.aggregate(steps, F.lit(0), advance))


def _is_index_in(number: Column, indexes: list[int], count: int) -> Column:
    index_set = set(indexes)
    return _array_literal([index in index_set for index in range(count)], "boolean")[
        number
    ]


def _array_literal(values: list, kind: str = "long") -> Column:
    """Build an array literal from a JSON string, so it is added to the plan in one call regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    to_multiset,
    prose,
    read_sample_rows,
)
from tests.support import get_sample_dataset_path
from tillflow.llm import queries, sharding
from tillflow.llm.sharding import assign_shards, write_shards
from tillflow.sources.settings import defaults


def reference_shards(docs_df, num_shards: int) -> Counter:
    rows = docs_df.select(
        F.xxhash64(F.coalesce("text", F.lit(""))), "doc_id", "text"
    ).collect()
    sorted_rows = sorted(
        (key, n is not None, n or 0, len((text or "").encode()) + 16)
        for key, n, text in rows
    )
    boundaries = [
        sum(row[-1] for row in sorted_rows) * shard // num_shards
        for shard in range(1, num_shards)
    ]
    expected, next_slot, offset = Counter(), Counter(), 0
    for _, has_id, doc_id, size in sorted_rows:
        shard = sum(boundary <= offset + size // 2 for boundary in boundaries)
        expected[doc_id if has_id else None, size, shard, next_slot[shard]] += 1
        next_slot[shard] += 1
        offset += size
    return expected


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_shards_match_reference_on_edge_cases(spark, shards):
    docs_df = corpus(spark, EDGE_CASE_ROWS + [(77, "again")] * 30)
    result_df = assign_shards(docs_df, shards)
    assert to_multiset(
        result_df, "doc_id", "size", "shard", "slot"
    ) == reference_shards(docs_df, shards)
    assert (
        result_df.columns == docs_df.columns and result_df.first().shard_key == "extra"
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_splits_duplicate_texts_across_shards_regardless_of_sampling_seed(spark, seed):
    docs_df = corpus(
        spark,
        [
            (n, prose(n if n % 3 else 0, 10 + n % 40 * bool(n % 3)))
            for n in range(3_000)
        ],
        2 + seed,
    )
    assert to_multiset(
        assign_shards(docs_df, 12, seed=seed), "doc_id", "size", "shard", "slot"
    ) == reference_shards(docs_df, 12)


@pytest.mark.parametrize("repeated", [(7, prose(0, 30)), (None, None)])
def test_splits_heavily_duplicated_row_across_tasks(spark, repeated):
    docs_df = corpus(
        spark, [(n, prose(n, 3)) if n % 3 else repeated for n in range(100, 3_100)]
    )
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = assign_shards(docs_df, 12)
        assignments = result_df.select(
            "doc_id", "size", "shard", "slot", F.spark_partition_id().alias("task")
        ).collect()
    assert (
        Counter(row[:4] for row in assignments) == reference_shards(docs_df, 12)
        and result_df.columns == docs_df.columns
    )
    assert len({row.task for row in assignments if row.doc_id == repeated[0]}) > 1


def test_splits_oversized_range_partitions_after_poor_sample(spark, monkeypatch):
    original_sampled_splitters = sharding._sampled_splitters

    def undersample_first_round(records_df, splitters, *args):
        return original_sampled_splitters(records_df, splitters, *args)[
            :: 1 if splitters else 10
        ]

    monkeypatch.setattr(sharding, "_sampled_splitters", undersample_first_round)
    key = F.struct(
        (F.col("id") % 3).alias("major"),
        F.col("id").alias("minor"),
        F.lit(0).cast("long").alias("serial"),
    )
    records_df = spark.range(20_000).select(
        key.alias("key"), F.lit(100).cast("long").alias("size")
    )
    _, row_counts, sizes = sharding._compute_range_partitions(records_df, 50_000, 0)
    assert sum(row_counts) == 20_000 and max(sizes) <= 2 * 50_000


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(
        corpus(spark, [(n, prose(n, 20)) for n in range(100)]), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = "doc_id", "text", "shard", "slot"
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == to_multiset(sharded_df, *columns)


def test_sample_corpus_shards_are_complete_and_balanced(spark):
    texts = dict(read_sample_rows(dataset="sf0.01"))
    rows_by_shard = defaultdict(list)
    for row in queries.shard_slots(spark, get_sample_dataset_path("sf0.01")).collect():
        content = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        assert (row.law, row.grown_shard) == ("bytes", None)
        rows_by_shard[row.shard].append(row)
    sizes = [row.size for rows in rows_by_shard.values() for row in rows]
    assert not texts and sorted(rows_by_shard) == list(range(40))
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert abs(sum(row.size for row in rows) - sum(sizes) / 40) <= max(sizes)

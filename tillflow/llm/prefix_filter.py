"""Prune large clusters of similar texts to near-duplicate candidates by prefix filtering, with no false negatives.

Pages built from one template are similar without being near duplicates, so comparing all pairs would take quadratic
time. Instead, each text's shingles are sorted by ascending frequency within its cluster. The overlap of two texts is
bounded by the number of shingles left in either from their first common shingle on (Xiao, Wang, Lin and Yu, 2008).
This gives each shingle of a text a size bound, ``reach``: the size of the largest text that could match if this were
their first common shingle. Template shingles sort last, so a template that is too short to meet the similarity
threshold on its own produces no candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import prepare_for_skew_join, force_sort_merge_join, stage
from tillflow.llm.minhash import hash_shingles
from tillflow.llm.workers import iter_chunks, map_batches

_CHUNK_BYTES = 4 << 20
_MAX_RARE_SHINGLE_FREQUENCY = 32


def find_candidate_groups(
    members: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``group`` and ``id`` rows such that any two near duplicates with different roots share a group.

    ``members`` has the cluster as ``group``, an ``id``, and the ``root`` of the member's known connected component;
    ``texts`` has ``id`` and ``payload``. Members that share a rare shingle form one group, regardless of how many
    rare shingles they share. Members that share more frequent shingles form a single group per cluster, so large
    candidate sets are not compared repeatedly.
    """
    member_texts = members.join(force_sort_merge_join(texts), "id").withColumn(
        "text", F.xxhash64("group", "id", "payload")
    )
    shingle_sets = stage(_build_shingle_sets(member_texts, width), "shingle-sets")
    set_sizes = shingle_sets.select("text", "group", "id", "root", "size")
    prefixes = stage(
        _select_prefix_shingles(shingle_sets, set_sizes, percent), "prefixes"
    )

    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    )
    eligible_df = prefixes.join(
        prepare_for_skew_join(size_bounds.filter("smallest <= farthest"), "shingle"),
        "shingle",
    )
    eligible_df = stage(
        eligible_df.filter("smallest <= reach AND size <= farthest"), "reachable"
    )
    shingle_groups = eligible_df.groupBy("shingle").agg(
        F.when(F.count("*") <= _MAX_RARE_SHINGLE_FREQUENCY, F.bit_xor("text")).alias(
            "few"
        ),
        (F.min("root") < F.max("root")).alias("is_open"),
    )
    candidates = eligible_df.join(
        prepare_for_skew_join(shingle_groups.filter("is_open"), "shingle"), "shingle"
    )
    return candidates.select(F.coalesce("few", "group").alias("group"), "id").distinct()


def _build_shingle_sets(member_texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start, payloads in iter_chunks(batch["payload"], _CHUNK_BYTES):
                shingle_sets = [
                    hash_shingles(payload, width) for payload in payloads.to_pylist()
                ]
                offsets = np.cumsum([0, *map(len, shingle_sets)], dtype=np.int32)
                shingles = pa.ListArray.from_arrays(
                    offsets, np.concatenate(shingle_sets).view(np.int64)
                )
                key_cols = {
                    name: batch[name].slice(start, len(shingle_sets))
                    for name in ("text", "group", "id", "root")
                }
                yield key_cols | {
                    "size": np.diff(offsets).astype(np.int64),
                    "shingles": shingles,
                }

    schema = (
        "text long, group long, id long, root long, size long, shingles array<long>"
    )
    return map_batches(member_texts, compute_shingles, schema)


def _select_prefix_shingles(
    shingle_sets: DataFrame, set_sizes: DataFrame, percent: int
) -> DataFrame:
    """Return each text's prefix shingles that also occur elsewhere in its cluster, with their ``reach`` bound."""
    exploded_df = shingle_sets.select(
        "text", "group", F.explode("shingles").alias("shingle")
    )
    occurrences = exploded_df.select(
        "text", F.xxhash64("group", "shingle").alias("shingle")
    )
    shared_shingles = stage(
        occurrences.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    frequency_window = Window.partitionBy("text").orderBy(F.desc("count"), "shingle")
    suffix_length, size = F.col("rest"), F.col("size")
    frequency_df = force_sort_merge_join(occurrences).join(shared_shingles, "shingle")
    ranked_df = frequency_df.withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    max_match_size = (
        F.call_function("div", (100 + percent) * suffix_length, F.lit(percent)) - size
    )
    prefixes = ranked_df.join(set_sizes, "text").filter(
        100 * suffix_length >= percent * size
    )
    return prefixes.select("shingle", *set_sizes.columns, max_match_size.alias("reach"))

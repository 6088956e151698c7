"""Exact substring deduplication: remove passages that occur more than once, using sharded suffix arrays.

1. Split texts into ``segments``. Equal windows have equal anchors, so only segments that share an anchor matter.
2. Group identical segments into a *variant*. At most two occurrences per variant are processed and the rest reuse
   their result, so heavily duplicated content cannot skew a single task.
3. Assign all variants of an anchor to one shard, keyed by the first text containing the anchor. Adjacent segments
   thus usually share a shard and are fetched as one contiguous span (a *stretch*) without repeating their overlaps.
4. Sort the suffixes of each shard by external induced sorting. The longest common prefixes (LCP) of adjacent
   suffixes identify the duplicate windows; only duplicates confirmed this way are removed.
5. Handle hot anchors (those with too many variants, such as at the edge of a boilerplate passage) recursively
   instead of in one task: repeat these steps on their variants with longer anchors, which splits them up.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import (
    join_lookup,
    document_key,
    prepare_for_skew_join,
    materialize_final_stage,
    bind_once,
    stage,
    text_bytes,
)
from tillflow.llm.external import ArrayBuilder, SpillWorkspace, external_bucket_sort
from tillflow.llm.induced_sort import MAX_DEPTH, PADDING, iter_sorted_suffixes
from tillflow.llm.segments import SEGMENT_SCHEMA, split_into_segments
from tillflow.llm.workers import (
    buffers,
    map_batches,
    merge_spans,
    run_bounds,
    with_arrow_columns,
)
from tillflow.operators.skew import broadcast_if_small, fits_broadcast

REMOVAL = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept_bytes binary"

# This byte never occurs in UTF-8, so a window inside a span cannot match one that crosses a separator.
_SEPARATOR = 0xFF
_VARIANT = ["anchor", "digest"]
# Shards are keyed by source text blocks of this size; an anchor with more than _FEW_VARIANTS gets its own shard.
_SOURCE_BYTES_PER_SHARD = 1 << 15
_FEW_VARIANTS = 32
# Approximate bytes used by the largest queue per input byte sorted.
_QUEUE_BYTES = 16
_ANCHOR_GROWTH = 8


@dataclass(frozen=True)
class _SearchConfig:
    length: int
    most_variants: int
    memory_bytes: int


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 400,
    most_variants: int = 4_096,
    memory_bytes: int = 32 << 20,
) -> DataFrame:
    """Add columns holding each text with every duplicated window of ``length`` bytes removed.

    Texts are UTF-8. All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross documents and are all detected on the original input. A duplicate row counts as another
    occurrence. Adds or overwrites ``n_bytes``, ``n_removed``, ``removed`` (maximal byte spans) and ``kept_bytes``,
    which may contain partial characters. Null, empty and short texts are unchanged; long texts are searched in full.

    The remaining parameters do not affect the result. A task processes at most ``most_variants`` variants of one
    anchor, and each of its arrays and queues spills to disk once it exceeds ``memory_bytes``.
    """
    if not 0 < length <= MAX_DEPTH:
        raise ValueError(f"The length must lie between 1 and {MAX_DEPTH}.")
    key_cols = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias(
        "id"
    ), document_key().alias("key")
    texts = docs.select(*key_cols, text_bytes().alias("content"))

    def compute_duplicate_spans() -> DataFrame:
        duplicates = _find_duplicate_windows(
            texts,
            max(1, length // 3),
            _SearchConfig(length, most_variants, memory_bytes),
        )
        merged_runs = _merge_adjacent_runs(
            duplicates.repartition("id", "key"), ["id", "key"]
        )
        bounds = F.flatten(F.collect_list(F.array("first", F.col("last") + length)))
        return merged_runs.groupBy("id", "key").agg(bounds.alias("removed"))

    spans = broadcast_if_small(
        materialize_final_stage(docs.sparkSession, compute_duplicate_spans, "repeats")
    )
    with_spans = join_lookup(
        docs,
        F.struct(*key_cols),
        spans.select(F.struct("id", "key").alias("key"), "removed"),
    )
    return with_arrow_columns(
        with_spans, _cut_out, REMOVAL, text_bytes(), F.col("removed")
    )


def _find_duplicate_windows(
    texts: DataFrame, anchor_bytes: int, search: _SearchConfig
) -> DataFrame:
    """Return runs of duplicate windows: the text's ``id`` and ``key``, and the ``first`` and ``last`` start offsets."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from split_into_segments(batch, search.length, anchor_bytes)

    segments = stage(map_batches(texts, segment_batches, SEGMENT_SCHEMA), "segments")
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("occurrences")
    )
    candidates = segments.join(
        prepare_for_skew_join(anchor_counts.filter("occurrences > 1"), "anchor"),
        "anchor",
        "left_semi",
    )
    candidates = stage(
        candidates.groupBy(*candidates.drop("recurs").columns).agg(
            F.count("*").alias("rows")
        ),
        "shared-segments",
    )
    variants = stage(_group_variants(candidates), "variants")
    if fits_broadcast(
        required_keys := variants.select(
            F.explode("occurrences.key").alias("key")
        ).distinct()
    ):
        texts = texts.join(F.broadcast(required_keys), "key", "left_semi")
    spans = stage(
        _extract_shard_spans(
            texts, _assign_anchor_shards(variants, anchor_bytes, search), search.length
        ),
        "stretches",
    )

    duplicates = _sort_shards(spans.filter("shard IS NOT NULL"), search)
    hot_spans = spans.filter("shard IS NULL")
    if not hot_spans.isEmpty():
        next_anchor_bytes = (
            search.length - (search.length - anchor_bytes) // _ANCHOR_GROWTH
        )
        duplicates = duplicates.union(
            _find_duplicate_windows(
                _extract_variant_texts(hot_spans, search.length),
                next_anchor_bytes,
                search,
            )
        )
    joined = duplicates.join(candidates, _VARIANT)
    return joined.select(
        "id",
        "key",
        *((F.col("start") + F.col(name)).alias(name) for name in ("first", "last")),
    )


def _group_variants(segments: DataFrame) -> DataFrame:
    """Return one row per variant with up to two ``occurrences``: the first and, if it is duplicated, one more."""
    location = F.struct(
        "id",
        "key",
        F.col("start").alias("first"),
        (F.col("start") + F.col("windows") - 1).alias("last"),
    )
    occurrences = F.slice(
        F.array(F.min(location), F.max(location)),
        1,
        F.least(F.sum("rows"), F.lit(2)).cast("int"),
    )
    return segments.groupBy(*_VARIANT).agg(occurrences.alias("occurrences"))


def _assign_anchor_shards(
    variants: DataFrame, anchor_bytes: int, search: _SearchConfig
) -> DataFrame:
    """Explode occurrences and add their anchor's ``shard`` (null for hot anchors). ``witness`` flags the second one."""
    variant_count = F.count("*")
    source = F.min(F.col("occurrences")[0])
    source_shard = F.xxhash64(
        source["id"], source["key"], F.floor(source["first"] / _SOURCE_BYTES_PER_SHARD)
    )
    is_assignable = (variant_count <= search.most_variants) | F.lit(
        anchor_bytes == search.length
    )
    shard = F.when(
        is_assignable,
        F.when(variant_count <= _FEW_VARIANTS, source_shard).otherwise(F.col("anchor")),
    ).alias("shard")
    sharded = variants.join(
        prepare_for_skew_join(variants.groupBy("anchor").agg(shard), "anchor"), "anchor"
    )
    exploded = sharded.select(
        "shard", *_VARIANT, F.posexplode("occurrences").alias("witness", "place")
    )
    return exploded.select("shard", *_VARIANT, "witness", "place.*")


def _extract_shard_spans(
    texts: DataFrame, occurrences: DataFrame, length: int
) -> DataFrame:
    """Return the ``content`` and ``variants`` of each run of adjacent segments assigned to the same ``shard``."""
    variants = F.sort_array(F.collect_list(F.struct("first", "last", *_VARIANT))).alias(
        "variants"
    )
    runs = _merge_adjacent_runs(
        occurrences.repartition("id", "key"),
        ["id", "key", "shard", "witness"],
        variants,
    )
    runs_by_doc = runs.groupBy("id", "key").agg(
        F.collect_list(F.struct(*runs.columns[2:])).alias("wanted")
    )

    def add_content(content: Column, run: Column) -> Column:
        return run.withField(
            "content",
            F.substring(content, run["first"] + 1, run["last"] - run["first"] + length),
        )

    spans = bind_once(
        F.col("content"),
        lambda content: F.transform("wanted", lambda run: add_content(content, run)),
    )
    return texts.join(runs_by_doc, ["id", "key"]).select(F.inline(spans)).distinct()


def _merge_adjacent_runs(
    runs: DataFrame, by: list[str], *aggregates: Column
) -> DataFrame:
    """Merge adjacent ``first``-to-``last`` window runs within each ``by`` group. Input runs must be disjoint."""
    window_spec = Window.partitionBy(*by).orderBy("first")
    is_run_start = ~(F.lag("last").over(window_spec) + 1).eqNullSafe(F.col("first"))
    numbered = runs.withColumn("opens", is_run_start).withColumn(
        "run", F.count_if("opens").over(window_spec)
    )
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    return numbered.groupBy(*by, "run").agg(*bounds, *aggregates).drop("run")


def _extract_variant_texts(stretches: DataFrame, length: int) -> DataFrame:
    """Return each selected occurrence as a separate text, keyed by its variant's anchor and digest."""
    variant = F.col("variant")
    content = F.substring(
        "content",
        variant["first"] - F.col("first") + 1,
        variant["last"] - variant["first"] + length,
    )
    exploded = stretches.withColumn("variant", F.explode("variants"))
    return exploded.select(
        variant["anchor"].alias("id"),
        variant["digest"].alias("key"),
        content.alias("content"),
    )


def _sort_shards(stretches: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the runs of duplicate windows per variant. Small shards are sorted together, up to the memory budget."""

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, parts in groupby(
            _bundle_shards(batches, search.memory_bytes // _QUEUE_BYTES),
            lambda part: part[0],
        ):
            with SpillWorkspace(search.memory_bytes) as workspace:
                text, variants = _concatenate_spans(
                    (batch for _, batch in parts), workspace
                )
                yield from _runs(
                    find_duplicate_positions(text, search.length, workspace),
                    variants,
                    workspace,
                )

    shards = stretches.repartition("shard").sortWithinPartitions("shard")
    return map_batches(
        shards, sort_suffixes, "anchor long, digest long, first int, last int"
    )


def _bundle_shards(
    batches: Iterator[pa.RecordBatch], bundle_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(bundle, rows)`` for shard-sorted batches, bucketing each shard's start offset by ``bundle_bytes``."""
    total_bytes, last_shard, last_bundle = 0, None, 0
    for batch in filter(len, batches):
        shards, (_, offsets) = batch["shard"].to_numpy(), buffers(batch["content"])
        bundles = (total_bytes + offsets[np.searchsorted(shards, shards)]) // max(
            bundle_bytes, 1
        )
        bundles[shards == last_shard] = last_bundle
        bounds = run_bounds(bundles)
        yield from (
            (bundles[start], batch[start:end]) for start, end in zip(bounds, bounds[1:])
        )
        total_bytes = total_bytes + offsets[-1]
        last_shard = shards[-1]
        last_bundle = bundles[-1]


def _concatenate_spans(
    batches: Iterable[pa.RecordBatch], workspace: SpillWorkspace
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the spans as one padded text, plus the ``first`` and ``last`` window of one occurrence per variant."""
    text = ArrayBuilder(workspace, np.uint8)
    columns = {
        name: ArrayBuilder(workspace, np.int64) for name in ("first", "last", *_VARIANT)
    }
    for batch in batches:
        data, offsets = buffers(batch["content"])
        shifts = (
            text.count
            + offsets[:-1]
            + np.arange(len(batch))
            - batch["first"].to_numpy()
        )
        text.append(np.insert(data, offsets[1:], _SEPARATOR))
        primary_rows = np.flatnonzero(batch["witness"].to_numpy() == 0)
        variant_lists = batch["variants"].take(primary_rows)
        variants = variant_lists.flatten()
        shifts = shifts[primary_rows][variant_lists.value_parent_indices()]
        for name, builder in columns.items():
            builder.append(
                variants.field(name).to_numpy() + (0 if name in _VARIANT else shifts)
            )
    text.append(np.zeros(PADDING))
    return text.finish(), {name: builder.finish() for name, builder in columns.items()}


def find_duplicate_positions(
    text: np.ndarray, length: int, workspace: SpillWorkspace
) -> np.ndarray:
    """Return a mask of the positions in a padded text whose next ``length`` bytes also occur elsewhere."""
    is_duplicate = workspace.zeros(len(text) - PADDING, bool)

    def iter_adjacent_matches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        previous = 0
        for positions, lcp in iter_sorted_suffixes(text, length, workspace):
            is_match = np.append(lcp == length, False)
            matches = np.append(previous, positions)[is_match | np.roll(is_match, 1)]
            previous = positions[-1]
            yield workspace.regions(is_duplicate, matches), matches[:, None]

    for positions in external_bucket_sort(workspace, iter_adjacent_matches()):
        is_duplicate[positions] = True
    return is_duplicate


def _runs(
    is_duplicate: np.ndarray, variants: dict[str, np.ndarray], workspace: SpillWorkspace
) -> Iterator[dict]:
    """Yield the runs of duplicate windows in each variant, with offsets relative to the variant's start."""
    for block in workspace.blocks(len(is_duplicate)):
        positions = block.start + np.flatnonzero(is_duplicate[block])
        variant_idx = np.searchsorted(variants["first"], positions, "right") - 1
        in_variant = (variant_idx >= 0) & (positions <= variants["last"][variant_idx])
        positions, variant_idx = positions[in_variant], variant_idx[in_variant]
        if len(positions):
            gaps = np.flatnonzero((np.diff(positions) > 1) | (np.diff(variant_idx) > 0))
            bounds, variant_idx = {
                "first": np.append(0, gaps + 1),
                "last": np.append(gaps, -1),
            }, variant_idx[np.append(gaps, -1)]
            runs = {
                name: (positions[idx] - variants["first"][variant_idx]).astype(np.int32)
                for name, idx in bounds.items()
            }
            yield {name: variants[name][variant_idx] for name in _VARIANT} | runs


def _cut_out(texts: pa.Array, covered: pa.Array) -> dict:
    columns = {"n_bytes": [], "n_removed": [], "removed": [], "kept_bytes": []}
    for content, bounds in zip(texts.to_pylist(), covered):
        kept_bytes, spans = content, []
        if bounds.is_valid:
            starts, ends = (
                offsets.tolist()
                for offsets in merge_spans(*bounds.values.to_numpy().reshape(-1, 2).T)
            )
            kept_bytes = b"".join(
                content[start:end]
                for start, end in zip([0, *ends], [*starts, len(content)])
            )
            spans = list(zip(starts, ends))
        for values, value in zip(
            columns.values(),
            (len(content), len(content) - len(kept_bytes), spans, kept_bytes),
        ):
            values.append(value)
    return columns

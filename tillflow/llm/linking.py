"""Link similar members within groups of any size and find connected components, without materializing all pairs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import prepare_for_skew_join, force_sort_merge_join, stage
from tillflow.llm.workers import map_batches, run_bounds, runs

# Builds a predicate from member payloads. Given a member index and candidate indexes, it returns a mask of matches.
Linker = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]

_NUM_PIVOTS = 16


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    linker: Linker,
    block_weight: int,
    link_scattered: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links (``id``, ``root``) with the same connectivity as an all-pairs comparison within each group.

    ``members`` has ``group``, ``id`` and ``weight``; ``payloads`` has ``id`` and a binary ``payload``. Each task
    processes members totalling about ``block_weight`` at a time and emits one link per member rather than per pair.

    Heavier groups are hash-partitioned into blocks, with a few pivots replicated to every block. This connects most
    of a group of near duplicates in linear time. Members outside the group's largest component (its core) are then
    compared with every other member, block by block, so no link is missed. This pass is also linear as long as the
    non-core members fit in one block. Groups where they do not are *scattered*: if provided, ``link_scattered``
    receives their ``group``, ``id`` and ``root`` columns and returns their links.
    """
    sizes = (
        members.groupBy("group")
        .agg(F.count("*").alias("size"), F.sum("weight").alias("total"))
        .filter("size > 1")
    )
    n_blocks = F.least(F.col("size"), F.ceil(F.col("total") / block_weight))
    groups = prepare_for_skew_join(
        sizes.select("group", "size", n_blocks.alias("blocks")), "group"
    )
    joined = force_sort_merge_join(members.select("group", "id")).join(groups, "group")
    is_pivot = (F.col("blocks") > 1) & (
        F.pmod(F.xxhash64("id", "group"), F.ceil(F.col("size") / _NUM_PIVOTS)) == 0
    )
    block_ids = F.when(is_pivot, _long_range(F.col("blocks"))).otherwise(
        F.array(_block(F.col("blocks")))
    )
    tiled = joined.select(
        "group", "id", "blocks", is_pivot.alias("leads"), block_ids.alias("tiles")
    )
    first_pass = stage(_link_tiles(tiled, payloads, linker), "block-links")

    links = first_pass.select("id", "root")
    multi_block = first_pass.filter("blocks > 1")
    if multi_block.isEmpty():
        return links.filter("id != root")
    flagged, unresolved_groups = _find_group_cores(multi_block)
    if (
        link_scattered
        and not (scattered := unresolved_groups.filter("loose_blocks > 1")).isEmpty()
    ):
        links = links.union(
            link_scattered(
                flagged.join(scattered, "group").select("group", "id", "root")
            )
        )
        unresolved_groups = unresolved_groups.filter("loose_blocks = 1")
    second_pass = _link_tiles(
        _build_remaining_tiles(flagged.join(unresolved_groups, "group")),
        payloads,
        linker,
    )
    return links.union(second_pass.select("id", "root")).filter("id != root")


def link_all(members: DataFrame) -> DataFrame:
    """Link every root in each ``group`` to the group's smallest root."""
    min_roots = prepare_for_skew_join(
        members.groupBy("group").agg(F.min("root").alias("first")), "group"
    )
    return members.join(min_roots, "group").select(
        F.col("root").alias("id"), F.col("first").alias("root")
    )


def _find_group_cores(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members with core membership flagged as ``leads``, and block counts for unresolved groups.

    A group is unresolved if it has members outside its core.
    """
    sizes = members.groupBy("group", "root").count()
    cores = prepare_for_skew_join(
        sizes.groupBy("group").agg(F.max(F.struct("count", "root")).root.alias("core")),
        "group",
    )
    agg_exprs = F.max(F.col("root") == F.col("core")).alias("leads"), F.min(
        "root"
    ).alias("root")
    flagged = stage(
        members.join(cores, "group").groupBy("group", "id", "blocks").agg(*agg_exprs),
        "members",
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.max("blocks") * F.count_if(condition) / F.count("*"))

    block_counts = flagged.groupBy("group").agg(
        count_blocks(~F.col("leads")).alias("loose_blocks"),
        count_blocks(F.col("leads")).alias("core_blocks"),
    )
    return flagged, stage(block_counts.filter("loose_blocks > 0"), "open-groups")


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles (block pairs) so that each non-core member is compared with every other member of its group."""
    n_non_core = F.col("loose_blocks")
    n_core = F.col("core_blocks")
    block = F.when(F.col("leads"), n_non_core + _block(n_core)).otherwise(
        _block(n_non_core)
    )
    paired_blocks = _long_range(
        F.when(F.col("leads"), n_non_core).otherwise(n_non_core + n_core)
    )
    tiles = F.transform(
        paired_blocks,
        lambda x: F.least(block, x) * (n_non_core + n_core) + F.greatest(block, x),
    )
    return members.select(
        "group",
        "id",
        F.lit(1).cast("long").alias("blocks"),
        "leads",
        tiles.alias("tiles"),
    )


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "id"), n_blocks)


def _long_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _link_tiles(tiled: DataFrame, payloads: DataFrame, linker: Linker) -> DataFrame:
    """Return each member's ``root`` in each of its ``tiles``: the first member of its component in that tile."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in runs(batches, "tile"):
            bounds, values = (
                run_bounds(batch["tile"].to_numpy()).tolist(),
                batch["payload"].to_pylist(),
            )
            roots = [
                start + _find_component_roots(values[start:end], linker)
                for start, end in zip(bounds, bounds[1:])
            ]
            root_ids = batch["id"].take(np.concatenate(roots))
            yield {
                "group": batch["group"],
                "id": batch["id"],
                "blocks": batch["blocks"],
                "root": root_ids,
            }

    exploded = (
        tiled.join(force_sort_merge_join(payloads), "id")
        .distinct()
        .withColumn("tile", F.explode("tiles"))
    )
    keyed = exploded.select(
        F.xxhash64("group", "tile").alias("tile"),
        "group",
        "id",
        "blocks",
        "leads",
        "payload",
    )
    ordered = keyed.repartition("tile").sortWithinPartitions(
        "tile", F.desc("leads"), "id"
    )
    return map_batches(
        ordered, link_partition, "group long, id long, blocks long, root long"
    )


def _find_component_roots(payloads: list[bytes], linker: Linker) -> np.ndarray:
    """Return each member's root index, using a graph traversal that compares only against unvisited members."""
    is_linked = linker(payloads)
    roots = np.arange(len(payloads))
    unvisited = roots.copy()
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = is_linked(frontier.pop(), unvisited)
            if is_neighbour.any():
                roots[unvisited[is_neighbour]] = root
                frontier += unvisited[is_neighbour].tolist()
                unvisited = unvisited[~is_neighbour]
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``id`` in the links (``id``, ``root``) to the smallest id connected to it, as ``component``.

    The smallest id of each component is omitted from the result.

    An id's parent is its smallest lower neighbour. In each iteration, an edge to a parent is redirected to the
    grandparent (pointer jumping), and any other edge is moved to the parents of its endpoints. The edge count never
    grows, and the graph converges to a star forest in a logarithmic number of iterations. Each iteration is staged
    to shared storage.
    """
    edges = stage(
        links.select(*_ends(F.col("id"), F.col("root")))
        .filter("high != low")
        .distinct(),
        "links",
    )
    while not _is_star_forest(edges):
        parents = prepare_for_skew_join(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "high"
        )
        low_parents = parents.select(
            F.col("high").alias("low"), F.col("parent").alias("low_parent")
        )
        joined = (
            edges.select("high", "low")
            .join(parents, "high")
            .join(low_parents, "low", "left")
        )
        is_parent_edge = F.col("low") == F.col("parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        dst = F.coalesce("low_parent", "low")
        edges = stage(
            joined.filter(src != dst).select(*_ends(src, dst)).distinct(), "links"
        )
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every id with a lower neighbour has exactly one edge."""
    by_vertex = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    ).groupBy("id")
    return (
        by_vertex.agg(((F.max("is_high") == 1) & (F.count("*") > 1)).alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _ends(src: Column, dst: Column) -> tuple[Column, Column]:
    return F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")

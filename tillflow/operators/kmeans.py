"""Deterministic K-Means: centres depend only on the data and seed, not on partitioning, row order or task retries.

MLlib samples initial centres per partition and sums floats in task completion order. Here, random values come from a
hash of the point's key and sums are exact, so points need no repartitioning and only aggregates are shuffled.

Initialization uses k-means|| (Bahmani, Moseley, Vattani, Kumar and Vassilvitskii, 2012): a few scans sample candidates
far from the previous ones, points are aggregated by nearest candidate, and the aggregates are clustered on the driver.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.draws import uniform

Point = tuple[float, ...]
Centres = tuple[Point, ...]

# Treat distances that differ only by floating-point rounding as equal.
TIE_TOLERANCE = 1 + 1e-14

_SAMPLING_ROUNDS = 3
_CANDIDATES_PER_ROUND = 24
_RESTARTS = 16
_LOCAL_KMEANS_ITERATIONS = 30
_EXACT_DECIMAL_TYPE = "decimal(38,15)"


class ClusterStats(NamedTuple):
    """Count and mean of the points assigned to one centre."""

    points: int
    mean: Point


def initialize_centres(
    points: DataFrame,
    features: Sequence[str],
    key_col: str,
    k_values: Sequence[int],
    seed: int,
) -> list[Centres]:
    """Return k initial centres for each k in ``k_values``, or fewer if there are not enough distinct points."""
    candidates = _sample_candidates(points, features, key_col, max(k_values), seed)
    if not candidates:
        return [()] * len(k_values)
    [cluster_stats] = _compute_cluster_stats(points, features, [candidates])
    return [
        _fit_weighted_kmeans(sorted(cluster_stats.values()), k, seed) for k in k_values
    ]


def run_lloyd_iterations(
    points: DataFrame,
    features: Sequence[str],
    initial_centres: Sequence[Centres],
    max_iterations: int,
    tolerance: float,
) -> list[Centres]:
    """Run Lloyd's algorithm on each model until no centre moves more than ``tolerance``, up to ``max_iterations``.

    All unconverged models share one scan per iteration. An empty cluster keeps its previous centre.
    """
    models, unconverged = list(initial_centres), [
        idx for idx, centres in enumerate(initial_centres) if centres
    ]
    for _ in range(max_iterations):
        if not unconverged:
            break
        previous = models.copy()
        for idx, stats in zip(
            unconverged,
            _compute_cluster_stats(
                points, features, [previous[idx] for idx in unconverged]
            ),
        ):
            models[idx] = tuple(
                stats[n].mean if n in stats else centre
                for n, centre in enumerate(previous[idx])
            )
        unconverged = [
            idx
            for idx in unconverged
            if max(map(math.dist, previous[idx], models[idx])) > tolerance
        ]
    return models


def _sample_candidates(
    points: DataFrame,
    features: Sequence[str],
    key_col: str,
    min_candidates: int,
    seed: int,
) -> Centres:
    """Sample at least ``min_candidates`` distinct points if available, favouring those far from earlier candidates.

    Each point gets an exponentially distributed sort key with its squared distance as the rate, and the smallest keys
    are selected. Unlike Bernoulli sampling, this needs no sum of the distances and bounds the sample size per round.
    """
    candidates, round_idx = (), 0
    while round_idx < _SAMPLING_ROUNDS or len(candidates) < min_candidates:
        rate = (
            F.array_min(_distances(features, _centres_literal(candidates)))
            if candidates
            else F.lit(1.0)
        )
        sort_key = F.try_divide(
            -F.log1p(-uniform(seed, f"candidates {round_idx}", F.col(key_col))), rate
        ).alias("_waiting")
        ranked = points.select(sort_key, *features).orderBy(
            F.asc_nulls_last("_waiting"), *features
        )
        sampled = {
            tuple(map(float, point))
            for key, *point in ranked.take(_CANDIDATES_PER_ROUND)
            if key is not None
        }
        if not sampled:
            break
        candidates = candidates + tuple(sorted(sampled))
        round_idx = round_idx + 1
    return candidates


def _compute_cluster_stats(
    points: DataFrame, features: Sequence[str], models: Sequence[Centres]
) -> list[dict[int, ClusterStats]]:
    """Return each model's non-empty cluster statistics, keyed by centre index. Ties go to the lowest index."""
    float_cols = {name for name, dtype in points.dtypes if dtype in ("float", "double")}
    exact_cols = {
        f"_exact_{name}": (
            F.col(name).cast(_EXACT_DECIMAL_TYPE) if name in float_cols else F.col(name)
        )
        for name in features
    }
    is_nearest = F.transform(
        "_distances", lambda distance: distance <= F.col("_smallest") * TIE_TOLERANCE
    )
    totals = (
        points.withColumns(exact_cols)
        .select(
            *features,
            *exact_cols,
            F.posexplode(F.array(*map(_centres_literal, models))).alias(
                "_model", "_centres"
            ),
        )
        .withColumn("_distances", _distances(features, F.col("_centres")))
        .withColumn("_smallest", F.array_min("_distances"))
        .groupBy("_model", (F.array_position(is_nearest, True) - 1).alias("_position"))
        .agg(F.count("*"), *map(F.sum, exact_cols))
    )
    stats = [{} for _ in models]
    for model_idx, centre_idx, count, *sums in totals.collect():
        stats[model_idx][centre_idx] = ClusterStats(
            count, tuple(float(total / count) for total in sums)
        )
    return stats


def _distances(features: Sequence[str], centres: Column) -> Column:
    """Return the row's squared distance to each centre. ``centres`` is passed as data to avoid repeated codegen."""

    def squared_distance(centre: Column) -> Column:
        first_diff, *other_diffs = (
            F.col(name).cast("double") - centre[axis]
            for axis, name in enumerate(features)
        )
        return sum((diff * diff for diff in other_diffs), first_diff * first_diff)

    return F.transform(centres, squared_distance)


def _centres_literal(centres: Centres) -> Column:
    rows = (", ".join(f"{float(value)}D" for value in centre) for centre in centres)
    return F.expr("array({})".format(", ".join(f"array({row})" for row in rows)))


def _fit_weighted_kmeans(
    clusters: Sequence[ClusterStats], k: int, seed: int
) -> Centres:
    """Run weighted k-means++ on the cluster means with several restarts and return the lowest-cost centres."""
    if len(distinct_means := {cluster.mean for cluster in clusters}) <= k:
        return tuple(sorted(distinct_means))
    weights, means = (np.array(values, float) for values in zip(*clusters))
    rng = np.random.default_rng([seed % 2**64, k])

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centres[None]) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        chosen, sampling_weights = [], weights
        while len(chosen) < k:
            chosen.append(
                rng.choice(len(means), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(means[chosen]).min(axis=1)
        centres = means[chosen]
        for _ in range(_LOCAL_KMEANS_ITERATIONS):
            assigned_weights = weights * (
                squared_distances(centres).argmin(axis=1) == np.arange(k)[:, None]
            )
            sizes = assigned_weights.sum(axis=1, keepdims=True)
            np.divide(assigned_weights @ means, sizes, out=centres, where=sizes > 0)
        return centres

    best = min(
        (fit_once() for _ in range(_RESTARTS)),
        key=lambda centres: weights @ squared_distances(centres).min(axis=1),
    )
    return tuple(map(tuple, best.tolist()))

"""Test fitted models against synthetic clusters and a NumPy reference implementation of K-Means."""

from decimal import Decimal

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
    get_sample_dataset_path,
    settings,
)
from tillflow.operators.clustering import (
    ClusterModel,
    fit_clusters,
    refine_clusters,
    with_feature_vector,
)
from tillflow.operators.segments import FEATURES, INITIAL_MODEL, fit_segments
from tillflow.queries import customers_sql, jobs, segments, segments_sql
from tillflow.queries.common_sql import LENIENT_ROWS

SCHEMA = "customer_id string, total_orders bigint, total_spent decimal(22,2)"


def customers(spark, points):
    rows = [
        (f"STD_{n:03d}", orders, spent and Decimal(str(spent)))
        for n, (orders, spent) in enumerate(points)
    ]
    return create_df(spark, rows, SCHEMA)


def labels(model, df) -> list:
    return [cluster for *_, cluster in collect_sorted_rows(model.assign(df))]


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost over multiple NumPy K-Means runs with k-means++ initialization."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            weights = squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        for _ in range(40):
            nearest = squared_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [points[nearest == n].mean(axis=0) for n in np.unique(nearest)]
            )
        costs.append(squared_distances(points, centres).min(axis=1).sum())
    return min(costs)


def assert_good_clustering(
    points: np.ndarray, clusters: np.ndarray, spend_axis: int = 1
) -> np.ndarray:
    assert sorted(set(clusters)) == [0, 1, 2]
    means = np.array([points[clusters == n].mean(axis=0) for n in range(3)])
    distances = squared_distances(points, means)
    assert list(means[:, spend_axis]) == sorted(means[:, spend_axis])
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert distances[
        np.arange(len(points)), clusters
    ].sum() <= 2 * reference_kmeans_cost(points, 3)
    return means


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return (
        awkward_dir if request.param == "awkward" else get_sample_dataset_path("sf0.01")
    )


def test_recovers_synthetic_clusters_ordered_by_spend(spark):
    groups = [(50, 90_000), (1, 10), (10, 5_000)]
    points = [
        (orders + n, spent + 10 * n) for orders, spent in groups for n in range(3)
    ]
    df = customers(spark, [*points, (4, None)])
    model = fit_segments(df)
    assert model.centres == ((2, 20), (11, 5_010), (51, 90_010))
    assert labels(model, df) == [2, 2, 2, 0, 0, 0, 1, 1, 1, None]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], []),
        ([(1, None)], [None]),
        ([(7, 0.1)], [0]),
        ([(7, 0.1)] * 50 + [(2, -3)], [1] * 50 + [0]),
        ([(1, 1), (1, 1.01), (900, 1e9)] * 30, [0, 1, 2] * 30),
    ],
)
def test_at_most_k_distinct_points_each_become_a_centre(spark, points, expected):
    df = customers(spark, points)
    assert labels(fit_segments(df), df) == expected


def test_fit_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    df = customers(
        spark,
        [(int(n), int(spent)) for n, spent in rng.exponential((20, 9_000), (900, 2))],
    )
    expected = fit_segments(df.repartition(2))
    with settings(spark, spark_sql_shuffle_partitions="3"):
        assert fit_segments(df.repartition(11)) == expected


def test_fit_on_float_features_is_bit_identical_across_partitioning(spark):
    points = np.random.default_rng(2).normal(size=(600, 2)).tolist()
    points_df = create_df(
        spark,
        [(n or None, *point) for n, point in enumerate(points)],
        "id bigint, x double, y double",
    )
    layouts = points_df.coalesce(1), points_df.repartition(13).sortWithinPartitions(
        "y", ascending=False
    )
    options = {"number_by": "y", "key": "id", "max_iterations": 4}
    coalesced_models, repartitioned_models = (
        fit_clusters(df, ("x", "y"), [2, 5], **options) for df in layouts
    )
    assert coalesced_models == repartitioned_models and [
        len(model.centres) for model in coalesced_models
    ] == [2, 5]


def test_unique_points_among_many_duplicates_get_their_own_centres(spark):
    repeated_points = [(1, 10**power) for power in (0, 3, 6, 9)]
    df = customers(spark, repeated_points * 150 + [(2, 1), (3, 1)])
    assert sorted(fit_segments(df, k=6).centres) == sorted(
        [*repeated_points, (2, 1), (3, 1)]
    )


def test_ties_resolve_to_lowest_cluster_id(spark):
    boundary_points = [
        (20, 8_000),
        (24, 7_999.99),
        (16, 8_000.01),
        (28, 7_999.98),
        (20, 8_000.01),
    ]
    assert labels(INITIAL_MODEL, customers(spark, boundary_points)) == [0, 0, 0, 0, 1]


def test_empty_cluster_keeps_its_centre_and_id(spark):
    df = customers(spark, [(1, 10), (3, 30), (200, 80_000), (9, None)])
    assert refine_clusters(df, INITIAL_MODEL).centres == (
        (2, 20),
        (35, 14_000),
        (200, 80_000),
    )


@pytest.mark.parametrize("centres", [(), ((1 / 3, -1e-7), (2.0, 1e22))])
def test_model_save_load_round_trip(spark, tmp_path, centres):
    model = ClusterModel(FEATURES, centres)
    model.save(spark, str(tmp_path))
    assert ClusterModel.load(spark, str(tmp_path)) == model


def test_null_spend_yields_null_feature_vector(spark):
    vectors_df = with_feature_vector(
        customers(spark, [(2, 5), (0, 0), (1, None)]), FEATURES
    ).orderBy("customer_id")
    assert [
        row.features and list(row.features.toArray()) for row in vectors_df.collect()
    ] == [[2, 5], [0, 0], None]


def test_segmentation_job(spark, data_dir):
    actual = collect_sorted_rows(jobs.customer_segments(spark, data_dir))
    features_sql = f"SELECT customer_id, count(transaction_id), sum(price)::DOUBLE FROM {LENIENT_ROWS} GROUP BY 1"
    assert_rows_equal(
        [row[:3] for row in actual],
        collect_sorted_rows(run_duckdb_sql(features_sql, data_dir)),
    )
    assert all((spent is None) == (cluster is None) for *_, spent, cluster in actual)
    clustered = np.array([row[1:] for row in actual if row[3] is not None])
    assert_good_clustering(clustered[:, :2], clustered[:, 2].astype(int))


def load_customer_features(data_dir) -> np.ndarray:
    return np.array(
        [
            row[1:]
            for row in collect_sorted_rows(
                run_duckdb_sql(segments_sql.CUSTOMER_TOTALS, data_dir)
            )
            if row[2] is not None
        ]
    )


def assert_cluster_summary(points: np.ndarray, clusters: np.ndarray) -> None:
    """Validate ``clusters``, which has one row per cluster: ID, two centre coordinates, size and cost."""
    distances = squared_distances(points, clusters[:, 1:3])
    nearest = distances.argmin(axis=1)
    k = len(clusters)
    assert list(clusters[:, 0]) == list(range(k)) and list(clusters[:, 2]) == sorted(
        clusters[:, 2]
    )
    assert list(clusters[:, 3]) == list(np.bincount(nearest, minlength=k))
    costs = np.bincount(nearest, distances.min(axis=1), minlength=k)
    assert clusters[:, 4] == pytest.approx(costs, rel=1e-12, abs=1e-9)
    within_cluster_sse = sum(
        points[nearest == n].var(axis=0).sum() * (nearest == n).sum()
        for n in np.unique(nearest)
    )
    assert clusters[:, 4].sum() <= min(
        1.05 * within_cluster_sse, 2 * reference_kmeans_cost(points, k)
    )


def test_kmeans_fit_reports_centres_sizes_and_costs(spark, data_dir):
    assert_cluster_summary(
        load_customer_features(data_dir),
        np.array(collect_sorted_rows(segments.kmeans_fit(spark, data_dir))),
    )


def test_segment_count_selection_fits_two_to_eight_clusters(spark, data_dir):
    points = np.log1p(load_customer_features(data_dir).clip(min=0))
    actual = np.array(
        collect_sorted_rows(segments.segment_count_selection(spark, data_dir))
    )
    assert sorted(set(actual[:, 0])) == list(range(2, 9))
    for k in range(2, 9):
        summary = actual[actual[:, 0] == k]
        assert_cluster_summary(points, summary[:, 1:6])
        assert summary[:, 6] == pytest.approx(
            1 - summary[:, 5].sum() / (points.var(axis=0).sum() * len(points))
        )


def test_scaled_segments(spark, data_dir):
    actual = collect_sorted_rows(segments.scaled_behavior_segments(spark, data_dir))
    assert_rows_equal(
        [row[:4] for row in actual],
        collect_sorted_rows(run_duckdb_sql(customers_sql.CUSTOMER_BEHAVIOR, data_dir)),
    )
    log_features = np.log1p(np.array([row[1:4] for row in actual]).clip(min=0))
    assert_good_clustering(
        (log_features - log_features.mean(axis=0)) / log_features.std(axis=0),
        np.array([row[4] for row in actual]),
    )


def test_segment_migration_labels_later_year_with_earlier_model(spark, data_dir):
    actual = collect_sorted_rows(segments.segment_migration(spark, data_dir))
    aggregates_sql = ", ".join(
        f"count(transaction_id) FILTER (year(order_date) = {y}), (sum(price) FILTER (year(order_date) = {y}))::DOUBLE"
        for y in (2024, 2025)
    )
    features_sql = f"""SELECT customer_id, {aggregates_sql} FROM typed_transactions
                   WHERE customer_id IS NOT NULL AND year(order_date) IN (2024, 2025) GROUP BY 1"""
    assert_rows_equal(
        [row[:3] + row[4:6] for row in actual],
        collect_sorted_rows(run_duckdb_sql(features_sql, data_dir)),
    )
    assert all(
        (row[2] is None) == (row[3] is None) and (row[5] is None) == (row[6] is None)
        for row in actual
    )

    earlier = np.array([row[1:4] for row in actual if row[3] is not None])
    later = np.array([row[4:7] for row in actual if row[6] is not None])
    means = assert_good_clustering(earlier[:, :2], earlier[:, 2].astype(int))
    assert (
        squared_distances(later[:, :2], means).argmin(axis=1) == later[:, 2]
    ).mean() >= 0.99

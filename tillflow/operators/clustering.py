"""K-Means models with ordered cluster ids that are stable across runs.

A fitted model consists only of its centres, so cluster assignment is a column expression that also works on
streams. Training can be warm-started from any centres, which MLlib's DataFrame API does not support.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.cleaning import all_not_null
from tillflow.operators.kmeans import (
    TIE_TOLERANCE,
    initialize_centres,
    run_lloyd_iterations,
)
from tillflow.sources.filesystem import check_safe_to_overwrite
from tillflow.sources.literals import create_literal_df

# Default segmentation settings. Training has converged once the centres move less than TOLERANCE.
DEFAULT_NUM_CLUSTERS = 3
SEED = 1
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

_MODEL_SCHEMA = "cluster int, features array<string>, centre array<double>"


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres over the ``features`` columns. A centre's index is its cluster id."""

    features: tuple[str, ...]
    centres: tuple[tuple[float, ...], ...]

    def assign(
        self,
        points: DataFrame,
        cluster: str = "cluster",
        squared_distance: str | None = None,
    ) -> DataFrame:
        """Add the id of the nearest centre and, if ``squared_distance`` names a column, the squared distance to it.

        Ties resolve to the lowest id. Both columns are null if any feature is null or the model has no centres.
        """
        # Built as a SQL string, because training rebuilds this expression in every iteration.
        distances_sql = ", ".join(
            " + ".join(
                f"(`{name}` - {c}D) * (`{name}` - {c}D)"
                for name, c in zip(self.features, centre)
            )
            for centre in self.centres
        )
        nearest_cases = (
            f"if(_distances[{i}] <= _smallest * {TIE_TOLERANCE}D, {i}, NULL), "
            for i in range(len(self.centres))
        )
        assigned_df = (
            points.withColumn(
                "_distances", F.expr(f"CAST(array({distances_sql}) AS array<double>)")
            )
            .withColumn("_smallest", F.array_min("_distances"))
            .withColumn(
                cluster, F.expr(f"coalesce({''.join(nearest_cases)}CAST(NULL AS int))")
            )
        )
        if squared_distance:
            assigned_df = assigned_df.withColumn(squared_distance, F.col("_smallest"))
        return assigned_df.drop("_distances", "_smallest")

    def coordinate(self, feature: str) -> Column:
        """Return the ``feature`` coordinate of the centre of each row's ``cluster``."""
        feature_index = self.features.index(feature)
        return F.get(
            F.lit([float(centre[feature_index]) for centre in self.centres]).cast(
                "array<double>"
            ),
            F.col("cluster"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON with one line per centre, overwriting the directory at ``path``."""
        rows = [
            (cluster_id, list(self.features), list(map(float, centre)))
            for cluster_id, centre in enumerate(self.centres)
        ]
        # Write a placeholder row so that a model without centres still records its features.
        rows = rows or [(None, list(self.features), None)]
        check_safe_to_overwrite(spark, path)
        create_literal_df(spark, rows, _MODEL_SCHEMA).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        """Load a model written to ``path`` by ``save``."""
        rows = sorted(
            spark.read.schema(_MODEL_SCHEMA).json(path).collect(),
            key=lambda row: row.cluster,
        )
        return cls(
            tuple(rows[0].features),
            tuple(tuple(row.centre) for row in rows if row.centre),
        )


def with_feature_vector(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the given columns into an MLlib vector column, ``features``, which is null if any input is null."""
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    ).transform(points)
    return assembled_df.withColumn(
        "features", F.when(all_not_null(*features), F.col("features"))
    )


def fit_clusters(
    points: DataFrame,
    features: Sequence[str],
    counts: Sequence[int] = (DEFAULT_NUM_CLUSTERS,),
    *,
    number_by: str,
    key: str = "customer_id",
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> list[ClusterModel]:
    """Fit one K-Means model for each k in ``counts``, ignoring points with null ``features``.

    Cluster ids are assigned in ascending order of the ``number_by`` feature. If there are at most k distinct
    points, each becomes a centre. Sampling hashes the points' unique ``key``, so results are deterministic
    regardless of partitioning. Floating-point features are summed to 15 decimal places, and must be
    finite and total less than 1e23. ``points`` is scanned once per iteration and should be materialized.
    """
    valid_df = points.filter(all_not_null(*features)).select(key, *features)
    initial_centres = initialize_centres(valid_df, features, key, counts, seed)
    sort_index = list(features).index(number_by)
    return [
        ClusterModel(
            tuple(features),
            tuple(sorted(centres, key=lambda centre: (centre[sort_index], centre))),
        )
        for centres in run_lloyd_iterations(
            valid_df, features, initial_centres, max_iterations, TOLERANCE
        )
    ]


def refine_clusters(
    points: DataFrame, model: ClusterModel, max_iterations: int = MAX_ITERATIONS
) -> ClusterModel:
    """Warm-start K-Means from the centres of ``model``, preserving its cluster ids.

    Each iteration is one aggregation that returns a row per cluster. Empty clusters keep their
    centres. ``points`` is scanned once per iteration and should be materialized.
    """
    valid_df = points.filter(all_not_null(*model.features)).select(*model.features)
    [centres] = run_lloyd_iterations(
        valid_df, model.features, [model.centres], max_iterations, TOLERANCE
    )
    return replace(model, centres=centres)


def cluster_totals(assigned_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the number of ``points`` and the sum of each feature per cluster."""
    return assigned_df.groupBy("cluster").agg(
        F.count("*").alias("points"), *(F.sum(c).alias(c) for c in features)
    )


def update_centres(model: ClusterModel, totals: Sequence) -> ClusterModel:
    """Return a model with centres recomputed from ``cluster_totals`` rows. Empty clusters keep their centres."""
    means = {
        row.cluster: tuple(float(row[name] / row.points) for name in model.features)
        for row in totals
        if row.cluster is not None and row.points
    }
    return replace(
        model,
        centres=tuple(
            means.get(cluster_id, centre)
            for cluster_id, centre in enumerate(model.centres)
        ),
    )


def describe_clusters(
    points: DataFrame, models: Sequence[ClusterModel], centre_names: Sequence[str]
) -> DataFrame:
    """Return ``k``, the centre, size (``customers``) and sum of squared distances (``cost``) per model and cluster.

    Each model must have a different number of centres, ``k``.
    """
    spark = points.sparkSession
    centres_df = create_literal_df(
        spark,
        [
            (len(model.centres), cluster_id, *centre)
            for model in models
            for cluster_id, centre in enumerate(model.centres)
        ],
        ", ".join(
            ["k int", "cluster int", *(f"{name} double" for name in centre_names)]
        ),
    )
    assignments = [
        model.assign(points, squared_distance="cost").select(
            F.lit(len(model.centres)).alias("k"), "cluster", "cost"
        )
        for model in models
    ]
    cluster_stats = (
        reduce(
            DataFrame.union,
            assignments,
            create_literal_df(spark, [], "k int, cluster int, cost double"),
        )
        .groupBy("k", "cluster")
        .agg(F.count("*").alias("customers"), F.sum("cost").alias("cost"))
    )
    return centres_df.join(cluster_stats, ["k", "cluster"], "left").fillna(
        0, ["customers", "cost"]
    )

"""Customer segmentation queries over the typed transactions. Queries that take a model default to ``INITIAL_MODEL``."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import segments
from tillflow.operators.clustering import ClusterModel, with_feature_vector
from tillflow.operators.segments import FEATURES, INITIAL_MODEL
from tillflow.plans import derived
from tillflow.queries.common import (
    cast_to_double,
    complete_rows,
    read_typed_transactions,
)
from tillflow.sources.scratch import create_scratch_folder

TRAINING_YEAR = 2024


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's row count and sum of unit prices, using the segment models' feature names."""
    return cast_to_double(
        segments.customer_features(read_typed_transactions(spark, data_dir)),
        "total_spent",
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order and spend totals, plus a feature array of both for clustering."""
    feature_array = F.when(F.col("total_spent").isNotNull(), F.array(*FEATURES))
    return customer_totals(spark, data_dir).withColumn("features", feature_array)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and both elements of the MLlib feature vector for each customer with non-null spend."""
    vectors_df = with_feature_vector(
        customer_totals(spark, data_dir).filter(F.col("total_spent").isNotNull()),
        FEATURES,
    )
    feature_array = vector_to_array("features")
    return vectors_df.select(
        "customer_id",
        F.size(feature_array).alias("size"),
        feature_array[0].alias("orders"),
        feature_array[1].alias("spent"),
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a k-means model with k=3 and return each cluster's centroid, size and cost."""
    return segments.segment_centres(read_typed_transactions(spark, data_dir))


def kmeans_assign(
    spark: SparkSession, data_dir: str, model: ClusterModel = INITIAL_MODEL
) -> DataFrame:
    """Assign each customer to the nearest centroid of ``model`` and include the distance to it."""
    return cast_to_double(
        segments.assign_segments(read_typed_transactions(spark, data_dir), model),
        "total_spent",
    )


def warm_start_segments(
    spark: SparkSession, data_dir: str, model: ClusterModel = INITIAL_MODEL
) -> DataFrame:
    """Return each customer's segment after retraining from the centroids of ``model``, which keeps labels stable."""
    return cast_to_double(
        segments.warm_start_segments(read_typed_transactions(spark, data_dir), model),
        "total_spent",
    )


def scaled_behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers on scaled behavioural features computed from complete rows."""
    return cast_to_double(
        segments.scaled_behavior_segments(complete_rows(spark, data_dir)), "total_spent"
    )


def segment_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models for k=2 through k=8 to evaluate the choice of k=3."""
    return segments.compare_segment_counts(read_typed_transactions(spark, data_dir))


def segment_migration(
    spark: SparkSession, data_dir: str, training_year: int = TRAINING_YEAR
) -> DataFrame:
    """Return each customer's segment in ``training_year`` and the next year, both scored with the first year's saved model."""
    years = (training_year, training_year + 1)
    model_path = f"{create_scratch_folder(spark, 'model')}/segments"
    migration_df = derived.segment_migration(
        read_typed_transactions(spark, data_dir), model_path, *years
    )
    return cast_to_double(migration_df, *(f"spent_{year}" for year in years))


def segment_profiles(
    spark: SparkSession, data_dir: str, model: ClusterModel = INITIAL_MODEL
) -> DataFrame:
    """Return the size, revenue, mean discount and declining customer count for each segment of ``model``."""
    return cast_to_double(
        segments.segment_profiles(read_typed_transactions(spark, data_dir), model),
        "revenue",
    )


def segment_plot_grid(
    spark: SparkSession, data_dir: str, model: ClusterModel = INITIAL_MODEL
) -> DataFrame:
    """Bin customers by order count and spend for a scatter plot, returning counts per segment and grid cell."""
    return segments.bin_scatter_plot(
        segments.assign_segments(read_typed_transactions(spark, data_dir), model)
    )

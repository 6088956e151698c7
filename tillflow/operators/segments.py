"""Customer segmentation: feature engineering, model fitting and segment summaries.

The standard features are computed directly from uncleaned rows and are not scaled. They have the same
names as the behaviour report's measures but different definitions: ``total_orders`` counts rows with a
transaction id, and ``total_spent`` sums unit prices. Operators that fit a model trigger Spark jobs, and
first materialize the customer features to a scratch table so that the transactions are scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import net_amount, safe_divide
from tillflow.operators.behavior import customer_behavior
from tillflow.operators.cleaning import all_not_null
from tillflow.operators.clustering import (
    DEFAULT_NUM_CLUSTERS,
    SEED,
    ClusterModel,
    describe_clusters,
    fit_clusters,
    refine_clusters,
)
from tillflow.operators.declines import count_declining_months, counts_by_month_number
from tillflow.operators.quantiles import attach_statistics
from tillflow.sources.scratch import materialize

FEATURES = ("total_orders", "total_spent")

# Default model, used until one has been fitted. The centroids represent occasional, regular and heavy buyers.
INITIAL_MODEL = ClusterModel(
    FEATURES, ((5.0, 2_000.0), (35.0, 14_000.0), (150.0, 60_000.0))
)

# Scaled features are not well separated, so the centroids need more iterations to converge.
_SCALED_ITERATIONS = 50


def feature_aggregates(
    aliases: Sequence[str] = FEATURES, condition: Column | None = None
) -> list[Column]:
    """Build aggregates for the non-null transaction id count and price sum of the rows matching ``condition``."""
    condition = F.lit(True) if condition is None else condition
    order_count = F.count(F.when(condition, F.col("transaction_id")))
    total_spent = F.sum(F.when(condition, F.col("price")))
    return [order_count.alias(aliases[0]), total_spent.alias(aliases[1])]


def _log_scale(col_name: str) -> Column:
    return F.log1p(F.greatest(F.col(col_name).cast("double"), F.lit(0.0)))


def customer_features(df: DataFrame) -> DataFrame:
    """Compute ``total_orders`` and ``total_spent`` (null if all prices are) per customer; null ids form one group."""
    return df.groupBy("customer_id").agg(*feature_aggregates())


def fit_segments(
    features_df: DataFrame, k: int = DEFAULT_NUM_CLUSTERS, seed: int = SEED
) -> ClusterModel:
    """Fit a model to materialized ``customer_features``, numbering the clusters by ascending spend."""
    return fit_clusters(features_df, FEATURES, [k], number_by="total_spent", seed=seed)[
        0
    ]


def segment_centres(
    df: DataFrame, k: int = DEFAULT_NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Fit a new model and return each cluster's centroid, customer count and sum of squared distances."""
    features_df = materialize(customer_features(df), "features")
    return describe_clusters(
        features_df,
        [fit_segments(features_df, k, seed)],
        ("centre_orders", "centre_spent"),
    ).drop("k")


def assign_segments(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return each customer's features, nearest ``cluster`` in ``model`` and ``distance`` to its centroid."""
    return model.assign(customer_features(df), squared_distance="distance").withColumn(
        "distance", F.sqrt("distance")
    )


def warm_start_segments(df: DataFrame, previous_model: ClusterModel) -> DataFrame:
    """Retrain from ``previous_model``, preserving its cluster ids, and return each customer's cluster and centroid."""
    features_df = materialize(customer_features(df), "features")
    model = refine_clusters(features_df, previous_model)
    return model.assign(features_df).withColumns(
        {
            "centre_orders": model.coordinate("total_orders"),
            "centre_spent": model.coordinate("total_spent"),
        }
    )


def scaled_behavior_segments(
    df: DataFrame, k: int = DEFAULT_NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return each customer's behaviour measures from reportable rows, with a ``cluster`` fitted on scaled features.

    A log transform limits the influence of the largest accounts, and standardization weights the three measures equally.
    """
    behavior_df = materialize(customer_behavior(df), "behavior")
    log_features = {
        f"scaled_{name}": _log_scale(name)
        for name in ("total_orders", "total_spent", "unique_products")
    }
    feature_stats = behavior_df.agg(
        *(
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)).alias(name)
            for name, x in log_features.items()
        )
    ).first()
    scaled_df = behavior_df.withColumns(
        {
            name: (log_features[name] - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(log_features, feature_stats)
        }
    )
    [model] = fit_clusters(
        scaled_df,
        list(log_features),
        [k],
        number_by="scaled_total_spent",
        seed=seed,
        max_iterations=_SCALED_ITERATIONS,
    )
    return model.assign(scaled_df).drop(*log_features)


def compare_segment_counts(
    df: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Fit a model to the log-transformed features for each of ``k_values`` and summarize the clusters.

    ``explained`` is the fraction of variance explained by a model. Values of k greater than the
    number of distinct points are omitted.
    """
    features_df = customer_features(df).filter(F.col("total_spent").isNotNull())
    points_df = materialize(
        features_df.select(
            "customer_id",
            _log_scale("total_orders").alias("x"),
            _log_scale("total_spent").alias("y"),
        ),
        "points",
    )
    fitted_models = fit_clusters(
        points_df, ("x", "y"), k_values, number_by="y", seed=seed
    )
    valid_models = [
        model for k, model in zip(k_values, fitted_models) if len(model.centres) == k
    ]
    clusters_df = describe_clusters(points_df, valid_models, ("centre_x", "centre_y"))
    total_sum_of_squares_df = points_df.agg(
        ((F.var_pop("x") + F.var_pop("y")) * F.count("*")).alias("spread")
    )
    model_cost = F.sum("cost").over(Window.partitionBy("k"))
    explained_variance = 1 - safe_divide(model_cost, F.col("spread"))
    return (
        attach_statistics(clusters_df, total_sum_of_squares_df)
        .withColumn("explained", explained_variance)
        .drop("spread")
    )


def yearly_features(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute ``orders_<year>`` and ``spent_<year>`` for each non-null customer id with rows in any of ``years``."""
    order_year = F.year("order_date")
    agg_exprs = [
        expr
        for year in years
        for expr in feature_aggregates(year_columns(year), order_year == year)
    ]
    return (
        df.filter(F.col("customer_id").isNotNull() & order_year.isin(*years))
        .groupBy("customer_id")
        .agg(*agg_exprs)
    )


def year_columns(year: int) -> tuple[str, str]:
    """Return the ``yearly_features`` column names for one year."""
    return f"orders_{year}", f"spent_{year}"


def segment_profiles(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the size, mean orders, revenue, mean discount and declining customer count of each cluster in ``model``.

    Cluster assignment uses all of a customer's rows, but the last three measures use only rows without
    nulls. A single aggregation per customer computes both, which avoids a join.
    """
    is_complete = all_not_null(*df.columns)
    customers_df = df.groupBy("customer_id").agg(
        *feature_aggregates(),
        F.count_if(is_complete).alias("complete_rows"),
        F.sum(F.when(is_complete, net_amount()).otherwise(0)).alias("revenue"),
        F.sum(F.when(is_complete, F.col("discount"))).alias("discounts"),
        counts_by_month_number(is_complete).alias("month_counts"),
    )
    return (
        model.assign(customers_df)
        .withColumn("declining_months", count_declining_months(F.col("month_counts")))
        .groupBy("cluster")
        .agg(
            F.count("*").alias("customers"),
            F.avg("total_orders").alias("mean_orders"),
            F.sum("revenue").alias("revenue"),
            safe_divide(F.sum("discounts"), F.sum("complete_rows")).alias(
                "mean_discount"
            ),
            F.count_if(F.col("declining_months") > 0).alias("declining_customers"),
        )
    )


def bin_scatter_plot(segments_df: DataFrame) -> DataFrame:
    """Aggregate orders against spend into a 2D histogram per cluster that is small enough to plot.

    Values below 1 fall in bin 0; all others fall in the bin b where 2^(b-1) <= value < 2^b.
    """

    def log2_bin(col_name: str) -> Column:
        # Bit length is exact at powers of two, where a floating-point logarithm may round incorrectly.
        return F.when(F.col(col_name) < 1, 0).otherwise(
            F.length(F.bin(F.col(col_name).cast("bigint")))
        )

    return (
        segments_df.filter(F.col("cluster").isNotNull())
        .withColumns(
            {
                "orders_bin": log2_bin("total_orders"),
                "spent_bin": log2_bin("total_spent"),
            }
        )
        .groupBy("cluster", "orders_bin", "spent_bin")
        .agg(
            F.count("*").alias("customers"),
            F.avg("total_orders").alias("mean_orders"),
            safe_divide(F.sum("total_spent"), F.count("*")).alias("mean_spent"),
        )
    )

"""Amount distribution statistics and outlier detection for the typed transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import outliers, quantiles
from tillflow.plans.derived import add_to_monthly_summaries, read_period_quartiles
from tillflow.queries.common import (
    cast_to_double,
    read_transactions_with_amount,
    read_typed_transactions,
)
from tillflow.sources.scratch import create_scratch_folder

# Quartiles must have a relative rank error within 1/10,000; the quantile summaries use a quarter of that tolerance.
QUARTILE_ERROR = 1 / 40_000

_OUTPUT_COLUMNS = ("transaction_id", "customer_id", "order_date", "total_amount")


def _read_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions_with_amount(spark, data_dir).select(*_OUTPUT_COLUMNS)


def amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with single-pass approximate quartiles of the net amount, the IQR and the suspect threshold."""
    stats_df = outliers.with_iqr_and_threshold(
        outliers.amount_quartiles(_read_amounts(spark, data_dir), QUARTILE_ERROR)
    )
    return cast_to_double(stats_df, "q1", "median", "q3", "iqr", "threshold")


def amount_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the exact interquartile range (IQR) and suspect threshold."""
    stats_df = outliers.with_iqr_and_threshold(
        outliers.amount_quartiles(_read_amounts(spark, data_dir))
    )
    return cast_to_double(stats_df.select("iqr", "threshold"), "iqr", "threshold")


def attach_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's amount with the global quartiles and suspect threshold."""
    amounts_df = _read_amounts(spark, data_dir)
    stats_df = outliers.with_iqr_and_threshold(
        outliers.amount_quartiles(amounts_df)
    ).select("q1", "median", "q3", "threshold")
    return cast_to_double(
        quantiles.attach_statistics(amounts_df, stats_df),
        "total_amount",
        *stats_df.columns,
    )


def above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed transactions above five times the median amount."""
    return cast_to_double(
        outliers.suspect_transactions(read_transactions_with_amount(spark, data_dir)),
        "total_amount",
    )


def preview_largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 transactions by amount, in deterministic order."""
    return cast_to_double(
        outliers.largest_transactions(read_transactions_with_amount(spark, data_dir)),
        "total_amount",
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with amounts more than 1.5 * IQR below Q1 or above Q3."""
    return cast_to_double(
        outliers.iqr_outliers(_read_amounts(spark, data_dir)),
        "total_amount",
        "q1",
        "q3",
    )


def iterative_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove outliers until the range converges, returning each iteration's quartiles and fences."""
    return cast_to_double(
        outliers.trim_outliers(_read_amounts(spark, data_dir)),
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
    )


def customer_relative_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions above five times their customer's median amount."""
    return cast_to_double(
        outliers.customer_relative_suspects(_read_amounts(spark, data_dir)),
        "total_amount",
        "customer_median",
    )


def product_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions priced above five times their product's median, which are likely data entry errors."""
    return outliers.product_price_outliers(
        read_typed_transactions(spark, data_dir)
    ).select(
        "transaction_id",
        "customer_id",
        "normalized_product_name",
        "price",
        "median_price",
    )


def monthly_suspect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar month's median and its suspect counts based on the monthly and all-time medians."""
    return cast_to_double(
        outliers.monthly_suspect_rates(_read_amounts(spark, data_dir)), "month_median"
    )


def suspect_multiplier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transactions flagged at each median multiplier from 2 to 10, for tuning the suspect threshold."""
    return cast_to_double(
        outliers.suspect_multiplier_sweep(_read_amounts(spark, data_dir)),
        "threshold",
        "suspect_amount",
    )


def mergeable_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles by month, year and all time, computed from stored monthly quantile summaries."""
    path = f"{create_scratch_folder(spark, 'summaries')}/monthly"
    add_to_monthly_summaries(
        _read_amounts(spark, data_dir), path, load_id="typed_transactions"
    )
    return read_period_quartiles(spark, path)

"""Data quality queries that profile the raw transactions to identify upstream issues."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import cleaning, quality
from tillflow.queries.common import cast_to_double, read_raw_transactions

EXPORT_PERIOD = (date(2024, 1, 1), date(2025, 12, 31))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, maximum length and most frequent value of each raw column."""
    return quality.column_profile(read_raw_transactions(spark, data_dir))


def top_junk_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent values that fail strict parsing for each validated field."""
    return quality.top_junk_values(read_raw_transactions(spark, data_dir))


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and classify how their rows differ."""
    return quality.find_duplicate_transaction_ids(
        read_raw_transactions(spark, data_dir)
    )


def implausible_values(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = EXPORT_PERIOD
) -> DataFrame:
    """Return the count and total amount of valid rows that fail each plausibility check, e.g. a discount over 100%."""
    clean_df = cleaning.build_clean_table(
        cleaning.cast_strict(read_raw_transactions(spark, data_dir))
    )
    return cast_to_double(quality.check_plausibility(clean_df, *period), "total_amount")


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs that differ only in case or surrounding whitespace, which reports treat as separate customers."""
    return quality.find_customer_id_variants(read_raw_transactions(spark, data_dir))

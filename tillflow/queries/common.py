"""Shared query helpers for reading inputs and formatting amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.cleaning import build_reportable_table, with_total_amount
from tillflow.sources.dataset import read_table


def read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def read_typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "typed_transactions")


def read_transactions_with_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all typed transactions and add ``total_amount``."""
    return with_total_amount(read_typed_transactions(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed transactions that have no nulls and add ``total_amount``."""
    return build_reportable_table(read_typed_transactions(spark, data_dir))


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast exact decimal amounts to double for output. Apply only after all arithmetic is done."""
    return df.withColumns({name: F.col(name).cast("double") for name in columns})


def split_by_time(df: DataFrame, time_column: str, parts: int) -> list[DataFrame]:
    """Split rows on day boundaries into ``parts`` consecutive batches of similar size; null times go into the first."""
    time_col = F.col(time_column)
    daily_counts = sorted(
        df.filter(time_col.isNotNull()).groupBy(F.to_date(time_col)).count().collect()
    )
    total_rows = sum(count for _, count in daily_counts)
    start_day_by_part, cumulative_rows = {}, 0
    for day, count in daily_counts:
        start_day_by_part.setdefault(cumulative_rows * parts // total_rows, day)
        cumulative_rows += count

    def is_in_or_after(part: int) -> Column:
        start_days = [
            day for part_index, day in start_day_by_part.items() if part_index >= part
        ]
        return (
            time_col.isNotNull() & (time_col >= start_days[0])
            if start_days
            else F.lit(False)
        )

    return [
        df.filter(
            (is_in_or_after(part) if part else F.lit(True)) & ~is_in_or_after(part + 1)
        )
        for part in range(parts)
    ]

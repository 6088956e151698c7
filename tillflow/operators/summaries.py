"""Compact, mergeable KLL quantile sketches of transaction amounts.

Monthly sketches can be queried directly or merged into sketches for longer periods, without
rescanning the transactions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.quantiles import QUARTILES

# At this size, a sketch takes under 60 KB and has a maximum rank error of about 0.15%.
_SKETCH_SIZE = 2_000


def build_summary(amount: Column) -> Column:
    """Aggregate the non-null amounts into a KLL sketch."""
    return F.kll_sketch_agg_double(amount.cast("double"), _SKETCH_SIZE)


def merge_summaries(sketch: Column | str) -> Column:
    """Aggregate a column of KLL sketches into one merged sketch."""
    return F.kll_merge_agg_double(sketch, _SKETCH_SIZE)


def estimate_quantile(sketch: Column | str, fraction: float) -> Column:
    """Return the approximate quantile at ``fraction``, without interpolation. The sketch must not be empty."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(float(fraction)))


def monthly_summaries(df: DataFrame) -> DataFrame:
    """Compute ``amount_count`` and a ``summary`` sketch per ``year`` and ``month``, skipping null dates and amounts."""
    valid_df = df.filter(
        F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
    )
    return valid_df.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count("*").alias("amount_count"),
        build_summary(F.col("total_amount")).alias("summary"),
    )


def merge_summaries_by_group(sketches_df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``amount_count`` and merge the ``summary`` sketches within each group."""
    return sketches_df.groupBy(*group_cols).agg(
        F.sum("amount_count").alias("amount_count"),
        merge_summaries("summary").alias("summary"),
    )


def period_quartiles(sketches_df: DataFrame) -> DataFrame:
    """Return counts and estimated quartiles for each month (``yyyy-MM``), each year (``yyyy``) and ``all``."""
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    merged_df = merge_summaries_by_group(
        sketches_df.withColumn("period", F.explode(periods)), "period"
    )
    quartile_cols = (
        estimate_quantile("summary", fraction).alias(name)
        for name, fraction in QUARTILES.items()
    )
    return merged_df.select("period", "amount_count", *quartile_cols)

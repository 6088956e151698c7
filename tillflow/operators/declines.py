"""Detect customers with declining order counts.

Rows are aggregated by month first, so window functions process at most one row per customer and month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.periods import month_index, month_start

MONTH_NUMBERS = range(1, 13)


def monthly_order_counts(rows: DataFrame) -> DataFrame:
    """Count non-null transaction ids per customer and month of year, combining the same month across years."""
    return rows.groupBy("customer_id", F.month("order_date").alias("month")).agg(
        F.count("transaction_id").alias("order_count")
    )


def with_monthly_lags(monthly_counts: DataFrame) -> DataFrame:
    """Add the order counts of the customer's two previous active months and an ``is_declining`` flag.

    Months without rows are skipped, and the window does not wrap from December to January.
    """
    window = Window.partitionBy("customer_id").orderBy("month")
    lagged_df = monthly_counts.withColumns(
        {
            "prev_order_count": F.lag("order_count", 1).over(window),
            "prev_prev_order_count": F.lag("order_count", 2).over(window),
        }
    )
    return lagged_df.withColumn(
        "is_declining", F.coalesce(_has_two_consecutive_declines(), F.lit(False))
    )


def declining_months(monthly_counts: DataFrame) -> DataFrame:
    """Return the months in which the order count fell for the second active month in a row."""
    return with_monthly_lags(monthly_counts).filter("is_declining").drop("is_declining")


def declining_customers(rows: DataFrame) -> DataFrame:
    """Return the customers with at least one declining month, even if their orders later recovered."""
    return declining_months(monthly_order_counts(rows)).select("customer_id").distinct()


def counts_by_month_number(condition: Column | None = None) -> Column:
    """Aggregate rows matching the optional ``condition`` into an array of twelve counts, January to December.

    Use with ``count_declining_months`` to detect declines within a per-customer aggregation. Streaming
    queries require this form, and it avoids a window and a join in wider reports.
    """
    month = (
        F.month("order_date")
        if condition is None
        else F.when(condition, F.month("order_date"))
    )
    return F.array(
        *(F.count_if(month == month_number) for month_number in MONTH_NUMBERS)
    )


def count_declining_months(month_counts: Column) -> Column:
    """Count the declining months in an array of counts ordered by month, skipping zeros."""
    nonzero_counts = F.array_remove(month_counts, 0)
    decline_flags = [
        F.get(nonzero_counts, i) > F.get(nonzero_counts, i + 1)
        for i in range(len(MONTH_NUMBERS) - 1)
    ]
    return sum(
        F.when(first & second, 1).otherwise(0)
        for first, second in zip(decline_flags, decline_flags[1:])
    )


def consecutive_month_declines(rows: DataFrame, min_months: int = 3) -> DataFrame:
    """Return each maximal run of at least ``min_months`` consecutive months with strictly decreasing row counts."""
    monthly_counts = rows.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).count()
    window = Window.partitionBy("customer_id").orderBy("month")
    continues_run = (F.add_months(F.lag("month").over(window), 1) == F.col("month")) & (
        F.col("count") < F.lag("count").over(window)
    )
    return (
        monthly_counts.withColumn(
            "run_start", F.when(continues_run, None).otherwise(F.col("month"))
        )
        .withColumn("first_month", F.max("run_start").over(window))
        .groupBy("customer_id", "first_month")
        .agg(
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.max("count").alias("first_count"),
            F.min("count").alias("last_count"),
        )
        .filter(F.col("months") >= min_months)
    )


def recent_month_decline(rows: DataFrame, reporting_month: date) -> DataFrame:
    """Return the customers whose row counts fell twice in the three calendar months ending with ``reporting_month``.

    A month without rows counts as 0, so customers who have just stopped buying are included.
    """
    last_month = F.lit(reporting_month.replace(day=1))
    order_date = F.col("order_date")
    months_back = month_index(last_month) - month_index(order_date)
    count_cols = ("prev_prev_order_count", "prev_order_count", "order_count")
    return (
        rows.filter(
            (order_date >= F.add_months(last_month, -2))
            & (order_date < F.add_months(last_month, 1))
        )
        .groupBy("customer_id")
        .agg(
            *(
                F.count_if(months_back == lag).alias(name)
                for lag, name in zip((2, 1, 0), count_cols)
            )
        )
        .filter(_has_two_consecutive_declines())
    )


def _has_two_consecutive_declines() -> Column:
    prev_count = F.col("prev_order_count")
    return (F.col("order_count") < prev_count) & (
        prev_count < F.col("prev_prev_order_count")
    )

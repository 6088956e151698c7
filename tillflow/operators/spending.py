"""Weekly net spend aggregations. Expects reportable rows: complete records with ``total_amount``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import safe_divide
from tillflow.functions.periods import week_start


def weekly_spending(df: DataFrame) -> DataFrame:
    """Sum spend per customer and ISO week number, combining the same week number across years."""
    return df.groupBy("customer_id", F.weekofyear("order_date").alias("week")).agg(
        F.sum("total_amount").alias("weekly_spending")
    )


def calendar_weekly_spending(df: DataFrame) -> DataFrame:
    """Return the row count and spend per customer and calendar week, with the ISO year and week number."""
    weekly_df = df.groupBy(
        "customer_id", week_start("order_date").alias("week_start")
    ).agg(
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("weekly_spending"),
    )
    thursday = F.date_add("week_start", 3)
    return weekly_df.select(
        "customer_id",
        "week_start",
        F.year(thursday).alias("iso_year"),
        F.weekofyear(thursday).alias("week"),
        "order_count",
        "weekly_spending",
    )


def weekly_spending_trend(df: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Return each customer's weekly spend, gap-filled with 0, with the week-over-week change and a moving average.

    The series runs from the customer's first to last active week. The windows operate on one row per week,
    so they are unaffected by skew in the number of transactions per customer.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("week_start")
    active_weeks_df = (
        calendar_weekly_spending(df)
        .withColumnRenamed("week_start", "active_week")
        .withColumn(
            "next_active_week",
            F.lead("active_week").over(customer_window.orderBy("active_week")),
        )
    )
    weeks_covered = F.coalesce(
        F.datediff("next_active_week", "active_week") / 7, F.lit(1)
    ).cast("int")
    gap_filled_df = active_weeks_df.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), weeks_covered - 1))
    ).select(
        "customer_id",
        F.date_add("active_week", F.col("gap") * 7).alias("week_start"),
        F.when(F.col("gap") == 0, F.col("weekly_spending"))
        .otherwise(0)
        .alias("weekly_spending"),
    )
    spend = F.col("weekly_spending")
    moving_window = customer_window.rowsBetween(1 - window_weeks, Window.currentRow)
    return gap_filled_df.withColumns(
        {
            "change": spend - F.lag(spend).over(customer_window),
            f"average_{window_weeks}_weeks": safe_divide(
                F.sum(spend).over(moving_window), F.count("*").over(moving_window)
            ),
        }
    )


def weekly_top_customers(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each calendar week's ``top_n`` spenders and their share of its revenue; ties go to the smaller id.

    Filtering on the rank immediately lets each task keep only its local top N rows per week before
    the shuffle. The weekly total is therefore a separate aggregation rather than a second window.
    """
    weekly_df = calendar_weekly_spending(df).select(
        "week_start", "customer_id", "weekly_spending"
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("weekly_spending"), "customer_id"
    )
    top_customers_df = weekly_df.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top_n)
    totals_df = weekly_df.groupBy("week_start").agg(
        F.sum("weekly_spending").alias("week_total")
    )
    return top_customers_df.join(totals_df, "week_start").select(
        "week_start",
        "position",
        "customer_id",
        "weekly_spending",
        safe_divide(F.col("weekly_spending"), F.col("week_total")).alias("share"),
    )

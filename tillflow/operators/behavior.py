"""Customer behavior metrics: orders, spend and product variety, per customer and over time.

The input is the reportable table: complete rows with ``total_amount``. Exact distinct counts use
Spark's built-in aggregation, which deduplicates in a shuffle on (customer, value), so a high-volume
customer is spread across all tasks.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import safe_divide
from tillflow.functions.periods import month_index, month_start, week_start
from tillflow.operators.declines import count_declining_months, counts_by_month_number
from tillflow.operators.quantiles import attach_statistics, exact_quantiles
from tillflow.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches stay in a compact list representation.
_SKETCH_BITS = 14


def _hll_sketch(col_name: str) -> Column:
    # Hash first, because HLL sketches do not support decimals and ignore empty strings.
    return F.hll_sketch_agg(F.xxhash64(col_name), _SKETCH_BITS)


def customer_behavior(rows: DataFrame, product_column: str = "price") -> DataFrame:
    """Return each customer's distinct transaction count, net spend and distinct count of ``product_column``.

    Exports may not include a product name, so price is the default proxy for the product.
    """
    return rows.groupBy("customer_id").agg(
        F.count_distinct("transaction_id").alias("total_orders"),
        F.sum("total_amount").alias("total_spent"),
        F.count_distinct(product_column).alias("unique_products"),
    )


def approx_customer_behavior(
    rows: DataFrame, product_column: str = "price"
) -> DataFrame:
    """Approximate ``customer_behavior`` using HLL sketches for both distinct counts, in a single shuffle."""
    return rows.groupBy("customer_id").agg(
        F.hll_sketch_estimate(_hll_sketch("transaction_id")).alias("total_orders"),
        F.sum("total_amount").alias("total_spent"),
        F.hll_sketch_estimate(_hll_sketch(product_column)).alias("unique_products"),
    )


def approx_active_customers(rows: DataFrame, span_weeks: int = 4) -> DataFrame:
    """Return the row count and estimated weekly and rolling active customers for each calendar week with data.

    The input is scanned once to build a sketch per week. The rolling count is the union of the sketches
    for the ``span_weeks`` weeks ending with that week.
    """
    weekly_sketches = rows.groupBy(week_start("order_date").alias("own_week")).agg(
        F.count("*").alias("rows"), _hll_sketch("customer_id").alias("customers")
    )
    is_current_week = F.col("weeks_later") == 0
    return (
        weekly_sketches.withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(span_weeks - 1)))
        )
        .groupBy(F.date_add("own_week", F.col("weeks_later") * 7).alias("week_start"))
        .agg(
            F.sum(F.when(is_current_week, F.col("rows"))).alias("order_count"),
            F.max(F.when(is_current_week, F.hll_sketch_estimate("customers"))).alias(
                "active_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                f"active_{span_weeks}_weeks"
            ),
        )
        .filter(F.col("order_count").isNotNull())
    )


def cohort_retention(rows: DataFrame) -> DataFrame:
    """Return monthly activity and retention for cohorts defined by the month of first purchase."""
    customer_months = rows.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("total_spent"))
    cohorts = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("order_count").alias("order_count"),
            F.sum("total_spent").alias("total_spent"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn(
        "retention", safe_divide(F.col("active_customers"), cohort_size)
    )


def rfm_scores(rows: DataFrame, scoring_date: date, num_bins: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and monetary value before ``scoring_date`` from 1 to ``num_bins``.

    If w of n customers are strictly worse, the score is 1 + floor(num_bins * w / n). This equals one plus
    the number of exact quantiles at 1/num_bins, 2/num_bins, ... that the customer exceeds, which avoids a
    global ranking. Customer metrics are materialized to a scratch table because they are read three times.
    """
    customers = materialize(
        rows.filter(F.col("order_date") < F.lit(scoring_date))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(scoring_date), F.max(F.to_date("order_date"))).alias(
                "recency_days"
            ),
            F.count_distinct("transaction_id").alias("total_orders"),
            F.sum("total_amount").alias("total_spent"),
        ),
        "rfm",
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.col("total_spent"),
    }
    quantiles = {f"step_{i}": Fraction(i, num_bins) for i in range(1, num_bins)}
    unpivoted_df = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    cut_points = exact_quantiles(
        unpivoted_df, "merit", quantiles, by=["score"], few_groups=True
    ).agg(
        *(
            F.max(F.when(F.col("score") == name, F.array(*quantiles))).alias(
                f"{name}_cuts"
            )
            for name in metrics
        )
    )
    score_cols = [
        sum(
            (
                (metric > F.col(f"{name}_cuts")[i]).cast("int")
                for i in range(len(quantiles))
            ),
            F.lit(1),
        ).alias(name)
        for name, metric in metrics.items()
    ]
    return attach_statistics(customers, cut_points).select(
        *customers.columns, *score_cols
    )


def customer_scorecard(clean_df: DataFrame, threshold_df: DataFrame) -> DataFrame:
    """Return behavior metrics, a declining-orders flag and suspect transaction totals per non-null customer id.

    ``threshold_df`` has a single row whose ``threshold`` is the amount above which a transaction is suspect.
    The flags are aggregated separately, because the distinct aggregation would carry them with every id and
    price. Both results are partitioned by customer, so the join needs no extra shuffle.
    """
    rows = clean_df.filter(F.col("customer_id").isNotNull())
    is_suspect = F.col("total_amount") > F.col("threshold")
    flags = (
        attach_statistics(rows, threshold_df.select("threshold"))
        .groupBy("customer_id")
        .agg(
            (count_declining_months(counts_by_month_number()) > 0).alias(
                "is_declining"
            ),
            F.count_if(is_suspect).alias("suspect_count"),
            F.sum(F.when(is_suspect, F.col("total_amount")).otherwise(0)).alias(
                "suspect_amount"
            ),
        )
    )
    return customer_behavior(rows).join(flags, "customer_id")

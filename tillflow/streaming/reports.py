"""Customer reports maintained incrementally from a stream of typed transactions.

Each report is a streaming aggregation whose changed groups are upserted. Rows are partially aggregated
before the shuffle, and the size of a state row does not grow with a customer's transaction count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.cleaning import drop_incomplete, build_reportable_table
from tillflow.operators.declines import count_declining_months, counts_by_month_number
from tillflow.operators.spending import weekly_spending
from tillflow.sources.store import Table
from tillflow.streaming.deduplication import deduplicate_by_key
from tillflow.streaming.runner import start_table_sink

WEEKLY_SPENDING = Table(
    "weekly_spending",
    "customer_id string, week int, weekly_spending decimal(38,4)",
    key=("customer_id", "week"),
)
CUSTOMER_BEHAVIOR = Table(
    "customer_behavior",
    "customer_id string, total_orders bigint, total_spent decimal(38,4), unique_products bigint",
    key=("customer_id",),
)
DECLINING_CUSTOMERS = Table(
    "declining_customers",
    "customer_id string, declining_months int",
    key=("customer_id",),
    live="declining_months > 0",
)


def start_weekly_spending(
    transactions: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``WEEKLY_SPENDING``. Week numbers are aggregated across years, so a week's total is never final."""
    return start_table_sink(
        weekly_spending(build_reportable_table(transactions)),
        folder,
        WEEKLY_SPENDING,
        interval,
    )


def start_customer_behavior(
    transactions: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``CUSTOMER_BEHAVIOR`` with exact distinct counts.

    Structured Streaming does not support distinct aggregations, so transaction IDs and prices are
    deduplicated per customer and then counted. The deduplication state is keyed by customer and value,
    which avoids skew by spreading a high-volume customer across all partitions.
    """
    reportable_df = build_reportable_table(transactions)
    value_structs = F.array(
        F.struct(
            F.col("transaction_id"),
            F.lit(None).cast(reportable_df.schema["price"].dataType).alias("price"),
        ),
        F.struct(F.lit(None).cast("string").alias("transaction_id"), F.col("price")),
    )
    distinct_values_df = deduplicate_by_key(
        reportable_df.select("customer_id", F.inline(value_structs)),
        ["customer_id", "transaction_id", "price"],
    )
    behavior_df = (
        distinct_values_df.unionByName(
            reportable_df.select("customer_id", "total_amount"),
            allowMissingColumns=True,
        )
        .groupBy("customer_id")
        .agg(
            F.count("transaction_id").alias("total_orders"),
            F.sum("total_amount").alias("total_spent"),
            F.count("price").alias("unique_products"),
        )
    )
    return start_table_sink(behavior_df, folder, CUSTOMER_BEHAVIOR, interval)


def start_declining_customers(
    transactions: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``DECLINING_CUSTOMERS``. State is 12 monthly counts per customer, and a flag can be retracted."""
    monthly_counts_df = (
        drop_incomplete(transactions)
        .groupBy("customer_id")
        .agg(counts_by_month_number().alias("counts"))
    )
    declines_df = monthly_counts_df.select(
        "customer_id", count_declining_months(F.col("counts")).alias("declining_months")
    )
    return start_table_sink(declines_df, folder, DECLINING_CUSTOMERS, interval)

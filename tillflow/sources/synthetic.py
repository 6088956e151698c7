"""Synthetic transaction data and fault injection for testing jobs at any scale."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.draws import (
    scale_to_decimal_range,
    uniform,
    scale_to_integer_range,
)
from tillflow.schemas import DISCOUNT_TYPE

# Defaults for generated data: ID formats, value ranges, fault rate and fault tokens.
TRANSACTION_ID_PREFIX = "TXN_"
TRANSACTION_ID_DIGITS = 7
CUSTOMER_ID_PREFIX = "STD_"
DAY_RANGE = (0, 730)
PRICE_RANGE = (10, 1000)
QUANTITY_RANGE = (1, 10)
DISCOUNT_RANGE = (0, 0.5)
FAULT_RATE = 0.1
FAULT_TOKENS = {"price": "INVALID", "quantity": "NaN"}

DEFAULT_START = datetime(2024, 1, 1, 9, 30)
_ROWS_PER_TASK = 2_000_000


def generate_transactions(
    spark: SparkSession,
    row_count: int,
    *,
    customer_id: int = 1,
    customers: int = 1,
    seed: int = 0,
    start: datetime = DEFAULT_START,
) -> DataFrame:
    """Generate ``row_count`` typed transactions, each dated a whole number of days after ``start``.

    Customer IDs are drawn from ``customers`` consecutive values starting at ``customer_id``. Each row depends
    only on its index and the arguments, so the output is deterministic on any cluster.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )

    def sample_uniform(salt: str):
        return uniform(seed, salt, F.col("id"))

    id_str = F.col("id").cast("string")
    padded_id = F.lpad(
        id_str, F.greatest(F.length(id_str), F.lit(TRANSACTION_ID_DIGITS)), "0"
    )
    customer_number = (
        scale_to_integer_range(sample_uniform("customer"), 0, customers - 1)
        + customer_id
    )
    day_offset = scale_to_integer_range(sample_uniform("day"), *DAY_RANGE).cast("int")
    return spark.range(row_count, numPartitions=num_partitions).select(
        F.concat(F.lit(TRANSACTION_ID_PREFIX), padded_id).alias("transaction_id"),
        F.concat(F.lit(CUSTOMER_ID_PREFIX), customer_number.cast("string")).alias(
            "customer_id"
        ),
        (
            F.lit(start.isoformat()).cast("timestamp_ntz")
            + F.make_dt_interval(day_offset)
        ).alias("order_date"),
        scale_to_decimal_range(sample_uniform("price"), *PRICE_RANGE).alias("price"),
        scale_to_integer_range(sample_uniform("quantity"), *QUANTITY_RANGE)
        .cast("int")
        .alias("quantity"),
        scale_to_decimal_range(sample_uniform("discount"), *DISCOUNT_RANGE)
        .cast(DISCOUNT_TYPE)
        .alias("discount"),
    )


def inject_faults(
    transactions: DataFrame, *, rate: float = FAULT_RATE, seed: int = 0
) -> DataFrame:
    """Corrupt either the price or the quantity, never both, in a fraction ``rate`` of the rows.

    Both columns are cast to string, and ``fault`` holds the corrupted column's name or ``none``. Rows are
    selected by a hash of all columns, so the result is independent of row order and partitioning.
    """
    columns = [transactions[name] for name in transactions.columns]
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    random_value = uniform(
        seed, "fault", *columns, *(column.isNull() for column in columns)
    )
    labeled_df = transactions.withColumn(
        "fault",
        F.when(random_value < rate / 2, "price")
        .when(random_value < rate, "quantity")
        .otherwise("none"),
    )
    return labeled_df.withColumns(
        {
            name: F.when(F.col("fault") == name, token).otherwise(
                F.col(name).cast("string")
            )
            for name, token in FAULT_TOKENS.items()
        }
    )

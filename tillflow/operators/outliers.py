"""Detect unusually large or small transactions, overall or per customer, product or month.

Expects typed rows with ``total_amount``; null amounts are ignored. Medians and quartiles are exact
by default, so a rerun flags the same rows on any cluster. Passing ``relative_error``, where supported,
saves a pass by using approximate quantiles with that relative rank error.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import safe_divide
from tillflow.functions.periods import month_start
from tillflow.operators.products import PRODUCT_KEY, named_products
from tillflow.operators.quantiles import (
    HALF,
    QUARTILES,
    approximate_quantiles,
    attach_statistics,
    exact_quantiles,
    rank_distinct_values,
    with_group_median,
)
from tillflow.operators.skew import lookup_join
from tillflow.sources.literals import create_literal_df
from tillflow.sources.scratch import materialize

# A suspect transaction exceeds 5x the median; an outlier is more than 1.5x the IQR below Q1 or above Q3.
SUSPECT_MULTIPLIER = 5
FENCE_FACTOR = Decimal("1.5")

_TRIMMING_ROUND_SCHEMA = (
    "round int, amount_count bigint, q1 decimal(38,8), q3 decimal(38,8), "
    "lower_fence decimal(38,8), upper_fence decimal(38,8), removed bigint"
)


def amount_quartiles(df: DataFrame, relative_error: float | None = None) -> DataFrame:
    """Return one row with ``amount_count, q1, median, q3``. The quartiles are null if there are no amounts."""
    return _amount_quantiles(df, QUARTILES, relative_error).withColumnRenamed(
        "value_count", "amount_count"
    )


def with_iqr_and_threshold(
    quartiles: DataFrame, multiplier: float = SUSPECT_MULTIPLIER
) -> DataFrame:
    """Add the interquartile range ``iqr`` and the suspect ``threshold`` to ``quartiles``."""
    return quartiles.withColumns(
        {
            "iqr": F.col("q3") - F.col("q1"),
            "threshold": _scale_column(multiplier, "median"),
        }
    )


def suspect_threshold(
    df: DataFrame,
    multiplier: float = SUSPECT_MULTIPLIER,
    relative_error: float | None = None,
) -> DataFrame:
    """Return one row with ``threshold``: ``multiplier`` times the median amount, or null if there are no amounts."""
    return _median_amount(df, relative_error).select(
        _scale_column(multiplier, "median").alias("threshold")
    )


def filter_above_threshold(
    df: DataFrame, threshold: Column | Decimal | float
) -> DataFrame:
    """Return the rows whose amount is strictly above ``threshold``."""
    return df.filter(F.col("total_amount") > threshold)


def suspect_transactions(
    df: DataFrame, multiplier: float = SUSPECT_MULTIPLIER
) -> DataFrame:
    """Return the rows above ``multiplier`` times the overall median amount."""
    return filter_above_threshold(df, suspect_threshold(df, multiplier).scalar())


def largest_transactions(df: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` rows by amount, ranked in ``position``. The other columns break ties."""
    tie_breakers = [
        F.asc_nulls_last(name) for name in df.columns if name != "total_amount"
    ]
    sort_order = [F.desc("total_amount"), *tie_breakers]
    top_df = (
        df.filter(F.col("total_amount").isNotNull()).orderBy(*sort_order).limit(count)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def iqr_outliers(
    df: DataFrame, factor: Decimal = FENCE_FACTOR, relative_error: float | None = None
) -> DataFrame:
    """Return the rows outside the IQR fences, with their ``side`` (``low`` or ``high``), ``q1`` and ``q3``."""
    amount = F.col("total_amount")
    lower, upper = _iqr_fences(F.col("q1"), F.col("q3"), factor)
    with_quartiles = attach_statistics(
        df, amount_quartiles(df, relative_error).select("q1", "q3")
    )
    return with_quartiles.filter((amount < lower) | (amount > upper)).select(
        *df.columns,
        F.when(amount < lower, "low").otherwise("high").alias("side"),
        "q1",
        "q3",
    )


def trim_outliers(df: DataFrame, factor: Decimal = FENCE_FACTOR) -> DataFrame:
    """Iteratively remove IQR outliers until none remain and return one summary row per round. Runs eagerly.

    The remaining amounts always form a contiguous range of ranks, so the transactions are scanned once into a
    scratch table of ranked amounts. Each round then needs two lookups: the amounts at the quartile ranks, and
    the rank range within the fences.
    """
    ranked = materialize(rank_distinct_values(df, "total_amount"), "ranked-amounts")
    amount = F.col("total_amount")
    first_rank = F.col("first_rank")
    last_rank = F.col("last_rank")

    def get_rank_range(condition: Column) -> tuple[int, int]:
        return ranked.filter(condition).agg(F.min(first_rank), F.max(last_rank)).first()

    def contains_rank(rank: int) -> Column:
        return (first_rank <= rank) & (last_rank >= rank)

    rounds = []
    min_rank, max_rank = get_rank_range(F.lit(True))
    while min_rank is not None:
        count = max_rank - min_rank + 1
        q1_rank, q3_rank = (
            min_rank - 1 + math.ceil(count * QUARTILES[name]) for name in ("q1", "q3")
        )
        quartiles = sorted(
            row.total_amount
            for row in ranked.filter(
                contains_rank(q1_rank) | contains_rank(q3_rank)
            ).collect()
        )
        q1, q3 = quartiles[0], quartiles[-1]
        lower, upper = _iqr_fences(q1, q3, factor)
        min_rank, max_rank = get_rank_range(
            amount.between(lower, upper)
            & (first_rank >= min_rank)
            & (last_rank <= max_rank)
        )
        removed = count - (max_rank - min_rank + 1)
        rounds.append((len(rounds) + 1, count, q1, q3, lower, upper, removed))
        if removed == 0:
            break
    return create_literal_df(df.sparkSession, rounds, _TRIMMING_ROUND_SCHEMA)


def customer_relative_suspects(
    df: DataFrame, multiplier: float = SUSPECT_MULTIPLIER
) -> DataFrame:
    """Return the rows above ``multiplier`` times their customer's median amount, added as ``customer_median``."""
    with_median = with_group_median(
        df, "customer_id", "total_amount", "customer_median"
    )
    return filter_above_threshold(
        with_median, _scale_column(multiplier, "customer_median")
    )


def product_price_outliers(
    df: DataFrame, multiplier: float = SUSPECT_MULTIPLIER
) -> DataFrame:
    """Return the rows priced above ``multiplier`` times their product's ``median_price``.

    A product has few distinct prices, so the medians are computed from counts per product and price. The
    transactions themselves are not shuffled as long as the medians are small enough to broadcast.
    """
    priced = named_products(df.filter(F.col("price").isNotNull()))
    price_counts = priced.groupBy(PRODUCT_KEY, "price").count()
    medians = exact_quantiles(
        price_counts, "price", {"median_price": HALF}, by=[PRODUCT_KEY], weight="count"
    )
    medians = materialize(medians.select(PRODUCT_KEY, "median_price"), "median-prices")
    return lookup_join(priced, medians, PRODUCT_KEY).filter(
        F.col("price") > _scale_column(multiplier, "median_price")
    )


def monthly_suspect_rates(
    df: DataFrame, multiplier: float = SUSPECT_MULTIPLIER
) -> DataFrame:
    """Return each calendar month's median and its suspect counts against the monthly and overall thresholds.

    All medians are computed in the same two passes and materialized to a scratch table before the rows are counted.
    """
    month = F.col("month")
    amount = F.col("total_amount")
    amounts = df.select(month_start("order_date").alias("month"), amount)
    # As in a rollup, each amount belongs to its own month, if any, and to a null month for the overall median.
    exploded = amounts.withColumn(
        "month", F.explode(F.array_distinct(F.array(month, F.lit(None))))
    )
    medians = exact_quantiles(
        exploded, "total_amount", {"month_median": HALF}, by=["month"], few_groups=True
    )
    medians = materialize(medians, "medians")
    overall_threshold = medians.filter(month.isNull()).select(
        _scale_column(multiplier, "month_median").alias("threshold")
    )
    # There is only one median per calendar month, so the table is small enough to broadcast.
    with_stats = attach_statistics(
        amounts.join(F.broadcast(medians), "month"), overall_threshold
    )
    monthly_stats = with_stats.groupBy("month").agg(
        F.count(amount).alias("amount_count"),
        F.max("month_median").alias("month_median"),
        F.count_if(amount > _scale_column(multiplier, "month_median")).alias(
            "month_suspects"
        ),
        F.count_if(amount > F.col("threshold")).alias("overall_suspects"),
    )
    return monthly_stats.withColumn(
        "overall_rate", safe_divide(F.col("overall_suspects"), F.col("amount_count"))
    )


def suspect_multiplier_sweep(
    df: DataFrame, multipliers: Sequence[int] = range(2, 11)
) -> DataFrame:
    """Return each multiplier's threshold and the row count, distinct non-null customers and total amount it flags.

    The median is computed eagerly. All multipliers then share one pass over the rows above the lowest threshold.
    """
    amount = F.col("total_amount")
    median = F.lit(_median_amount(df).first().median).cast(
        df.schema["total_amount"].dataType
    )
    thresholds = {multiplier: median * multiplier for multiplier in multipliers}
    customer_totals = (
        filter_above_threshold(df, F.array_min(F.array(*thresholds.values())))
        .groupBy("customer_id")
        .agg(
            *(
                F.count_if(amount > threshold).alias(f"rows_{m}")
                for m, threshold in thresholds.items()
            ),
            *(
                F.sum(F.when(amount > threshold, amount)).alias(f"amount_{m}")
                for m, threshold in thresholds.items()
            ),
        )
    )
    summaries = [
        F.struct(
            F.lit(m).alias("multiplier"),
            threshold.alias("threshold"),
            F.coalesce(F.sum(f"rows_{m}"), F.lit(0)).alias("suspect_count"),
            F.count(F.when(F.col(f"rows_{m}") > 0, F.col("customer_id"))).alias(
                "customers"
            ),
            F.coalesce(F.sum(f"amount_{m}"), F.lit(0)).alias("suspect_amount"),
        )
        for m, threshold in thresholds.items()
    ]
    return customer_totals.agg(F.array(*summaries).alias("lines")).select(
        F.inline("lines")
    )


def _median_amount(df: DataFrame, relative_error: float | None = None) -> DataFrame:
    return _amount_quantiles(df, {"median": HALF}, relative_error)


def _amount_quantiles(
    df: DataFrame, probabilities: dict, relative_error: float | None
) -> DataFrame:
    if relative_error is None:
        return exact_quantiles(df, "total_amount", probabilities)
    return approximate_quantiles(df, "total_amount", probabilities, relative_error)


def _scale_column(multiplier: float, col_name: str) -> Column:
    return F.col(col_name) * F.lit(Decimal(str(multiplier)))


def _iqr_fences(q1, q3, factor: Decimal):
    """Return the lower and upper IQR fences. Accepts columns or plain numbers."""
    margin = (q3 - q1) * factor
    return q1 - margin, q3 + margin

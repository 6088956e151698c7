"""Roll up the behaviour measures to all reporting levels at once.

Two distinct counts over six grouping sets would shuffle every row twelve times. Instead, each customer's transaction
ids and prices are reduced to bitmaps of the months in which they occur, and these are merged into overall bitmaps.
A value then contributes to the monthly count in each of its months, to the yearly count in its first month of each
year, and to the all-time count in its first month overall. Like spend, these contributions are additive, so only a
monthly table is rolled up. Every aggregate has a fixed-width buffer and stays within whole-stage codegen.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.sources.parallelism import aggregate_in_bounded_tasks

_DISTINCT_COUNTS = {"total_orders": "transaction_id", "unique_products": "price"}
_MEASURES = ("total_orders", "total_spent", "unique_products")
# Each unpivoted row populates one of these columns. Spend rows use the month index as their value.
_VALUE_COLUMNS = (*_DISTINCT_COUNTS.values(), "spent_in")
# Exactly five years, so that no year spans two bitmap words.
_MONTHS_PER_BITMAP_WORD = 60


def order_years(df: DataFrame) -> list[int]:
    """Return the distinct years that have orders. Scans only one column if the table is unfiltered."""
    return [
        year
        for (year,) in df.select(F.year("order_date").alias("year"))
        .dropna()
        .distinct()
        .collect()
    ]


def spending_rollup(df: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Aggregate per customer and overall, by month, year and all time; ``level`` identifies the grouping set.

    Expects reportable rows. Columns outside a level's grouping set are null. Bitmaps have one bit per month
    of ``years``, which must include all ``order_years``; if omitted, a separate job computes them.
    A large input is rolled up eagerly by ``aggregate_in_bounded_tasks``.
    """
    years = sorted(set(order_years(df) if years is None else years))
    years_array = F.lit(years).cast("array<int>")
    bitmap_cols = [
        f"months_{i}"
        for i in range(max(12 * len(years) - 1, 0) // _MONTHS_PER_BITMAP_WORD + 1)
    ]
    merge_aggs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("total_spent").alias("total_spent"),
    ]
    merge_aggs += [F.bit_or(name).alias(name) for name in bitmap_cols]
    # Both branches read the same columns, so Spark reuses the exchange. A null customer_id marks the overall rows.
    per_customer_df = (
        _unpivot_values(df, years_array, bitmap_cols)
        .groupBy("customer_id", *_VALUE_COLUMNS)
        .agg(*merge_aggs)
    )
    contributions_df = _compute_monthly_contributions(
        per_customer_df.unionByName(
            per_customer_df.groupBy(*_VALUE_COLUMNS).agg(*merge_aggs),
            allowMissingColumns=True,
        ),
        bitmap_cols,
    )
    monthly_df = contributions_df.groupBy("customer_id", "slot").agg(
        *(F.sum(name).alias(name) for name in contributions_df.columns[2:])
    )

    year = F.get(years_array, _integer_divide("slot", 12))
    month = F.col("slot") % 12 + 1
    null_int = F.lit(None).cast("int")
    period_contributions = F.array(
        _period_contribution("month", "customer_month", year, month),
        _period_contribution("year", "customer_year", year, null_int),
        _period_contribution("total", "customer", null_int, null_int),
    )
    rollup_df = (
        monthly_df.select(F.inline(period_contributions))
        .groupBy("level", "customer_id", "year", "month")
        .agg(*(F.sum(measure).alias(measure) for measure in _MEASURES))
    )
    return aggregate_in_bounded_tasks(rollup_df, df, "rollup")


def _integer_divide(col_name: str, divisor: int) -> Column:
    return (F.col(col_name) / divisor).cast("int")


def _month_bitmask(month_index: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), month_index % _MONTHS_PER_BITMAP_WORD
    )


def _unpivot_values(
    df: DataFrame, years_array: Column, bitmap_cols: list[str]
) -> DataFrame:
    """Unpivot into id, price and spend rows, with the month index as ``first``, ``last`` and the only bit set."""
    year_position = F.array_position(years_array, F.year("order_date")).cast("int")
    month_index = F.col("slot")
    unknown_year_error = F.raise_error("An order lies outside the given years.")
    indexed_df = df.withColumn(
        "slot",
        F.when(
            year_position > 0, 12 * year_position + F.month("order_date") - 13
        ).otherwise(unknown_year_error),
    )
    bitmap_words = (
        F.when(
            _integer_divide("slot", _MONTHS_PER_BITMAP_WORD) == i,
            _month_bitmask(month_index),
        )
        .otherwise(0)
        .alias(name)
        for i, name in enumerate(bitmap_cols)
    )
    exploded_df = indexed_df.withColumns(
        {
            "spent_in": month_index,
            "kind": F.explode(F.lit(list(range(len(_VALUE_COLUMNS))))),
        }
    )
    return exploded_df.select(
        "customer_id",
        *(
            F.when(F.col("kind") == i, F.col(name)).alias(name)
            for i, name in enumerate(_VALUE_COLUMNS)
        ),
        F.when(
            F.col("kind") == _VALUE_COLUMNS.index("spent_in"), F.col("total_amount")
        ).alias("total_spent"),
        month_index.alias("first"),
        month_index.alias("last"),
        *bitmap_words,
    )


def _compute_monthly_contributions(
    values_df: DataFrame, bitmap_cols: list[str]
) -> DataFrame:
    """Return, per value and month, its spend or 0/1 flags for its first occurrence in the month, year and all time."""
    month_index = F.col("slot")
    bitmap_word = F.coalesce(
        *(
            F.when(_integer_divide("slot", _MONTHS_PER_BITMAP_WORD) == i, F.col(name))
            for i, name in enumerate(bitmap_cols)
        )
    )
    earlier_in_year = bitmap_word.bitwiseAND(
        _month_bitmask(month_index) - _month_bitmask(month_index - month_index % 12)
    )
    is_first_by_period = {
        "month": F.lit(True),
        "year": earlier_in_year == 0,
        "total": month_index == F.col("first"),
    }
    contributions = (
        (F.col(value_col).isNotNull() & is_first)
        .cast("int")
        .alias(f"{measure}_{period}")
        for measure, value_col in _DISTINCT_COUNTS.items()
        for period, is_first in is_first_by_period.items()
    )
    exploded_df = values_df.withColumn("slot", F.explode(F.sequence("first", "last")))
    return exploded_df.filter(
        bitmap_word.bitwiseAND(_month_bitmask(month_index)) != 0
    ).select("customer_id", "slot", "total_spent", *contributions)


def _period_contribution(
    period: str, customer_level: str, year: Column, month: Column
) -> Column:
    """Build a struct of one month's contribution to its enclosing ``period``."""
    return F.struct(
        F.when(F.col("customer_id").isNull(), period)
        .otherwise(customer_level)
        .alias("level"),
        "customer_id",
        year.alias("year"),
        month.alias("month"),
        "total_spent",
        *(F.col(f"{measure}_{period}").alias(measure) for measure in _DISTINCT_COUNTS),
    )

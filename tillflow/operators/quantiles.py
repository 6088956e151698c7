"""Exact quantiles computed without sorting or collecting an entire group.

The quantile at fraction p of n values is the value at ascending rank ceil(p * n); it is never
interpolated. The first pass builds a histogram of narrow logarithmic bins to locate the bin containing
each target rank. The second pass counts the distinct values in those bins only, and ranks them in
sub-bins so that no task sorts an entire bin. Both passes use partial aggregation before the shuffle,
and the result is independent of partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.running import running_totals
from tillflow.operators.skew import hot_key_condition
from tillflow.sources.scratch import materialize

HALF = Fraction(1, 2)
QUARTILES = {"q1": Fraction(1, 4), "median": HALF, "q3": Fraction(3, 4)}

# Bins are 0.2% wide, so 90,000 bins cover every 38-digit decimal. A bin's cardinality is bounded by the
# decimal's scale regardless of row count: at scale 4, it is at most twenty times the value itself.
_BINS_PER_LOG_UNIT = 512
# A task sorts either one sub-bin (slice) or one row per sub-bin. At scale 4, a sub-bin holds 5,000 distinct
# values near a million, and 5 million near a billion.
_SLICES_PER_BIN = 4096
_SUMMARIES_PER_CORE = 4


def value_bin(value_col: str, bins_per_log_unit: int = _BINS_PER_LOG_UNIT) -> Column:
    """Return the logarithmic bin index of a value. The index is monotonically non-decreasing in the value."""
    value = F.col(value_col).cast("double")
    return (F.signum(value) * F.log1p(F.abs(value)) * bins_per_log_unit).cast("int")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Mapping[str, Fraction],
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Return each group's ``value_count`` and one quantile column per entry of ``fractions``, each in (0, 1].

    Null values are ignored. Without ``by``, the result always has one row. ``weight`` names a column of
    frequency weights. Set ``few_groups`` only if the number of groups does not grow with the data: it
    broadcasts one row per group and fraction, which is always done when ``by`` is empty.
    """
    values_df = df.select(
        *by,
        F.col(value_col).alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
    )
    values_df = values_df.withColumn("_bin", value_bin("_value"))
    target_bins_df = _find_quantile_bins(values_df, fractions, by)

    # Use null-safe equality so that a null key forms its own group.
    join_condition = reduce(
        Column.__and__,
        (F.col(name).eqNullSafe(F.col(f"_target_{name}")) for name in (*by, "_bin")),
    )
    group_cols = (*by, "_name", "_count", "_rank")
    candidates_df = values_df.join(
        F.broadcast(target_bins_df) if few_groups or not by else target_bins_df,
        join_condition,
    )
    value_counts_df = candidates_df.groupBy(*group_cols, "_value").agg(_size())
    sub_bin = value_bin("_value", _BINS_PER_LOG_UNIT * _SLICES_PER_BIN)
    cumulative_df = running_totals(
        value_counts_df, "_value", sub_bin, ["_size"], by=group_cols
    )
    at_or_above_rank_df = cumulative_df.filter(F.col("_size") >= F.col("_rank"))
    return at_or_above_rank_df.groupBy(*by).agg(
        F.coalesce(F.max("_count"), F.lit(0)).alias("value_count"),
        *(
            F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name)
            for name in fractions
        ),
    )


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Mapping[str, Fraction],
    relative_error: float,
) -> DataFrame:
    """Approximate ungrouped ``exact_quantiles`` in one pass, with a rank error of at most ``relative_error``.

    A single task merges all partial summaries, so the input is coalesced to a few partitions per core at any size.
    """
    if not 0 < relative_error < 1:
        raise ValueError("The relative error must lie between 0 and 1.")
    probabilities = [float(fraction) for fraction in fractions.values()]
    estimates = F.percentile_approx(
        value_col, probabilities, math.ceil(1 / relative_error)
    )
    coalesced_df = df.coalesce(
        _SUMMARIES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    quantile_cols = (estimates[i].alias(name) for i, name in enumerate(fractions))
    return coalesced_df.agg(F.count(value_col).alias("value_count"), *quantile_cols)


def _find_quantile_bins(
    values_df: DataFrame, fractions: Mapping[str, Fraction], by: Sequence[str]
) -> DataFrame:
    """Return the target bin, the ``_rank`` within it and the group's ``_count`` per group and quantile ``_name``."""
    quantile_specs = (
        F.struct(
            F.lit(name).alias("_name"),
            F.lit(p.numerator).alias("_p"),
            F.lit(p.denominator).alias("_q"),
        )
        for name, p in fractions.items()
    )
    quantile_window = Window.partitionBy(*by, "_name")
    return (
        values_df.groupBy(*by, "_bin")
        .agg(_size())
        .select("*", F.inline(F.array(*quantile_specs)))
        .withColumn("_count", F.sum("_size").over(quantile_window))
        .withColumn(
            "_before",
            F.sum("_size").over(quantile_window.orderBy("_bin")) - F.col("_size"),
        )
        # Compute ceil(count * p / q) with integer arithmetic to avoid rounding errors.
        .withColumn("_rank", F.expr("(_count * _p + _q - 1) div _q - _before"))
        .filter(F.col("_rank").between(1, F.col("_size")))
        .select(
            *(F.col(name).alias(f"_target_{name}") for name in (*by, "_bin")),
            "_name",
            "_count",
            "_rank",
        )
    )


def _size() -> Column:
    return F.sum(
        F.when(F.col("_value").isNotNull(), F.col("_weight")).otherwise(0)
    ).alias("_size")


def rank_distinct_values(df: DataFrame, value_col: str) -> DataFrame:
    """Return each distinct non-null value with the 1-based ``first_rank`` and ``last_rank`` of its rows.

    Materialize the result when looking up many quantiles in sequence.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .count()
        .withColumn("last_rank", F.col("count"))
    )
    ranked_df = running_totals(
        counts_df, value_col, value_bin(value_col), ["last_rank"]
    )
    return ranked_df.select(
        value_col,
        (F.col("last_rank") - F.col("count") + 1).alias("first_rank"),
        "last_rank",
    )


def with_group_median(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exact median of ``value_col`` for each ``key_col`` group.

    Rows with a null key or value are dropped. Non-hot keys use one shuffle and a window. Hot keys are
    detected first by a small job and are not shuffled: their rows are materialized once to a scratch
    table, and their medians are computed from bins. The input is scanned at most three times.
    """
    df = df.filter(F.col(key_col).isNotNull() & F.col(value_col).isNotNull())
    is_hot = hot_key_condition(df, key_col)
    if is_hot is None:
        return _with_window_median(df, key_col, value_col, output_col)
    hot_df = materialize(df.filter(is_hot), "hot-rows")
    hot_medians_df = exact_quantiles(
        hot_df, value_col, {output_col: HALF}, by=[key_col], few_groups=True
    ).select(key_col, output_col)
    non_hot_df = _with_window_median(df.filter(~is_hot), key_col, value_col, output_col)
    return non_hot_df.unionByName(hot_df.join(F.broadcast(hot_medians_df), key_col))


def _with_window_median(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    group_window = Window.partitionBy(key_col)
    ordered_window = group_window.orderBy(value_col)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.withColumn(
            "_in_upper_half",
            F.row_number().over(ordered_window) * 2
            >= F.count("*").over(unbounded_window),
        )
        .withColumn(
            output_col,
            F.min(F.when(F.col("_in_upper_half"), F.col(value_col))).over(group_window),
        )
        .drop("_in_upper_half")
    )


def attach_statistics(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery that runs once."""
    with_stats_df = df.withColumn(
        "_statistics", stats_df.select(F.struct("*")).scalar()
    )
    return with_stats_df.withColumns(
        {name: F.col("_statistics")[name] for name in stats_df.columns}
    ).drop("_statistics")

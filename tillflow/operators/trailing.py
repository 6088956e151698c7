"""Per-customer order count and spend over a trailing time window ending at each transaction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.periods import MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_micros
from tillflow.operators.running import running_totals
from tillflow.operators.skew import hot_key_condition, lookup_join
from tillflow.sources.scratch import materialize

_MEASURES = ("trailing_orders", "trailing_spent")
_BLOCK_MICROS = 10 * MICROS_PER_MINUTE


def with_trailing_totals(rows: DataFrame, hours: int = 168) -> DataFrame:
    """Add the customer's row count and spend over the ``hours`` ending at each row's ``order_date``.

    The window excludes its start and includes its end, so it covers all rows with the same timestamp.
    Expects reportable rows. A small job first detects hot customer keys. Their rows are materialized
    once to a scratch table, and their totals are computed per timestamp and joined back.
    """
    window_micros = hours * MICROS_PER_HOUR
    timestamped_df = rows.withColumn("_at", epoch_micros(F.col("order_date")))
    is_hot = hot_key_condition(rows, "customer_id")
    if is_hot is None:
        return _trailing_totals_by_window(timestamped_df, window_micros).drop("_at")
    hot_df = materialize(timestamped_df.filter(is_hot), "hot-rows")
    hot_totals_df = materialize(
        _trailing_totals_from_deltas(hot_df, window_micros), "trailing-totals"
    )
    non_hot_df = _trailing_totals_by_window(
        timestamped_df.filter(~is_hot), window_micros
    )
    return non_hot_df.unionByName(
        lookup_join(hot_df, hot_totals_df, ["customer_id", "_at"])
    ).drop("_at")


def _trailing_totals_by_window(
    timestamped_df: DataFrame, window_micros: int
) -> DataFrame:
    # Spark recomputes a sliding frame for every row; subtracting two running totals is O(1) per row.
    customer_window = Window.partitionBy("customer_id").orderBy("_at")
    cumulative_window = customer_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = customer_window.rangeBetween(
        Window.unboundedPreceding, -window_micros
    )
    spend = F.sum("total_amount")
    return timestamped_df.withColumns(
        {
            "trailing_orders": F.count("*").over(cumulative_window)
            - F.count("*").over(expired_window),
            "trailing_spent": spend.over(cumulative_window)
            - F.coalesce(spend.over(expired_window), F.lit(0)),
        }
    )


def _trailing_totals_from_deltas(
    timestamped_df: DataFrame, window_micros: int
) -> DataFrame:
    """Compute trailing totals at each distinct timestamp without sending all of a customer's rows to one task.

    Each row emits a positive delta at its timestamp and a negative delta ``window_micros`` later. The
    totals are the running sum of these deltas, computed in ten-minute blocks.
    """

    def build_delta(offset_micros: int, sign: int):
        return F.struct(
            (F.col("_at") + offset_micros).alias("_at"),
            F.lit(sign).alias("trailing_orders"),
            (F.col("total_amount") * sign).alias("trailing_spent"),
        )

    deltas_df = (
        timestamped_df.select(
            "customer_id",
            F.inline(F.array(build_delta(0, 1), build_delta(window_micros, -1))),
        )
        .groupBy("customer_id", "_at")
        .agg(
            *(F.sum(name).alias(name) for name in _MEASURES),
            (F.max("trailing_orders") > 0).alias("_has_rows")
        )
    )
    totals_df = running_totals(
        deltas_df,
        "_at",
        F.floor(F.col("_at") / _BLOCK_MICROS),
        _MEASURES,
        by=["customer_id"],
    )
    return totals_df.filter("_has_rows").drop("_has_rows")

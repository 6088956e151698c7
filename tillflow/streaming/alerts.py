"""Alerts on unusually large amounts in the transaction feed. Amounts are parsed with the lenient rules."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.cleaning import lenient_amount, with_columns_no_pushdown
from tillflow.operators.outliers import (
    SUSPECT_MULTIPLIER,
    filter_above_threshold,
    suspect_threshold,
)
from tillflow.operators.quantiles import value_bin
from tillflow.sources.scratch import cached
from tillflow.sources.store import Store, Table, WriteFn
from tillflow.streaming.deduplication import deduplicate_deliveries
from tillflow.streaming.runner import start_store_job, start_table_sink

_DELIVERY_COLUMNS = ("delivery_id", "arrived_at", "transaction_id", "customer_id")

ALERTS = Table(
    "alerts",
    "delivery_id bigint, arrived_at timestamp_ntz, transaction_id string, customer_id string, "
    "total_amount decimal(30,4), threshold decimal(38,8)",
)
BASELINE_THRESHOLD = Table("threshold", "threshold decimal(38,8)")
DAILY_AMOUNTS = Table(
    "daily_amounts", "day date, bin int, amount_count bigint, largest decimal(30,4)"
)


def _compute_delivery_amounts(feed: DataFrame) -> DataFrame:
    amounts_df = with_columns_no_pushdown(feed, {"total_amount": lenient_amount()})
    return amounts_df.filter(F.col("total_amount").isNotNull()).select(
        *_DELIVERY_COLUMNS, "total_amount"
    )


def start_suspect_alerts(
    feed: DataFrame,
    history: DataFrame,
    folder: str,
    interval: str | None = None,
    *,
    multiplier: float = SUSPECT_MULTIPLIER,
) -> StreamingQuery:
    """Append each delivery above ``multiplier`` times the median amount of ``history`` to ``ALERTS`` exactly once.

    The threshold is computed on the first start and persisted, so a restart reuses it without rereading
    the history. Only alerts are deduplicated, which keeps the state small.
    """
    baseline_store = Store(history.sparkSession, f"{folder}/baseline")
    if baseline_store.last_commit() is None:
        with baseline_store.commit() as write:
            write(BASELINE_THRESHOLD, suspect_threshold(history, multiplier))
    threshold = F.lit(baseline_store.read(BASELINE_THRESHOLD).first().threshold).cast(
        "decimal(38,8)"
    )
    alerts_df = deduplicate_deliveries(
        filter_above_threshold(_compute_delivery_amounts(feed), threshold)
    ).withColumn("threshold", threshold)
    return start_table_sink(alerts_df, folder, ALERTS, interval)


def start_running_median_alerts(
    feed: DataFrame,
    folder: str,
    interval: str | None = None,
    *,
    multiplier: float = SUSPECT_MULTIPLIER,
) -> StreamingQuery:
    """Append each delivery above ``multiplier`` times the median amount of all prior days to ``ALERTS``.

    The threshold is updated per arrival day, not per micro-batch. ``DAILY_AMOUNTS`` stores a daily histogram with
    bins 0.2% wide, and the median is approximated by the largest amount in the median bin. The threshold therefore
    tracks price drift, never depends on later arrivals, and is independent of batch boundaries for a time-ordered
    feed. The first day has no threshold and raises no alerts. An out-of-order delivery is evaluated against the days
    before its own and contributes to the thresholds of deliveries processed after it. Alerts are never revised.
    """

    def process_batch(batch_df: DataFrame, store: Store, write: WriteFn) -> None:
        with cached(
            batch_df.withColumn("day", F.to_date("arrived_at"))
        ) as deliveries_df:
            agg_exprs = F.count("*").alias("amount_count"), F.max("total_amount").alias(
                "largest"
            )
            batch_histogram_df = write(
                DAILY_AMOUNTS,
                deliveries_df.groupBy(
                    "day", value_bin("total_amount").alias("bin")
                ).agg(*agg_exprs),
            )
            days = [
                row.day
                for row in batch_histogram_df.select("day")
                .distinct()
                .dropna()
                .collect()
            ]
            medians_df = _compute_prior_medians(
                store.read(DAILY_AMOUNTS).unionByName(batch_histogram_df), days
            )
            thresholds_df = medians_df.select(
                "day",
                (F.col("median") * multiplier).cast("decimal(38,8)").alias("threshold"),
            )
            write(
                ALERTS,
                filter_above_threshold(
                    deliveries_df.join(F.broadcast(thresholds_df), "day"),
                    F.col("threshold"),
                ),
            )

    return start_store_job(
        deduplicate_deliveries(_compute_delivery_amounts(feed)),
        folder,
        process_batch,
        interval,
    )


def _compute_prior_medians(daily_amounts_df: DataFrame, days: list[date]) -> DataFrame:
    """Return the ``median`` of all prior days for each of ``days``, omitting days with no prior data.

    Window sorts are bounded by the number of days and bins rather than by the number of deliveries.
    """
    target_days = F.lit(sorted(days)).cast("array<date>")
    cumulative_window = Window.partitionBy("bin").orderBy("first_served")
    # Index of the first target day that a row's counts apply to. Days that share an index are aggregated together.
    first_target_index = F.size(
        F.filter(target_days, lambda day: day <= F.col("day"))
    ).alias("first_served")
    bin_counts_df = (
        daily_amounts_df.filter(F.col("day").isNotNull())
        .groupBy("bin", first_target_index)
        .agg(
            F.sum("amount_count").alias("amount_count"),
            F.max("largest").alias("largest"),
        )
    )
    num_target_days = F.lead("first_served", 1, len(days)).over(
        cumulative_window
    ) - F.col("first_served")
    histograms_df = bin_counts_df.select(
        "bin",
        F.sum("amount_count").over(cumulative_window).alias("amount_count"),
        F.max("largest").over(cumulative_window).alias("largest"),
        F.slice(target_days, F.col("first_served") + 1, num_target_days).alias("days"),
    ).withColumn("day", F.explode("days"))
    day_window = Window.partitionBy("day")
    is_at_or_above_median = 2 * F.sum("amount_count").over(
        day_window.orderBy("bin")
    ) >= F.sum("amount_count").over(day_window)
    upper_half_df = histograms_df.withColumn("reached", is_at_or_above_median).filter(
        "reached"
    )
    return upper_half_df.groupBy("day").agg(F.min("largest").alias("median"))

"""Queries that run a streaming job to completion over an input table and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.segments import INITIAL_MODEL
from tillflow.queries.common import (
    cast_to_double,
    split_by_time,
    read_transactions_with_amount,
)
from tillflow.schemas import DATASET_SCHEMAS, TRANSACTION_COLUMNS
from tillflow.sources.dataset import read_table, stream_table
from tillflow.sources.scratch import create_scratch_folder
from tillflow.sources.store import Store
from tillflow.streaming import alerts, deliveries, reports, segments

StreamingJob = Callable[[DataFrame, str], StreamingQuery]

_FEED_TABLE = "transaction_feed"
_TYPED_TABLE = "typed_transactions"
_REPLAY_PARTS = 3


def _run_streaming_job(
    job: StreamingJob, spark: SparkSession, data_dir: str, table: str
) -> Store:
    output_dir = create_scratch_folder(spark, "stream")
    job(stream_table(spark, data_dir, table), output_dir).awaitTermination()
    return Store(spark, output_dir)


def _replay_in_time_order(
    job: StreamingJob, spark: SparkSession, data_dir: str, table: str, time_column: str
) -> Store:
    """Replay the table in chronological batches for an online learning job, resuming the job after each batch is written.

    Files within a batch are unordered, so each batch is read as a single micro-batch regardless of its size.
    """
    scratch_dir = create_scratch_folder(spark, "replay")
    for batch_df in split_by_time(
        read_table(spark, data_dir, table), time_column, _REPLAY_PARTS
    ):
        batch_df.write.mode("append").parquet(f"{scratch_dir}/inbox")
        stream_df = spark.readStream.schema(DATASET_SCHEMAS[table]).parquet(
            f"{scratch_dir}/inbox"
        )
        job(stream_df, f"{scratch_dir}/output").awaitTermination()
    return Store(spark, f"{scratch_dir}/output")


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated deliveries from the feed."""
    clean_df = _run_streaming_job(
        deliveries.start_cleaning, spark, data_dir, _FEED_TABLE
    ).read(deliveries.CLEAN_DELIVERIES)
    return cast_to_double(clean_df.drop("arrived_at", "product_name"), "total_amount")


def stream_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transaction in the feed."""
    latest_df = _run_streaming_job(
        deliveries.start_latest_transactions, spark, data_dir, _FEED_TABLE
    ).read(deliveries.LATEST_TRANSACTIONS)
    return latest_df.select(
        *TRANSACTION_COLUMNS,
        "delivery_id",
        "arrived_at",
        "first_arrived_at",
        "deliveries",
    )


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's reject rate and per-field failure counts by arrival hour."""
    return _run_streaming_job(
        deliveries.start_reject_rates, spark, data_dir, _FEED_TABLE
    ).read(deliveries.REJECT_RATES)


def stream_on_time_daily_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order totals from the feed. Transactions arriving over a week late are counted separately."""
    store = _run_streaming_job(
        deliveries.start_on_time_daily_spending, spark, data_dir, _FEED_TABLE
    )
    return cast_to_double(store.read(deliveries.DAILY_TOTALS), "total_amount")


def stream_weekly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net spend per customer and week number."""
    store = _run_streaming_job(
        reports.start_weekly_spending, spark, data_dir, _TYPED_TABLE
    )
    return cast_to_double(store.read(reports.WEEKLY_SPENDING), "weekly_spending")


def stream_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's net spend and exact distinct counts of orders and prices."""
    store = _run_streaming_job(
        reports.start_customer_behavior, spark, data_dir, _TYPED_TABLE
    )
    return cast_to_double(store.read(reports.CUSTOMER_BEHAVIOR), "total_spent")


def stream_declining_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose final monthly order counts show a decline, with the number of declining months."""
    return _run_streaming_job(
        reports.start_declining_customers, spark, data_dir, _TYPED_TABLE
    ).read(reports.DECLINING_CUSTOMERS)


def stream_suspect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per delivery whose amount exceeds five times the median of the typed transactions."""
    history_df = read_transactions_with_amount(spark, data_dir)
    store = _run_streaming_job(
        lambda df, output_dir: alerts.start_suspect_alerts(df, history_df, output_dir),
        spark,
        data_dir,
        _FEED_TABLE,
    )
    return cast_to_double(store.read(alerts.ALERTS), "total_amount", "threshold")


def stream_running_median_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per delivery whose amount exceeds five times the approximate median of the feed's prior days."""
    store = _replay_in_time_order(
        alerts.start_running_median_alerts, spark, data_dir, _FEED_TABLE, "arrived_at"
    )
    return cast_to_double(store.read(alerts.ALERTS), "total_amount", "threshold")


def stream_segment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's final totals and the segment assigned by ``INITIAL_MODEL``."""
    store = _run_streaming_job(
        lambda df, output_dir: segments.start_segment_assignment(
            df, INITIAL_MODEL, output_dir
        ),
        spark,
        data_dir,
        _TYPED_TABLE,
    )
    return cast_to_double(store.read(segments.SEGMENTS), "total_spent")


def stream_online_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's final totals and nearest centroid after monthly online updates to the centroids."""
    store = _replay_in_time_order(
        lambda df, output_dir: segments.start_online_segments(
            df, INITIAL_MODEL, output_dir
        ),
        spark,
        data_dir,
        _TYPED_TABLE,
        "order_date",
    )
    model = segments.load_current_model(store, INITIAL_MODEL)
    return cast_to_double(
        segments.read_online_segments(store, INITIAL_MODEL), "total_spent"
    ).withColumns(
        {
            "centre_orders": model.coordinate("total_orders"),
            "centre_spent": model.coordinate("total_spent"),
        }
    )

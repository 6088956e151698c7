"""Transaction feed reports, and tables loaded incrementally from the feed in two batches ordered by arrival time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import feed, history
from tillflow.plans import derived, feed_loads, history_loads
from tillflow.queries.common import cast_to_double, split_by_time, read_raw_transactions
from tillflow.schemas import TRANSACTION_COLUMNS
from tillflow.sources.dataset import read_table
from tillflow.sources.scratch import create_scratch_folder
from tillflow.sources.store import Store

BOOKS_CLOSED = datetime(2026, 2, 1)
BOOKS_AUDITED = datetime(2026, 3, 8)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_feed")


def _split_feed_into_loads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_time(_read_feed(spark, data_dir), "arrived_at", parts=2)


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored raw transactions, keeping the latest delivery per transaction ID."""
    scratch_dir = create_scratch_folder(spark, "transactions")
    feed_loads.init_transactions(read_raw_transactions(spark, data_dir), scratch_dir)
    for batch_df in _split_feed_into_loads(spark, data_dir):
        feed_loads.merge_deliveries(batch_df, scratch_dir)
    return feed_loads.read_transactions(spark, scratch_dir).select(
        *TRANSACTION_COLUMNS, "delivery_id"
    )


def incremental_weekly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored weekly spending report with new, late-arriving and corrected transactions."""
    scratch_dir = create_scratch_folder(spark, "weekly-report")
    feed_loads.init_weekly_report(read_raw_transactions(spark, data_dir), scratch_dir)
    for batch_df in _split_feed_into_loads(spark, data_dir):
        feed_loads.update_weekly_report(batch_df, scratch_dir)
    return cast_to_double(
        Store(spark, scratch_dir).read(feed_loads.WEEKLY_REPORT), "weekly_spending"
    )


def _build_history_store(spark: SparkSession, data_dir: str) -> str:
    scratch_dir = create_scratch_folder(spark, "history")
    history_loads.init_history(read_raw_transactions(spark, data_dir), scratch_dir)
    for batch_df in _split_feed_into_loads(spark, data_dir):
        history_loads.record_deliveries(batch_df, scratch_dir)
    return scratch_dir


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored version of each transaction with its validity interval (SCD Type 2)."""
    return history_loads.read_history(spark, _build_history_store(spark, data_dir))


def transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the transactions as of the start of 8 March 2026, read from the stored history."""
    return history_loads.read_as_of(
        spark, _build_history_store(spark, data_dir), BOOKS_AUDITED
    )


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly valid row counts and spend as of 1 February and 8 March 2026, with added and withdrawn counts."""
    return cast_to_double(
        history.monthly_restatement(
            transaction_history(spark, data_dir), BOOKS_CLOSED, BOOKS_AUDITED
        ),
        "earlier_spent",
        "later_spent",
    )


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined transaction with its status: repaired by a later valid delivery, or still open."""
    scratch_dir = create_scratch_folder(spark, "repairs")
    quarantined_df = derived.write_quarantine(
        read_raw_transactions(spark, data_dir), f"{scratch_dir}/quarantine"
    )
    outputs = derived.reprocess_quarantine(
        quarantined_df, _read_feed(spark, data_dir), scratch_dir
    )
    return cast_to_double(derived.repair_status(**outputs), "total_amount")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery latency by arrival date, to determine the lookback window for report refreshes."""
    return feed.late_arrival_report(_read_feed(spark, data_dir))


def corrected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per field, the raw transaction values that the feed's corrections fill in, clear or change."""
    return feed.summarize_field_corrections(
        read_raw_transactions(spark, data_dir), _read_feed(spark, data_dir)
    )

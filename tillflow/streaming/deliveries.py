"""Streaming jobs on the transaction feed: validation, latest versions, data quality metrics and daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.money import safe_divide
from tillflow.functions.periods import MICROS_PER_HOUR, hour_start
from tillflow.operators import cleaning
from tillflow.operators.feed import HOURS_PER_WEEK, delay_micros, delivery_record
from tillflow.schemas import TRANSACTION_FEED_SCHEMA
from tillflow.sources.scratch import cached, materialize
from tillflow.sources.store import Store, Table, WriteFn
from tillflow.streaming.deduplication import deduplicate_deliveries
from tillflow.streaming.runner import start_store_job, start_table_sink

CLEAN_DELIVERIES = Table(
    "clean",
    "delivery_id bigint, arrived_at timestamp_ntz, transaction_id string, customer_id string, order_date date, "
    "price decimal(12,2), quantity int, discount decimal(5,2), product_name string, order_timestamp timestamp, "
    "total_amount decimal(30,4), normalized_product_name string",
)
REJECTED_DELIVERIES = Table("quarantine", f"{TRANSACTION_FEED_SCHEMA}, reasons string")
LATEST_TRANSACTIONS = Table(
    "latest_transactions",
    f"{TRANSACTION_FEED_SCHEMA}, first_arrived_at timestamp_ntz, deliveries bigint",
    key=("transaction_id",),
)
REJECT_RATES = Table(
    "reject_rates",
    "hour_start timestamp_ntz, deliveries bigint, rejected bigint, bad_price bigint, bad_quantity bigint, "
    "bad_discount bigint, bad_date bigint, reject_rate double",
    key=("hour_start",),
)

_FIRST_DELIVERY_SCHEMA = (
    "transaction_id string, delivery_id bigint, arrived_at timestamp_ntz, customer_id string, "
    "order_date date, total_amount decimal(30,4), is_late boolean"
)
FIRST_DELIVERIES = Table(
    "first_deliveries", _FIRST_DELIVERY_SCHEMA, key=("transaction_id",)
)
LATE_TRANSACTIONS = Table(
    "late_transactions", _FIRST_DELIVERY_SCHEMA, key=("transaction_id",), live="is_late"
)
DAILY_TOTALS = Table(
    "daily_totals",
    "order_date date, order_count bigint, total_amount decimal(38,4), late_count bigint",
    key=("order_date",),
    live="order_count + late_count > 0",
)


def start_cleaning(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and strictly validate deliveries, appending each to ``CLEAN_DELIVERIES`` or ``REJECTED_DELIVERIES``."""

    def process_batch(batch_df: DataFrame, _: Store, write: WriteFn) -> None:
        with cached(batch_df):
            write(
                CLEAN_DELIVERIES,
                cleaning.build_clean_table(cleaning.cast_strict(batch_df)),
            )
            write(REJECTED_DELIVERIES, cleaning.quarantine(batch_df))

    return start_store_job(
        deduplicate_deliveries(feed), folder, process_batch, interval
    )


def start_latest_transactions(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each transaction's latest delivery into ``LATEST_TRANSACTIONS``, regardless of processing order."""
    latest_df = (
        deduplicate_deliveries(feed.filter(F.col("transaction_id").isNotNull()))
        .groupBy("transaction_id")
        .agg(
            F.max(delivery_record(feed)).alias("delivery"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.count("*").alias("deliveries"),
        )
        .select("transaction_id", "delivery.*", "first_arrived_at", "deliveries")
    )
    return start_table_sink(latest_df, folder, LATEST_TRANSACTIONS, interval)


def start_reject_rates(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``REJECT_RATES``: strict validation failures per arrival hour, in total and by field."""
    counter_fields = {
        "bad_price": "price",
        "bad_quantity": "quantity",
        "bad_discount": "discount",
        "bad_date": "order_date",
    }
    parsed_fields = cleaning.parse_strict_fields()
    failure_flags_df = feed.select(
        "delivery_id",
        hour_start("arrived_at").alias("hour_start"),
        *(
            parsed_fields[field].isNull().alias(name)
            for name, field in counter_fields.items()
        ),
    )
    hourly_rates_df = (
        deduplicate_deliveries(failure_flags_df)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.greatest(*counter_fields)).alias("rejected"),
            *(F.count_if(name).alias(name) for name in counter_fields),
        )
        .withColumn("reject_rate", safe_divide(F.col("rejected"), F.col("deliveries")))
    )
    return start_table_sink(hourly_rates_df, folder, REJECT_RATES, interval)


def start_on_time_daily_spending(
    feed: DataFrame,
    folder: str,
    interval: str | None = None,
    *,
    late_after_hours: int = HOURS_PER_WEEK,
) -> StreamingQuery:
    """Maintain ``DAILY_TOTALS`` and ``LATE_TRANSACTIONS`` from each transaction's first valid delivery.

    A transaction is late if that delivery arrived more than ``late_after_hours`` after the order. Late
    transactions are counted separately, so each day's total eventually becomes final. Lateness is derived from
    the delivery itself; a watermark would make it depend on when the delivery was processed. If an earlier
    delivery is processed after a later one, the later one's contribution is retracted.

    The streaming state tracks each transaction's first delivery and the batch that read it. Each batch therefore
    emits only new first deliveries, and stored rows are looked up only for the few that replace an existing one.
    """
    valid_df = cleaning.with_total_amount(
        cleaning.strict_valid(cleaning.cast_strict(feed))
    )
    flagged_df = valid_df.withColumn(
        "is_late", delay_micros() > late_after_hours * MICROS_PER_HOUR
    )
    # In a streaming query this is the micro-batch timestamp, which stays the same when the batch is replayed.
    batch_timestamp = F.current_timestamp()
    deliveries_df = flagged_df.select(
        *FIRST_DELIVERIES.columns, batch_timestamp.alias("read_in")
    ).dropna(subset="transaction_id")
    state_df = deliveries_df.groupBy("transaction_id").agg(
        F.min(delivery_record(deliveries_df)).alias("first"),
        (F.min("read_in") != F.max("read_in")).alias("replaces"),
    )
    changes_df = state_df.select("transaction_id", "first.*", "replaces").filter(
        F.col("read_in") == batch_timestamp
    )

    def process_batch(batch_df: DataFrame, store: Store, write: WriteFn) -> None:
        incoming_df = materialize(batch_df, "first-deliveries")
        replaced_df = materialize(
            store.read(FIRST_DELIVERIES, keys=incoming_df.filter("replaces")),
            "replaced",
        )
        upserted_df = write(FIRST_DELIVERIES, incoming_df)
        no_longer_late_df = upserted_df.filter(~F.col("is_late")).join(
            replaced_df.filter("is_late"), "transaction_id", "left_semi"
        )
        write(
            LATE_TRANSACTIONS,
            upserted_df.filter("is_late").unionByName(no_longer_late_df),
        )
        write(
            DAILY_TOTALS,
            store.add_to(DAILY_TOTALS, _compute_daily_deltas(upserted_df, replaced_df)),
        )

    return start_store_job(changes_df, folder, process_batch, interval)


def _compute_daily_deltas(upserted_df: DataFrame, replaced_df: DataFrame) -> DataFrame:
    signed_df = upserted_df.withColumn("sign", F.lit(1)).unionByName(
        replaced_df.withColumn("sign", F.lit(-1))
    )
    on_time_sign = F.when(F.col("is_late"), 0).otherwise(F.col("sign"))
    return signed_df.groupBy("order_date").agg(
        F.sum(on_time_sign).alias("order_count"),
        F.sum(F.col("total_amount") * on_time_sign.cast("tinyint")).alias(
            "total_amount"
        ),
        F.sum(F.col("sign") - on_time_sign).alias("late_count"),
    )

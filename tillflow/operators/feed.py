"""Operators for the transaction feed, whose deliveries insert, update or duplicate transactions.

Rows with the same ``delivery_id`` are duplicates. A transaction's deliveries are ordered by ``arrived_at``
and then by ``delivery_id``, regardless of read order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.parsing import to_utc_date, parse_utc_timestamp
from tillflow.functions.periods import MICROS_PER_HOUR, epoch_micros
from tillflow.operators.cleaning import strict_valid, cast_strict, with_total_amount
from tillflow.operators.skew import lookup_join
from tillflow.sources.scratch import materialize

DELIVERY_ORDER = ("arrived_at", "delivery_id")
HOURS_PER_WEEK = 168


def delivery_record(feed: DataFrame) -> Column:
    """Pack all columns except ``transaction_id`` into a struct that sorts in delivery order."""
    payload_cols = [
        name for name in feed.columns if name not in (*DELIVERY_ORDER, "transaction_id")
    ]
    return F.struct(*DELIVERY_ORDER, *payload_cols)


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery per non-null transaction id. Aggregating avoids skew from frequently updated ids."""
    keyed_df = feed.filter(F.col("transaction_id").isNotNull())
    latest_df = keyed_df.groupBy("transaction_id").agg(
        F.max(delivery_record(feed)).alias("delivery")
    )
    return latest_df.select("transaction_id", "delivery.*").select(*feed.columns)


def delay_micros() -> Column:
    """Return the delay from ``order_timestamp`` to ``arrived_at`` in microseconds."""
    return epoch_micros(F.col("arrived_at")) - F.unix_micros("order_timestamp")


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """Return delivery counts by delay bucket, the duplicate count and the oldest order date per arrival date."""
    deliveries = (
        feed.groupBy(
            "delivery_id",
            "arrived_at",
            parse_utc_timestamp(F.col("order_date")).alias("order_timestamp"),
        )
        .count()
        .withColumn("delay", delay_micros())
    )
    delay = F.col("delay")
    hour = MICROS_PER_HOUR
    week = HOURS_PER_WEEK * MICROS_PER_HOUR
    return deliveries.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(delay.isNull()).alias("undated"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay.between(0, hour)).alias("within_hour"),
        F.count_if((delay > hour) & (delay <= week)).alias("within_week"),
        F.count_if(delay > week).alias("later"),
        F.sum(F.col("count") - 1).alias("redeliveries"),
        to_utc_date(F.min("order_timestamp")).alias("oldest_order_date"),
    )


def find_repairs(quarantined_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest valid delivery and ``rejected_rows`` count for each quarantined transaction id that has one.

    A later invalid delivery does not override a valid one. Both sides are reduced to one row per id before
    the join.
    """
    rejected_counts = quarantined_df.groupBy("transaction_id").agg(
        F.count("*").alias("rejected_rows")
    )
    corrections = latest_deliveries(strict_valid(cast_strict(feed)))
    return with_total_amount(corrections.join(rejected_counts, "transaction_id"))


def summarize_field_corrections(raw_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the changes per ``field`` between raw rows and their latest deliveries, using exact string comparison.

    Among the ``replaced_rows``, a field is ``filled`` (null to non-null), ``cleared`` (non-null to null) or
    ``changed`` (to a different non-null value). The latest deliveries are first materialized to a scratch table.
    """
    fields = [name for name in raw_df.columns if name != "transaction_id"]
    latest_df = latest_deliveries(feed).select(
        "transaction_id", *(F.col(name).alias(f"new_{name}") for name in fields)
    )
    matched_df = lookup_join(
        raw_df, materialize(latest_df, "latest-deliveries"), "transaction_id"
    )

    def summarize_field(name: str) -> Column:
        old, new = F.col(name), F.col(f"new_{name}")
        return F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("replaced_rows"),
            F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
            F.count_if(old.isNotNull() & new.isNull()).alias("cleared"),
            F.count_if(old != new).alias("changed"),
        )

    return matched_df.agg(F.array(*map(summarize_field, fields)).alias("lines")).select(
        F.inline("lines")
    )

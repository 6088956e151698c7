"""Transaction version history (SCD Type 2) and point-in-time queries.

A history table has one row per version: the transaction columns, ``version``, ``delivery_id``, and the validity
interval from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null bound leaves that end open.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.periods import month_start
from tillflow.operators.cleaning import strict_valid, cast_strict, with_total_amount
from tillflow.operators.feed import DELIVERY_ORDER
from tillflow.operators.skew import hot_key_condition
from tillflow.schemas import TRANSACTION_COLUMNS
from tillflow.sources.scratch import materialize


def assign_versions(deliveries: DataFrame) -> DataFrame:
    """Add a 1-based ``version`` and ``valid_to`` to deduplicated deliveries that have a transaction id.

    A delivery that matches the previous one in every transaction column is a resend and gets null for both.
    Deliveries with the same arrival time produce versions that were never current; these are still numbered.

    Most transactions are versioned with a single window. Hot keys are split into blocks to avoid skewed tasks.
    ``deliveries`` is read more than once and should be materialized.
    """
    is_hot = hot_key_condition(deliveries, "transaction_id")
    if is_hot is None:
        return _assign_versions_by_window(deliveries)
    return _assign_versions_by_window(deliveries.filter(~is_hot)).unionByName(
        _assign_versions_in_blocks(deliveries.filter(is_hot))
    )


def is_current(timestamp: datetime) -> Column:
    """Return a condition that is true for versions current at ``timestamp``. Naive datetimes are treated as UTC."""
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    as_of_time = F.lit(naive_utc.isoformat()).cast("timestamp_ntz")
    start = F.col("valid_from")
    end = F.col("valid_to")
    return (start.isNull() | (start <= as_of_time)) & (
        end.isNull() | (end > as_of_time)
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the transactions at ``timestamp``, in the export schema so that any job can run on it."""
    return history.filter(is_current(timestamp)).select(*TRANSACTION_COLUMNS)


def monthly_restatement(
    history: DataFrame, earlier: datetime, later: datetime
) -> DataFrame:
    """Compare valid row counts and spend per order ``month`` between two points in time.

    ``withdrawn_rows`` counts versions current only at ``earlier``, and ``added_rows`` those current only at ``later``.
    Rows are validated with the strict rules, and the history is scanned once.
    """
    in_earlier = F.col("then")
    in_later = F.col("now")
    amount = F.col("total_amount")
    versions = history.withColumns(
        {"then": is_current(earlier), "now": is_current(later)}
    ).filter(in_earlier | in_later)
    valid_df = with_total_amount(strict_valid(cast_strict(versions)))
    return valid_df.groupBy(month_start("order_date").alias("month")).agg(
        F.count_if(in_earlier).alias("earlier_rows"),
        F.sum(F.when(in_earlier, amount).otherwise(0)).alias("earlier_spent"),
        F.count_if(in_earlier & ~in_later).alias("withdrawn_rows"),
        F.count_if(in_later & ~in_earlier).alias("added_rows"),
        F.count_if(in_later).alias("later_rows"),
        F.sum(F.when(in_later, amount).otherwise(0)).alias("later_spent"),
    )


def _assign_versions_by_window(
    deliveries: DataFrame, *extra_partition_cols: str
) -> DataFrame:
    window = Window.partitionBy("transaction_id", *extra_partition_cols).orderBy(
        *DELIVERY_ORDER
    )
    content = F.struct(*TRANSACTION_COLUMNS)
    is_new_version = F.col("_start").isNotNull()
    start = F.when(
        ~content.eqNullSafe(F.lag(content).over(window)), F.col("arrived_at")
    )
    version = F.count("_start").over(window).cast("int")
    end = F.expr("lead(_start) IGNORE NULLS").over(window)
    version_cols = {
        "version": F.when(is_new_version, version),
        "valid_to": F.when(is_new_version, end),
    }
    return (
        deliveries.withColumn("_start", start).withColumns(version_cols).drop("_start")
    )


def _assign_versions_in_blocks(deliveries: DataFrame) -> DataFrame:
    """Range-partition the deliveries, version each block independently, then reconcile across block boundaries."""
    num_blocks = int(deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = deliveries.repartitionByRange(
        num_blocks, "transaction_id", *DELIVERY_ORDER
    )
    local = materialize(
        _assign_versions_by_window(
            partitioned.withColumn("_block", F.spark_partition_id()), "_block"
        ),
        "blocks",
    )
    version = F.when(
        ~(F.col("_continues") & (F.col("version") == 1)),
        F.col("version") + F.col("_offset"),
    )
    end = F.when(version.isNotNull(), F.coalesce("valid_to", "_next_start"))
    # Safe to broadcast: ranges are contiguous, so the boundary table has at most (blocks + hot keys) rows.
    joined = local.join(F.broadcast(_seams(local)), ["transaction_id", "_block"])
    return joined.select(
        *deliveries.columns, version.cast("int").alias("version"), end.alias("valid_to")
    )


def _seams(local: DataFrame) -> DataFrame:
    """Return, per transaction and block, a leading-resend flag, the version offset, and the next version's start."""
    content = F.struct(*TRANSACTION_COLUMNS)
    sort_key = F.struct(*DELIVERY_ORDER)
    arrived_at = F.col("arrived_at")
    block_stats = local.groupBy("transaction_id", "_block").agg(
        F.min_by(content, sort_key).alias("first"),
        F.max_by(content, sort_key).alias("last"),
        F.max("version").alias("versions"),
        F.min(arrived_at).alias("first_start"),
        F.min(F.when(F.col("version") > 1, arrived_at)).alias("second_start"),
    )
    by_transaction = Window.partitionBy("transaction_id")
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = by_transaction.orderBy("_block")
    later_blocks = by_transaction.orderBy(F.desc("_block")).rowsBetween(
        *preceding_frame
    )
    starts_with_resend = F.col("_continues")
    version_count = F.col("versions")
    first_version_start = F.when(starts_with_resend, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    return block_stats.withColumn(
        "_continues", F.col("first").eqNullSafe(F.lag("last").over(block_window))
    ).select(
        "transaction_id",
        "_block",
        "_continues",
        (
            F.sum(version_count - starts_with_resend.cast("int")).over(block_window)
            - version_count
        ).alias("_offset"),
        F.min(first_version_start).over(later_blocks).alias("_next_start"),
    )

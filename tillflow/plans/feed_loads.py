"""Incrementally update stored tables from batches of the transaction feed.

The initial export is written once and is immutable. A separate table holds each transaction's latest
delivery, which supersedes all exported rows with its id. A delivery is applied only if it is newer than the
stored one, by arrival time and then by id, so loads are idempotent and independent of batch boundaries and order.
Each load writes its changed rows in one atomic commit, so an interrupted load has no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import net_amount
from tillflow.operators import cleaning
from tillflow.operators.feed import DELIVERY_ORDER, latest_deliveries
from tillflow.operators.skew import hot_key_condition
from tillflow.schemas import RAW_TRANSACTIONS_SCHEMA, TRANSACTION_FEED_SCHEMA
from tillflow.sources.pruning import build_pruning_filter
from tillflow.sources.scratch import materialize, scratch_scope
from tillflow.sources.store import Store, Table, WriteFn

EXPORTED_TRANSACTIONS = Table(
    "exported", RAW_TRANSACTIONS_SCHEMA, bucket_by="transaction_id"
)
# Hot keys (ids too frequent for one bucket) and their rows are stored separately to avoid skew.
EXPORTED_HOT_KEY_ROWS = Table("exported_floods", RAW_TRANSACTIONS_SCHEMA)
HOT_KEYS = Table("flooded_ids", "transaction_id string")
DELIVERED_TRANSACTIONS = Table(
    "delivered", TRANSACTION_FEED_SCHEMA, key=("transaction_id",)
)
NULL_ID_DELIVERIES = Table(
    "unidentified_deliveries", TRANSACTION_FEED_SCHEMA, key=("delivery_id",)
)

# A transaction's contribution to a report group. An invalid delivery has a null customer and contributes nothing.
_CONTRIBUTION_SCHEMA = "transaction_id string, customer_id string, week int, order_count bigint, weekly_spending decimal(38,4)"
EXPORTED_CONTRIBUTIONS = Table(
    "exported_contributions", _CONTRIBUTION_SCHEMA, bucket_by="transaction_id"
)
HOT_KEY_CONTRIBUTIONS = Table(
    "flood_contributions", _CONTRIBUTION_SCHEMA, sort_by=("transaction_id",)
)
DELIVERED_CONTRIBUTIONS = Table(
    "delivered_contributions",
    f"{_CONTRIBUTION_SCHEMA}, arrived_at timestamp_ntz, delivery_id bigint",
    key=("transaction_id",),
    bucket_by="transaction_id",
)
WEEKLY_REPORT = Table(
    "weekly_spending",
    "customer_id string, week int, order_count bigint, weekly_spending decimal(38,4)",
    key=("customer_id", "week"),
    live="order_count > 0",
)
# The deltas that each load applied to the report groups.
REPORT_CHANGES = Table("weekly_spending_changes", WEEKLY_REPORT.schema)


def init_transactions(raw_df: DataFrame, folder: str) -> None:
    """Initialize the transaction table from the raw rows, unless it already exists."""
    store = Store(raw_df.sparkSession, folder)
    if store.last_commit() is None:
        is_hot_key = hot_key_condition(raw_df, "transaction_id")
        with store.commit() as write:
            write(
                EXPORTED_TRANSACTIONS,
                raw_df if is_hot_key is None else raw_df.filter(~is_hot_key),
            )
            if is_hot_key is not None:
                write(EXPORTED_HOT_KEY_ROWS, raw_df.filter(is_hot_key))
                write(
                    HOT_KEYS,
                    raw_df.filter(is_hot_key).select("transaction_id").distinct(),
                )


def merge_deliveries(load: DataFrame, folder: str) -> None:
    """Upsert each transaction's latest delivery, superseding all its stored rows; null ids are stored separately."""
    store = open_initialized_store(load.sparkSession, folder)
    with store.commit() as write, scratch_scope(store.spark):
        _upsert_latest_deliveries(
            latest_deliveries(load), store, DELIVERED_TRANSACTIONS, write
        )
        write(
            NULL_ID_DELIVERIES, load.filter(F.col("transaction_id").isNull()).distinct()
        )


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current transactions; ``delivery_id`` and ``arrived_at`` are null for rows from the initial export.

    The export is never shuffled: only the delivered ids are, to match its buckets.
    """
    store = Store(spark, folder)
    unchanged_df = join_export(
        store, store.written_keys(DELIVERED_TRANSACTIONS), "left_anti"
    )
    return unchanged_df.unionByName(
        store.read(DELIVERED_TRANSACTIONS), allowMissingColumns=True
    )


def join_export(
    store: Store,
    delivered_df: DataFrame,
    how: str,
    bucketed_table: Table = EXPORTED_TRANSACTIONS,
    hot_key_table: Table = EXPORTED_HOT_KEY_ROWS,
) -> DataFrame:
    """Join the stored export to ``delivered_df`` on ``transaction_id`` without shuffling the export.

    Rows of ``delivered_df`` that share an id must be identical.
    """
    # Safe to broadcast: there are at most a few hot keys per shuffle partition.
    hot_delivered_df = delivered_df.join(
        F.broadcast(store.read(HOT_KEYS)), "transaction_id", "left_semi"
    ).distinct()
    bucketed_join_df = store.read(bucketed_table).join(
        delivered_df, "transaction_id", how
    )
    return bucketed_join_df.unionByName(
        store.read(hot_key_table).join(
            F.broadcast(hot_delivered_df), "transaction_id", how
        )
    )


def init_weekly_report(raw_df: DataFrame, folder: str) -> None:
    """Initialize the weekly spending report from the valid raw rows, unless it already exists."""
    store = Store(raw_df.sparkSession, folder)
    if store.last_commit() is None:
        is_hot_key = hot_key_condition(raw_df, "transaction_id")
        valid_df = _compute_contributions(raw_df).filter(
            F.col("customer_id").isNotNull()
        )
        sum_exprs = F.sum("order_count").alias("order_count"), F.sum(
            "weekly_spending"
        ).alias("weekly_spending")
        with store.commit() as write:
            contributions_df = write(
                EXPORTED_CONTRIBUTIONS,
                valid_df if is_hot_key is None else valid_df.filter(~is_hot_key),
            )
            if is_hot_key is not None:
                hot_totals_df = (
                    valid_df.filter(is_hot_key)
                    .groupBy("transaction_id", *WEEKLY_REPORT.key)
                    .agg(*sum_exprs)
                )
                hot_contributions_df = write(HOT_KEY_CONTRIBUTIONS, hot_totals_df)
                write(
                    HOT_KEYS, hot_contributions_df.select("transaction_id").distinct()
                )
                contributions_df = contributions_df.unionByName(hot_contributions_df)
            write(
                WEEKLY_REPORT,
                contributions_df.groupBy(*WEEKLY_REPORT.key).agg(*sum_exprs),
            )


def update_weekly_report(load: DataFrame, folder: str) -> None:
    """Retract the previous contributions of the load's transactions and add the new ones; other groups are unchanged.

    Each stored table is read once, filtered on the load's keys. The stored contributions are never shuffled,
    regardless of the number or distribution of corrected ids: only the ids are, to match the buckets.
    """
    store = open_initialized_store(load.sparkSession, folder)
    with store.commit() as write, scratch_scope(store.spark):
        upserted_df, replaced_df = _upsert_latest_deliveries(
            latest_deliveries(_compute_contributions(load)),
            store,
            DELIVERED_CONTRIBUTIONS,
            write,
        )
        inserted_ids_df = upserted_df.select("transaction_id").join(
            replaced_df, "transaction_id", "left_anti"
        )
        inserted_ids_df = materialize(inserted_ids_df, "first-delivered")
        superseded_df = join_export(
            store,
            inserted_ids_df,
            "left_semi",
            EXPORTED_CONTRIBUTIONS,
            HOT_KEY_CONTRIBUTIONS,
        )
        superseded_df = superseded_df.filter(
            build_pruning_filter(inserted_ids_df, "transaction_id")
        )
        retracted_df = superseded_df.unionByName(replaced_df, allowMissingColumns=True)
        deltas_df = write(
            REPORT_CHANGES,
            _compute_report_deltas(added=upserted_df, withdrawn=retracted_df),
        )
        write(WEEKLY_REPORT, store.add_to(WEEKLY_REPORT, deltas_df))


def open_initialized_store(spark: SparkSession, folder: str) -> Store:
    """Open the store in ``folder``, raising ``ValueError`` if the initial export has not been committed."""
    store = Store(spark, folder)
    if store.last_commit() is None:
        raise ValueError(
            f"{folder} holds no table to apply the load to; store the raw transactions first."
        )
    return store


def _upsert_latest_deliveries(
    candidates_df: DataFrame, store: Store, table: Table, write: WriteFn
) -> tuple[DataFrame, DataFrame]:
    """Upsert the candidates (one per transaction) that are newer in delivery order than the stored row.

    Returns the upserted rows and the stored rows they replace. The table is read once, into a scratch table.
    """
    candidates_df = materialize(candidates_df, "candidates")
    stored_df = materialize(store.read(table, keys=candidates_df), "stored")
    delivery_order = F.struct(*DELIVERY_ORDER)
    stored_order_df = stored_df.select(
        F.col("transaction_id").alias("stored_id"), delivery_order.alias("stored_order")
    )
    is_stale = (F.col("transaction_id") == F.col("stored_id")) & (
        delivery_order <= F.col("stored_order")
    )
    upserted_df = write(
        table, candidates_df.join(stored_order_df, is_stale, "left_anti")
    )
    return upserted_df, stored_df.join(upserted_df, "transaction_id", "left_semi")


def _compute_contributions(df: DataFrame) -> DataFrame:
    is_valid = cleaning.all_not_null(*cleaning.CHECKED_FIELDS)
    return cleaning.cast_strict(df).select(
        "transaction_id",
        F.when(is_valid, F.col("customer_id")).alias("customer_id"),
        F.weekofyear("order_date").alias("week"),
        F.lit(1).alias("order_count"),
        net_amount().alias("weekly_spending"),
        *(name for name in DELIVERY_ORDER if name in df.columns),
    )


def _compute_report_deltas(added: DataFrame, withdrawn: DataFrame) -> DataFrame:
    measures = ("order_count", "weekly_spending")
    negated_df = withdrawn.select(
        *WEEKLY_REPORT.key, *((-F.col(name)).alias(name) for name in measures)
    )
    deltas_df = (
        added.select(*WEEKLY_REPORT.key, *measures)
        .union(negated_df)
        .filter(F.col("customer_id").isNotNull())
    )
    return deltas_df.groupBy(*WEEKLY_REPORT.key).agg(
        *(F.sum(name).alias(name) for name in measures)
    )

"""Customer segments, updated incrementally from a stream of typed transactions."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.periods import month_start
from tillflow.operators.clustering import ClusterModel, cluster_totals, update_centres
from tillflow.operators.segments import FEATURES, customer_features, feature_aggregates
from tillflow.sources.literals import create_literal_df
from tillflow.sources.scratch import materialize
from tillflow.sources.store import Store, Table, WriteFn
from tillflow.streaming.runner import start_store_job, start_table_sink

SEGMENTS = Table(
    "segments",
    "customer_id string, total_orders bigint, total_spent decimal(22,2), cluster int",
    key=("customer_id",),
)
MONTHLY_TOTALS = Table(
    "monthly_totals",
    "customer_id string, month date, total_orders bigint, total_spent decimal(22,2)",
)
MONTHS = Table("months", "month date")
# Centroids are stored after every K-Means step so that drift can be tracked.
CENTROIDS = Table(
    "centres",
    "step int, month date, cluster int, centre_orders double, centre_spent double",
)


def start_segment_assignment(
    transactions: DataFrame,
    model: ClusterModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``SEGMENTS`` using a fixed model, reassigning each customer whenever their totals change."""
    return start_table_sink(
        model.assign(customer_features(transactions)), folder, SEGMENTS, interval
    )


def start_online_segments(
    transactions: DataFrame,
    model: ClusterModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``CENTROIDS`` with one K-Means step per calendar month of orders, starting from ``model``.

    A month closes once the following month also has an order, so an outlier date years ahead closes no months.
    Closing a month runs its step, which moves each centroid to the mean of its nearest customers, using their
    cumulative totals at month end. In-order data therefore produces the same centroids regardless of micro-batch
    boundaries. Late or undated orders count towards customer totals and future steps; past steps are not recomputed.

    Each micro-batch appends only its own totals to ``MONTHLY_TOTALS``; that table is read when a month closes.
    """

    def process_batch(batch_df: DataFrame, store: Store, write: WriteFn) -> None:
        totals_df = batch_df.groupBy(
            "customer_id", month_start("order_date").alias("month")
        ).agg(*feature_aggregates())
        appended_df = write(MONTHLY_TOTALS, totals_df)
        known_months = _collect_distinct_months(store.read(MONTHS))
        batch_months = _collect_distinct_months(appended_df)
        if batch_months <= known_months:
            return
        write(
            MONTHS,
            create_literal_df(
                store.spark,
                [(month,) for month in batch_months - known_months],
                MONTHS.schema,
            ),
        )
        if months_to_close := sorted(
            _get_closed_months(known_months | batch_months)
            - _get_closed_months(known_months)
        ):
            history_df = store.read(MONTHLY_TOTALS).unionByName(appended_df)
            first_step = len(_get_closed_months(known_months))
            models = _iter_monthly_models(
                history_df, months_to_close, load_current_model(store, model)
            )
            centroid_rows = [
                (step, month, cluster, *centroid)
                for step, (month, updated_model) in enumerate(
                    zip(months_to_close, models), first_step
                )
                for cluster, centroid in enumerate(updated_model.centres)
            ]
            write(
                CENTROIDS,
                create_literal_df(store.spark, centroid_rows, CENTROIDS.schema),
            )

    return start_store_job(transactions, folder, process_batch, interval)


def load_current_model(store: Store, initial_model: ClusterModel) -> ClusterModel:
    """Load the latest model from ``start_online_segments``, falling back to ``initial_model`` if no step has run."""
    latest_rows = (
        store.read(CENTROIDS)
        .orderBy(F.desc("step"), "cluster")
        .take(len(initial_model.centres))
    )
    return replace(
        initial_model,
        centres=tuple((row.centre_orders, row.centre_spent) for row in latest_rows)
        or initial_model.centres,
    )


def read_online_segments(store: Store, initial_model: ClusterModel) -> DataFrame:
    """Return each customer's cumulative totals and the ``cluster`` of the nearest current centroid."""
    return load_current_model(store, initial_model).assign(
        _aggregate_customer_totals(store.read(MONTHLY_TOTALS))
    )


def _collect_distinct_months(df: DataFrame) -> set[date]:
    return {row.month for row in df.select("month").distinct().dropna().collect()}


def _get_closed_months(months: set[date]) -> set[date]:
    month_indices = {12 * month.year + month.month for month in months}
    return {
        month for month in months if 12 * month.year + month.month + 1 in month_indices
    }


def _aggregate_customer_totals(monthly_totals_df: DataFrame) -> DataFrame:
    total_orders = F.sum("total_orders")
    total_spent = F.sum("total_spent").cast("decimal(22,2)")
    return monthly_totals_df.groupBy("customer_id").agg(
        total_orders.alias("total_orders"), total_spent.alias("total_spent")
    )


def _iter_monthly_models(
    monthly_totals_df: DataFrame, months: list[date], model: ClusterModel
) -> Iterator[ClusterModel]:
    """Yield the model after each month's K-Means step. Customer totals for all months are computed in one shuffle."""

    def sum_features_through(month: date) -> Column:
        is_included = F.col("month").isNull() | (F.col("month") <= month)
        return F.struct(
            *(F.sum(F.when(is_included, F.col(name))).alias(name) for name in FEATURES)
        ).alias(str(month))

    features_df = materialize(
        monthly_totals_df.groupBy("customer_id").agg(
            *map(sum_features_through, months)
        ),
        "monthly-points",
    )
    for month in months:
        model = update_centres(
            model,
            cluster_totals(
                model.assign(features_df.select(f"`{month}`.*")), FEATURES
            ).collect(),
        )
        yield model

"""Maintain the version history (SCD Type 2) of every transaction from an initial export and feed loads.

The export is written once, as in ``feed_loads``, and its rows are version 0. A separate table holds every delivery
with its version and ``valid_to``. Unchanged resends are stored too, because a late-arriving delivery between two equal
ones makes the second a new version. The history therefore depends only on the set of deliveries received: loads are
idempotent and independent of batch boundaries and order. Each is one atomic commit and has no effect if interrupted.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.operators.history import as_of, assign_versions
from tillflow.plans import feed_loads
from tillflow.schemas import TRANSACTION_COLUMNS, TRANSACTION_FEED_SCHEMA
from tillflow.sources.scratch import materialize, scratch_scope
from tillflow.sources.store import Table

TRANSACTION_VERSIONS = Table(
    "versions",
    f"{TRANSACTION_FEED_SCHEMA}, version int, valid_to timestamp_ntz",
    key=("transaction_id", "delivery_id"),
)


def init_history(raw_df: DataFrame, folder: str) -> None:
    """Store every raw row, including duplicates and null ids, as version 0, unless the history already exists."""
    feed_loads.init_transactions(raw_df, folder)


def record_deliveries(load_df: DataFrame, folder: str) -> None:
    """Merge a load into the history, deduplicating deliveries and dropping those with a null transaction id.

    Versions are recomputed only for the load's transactions, and only changed rows are written: new deliveries,
    versions closed by a new delivery, and versions renumbered by a late-arriving one. The export is never
    read.
    """
    store = feed_loads.open_initialized_store(load_df.sparkSession, folder)
    incoming_df = load_df.to(StructType.fromDDL(TRANSACTION_FEED_SCHEMA)).filter(
        F.col("transaction_id").isNotNull()
    )
    with store.commit() as write, scratch_scope(store.spark):
        ids_df = materialize(incoming_df.select("transaction_id").distinct(), "ids")
        stored_df = store.read(TRANSACTION_VERSIONS, keys=ids_df).withColumn(
            "is_stored", F.lit(True)
        )
        stored_state = F.when(
            F.max("is_stored"),
            F.struct(*(F.max(name).alias(name) for name in ("version", "valid_to"))),
        )
        grouped_deliveries = stored_df.unionByName(
            incoming_df, allowMissingColumns=True
        ).groupBy(*incoming_df.columns)
        versioned_df = assign_versions(
            materialize(
                grouped_deliveries.agg(stored_state.alias("as_stored")), "deliveries"
            )
        )
        write(
            TRANSACTION_VERSIONS,
            versioned_df.filter(
                ~F.col("as_stored").eqNullSafe(F.struct("version", "valid_to"))
            ),
        )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per version (see ``operators.history``). An id's first delivery closes all its version 0 rows.

    The export is never shuffled: only the first deliveries' timestamps are, to match its buckets.
    """
    store = feed_loads.open_initialized_store(spark, folder)
    versions_df = (
        store.read(TRANSACTION_VERSIONS)
        .filter(F.col("version").isNotNull())
        .withColumnRenamed("arrived_at", "valid_from")
    )
    export_valid_to_df = versions_df.filter("version = 1").select(
        "transaction_id", F.col("valid_from").alias("valid_to")
    )
    exported_df = feed_loads.join_export(store, export_valid_to_df, "left").withColumn(
        "version", F.lit(0)
    )
    history_df = exported_df.unionByName(versions_df, allowMissingColumns=True)
    return history_df.select(
        *TRANSACTION_COLUMNS, "version", "delivery_id", "valid_from", "valid_to"
    )


def read_as_of(spark: SparkSession, folder: str, timestamp: datetime) -> DataFrame:
    """Return the transactions as of ``timestamp``; a delivery is effective from its arrival time, inclusive."""
    return as_of(read_history(spark, folder), timestamp)

"""Write a stream to a store, with one commit per micro-batch."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.sources.filesystem import read_text
from tillflow.sources.scratch import scratch_scope
from tillflow.sources.settings import defaults, is_local_mode
from tillflow.sources.store import Store, Table, WriteFn

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MIN_CLUSTER_PARTITIONS = 200


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings for RocksDB state with changelog checkpointing, since state grows with every new key.

    The partition count is fixed on the first start: one per core, with a minimum on clusters that may scale up.
    """
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_local_mode(spark):
        num_partitions = max(num_partitions, _MIN_CLUSTER_PARTITIONS)
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``on_batch(batch_df, batch_id)`` at least once per micro-batch, checkpointing under ``folder``."""
    writer = stream_df.writeStream.foreachBatch(on_batch).outputMode("update")
    writer = writer.option("checkpointLocation", f"{folder}/_checkpoint")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session configuration when it starts.
    with defaults(
        stream_df.sparkSession, _get_state_store_conf(stream_df.sparkSession)
    ):
        return writer.start()


def start_store_job(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, Store, WriteFn], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, store, write)`` for each micro-batch, inside a commit numbered by batch ID.

    Aggregations emit only the groups that the batch changed. ``store`` reads the tables as they were before
    the batch. Writes are idempotent: a replayed batch that was already committed is not applied again.
    A new checkpoint restarts the batch IDs, so a store written under a different checkpoint is rejected.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, folder)
        query_id = json.loads(read_text(store.spark, f"{folder}/_checkpoint/metadata"))[
            "id"
        ]
        last_batch_id = store.last_commit()
        if last_batch_id is not None and store.owner() != query_id:
            raise RuntimeError(
                f"{folder} was written under another checkpoint. Restore it, or start a new store."
            )
        if last_batch_id is not None and batch_id <= last_batch_id:
            # The batch must still be computed, or its state would be missing from the checkpoint.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with store.commit(batch_id, owner=query_id) as write, scratch_scope(
            store.spark
        ):
            process_batch(batch_df, store, write)

    return start_foreach_batch(stream_df, folder, on_batch, interval)


def start_table_sink(
    stream_df: DataFrame, folder: str, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Write each micro-batch to ``table``, upserting if the table has a key and appending otherwise."""
    return start_store_job(
        stream_df, folder, lambda batch_df, _, write: write(table, batch_df), interval
    )

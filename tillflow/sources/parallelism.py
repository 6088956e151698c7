"""Tune parallelism: use all cores for under-partitioned inputs and small jobs, and bound task size for large inputs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.scratch import materialize
from tillflow.sources.settings import overridden

AGGREGATE_TASK_BYTES = 4 * 1024 * 1024

_MOST_AGGREGATE_TASKS = 20_000
_CONCURRENT_JOBS = 4
_BYTES_WORTH_A_TASK = 500_000
_UNKNOWN_BYTES = 1 << 56


def estimate_size_bytes(rows: DataFrame) -> int | None:
    """Return the optimizer's size estimate, or ``None`` if unknown. For a plain scan, this is the total file size."""
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes if size_bytes < _UNKNOWN_BYTES else None


def spread(df: DataFrame, tasks_per_core: int = 1) -> DataFrame:
    """Repartition a plain file scan if it has too few partitions; otherwise return it unchanged."""
    size_bytes = estimate_size_bytes(df) or 0
    target_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism * tasks_per_core,
        size_bytes // _BYTES_WORTH_A_TASK,
    )
    return (
        df.repartition(target_partitions)
        if df.rdd.getNumPartitions() < target_partitions
        else df
    )


def aggregate_in_bounded_tasks(
    aggregated_df: DataFrame, source: DataFrame, label: str
) -> DataFrame:
    """Compute a high-cardinality aggregation (about one group per ``source`` row) with a bounded task size.

    A task's hash tables take roughly 20 times the size of its compressed input, so Spark's default tasks are too
    large. This uses one task per ``AGGREGATE_TASK_BYTES`` of input files, or per row group if those are larger, and
    as many shuffle partitions. Spark reads these settings at execution time, so the result is eagerly materialized
    to a scratch table. If the session already has enough parallelism, or the input size is unknown,
    ``aggregated_df`` is returned unchanged.
    """
    spark = aggregated_df.sparkSession
    num_tasks = min(
        (estimate_size_bytes(source) or 0) // AGGREGATE_TASK_BYTES,
        _MOST_AGGREGATE_TASKS,
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return aggregated_df
    conf_overrides = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.shuffle.partitions": str(max(num_tasks, shuffle_partitions)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            2 * AGGREGATE_TASK_BYTES
        ),
    }
    with overridden(spark, conf_overrides):
        return materialize(aggregated_df, label)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run ``action(item)`` for each item in a thread pool. Spark jobs inherit the caller's job group and tags."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

"""Read and write bucketed Parquet tables, which can be joined on the bucket column without a shuffle.

Spark reads bucketing metadata only from the catalog, so each call registers a temporary external table.
Only the directory needs to persist, and dropping the table does not delete any files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.filesystem import qualified, read_text, write_text
from tillflow.sources.parallelism import estimate_size_bytes

_TARGET_BUCKET_BYTES = 512 * 1024 * 1024
_MAX_BUCKETS = 100_000


def write_bucketed(df: DataFrame, path: str, bucket_column: str) -> None:
    """Write ``df`` to a new directory, with one bucket per core or per 512 MiB. ``bucket_column`` should not be skewed."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    estimated_buckets = (
        size_bytes // _TARGET_BUCKET_BYTES
        if size_bytes is not None
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_buckets = min(
        max(estimated_buckets, spark.sparkContext.defaultParallelism), _MAX_BUCKETS
    )
    writer = (
        df.repartition(num_buckets, F.col(bucket_column))
        .write.format("parquet")
        .bucketBy(num_buckets, bucket_column)
        .sortBy(bucket_column)
    )
    with _temporary_table_name(spark) as table_name:
        writer.option("path", _get_table_location(spark, path)).saveAsTable(table_name)
    write_text(spark, f"{path}/_buckets", str(num_buckets))


def read_bucketed(
    spark: SparkSession, path: str, schema: str, bucket_column: str
) -> DataFrame:
    num_buckets = int(read_text(spark, f"{path}/_buckets"))
    location = (
        _get_table_location(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        bucket_spec = f"CLUSTERED BY (`{bucket_column}`) SORTED BY (`{bucket_column}`) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


def _get_table_location(spark: SparkSession, path: str) -> str:
    return qualified(spark, path, escaped=False)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

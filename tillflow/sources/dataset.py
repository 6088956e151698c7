"""Dataset readers. A dataset is a directory with one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillflow.schemas import DATASET_SCHEMAS

_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes a file backlog in micro-batches limited to a few tasks per core."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
    )


def stream_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory."""
    return stream_reader(spark).schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a stream with its declared schema."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return stream_folder(
        spark, f"{data_dir}/{{{table_name}.parquet}}", DATASET_SCHEMAS[table_name]
    )

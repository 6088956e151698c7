"""Ingest CSV files as they arrive in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.plans.file_loads import load_new_files
from tillflow.sources.delivered_files import watch_folder
from tillflow.sources.scratch import cached
from tillflow.streaming.runner import start_foreach_batch


def start_file_loads(
    spark: SparkSession, landing_folder: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Pass new files in ``landing_folder`` to ``load_new_files``. Files already processed are not reread.

    Files are tracked by path, so each must be fully written before it is moved in, and must have a new name.
    """

    def load_batch(files_df: DataFrame, _: int) -> None:
        with cached(files_df):
            load_new_files(files_df, folder)

    return start_foreach_batch(
        watch_folder(spark, landing_folder), folder, load_batch, interval
    )

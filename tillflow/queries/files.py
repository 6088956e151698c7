"""Queries that parse, validate and load the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import file_checks
from tillflow.plans import file_loads
from tillflow.queries.common import cast_to_double
from tillflow.sources.dataset import read_table
from tillflow.sources.delivered_files import parse_transaction_lines
from tillflow.sources.parallelism import spread
from tillflow.sources.scratch import create_scratch_folder


def _read_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repartition for parallelism: each row holds a whole file, so even a large table may be a single Parquet row group.
    return spread(read_table(spark, data_dir, "transaction_files"), tasks_per_core=2)


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all data lines into string-typed transaction columns, mapped by each file's own header."""
    return parse_transaction_lines(_read_transaction_files(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, showing where malformed values cause numeric columns to be read as strings."""
    return file_checks.infer_column_types(_read_transaction_files(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for missing required columns, malformed lines and duplicate delivery."""
    return file_checks.audit_files(_read_transaction_files(spark, data_dir))


def clean_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on all files and return the cleaned table."""
    cleaned_df = file_loads.clean_files(
        _read_transaction_files(spark, data_dir),
        create_scratch_folder(spark, "clean-files"),
    )["cleaned_data"]
    return cast_to_double(
        cleaned_df.drop("line_no", "product_name", "order_timestamp"), "total_amount"
    )


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the first half of the files, then all of them, and summarize the cleaned table by month."""
    files_df = _read_transaction_files(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "file-loads")
    min_file_id, max_file_id = files_df.agg(F.min("file_id"), F.max("file_id")).first()
    if min_file_id is not None:
        file_loads.load_new_files(
            files_df.filter(F.col("file_id") <= (min_file_id + max_file_id) // 2),
            scratch_dir,
        )
        file_loads.load_new_files(files_df, scratch_dir)
    return cast_to_double(
        file_loads.summarize_monthly_loads(spark, scratch_dir), "total_amount"
    )

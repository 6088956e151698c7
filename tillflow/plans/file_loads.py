"""Ingestion jobs for CSV files with varying headers, given as rows of ``(file_id, file_name, content)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.periods import month_start
from tillflow.operators import cleaning
from tillflow.plans.standard import DEFAULTS, Options, Outputs, write_cleaning
from tillflow.schemas import RAW_TRANSACTIONS_SCHEMA
from tillflow.sources.delivered_files import content_digest, parse_transaction_lines
from tillflow.sources.pruning import build_pruning_filter
from tillflow.sources.scratch import materialize, scratch_scope
from tillflow.sources.store import Store, Table

# Keeps each batch of file ids small enough to broadcast.
FILES_PER_COMMIT = 1_000_000

LOADED_FILES = Table(
    "loaded_files", "file_id bigint, file_name string, digest string, is_copy boolean"
)
CLEAN_LINES = Table(
    "clean",
    "file_id bigint, line_no bigint, transaction_id string, customer_id string, order_date date, "
    "price decimal(12,2), quantity int, discount decimal(5,2), product_name string, order_timestamp timestamp, "
    "total_amount decimal(30,4), normalized_product_name string, order_month date",
    partition_by=("order_month",),
)
REJECTED_LINES = Table(
    "quarantine",
    f"file_id bigint, line_no bigint, {RAW_TRANSACTIONS_SCHEMA}, reasons string",
)


def clean_files(
    files: DataFrame, output_path: str, options: Options = DEFAULTS
) -> Outputs:
    """Run the cleaning job on all lines of the files; both outputs include each row's source file and line number."""
    return write_cleaning(parse_transaction_lines(files), output_path, options)


def load_new_files(files: DataFrame, folder: str) -> None:
    """Append the lines of unprocessed files to the clean or quarantine table of the store at ``folder``.

    Files are identified by id; a file with duplicate content is recorded in the manifest but not loaded.
    The manifest and both tables are updated in one commit, so each distinct content is loaded exactly once,
    even across restarts. New files are detected by id alone, in batches of ``FILES_PER_COMMIT``.
    Only their contents are hashed and parsed, from a single read, and contents are never shuffled.
    """
    store = Store(files.sparkSession, folder)
    new_file_count = FILES_PER_COMMIT
    while new_file_count == FILES_PER_COMMIT:
        with scratch_scope(store.spark):
            pending_ids_df = files.select("file_id").join(
                store.read(LOADED_FILES), "file_id", "left_anti"
            )
            new_ids_df = materialize(
                pending_ids_df.orderBy("file_id").limit(FILES_PER_COMMIT), "new-ids"
            )
            if new_file_count := new_ids_df.count():
                new_files_df = files.filter(
                    build_pruning_filter(new_ids_df, "file_id")
                ).join(F.broadcast(new_ids_df), "file_id", "left_semi")
                _load(
                    materialize(
                        new_files_df.withColumn("digest", content_digest()), "new-files"
                    ),
                    store,
                )


def _load(new_files_df: DataFrame, store: Store) -> None:
    with store.commit() as write:
        manifest_df = write(
            LOADED_FILES,
            _flag_duplicate_files(
                new_files_df.drop("content"), store.read(LOADED_FILES)
            ),
        )
        unique_ids_df = manifest_df.filter(~F.col("is_copy")).select("file_id")
        unique_files_df = new_files_df.join(
            F.broadcast(unique_ids_df), "file_id", "left_semi"
        )
        lines_df = materialize(parse_transaction_lines(unique_files_df), "lines")
        clean_df = cleaning.build_clean_table(cleaning.cast_strict(lines_df))
        write(
            CLEAN_LINES, clean_df.withColumn("order_month", month_start("order_date"))
        )
        write(REJECTED_LINES, cleaning.quarantine(lines_df))


def _flag_duplicate_files(
    new_files_df: DataFrame, loaded_files_df: DataFrame
) -> DataFrame:
    unique_ids_df = (
        new_files_df.groupBy("digest")
        .agg(F.min("file_id").alias("file_id"))
        .join(loaded_files_df.filter(~F.col("is_copy")), "digest", "left_anti")
        .select("file_id", F.lit(False).alias("is_copy"))
    )
    return new_files_df.join(unique_ids_df, "file_id", "left").fillna({"is_copy": True})


def summarize_monthly_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, distinct source file count and net amount per month of the stored clean table."""
    return (
        Store(spark, folder)
        .read(CLEAN_LINES)
        .groupBy(F.col("order_month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.sum("total_amount").alias("total_amount"),
        )
    )

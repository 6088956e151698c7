"""Queries for each step of casting and validating raw transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.parsing import to_utc_date, parse_utc_timestamp
from tillflow.operators import cleaning
from tillflow.plans.derived import write_quarantine
from tillflow.queries.common import (
    cast_to_double,
    read_raw_transactions,
    read_transactions_with_amount,
)
from tillflow.sources.csv_files import write_csv
from tillflow.sources.scratch import create_scratch_folder


def strict_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast price, quantity and discount of every raw row using the strict rules; invalid values become null."""
    parsed_fields = cleaning.parse_strict_fields()
    return read_raw_transactions(spark, data_dir).withColumns(
        {name: parsed_fields[name] for name in cleaning.NUMERIC_FIELDS}
    )


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast price, quantity and discount of every raw row using the lenient rules; invalid values become null."""
    return read_raw_transactions(spark, data_dir).withColumns(
        cleaning.parse_lenient_numbers()
    )


def order_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order time with its parsed timestamp, or null if it is unparseable."""
    parsed_timestamp = parse_utc_timestamp(F.col("order_date"))
    return read_raw_transactions(spark, data_dir).select(
        "transaction_id", "order_date", parsed_timestamp.alias("order_timestamp")
    )


def order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order time with its UTC date, or null if it is unparseable."""
    utc_date = to_utc_date(parse_utc_timestamp(F.col("order_date")))
    return read_raw_transactions(spark, data_dir).select(
        "transaction_id",
        F.col("order_date").alias("order_text"),
        utc_date.alias("order_date"),
    )


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed transaction's quantity, price, discount and net amount."""
    amounts_df = read_transactions_with_amount(spark, data_dir).select(
        "transaction_id", "quantity", "price", "discount", "total_amount"
    )
    return cast_to_double(amounts_df, "total_amount")


def strict_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that pass strict validation."""
    return cleaning.strict_valid(
        cleaning.cast_strict(read_raw_transactions(spark, data_dir))
    )


def strict_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail strict validation, cast where possible and read back from CSV."""
    rejected_df = cleaning.strict_rejects(
        cleaning.cast_strict(read_raw_transactions(spark, data_dir))
    )
    return write_csv(rejected_df, f"{create_scratch_folder(spark, 'rejects')}/bad_rows")


def enrich_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the normalized product name to every raw row."""
    return cleaning.with_normalized_name(read_raw_transactions(spark, data_dir))


def lenient_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a null price or quantity after lenient casting."""
    return cleaning.lenient_rejects(
        cleaning.cast_lenient(read_raw_transactions(spark, data_dir))
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with no nulls after lenient casting."""
    return cleaning.drop_incomplete(
        cleaning.cast_lenient(read_raw_transactions(spark, data_dir))
    )


def lenient_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row as cast by the reporting job, with its outcome: kept, rejected or lost (silently dropped)."""
    return cast_to_double(
        cleaning.with_lenient_outcome(
            cleaning.cast_lenient(read_raw_transactions(spark, data_dir))
        ),
        "total_amount",
    )


def quarantine_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: invalid raw rows with their original text and a reason per failing field."""
    return write_quarantine(
        read_raw_transactions(spark, data_dir),
        f"{create_scratch_folder(spark, 'quarantine')}/quarantine",
    )


def cleaning_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total amount for each combination of strict and lenient validation outcomes."""
    return cast_to_double(
        cleaning.compare_validation_rules(read_raw_transactions(spark, data_dir)),
        "total_amount",
    )

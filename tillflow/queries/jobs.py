"""Queries that run the standard jobs end to end and return their outputs.

These jobs read CSV input, so the dataset's raw transactions are first exported, unchanged, to a scratch folder.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans import derived, settings_impact, standard
from tillflow.queries.common import (
    cast_to_double,
    read_raw_transactions,
    read_typed_transactions,
)
from tillflow.sources import synthetic
from tillflow.sources.csv_files import write_csv
from tillflow.sources.parallelism import spread
from tillflow.sources.scratch import create_scratch_folder


def _run_job_on_export(job, spark: SparkSession, data_dir: str):
    scratch_dir = create_scratch_folder(spark, job.__name__)
    write_csv(spread(read_raw_transactions(spark, data_dir)), f"{scratch_dir}/input")
    return job(
        spark,
        f"{scratch_dir}/input",
        f"{scratch_dir}/output",
        standard.Options(multiline=True),
    )


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically corrupt 10% of the typed transactions to test validation at full scale."""
    return synthetic.inject_faults(read_typed_transactions(spark, data_dir))


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic CSV export of dirty data with the same row count as the raw transactions."""
    path = f"{create_scratch_folder(spark, 'generated')}/transactions"
    return standard.generate_dataset(
        spark, path, row_count=read_raw_transactions(spark, data_dir).count()
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the cleaned table."""
    return cast_to_double(
        _run_job_on_export(standard.clean_transactions, spark, data_dir)[
            "cleaned_data"
        ],
        "total_amount",
    )


def customer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job and union its three reports and bad row count, labelled by the ``report`` column."""
    outputs = _run_job_on_export(standard.customer_reports, spark, data_dir)
    outputs["bad_rows"] = outputs["bad_rows"].agg(F.count("*").alias("bad_rows"))
    report_names = (
        "weekly_spending",
        "customer_behavior",
        "decreasing_orders",
        "bad_rows",
    )
    report_dfs = (
        outputs[name].select(F.lit(name).alias("report"), "*") for name in report_names
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return cast_to_double(combined_df, "weekly_spending", "total_spent")


def report_settings_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare report totals across settings: default, higher decimal scale, NaN rejected, products counted by name."""
    return cast_to_double(
        _run_job_on_export(settings_impact.report_settings_impact, spark, data_dir),
        "total_spent",
    )


def suspect_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the anomaly detection job and return the transactions above five times the median amount."""
    outputs = _run_job_on_export(standard.suspect_transactions, spark, data_dir)
    return cast_to_double(outputs["suspect_transactions"], "total_amount")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return each customer's assignment to one of three segments."""
    return cast_to_double(
        _run_job_on_export(standard.customer_segments, spark, data_dir)[
            "customer_segments"
        ],
        "total_spent",
    )


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four jobs and return the row count of each of their eight outputs."""
    return _run_job_on_export(standard.run_all_jobs, spark, data_dir)


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-customer behaviour metrics, declining-orders flag and suspect totals, all from one cleaned table."""
    scorecard_df = derived.customer_scorecard(
        read_raw_transactions(spark, data_dir),
        create_scratch_folder(spark, "scorecard"),
    )
    return cast_to_double(scorecard_df, "total_spent", "suspect_amount")

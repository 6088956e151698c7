"""Standard batch jobs that read a CSV export of transactions and write CSV outputs.

The jobs are independent: each casts the raw rows by its own rules, and none reads another's output.
Each writes one subfolder per output, overwrites the results of earlier runs, and returns the outputs by
name, read back from disk. No job parses its input more than twice, and none caches it.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import (
    behavior,
    cleaning,
    declines,
    outliers,
    segments,
    spending,
)
from tillflow.operators.clustering import DEFAULT_NUM_CLUSTERS, SEED
from tillflow.schemas import DEFAULT_MONEY_TYPES, MoneyTypes
from tillflow.sources import filesystem
from tillflow.sources.csv_files import read_csv, read_export, write_csv
from tillflow.sources.parallelism import run_concurrently
from tillflow.sources.scratch import materialize, scratch_scope
from tillflow.sources.synthetic import (
    DEFAULT_START,
    FAULT_RATE,
    inject_faults,
    generate_transactions,
)

Outputs = dict[str, DataFrame]


@dataclass(frozen=True)
class Options:
    """Job configuration; each job reads only the options relevant to it.

    ``multiline`` allows line breaks in quoted input values. ``nan_quantity`` replaces a ``NaN`` quantity under the
    lenient rules; ``None`` rejects the row. The reports count the distinct values of ``product_column`` as products.
    If ``relative_error`` is set, the anomaly job uses an approximate median with that relative rank error.
    """

    multiline: bool = False
    money: MoneyTypes = DEFAULT_MONEY_TYPES
    nan_quantity: int | None = 0
    product_column: str = "price"
    multiplier: float = outliers.SUSPECT_MULTIPLIER
    relative_error: float | None = None
    clusters: int = DEFAULT_NUM_CLUSTERS
    seed: int = SEED


DEFAULTS = Options()


def generate_dataset(
    spark: SparkSession,
    output_path: str,
    *,
    row_count: int = 1_000_000,
    customer_id: int = 1,
    customers: int = 1,
    seed: int = 0,
    start: datetime = DEFAULT_START,
    fault_rate: float = FAULT_RATE,
) -> DataFrame:
    """Write ``row_count`` synthetic transactions, some with injected faults, as CSV directly into ``output_path``."""
    clean_df = generate_transactions(
        spark,
        row_count,
        customer_id=customer_id,
        customers=customers,
        seed=seed,
        start=start,
    )
    dirty_df = inject_faults(clean_df, rate=fault_rate, seed=seed)
    return write_csv(
        dirty_df.select(*(F.col(name).cast("string") for name in clean_df.columns)),
        output_path,
    )


def write_cleaning(
    raw: DataFrame, output_path: str, options: Options = DEFAULTS
) -> Outputs:
    """Apply the strict rules and write every row to either ``cleaned_data`` or ``bad_rows``.

    Each output scans the input separately, because parsing twice is cheaper than materializing a full copy.
    """
    typed_df = cleaning.cast_strict(raw, options.money)
    return _write_outputs(
        output_path,
        cleaned_data=cleaning.build_clean_table(typed_df),
        bad_rows=cleaning.strict_rejects(typed_df),
    )


def write_reports(
    raw: DataFrame, output_path: str, options: Options = DEFAULTS
) -> Outputs:
    """Apply the lenient rules, and write ``bad_rows`` and the three customer reports.

    A single pass materializes a narrow scratch table: only the columns the reports need for complete rows, and all
    columns for rejected rows.
    """
    typed_df = cleaning.cast_lenient(
        raw, nan_quantity=options.nan_quantity, money=options.money
    )
    report_columns = dict.fromkeys(
        (
            "transaction_id",
            "customer_id",
            "order_date",
            "total_amount",
            options.product_column,
        )
    )
    outcome = F.col("fate")
    classified_df = cleaning.with_lenient_outcome(typed_df).select(
        F.when(
            outcome == "kept", F.struct(*(f"`{name}`" for name in report_columns))
        ).alias("kept"),
        F.when(
            outcome == "rejected", F.struct(*(f"`{name}`" for name in typed_df.columns))
        ).alias("rejected"),
    )
    with scratch_scope(raw.sparkSession):
        staged_df = materialize(classified_df, "reportable")
        reportable_df, rejected_df = (
            staged_df.filter(F.col(name).isNotNull()).select(f"{name}.*")
            for name in ("kept", "rejected")
        )
        return _write_outputs(
            output_path,
            bad_rows=rejected_df,
            weekly_spending=spending.weekly_spending(reportable_df),
            customer_behavior=behavior.customer_behavior(
                reportable_df, options.product_column
            ),
            decreasing_orders=declines.declining_customers(reportable_df),
        )


def write_suspects(
    raw: DataFrame, output_path: str, options: Options = DEFAULTS
) -> Outputs:
    """Write ``suspect_transactions``. All rows with a readable amount take part, whatever else they lack.

    A first pass finds the median; for an exact one, it writes the amounts alone to a scratch table. The second
    types only the suspects in full.
    """
    amount = cleaning.lenient_amount(options.nan_quantity, options.money)
    with scratch_scope(raw.sparkSession):
        amounts_df = raw.select(amount.alias("total_amount"))
        if options.relative_error is None:
            amounts_df = materialize(amounts_df, "amounts")
        threshold = (
            outliers.suspect_threshold(
                amounts_df, options.multiplier, options.relative_error
            )
            .first()
            .threshold
        )
    suspects_df = cleaning.cast_lenient(
        raw.filter(amount > F.lit(threshold)),
        nan_quantity=options.nan_quantity,
        money=options.money,
        keep_time=True,
    )
    return _write_outputs(
        output_path, suspect_transactions=cleaning.with_total_amount(suspects_df)
    )


def write_segments(
    raw: DataFrame, output_path: str, options: Options = DEFAULTS
) -> Outputs:
    """Write ``customer_segments``, and save the fitted model in the sibling ``model`` folder.

    No rows are filtered out beforehand; unparseable prices are ignored.
    """
    priced_df = raw.withColumn(
        "price", cleaning.parse_lenient_numbers(money=options.money)["price"]
    )
    with scratch_scope(raw.sparkSession):
        features_df = materialize(segments.customer_features(priced_df), "features")
        model = segments.fit_segments(features_df, options.clusters, options.seed)
        model.save(raw.sparkSession, f"{output_path}/model")
        return _write_outputs(output_path, customer_segments=model.assign(features_df))


def clean_transactions(
    spark: SparkSession, input_path: str, output_path: str, options: Options = DEFAULTS
) -> Outputs:
    """Run the cleaning job (``write_cleaning``) on the CSV file or folder at ``input_path``."""
    return write_cleaning(
        read_csv(spark, input_path, multiline=options.multiline), output_path, options
    )


def customer_reports(
    spark: SparkSession, input_path: str, output_path: str, options: Options = DEFAULTS
) -> Outputs:
    """Run the reporting job (``write_reports``) on the CSV file or folder at ``input_path``."""
    return write_reports(
        read_csv(spark, input_path, multiline=options.multiline), output_path, options
    )


def suspect_transactions(
    spark: SparkSession, input_path: str, output_path: str, options: Options = DEFAULTS
) -> Outputs:
    """Run the anomaly job (``write_suspects``) on the CSV file or folder at ``input_path``."""
    return write_suspects(
        read_csv(spark, input_path, multiline=options.multiline), output_path, options
    )


def customer_segments(
    spark: SparkSession, input_path: str, output_path: str, options: Options = DEFAULTS
) -> Outputs:
    """Run the segmentation job (``write_segments``) on the CSV file or folder at ``input_path``."""
    return write_segments(
        read_csv(spark, input_path, multiline=options.multiline), output_path, options
    )


_JOBS: dict[
    str, tuple[Callable[[DataFrame, str, Options], Outputs], tuple[str, ...]]
] = {
    "clean_transactions": (write_cleaning, ("cleaned_data", "bad_rows")),
    "customer_reports": (
        write_reports,
        ("bad_rows", "weekly_spending", "customer_behavior", "decreasing_orders"),
    ),
    "suspect_transactions": (write_suspects, ("suspect_transactions",)),
    "customer_segments": (write_segments, ("customer_segments",)),
}


def run_all_jobs(
    spark: SparkSession, input_path: str, output_path: str, options: Options = DEFAULTS
) -> DataFrame:
    """Run the four jobs into ``<output_path>/<job>`` and return ``job, output, row_count`` from the written files.

    Each completed output gets a marker file with a fingerprint of the input files and options. An interrupted run
    therefore resumes at the first incomplete job, while any change to the input or options reruns them all. The marker
    is stored in the output's folder, so it is deleted whenever that output is overwritten.
    """
    raw_df = read_csv(spark, input_path, multiline=options.multiline)
    marker = f"_input_{_compute_input_fingerprint(spark, input_path, options)}"
    count_dfs = []
    for job, (run_job, output_names) in _JOBS.items():
        folders = {name: f"{output_path}/{job}/{name}" for name in output_names}
        if all(
            filesystem.exists(spark, f"{folder}/{marker}")
            for folder in folders.values()
        ):
            outputs = {
                name: read_export(spark, folder) for name, folder in folders.items()
            }
        else:
            outputs = run_job(raw_df, f"{output_path}/{job}", options)
            for folder in folders.values():
                filesystem.create_marker(spark, f"{folder}/{marker}")
        count_dfs += [
            df.agg(
                F.lit(job).alias("job"),
                F.lit(name).alias("output"),
                F.count("*").alias("row_count"),
            )
            for name, df in outputs.items()
        ]
    return reduce(DataFrame.union, count_dfs)


def _compute_input_fingerprint(
    spark: SparkSession, input_path: str, options: Options
) -> str:
    """Hash the options and file metadata to detect added, removed or rewritten input files without opening them."""
    files_df = spark.read.format("binaryFile").load(input_path)
    file_stats = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(repr((*file_stats, options)).encode()).hexdigest()[:16]


def _write_outputs(output_path: str, **outputs: DataFrame) -> Outputs:
    def write_output(name: str) -> DataFrame:
        return write_csv(outputs[name], f"{output_path}/{name}")

    spark = next(iter(outputs.values())).sparkSession
    return dict(zip(outputs, run_concurrently(spark, write_output, outputs)))

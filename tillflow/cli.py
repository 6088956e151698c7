"""The command line: one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tillflow.operators.cleaning import build_reportable_table, with_total_amount
from tillflow.operators.clustering import DEFAULT_NUM_CLUSTERS, SEED, ClusterModel
from tillflow.operators.demand import HORIZON_WEEKS
from tillflow.operators.lapse import LAPSE_MONTHS
from tillflow.operators.outliers import SUSPECT_MULTIPLIER
from tillflow.operators.segments import INITIAL_MODEL
from tillflow.plans import (
    derived,
    feed_loads,
    file_loads,
    history_loads,
    predictions,
    settings_impact,
    standard,
)
from tillflow.plans.standard import Outputs
from tillflow.queries.catalog import get_all_queries
from tillflow.schemas import (
    DEFAULT_MONEY_TYPES,
    TRANSACTION_FEED_SCHEMA,
    TYPED_TRANSACTIONS_SCHEMA,
    MoneyTypes,
)
from tillflow.sources.csv_files import read_csv, write_csv
from tillflow.sources.dataset import stream_folder
from tillflow.sources.delivered_files import read_folder
from tillflow.sources.scratch import write_parquet
from tillflow.sources.store import Store
from tillflow.sources.synthetic import DEFAULT_START, FAULT_RATE
from tillflow.streaming import alerts, deliveries, files, reports, segments

_SESSION_DEFAULTS = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}

# Per streaming job: how it starts, the schema of its input, and the table to show when it stops.
_STREAMING_JOBS = {
    "clean": (
        deliveries.start_cleaning,
        TRANSACTION_FEED_SCHEMA,
        deliveries.CLEAN_DELIVERIES,
    ),
    "latest": (
        deliveries.start_latest_transactions,
        TRANSACTION_FEED_SCHEMA,
        deliveries.LATEST_TRANSACTIONS,
    ),
    "reject-rates": (
        deliveries.start_reject_rates,
        TRANSACTION_FEED_SCHEMA,
        deliveries.REJECT_RATES,
    ),
    "daily-spending": (
        deliveries.start_on_time_daily_spending,
        TRANSACTION_FEED_SCHEMA,
        deliveries.DAILY_TOTALS,
    ),
    "suspect-alerts": (
        alerts.start_suspect_alerts,
        TRANSACTION_FEED_SCHEMA,
        alerts.ALERTS,
    ),
    "running-median-alerts": (
        alerts.start_running_median_alerts,
        TRANSACTION_FEED_SCHEMA,
        alerts.ALERTS,
    ),
    "weekly-spending": (
        reports.start_weekly_spending,
        TYPED_TRANSACTIONS_SCHEMA,
        reports.WEEKLY_SPENDING,
    ),
    "customer-behavior": (
        reports.start_customer_behavior,
        TYPED_TRANSACTIONS_SCHEMA,
        reports.CUSTOMER_BEHAVIOR,
    ),
    "declining-customers": (
        reports.start_declining_customers,
        TYPED_TRANSACTIONS_SCHEMA,
        reports.DECLINING_CUSTOMERS,
    ),
    "segments": (
        segments.start_segment_assignment,
        TYPED_TRANSACTIONS_SCHEMA,
        segments.SEGMENTS,
    ),
    "online-segments": (
        segments.start_online_segments,
        TYPED_TRANSACTIONS_SCHEMA,
        segments.CENTROIDS,
    ),
}


def _generate(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Write made-up transactions, about a tenth of them faulty, as CSV."""
    shape = {
        name: getattr(args, name)
        for name in ("customer_id", "customers", "seed", "start", "fault_rate")
    }
    return {
        "transactions": standard.generate_dataset(
            spark, args.output, row_count=args.rows, **shape
        )
    }


def _clean(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Validate a CSV export strictly; write the clean table and the bad rows."""
    return standard.clean_transactions(
        spark, args.input, args.output, _build_options(args)
    )


def _reports(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Write weekly spending, customer behaviour and the customers whose order counts fall."""
    return standard.customer_reports(
        spark, args.input, args.output, _build_options(args)
    )


def _suspects(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Write the transactions whose amount is above a multiple of the median."""
    return standard.suspect_transactions(
        spark, args.input, args.output, _build_options(args)
    )


def _segments(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Cluster the customers by order count and spend; write their segments and the model."""
    return standard.customer_segments(
        spark, args.input, args.output, _build_options(args)
    )


def _run_all(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Run clean, reports, suspects and segments; a stopped run resumes where it was."""
    return {
        "outputs": standard.run_all_jobs(
            spark, args.input, args.output, _build_options(args)
        )
    }


def _compare_settings(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Show what finer money, rejecting NaN and counting products by name would change in the reports."""
    return {
        "impact": settings_impact.report_settings_impact(
            spark, args.input, args.output, _build_options(args)
        )
    }


def _clean_files(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Run the cleaning job on a folder of CSV files whose headers differ."""
    return file_loads.clean_files(
        read_folder(spark, args.input), args.output, _build_options(args)
    )


def _load_files(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Append the CSV files that are new in a folder to a clean table stored by month."""
    files.start_file_loads(
        spark, args.input, args.output, args.interval
    ).awaitTermination()
    return {"months": file_loads.summarize_monthly_loads(spark, args.output)}


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Merge a load of the feed into the stored transactions, which start as the CSV export."""
    feed_loads.init_transactions(_read_export(spark, args), args.output)
    feed_loads.merge_deliveries(_load(spark, args), args.output)
    return {"transactions": feed_loads.read_transactions(spark, args.output)}


def _update_weekly(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Apply a load of the feed to the stored weekly spending, which starts from the CSV export."""
    feed_loads.init_weekly_report(_read_export(spark, args), args.output)
    feed_loads.update_weekly_report(_load(spark, args), args.output)
    return {"weekly_spending": Store(spark, args.output).read(feed_loads.WEEKLY_REPORT)}


def _keep_history(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Add a load of the feed to the stored versions of all transactions, which start as the CSV export."""
    history_loads.init_history(_read_export(spark, args), args.output)
    history_loads.record_deliveries(_load(spark, args), args.output)
    return {"history": history_loads.read_history(spark, args.output)}


def _as_of(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Export from a stored history, as CSV, the transactions as they stood at a given time."""
    return {
        "transactions": write_csv(
            history_loads.read_as_of(spark, args.history, args.time), args.output
        )
    }


def _predict_lapses(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Learn from typed transactions who stops buying; write the model, every customer's score and the errors."""
    rows = _read_reportable_rows(spark, args)
    return predictions.predict_lapses(
        rows, args.output, args.learning_date, args.scoring_date, args.months
    )


def _score_lapses(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Score every customer of typed transactions with a saved lapse model."""
    return predictions.score_lapses(
        _read_reportable_rows(spark, args), args.model, args.output, args.scoring_date
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Forecast every product's weekly units from typed transactions; write the forecasts and their errors."""
    return predictions.forecast_demand(
        _read_reportable_rows(spark, args), args.output, args.start, args.weeks
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Quarantine the CSV export's invalid rows, and repair those that the feed corrects."""
    quarantined = derived.write_quarantine(
        _read_export(spark, args), f"{args.output}/quarantine"
    )
    return derived.reprocess_quarantine(quarantined, _load(spark, args), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Keep a table current from the Parquet files that arrive in a folder."""
    start, schema, table = _STREAMING_JOBS[args.job]
    extra = {}
    if args.job == "suspect-alerts":
        extra["history"] = with_total_amount(
            spark.read.schema(TYPED_TRANSACTIONS_SCHEMA).parquet(args.history)
        )
    elif args.job.endswith("segments"):
        extra["model"] = (
            ClusterModel.load(spark, args.model) if args.model else INITIAL_MODEL
        )
    arrivals = stream_folder(spark, args.input, schema)
    start(
        arrivals, folder=args.output, interval=args.interval, **extra
    ).awaitTermination()
    return {table.name: Store(spark, args.output).read(table)}


def _query(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Run a named query on a dataset folder."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    return {args.name: write_parquet(result, args.output) if args.output else result}


def _build_options(args: argparse.Namespace) -> standard.Options:
    given = {
        field.name: getattr(args, field.name)
        for field in fields(standard.Options)
        if field.name in args
    }
    return standard.Options(
        money=MoneyTypes(args.price_type, args.discount_type), **given
    )


def _decimal_type(text: str) -> DecimalType:
    precision, scale = map(int, text.split(","))
    return DecimalType(precision, scale)


def _quantity(text: str) -> int | None:
    return None if text == "reject" else int(text)


def _read_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_csv(spark, args.input, multiline=args.multiline)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(TRANSACTION_FEED_SCHEMA).parquet(args.feed)


def _read_reportable_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_reportable_table(
        spark.read.schema(TYPED_TRANSACTIONS_SCHEMA).parquet(args.input)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Analytics jobs for retail transactions."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--preview",
            type=int,
            default=10,
            metavar="ROWS",
            help="rows to show of each output",
        )
        sub.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for path in paths:
            sub.add_argument(path)
        return sub

    def export_command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        sub = command(run, "input", *paths, "output")
        sub.add_argument(
            "--multiline",
            action="store_true",
            help="quoted values of the input hold line breaks",
        )
        return sub

    generate = command(_generate, "output")
    generate.add_argument("--rows", type=int, default=1_000_000)
    generate.add_argument(
        "--customer-id", type=int, default=1, help="number of the first customer"
    )
    generate.add_argument(
        "--customers", type=int, default=1, help="how many customers share the rows"
    )
    generate.add_argument("--seed", type=int, default=0)
    generate.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=DEFAULT_START,
        help="earliest order time",
    )
    generate.add_argument("--fault-rate", type=float, default=FAULT_RATE)

    standard_jobs = list(
        map(
            export_command,
            (_clean, _reports, _suspects, _segments, _run_all, _compare_settings),
        )
    )
    _, reporting, suspects, clustering, run_all, comparison = standard_jobs
    for job in (*standard_jobs, command(_clean_files, "input", "output")):
        job.add_argument(
            "--price-type",
            type=_decimal_type,
            default=DEFAULT_MONEY_TYPES.price,
            metavar="DIGITS,PLACES",
        )
        job.add_argument(
            "--discount-type",
            type=_decimal_type,
            default=DEFAULT_MONEY_TYPES.discount,
            metavar="DIGITS,PLACES",
        )
    for job in (reporting, suspects, run_all, comparison):
        job.add_argument(
            "--nan-quantity",
            type=_quantity,
            default=0,
            help='what NaN counts as, or "reject"',
        )
    for job in (reporting, run_all, comparison):
        job.add_argument(
            "--product-column",
            default="price",
            help="its distinct values count as products",
        )
    for job in (suspects, run_all):
        job.add_argument("--multiplier", type=float, default=SUSPECT_MULTIPLIER)
        job.add_argument(
            "--relative-error",
            type=float,
            help="estimate the median, to this share of the ranks",
        )
    for job in (clustering, run_all):
        job.add_argument("--clusters", type=int, default=DEFAULT_NUM_CLUSTERS)
        job.add_argument("--seed", type=int, default=SEED)
    for run in (_merge_feed, _update_weekly, _keep_history, _repair):
        export_command(run, "feed")
    as_of = command(_as_of, "history", "output")
    as_of.add_argument(
        "--time",
        type=datetime.fromisoformat,
        required=True,
        help="in UTC unless it has an offset",
    )

    a_date = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
    learning, forecast = (
        command(run, "input", "output") for run in (_predict_lapses, _forecast)
    )
    learning.add_argument("--learning-date", **a_date)
    learning.add_argument(
        "--months",
        type=int,
        default=LAPSE_MONTHS,
        help="this long without an order is a lapse",
    )
    for job in (learning, command(_score_lapses, "input", "model", "output")):
        job.add_argument("--scoring-date", **a_date)
    forecast.add_argument("--start", **a_date)
    forecast.add_argument("--weeks", type=int, default=HORIZON_WEEKS)

    keep_running = {
        "help": 'keep running, with a micro-batch this often, e.g. "1 minute"'
    }
    command(_load_files, "input", "output").add_argument("--interval", **keep_running)
    stream = command(_stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("input")
    stream.add_argument("output")
    stream.add_argument("--interval", **keep_running)
    stream.add_argument(
        "--history", help="typed transactions in Parquet; required by suspect-alerts"
    )
    stream.add_argument("--model", help="the folder of a saved segment model")

    query = command(_query)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="write the whole result here, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30} {query.__doc__}")
        return
    if args.command == "stream" and args.job == "suspect-alerts" and not args.history:
        parser.error("suspect-alerts needs --history")
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")

    settings = _SESSION_DEFAULTS | dict(setting.split("=", 1) for setting in args.conf)
    spark = (
        SparkSession.builder.appName(f"tillflow {args.command}")
        .config(map=settings)
        .getOrCreate()
    )
    for name, rows in args.run(spark, args).items():
        if args.preview > 0:
            print(name)
            rows.show(args.preview, truncate=40)

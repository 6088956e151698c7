"""Customer reports over the typed transactions, excluding rows with a null in any column."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import behavior, declines, rollup, spending, trailing
from tillflow.plans import predictions
from tillflow.plans.standard import Outputs
from tillflow.queries.common import (
    cast_to_double,
    complete_rows,
    read_typed_transactions,
)
from tillflow.sources.scratch import create_scratch_folder

REPORTING_MONTH = date(2025, 12, 1)
SCORING_DATE = date(2026, 1, 1)
LAPSE_LEARNING_DATE = date(2025, 7, 1)
LAPSE_SCORING_DATE = date(2025, 10, 1)


def weekly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net spend per customer and ISO week number, aggregated across years."""
    return cast_to_double(
        spending.weekly_spending(complete_rows(spark, data_dir)), "weekly_spending"
    )


def calendar_weekly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net spend per customer, ISO year and week."""
    return cast_to_double(
        spending.calendar_weekly_spending(complete_rows(spark, data_dir)),
        "weekly_spending",
    )


def weekly_spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly spend per customer, with week-over-week change and a four-week moving average."""
    return cast_to_double(
        spending.weekly_spending_trend(complete_rows(spark, data_dir)),
        "weekly_spending",
        "change",
    )


def weekly_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend for each calendar week, with their share of weekly revenue."""
    return cast_to_double(
        spending.weekly_top_customers(complete_rows(spark, data_dir)), "weekly_spending"
    )


def trailing_week_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its customer's trailing seven-day order count and spend, to detect spikes."""
    transactions_df = complete_rows(spark, data_dir).select(
        "transaction_id", "customer_id", "order_date", "total_amount"
    )
    return cast_to_double(
        trailing.with_trailing_totals(transactions_df), "total_amount", "trailing_spent"
    )


def customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct order count, net spend and distinct price count."""
    return cast_to_double(
        behavior.customer_behavior(complete_rows(spark, data_dir)), "total_spent"
    )


def approx_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``customer_behavior`` with approximate distinct counts; spend is still exact."""
    return cast_to_double(
        behavior.approx_customer_behavior(complete_rows(spark, data_dir)), "total_spent"
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate active customer counts for each calendar week and its trailing four-week window."""
    return behavior.approx_active_customers(complete_rows(spark, data_dir))


def spending_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the behaviour metrics by month, year and all time, both per customer and overall."""
    years = rollup.order_years(read_typed_transactions(spark, data_dir))
    return cast_to_double(
        rollup.spending_rollup(complete_rows(spark, data_dir), years), "total_spent"
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first purchase month."""
    return cast_to_double(
        behavior.cohort_retention(complete_rows(spark, data_dir)), "total_spent"
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_to_double(
        behavior.rfm_scores(complete_rows(spark, data_dir), scoring_date), "total_spent"
    )


def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per customer and month number, aggregated across years."""
    return declines.monthly_order_counts(complete_rows(spark, data_dir))


def monthly_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order counts with lagged counts from the customer's previous two active months."""
    return declines.with_monthly_lags(monthly_order_counts(spark, data_dir))


def declining_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a customer's order count declined for the second consecutive time."""
    return declines.declining_months(monthly_order_counts(spark, data_dir))


def declining_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose order counts decline over any three successive active months."""
    return declines.declining_customers(complete_rows(spark, data_dir))


def consecutive_month_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's runs of three or more consecutive calendar months with strictly decreasing order counts."""
    return declines.consecutive_month_declines(complete_rows(spark, data_dir))


def recent_month_decline(
    spark: SparkSession, data_dir: str, reporting_month: date = REPORTING_MONTH
) -> DataFrame:
    """Return customers whose order counts declined over the three calendar months ending with ``reporting_month``."""
    return declines.recent_month_decline(
        complete_rows(spark, data_dir), reporting_month
    )


def _run_lapse_prediction(spark: SparkSession, data_dir: str) -> Outputs:
    scratch_dir = create_scratch_folder(spark, "lapses")
    return predictions.predict_lapses(
        complete_rows(spark, data_dir),
        scratch_dir,
        LAPSE_LEARNING_DATE,
        LAPSE_SCORING_DATE,
    )


def customer_lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted lapse probability (no purchase in the next quarter) and the actual outcome."""
    scores_df = _run_lapse_prediction(spark, data_dir)["scores"]
    return scores_df.select(
        "customer_id", "recency_days", "lapse_probability", "lapsed"
    )


def lapse_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected lapses, actual lapses and customer spend for each of ten lapse probability bins."""
    return cast_to_double(
        _run_lapse_prediction(spark, data_dir)["calibration"],
        "expected_lapses",
        "yearly_spent",
    )

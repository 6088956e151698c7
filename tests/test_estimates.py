"""Compare approximate aggregates with exact results, on inputs large enough for the sketches to be inexact."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tillflow.operators import behavior
from tillflow.operators.cleaning import build_reportable_table, with_total_amount
from tillflow.plans.derived import (
    MONTHLY_SUMMARIES,
    add_to_monthly_summaries,
    read_period_quartiles,
)
from tillflow.queries import customers, customers_sql
from tillflow.schemas import TYPED_TRANSACTIONS_SCHEMA
from tillflow.sources.store import Store
from tillflow.sources.synthetic import generate_transactions


@pytest.fixture(scope="module")
def rows(spark, awkward):
    """Return synthetic transactions, skewed so that one customer has a third of them, plus the edge-case rows."""
    synthetic_df = generate_transactions(spark, 120_000, customers=60_000).withColumns(
        {
            "customer_id": F.when(F.col("quantity") <= 3, "giant").otherwise(
                F.col("customer_id")
            ),
            "product_name": F.lit("Mug"),
        }
    )
    return synthetic_df.unionByName(
        create_df(spark, awkward["typed_transactions"], TYPED_TRANSACTIONS_SCHEMA)
    )


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_customer_behavior_is_within_tolerance(rows):
    exact_by_customer = {
        row.customer_id: row
        for row in behavior.customer_behavior(build_reportable_table(rows)).collect()
    }
    estimates = behavior.approx_customer_behavior(
        build_reportable_table(rows)
    ).collect()
    assert (
        len(estimates) == len(exact_by_customer)
        and exact_by_customer["giant"].total_orders > 30_000
    )
    for row in estimates:
        exact = exact_by_customer[row.customer_id]
        assert row.total_spent == exact.total_spent
        assert is_within_tolerance(
            row.total_orders, exact.total_orders
        ) and is_within_tolerance(row.unique_products, exact.unique_products)


def test_small_counts_are_exact(spark, awkward_dir):
    estimates = collect_sorted_rows(
        customers.approx_customer_behavior(spark, awkward_dir)
    )
    assert_rows_equal(
        estimates,
        collect_sorted_rows(
            run_duckdb_sql(customers_sql.CUSTOMER_BEHAVIOR, awkward_dir)
        ),
    )


def test_approx_active_customers_is_within_tolerance(rows):
    customers_by_week = defaultdict(list)
    for customer_id, order_date in (
        build_reportable_table(rows).select("customer_id", "order_date").collect()
    ):
        customers_by_week[
            order_date.date() - timedelta(days=order_date.weekday())
        ].append(customer_id)
    estimates = behavior.approx_active_customers(build_reportable_table(rows)).collect()
    assert sorted(row.week_start for row in estimates) == sorted(customers_by_week)
    for week, order_count, active, active_4_weeks in estimates:
        recent_customers = {
            customer_id
            for lag in range(4)
            for customer_id in customers_by_week.get(week - timedelta(weeks=lag), [])
        }
        assert order_count == len(customers_by_week[week])
        assert is_within_tolerance(
            active, len(set(customers_by_week[week]))
        ) and is_within_tolerance(active_4_weeks, len(recent_customers))


def test_quartiles_from_incremental_summaries_are_within_rank_error(
    spark, rows, tmp_path
):
    amounts_df = with_total_amount(rows)
    is_late = (F.xxhash64("transaction_id") % 30 == 0) | (F.year("order_date") > 2024)
    add_to_monthly_summaries(amounts_df.filter(~is_late), str(tmp_path), "first")
    for _ in range(2):
        add_to_monthly_summaries(amounts_df.filter(is_late), str(tmp_path), "second")

    amounts_by_period = defaultdict(list)
    for order_date, amount in (
        amounts_df.select("order_date", "total_amount").dropna().collect()
    ):
        for period in (f"{order_date:%Y-%m}", f"{order_date:%Y}", "all"):
            amounts_by_period[period].append(float(amount))
    estimates = read_period_quartiles(spark, str(tmp_path)).collect()
    assert sorted(row.period for row in estimates) == sorted(amounts_by_period)
    for period, count, *quartiles in estimates:
        values = sorted(amounts_by_period[period])
        assert count == len(values) and quartiles == sorted(quartiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert bisect_right(values, estimate) >= math.floor(
                (quantile - 0.005) * count
            )
            assert bisect_left(values, estimate) <= math.ceil(
                (quantile + 0.005) * count
            )
    assert (
        Store(spark, str(tmp_path))
        .read(MONTHLY_SUMMARIES)
        .agg(F.max(F.length("summary")))
        .first()[0]
        < 60_000
    )


def test_late_arriving_row_is_added_to_its_month_exactly_once(spark, tmp_path):
    def create_orders(day: str, count: int):
        return spark.range(count).select(
            F.lit(day).cast("date").alias("order_date"),
            F.col("id").alias("total_amount"),
        )

    add_to_monthly_summaries(create_orders("2024-01-05", 100), str(tmp_path), "january")
    for _ in range(2):
        add_to_monthly_summaries(
            create_orders("2024-02-05", 100).union(create_orders("2024-01-31", 1)),
            str(tmp_path),
            "february",
        )
    counts = {
        row.period: row.amount_count
        for row in read_period_quartiles(spark, str(tmp_path)).collect()
    }
    assert counts == {"2024-01": 101, "2024-02": 100, "2024": 201, "all": 201}

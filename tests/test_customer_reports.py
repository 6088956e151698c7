"""Tests for customer report semantics, using inputs small enough to verify by hand."""

import random
from datetime import date, datetime
from decimal import Decimal

from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    write_dataset,
)
from tillflow.operators import behavior, declines, segments, spending
from tillflow.operators.cleaning import build_reportable_table
from tillflow.queries.customers import spending_rollup
from tillflow.queries.customers_sql import SPENDING_ROLLUP
from tillflow.schemas import TYPED_TRANSACTIONS_SCHEMA

# Order counts per customer, keyed by (year, month).
MONTHLY_ORDER_COUNTS = {
    "plain": {(2024, 1): 3, (2024, 2): 2, (2024, 3): 1},
    "tie": {(2024, 1): 3, (2024, 2): 3, (2024, 3): 1},
    "gaps": {(2024, 1): 3, (2024, 5): 2, (2024, 11): 1},
    "new year": {(2023, 11): 3, (2023, 12): 2, (2024, 1): 1},
    "recovered": {(2024, 1): 3, (2024, 2): 2, (2024, 3): 1, (2024, 4): 9},
    "stopped": {(2024, 1): 2, (2024, 2): 1},
    "two januaries": {(2023, 1): 2, (2024, 1): 2, (2024, 2): 3, (2024, 3): 1},
    "long": {(2024, 1): 4, (2024, 2): 3, (2024, 3): 2, (2024, 4): 1},
}


def transactions(spark, rows):
    typed_rows = [
        (txn_id, customer_id, order_date, Decimal(price), quantity, Decimal(0), "Mug")
        for txn_id, customer_id, order_date, price, quantity in rows
    ]
    return build_reportable_table(
        create_df(spark, typed_rows, TYPED_TRANSACTIONS_SCHEMA)
    )


def four_orders(spark):
    return transactions(
        spark,
        [
            ("T1", "A", datetime(2023, 1, 1), 10, 1),
            ("T2", "A", datetime(2023, 1, 2), 10, 2),
            ("T3", "A", datetime(2024, 1, 1), 20, 2),
            ("T3", "A", datetime(2024, 12, 30), 20, 4),
        ],
    )


def monthly_orders(spark):
    rows = [
        ("T", customer_id, datetime(year, month, 15), 1, 1)
        for customer_id, monthly_counts in MONTHLY_ORDER_COUNTS.items()
        for (year, month), order_count in monthly_counts.items()
        for _ in range(order_count)
    ]
    return transactions(spark, rows)


def customers(df) -> list[str]:
    return [
        customer_id for customer_id, in collect_sorted_rows(df.select("customer_id"))
    ]


def test_week_numbers_merge_years_and_calendar_weeks_do_not(spark):
    assert collect_sorted_rows(spending.weekly_spending(four_orders(spark))) == [
        ("A", 1, 140),
        ("A", 52, 10),
    ]
    weekly_df = spending.calendar_weekly_spending(four_orders(spark)).select(
        "iso_year", "week", "weekly_spending"
    )
    assert collect_sorted_rows(weekly_df) == [
        (2022, 52, 10),
        (2023, 1, 20),
        (2024, 1, 40),
        (2025, 1, 80),
    ]


def test_behavior_counts_distinct_orders_and_features_count_rows(spark):
    assert collect_sorted_rows(behavior.customer_behavior(four_orders(spark))) == [
        ("A", 3, 150, 2)
    ]
    assert collect_sorted_rows(
        behavior.customer_behavior(four_orders(spark), "product_name")
    ) == [("A", 3, 150, 1)]
    assert collect_sorted_rows(segments.customer_features(four_orders(spark))) == [
        ("A", 4, 60)
    ]


def test_declines_by_month_number(spark):
    expected = ["gaps", "long", "plain", "recovered", "two januaries"]
    assert customers(declines.declining_customers(monthly_orders(spark))) == expected


def test_decline_count_aggregate_matches_declining_customers(spark):
    decline_count = declines.count_declining_months(declines.counts_by_month_number())
    actual = dict(
        collect_sorted_rows(
            monthly_orders(spark).groupBy("customer_id").agg(decline_count)
        )
    )
    assert actual == dict.fromkeys(MONTHLY_ORDER_COUNTS, 0) | {
        "gaps": 1,
        "long": 2,
        "plain": 1,
        "recovered": 1,
        "two januaries": 1,
    }


def test_declines_by_calendar_month(spark):
    streaks_df = declines.consecutive_month_declines(monthly_orders(spark)).select(
        "customer_id", "months"
    )
    assert collect_sorted_rows(streaks_df) == [
        ("long", 4),
        ("new year", 3),
        ("plain", 3),
        ("recovered", 3),
    ]


def test_recent_decline_includes_customers_who_stopped_ordering(spark):
    recent_df = declines.recent_month_decline(monthly_orders(spark), date(2024, 3, 20))
    assert customers(recent_df) == ["long", "plain", "recovered", "stopped"]


def test_rollup_handles_years_spanning_multiple_bitmap_words(spark, tmp_path):
    rng = random.Random(0)
    years = [1970, *range(2015, 2027), 9999]
    order_dates = (
        datetime(rng.choice(years), rng.choice([1, 2, 11, 12]), 1) for _ in range(400)
    )
    prices = (Decimal(rng.randrange(9)) for _ in range(400))
    rows = [
        (f"T{rng.randrange(90)}", rng.choice("abc"), *row, 1, Decimal(0), "Mug")
        for row in zip(order_dates, prices)
    ]
    data_dir = write_dataset(tmp_path, typed_transactions=rows)
    assert_matches_sql(spending_rollup(spark, data_dir), SPENDING_ROLLUP, data_dir)

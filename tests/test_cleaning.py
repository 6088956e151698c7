"""Tests for strict and lenient cleaning, varying one field of a valid row at a time. Invalid values are synthetic."""

from decimal import Decimal

import pytest

from tests.support import create_df, collect_sorted_rows
from tillflow.operators import cleaning, quality
from tillflow.schemas import RAW_TRANSACTIONS_SCHEMA

VALID_ROW = {
    "transaction_id": "TXN_0000000",
    "customer_id": "STD_1",
    "order_date": "2024-03-05 10:11:12.123456",
    "price": "100.0",
    "quantity": "2",
    "discount": "0.1",
    "product_name": "Mug",
}

# (field, value, strict rejection reasons, lenient outcome, lenient total amount)
CASES = [
    ("price", "100.0", None, "kept", "180"),
    ("price", "INVALID", "price:malformed", "rejected", None),
    ("price", "-5.00", "price:malformed", "kept", "-9"),
    ("price", "12.", None, "kept", "21.6"),
    ("price", "1e3", "price:malformed", "kept", "1800"),
    ("price", "88888888888888.88", "price:overflow", "rejected", None),
    ("quantity", "NaN", "quantity:malformed", "kept", "0"),
    ("quantity", "3.7", None, "kept", "270"),
    ("quantity", None, "quantity:missing", "rejected", None),
    ("discount", "", "discount:missing", "lost", None),
    ("discount", ".5", "discount:malformed", "kept", "100"),
    ("discount", "1.5", None, "kept", "-100"),
    ("order_date", "not-a-date", "order_date:malformed", "lost", "180"),
    ("customer_id", None, None, "lost", "180"),
    ("product_name", "", None, "lost", "180"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (*{**VALID_ROW, field: value}.values(), case_id)
        for case_id, (field, value, *_) in enumerate(CASES)
    ]
    return create_df(spark, rows, f"{RAW_TRANSACTIONS_SCHEMA}, case int")


def collect_case_ids(df) -> set[int]:
    return {case_id for case_id, in collect_sorted_rows(df.select("case"))}


def test_strict_rules_split_rows_into_valid_and_rejected(raw):
    typed_df = cleaning.cast_strict(raw)
    rejected_ids = {
        case_id for case_id, (_, _, reasons, *_) in enumerate(CASES) if reasons
    }
    assert collect_case_ids(cleaning.strict_rejects(typed_df)) == rejected_ids
    assert (
        collect_case_ids(cleaning.strict_valid(typed_df))
        == set(range(len(CASES))) - rejected_ids
    )


def test_quarantine_preserves_raw_values_and_adds_reasons(raw):
    quarantined = {row.case: row for row in cleaning.quarantine(raw).collect()}
    assert {case_id: row.reasons for case_id, row in quarantined.items()} == {
        n: c[2] for n, c in enumerate(CASES) if c[2]
    }
    assert all(
        row[CASES[case_id][0]] == CASES[case_id][1]
        for case_id, row in quarantined.items()
    )


def test_reasons_list_every_failing_field_in_order(spark):
    raw_df = create_df(
        spark,
        [(None, None, None, "$1", "4410938276054", None, None)],
        RAW_TRANSACTIONS_SCHEMA,
    )
    reasons = "order_date:missing,price:malformed,quantity:overflow,discount:missing"
    assert cleaning.quarantine(raw_df).first().reasons == reasons


def test_lenient_outcomes_match_filters(raw):
    typed_df = cleaning.cast_lenient(raw)
    actual = collect_sorted_rows(
        cleaning.with_lenient_outcome(typed_df).select("case", "fate", "total_amount")
    )
    assert set(actual) == {
        (case_id, outcome, amount and Decimal(amount))
        for case_id, (*_, outcome, amount) in enumerate(CASES)
    }
    assert collect_case_ids(cleaning.drop_incomplete(typed_df)) == {
        case_id for case_id, outcome, _ in actual if outcome == "kept"
    }
    assert collect_case_ids(cleaning.lenient_rejects(typed_df)) == {
        case_id for case_id, outcome, _ in actual if outcome == "rejected"
    }


def test_drop_incomplete_drops_rows_with_nan_or_null_in_extra_columns(spark):
    rows = [(1, 0.5, "a"), (2, float("nan"), "a"), (3, 0.5, None)]
    df = create_df(spark, rows, "case int, weight double, `till.no` string")
    assert collect_case_ids(cleaning.drop_incomplete(df)) == {1}


def test_customer_ids_differing_in_surrounding_whitespace_are_variants(spark):
    ids = [
        "STD_1",
        "STD_1",
        "STD_1\t",
        "\r\nstd_1 ",
        "\x0bSTD_1\x0c",
        "STD_1\xa0",
        "STD_2",
    ]
    variants_df = quality.find_customer_id_variants(
        create_df(spark, [(value,) for value in ids], "customer_id string")
    )
    assert collect_sorted_rows(variants_df) == [("STD_1", "STD_1", 4, 5, 3)]

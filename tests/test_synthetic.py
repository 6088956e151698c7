import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, collect_sorted_rows, settings
from tillflow.plans.standard import generate_dataset
from tillflow.queries import jobs
from tillflow.schemas import REQUIRED_COLUMNS, TYPED_TRANSACTIONS_SCHEMA
from tillflow.sources.synthetic import inject_faults, generate_transactions

ROWS = 60_000


def assert_proportion(count: int, total: int, expected_rate: float) -> None:
    assert abs(count - total * expected_rate) <= 4 * math.sqrt(
        total * expected_rate * (1 - expected_rate)
    )


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    with settings(spark, spark_sql_session_timeZone="America/New_York"):
        df = generate_dataset(
            spark, str(tmp_path_factory.mktemp("generated")), row_count=ROWS
        )
        assert df.dtypes == [(name, "string") for name in REQUIRED_COLUMNS]
        return df.toPandas()


def test_generates_expected_ids_and_order_dates(generated):
    assert sorted(generated.transaction_id) == [f"TXN_{i:07d}" for i in range(ROWS)]
    assert set(generated.customer_id) == {"STD_1"}
    assert set(generated.order_date) == {
        str(datetime(2024, 1, 1, 9, 30) + timedelta(days=day)) for day in range(731)
    }


def test_ten_percent_of_rows_have_one_invalid_field(generated):
    invalid_price = generated.price == "INVALID"
    invalid_quantity = generated.quantity == "NaN"
    assert_proportion(invalid_price.sum(), ROWS, 0.05)
    assert_proportion(invalid_quantity.sum(), ROWS, 0.05)
    assert not (invalid_price & invalid_quantity).any()


def test_values_are_uniform_and_independent(generated):
    valid_pdf = generated[
        (generated.price != "INVALID") & (generated.quantity != "NaN")
    ]
    assert (
        valid_pdf.price.str.fullmatch(r"\d+\.\d\d").all()
        and valid_pdf.discount.str.fullmatch(r"0\.\d\d").all()
    )
    day_offsets = (
        valid_pdf.order_date.astype("datetime64[s]") - datetime(2024, 1, 1)
    ).dt.days
    values = np.column_stack(
        [valid_pdf[["price", "quantity", "discount"]].astype(float), day_offsets]
    )
    for column, (low, high) in zip(values.T, [(10, 1000), (1, 10), (0, 0.5), (0, 730)]):
        assert (column.min(), column.max()) == pytest.approx(
            (low, high), abs=(high - low) / 1000
        )
        assert low <= column.min() and column.max() <= high
        assert abs(column.mean() - (low + high) / 2) <= 4 * column.std() / math.sqrt(
            len(column)
        )
    assert np.abs(np.corrcoef(values.T) - np.eye(4)).max() < 4 / math.sqrt(len(values))


def test_rows_depend_only_on_row_index_and_seed(spark):
    baseline = collect_sorted_rows(
        generate_transactions(spark, 100, seed=5, customers=9)
    )
    assert (
        baseline
        == collect_sorted_rows(
            generate_transactions(spark, 1_000, seed=5, customers=9)
        )[:100]
    )
    assert baseline != collect_sorted_rows(
        generate_transactions(spark, 100, seed=6, customers=9)
    )
    assert {row[1] for row in baseline} == {f"STD_{i}" for i in range(1, 10)}


def test_ids_longer_than_padding_are_not_truncated(spark):
    long_ids_df = (
        generate_transactions(spark, 10_000_001)
        .select("transaction_id")
        .where(F.length("transaction_id") != 11)
    )
    assert collect_sorted_rows(long_ids_df) == [("TXN_10000000",)]


def test_row_count_matches_raw_table(spark, awkward, awkward_dir):
    assert jobs.generate_dataset(spark, awkward_dir).count() == len(
        awkward["raw_transactions"]
    )


def test_inject_faults_preserves_other_fields_and_is_independent_of_partitioning(
    spark, awkward
):
    indexed_rows = [(*row, i) for i, row in enumerate(awkward["typed_transactions"])]
    df = create_df(spark, indexed_rows, f"{TYPED_TRANSACTIONS_SCHEMA}, number int")
    actual = collect_sorted_rows(inject_faults(df, rate=0.4))
    assert actual == collect_sorted_rows(
        inject_faults(df.repartition(5).sortWithinPartitions("price"), rate=0.4)
    )

    faults = {row[7]: row[8] for row in actual}
    expected = [
        (
            *row[:3],
            (
                "INVALID"
                if faults[row[7]] == "price"
                else None if row[3] is None else f"{row[3]:.2f}"
            ),
            (
                "NaN"
                if faults[row[7]] == "quantity"
                else None if row[4] is None else str(row[4])
            ),
            row[5] if row[5] is None else round(row[5], 2),
            *row[6:],
            faults[row[7]],
        )
        for row in indexed_rows
    ]
    assert_rows_equal(actual, expected)
    fault_counts = Counter(faults.values())
    assert_proportion(fault_counts["price"], len(actual), 0.2)
    assert_proportion(fault_counts["quantity"], len(actual), 0.2)

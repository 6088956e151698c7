"""Test the settings impact report against hand-computed totals and the output of the reporting job."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType

from tests.plans import recorded
from tests.support import create_df, collect_sorted_rows
from tillflow.cli import main
from tillflow.plans import standard
from tillflow.plans.settings_impact import (
    DEFAULT_SCENARIOS,
    compare_settings,
    report_settings_impact,
)
from tillflow.schemas import RAW_TRANSACTIONS_SCHEMA, MoneyTypes

# Synthetic data with some intentionally malformed rows.
EXPORT_CSV = """transaction_id,customer_id,order_date,price,quantity,discount,product_name
T1,eighth,2024-01-05,100,2,0.125,Mug
T2,hair,2024-01-05,1.000001,1,0,Mug
T3,nan only,2024-01-05,10,NaN,0,Mug
T4,fading,2024-01-05,5,1,0,Mug
T4,fading,2024-01-06,5,1,0,mug
T5,fading,2024-01-07,5,NaN,0,Mug
T6,fading,2024-02-05,5,1,0,Mug
T7,fading,2024-02-06,5,1,0,Mug
T8,fading,2024-03-05,5,1,0,Mug
T9,junk,2024-01-05,INVALID,1,0,Mug
T10,nameless,2024-01-05,7,1,0,
T11,rounded up,2024-01-05,9999999999.996,1,1,Mug
"""


@pytest.fixture
def export(tmp_path) -> str:
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    return str(tmp_path / "export.csv")


def test_scenarios_match_expected_totals_with_single_scan(spark, export, tmp_path):
    with recorded(spark) as recording:
        actual = collect_sorted_rows(
            report_settings_impact(spark, export, f"{tmp_path}/impact")
        )
    assert actual == [
        ("default", 2, 4, 8, Decimal(174 + 1 + 25), 4, 1, 0),
        ("fine_money", 1, 5, 9, Decimal("201.000001"), 5, 1, 3),
        ("named_products", 2, 4, 8, Decimal(200), 5, 1, 1),
        ("nan_rejected", 4, 3, 6, Decimal(200), 3, 0, 2),
    ]
    assert (
        sum(
            export in node["metadata"]["Location"]
            for node in recording.nodes("Scan csv")
        )
        == 1
    )

    options = replace(standard.DEFAULTS, **DEFAULT_SCENARIOS["fine_money"])
    outputs = standard.customer_reports(spark, export, f"{tmp_path}/reports", options)
    _, *metrics = zip(*collect_sorted_rows(outputs["customer_behavior"]))
    counts = [
        outputs[name].count()
        for name in ("bad_rows", "customer_behavior", "decreasing_orders")
    ]
    assert (*counts[:2], *map(sum, metrics), counts[2]) == actual[1][1:7]


def test_scenarios_share_scans_for_bad_rows_and_declines(spark, export, tmp_path):
    with recorded(spark) as recording:
        report_settings_impact(spark, export, f"{tmp_path}/impact")
    num_rows = len(EXPORT_CSV.splitlines()) - 1
    num_scenarios = 1 + len(DEFAULT_SCENARIOS)
    header_reads = 1
    parse_reads = num_rows
    bad_row_and_decline_reads = 2 * num_rows
    assert (
        recording.rows_read
        <= header_reads
        + parse_reads
        + num_scenarios * num_rows
        + bad_row_and_decline_reads
    )
    assert (
        len(recording.nodes("Window")) == 1
        and len(recording.nodes("Expand")) == num_scenarios - 1
    )


def test_nulls_and_duplicates_across_scenarios_with_shared_rules(spark):
    # Synthetic data with some intentionally malformed rows.
    rows = [
        *[("T1", "twice", "2024-01-05", "2.5", "2", "0", "Mug")] * 2,
        ("T1", "twice", "2024-01-06", "2.4", "NaN", "0", "Mug"),
        ("T2", "vast", "2024-01-05", "1e20", "1", "0", "Mug"),
        (None, "no id", "2024-01-05", "1", "1", "0", "Mug"),
        ("T3", None, "2024-01-05", "1", "NaN", "0", "Mug"),
        ("T4", "", "2024-01-05", "1", "1", "0", "Mug"),
        ("T5", "undated", None, "1", "1", "0", "Mug"),
        (None,) * 7,
    ]
    integer_price_options = replace(
        standard.DEFAULTS, money=MoneyTypes(DecimalType(22, 0), DecimalType(5, 2))
    )
    scenarios = {
        "default": standard.DEFAULTS,
        "whole": integer_price_options,
        "whole by name": replace(integer_price_options, product_column="product_name"),
        "whole, nan as one": replace(integer_price_options, nan_quantity=1),
        "nan rejected": replace(standard.DEFAULTS, nan_quantity=None),
        "default again": standard.DEFAULTS,
    }
    assert [
        tuple(row)
        for row in compare_settings(
            create_df(spark, rows, RAW_TRANSACTIONS_SCHEMA), scenarios
        ).collect()
    ] == [
        ("default", 2, 1, 1, 10, 2, 0, 0),
        ("whole", 1, 2, 2, 10**20 + 12, 3, 0, 2),
        ("whole by name", 1, 2, 2, 10**20 + 12, 2, 0, 2),
        ("whole, nan as one", 1, 2, 2, 10**20 + 14, 3, 0, 2),
        ("nan rejected", 4, 1, 1, 10, 1, 0, 1),
        ("default again", 2, 1, 1, 10, 2, 0, 0),
    ]


def test_cli_handles_empty_export_without_product_name_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        EXPORT_CSV[: EXPORT_CSV.index(",product_name")]
    )
    main(
        [
            "compare-settings",
            f"{tmp_path}/export.csv",
            f"{tmp_path}/impact",
            "--preview",
            "0",
        ]
    )
    actual = collect_sorted_rows(
        spark.read.csv(f"{tmp_path}/impact", header=True, inferSchema=True)
    )
    assert actual == [
        (scenario, *[0] * 7) for scenario in ("default", "fine_money", "nan_rejected")
    ]

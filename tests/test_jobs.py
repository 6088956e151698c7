"""End-to-end tests of the standard jobs on local directories, via their entry points and the CLI."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from tests.plans import recorded
from tests.support import create_df, collect_sorted_rows
from tillflow.cli import main
from tillflow.operators.clustering import ClusterModel
from tillflow.plans import standard
from tillflow.schemas import (
    REQUIRED_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_FEED_SCHEMA,
)
from tillflow.sources.store import Store
from tillflow.streaming import deliveries

# Synthetic test data with two corrupted rows and no product_name column.
EXPORT_CSV = """\
transaction_id,customer_id,order_date,price,quantity,discount
TXN_0000000,STD_1,2024-03-05 10:11:12.123456,100.0,2,0.1
TXN_0000001,STD_1,2023-11-20 10:11:12.123456,INVALID,7,0.25
TXN_0000002,STD_1,2024-08-14 10:11:12.123456,549.99,NaN,0.0
TXN_0000003,STD_1,2024-08-15T01:00:00+07:00,1000,1,0
"""


@pytest.fixture
def export(tmp_path) -> str:
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    return str(tmp_path / "export.csv")


def written(csv_dir: Path) -> list[dict]:
    """Read the CSV files in a directory without Spark and return their rows, sorted."""
    rows = [
        row
        for file in csv_dir.glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    return sorted(rows, key=lambda row: list(row.values()))


def test_clean_transactions_writes_typed_rows_with_header(spark, export, tmp_path):
    for _ in range(2):
        standard.clean_transactions(spark, export, str(tmp_path))
    clean_rows = written(tmp_path / "cleaned_data")
    bad_rows = written(tmp_path / "bad_rows")
    assert list(clean_rows[0]) == [*REQUIRED_COLUMNS, "order_timestamp", "total_amount"]
    assert [list(row.values())[2:] for row in clean_rows] == [
        [
            "2024-03-05",
            "100.00",
            "2",
            "0.10",
            "2024-03-05 10:11:12.123456Z",
            "180.0000",
        ],
        [
            "2024-08-14",
            "1000.00",
            "1",
            "0.00",
            "2024-08-14 18:00:00.000000Z",
            "1000.0000",
        ],
    ]
    assert [(row["price"], row["quantity"]) for row in bad_rows] == [
        ("", "7"),
        ("549.99", ""),
    ]


def test_reports_count_nan_quantity_as_zero_amount_order(spark, export, tmp_path):
    outputs = standard.customer_reports(spark, export, str(tmp_path))
    assert collect_sorted_rows(outputs["customer_behavior"]) == [("STD_1", 3, 1180, 3)]
    assert collect_sorted_rows(outputs["weekly_spending"]) == [
        ("STD_1", 10, 180),
        ("STD_1", 33, 1000),
    ]
    assert [row["transaction_id"] for row in written(tmp_path / "bad_rows")] == [
        "TXN_0000001"
    ]
    assert written(tmp_path / "decreasing_orders") == []


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (standard.clean_transactions, 2),
        (standard.customer_reports, 1),
        (standard.suspect_transactions, 2),
        (standard.customer_segments, 1),
    ],
)
def test_job_scans_input_at_most_twice_without_caching(
    spark, export, tmp_path, job, passes
):
    with recorded(spark) as recording:
        job(spark, export, str(tmp_path / "output"))
    input_scans = [
        node
        for node in recording.nodes("Scan csv")
        if export in node["metadata"]["Location"]
    ]
    assert len(input_scans) == passes and recording.nodes("InMemoryTableScan") == []


def test_cli_passes_options_to_jobs(spark, tmp_path):
    line_suffixes = [
        "1.999,2,0.125,Mug",
        "1.999,NaN,0,Cup",
        "1.999,2,0.125,Pot",
        "100,1,0,Pot",
    ]
    lines = [f"T{i},C,2024-01-01,{suffix}" for i, suffix in enumerate(line_suffixes, 1)]
    export_path = tmp_path / "export.csv"
    export_path.write_text("\n".join([",".join(TRANSACTION_COLUMNS), *lines]))
    decimal_args = ["--price-type", "12,3", "--discount-type", "5,3", "--preview", "0"]
    job_args = [
        "--nan-quantity",
        "reject",
        "--product-column",
        "product_name",
        "--relative-error",
        "0.001",
    ]
    main(
        [
            "run-all",
            str(export_path),
            str(tmp_path),
            *decimal_args,
            *job_args,
            "--clusters",
            "2",
        ]
    )

    assert (
        written(tmp_path / "clean_transactions/cleaned_data")[0]["total_amount"]
        == "3.498250"
    )
    assert [
        row["transaction_id"] for row in written(tmp_path / "customer_reports/bad_rows")
    ] == ["T2"]
    [behavior] = written(tmp_path / "customer_reports/customer_behavior")
    assert (behavior["total_spent"], behavior["unique_products"]) == ("106.996500", "2")
    assert [
        row["price"]
        for row in written(tmp_path / "suspect_transactions/suspect_transactions")
    ] == ["100.000"]
    assert (
        written(tmp_path / "customer_segments/customer_segments")[0]["total_spent"]
        == "105.997"
    )

    main(
        [
            "run-all",
            str(export_path),
            str(tmp_path),
            "--product-column",
            "product_name",
            "--preview",
            "0",
        ]
    )
    assert (
        written(tmp_path / "customer_reports/customer_behavior")[0]["unique_products"]
        == "3"
    )


def test_single_customer_yields_single_segment(spark, export, tmp_path):
    outputs = standard.customer_segments(spark, export, str(tmp_path))
    assert collect_sorted_rows(outputs["customer_segments"]) == [
        ("STD_1", 4, Decimal("1649.99"), 0)
    ]
    assert ClusterModel.load(spark, str(tmp_path / "model")).centres == ((4, 1649.99),)


def test_interrupted_run_resumes_and_changed_input_triggers_full_rerun(
    spark, export, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"

    def fail_after_write(df, path):
        result = original_write_csv(df, path)
        if path.endswith("weekly_spending"):
            raise InterruptedError
        return result

    original_write_csv = standard.write_csv
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(standard, "write_csv", fail_after_write)
        standard.run_all_jobs(spark, export, str(output_dir))
    completed_files = set((output_dir / "clean_transactions").rglob("*.csv"))

    output_counts = standard.run_all_jobs(spark, export, str(output_dir)).collect()
    assert [count for *_, count in output_counts] == [2, 2, 1, 2, 1, 0, 1, 1]
    assert set((output_dir / "clean_transactions").rglob("*.csv")) == completed_files

    Path(export).write_text(EXPORT_CSV.splitlines()[0])
    assert {
        count
        for *_, count in standard.run_all_jobs(spark, export, str(output_dir)).collect()
    } == {0}


def test_cli_generate_and_suspects_commands(spark, tmp_path, capsys):
    export_dir = str(tmp_path / "export")
    output_dir = tmp_path / "output"
    main(["generate", export_dir, "--rows", "5000", "--preview", "0"])
    main(
        [
            "generate",
            export_dir,
            "--rows",
            "2000",
            "--customer-id",
            "42",
            "--start",
            "2020-02-02",
            "--preview",
            "0",
        ]
    )
    rows = written(Path(export_dir))
    assert len(rows) == 2_000 and {row["customer_id"] for row in rows} == {"STD_42"}
    assert min(row["order_date"] for row in rows).startswith("2020-02-")

    main(
        [
            "suspects",
            export_dir,
            str(output_dir),
            "--multiplier",
            "2.5",
            "--preview",
            "3",
        ]
    )
    assert "only showing top 3 rows" in capsys.readouterr().out
    amounts = sorted(
        (0 if row["quantity"] == "NaN" else int(row["quantity"]))
        * float(row["price"])
        * (1 - float(row["discount"]))
        for row in rows
        if row["price"] != "INVALID"
    )
    threshold = 2.5 * amounts[(len(amounts) - 1) // 2]
    assert len(written(output_dir / "suspect_transactions")) == sum(
        amount > threshold for amount in amounts
    )


@pytest.mark.parametrize("command", ["merge-feed", "update-weekly", "repair"])
def test_cli_feed_commands(spark, awkward_dir, export, tmp_path, capsys, command):
    main(
        [
            command,
            export,
            f"{awkward_dir}/transaction_feed.parquet",
            str(tmp_path / "output"),
        ]
    )
    assert "STD_" in capsys.readouterr().out


def test_cli_stream_command(spark, awkward, tmp_path):
    create_df(
        spark, awkward["transaction_feed"], TRANSACTION_FEED_SCHEMA
    ).write.parquet(str(tmp_path / "inbox"))
    main(["stream", "reject-rates", str(tmp_path / "inbox"), str(tmp_path / "output")])
    hourly_rates = (
        Store(spark, str(tmp_path / "output")).read(deliveries.REJECT_RATES).collect()
    )
    assert sum(row.deliveries for row in hourly_rates) == len(
        {row[0] for row in awkward["transaction_feed"]}
    )


def test_cli_list_and_query_commands(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "cohort_retention" in capsys.readouterr().out
    main(
        ["query", "column_profile", awkward_dir, "--output", str(tmp_path / "profile")]
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 7

"""High-cardinality aggregations must scale to larger tables by adding tasks, not by increasing task size."""

from datetime import datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq

from tests.plans import recorded
from tests.support import create_arrow_table, assert_matches_sql, settings
from tillflow.queries.customers import spending_rollup
from tillflow.queries.customers_sql import SPENDING_ROLLUP
from tillflow.queries.quality import column_profile
from tillflow.queries.quality_sql import COLUMN_PROFILE
from tillflow.schemas import DATASET_SCHEMAS
from tillflow.sources import parallelism


def transactions(row_count: int) -> list[tuple]:
    start = datetime(2024, 1, 1)
    return [
        (
            f"T{n}",
            f"C{n % (row_count // 20)}",
            start + timedelta(hours=n),
            Decimal(n % 997),
            1,
            Decimal(0),
            "Mug",
        )
        for n in range(row_count)
    ]


def measure_max_task_shuffle_rows(
    spark, data_dir, query, sql: str, table: str, rows: list[tuple]
) -> int:
    """Return the maximum rows shuffled by any task of the query, with size thresholds scaled down to the test data."""
    data_dir.mkdir()
    for name, schema in DATASET_SCHEMAS.items():
        arrow_table = create_arrow_table(rows if name == table else [], schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet", row_group_size=250)
    min_size_conf = {
        "spark_sql_files_openCostInBytes": "1",
        "spark_sql_adaptive_coalescePartitions_minPartitionSize": "1",
    }
    with (
        patch.object(parallelism, "AGGREGATE_TASK_BYTES", 8_000),
        settings(spark, spark_sql_shuffle_partitions="2", **min_size_conf),
    ):
        original_conf = spark.conf.getAll
        with recorded(spark) as recording:
            result_df = query(spark, str(data_dir))
            result_df.collect()
        assert all(
            spark.conf.get(name) == value for name, value in original_conf.items()
        )
        assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    assert_matches_sql(result_df, sql, str(data_dir))
    return recording.most_rows_shuffled_by_a_task


def test_column_profile_task_size_stays_bounded_as_table_grows(spark, tmp_path):
    def measure_max_task_rows(row_count: int) -> int:
        rows = [tuple(map(str, row)) for row in transactions(row_count)]
        return measure_max_task_shuffle_rows(
            spark,
            tmp_path / str(row_count),
            column_profile,
            COLUMN_PROFILE,
            "raw_transactions",
            rows,
        )

    assert measure_max_task_rows(16_000) < 1.5 * measure_max_task_rows(4_000)


def test_spending_rollup_task_size_stays_bounded_as_table_grows(spark, tmp_path):
    def measure_max_task_rows(row_count: int) -> int:
        rows = transactions(row_count)
        return measure_max_task_shuffle_rows(
            spark,
            tmp_path / str(row_count),
            spending_rollup,
            SPENDING_ROLLUP,
            "typed_transactions",
            rows,
        )

    assert measure_max_task_rows(16_000) < 1.5 * measure_max_task_rows(4_000)

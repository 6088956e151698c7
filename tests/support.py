"""Shared test helpers."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.operators import skew
from tillflow.schemas import DATASET_SCHEMAS
from tillflow.sources import delivered_files

# The suite runs thousands of tiny jobs, which are fastest with a small young generation and C1-only JIT compilation.
_TEST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
)


def get_sample_dataset_path(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_spark_session(shared_folder: str) -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .appName("tillflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", _TEST_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{shared_folder}/warehouse")
        .config("spark.checkpoint.dir", shared_folder)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Temporarily override session configs. Underscores in keyword names are converted to dots."""
    overrides = {key.replace("_", "."): value for key, value in values.items()}
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def low_thresholds() -> Iterator[None]:
    """Lower thresholds so tiny inputs exercise the code paths for hot keys, non-broadcast lookups and large files."""
    with (
        patch.multiple(skew, SAMPLE_FRACTION=1.0, MIN_HOT_ROWS=20, BROADCAST_BYTES=0),
        patch.multiple(delivered_files, LARGE_FILE_BYTES=1_500, LINES_PER_BLOCK=7),
    ):
        yield


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write the given tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the dataset's tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return in_order(zip(*columns))


def in_order(rows) -> list[tuple]:
    def sort_key(row: tuple):
        # Compare doubles last and round them so that floating-point error does not affect the order.
        exact_key = [
            (value is None, "" if isinstance(value, float) else str(value))
            for value in row
        ]
        return exact_key, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance."""
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    assert [_get_name_and_type(field) for field in actual.schema] == [
        _get_name_and_type(field) for field in expected.schema
    ]
    assert_rows_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_name_and_type(field: pa.Field) -> tuple[str, str]:
    if pa.types.is_list(field.type):
        return field.name, f"list of {field.type.value_type}"
    return field.name, (
        "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
    )


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted

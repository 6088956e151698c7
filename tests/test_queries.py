"""Compare every query that has reference SQL against DuckDB, and validate the executed plans of all queries."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.plans import recorded
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    low_thresholds,
    get_sample_dataset_path,
    settings,
)
from tillflow.operators import cleaning
from tillflow.queries.catalog import get_all_queries, get_reference_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow|ExistingRDD"
)


def submit_query_checks(request, spark, data_dir: str) -> dict[str, Future]:
    """Check the query of each selected test that uses the calling fixture, in a thread pool to reduce run time."""

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        sql = get_reference_sql(QUERIES[name])
        assert not FORBIDDEN_OPERATORS.search(get_executed_plan(result_df))
        if sql:
            assert_matches_sql(result_df, sql, data_dir)
        else:
            assert result_df.collect() == []

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(check_query, name)
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.fixture(scope="module")
def on_sample_data(request, spark):
    return submit_query_checks(request, spark, get_sample_dataset_path("sf0.001"))


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    with low_thresholds(), settings(
        spark, spark_sql_session_timeZone="America/New_York"
    ):
        with recorded(spark) as recording:
            futures = submit_query_checks(request, spark, awkward_dir)
    assert recording.plans and recording.unwanted_steps() == []
    return futures


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    with recorded(spark) as recording:
        futures = submit_query_checks(request, spark, empty_dir)
    assert recording.unwanted_steps() == []
    return futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_data(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_cases_on_large_data_code_paths_in_non_default_time_zone(
    on_awkward_rows, name
):
    on_awkward_rows[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize("name", ["clean_transactions", "stream_clean_transactions"])
def test_detects_python_udf_inside_job(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(
        cleaning, "normalize_product_name", F.udf(lambda text: text, useArrow=False)
    )
    with recorded(spark) as recording:
        result_df = QUERIES[name](spark, awkward_dir)
    assert not FORBIDDEN_OPERATORS.search(get_executed_plan(result_df))
    assert [step.split()[0] for step in recording.unwanted_steps()] == [
        "BatchEvalPython"
    ]


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())


def test_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with settings(spark, spark_sql_maxMetadataStringLength="1000"):
        decline_plan = get_executed_plan(
            QUERIES["recent_month_decline"](spark, awkward_dir)
        )
        features_plan = get_executed_plan(
            QUERIES["customer_features"](spark, awkward_dir)
        )
    assert (
        "GreaterThanOrEqual(order_date,2025-10-01" in decline_plan
        and "LessThan(order_date,2026-01-01" in decline_plan
    )
    assert (
        "ReadSchema: struct<transaction_id:string,customer_id:string,price:decimal(12,2)>"
        in features_plan
    )


@pytest.mark.parametrize("name", ["weekly_top_customers", "top_junk_values"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, awkward_dir)),
    )


def test_rollup_scans_input_once_after_date_only_scan(spark, awkward_dir):
    with recorded(spark) as recording:
        QUERIES["spending_rollup"](spark, awkward_dir).collect()
    assert [
        node["metadata"]["ReadSchema"].count(":") for node in recording.nodes("Scan")
    ] == [1, 7]
    assert (
        recording.nodes("ObjectHashAggregate")
        == recording.nodes("Sort")
        == recording.nodes("Expand")
        == []
    )


def test_filter_does_not_reparse_fields(spark, awkward_dir):
    assert (
        get_executed_plan(QUERIES["strict_valid"](spark, awkward_dir)).count(
            "as decimal(12,2)"
        )
        == 1
    )


@pytest.mark.parametrize(
    "spoiled",
    ["SELECT * FROM ({}) OFFSET 1", "SELECT * REPLACE (week + 1 AS week) FROM ({})"],
)
def test_sql_comparison_detects_mismatch(spark, awkward_dir, spoiled):
    query = QUERIES["weekly_spending"]
    with pytest.raises(AssertionError):
        assert_matches_sql(
            query(spark, awkward_dir),
            spoiled.format(get_reference_sql(query)),
            awkward_dir,
        )

"""Test quantiles, ranks and running totals against pure-Python references, plus the outlier rules built on them."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.plans import recorded
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
    get_sample_dataset_path,
    settings,
)
from tillflow.operators import outliers
from tillflow.operators.quantiles import (
    exact_quantiles,
    rank_distinct_values,
    value_bin,
    with_group_median,
)
from tillflow.operators.running import running_totals
from tillflow.queries.common_sql import AMOUNT_ROWS
from tillflow.queries.outliers import amount_quartiles

QUANTILE_FRACTIONS = {
    "tiny": Fraction(1, 1000),
    "fifth": Fraction(1, 5),
    "median": Fraction(1, 2),
    "top": Fraction(1),
}
SCHEMA = "key string, value decimal(30,4)"


def reference_quantile(values: list, fraction: Fraction):
    return sorted(values)[math.ceil(fraction * len(values)) - 1]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    samplers = {
        "wide": lambda: rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(1, 26)),
        "one bin": lambda: 10**20 + rng.randrange(10_000),
        "ties": lambda: rng.choice([-5, 0, 0, 5]),
        None: lambda: rng.randrange(10**7),
    }
    sampled_rows = [
        (key, Decimal(sampler()).scaleb(-4))
        for key, sampler in samplers.items()
        for _ in range(rng.randrange(500, 900))
    ]
    small_group_rows = [
        (f"of {size}", Decimal(value)) for size in range(1, 6) for value in range(size)
    ]
    return sampled_rows + small_group_rows + [("wide", None), ("only null", None)]


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    return groups


@pytest.mark.parametrize("partitions", [1, 7])
def test_quantiles_by_group(spark, rows, partitions):
    actual_df = exact_quantiles(
        create_df(spark, rows, SCHEMA).repartition(partitions),
        "value",
        QUANTILE_FRACTIONS,
        by=["key"],
    )
    expected = [
        (key, len(v), *(reference_quantile(v, p) for p in QUANTILE_FRACTIONS.values()))
        for key, v in group_by_key(rows).items()
    ]
    assert_rows_equal(collect_sorted_rows(actual_df), expected)


def test_weighted_quantiles_match_quantiles_of_repeated_values(spark, rows):
    df = create_df(spark, rows, SCHEMA)
    actual_df = exact_quantiles(
        df.groupBy("value").count(),
        "value",
        QUANTILE_FRACTIONS,
        weight="count",
        few_groups=False,
    )
    non_null_values = [value for _, value in rows if value is not None]
    assert collect_sorted_rows(actual_df) == [
        (
            len(non_null_values),
            *(
                reference_quantile(non_null_values, p)
                for p in QUANTILE_FRACTIONS.values()
            ),
        )
    ]


def test_skewed_bin_is_ranked_in_blocks_within_two_passes(spark, tmp_path):
    values = [Decimal(10**10 + 37 * i).scaleb(-4) for i in range(20_000)]
    create_df(
        spark, [(value,) for value in values], "value decimal(30,4)"
    ).write.parquet(str(tmp_path / "crowded"))
    single_bin_df = spark.read.parquet(str(tmp_path / "crowded"))
    assert single_bin_df.select(value_bin("value")).distinct().count() == 1
    with recorded(spark) as recording:
        actual = collect_sorted_rows(
            exact_quantiles(single_bin_df, "value", QUANTILE_FRACTIONS)
        )
    assert actual == [
        (
            len(values),
            *(reference_quantile(values, p) for p in QUANTILE_FRACTIONS.values()),
        )
    ]
    assert recording.rows_read == 2 * len(values)
    value_windows = [
        node["simpleString"]
        for node in recording.nodes("Window")
        if "_value#" in node["simpleString"]
    ]
    assert value_windows and all("_block#" in window for window in value_windows)


def test_rank_distinct_values_returns_first_and_last_rank(spark, rows):
    ranks_by_value = defaultdict(list)
    for rank, value in enumerate(
        sorted(value for _, value in rows if value is not None), start=1
    ):
        ranks_by_value[value].append(rank)
    actual = collect_sorted_rows(
        rank_distinct_values(create_df(spark, rows, SCHEMA), "value")
    )
    assert set(actual) == {
        (value, ranks[0], ranks[-1]) for value, ranks in ranks_by_value.items()
    }


def test_group_medians_on_both_code_paths(spark, rows, large_data_routes):
    medians = {
        key: reference_quantile(values, Fraction(1, 2))
        for key, values in group_by_key(rows).items()
    }
    expected = [
        (key, value, medians[key])
        for key, value in rows
        if key is not None and value is not None
    ]
    assert_rows_equal(
        collect_sorted_rows(
            with_group_median(create_df(spark, rows, SCHEMA), "key", "value", "median")
        ),
        expected,
    )


def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(4)
    changes_by_key = {
        key: [
            (position, rng.randint(-9, 9))
            for position in sorted(rng.sample(range(-300, 300), 80))
        ]
        for key in "ab"
    }
    df = create_df(
        spark,
        [(key, *entry) for key in changes_by_key for entry in changes_by_key[key]],
        "key string, at bigint, change bigint",
    )
    actual_df = running_totals(
        df, "at", F.floor(F.col("at") / 25), ["change"], by=["key"]
    )
    expected = [
        (key, position, total)
        for key, series in changes_by_key.items()
        for (position, _), total in zip(
            series, accumulate(change for _, change in series)
        )
    ]
    assert_rows_equal(collect_sorted_rows(actual_df), expected)


def amounts(spark, values):
    return create_df(
        spark,
        [(value and Decimal(value),) for value in values],
        "total_amount decimal(30,4)",
    )


def test_suspects_are_strictly_above_five_times_median(spark):
    df = amounts(spark, [10, 20, 30, 40, 50, 200, 201, None])
    assert collect_sorted_rows(
        outliers.with_iqr_and_threshold(outliers.amount_quartiles(df))
    ) == [(7, 20, 40, 200, 180, 200)]
    assert collect_sorted_rows(outliers.suspect_transactions(df)) == [(201,)]
    assert collect_sorted_rows(outliers.suspect_transactions(df, multiplier=1.25)) == [
        (200,),
        (201,),
    ]


def test_trim_outliers_iterates_until_no_rows_are_removed(spark):
    values = (
        [1, 2, 3, 4, 5, 6, 7, 8] + [2**power for power in range(4, 12)] + [-40, -40]
    )
    expected, remaining = [], values
    while not expected or expected[-1][-1]:
        q1 = reference_quantile(remaining, Fraction(1, 4))
        q3 = reference_quantile(remaining, Fraction(3, 4))
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inliers = [value for value in remaining if lower <= value <= upper]
        expected.append(
            (
                len(expected) + 1,
                len(remaining),
                q1,
                q3,
                lower,
                upper,
                len(remaining) - len(inliers),
            )
        )
        remaining = inliers
    assert len(expected) > 3
    assert (
        collect_sorted_rows(outliers.trim_outliers(amounts(spark, values))) == expected
    )


def test_groups_are_only_broadcast_on_request(spark):
    df = spark.range(100).select(
        (F.col("id") % 10).alias("key"), F.col("id").alias("value")
    )
    with settings(spark, spark_sql_autoBroadcastJoinThreshold="-1"):
        assert "Broadcast" not in get_executed_plan(
            exact_quantiles(df, "value", QUANTILE_FRACTIONS, by=["key"])
        )
        assert "Broadcast" in get_executed_plan(
            exact_quantiles(
                df, "value", QUANTILE_FRACTIONS, by=["key"], few_groups=True
            )
        )


def test_approximate_quartiles_take_one_pass(spark):
    df = spark.range(1, 100_001, numPartitions=4).select(
        F.col("id").cast("decimal(30,4)").alias("total_amount")
    )
    with recorded(spark) as recording:
        [(count, *quartiles)] = outliers.amount_quartiles(
            df, relative_error=0.001
        ).collect()
    assert count == 100_000 and len(recording.nodes("Range")) == 1
    assert all(
        abs(approx - exact) <= 100
        for approx, exact in zip(quartiles, (25_000, 50_000, 75_000), strict=True)
    )
    assert collect_sorted_rows(
        outliers.amount_quartiles(df.limit(0), relative_error=0.001)
    ) == [(0, None, None, None)]


def test_quartile_query_scans_once_and_stays_within_rank_tolerance(spark):
    with recorded(spark) as recording:
        [actual] = amount_quartiles(spark, get_sample_dataset_path("sf0.1")).collect()
    sorted_amounts_sql = f"SELECT total_amount::DOUBLE FROM {AMOUNT_ROWS} WHERE total_amount IS NOT NULL ORDER BY 1"
    sorted_amounts = (
        run_duckdb_sql(sorted_amounts_sql, get_sample_dataset_path("sf0.1"))
        .column(0)
        .to_pylist()
    )
    assert (
        actual.amount_count == len(sorted_amounts)
        and recording.scans_of("typed_transactions") == 1
    )
    rank_tolerance = len(sorted_amounts) / 10_000 + 1
    for quartile, value in enumerate((actual.q1, actual.median, actual.q3), 1):
        first_rank = bisect_left(sorted_amounts, value) + 1
        last_rank = bisect_right(sorted_amounts, value)
        assert (
            first_rank <= last_rank
            and first_rank - rank_tolerance
            <= quartile * len(sorted_amounts) / 4
            <= last_rank + rank_tolerance
        )

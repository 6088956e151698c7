"""Test skew handling: a hot key holding a third of the rows must not change results or land in a single task."""

import pytest
from pyspark.sql import functions as F

from tests.plans import recorded
from tests.support import get_executed_plan, collect_sorted_rows, settings
from tillflow.operators import skew
from tillflow.operators.quantiles import with_group_median
from tillflow.operators.trailing import with_trailing_totals
from tillflow.streaming.deduplication import deduplicate_by_key

ROWS = 300_000


def make_skewed_transactions(spark, hot_key):
    row_id = F.col("id")
    customer_id = F.when(row_id % 3 == 0, F.lit(hot_key).cast("string")).otherwise(
        (row_id % 9_001).cast("string")
    )
    return spark.range(ROWS, numPartitions=8).select(
        customer_id.alias("customer_id"),
        (
            F.lit("2024-01-01").cast("timestamp_ntz")
            + F.make_dt_interval(secs=row_id * 7)
        ).alias("order_date"),
        (row_id % 1_013).cast("decimal(30,4)").alias("total_amount"),
    )


def get_max_partition_size(df, column: str) -> int:
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.count(column).alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE partition coalescing and automatic broadcast joins, which would mask skew on small inputs."""
    with settings(
        spark,
        spark_sql_adaptive_enabled="false",
        spark_sql_autoBroadcastJoinThreshold="-1",
    ):
        yield


@pytest.mark.parametrize("hot_key", ["giant", None])
def test_detects_only_the_hot_key(spark, hot_key):
    df = make_skewed_transactions(spark, hot_key)
    hot_keys_df = (
        df.filter(skew.hot_key_condition(df, "customer_id"))
        .select("customer_id")
        .distinct()
    )
    assert collect_sorted_rows(hot_keys_df) == [(hot_key,)]


def test_uniformly_distributed_keys_are_not_hot(spark):
    df = spark.range(ROWS).select((F.col("id") % 100).alias("key"))
    assert skew.hot_key_condition(df, "key") is None


def test_hot_key_threshold_depends_on_shuffle_partition_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    df = spark.range(ROWS).select(F.greatest("id", F.lit(49)).alias("key"))
    assert skew.hot_key_condition(df, "key") is None
    with settings(spark, spark_sql_shuffle_partitions="2000"):
        assert df.filter(skew.hot_key_condition(df, "key")).count() == 50


@pytest.mark.parametrize(
    "operator",
    [
        with_trailing_totals,
        lambda df: with_group_median(df, "customer_id", "total_amount", "median"),
    ],
)
def test_hot_key_handling_uses_three_scans_with_predicate_pushdown(
    spark, tmp_path, operator
):
    make_skewed_transactions(spark, "giant").write.parquet(str(tmp_path / "source"))
    with recorded(spark) as recording:
        operator(spark.read.parquet(str(tmp_path / "source"))).write.format(
            "noop"
        ).mode("overwrite").save()
    assert recording.scans_of(str(tmp_path / "source")) == 3
    assert any(
        "EqualTo(customer_id,giant)" in node["metadata"].get("PushedFilters", "")
        for node in recording.nodes()
    )


def test_group_median_distributes_hot_key_across_partitions(spark, plain_shuffles):
    df = with_group_median(
        make_skewed_transactions(spark, "giant"),
        "customer_id",
        "total_amount",
        "median",
    )
    assert df.count() == ROWS
    assert get_max_partition_size(df, "median") < ROWS / 8


def test_trailing_totals_distribute_hot_key_and_match_plain_window(
    spark, plain_shuffles, monkeypatch
):
    df = make_skewed_transactions(spark, "giant")
    skew_aware_df = with_trailing_totals(df)
    assert get_max_partition_size(skew_aware_df, "trailing_spent") < ROWS / 6
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", ROWS)
    baseline_df = with_trailing_totals(df)
    assert get_max_partition_size(baseline_df, "trailing_spent") > ROWS / 3
    assert (
        skew_aware_df.count() == ROWS and skew_aware_df.exceptAll(baseline_df).isEmpty()
    )


@pytest.mark.parametrize("hot_key", ["7", None])
def test_lookup_join_above_broadcast_threshold_excludes_hot_key_from_shuffle(
    spark, plain_shuffles, monkeypatch, hot_key
):
    df = make_skewed_transactions(spark, hot_key)
    lookup_df = spark.range(5_000).select(
        F.col("id").cast("string").alias("customer_id"), F.col("id").alias("number")
    )
    assert "SortMergeJoin" not in get_executed_plan(
        skew.lookup_join(df, lookup_df, "customer_id", "left")
    )

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    joined_df = skew.lookup_join(df, lookup_df, "customer_id", "left")
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert get_max_partition_size(joined_df, "total_amount") < ROWS / 8
    assert (
        joined_df.count() == ROWS
        and joined_df.exceptAll(df.join(lookup_df, "customer_id", "left")).isEmpty()
    )


@pytest.mark.parametrize("hot_key", ["giant", None])
def test_streaming_deduplication_drops_most_hot_key_duplicates_before_shuffle(
    spark, tmp_path, hot_key
):
    make_skewed_transactions(spark, hot_key).write.parquet(str(tmp_path / "inbox"))
    stream_df = spark.readStream.schema("customer_id string").parquet(
        str(tmp_path / "inbox")
    )
    query = (
        deduplicate_by_key(stream_df, ["customer_id"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = query.lastProgress.stateOperators[0]
    assert state.numRowsTotal == 9_002
    assert (
        state.numRowsTotal + state.customMetrics["numDroppedDuplicateRows"]
        < ROWS * 2 / 3 + 100
    )

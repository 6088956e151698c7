"""Streaming results must match batch results regardless of batching, input order and failures around commits."""

import math
import os
import random
import shutil
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from statistics import mean

import pyarrow.parquet as pq
import pytest

from tests.plans import recorded
from tests.stops import stopped
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
    settings,
)
from tillflow.operators.cleaning import with_total_amount
from tillflow.operators.segments import INITIAL_MODEL
from tillflow.queries import segments_sql, streams, streams_sql
from tillflow.queries.common import cast_to_double
from tillflow.schemas import DATASET_SCHEMAS, TYPED_TRANSACTIONS_SCHEMA
from tillflow.sources.dataset import stream_folder
from tillflow.sources.store import Store
from tillflow.streaming import alerts, deliveries, reports, segments

FEED = "transaction_feed"
TYPED = "typed_transactions"


class StreamHarness:
    """Write test rows to an input directory and run a streaming job on it."""

    def __init__(self, spark, folder, table: str, start):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.schema = DATASET_SCHEMAS[table]
        self.start = start
        self.store = Store(spark, str(folder / "output"))
        self.inbox.mkdir()

    def drop(self, rows: list[tuple]) -> None:
        pq.write_table(
            create_arrow_table(rows, self.schema),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )

    def run(self) -> None:
        self.start(
            stream_folder(self.spark, str(self.inbox), self.schema),
            folder=self.store.folder,
        ).awaitTermination()

    def deliver(self, rows: list[tuple]) -> None:
        self.drop(rows)
        self.run()

    def deliver_badly(self, rows: list[tuple]) -> None:
        """Process the rows in three batches, failing the first just before its commit and the second just after."""
        for batch_index, failure_point in enumerate(["before", "after"]):
            self.drop(rows[batch_index::3])
            with stopped(failure_point):
                self.run()
            if failure_point == "before":
                self.run()
        self.deliver(rows[2::3])
        assert self.store.commits() == [0, 1, 2]

    def assert_holds(self, table, sql: str, data_dir: str) -> None:
        expected = run_duckdb_sql(sql, data_dir)
        actual_df = self.store.read(table).select(*expected.column_names)
        cast_columns = [
            (
                actual_df[f.name].cast("double")
                if f.type == "double"
                else actual_df[f.name]
            )
            for f in expected.schema
        ]
        assert expected.num_rows > 0
        assert_rows_equal(
            collect_sorted_rows(actual_df.select(*cast_columns)),
            collect_sorted_rows(expected),
        )


@pytest.fixture
def stream(spark, tmp_path):
    with settings(spark, spark_sql_shuffle_partitions="2"):
        yield partial(StreamHarness, spark, tmp_path)


def delivery(
    delivery_id: int,
    arrived_at: datetime,
    transaction_id="TXN_1",
    ordered="2026-01-01",
    price="10",
) -> tuple:
    return (
        delivery_id,
        arrived_at,
        transaction_id,
        "STD_1",
        ordered,
        price,
        "1",
        "0",
        "Mug",
    )


@pytest.mark.parametrize(
    ("source", "start", "table", "sql"),
    [
        (
            TYPED,
            reports.start_weekly_spending,
            reports.WEEKLY_SPENDING,
            streams_sql.STREAM_WEEKLY_SPENDING,
        ),
        (
            TYPED,
            reports.start_customer_behavior,
            reports.CUSTOMER_BEHAVIOR,
            streams_sql.STREAM_CUSTOMER_BEHAVIOR,
        ),
        (
            TYPED,
            reports.start_declining_customers,
            reports.DECLINING_CUSTOMERS,
            streams_sql.STREAM_DECLINING_CUSTOMERS,
        ),
        (
            TYPED,
            partial(segments.start_segment_assignment, model=INITIAL_MODEL),
            segments.SEGMENTS,
            streams_sql.STREAM_SEGMENT_ASSIGNMENT,
        ),
        (
            FEED,
            deliveries.start_latest_transactions,
            deliveries.LATEST_TRANSACTIONS,
            streams_sql.STREAM_LATEST_TRANSACTIONS,
        ),
        (
            FEED,
            deliveries.start_reject_rates,
            deliveries.REJECT_RATES,
            streams_sql.STREAM_REJECT_RATES,
        ),
        (
            FEED,
            deliveries.start_on_time_daily_spending,
            deliveries.DAILY_TOTALS,
            streams_sql.STREAM_ON_TIME_DAILY_SPENDING,
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_report_matches_reference_sql_after_failures(
    stream, awkward, awkward_dir, source, start, table, sql
):
    job = stream(source, start)
    job.deliver_badly(awkward[source])
    job.assert_holds(table, sql, awkward_dir)


def test_each_delivery_is_cleaned_or_quarantined_exactly_once(
    stream, awkward, awkward_dir
):
    job = stream(FEED, deliveries.start_cleaning)
    job.deliver_badly(awkward[FEED])
    job.assert_holds(
        deliveries.CLEAN_DELIVERIES, streams_sql.STREAM_CLEAN_TRANSACTIONS, awkward_dir
    )
    tables = (deliveries.CLEAN_DELIVERIES, deliveries.REJECTED_DELIVERIES)
    written_ids = [
        row.delivery_id for table in tables for row in job.store.read(table).collect()
    ]
    assert sorted(written_ids) == sorted({row[0] for row in awkward[FEED]})


def test_alert_threshold_persists_across_restarts(spark, stream, awkward, awkward_dir):
    history_df = with_total_amount(
        create_df(spark, awkward[TYPED], TYPED_TRANSACTIONS_SCHEMA)
    )
    job = stream(FEED, partial(alerts.start_suspect_alerts, history=history_df))
    job.run()
    job.start = partial(alerts.start_suspect_alerts, history=history_df.limit(0))
    job.deliver_badly(awkward[FEED])
    job.assert_holds(alerts.ALERTS, streams_sql.STREAM_SUSPECT_ALERTS, awkward_dir)


def test_declining_customer_is_retracted_after_new_orders(stream):
    def make_orders(month: int, count: int) -> list[tuple]:
        return [
            (
                "TXN_1",
                "STD_1",
                datetime(2024, month, 1),
                Decimal(1),
                1,
                Decimal(0),
                "Mug",
            )
        ] * count

    job = stream(TYPED, reports.start_declining_customers)
    job.deliver(make_orders(1, 3) + make_orders(2, 2) + make_orders(3, 1))
    assert collect_sorted_rows(job.store.read(reports.DECLINING_CUSTOMERS)) == [
        ("STD_1", 1)
    ]
    job.deliver(make_orders(3, 1))
    assert collect_sorted_rows(job.store.read(reports.DECLINING_CUSTOMERS)) == []


def test_late_transaction_is_reclassified_by_earlier_out_of_order_delivery(stream):
    job = stream(FEED, deliveries.start_on_time_daily_spending)
    job.deliver([delivery(1, datetime(2026, 1, 8, 0, 0, 1))])
    assert collect_sorted_rows(job.store.read(deliveries.DAILY_TOTALS)) == [
        (datetime(2026, 1, 1).date(), 0, 0, 1)
    ]
    assert collect_sorted_rows(
        job.store.read(deliveries.LATE_TRANSACTIONS).select("delivery_id")
    ) == [(1,)]
    job.deliver([delivery(2, datetime(2026, 1, 7), ordered="2025-12-31")])
    assert collect_sorted_rows(job.store.read(deliveries.DAILY_TOTALS)) == [
        (datetime(2025, 12, 31).date(), 1, 10, 0)
    ]
    assert collect_sorted_rows(job.store.read(deliveries.LATE_TRANSACTIONS)) == []


def test_daily_totals_skip_history_scan_for_new_and_duplicate_deliveries(spark, stream):
    job = stream(FEED, deliveries.start_on_time_daily_spending)
    job.deliver([delivery(n, datetime(2026, 1, 2), f"TXN_{n}") for n in range(3)])
    with recorded(spark) as recording:
        job.deliver(
            [delivery(n, datetime(2026, 1, 2), f"TXN_{n % 5}") for n in range(8)]
        )
    assert (
        recording.scans_of("first_deliveries/commit=0000000000")
        == 0
        < recording.scans_of("daily_totals")
    )
    assert collect_sorted_rows(job.store.read(deliveries.DAILY_TOTALS)) == [
        (datetime(2026, 1, 1).date(), 5, 50, 0)
    ]


def test_running_median_tracks_price_drift(stream):
    def make_daily_deliveries(day_offset: int, prices: list[str]) -> list[tuple]:
        arrived_at = datetime(2026, 1, 1) + timedelta(day_offset)
        return [
            delivery(100 * day_offset + n, arrived_at, price=price)
            for n, price in enumerate(prices)
        ]

    job = stream(FEED, alerts.start_running_median_alerts)
    job.deliver(make_daily_deliveries(0, ["INVALID"]))
    low_price_rows = make_daily_deliveries(1, ["10"] * 5 + ["60"])
    job.deliver(low_price_rows)
    job.drop(
        make_daily_deliveries(2, ["60"] + ["40"] * 9)
        + make_daily_deliveries(4, ["200", "201"])
        + low_price_rows * 5
    )
    with stopped("before"):
        job.run()
    job.run()
    assert collect_sorted_rows(
        job.store.read(alerts.ALERTS).select("delivery_id", "threshold")
    ) == [(200, 50), (401, 200)]
    job.deliver([delivery(999, datetime(2026, 1, 3, 12), price="51")])
    assert (
        job.store.read(alerts.ALERTS).filter("delivery_id = 999").first().threshold
        == 50
    )
    assert (
        sum(row.amount_count for row in job.store.read(alerts.DAILY_AMOUNTS).collect())
        == 19
    )


def test_running_median_alerts_approximate_exact_median_on_full_feed(
    spark, awkward_dir
):
    amounts = run_duckdb_sql(streams_sql.DELIVERED_AMOUNTS, awkward_dir).to_pylist()
    alert_rows = streams.stream_running_median_alerts(spark, awkward_dir).collect()
    thresholds = {row.delivery_id: row.threshold for row in alert_rows}
    assert (
        alert_rows
        and len(thresholds) == len(alert_rows)
        and all(row.total_amount > row.threshold for row in alert_rows)
    )
    for row in amounts:
        arrival_date = row["arrived_at"].date()
        prior_amounts = sorted(
            other["total_amount"]
            for other in amounts
            if other["arrived_at"].date() < arrival_date
        )
        exact_threshold = (
            5 * float(prior_amounts[(len(prior_amounts) - 1) // 2])
            if prior_amounts
            else math.inf
        )
        if row["delivery_id"] in thresholds:
            assert thresholds[row["delivery_id"]] == pytest.approx(
                exact_threshold, rel=0.003, abs=0.01
            )
        else:
            assert row["total_amount"] <= exact_threshold * 1.003 + 0.01


def run_in_micro_batches(
    spark, folder, table: str, start, rows: list[tuple], num_batches: int
) -> Store:
    """Split the rows, in order, into ``num_batches`` files and process them in one run, one file per micro-batch."""
    folder.mkdir()
    job = StreamHarness(spark, folder, table, start)
    for i in range(num_batches):
        job.drop(
            rows[len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches]
        )
        os.utime(job.inbox / f"{i}.parquet", (i + 1, i + 1))
    stream_df = (
        spark.readStream.option("maxFilesPerTrigger", 1)
        .schema(job.schema)
        .parquet(str(job.inbox))
    )
    with settings(spark, spark_sql_shuffle_partitions="2"):
        start(stream_df, folder=job.store.folder).awaitTermination()
    assert len(job.store.commits()) == num_batches
    return job.store


def test_alerts_are_independent_of_batch_boundaries(spark, awkward, tmp_path):
    rows = sorted(awkward[FEED], key=lambda row: row[1])
    start = alerts.start_running_median_alerts
    stores = [
        run_in_micro_batches(spark, tmp_path / str(n), FEED, start, rows, n)
        for n in (1, 3, 10)
    ]
    baseline, *multi_batch_results = (
        collect_sorted_rows(store.read(alerts.ALERTS)) for store in stores
    )
    assert len({row[-1] for row in baseline}) > 1 and multi_batch_results == [
        baseline,
        baseline,
    ]


def nearest(point: tuple, centroids) -> int:
    return min(
        range(len(centroids)),
        key=lambda cluster: math.dist(map(float, point), centroids[cluster]),
    )


def test_online_segments_update_centroids_monthly_regardless_of_batching(
    spark, tmp_path
):
    rng = random.Random(5)
    order_times = sorted(
        datetime(2024, 1, 1) + timedelta(rng.randrange(150)) for _ in range(600)
    )
    rows = [
        (
            "TXN_1",
            f"STD_{int(rng.random() ** 3 * 40)}",
            order_time,
            Decimal(rng.randrange(10, 2_000)),
            1,
            0,
            "Mug",
        )
        for order_time in (None, *order_times, datetime(2034, 1, 1))
    ]

    centroids = list(INITIAL_MODEL.centres)
    for month in range(1, 5):
        totals = defaultdict(lambda: (0, 0))
        for _, customer_id, order_time, price, *_ in rows:
            if order_time is None or order_time < datetime(2024, month + 1, 1):
                totals[customer_id] = (
                    totals[customer_id][0] + 1,
                    totals[customer_id][1] + float(price),
                )
        cluster_points = [
            [point for point in totals.values() if nearest(point, centroids) == n]
            for n in range(3)
        ]
        centroids = [
            tuple(map(mean, zip(*points))) or centroid
            for points, centroid in zip(cluster_points, centroids)
        ]

    start = partial(segments.start_online_segments, model=INITIAL_MODEL)
    for num_batches in (1, 3, 10):
        store = run_in_micro_batches(
            spark, tmp_path / str(num_batches), TYPED, start, rows, num_batches
        )
        assert list(segments.load_current_model(store, INITIAL_MODEL).centres) == [
            pytest.approx(c) for c in centroids
        ]
        assignments = collect_sorted_rows(
            segments.read_online_segments(store, INITIAL_MODEL)
        )
        assert sum(row[1] for row in assignments) == len(rows)
        assert all(row[3] == nearest(row[1:3], centroids) for row in assignments)


def test_online_segments_count_each_order_exactly_once(stream, awkward, awkward_dir):
    job = stream(TYPED, partial(segments.start_online_segments, model=INITIAL_MODEL))
    job.deliver_badly(awkward[TYPED])
    actual = collect_sorted_rows(
        cast_to_double(
            segments.read_online_segments(job.store, INITIAL_MODEL), "total_spent"
        )
    )
    assert_rows_equal(
        [row[:3] for row in actual],
        collect_sorted_rows(run_duckdb_sql(segments_sql.CUSTOMER_TOTALS, awkward_dir)),
    )
    steps = job.store.read(segments.CENTROIDS).filter("cluster = 0").collect()
    assert (
        sorted(row.step for row in steps)
        == list(range(len({row.month for row in steps})))
        != []
    )


def test_online_segments_assign_nearest_centroid_on_full_table(spark, awkward_dir):
    actual = collect_sorted_rows(streams.stream_online_segments(spark, awkward_dir))
    assert_rows_equal(
        [row[:3] for row in actual],
        collect_sorted_rows(run_duckdb_sql(segments_sql.CUSTOMER_TOTALS, awkward_dir)),
    )
    assignments = [row for row in actual if row[3] is not None]
    centroids = {row[4:] for row in assignments}
    assert all(
        math.dist(row[1:3], row[4:]) == min(math.dist(row[1:3], c) for c in centroids)
        for row in assignments
    )


def test_rejects_store_with_mismatched_checkpoint(spark, stream, awkward, tmp_path):
    job = stream(TYPED, reports.start_weekly_spending)
    job.deliver(awkward[TYPED])
    shutil.copytree(
        job.store.folder,
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    job.store = Store(spark, str(tmp_path / "restored"))
    with pytest.raises(Exception, match="another checkpoint"):
        job.run()


def test_job_with_trigger_interval_stays_active_and_preserves_session_conf(
    spark, stream, awkward
):
    job = stream(TYPED, None)
    original_provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    stream_df = stream_folder(spark, str(job.inbox), job.schema)
    query = reports.start_weekly_spending(stream_df, job.store.folder, "1 second")
    try:
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass")
            == original_provider
        )
        staging_path = job.inbox.parent / "staged.parquet"
        pq.write_table(create_arrow_table(awkward[TYPED], job.schema), staging_path)
        staging_path.rename(job.inbox / "first.parquet")
        while not job.store.commits():
            query.processAllAvailable()
        assert query.isActive and not job.store.read(reports.WEEKLY_SPENDING).isEmpty()
        query.processAllAvailable()
        assert (
            "rocksdbCommitFlushLatency"
            in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()

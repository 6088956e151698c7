"""Compare the stored history with a pure-Python reference built from all deliveries at once."""

import csv
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.plans import iter_descendants, recorded
from tests.stops import stopped
from tests.support import assert_rows_equal, create_df, collect_sorted_rows, settings
from tillflow.cli import main
from tillflow.operators import history
from tillflow.plans import history_loads
from tillflow.plans.history_loads import (
    read_as_of,
    read_history,
    record_deliveries,
    init_history,
)
from tillflow.schemas import RAW_TRANSACTIONS_SCHEMA, TRANSACTION_FEED_SCHEMA
from tillflow.sources.store import Store

NOON = datetime(2026, 3, 8, 12)


def reference_history(raw_rows: list[tuple], feed_rows: list[tuple]) -> list[tuple]:
    versions_by_id = defaultdict(list)
    for delivery_id, arrived_at, *content in sorted(
        set(feed_rows), key=lambda row: (row[1], row[0])
    ):
        versions = versions_by_id[content[0]]
        if content[0] is not None and (not versions or versions[-1][0] != content):
            versions.append((content, delivery_id, arrived_at))

    def get_valid_from(transaction_id: str | None, index: int) -> datetime | None:
        return (
            versions_by_id[transaction_id][index][2]
            if index < len(versions_by_id[transaction_id])
            else None
        )

    rows = [(*row, 0, None, None, get_valid_from(row[0], 0)) for row in raw_rows]
    for transaction_id, versions in versions_by_id.items():
        rows += [
            (*content, n, *delivery, get_valid_from(transaction_id, n))
            for n, (content, *delivery) in enumerate(versions, 1)
        ]
    return rows


def make_transaction(price: str | None, transaction_id: str | None = "T") -> tuple:
    return transaction_id, "C", "2024-03-05", price, "1", "0", None


def delivery(
    delivery_id: int,
    hour_offset: int,
    price: str | None,
    transaction_id: str | None = "T",
) -> tuple:
    return (
        delivery_id,
        NOON + timedelta(hours=hour_offset),
        *make_transaction(price, transaction_id),
    )


def build_stored_history(
    spark, store_dir, raw_rows: list[tuple], *batches: list[tuple]
) -> list[tuple]:
    init_history(create_df(spark, raw_rows, RAW_TRANSACTIONS_SCHEMA), str(store_dir))
    for batch in batches:
        record_deliveries(
            create_df(spark, batch, TRANSACTION_FEED_SCHEMA), str(store_dir)
        )
    return collect_sorted_rows(read_history(spark, str(store_dir)))


def get_last_written_delivery_ids(spark, store_dir) -> list[int]:
    commit_glob = f"{store_dir}/{history_loads.TRANSACTION_VERSIONS.name}/commit={Store(spark, str(store_dir)).last_commit():010d}-*"
    return sorted(row.delivery_id for row in spark.read.parquet(commit_glob).collect())


def test_late_delivery_splits_interval_and_promotes_resend_to_version(spark, tmp_path):
    def load_and_get_versions(*batch: tuple) -> list[tuple]:
        rows = build_stored_history(
            spark, tmp_path, [make_transaction("1")], list(batch)
        )
        return sorted(
            (row[7], row[3], row[8], *(ts and ts.hour - 12 for ts in row[9:]))
            for row in rows
        )

    first_batch = (
        delivery(10, 0, "1"),
        delivery(11, 1, None),
        delivery(12, 4, None),
        delivery(13, 6, "3"),
    )
    assert load_and_get_versions(*first_batch) == [
        (0, "1", None, None, 0),
        (1, "1", 10, 0, 1),
        (2, None, 11, 1, 6),
        (3, "3", 13, 6, None),
    ]
    assert load_and_get_versions(delivery(5, 4, "2"), delivery(6, 5, "9", None))[
        2:
    ] == [
        (2, None, 11, 1, 4),
        (3, "2", 5, 4, 4),
        (4, None, 12, 4, 6),
        (5, "3", 13, 6, None),
    ]
    assert get_last_written_delivery_ids(spark, tmp_path) == [5, 11, 12, 13]
    assert load_and_get_versions(delivery(20, 5, "3"), *first_batch)[4:] == [
        (4, None, 12, 4, 5),
        (5, "3", 20, 5, None),
    ]
    assert get_last_written_delivery_ids(spark, tmp_path) == [12, 13, 20]


def test_history_and_as_of_reads_handle_out_of_order_replayed_and_interrupted_loads(
    spark, awkward, tmp_path
):
    raw_rows, feed_rows, store_dir = (
        awkward["raw_transactions"],
        awkward["transaction_feed"],
        str(tmp_path),
    )
    resends = [
        (10_000 + delivery_id, arrived_at + timedelta(hours=delivery_id % 3), *rest)
        for delivery_id, arrived_at, *rest in feed_rows[::4]
    ]
    feed_rows = sorted(feed_rows + resends, key=lambda row: row[1], reverse=True)
    batch_dfs = [
        create_df(spark, batch, TRANSACTION_FEED_SCHEMA)
        for batch in (feed_rows[:300], feed_rows[250:])
    ]
    with pytest.raises(ValueError, match="store the raw transactions first"):
        record_deliveries(batch_dfs[0], store_dir)

    assert_rows_equal(
        build_stored_history(spark, store_dir, raw_rows),
        reference_history(raw_rows, []),
    )
    with stopped("after"):
        record_deliveries(batch_dfs[0], store_dir)
    with stopped("before"):
        record_deliveries(batch_dfs[1], store_dir)
    assert_rows_equal(
        build_stored_history(spark, store_dir, raw_rows),
        reference_history(raw_rows, feed_rows[:300]),
    )
    assert_rows_equal(
        build_stored_history(
            spark, store_dir, raw_rows, feed_rows[250:], feed_rows[:300]
        ),
        reference_history(raw_rows, feed_rows),
    )
    assert get_last_written_delivery_ids(spark, store_dir) == []

    for as_of in (
        datetime(2020, 1, 1),
        datetime(2026, 3, 8, 2),
        datetime(2026, 3, 8, 1, 59, 59, 999_999),
    ):
        arrived_rows = sorted(
            (row for row in feed_rows if row[1] <= as_of and row[2] is not None),
            key=lambda row: row[1::-1],
        )
        latest_by_id = {row[2]: row[2:] for row in arrived_rows}
        with settings(spark, spark_sql_session_timeZone="America/New_York"):
            actual = collect_sorted_rows(read_as_of(spark, store_dir, as_of))
        assert_rows_equal(
            actual,
            [row for row in raw_rows if row[0] not in latest_by_id]
            + list(latest_by_id.values()),
        )


@pytest.mark.parametrize("change_rate", [0.01, 0.5])
def test_hot_key_versions_are_numbered_in_blocks(
    spark, tmp_path, large_data_routes, monkeypatch, change_rate
):
    rng = random.Random(2)
    feed_rows = []
    price = "1"
    block_sizes = []
    for i in range(900):
        price = rng.choice(["1", "2", None]) if rng.random() < change_rate else price
        feed_rows.append(
            delivery(i, i // 400, price, ["T", "T", "U", f"other {i}"][i % 4])
        )

    def record_block_sizes(df):
        block_sizes.extend(
            row["count"]
            for row in df.groupBy("transaction_id", "_block").count().collect()
        )
        return original_seams(df)

    original_seams = history._seams
    raw_rows = [make_transaction("0")] * 50 + [make_transaction("0", None)] * 50
    monkeypatch.setattr(history, "_seams", record_block_sizes)
    assert_rows_equal(
        build_stored_history(spark, tmp_path, raw_rows, feed_rows[::3], feed_rows),
        reference_history(raw_rows, feed_rows),
    )
    assert sum(block_sizes) == 900 and max(block_sizes) < 450 / 3


def test_load_and_read_do_not_shuffle_export(spark, tmp_path):
    build_stored_history(
        spark, tmp_path, [make_transaction("1", f"T{n}") for n in range(500)]
    )
    batch_df = create_df(
        spark,
        [delivery(n, 0, "2", f"T{n}") for n in range(0, 500, 7)],
        TRANSACTION_FEED_SCHEMA,
    )
    with settings(spark, spark_sql_autoBroadcastJoinThreshold="-1"), recorded(
        spark
    ) as recording:
        record_deliveries(batch_df.withColumn("version", F.lit("extra")), str(tmp_path))
        assert len(read_as_of(spark, str(tmp_path), NOON).toArrow()) == 500
    shuffle_inputs = [
        node["metadata"]
        for shuffle in recording.nodes("Exchange")
        for node in iter_descendants(shuffle)
    ]
    assert (
        recording.scans_of("/exported/") == 1
        and "/versions/" in str(shuffle_inputs)
        and "/exported" not in str(shuffle_inputs)
    )


def test_cli_records_history_and_exports_as_of_snapshot(spark, tmp_path):
    export_path, feed_dir, store_dir, snapshot_dir = (
        str(tmp_path / name) for name in ("export.csv", "feed", "store", "past")
    )
    (tmp_path / "export.csv").write_text(
        "transaction_id,customer_id,order_date,price,quantity,discount\nT,C,,1,1,0\n"
    )
    create_df(
        spark, [delivery(1, 0, "2"), delivery(2, 3, "3")], TRANSACTION_FEED_SCHEMA
    ).write.parquet(feed_dir)
    main(["keep-history", export_path, feed_dir, store_dir, "--preview", "0"])
    as_of_with_offset = datetime(2026, 3, 8, 20, tzinfo=timezone(timedelta(hours=7)))
    main(
        [
            "as-of",
            store_dir,
            snapshot_dir,
            "--time",
            as_of_with_offset.isoformat(),
            "--preview",
            "0",
        ]
    )
    lines_per_file = (
        path.read_text().splitlines() for path in (tmp_path / "past").glob("*.csv")
    )
    assert [
        row["price"] for lines in lines_per_file for row in csv.DictReader(lines)
    ] == ["2"]

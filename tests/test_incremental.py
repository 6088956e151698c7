"""Check that out-of-order, replayed and interrupted loads give the same result as one clean run."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.plans import iter_descendants, recorded
from tests.stops import stopped
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
    settings,
)
from tillflow.operators import skew
from tillflow.plans import derived, feed_loads, file_loads
from tillflow.queries import feed_sql, files_sql
from tillflow.queries.common import cast_to_double, split_by_time
from tillflow.schemas import (
    RAW_TRANSACTIONS_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTION_FEED_SCHEMA,
    TRANSACTION_FILES_SCHEMA,
    TYPED_TRANSACTIONS_SCHEMA,
)
from tillflow.sources.store import Store
from tillflow.streaming.files import start_file_loads


@pytest.fixture
def raw(spark, awkward):
    return create_df(spark, awkward["raw_transactions"], RAW_TRANSACTIONS_SCHEMA)


@pytest.fixture
def loads(spark, awkward):
    """Split the feed into three batches, ignoring arrival order."""
    return [
        create_df(
            spark, awkward["transaction_feed"][offset::3], TRANSACTION_FEED_SCHEMA
        )
        for offset in range(3)
    ]


def apply_loads_with_faults(apply_batch, batch_dfs, store_dir: str, read_table) -> None:
    apply_batch(batch_dfs[2], store_dir)
    rows_before_failure = collect_sorted_rows(read_table())
    with stopped("before"):
        apply_batch(batch_dfs[0], store_dir)
    assert collect_sorted_rows(read_table()) == rows_before_failure
    with stopped("after"):
        apply_batch(batch_dfs[1], store_dir)
    for batch_df in batch_dfs:
        apply_batch(batch_df, store_dir)


def test_merge_deliveries_matches_sql_upsert(
    spark, raw, loads, awkward, awkward_dir, tmp_path
):
    store_dir = str(tmp_path)
    store = Store(spark, str(tmp_path))
    with pytest.raises(ValueError, match="store the raw transactions first"):
        feed_loads.merge_deliveries(loads[0], store_dir)
    feed_loads.init_transactions(raw, store_dir)
    apply_loads_with_faults(
        feed_loads.merge_deliveries,
        loads,
        store_dir,
        lambda: feed_loads.read_transactions(spark, store_dir),
    )
    feed_loads.init_transactions(raw, store_dir)

    merged_df = feed_loads.read_transactions(spark, store_dir).select(
        *TRANSACTION_COLUMNS, "delivery_id"
    )
    assert_matches_sql(merged_df, feed_sql.UPSERT_TRANSACTIONS, awkward_dir)
    null_id_rows = {row for row in awkward["transaction_feed"] if row[2] is None}
    assert null_id_rows
    assert_rows_equal(
        collect_sorted_rows(store.read(feed_loads.NULL_ID_DELIVERIES)),
        list(null_id_rows),
    )


def test_merge_into_export_without_product_name_column(spark, raw, loads, tmp_path):
    feed_loads.init_transactions(raw.drop("product_name"), str(tmp_path))
    feed_loads.merge_deliveries(loads[0], str(tmp_path))
    with_product_df = feed_loads.read_transactions(spark, str(tmp_path)).filter(
        F.col("product_name").isNotNull()
    )
    assert (
        with_product_df.count()
        == with_product_df.filter(F.col("delivery_id").isNotNull()).count()
        > 0
    )


def test_update_weekly_report_matches_sql(spark, raw, loads, awkward_dir, tmp_path):
    store_dir = str(tmp_path)
    store = Store(spark, str(tmp_path))
    feed_loads.init_weekly_report(raw, store_dir)
    apply_loads_with_faults(
        feed_loads.update_weekly_report,
        loads,
        store_dir,
        lambda: store.read(feed_loads.WEEKLY_REPORT),
    )

    report_df = cast_to_double(store.read(feed_loads.WEEKLY_REPORT), "weekly_spending")
    assert_matches_sql(report_df, feed_sql.INCREMENTAL_WEEKLY_SPENDING, awkward_dir)
    replay_commit_df = spark.read.parquet(
        f"{store_dir}/weekly_spending/commit={store.commits()[-1]:010d}-*"
    )
    assert replay_commit_df.isEmpty()


def make_skewed_export(spark, num_rows: int):
    """Build an export in which a third of the rows share one transaction ID."""
    skewed_id = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    constant_columns = {
        "order_date": "2024-03-05",
        "price": "10",
        "quantity": "1",
        "discount": "0",
        "product_name": "Mug",
    }
    return spark.range(num_rows, numPartitions=2).select(
        F.format_string("TXN_%07d", skewed_id).alias("transaction_id"),
        F.format_string("STD_%d", F.floor(skewed_id / 2)).alias("customer_id"),
        *(F.lit(value).alias(name) for name, value in constant_columns.items()),
    )


def make_correction_feed(spark, *ids: int):
    rows = [
        (
            n,
            datetime(2026, 1, 1),
            f"TXN_{n:07d}",
            "STD_1",
            "2024-03-05",
            "99",
            "1",
            "0",
            "Mug",
        )
        for n in ids
    ]
    return create_df(spark, rows, TRANSACTION_FEED_SCHEMA)


def test_small_load_scans_small_fraction_of_large_store(spark, tmp_path):
    with settings(
        spark, spark_sql_shuffle_partitions="2", parquet_page_row_count_limit="1000"
    ):
        feed_loads.init_weekly_report(make_skewed_export(spark, 300_000), str(tmp_path))
    with recorded(spark) as recording:
        feed_loads.update_weekly_report(
            make_correction_feed(spark, 7, 200_000, 999_999), str(tmp_path)
        )
    assert recording.rows_read < 300_000 / 20
    report_df = Store(spark, str(tmp_path)).read(feed_loads.WEEKLY_REPORT)
    assert tuple(
        report_df.agg(F.sum("order_count"), F.sum("weekly_spending")).first()
    ) == (200_001, 199_998 * 10 + 3 * 99)


def test_scattered_corrections_do_not_shuffle_stored_contributions(
    spark, tmp_path, monkeypatch
):
    def make_corrections(day: int, price: str):
        scattered_df = make_skewed_export(spark, 60_000).filter(
            "int(substr(transaction_id, 5)) % 6 = 2"
        )
        arrived_at = F.lit(datetime(2026, 1, day)).cast("timestamp_ntz")
        return scattered_df.withColumns(
            {
                "price": F.lit(price),
                "arrived_at": arrived_at,
                "delivery_id": F.xxhash64("*"),
            }
        )

    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5_000)
    feed_loads.init_weekly_report(make_skewed_export(spark, 60_000), str(tmp_path))
    with settings(spark, spark_sql_autoBroadcastJoinThreshold="-1"), recorded(
        spark
    ) as recording:
        for day, price in ((1, "11"), (3, "13"), (2, "12")):
            feed_loads.update_weekly_report(make_corrections(day, price), str(tmp_path))
    report_df = Store(spark, str(tmp_path)).read(feed_loads.WEEKLY_REPORT)
    assert tuple(
        report_df.agg(F.sum("order_count"), F.sum("weekly_spending")).first()
    ) == (60_000, 600_000 + 10_000 * 3)

    # Shuffling is allowed once a join has filtered the rows down to the batch's IDs.
    shuffle_inputs = [
        node["metadata"]
        for shuffle in recording.nodes("Exchange")
        for node in iter_descendants(shuffle, "SortMergeJoin")
    ]
    assert recording.scans_of("/exported_contributions/") and recording.scans_of(
        "/delivered_contributions/"
    )
    assert "first-delivered" in str(
        shuffle_inputs
    ) and "/exported_contributions/" not in str(shuffle_inputs)
    contribution_scans = [
        node
        for node in recording.nodes("Scan")
        if "/delivered_contributions/" in str(node["metadata"])
    ]
    lookups = [
        node["metadata"]
        for node in contribution_scans
        if "arrived_at" in node["metadata"]["ReadSchema"]
    ]
    assert len(lookups) >= 3 and not any(lookup in shuffle_inputs for lookup in lookups)


def test_reading_merged_table_does_not_shuffle_export(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5_000)
    feed_loads.init_transactions(make_skewed_export(spark, 30_000), str(tmp_path))
    assert (
        Store(spark, str(tmp_path)).read(feed_loads.EXPORTED_HOT_KEY_ROWS).count()
        == 10_001
    )
    for correction_id in (7, 8):
        feed_loads.merge_deliveries(
            make_correction_feed(spark, correction_id), str(tmp_path)
        )
    with settings(spark, spark_sql_autoBroadcastJoinThreshold="-1"), recorded(
        spark
    ) as recording:
        assert (
            len(feed_loads.read_transactions(spark, str(tmp_path)).toArrow()) == 20_000
        )
    shuffle_inputs = [
        node["metadata"]
        for shuffle in recording.nodes("Exchange")
        for node in iter_descendants(shuffle)
    ]
    assert (
        recording.scans_of("/exported/") == 1
        and "/delivered/" in str(shuffle_inputs)
        and "/exported" not in str(shuffle_inputs)
    )


def test_loads_only_new_files_without_shuffling_content(
    spark, awkward, tmp_path, monkeypatch
):
    header = "transaction_id,customer_id,order_date,price,quantity,discount\n"
    line_template = "T{0},C,2024-0{1}-05,1,1,0\n"
    rows = [
        (
            n,
            "export.csv",
            header + line_template.format(n, 1) + line_template.format(n, 2),
        )
        for n in range(40)
    ]
    create_df(spark, rows, TRANSACTION_FILES_SCHEMA).repartition(8).write.parquet(
        str(tmp_path / "files")
    )
    files_df = spark.read.parquet(str(tmp_path / "files"))
    store_dir = str(tmp_path / "store")
    monkeypatch.setattr(file_loads, "FILES_PER_COMMIT", 15)
    file_loads.load_new_files(files_df.filter("file_id % 3 = 1"), store_dir)

    digest = file_loads.content_digest()
    guarded_digest = F.when(
        F.col("file_id") % 3 == 1, F.raise_error("opened again")
    ).otherwise(digest)
    monkeypatch.setattr(file_loads, "content_digest", lambda: guarded_digest)
    with settings(spark, spark_sql_autoBroadcastJoinThreshold="-1"), recorded(
        spark
    ) as recording:
        file_loads.load_new_files(files_df, store_dir)
    store = Store(spark, store_dir)
    assert (
        store.commits() == [0, 1, 2]
        and store.read(file_loads.CLEAN_LINES).count() == 80
    )
    assert len(store.read(file_loads.CLEAN_LINES).inputFiles()) == 3 * 2
    content_scans = [
        node["metadata"]
        for node in recording.nodes("Scan parquet")
        if "content" in node["simpleString"]
    ]
    assert sum(scan["Location"].endswith("/files]") for scan in content_scans) == 2
    assert not any(
        "content" in join["simpleString"] for join in recording.nodes("SortMergeJoin")
    )


def test_load_new_files_matches_sql(spark, awkward, awkward_dir, tmp_path):
    store_dir = str(tmp_path)
    store = Store(spark, str(tmp_path))
    batch_dfs = [
        create_df(
            spark, awkward["transaction_files"][offset::3], TRANSACTION_FILES_SCHEMA
        )
        for offset in range(3)
    ]
    apply_loads_with_faults(
        file_loads.load_new_files,
        batch_dfs,
        store_dir,
        lambda: store.read(file_loads.CLEAN_LINES),
    )

    summary_df = cast_to_double(
        file_loads.summarize_monthly_loads(spark, store_dir), "total_amount"
    )
    assert_matches_sql(summary_df, files_sql.INCREMENTAL_FILE_LOAD, awkward_dir)
    assert len(store.commits()) == len(batch_dfs)
    assert sorted(
        row.file_id for row in store.read(file_loads.LOADED_FILES).collect()
    ) == [file_id for file_id, *_ in awkward["transaction_files"]]
    deduplicated_ids_sql = "SELECT min(file_id) FROM transaction_files GROUP BY content"
    expected_line_count = run_duckdb_sql(
        f"SELECT * FROM ({files_sql.CSV_SCAN_RAW}) WHERE file_id IN ({deduplicated_ids_sql})",
        awkward_dir,
    ).num_rows
    assert (
        store.read(file_loads.CLEAN_LINES).count()
        + store.read(file_loads.REJECTED_LINES).count()
        == expected_line_count
    )


def test_streaming_file_load_matches_sql_after_restarts(
    spark, awkward, awkward_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    input_dir.mkdir()
    for batch_index in range(2):
        for file_id, _, content in awkward["transaction_files"][batch_index::2]:
            (input_dir / f"export_{file_id}.csv").write_bytes(content.encode())
        with stopped(["before", "after"][batch_index]):
            start_file_loads(spark, str(input_dir), store_dir).awaitTermination()
        start_file_loads(spark, str(input_dir), store_dir).awaitTermination()
    summary_df = cast_to_double(
        file_loads.summarize_monthly_loads(spark, store_dir), "total_amount"
    )
    assert_matches_sql(summary_df, files_sql.INCREMENTAL_FILE_LOAD, awkward_dir)


def test_reprocess_quarantine_is_idempotent_and_loses_no_rows(
    spark, raw, awkward, tmp_path
):
    quarantined_df = derived.write_quarantine(raw, str(tmp_path / "quarantine"))
    deliveries_df = create_df(
        spark, awkward["transaction_feed"], TRANSACTION_FEED_SCHEMA
    )
    outputs = derived.reprocess_quarantine(quarantined_df, deliveries_df, str(tmp_path))
    first_run = {name: collect_sorted_rows(df) for name, df in outputs.items()}
    outputs = derived.reprocess_quarantine(quarantined_df, deliveries_df, str(tmp_path))
    assert {name: collect_sorted_rows(df) for name, df in outputs.items()} == first_run

    repaired_rows = outputs["repaired"].collect()
    assert len({row.transaction_id for row in repaired_rows}) == len(repaired_rows) > 0
    assert (
        sum(row.rejected_rows for row in repaired_rows) + len(first_run["remaining"])
        == quarantined_df.count()
    )
    assert any(row[0] is None for row in first_run["remaining"])


def test_split_by_time_covers_every_row_once_in_time_order(spark, awkward):
    df = create_df(spark, awkward["typed_transactions"], TYPED_TRANSACTIONS_SCHEMA)
    batches = [
        collect_sorted_rows(batch_df) for batch_df in split_by_time(df, "order_date", 3)
    ]
    assert_rows_equal(
        [row for batch in batches for row in batch], collect_sorted_rows(df)
    )
    order_dates = [[row[2] for row in batch if row[2]] for batch in batches]
    assert max(order_dates[0]) < min(order_dates[1]) and max(order_dates[1]) < min(
        order_dates[2]
    )

"""Test lapse predictions and demand forecasts against reference implementations and baseline errors."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.plans import recorded
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
    get_sample_dataset_path,
    settings,
)
from tillflow.cli import main
from tillflow.operators import demand
from tillflow.operators.cleaning import build_reportable_table
from tillflow.operators.lapse import LapseModel
from tillflow.plans.predictions import forecast_demand, predict_lapses
from tillflow.queries.common import complete_rows
from tillflow.queries.common_sql import COMPLETE_ROWS, normalize_name_sql
from tillflow.schemas import TYPED_TRANSACTIONS_SCHEMA

JULY = date(2025, 7, 1)
OCTOBER = date(2025, 10, 1)
JANUARY = date(2026, 1, 1)
START = date(2025, 10, 6)
SCORE_COLUMNS = "customer_id", "recency_days", "lapse_probability", "lapsed"

FORECAST_FACTS_SQL = f"""
WITH sales AS (
    SELECT {normalize_name_sql("product_name")} AS product, order_date::DATE - DATE '{START}' AS day, quantity
    FROM {COMPLETE_ROWS})
SELECT product, DATE '{START}' + 7 * week::INT, coalesce(sum(quantity) FILTER (day BETWEEN -28 AND -1), 0) / 4,
       coalesce(sum(quantity) FILTER (day BETWEEN 7 * week AND 7 * week + 6), 0)::BIGINT
FROM sales, range(12) weeks(week) WHERE product <> '' GROUP BY product, week HAVING min(day) < 0"""


def orders(spark, purchases: list[tuple]):
    """Build a reportable DataFrame from (customer, timestamp) tuples, with optional product and quantity."""
    padded = ((*purchase, "Mug", 1)[:4] for purchase in purchases)
    rows = [
        ("T", customer, time, Decimal(10), quantity, Decimal(0), name)
        for customer, time, name, quantity in padded
    ]
    return build_reportable_table(create_df(spark, rows, TYPED_TRANSACTIONS_SCHEMA))


def reference_lapse_outcomes(
    data_dir: str, start: date, end: date
) -> dict[str, tuple[int, bool]]:
    order_days = defaultdict(list)
    for customer, day in collect_sorted_rows(
        run_duckdb_sql(
            f"SELECT customer_id, order_date::DATE FROM {COMPLETE_ROWS}", data_dir
        )
    ):
        order_days[customer].append(day)
    return {
        customer: (
            (start - max(day for day in days if day < start)).days,
            not any(start <= day < end for day in days),
        )
        for customer, days in order_days.items()
        if min(days) < start
    }


@pytest.fixture(scope="module")
def backtest(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("lapses")
    with recorded(spark) as recording:
        outputs = predict_lapses(
            complete_rows(spark, get_sample_dataset_path("sf0.01")),
            str(output_dir),
            JULY,
            OCTOBER,
        )
    assert (
        recording.scans_of("typed_transactions") == 1
        and recording.unwanted_steps() == []
    )
    return output_dir, outputs


def test_lapse_scores_beat_recency_baseline(backtest):
    (_, outputs), data_dir, bands = (
        backtest,
        get_sample_dataset_path("sf0.01"),
        defaultdict(list),
    )
    train = reference_lapse_outcomes(data_dir, JULY, OCTOBER)
    holdout = reference_lapse_outcomes(data_dir, OCTOBER, JANUARY)
    for recency, lapsed in train.values():
        bands[recency // 30].append(lapsed)
    train_labels = [lapsed for _, lapsed in train.values()]
    scores = outputs["scores"].collect()
    assert sorted(
        (row.customer_id, (row.recency_days, row.lapsed)) for row in scores
    ) == sorted(holdout.items())

    baseline_error = fmean(
        (fmean(bands.get(days // 30, train_labels)) - lapsed) ** 2
        for days, lapsed in holdout.values()
    )
    model_error = fmean((row.lapse_probability - row.lapsed) ** 2 for row in scores)
    lapse_count = sum(row.lapsed for row in scores)
    assert_rows_equal(
        collect_sorted_rows(outputs["errors"]),
        [(len(holdout), lapse_count / len(holdout), model_error, baseline_error)],
    )
    assert model_error < baseline_error and all(
        0 <= row.lapse_probability <= 1 for row in scores
    )

    probability_bins = defaultdict(list)
    for row in scores:
        probability_bins[min(int(10 * row.lapse_probability), 9)].append(
            (1, row.lapse_probability, row.lapsed, row.spent)
        )
    calibration_df = outputs["calibration"].withColumn(
        "expected_lapses", F.col("expected_lapses").cast("double")
    )
    assert_rows_equal(
        collect_sorted_rows(calibration_df),
        [(bin_id, *map(sum, zip(*rows))) for bin_id, rows in probability_bins.items()],
    )


def test_probabilities_are_independent_of_future_rows_and_partitioning(
    spark, backtest, tmp_path
):
    history_df = complete_rows(spark, get_sample_dataset_path("sf0.01")).filter(
        F.col("order_date") < F.lit(OCTOBER)
    )
    future_df = history_df.withColumn(
        "order_date", F.lit(OCTOBER).cast("timestamp_ntz")
    )
    with settings(
        spark, spark_sql_shuffle_partitions="5", spark_sql_adaptive_enabled="false"
    ):
        scores_df = predict_lapses(
            history_df.union(future_df).repartition(7), str(tmp_path), JULY, OCTOBER
        )["scores"]
    assert scores_df.filter("lapsed").isEmpty()
    assert collect_sorted_rows(
        scores_df.select(*SCORE_COLUMNS[:3])
    ) == collect_sorted_rows(backtest[1]["scores"].select(*SCORE_COLUMNS[:3]))


def test_saved_model_scores_without_retraining(spark, backtest, tmp_path, monkeypatch):
    (output_dir, outputs), source = (
        backtest,
        f"{get_sample_dataset_path('sf0.01')}/typed_transactions.parquet",
    )
    (output_dir / "model" / "2" / "bands").mkdir(parents=True)
    monkeypatch.delattr(LapseModel, "fit")
    main(
        [
            "score-lapses",
            source,
            f"{output_dir}/model",
            str(tmp_path),
            "--scoring-date",
            "2025-10-01",
            "--preview",
            "0",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/scores")
    ) == collect_sorted_rows(outputs["scores"])
    with pytest.raises(ValueError, match="known on 2025-10-01"):
        main(
            [
                "score-lapses",
                source,
                f"{output_dir}/model",
                str(tmp_path),
                "--scoring-date",
                "2025-09-30",
            ]
        )
    with pytest.raises(FileNotFoundError):
        LapseModel.load(spark, str(tmp_path))


@pytest.mark.parametrize("everybody_lapses", [False, True])
def test_training_on_single_class(spark, tmp_path, everybody_lapses):
    times = [datetime(2025, 6, 1)] + [datetime(2025, 9, 1)] * (not everybody_lapses)
    df = orders(spark, [(f"C{i}", time) for i in range(40) for time in times])
    [(probability,)] = set(
        collect_sorted_rows(
            predict_lapses(df, str(tmp_path), JULY, OCTOBER)["scores"][
                ["lapse_probability"]
            ]
        )
    )
    assert probability == pytest.approx(float(everybody_lapses), abs=0.1)


def test_empty_training_set_and_orders_on_window_boundaries(spark, tmp_path):
    epsilon = timedelta(microseconds=1)
    october = datetime(2025, 10, 1)
    january = datetime(2026, 1, 1)
    purchases = [
        ("a", october - epsilon),
        ("a", january),
        ("A", datetime(2025, 7, 1)),
        ("A", january - epsilon),
    ]
    with settings(spark, spark_sql_session_timeZone="Asia/Tokyo"):
        outputs = predict_lapses(
            orders(spark, [*purchases, ("new", october)]), str(tmp_path), JULY, OCTOBER
        )
    assert collect_sorted_rows(outputs["scores"].select(*SCORE_COLUMNS)) == [
        ("A", 92, None, False),
        ("a", 1, None, True),
    ]
    assert (
        collect_sorted_rows(outputs["errors"]) == [(2, 0.5, None, None)]
        and outputs["calibration"].isEmpty()
    )


def test_lapse_and_forecast_jobs_handle_edge_cases(spark, awkward_dir, tmp_path):
    source = f"{awkward_dir}/typed_transactions.parquet"
    no_preview = ["--preview", "0"]
    main(
        [
            "predict-lapses",
            source,
            f"{tmp_path}/a",
            f"--learning-date={JULY}",
            f"--scoring-date={OCTOBER}",
            *no_preview,
        ]
    )
    scores = (
        spark.read.parquet(f"{tmp_path}/a/scores")
        .filter("lapse_probability BETWEEN 0 AND 1")
        .collect()
    )
    actual = {row.customer_id: (row.recency_days, row.lapsed) for row in scores}
    assert actual == reference_lapse_outcomes(awkward_dir, OCTOBER, JANUARY)

    main(["forecast", source, f"{tmp_path}/b", f"--start={START}", *no_preview])
    forecasts_df = spark.read.parquet(f"{tmp_path}/b/forecasts").filter(
        "forecast_units BETWEEN 0 AND 1e6"
    )
    assert_rows_equal(
        collect_sorted_rows(forecasts_df.drop("forecast_units")),
        collect_sorted_rows(run_duckdb_sql(FORECAST_FACTS_SQL, awkward_dir)),
    )


def test_forecasts_beat_baseline_without_data_leakage(spark, tmp_path):
    data_dir = get_sample_dataset_path("sf0.01")
    outputs = forecast_demand(complete_rows(spark, data_dir), f"{tmp_path}/all", START)
    actual = collect_sorted_rows(outputs["forecasts"])
    assert_rows_equal(
        [row[:2] + row[3:] for row in actual],
        collect_sorted_rows(run_duckdb_sql(FORECAST_FACTS_SQL, data_dir)),
    )
    errors = [fmean((row[column] - row[4]) ** 2 for row in actual) for column in (2, 3)]
    [overall] = outputs["errors"].filter("week_start IS NULL").collect()
    assert [overall.forecast_error, overall.baseline_error] == pytest.approx(
        errors
    ) and errors[0] < 0.95 * errors[1]

    history_df = (
        complete_rows(spark, data_dir)
        .filter(F.col("order_date") < F.lit(START))
        .repartition(5)
    )
    with settings(
        spark, spark_sql_shuffle_partitions="3", spark_sql_adaptive_enabled="false"
    ):
        history_only_forecasts_df = forecast_demand(
            history_df, f"{tmp_path}/earlier", START
        )["forecasts"]
    assert [row[:4] for row in collect_sorted_rows(history_only_forecasts_df)] == [
        row[:4] for row in actual
    ]


def test_demand_model_learns_seasonality_and_blend_weights(spark):
    def fit_model(drift: float) -> demand.DemandModel:
        rng, rows = random.Random(1), []
        for product in range(150):
            level = 0.0
            for week in range(-104, 0):
                level = 0.97 * level + rng.gauss(0, drift)
                mean = 30 * math.exp(level) * (1.8 if 4 <= week % 52 < 8 else 1)
                order_count = max(round(rng.gauss(mean, math.sqrt(mean))), 1)
                rows.append((f"p{product}", week, 3 * order_count, order_count))
        sales_df = create_df(
            spark,
            rows,
            "normalized_product_name string, week long, units long, orders long",
        )
        return demand.fit_demand(sales_df, START, horizon=8)

    def get_recent_weeks_weight(model: demand.DemandModel) -> float:
        return model.blend[0] + model.blend[3] / 3

    steady = fit_model(drift=0)
    drifting = fit_model(drift=0.1)
    # Weekly traffic has a relative standard deviation of 1.5%.
    assert steady.traffic == pytest.approx([4_500] * 4 + [8_100] * 4, rel=0.05)
    assert (
        get_recent_weeks_weight(steady) < 0.25
        and get_recent_weeks_weight(drifting) > 0.5
    )

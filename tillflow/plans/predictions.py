"""Jobs that train on the transactions before a cutoff date, predict the period after it, and evaluate against actuals.

They take reportable rows as input. Each overwrites its Parquet outputs and returns them by name, read back from disk.
The evaluation is meaningful only if the input covers the full prediction horizon.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators import demand, lapse
from tillflow.plans.standard import Outputs
from tillflow.sources.scratch import materialize, scratch_scope, write_parquet


def predict_lapses(
    transactions_df: DataFrame,
    output_path: str,
    training_date: date,
    scoring_date: date,
    months: int = lapse.LAPSE_MONTHS,
) -> Outputs:
    """Train a model on lapses after ``training_date``, add it to the ``model`` folder, and score as in ``score_lapses``.

    The transactions are read once for both dates.
    """
    _validate_dates(transactions_df, training_date, scoring_date, months)
    with scratch_scope(transactions_df.sparkSession):
        snapshots_df = materialize(
            lapse.customer_snapshots(
                transactions_df, [training_date, scoring_date], months
            ),
            "snapshots",
        )
        lapse.LapseModel.fit(snapshots_df, training_date, months).save(
            f"{output_path}/model"
        )
        model = lapse.LapseModel.load(
            transactions_df.sparkSession, f"{output_path}/model"
        )
        return _write_scores(
            model.score(snapshots_df.filter(F.col("as_of") == F.lit(scoring_date))),
            output_path,
        )


def score_lapses(
    transactions_df: DataFrame, model_path: str, output_path: str, scoring_date: date
) -> Outputs:
    """Score existing customers with a saved model, and write ``scores``, ``errors`` and ``calibration``."""
    model = lapse.LapseModel.load(transactions_df.sparkSession, model_path)
    _validate_dates(transactions_df, model.learning_date, scoring_date, model.months)
    return _write_scores(
        model.score(
            lapse.customer_snapshots(transactions_df, [scoring_date], model.months)
        ),
        output_path,
    )


def forecast_demand(
    transactions_df: DataFrame,
    output_path: str,
    start: date,
    horizon: int = demand.HORIZON_WEEKS,
) -> Outputs:
    """Write every product's ``forecasts`` for ``horizon`` weeks from ``start``, and their ``errors`` per week."""
    with scratch_scope(transactions_df.sparkSession):
        sales_df = materialize(
            demand.weekly_sales(transactions_df, start, horizon), "weekly-sales"
        )
        forecasts_df = write_parquet(
            demand.fit_demand(sales_df, start, horizon).forecast(sales_df),
            f"{output_path}/forecasts",
        )
    return {
        "forecasts": forecasts_df,
        "errors": write_parquet(
            demand.forecast_errors(forecasts_df), f"{output_path}/errors"
        ),
    }


def _validate_dates(
    df: DataFrame, training_date: date, scoring_date: date, months: int
) -> None:
    [label_window_end] = (
        df.sparkSession.range(1)
        .select(F.add_months(F.lit(training_date), months))
        .first()
    )
    if not training_date < label_window_end <= scoring_date:
        raise ValueError(
            f"The outcomes for {training_date} are known on {label_window_end}; scoring cannot precede that."
        )


def _write_scores(scored_df: DataFrame, output_path: str) -> Outputs:
    scores_df = write_parquet(scored_df, f"{output_path}/scores")
    evaluations = {
        "errors": lapse.evaluate_scores(scores_df),
        "calibration": lapse.calibration(scores_df),
    }
    return {"scores": scores_df} | {
        name: write_parquet(df, f"{output_path}/{name}")
        for name, df in evaluations.items()
    }

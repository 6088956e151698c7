"""Predict customer lapse (churn).

At a given as-of date, a customer with earlier transactions *lapses* if they have none in the next few calendar months.
The model is trained on the labels of one date and scores the customers of a later one. Features are point-in-time
correct: transactions on or after the as-of date cannot leak into them.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources import filesystem
from tillflow.sources.literals import create_literal_df
from tillflow.sources.scratch import materialize

LAPSE_MONTHS = 3

_YEAR_DAYS = 364
_ORDER_WINDOW_DAYS = (28, 91, 182, _YEAR_DAYS)
_RECENCY_BAND_DAYS = 30
_RECENCY_BAND_SCHEMA = "recency_band long, band_customers long, band_lapses long"
# Pseudo-count that smooths a band's lapse rate towards the overall rate when it is used as a feature.
_PRIOR_CUSTOMERS = 20
_L2_PENALTY = 20.0
# Round probabilities because the last digits of floating-point sums depend on task order.
_PROBABILITY_DECIMALS = 6


def customer_snapshots(
    df: DataFrame, as_of_dates: Sequence[date], months: int = LAPSE_MONTHS
) -> DataFrame:
    """Return ``recency_days``, purchase history and the ``lapsed`` label per ``as_of`` date and existing customer.

    Expects reportable rows. The input is scanned once for all dates and partially aggregated before a single shuffle.
    """
    order_day = F.to_date("order_date")
    age = F.col("age")
    in_last_year = age.between(1, _YEAR_DAYS)
    week_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.floor((age - 1) / 7).cast("int")
    )
    orders_by_as_of = (
        df.filter(F.col("order_date") < F.add_months(F.lit(max(as_of_dates)), months))
        .withColumn("as_of", F.explode(F.lit(sorted(set(as_of_dates)))))
        .filter(order_day < F.add_months("as_of", months))
        .withColumn("age", F.datediff("as_of", order_day))
    )
    customers = orders_by_as_of.groupBy("as_of", "customer_id").agg(
        F.min(F.when(age > 0, age)).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        *(
            F.count_if(age.between(1, days)).alias(f"orders_{days}")
            for days in _ORDER_WINDOW_DAYS
        ),
        F.bit_count(F.bit_or(F.when(in_last_year, week_bit).otherwise(0))).alias(
            "active_weeks"
        ),
        F.sum(F.when(in_last_year, F.col("total_amount")).otherwise(0)).alias("spent"),
        (F.min(age) > 0).alias("lapsed"),
    )
    return customers.filter(F.col("recency_days").isNotNull())


@dataclass(frozen=True)
class LapseModel:
    """A model trained on the ``customers`` that existed at ``learning_date``, of whom ``lapses`` lapsed.

    ``bands`` holds those counts per 30-day recency band, so its size is bounded by the date range. ``classifier`` is
    None if the training set was empty.
    """

    learning_date: date
    months: int
    customers: int
    lapses: int
    bands: DataFrame
    classifier: PipelineModel | None = None

    def score(self, snapshot: DataFrame) -> DataFrame:
        """Add ``lapse_probability`` and ``baseline_probability``, the training lapse rate of the row's recency band.

        Unseen bands fall back to the overall lapse rate. Both columns are null if the training set was empty.
        """
        features_df = self._with_features(snapshot)
        overall_rate = F.try_divide(F.lit(self.lapses), F.lit(self.customers))
        baseline = F.coalesce(
            F.try_divide("band_lapses", "band_customers"), overall_rate
        )
        scored = (
            self.classifier.transform(features_df)
            if self.classifier
            else features_df.withColumn("prediction", overall_rate)
        )
        probability = F.round("prediction", _PROBABILITY_DECIMALS).alias(
            "lapse_probability"
        )
        return scored.select(
            *snapshot.columns, probability, baseline.alias("baseline_probability")
        )

    def save(self, model_dir: str) -> None:
        """Save a new version under ``model_dir``. Earlier versions are kept, and ``load`` ignores partial writes."""
        spark = self.bands.sparkSession
        path = f"{model_dir}/{max(_list_versions(spark, model_dir), default=0) + 1}"
        self.bands.write.parquet(f"{path}/bands")
        if self.classifier:
            self.classifier.save(f"{path}/classifier")
        metadata = {
            name: getattr(self, name)
            for name in ("learning_date", "months", "customers", "lapses")
        }
        filesystem.write_text(
            spark, f"{path}/facts.json", json.dumps(metadata, default=date.isoformat)
        )
        filesystem.create_marker(spark, f"{path}/_SUCCESS")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LapseModel":
        """Load the latest complete model version from ``model_dir``."""
        paths = (
            f"{model_dir}/{version}"
            for version in sorted(_list_versions(spark, model_dir), reverse=True)
        )
        path = next(
            (path for path in paths if filesystem.exists(spark, f"{path}/_SUCCESS")),
            None,
        )
        if path is None:
            raise FileNotFoundError(f"{model_dir} holds no lapse model.")
        metadata = json.loads(filesystem.read_text(spark, f"{path}/facts.json"))
        metadata["learning_date"] = date.fromisoformat(metadata["learning_date"])
        classifier = (
            PipelineModel.load(f"{path}/classifier") if metadata["customers"] else None
        )
        return cls(
            **metadata,
            bands=spark.read.schema(_RECENCY_BAND_SCHEMA).parquet(f"{path}/bands"),
            classifier=classifier,
        )

    def _with_features(self, snapshot: DataFrame) -> DataFrame:
        banded = _with_recency_band(snapshot).join(
            F.broadcast(self.bands), "recency_band", "left"
        )
        return banded.fillna(0, ["band_customers", "band_lapses"]).withColumns(
            self._features()
        )

    def _features(self) -> dict[str, Column]:
        """Return features, log-scaled so large accounts do not dominate and capped at a year so dates are comparable."""
        recency, tenure = (
            F.least(name, F.lit(_YEAR_DAYS)) for name in ("recency_days", "tenure_days")
        )
        orders = F.col(f"orders_{_YEAR_DAYS}")
        raw_features = {
            "recency": recency,
            "tenure": tenure,
            "overdue_orders": F.least(orders * recency / tenure, F.lit(_YEAR_DAYS)),
            "active_weeks": F.col("active_weeks"),
            "hundreds_per_order": F.greatest(
                F.col("spent").cast("double") / 100 / (orders + 1), F.lit(0)
            ),
        } | {
            f"orders_{days}": F.least(f"orders_{days}", F.lit(days))
            for days in _ORDER_WINDOW_DAYS
        }
        smoothed_lapses = F.col("band_lapses") + _PRIOR_CUSTOMERS * (
            self.lapses + 1
        ) / (self.customers + 2)
        band_odds = smoothed_lapses / (
            F.col("band_customers") + _PRIOR_CUSTOMERS - smoothed_lapses
        )
        return {
            f"log_{name}": F.log1p(value) for name, value in raw_features.items()
        } | {"log_band_odds": F.log(band_odds)}

    @classmethod
    def fit(
        cls, snapshots: DataFrame, learning_date: date, months: int = LAPSE_MONTHS
    ) -> "LapseModel":
        """Fit a logistic regression on all materialized ``customer_snapshots`` rows for ``learning_date``.

        Training takes a few passes, each returning one small matrix, and the probabilities do not depend on
        partitioning. If all customers have the same label, every prediction is close to that label.
        """
        train_df = snapshots.filter(F.col("as_of") == F.lit(learning_date))
        lapsed = F.col("lapsed")
        counts = F.count("*").alias("band_customers"), F.count_if(lapsed).alias(
            "band_lapses"
        )
        bands = materialize(
            _with_recency_band(train_df).groupBy("recency_band").agg(*counts),
            "recency-bands",
        )
        customer_count, lapse_count = bands.agg(
            F.sum("band_customers"), F.sum("band_lapses")
        ).first()
        model = cls(learning_date, months, customer_count or 0, lapse_count or 0, bands)
        if not customer_count:
            return model

        feature_cols = list(model._features())
        examples = model._with_features(train_df).select(
            lapsed.cast("double"), F.lit(1.0).alias("weight"), *feature_cols
        )
        # Add pseudo-observations with a total weight of 1 so that both labels occur and no feature is constant.
        prior_rows = [
            (label, 0.25, *[value] * len(feature_cols))
            for label in (0, 1)
            for value in (0, 1)
        ]
        examples = examples.union(
            create_literal_df(
                train_df.sparkSession, prior_rows, examples.schema.toDDL()
            )
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            labelCol="lapsed",
            weightCol="weight",
            regParam=_L2_PENALTY / customer_count,
        )
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=feature_cols, outputCol="features"),
                regression,
            ]
        )
        return replace(
            model, classifier=pipeline.fit(materialize(examples, "examples"))
        )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row with ``customers``, ``lapse_share``, and the model and baseline Brier scores (MSE)."""
    label = F.col("lapsed").cast("double")
    return scored.agg(
        F.count("*").alias("customers"),
        F.avg(label).alias("lapse_share"),
        F.avg((F.col("lapse_probability") - label) ** 2).alias("model_error"),
        F.avg((F.col("baseline_probability") - label) ** 2).alias("baseline_error"),
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Return customer count, expected and actual lapses, and yearly spend per probability bin (``tenth``, 0 to 9)."""
    probability = F.col("lapse_probability").cast(
        f"decimal({_PROBABILITY_DECIMALS + 1},{_PROBABILITY_DECIMALS})"
    )
    probability_bin = (
        F.least(F.floor(10 * probability), F.lit(9)).cast("int").alias("tenth")
    )
    return (
        scored.filter(probability.isNotNull())
        .groupBy(probability_bin)
        .agg(
            F.count("*").alias("customers"),
            F.sum(probability).alias("expected_lapses"),
            F.count_if("lapsed").alias("lapses"),
            F.sum("spent").alias("yearly_spent"),
        )
    )


def _with_recency_band(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn(
        "recency_band", F.floor(F.col("recency_days") / _RECENCY_BAND_DAYS)
    )


def _list_versions(spark: SparkSession, model_dir: str) -> list[int]:
    return [
        int(name) for name in filesystem.list_names(spark, model_dir) if name.isdigit()
    ]

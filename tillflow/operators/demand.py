"""Top-down forecasting of weekly unit sales per product.

Most products sell too rarely to estimate their own seasonality. Shop-wide order volume (*traffic*) is therefore
forecast first, from its recent level and the same weeks a year earlier, and then multiplied by each product's units
per shop order. That rate is a weighted sum of historical rates over short and long windows, measured both in units
and in row counts, which are less sensitive to bulk orders. The weights are fitted by a single ridge regression over
all products and several historical forecast origins.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import combinations_with_replacement
from statistics import fmean, median

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.products import PRODUCT_KEY, named_products

HORIZON_WEEKS = 12

_YEAR_WEEKS = 52
_QUARTER_WEEKS = 13
_BASELINE_WEEKS = 4
# Historical rate features, keyed by (column, window in weeks), and the prior weights used without training data.
_PRIOR_RATE_WEIGHTS = {
    ("units", _BASELINE_WEEKS): 0.2,
    ("units", _QUARTER_WEEKS): 0.4,
    ("units", _YEAR_WEEKS): 0.4,
    ("orders", _BASELINE_WEEKS): 0.0,
    ("orders", _QUARTER_WEEKS): 0.0,
    ("orders", _YEAR_WEEKS): 0.0,
}
# Offsets of the training origins, in weeks before the latest origin whose target is fully observed.
_TRAINING_LAGS = range(0, 40, 4)
_RIDGE_PENALTY = 0.01
_MAX_SEASONAL_FACTOR = 2.0
# Round the weights, because the last digits of floating-point sums depend on task order.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class DemandModel:
    """Forecast weekly shop orders from ``start`` onward, and the weights for a product's historical rates."""

    start: date
    traffic: tuple[float, ...]
    past_traffic: Mapping[int, int]
    blend: tuple[float, ...]

    def forecast(self, sales: DataFrame) -> DataFrame:
        """Return forecast, baseline and actual units per ``week_start`` for each product sold before ``start``.

        The baseline is the mean of the last four weeks. Forecasts are clipped at zero.
        """
        week, units = F.col("week"), F.col("units")
        rates = _historical_rate_aggregates(
            F.lit(0), lambda weeks: F.lit(_sum_traffic(self.past_traffic, -weeks, 0))
        )
        products = sales.groupBy(PRODUCT_KEY).agg(
            F.min(week).alias("first_week"),
            F.greatest(
                sum(weight * rate for weight, rate in zip(self.blend, rates)),
                F.lit(0.0),
            ).alias("rate"),
            (
                _sum_if(week.between(-_BASELINE_WEEKS, -1), units) / _BASELINE_WEEKS
            ).alias("baseline_units"),
            F.array(
                *(_sum_if(week == step, units) for step in range(len(self.traffic)))
            ).alias("actual"),
        )
        product_weeks = products.filter("first_week < 0").select(
            "*", F.posexplode("actual").alias("week", "actual_units")
        )
        return product_weeks.select(
            PRODUCT_KEY,
            F.date_add(F.lit(self.start), 7 * week).alias("week_start"),
            (F.col("rate") * F.lit(list(self.traffic))[week]).alias("forecast_units"),
            "baseline_units",
            "actual_units",
        )


def weekly_sales(
    rows: DataFrame, start: date, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Aggregate ``units`` and ``orders`` by product and ``week`` (0 at ``start``) up to the end of the horizon."""
    week = F.floor(F.datediff(F.to_date("order_date"), F.lit(start)) / 7).alias("week")
    filtered_df = named_products(
        rows.filter(F.col("order_date") < F.lit(start + timedelta(weeks=horizon)))
    )
    return filtered_df.groupBy(PRODUCT_KEY, week).agg(
        F.sum("quantity").alias("units"), F.count("*").alias("orders")
    )


def fit_demand(
    sales: DataFrame, start: date, horizon: int = HORIZON_WEEKS
) -> DemandModel:
    """Fit a demand model on materialized ``weekly_sales`` output, using only the weeks before ``start``.

    Two small results are collected to the driver: weekly shop orders and the regression's cross-product sums.
    """
    if horizon < 1:
        raise ValueError("The horizon must be at least one week.")
    history_df = sales.filter(
        F.col("week").between(-horizon - _TRAINING_LAGS[-1] - _YEAR_WEEKS, -1)
    )
    traffic = dict(history_df.groupBy("week").agg(F.sum("orders")).collect())
    return DemandModel(
        start,
        _forecast_traffic(traffic, horizon),
        traffic,
        _fit_rate_weights(history_df, traffic, horizon),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the row count, total units, and forecast and baseline MSE per ``week_start`` (null for all weeks)."""
    actual = F.col("actual_units")
    return forecasts.rollup("week_start").agg(
        F.count("*").alias("forecasts"),
        F.sum("forecast_units").alias("forecast_units"),
        F.sum(actual).alias("actual_units"),
        F.avg((F.col("forecast_units") - actual) ** 2).alias("forecast_error"),
        F.avg((F.col("baseline_units") - actual) ** 2).alias("baseline_error"),
    )


def _forecast_traffic(traffic: Mapping[int, int], horizon: int) -> tuple[float, ...]:
    """Scale the last quarter's level by last year's seasonality, using medians to resist single-week spikes."""

    def median_traffic(start: int, end: int) -> float:
        return median(traffic.get(week, 0) for week in range(start, min(end, 0)))

    window_start = max(min(traffic, default=-1), -_QUARTER_WEEKS)
    level = (
        median_traffic(window_start, 0)
        or _sum_traffic(traffic, window_start, 0) / -window_start
    )
    last_year_level = median_traffic(-_YEAR_WEEKS - _QUARTER_WEEKS, -_YEAR_WEEKS)
    if not last_year_level:
        return (float(level),) * horizon
    last_year_weeks = (step % _YEAR_WEEKS - _YEAR_WEEKS for step in range(horizon))
    ratios = (
        median_traffic(week - 1, week + 2) / last_year_level for week in last_year_weeks
    )
    seasonal_effects = [
        min(max(ratio, 1 / _MAX_SEASONAL_FACTOR), _MAX_SEASONAL_FACTOR) - 1
        for ratio in ratios
    ]
    # Shrink the seasonal effects toward zero, keeping only the variation beyond Poisson noise (variance = mean).
    shrinkage_factor = 1 - 1 / max(
        last_year_level * fmean(effect**2 for effect in seasonal_effects), 1
    )
    return tuple(level * (1 + shrinkage_factor * effect) for effect in seasonal_effects)


def _fit_rate_weights(
    history_df: DataFrame, traffic: Mapping[int, int], horizon: int
) -> tuple[float, ...]:
    """Regress each product's units after a training origin on its earlier rates, scaled by the subsequent traffic."""
    origins = [-horizon - lag for lag in _TRAINING_LAGS]
    week = F.col("week")

    def sum_window_traffic(start: int, end: int) -> Column:
        return F.lit(
            [_sum_traffic(traffic, origin + start, origin + end) for origin in origins]
        )[F.col("practice")]

    origin = F.col("origin")
    exploded_df = history_df.select(
        "*", F.posexplode(F.lit(origins)).alias("practice", "origin")
    )
    rates = _historical_rate_aggregates(
        origin, lambda weeks: sum_window_traffic(-weeks, 0)
    )
    target = _sum_if(week.between(origin, origin + horizon - 1), F.col("units"))
    features_and_target = F.array(
        *(rate * sum_window_traffic(0, horizon) for rate in rates), target
    ).alias("values")
    training_df = exploded_df.groupBy(PRODUCT_KEY, "practice", "origin").agg(
        features_and_target
    )

    # Use inverse-variance weights: a product's sales variance grows with its expected orders (the last feature).
    num_features = len(_PRIOR_RATE_WEIGHTS)
    values = F.col("values")
    index_pairs = list(combinations_with_replacement(range(num_features + 1), 2))
    sums = training_df.agg(
        *(
            F.sum(values[i] * values[j] / (1 + values[num_features - 1]))
            for i, j in index_pairs
        )
    ).first()
    cross_products = np.zeros((num_features + 1, num_features + 1))
    for (i, j), total in zip(index_pairs, sums):
        cross_products[i, j] = cross_products[j, i] = total or 0.0
    gram = cross_products[:num_features, :num_features]
    prior = np.array(list(_PRIOR_RATE_WEIGHTS.values()))
    delta = np.linalg.solve(
        gram + np.diag(1 + _RIDGE_PENALTY * gram.diagonal()),
        cross_products[:num_features, num_features] - gram @ prior,
    )
    return tuple((prior + delta).round(_WEIGHT_DECIMALS).tolist())


def _historical_rate_aggregates(
    origin: Column, traffic_before: Callable[[int], Column]
) -> list[Column]:
    """Return aggregates for a product's units and rows per shop order in each lookback window before ``origin``."""
    sums = (
        _sum_if(F.col("week").between(origin - weeks, origin - 1), F.col(name))
        for name, weeks in _PRIOR_RATE_WEIGHTS
    )
    return [
        total / F.greatest(traffic_before(weeks), F.lit(1))
        for total, (_, weeks) in zip(sums, _PRIOR_RATE_WEIGHTS)
    ]


def _sum_traffic(traffic: Mapping[int, int], start: int, end: int) -> int:
    return sum(traffic.get(week, 0) for week in range(start, end))


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))

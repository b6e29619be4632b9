"""Day-ahead forecasting of hourly carbon intensity per zone.

The model has two parts: a baseline for each zone and hour of day, and a single linear regression, shared
by all zones, that predicts the next day's deviation from the baseline from recent deviations.
"""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.periods import TimestampLike, as_utc, in_range
from gridtally.learning.evaluation import compute_error_metrics, save_with_errors
from gridtally.operators.joins import LookupTable
from gridtally.operators.series import (
    series_window,
    daily_profiles,
    hours_of_day,
    trailing_count,
    trailing_sum,
    with_lookback,
)
from gridtally.schema import TIME, ZONE_HOUR
from gridtally.sources.results import save_table
from gridtally.sources.tables import read_table
from gridtally.workspace import checkpoint, resolve_output_folder

LEAD_HOURS = 24

# Features: lagged deviations, and rolling mean deviations over windows ending a day earlier. Values are in hours.
_LAGS = {
    "one_day_ago": 24,
    "just_before_that": 25,
    "two_days_ago": 48,
    "one_week_ago": 168,
}
_ROLLING_WINDOWS = {"last_day": 24, "last_week": 168}
_FEATURES = [*_LAGS, *_ROLLING_WINDOWS]

# Values more than this many interquartile ranges beyond the quartiles are clipped as outliers.
_OUTLIER_FENCE_FACTOR = 3.0

# Weak L2 penalty, in squared g/kWh, that shrinks towards a persistence forecast of the previous day's deviation.
_RIDGE_PENALTY = 100.0


@dataclass(frozen=True)
class DayAheadModel:
    """Forecast model with hourly baselines and clipping bounds per zone (``levels``) and feature ``weights``."""

    levels: LookupTable
    weights: dict[str, float]

    @classmethod
    def fit(cls, profiles: DataFrame) -> "DayAheadModel":
        """Fit the model on the output of ``daily_profiles``."""
        baselines = LookupTable(_compute_hourly_baselines(profiles), ["zone_id"])
        return cls(baselines, _fit_least_squares(_with_features(profiles, baselines)))

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Return ``actual``, ``day_before`` and ``forecast`` for each hour that has a value a day earlier.

        Falls back to the previous day's value for zones or hours of day not seen in training.
        """
        deviation = sum(weight * F.col(name) for name, weight in self.weights.items())
        forecast = F.coalesce(F.col("usual") + deviation, "day_before").alias(
            "forecast"
        )
        actual = F.col("carbon").alias("actual")
        return _with_features(profiles, self.levels).select(
            *ZONE_HOUR, actual, "day_before", forecast
        )

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, overwriting any existing model."""
        spark = self.levels.table.sparkSession
        weights = spark.range(1, numPartitions=1).select(
            *(F.lit(w).alias(name) for name, w in self.weights.items())
        )
        save_table(self.levels.table, f"{folder}/levels")
        save_table(weights, f"{folder}/weights")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DayAheadModel":
        """Load a model written by ``save``."""
        baselines = LookupTable(spark.read.parquet(f"{folder}/levels"), ["zone_id"])
        return cls(baselines, spark.read.parquet(f"{folder}/weights").first().asDict())


def lookback_hours() -> int:
    """Return the number of hours of history needed to compute the features."""
    return max(*_LAGS.values(), LEAD_HOURS + max(_ROLLING_WINDOWS.values()))


def _compute_hourly_baselines(profiles: DataFrame) -> DataFrame:
    """Compute each zone's median (``usual``) and outlier fences (``least``, ``most``) as arrays by hour of day."""

    def sorted_values(hour: Column) -> Column:
        return F.sort_array(
            F.array_compact(
                F.transform("profiles", lambda profile: F.get(profile, hour))
            )
        )

    def quantiles(fraction: float) -> Column:
        return F.transform(
            "by_hour",
            lambda values: F.get(values, (F.size(values) * fraction).cast("int")),
        )

    def outlier_fence(quartile: Column, opposite_quartile: Column) -> Column:
        return quartile + _OUTLIER_FENCE_FACTOR * (quartile - opposite_quartile)

    # Each zone has one profile per calendar day, few enough to collect and sort in a single row.
    zone_profiles = profiles.groupBy("zone_id").agg(
        F.collect_list("profile").alias("profiles")
    )
    return zone_profiles.withColumn(
        "by_hour", F.transform(hours_of_day(), sorted_values)
    ).select(
        "zone_id",
        quantiles(0.5).alias("usual"),
        F.zip_with(quantiles(0.25), quantiles(0.75), outlier_fence).alias("least"),
        F.zip_with(quantiles(0.75), quantiles(0.25), outlier_fence).alias("most"),
    )


def _with_features(profiles: DataFrame, baselines: LookupTable) -> DataFrame:
    """Build lag and rolling mean features for each hour that has a value a day earlier."""
    lower_clipped = F.zip_with(
        "profile", "least", lambda value, lower: F.greatest(value, lower)
    )
    clipped = F.zip_with(
        lower_clipped, "most", lambda value, upper: F.least(value, upper)
    )
    deviation = F.zip_with(
        clipped, "usual", lambda value, baseline: value - baseline
    ).alias("departure")
    deviations = baselines.attach(profiles, "left").select(
        "zone_id", "day", "profile", "usual", deviation
    )
    features = {
        "day_before": F.max("carbon").over(
            series_window().rangeBetween(-LEAD_HOURS, -LEAD_HOURS)
        )
    }
    for name, lag in _LAGS.items():
        features[name] = F.zeroifnull(
            F.max("departure").over(series_window().rangeBetween(-lag, -lag))
        )
    for name, span in _ROLLING_WINDOWS.items():
        total = trailing_sum("departure", span, LEAD_HOURS)
        count = trailing_count("departure", span, LEAD_HOURS)
        features[name] = F.zeroifnull(F.try_divide(total, count))
    return with_lookback(deviations, lookback_hours(), features).filter(
        F.col("day_before").isNotNull()
    )


def _fit_least_squares(training_data: DataFrame) -> dict[str, float]:
    """Fit a ridge regression of ``departure`` on the features. One aggregation builds the 6x7 normal equations."""
    products = (
        f"zeroifnull(sum({row} * {column}))"
        for row in _FEATURES
        for column in [*_FEATURES, "departure"]
    )
    equations = np.reshape(
        training_data.selectExpr(*products).first(), (len(_FEATURES), -1)
    )
    persistence_weights = np.array([name == "one_day_ago" for name in _FEATURES])
    regularised = equations + _RIDGE_PENALTY * np.column_stack(
        [np.eye(len(_FEATURES)), persistence_weights]
    )
    weights = np.linalg.solve(regularised[:, :-1], regularised[:, -1])
    return dict(zip(_FEATURES, weights.round(8).tolist()))


def backtest(readings: DataFrame, folder: str, test_from: TimestampLike) -> DataFrame:
    """Fit on the days before ``test_from`` and forecast the hours from then on. Saves the model and error metrics."""
    profiles = checkpoint(daily_profiles(readings))
    split_date = as_utc(test_from).date()
    model = DayAheadModel.fit(profiles.filter(F.col("day") < split_date))
    test_input = profiles.filter(
        F.col("day") >= (as_utc(test_from) - timedelta(hours=lookback_hours())).date()
    )
    forecasts = checkpoint(
        model.predict(test_input).filter(in_range(TIME, test_from, None))
    )
    save_with_errors(
        model, compute_error_metrics(forecasts, ["forecast", "day_before"]), folder
    )
    return forecasts


def forecast_day_ahead_carbon(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: TimestampLike = "2024-01-01",
) -> DataFrame:
    """Train the day-ahead carbon intensity model and evaluate it against a persistence forecast.

    Saves the model and its error metrics to ``models/day_ahead``. Returns a ``forecast`` for each zone-hour
    from ``test_from`` onwards that can be evaluated.
    """
    folder = f"{resolve_output_folder(spark, output)}/models/day_ahead"
    return backtest(read_table(spark, data_dir, "readings"), folder, test_from)

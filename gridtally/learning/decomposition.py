"""Decomposition of each zone's hourly carbon intensity into trend, yearly seasonality, daily cycle and remainder.

Spark aggregates each zone to one row of 24 hourly means per day (about 70 KB per year regardless of the number
of readings), and each zone is then fitted in a single task. Median polish separates the daily cycle from the
daily levels, and a robust regression splits the levels into trend and seasonality. Spikes therefore end up in
the remainder, and missing hours and days are excluded from the fit.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.periods import hours_interval, day_start
from gridtally.operators.series import HOURS_PER_DAY, daily_profiles
from gridtally.schema import TIME
from gridtally.sources.tables import read_table

_DAYS_PER_YEAR = 365.2425
_SEASON_HARMONICS = 3
_POLISH_SWEEPS = 3
_IRLS_ITERATIONS = 8

# Ridge penalties, in equivalent days of data, that prevent overfitting on short or sparse series.
_CHANGEPOINT_PENALTY = 2.0
_SEASON_PENALTY = 0.5

# Huber threshold in median absolute deviations. Days with larger residuals are downweighted.
_OUTLIER_THRESHOLD = 2.0

_FITTED_DAYS_SCHEMA = "zone_id string, day date, profile array<double>, trend double, yearly_season double, cycle array<double>"


def decompose(readings: DataFrame) -> DataFrame:
    """Return ``carbon`` and its four additive components for each zone and hour with a value."""
    profiles = daily_profiles(readings).withColumn("day_number", F.unix_date("day"))
    fitted = profiles.groupBy("zone_id").applyInPandas(_fit_zone, _FITTED_DAYS_SCHEMA)
    components = (
        fitted.select("*", F.posexplode("profile").alias("hour", "carbon"))
        .where(F.col("carbon").isNotNull())
        .select(
            "zone_id",
            (day_start("day") + hours_interval("hour")).alias(TIME),
            "carbon",
            "trend",
            "yearly_season",
            F.get("cycle", "hour").alias("daily_cycle"),
        )
    )
    fitted_value = F.col("trend") + F.col("yearly_season") + F.col("daily_cycle")
    return components.withColumn("remainder", F.col("carbon") - fitted_value)


def _fit_zone(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day_number")
    values = np.stack(days["profile"].to_numpy())
    levels, cycle = _median_polish(values)
    coverage = np.isfinite(values).mean(axis=1)
    trend, seasonal = _fit_trend_and_seasonality(
        days.pop("day_number").to_numpy() / _DAYS_PER_YEAR, levels, coverage
    )
    return days.assign(trend=trend, yearly_season=seasonal, cycle=[cycle] * len(days))


def _median_polish(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate daily levels and hourly offsets. The offsets have zero mean over the observed hours."""
    observed = np.isfinite(values).any(axis=0)
    cycle = np.zeros(HOURS_PER_DAY)
    for _ in range(_POLISH_SWEEPS):
        levels = np.nanmedian(values - cycle, axis=1, keepdims=True)
        offsets = np.nanmedian(values[:, observed] - levels, axis=0)
        cycle[observed] = offsets - offsets.mean()
    return np.nanmedian(values - cycle, axis=1), cycle


def _fit_trend_and_seasonality(
    years: np.ndarray, levels: np.ndarray, coverage: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a piecewise linear trend with yearly changepoints, plus annual harmonics, by reweighted least squares."""
    elapsed = years - years[0]
    changepoints = np.linspace(
        0, elapsed[-1], max(round(elapsed[-1]), 1), endpoint=False
    )
    trend_terms = np.column_stack(
        [np.ones_like(elapsed), np.maximum(elapsed[:, None] - changepoints, 0)]
    )
    harmonics = np.arange(1, _SEASON_HARMONICS + 1)
    angles = 2 * np.pi * years[:, None] * harmonics
    design_matrix = np.hstack([trend_terms, np.sin(angles), np.cos(angles)])
    penalty = np.diag(
        [
            0.0,
            *[_CHANGEPOINT_PENALTY] * len(changepoints),
            *np.tile(_SEASON_PENALTY * harmonics**2, 2),
        ]
    )

    weights = coverage
    for _ in range(_IRLS_ITERATIONS):
        weighted = design_matrix.T * weights
        coefficients = np.linalg.solve(
            weighted @ design_matrix + penalty, weighted @ levels
        )
        abs_residuals = np.abs(levels - design_matrix @ coefficients)
        huber_delta = max(_OUTLIER_THRESHOLD * np.median(abs_residuals), 1e-9)
        weights = coverage * huber_delta / np.maximum(abs_residuals, huber_delta)
    trend = trend_terms @ coefficients[: trend_terms.shape[1]]
    return trend, design_matrix @ coefficients - trend


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose hourly carbon intensity into trend, yearly seasonality, daily cycle and remainder.

    Returns one row per zone and hour with a value: ``carbon``, ``trend``, ``yearly_season``, ``daily_cycle`` and
    ``remainder``.
    """
    return decompose(read_table(spark, data_dir, "readings"))

"""Hourly carbon intensity analysis per zone: rolling means and lowest-carbon windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.arrays import array_sum
from gridtally.functions.numbers import TOLERANCE, round_for_ranking
from gridtally.functions.periods import hours_interval, day_start
from gridtally.operators.series import (
    HOURS_PER_DAY,
    daily_profiles,
    trailing_count,
    trailing_sum,
    with_lookback,
)
from gridtally.sources.tables import read_table

SMOOTHING_HOURS = (24, 168)
DEMAND_HOURS = 3


def trailing_means(
    readings: DataFrame, window_hours: Sequence[int] = SMOOTHING_HOURS
) -> DataFrame:
    """Return each hourly value with its trailing mean and value count for each window size, in clock hours."""
    columns = {}
    for hours in window_hours:
        count = trailing_count("carbon", hours)
        columns |= {
            f"mean_{hours}h": trailing_sum("carbon", hours) / count,
            f"hours_{hours}h": count,
        }
    return with_lookback(daily_profiles(readings), max(window_hours) - 1, columns)


def _daily_windows(readings: DataFrame, length: int) -> DataFrame:
    """Return window ``means`` by start hour, the lowest-carbon ``start`` and ``day_mean`` per zone and day.

    Days without a complete window are dropped.
    """
    if not 1 <= length <= HOURS_PER_DAY:
        raise ValueError(
            f"A window lasts from 1 to {HOURS_PER_DAY} hours, not {length}"
        )
    min_mean = F.col("lowest")
    non_null_values = F.array_compact("profile")

    def window_mean(start_hour: Column) -> Column:
        return (
            sum(F.get("profile", start_hour + offset) for offset in range(length))
            / length
        )

    def is_tied_with_min(mean: Column) -> Column:
        # Rounding is slow, so only round means that differ from the minimum but are close enough to tie.
        return (mean == min_mean) | (
            (mean - min_mean < 2 * TOLERANCE)
            & (round_for_ranking(mean) == round_for_ranking(min_mean))
        )

    start = (
        F.array_position(F.transform("means", is_tied_with_min), True).cast("int") - 1
    )
    return (
        daily_profiles(readings)
        .withColumn(
            "means",
            F.transform(
                F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - length)), window_mean
            ),
        )
        .withColumn("lowest", F.array_min("means"))
        .filter(min_mean.isNotNull())
        .select(
            "zone_id",
            "day",
            "means",
            start.alias("start"),
            (array_sum(non_null_values) / F.size(non_null_values)).alias("day_mean"),
        )
    )


def find_cleanest_windows(readings: DataFrame, length: int = DEMAND_HOURS) -> DataFrame:
    """Find the ``length`` consecutive reported hours with the lowest mean carbon intensity per zone and day.

    Ties resolve to the earliest window.
    """
    return _daily_windows(readings, length).select(
        "zone_id",
        "day",
        (day_start("day") + hours_interval("start")).alias("window_start"),
        F.get("means", "start").alias("window_mean"),
        "day_mean",
    )


def load_shifting_gains(readings: DataFrame, length: int = DEMAND_HOURS) -> DataFrame:
    """Compare the carbon intensity of a daily ``length``-hour load under three schedules, per zone and year.

    ``unplanned_mean`` assumes the load runs at any time, ``planned_mean`` uses the previous day's lowest-carbon
    window, and ``best_mean`` assumes perfect foresight. ``days`` counts the days on which all three are available.
    """
    # The input to this window has at most one row per zone and calendar day.
    zone_window = Window.partitionBy("zone_id").orderBy("day")
    is_consecutive_day = F.datediff("day", F.lag("day").over(zone_window)) == 1
    planned = F.when(
        is_consecutive_day, F.get("means", F.lag("start").over(zone_window))
    )
    return (
        _daily_windows(readings, length)
        .withColumn("planned", planned)
        .filter(F.col("planned").isNotNull())
        .groupBy("zone_id", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("days"),
            F.avg("day_mean").alias("unplanned_mean"),
            F.avg("planned").alias("planned_mean"),
            F.avg(F.get("means", "start")).alias("best_mean"),
        )
    )


def rolling_carbon_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour and 7-day rolling means of hourly carbon intensity.

    Returns one row per zone and hour with a value. Windows are time-based, so missing hours reduce their value count.
    """
    return trailing_means(read_table(spark, data_dir, "readings"))


def cleanest_daily_window(
    spark: SparkSession, data_dir: str, length: int = DEMAND_HOURS
) -> DataFrame:
    """Find each day's lowest-carbon window for a load lasting a few hours.

    Returns one row per zone and UTC day that has ``length`` consecutive reported hours.
    """
    return find_cleanest_windows(read_table(spark, data_dir, "readings"), length)


def load_shift_savings(
    spark: SparkSession, data_dir: str, length: int = DEMAND_HOURS
) -> DataFrame:
    """Estimate the carbon savings from shifting flexible demand to the previous day's lowest-carbon window.

    Returns one row per zone and year.
    """
    return load_shifting_gains(read_table(spark, data_dir, "readings"), length)
